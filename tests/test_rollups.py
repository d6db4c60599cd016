"""Hourly means and sensor uptime against plain Python over the landed tables."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from smogwatch import jobs
from smogwatch.session import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_means(spark, request, which):
    tables = request.getfixturevalue(which)
    hours = defaultdict(list)
    for r in read_table(spark, tables, "readings").collect():
        hours[r["station_id"], r["measured_at"].replace(minute=0, second=0, microsecond=0)].append(r)
    got = jobs.hourly_station_aqi(spark, tables).collect()
    assert len(got) == len(hours)
    for row in got:
        rows = hours[row["station_id"], row["hour"]]
        assert row["n_readings"] == len(rows)
        for measure, name in (("pm25", "avg_pm25"), ("pm003", "avg_pm03"), ("rh", "avg_rh")):
            values = [r[measure] for r in rows if r[measure] is not None and not math.isnan(r[measure])]
            assert row[name] == (pytest.approx(sum(values) / len(values)) if values else None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sensor_uptime(spark, request, which):
    tables = request.getfixturevalue(which)
    slots, first, last = defaultdict(set), {}, {}
    for r in read_table(spark, tables, "parameter_readings").collect():
        at, pair = r["measured_at"], (r["station_id"], r["parameter"])
        first[pair] = min(first.get(pair, at.date()), at.date())
        last[pair[0]] = max(last.get(pair[0], at.date()), at.date())
        if r["value"] is not None and not math.isnan(r["value"]):
            slots[(*pair, at.date())].add((at.hour * 60 + at.minute) // 10)
    want = {}
    for pair, day in first.items():
        while day <= last[pair[0]]:
            want[(*pair, day)] = len(slots[(*pair, day)])
            day += timedelta(days=1)
    got = jobs.sensor_uptime(spark, tables).collect()
    assert {(r["station_id"], r["parameter"], r["day"]): r["n_received"] for r in got} == want
    assert all(r["uptime"] == r["n_received"] / 144 for r in got)
