"""Restated daily metrics and the hourly export against plain Python over the landed tables."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from smogwatch import jobs
from smogwatch.functions.timeparse import zoned_text
from smogwatch.operators.history import hourly_history, hourly_values
from smogwatch.plans.restatements import restate_days
from smogwatch.schemas import HISTORY_PARAMETER_COLUMNS
from smogwatch.session import new_run_dir, read_table
from smogwatch.sources.landing import read_history_csv, write_history_csv
from smogwatch.sources.tables import read_snapshot

COLUMNS = ["station_id", "day", "version", "published_at", "n_new", "avg_pm25", "avg_pm10", "avg_pm1", "avg_pm03",
           "avg_temp", "avg_rh", "aqi", "aqi_category", "is_current"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_version(spark, request, which):
    tables = request.getfixturevalue(which)
    entered = defaultdict(list)
    for r in {r["reading_id"]: r for r in read_table(spark, tables, "parameter_readings").collect()}.values():
        if r["value"] is not None and r["parameter"] in HISTORY_PARAMETER_COLUMNS:
            run = max(r["received_at"].date(), r["measured_at"].date()) + timedelta(days=1)
            entered[r["station_id"], r["measured_at"].date()].append((run, r["parameter"], r["value"]))
    expected = {}
    for key, values in entered.items():
        runs = sorted({run for run, _, _ in values})
        for number, run in enumerate(runs, 1):
            pm25 = [v for at, name, v in values if at <= run and name == "pm25"]
            expected[*key, number] = (datetime(run.year, run.month, run.day), sum(at == run for at, _, _ in values),
                                      sum(pm25) / len(pm25) if pm25 else None, number == len(runs))
    result = jobs.daily_restatements(spark, tables)
    assert result.columns == COLUMNS
    got = result.collect()
    assert len(got) == len(expected) and any(r["version"] > 1 for r in got)
    for r in got:
        published, n_new, pm25, newest = expected[r["station_id"], r["day"], r["version"]]
        assert (r["published_at"], r["n_new"], r["is_current"]) == (published, n_new, newest)
        assert r["avg_pm25"] == (None if pm25 is None else pytest.approx(pm25, abs=6e-5))
    figures = [c for c in COLUMNS if c not in ("version", "published_at", "n_new", "is_current")]
    assert rows_of(result.where("is_current").select(figures)) == rows_of(
        jobs.daily_rollup(spark, tables).select(figures))


def test_runs_continue_where_the_last_one_ended(spark, sf001):
    readings, stepwise = read_table(spark, sf001, "parameter_readings"), new_run_dir(spark, "restatements")
    readings = readings.where("measured_at < timestamp'2025-01-08 00:00:00Z'")
    first = restate_days(readings, stepwise, until=date(2025, 1, 4))
    assert first.agg({"published_at": "max"}).first()[0] == datetime(2025, 1, 4)
    for day in (5, 6, 6):
        restate_days(readings, stepwise, until=date(2025, 1, day))
    result = rows_of(restate_days(readings, stepwise))
    assert result == rows_of(restate_days(readings, new_run_dir(spark, "restatements")))
    assert result == rows_of(restate_days(readings, stepwise))
    table = spark.read.parquet(f"{stepwise}/daily_metrics")
    current = [r for r in result if r[-1]]
    assert table.count() == len(current) and {(r["station_id"], r["avg_pm10"], r["computed_at"]) for r in
                                              table.collect()} == {(r[0], r[6], r[3]) for r in current}


def test_no_values_give_no_versions(spark, sf001):
    readings = read_table(spark, sf001, "parameter_readings").limit(0)
    result = restate_days(readings, new_run_dir(spark, "restatements"))
    assert result.columns == COLUMNS and result.isEmpty()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_export(spark, request, which):
    tables = request.getfixturevalue(which)
    newest = {}
    for r in read_table(spark, tables, "location_payloads").collect():
        if r["results"] and (r["station_id"] not in newest or r["fetched_at"] > newest[r["station_id"]]["fetched_at"]):
            newest[r["station_id"]] = r
    sensors = {}
    for station, r in newest.items():
        for s in r["results"][0]["sensors"] or []:
            sensors.setdefault((station, s["id"]), (r["results"][0], s["parameter"]))
    hours, unknown = defaultdict(list), defaultdict(int)
    for r in {r["reading_id"]: r for r in read_table(spark, tables, "parameter_readings").collect()}.values():
        key = r["station_id"], r["sensor_id"]
        if r["value"] is None or math.isnan(r["value"]):
            continue
        if key not in sensors or sensors[key][1] is None or sensors[key][1]["name"] is None:
            unknown[key] += 1
        else:
            hours[*key, r["measured_at"].strftime("%Y-%m-%dT%H:00:00Z")].append(r["value"])
    workspace = new_run_dir(spark, "export")
    jobs.export_hourly_history(spark, tables, workspace)
    got = jobs.export_hourly_history(spark, tables, workspace).collect()
    assert len(got) == len(hours)
    for r in got:
        place, parameter = sensors[r["location_id"], r["sensors_id"]]
        values = hours[r["location_id"], r["sensors_id"], r["datetimeUtc"]]
        assert r["value"] == pytest.approx(sum(values) / len(values))
        assert (r["location"], r["timezone"]) == (place["name"], place["timezone"])
        assert (r["parameter"], r["units"]) == (parameter["name"], parameter["units"])
        local = datetime.fromisoformat(r["datetimeUtc"]).astimezone(ZoneInfo(r["timezone"]))
        assert r["datetimeLocal"] == local.isoformat()
    left_out = read_snapshot(spark, f"{workspace}/sensors_without_metadata").collect()
    assert {(r["station_id"], r["sensor_id"]): r["n_values"] for r in left_out} == unknown


def test_texts_read_back_unchanged(spark):
    # Names made up for this test.
    names = ["  outer spaces ", 'quo"ted, "twice""', "two\nlines", "carriage\r\nreturn", "\\", 'back\\"slash', "", None,
             "# hash", "'", "\ttab\t", '"', "Ünï – ∑", "end\\", "\n", " ", ",", "a\rb", "null"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "location_id long, location string")
    path = new_run_dir(spark, "texts")
    write_history_csv(rows, path)
    got = {r["location_id"]: r["location"] for r in read_history_csv(spark, path, exact_text=True).collect()}
    assert got == dict(enumerate(names))


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_local_times(spark, session_zone):
    zones = ["Asia/Kolkata", "America/St_Johns", "Europe/Berlin", "UTC", "Pacific/Apia", "EST"]
    # The hours around the changes of the clock in Berlin and New York.
    seconds = [int(datetime.fromisoformat(t).timestamp()) + 3600 * h for t in
               ("2025-03-09T04:00:00Z", "2025-11-02T03:00:00Z", "2025-03-30T00:00:00Z", "2025-10-26T00:00:00Z")
               for h in range(5)]
    rows = spark.createDataFrame([(s, z) for s in seconds for z in zones], "s long, zone string")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = rows.selectExpr("s", "zone", "timestamp_seconds(s) AS t").select(
            "s", "zone", zoned_text(rows["s"].cast("timestamp"), rows["zone"]).alias("text")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in got:
        assert r["text"] == datetime.fromtimestamp(r["s"], ZoneInfo(r["zone"])).isoformat()


def test_zone_names_that_do_not_exist(spark):
    # Station and sensor made up for this test; the second entry of a sensor is ignored.
    zones = ["Asia/Dubai", "asia/dubai", "+04:00", " Asia/Dubai", "", None, "UTC+3"]
    payloads = spark.createDataFrame(
        [(i, datetime(2025, 1, 1), [(i, "x", z, [(7, "s", (1, "pm1", "u", None)), (7, "s", (2, "no2", "v", None))])])
         for i, z in enumerate(zones)],
        "station_id long, fetched_at timestamp, results array<struct<id long, name string, timezone string, "
        "sensors array<struct<id long, name string, parameter struct<id int, name string, units string, displayName string>>>>>")
    readings = spark.createDataFrame([(i, i, 7, datetime(2025, 1, 1, 9, 50), 1.0) for i in range(len(zones))],
                                     "reading_id long, station_id long, sensor_id long, measured_at timestamp, value double")
    rows = {r["location_id"]: r for r in hourly_history(hourly_values(readings, payloads)).collect()}
    assert [rows[i]["datetimeLocal"] for i in range(len(zones))] == ["2025-01-01T13:00:00+04:00"] + [None] * 6
    assert {r["parameter"] for r in rows.values()} == {"pm1"} and rows[1]["timezone"] == "asia/dubai"
