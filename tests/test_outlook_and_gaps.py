"""The six-hour outlook and the filling of gaps from the hourly history, against plain Python."""

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from smogwatch import jobs
from smogwatch.plans import ingest_run, training
from smogwatch.schemas import MEASURES, ROUTING_LIMITS
from smogwatch.session import read_table


def test_outlook_uses_the_newest_complete_hours(spark, sf001):
    workspace = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    metrics = {(r.station_id, r.algorithm): r for r in training.horizon(
        read_table(spark, sf001, "history_export"), f"{workspace}/run", workspace, n_estimators=3).collect()}
    steps = collections.defaultdict(list)
    for r in jobs.six_hour_outlook(spark, sf001, workspace).collect():
        steps[r.station_id].append(r)
    hours = collections.defaultdict(list)
    for r in jobs.history_pivot(spark, sf001).orderBy("measured_at").collect():
        hours[r.station_id].append(r)
    assert steps
    for station, rows in steps.items():
        rows.sort(key=lambda r: r.step)
        best = metrics[station, rows[0].algorithm]
        assert [r.step for r in rows] == [1, 2, 3, 4, 5, 6] and best.is_best
        assert (sum(r.step_rmse ** 2 for r in rows) / 6) ** 0.5 == pytest.approx(best.rmse)
        own = hours[station]
        ends = [i for i in range(5, len(own)) if all(own[j][m] is not None for j in range(i - 5, i + 1) for m in MEASURES)]
        assert rows[0].inputs_until == own[ends[-1]].measured_at
        assert all((r.forecast_for - r.inputs_until).total_seconds() == 3600 * r.step for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gaps_are_filled_once(spark, request, which):
    folder, workspace = request.getfixturevalue(which), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    readings = read_table(spark, folder, "readings")

    def hour(row):
        return row.station_id, row.measured_at.replace(minute=0, second=0, microsecond=0)

    taken, want = {hour(r) for r in readings.select("station_id", "measured_at").collect()}, {}
    for r in jobs.history_pivot(spark, folder).collect():
        if hour(r) not in taken:
            breach = any(r[m] is not None and r[m] + 5e-5 >= ROUTING_LIMITS[m] for m in MEASURES)
            missing = any(r[m] is None for m in MEASURES)
            want[r.station_id, r.measured_at] = "anomalies" if breach else "incomplete" if missing else "processed"
    for _ in range(2):  # the second run adds nothing
        got = jobs.load_history_gaps(spark, folder, workspace).collect()
        assert len(got) == len(want) > 0 and {(r.station_id, r.measured_at): r.route for r in got} == want
        stored = ingest_run.committed(spark, workspace, "readings")
        assert stored.count() == sum(r == "processed" for r in want.values())
        assert stored.join(readings, "id").isEmpty() and stored.where(F.col("created_at").isNull()).isEmpty()
        assert ingest_run.committed(spark, workspace, "anomalies").count() == sum(r == "anomalies" for r in want.values())
