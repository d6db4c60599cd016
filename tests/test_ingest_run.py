"""The ingestion run: its report against plain Python, its tables, and reruns."""

import collections
import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from smogwatch import jobs
from smogwatch.plans import ingest_run
from smogwatch.schemas import ROUTING_LIMITS
from smogwatch.session import read_table
from smogwatch.sources import tables
from smogwatch.sources.landing import read_latest_payloads

BLOCK = 5
TABLES = ("polls", "poll_errors", "readings", "anomalies", "block_metrics", "topics/raw_data", "topics/processed_data",
          "topics/anomalies")


def expected_report(polls, snapshots):
    stations = {p.poll_id: p.station_id for p in polls}
    counts, times = collections.defaultdict(collections.Counter), collections.defaultdict(list)
    for station in stations.values():
        counts[station]["n_polls"] += 1
    for row in snapshots:
        values = {m: None if row[m] is None or math.isnan(row[m]) else row[m] for m in ROUTING_LIMITS}
        breach = any(v is not None and v >= ROUTING_LIMITS[m] for m, v in values.items())
        route = "n_anomalies" if breach else "n_incomplete" if None in values.values() else "n_processed"
        counts[row.station_id][route] += 1
        if route == "n_processed":
            times[row.station_id].append(row.measured_at)
    return {s: (c["n_polls"], c["n_polls"] - c["n_processed"] - c["n_anomalies"] - c["n_incomplete"], c["n_processed"],
                c["n_anomalies"], c["n_incomplete"], c["n_processed"] // BLOCK, max(times[s], default=None))
            for s, c in counts.items()}


def sizes(spark, workspace):
    return {t: ingest_run.committed(spark, workspace, t).count() for t in TABLES}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_runs_add_up_and_reruns_add_nothing(spark, request, which):
    folder = request.getfixturevalue(which)
    polls, places = (read_table(spark, folder, t) for t in ("latest_payloads", "location_payloads"))
    workspace, middle = tempfile.mkdtemp(prefix="run-", dir="/tmp"), polls.agg(F.percentile_approx("polled_at", 0.5)).first()[0]
    ingest_run.ingest(polls.where(F.col("polled_at") < middle), places, workspace, BLOCK)
    # A run that stopped before its commit leaves a batch that nobody reads.
    read_table(spark, folder, "readings").limit(3).write.parquet(f"{workspace}/readings/batch=000002")
    report = ingest_run.ingest(polls, places, workspace, BLOCK)
    got = {r.station_id: tuple(r)[1:8] for r in report.select(
        "station_id", "n_polls", "n_no_results", "n_processed", "n_anomalies", "n_incomplete", "n_blocks", "last_reading_at").collect()}
    assert got == expected_report(polls.collect(), jobs.ingest_poll_snapshots(spark, folder).collect())
    before = sizes(spark, workspace)
    assert before["block_metrics"] == sum(r[5] for r in got.values()) > 0
    assert sorted(ingest_run.ingest(polls, places, workspace, BLOCK).collect()) == sorted(report.collect())
    assert sizes(spark, workspace) == before
    stored = ingest_run.committed(spark, workspace, "readings")
    assert stored.where("id is null or created_at is null").isEmpty()
    assert stored.select("id").distinct().count() == stored.count() == before["topics/processed_data"]


def test_payload_files_name_their_polls_or_get_stable_ids(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    value = {"sensorsId": 5, "locationsId": 9, "value": 1.5}  # made up for the test
    with open(f"{folder}/a.json", "w") as out:
        out.write(json.dumps({"poll_id": 3, "station_id": 7, "polled_at": "2025-01-02T03:04:05.000006", "results": [value]}))
        out.write("\n" + json.dumps({"results": [value]}) + "\n" + json.dumps({"results": []}) + "\n")
    rows = read_latest_payloads(spark, folder, station_id=1).orderBy("station_id").collect()
    assert [r.station_id for r in rows] == [1, 7, 9] and rows[1].poll_id == 3
    assert str(rows[1].polled_at) == "2025-01-02 03:04:05.000006"
    again = read_latest_payloads(spark, folder, station_id=1).orderBy("station_id").collect()
    assert rows == again and all(r.polled_at for r in rows)


def test_contract_fills_in_ids_and_requires_times(spark):
    from pyspark.errors import PySparkException

    from smogwatch.schemas import ANOMALIES_TABLE

    contract = tables.TableContract(ANOMALIES_TABLE)
    rows = spark.sql("select 1L as station_id, timestamp'2025-01-01' as measured_at, 2.5D as pm1 from range(5)")
    got = contract.rows(rows, 100).collect()
    assert min(r.id for r in got) >= 100 and len({r.id for r in got}) == 5
    assert got[0].severity is None and got[0].created_at is not None
    with pytest.raises(PySparkException, match="measured_at is required"):
        contract.rows(rows.drop("measured_at"), 1).collect()
