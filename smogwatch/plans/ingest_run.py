"""The whole ingestion as one run that commits to several tables at once.

Landed payloads become wide readings, which are published, routed, stored and
summarised in blocks. A run writes a numbered batch to every table and topic and
then one line to ``commits``; only batches with such a line count. A run that stops
halfway leaves no trace for readers, and the next one overwrites its batch. Polls
that an earlier run committed are left out, so a rerun adds nothing.

Tables of the workspace: ``polls`` (each poll and what became of it), ``poll_errors``,
``readings``, ``anomalies``, ``block_metrics`` and ``open_readings`` (those that wait for
their block to fill up), and the folders under ``topics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smogwatch.functions.numeric import nan_to_null, round_half_away
from smogwatch.operators import payloads, routing
from smogwatch.operators.daily import history_pivot
from smogwatch.operators.metrics import BLOCK_ROWS, block_statistics
from smogwatch.operators.series import sequence_rows, time_bucket
from smogwatch.plans.ingest import ANOMALY_TOPIC, PROCESSED_TOPIC, RAW_TOPIC, reading_json
from smogwatch.schemas import ANOMALIES_TABLE, MEASURES, READINGS_TABLE
from smogwatch.session import materialize
from smogwatch.sources import tables, topics

POLLS = "poll_id long, station_id long, measured_at timestamp, route string"
WIDE = "poll_id long, station_id long, measured_at timestamp, " + ", ".join(f"{m} double" for m in MEASURES)
NO_RESULTS = "no_results"


def committed(spark: SparkSession, workspace: str, table: str, schema=None) -> DataFrame | None:
    """The committed rows of a table with their ``batch``; None if there are none."""
    versions = tables.snapshot_versions(spark, f"{workspace}/commits")
    if not versions:
        return None
    reader = spark.read.option("basePath", f"{workspace}/{table}")
    return (reader.schema(schema) if schema else reader).parquet(
        *[f"{workspace}/{table}/batch={v:06d}" for v in versions])


def ingest(latest_payloads: DataFrame, location_payloads: DataFrame, workspace: str,
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Load the polls that the workspace doesn't hold yet; returns ``ingest_report``.

    A poll with results becomes one wide reading. Those routed ``processed`` and
    ``anomalies`` are published and stored; ``incomplete`` ones are only counted. Per
    station, processed readings fill blocks in the order of time; readings that arrive
    after their block was written go to the next one.
    """
    spark = latest_payloads.sparkSession
    versions = tables.snapshot_versions(spark, f"{workspace}/commits")
    batch = (versions[-1] if versions else 0) + 1
    held = committed(spark, workspace, "polls", POLLS)
    if held is not None:
        latest_payloads = latest_payloads.join(held.select("poll_id"), "poll_id", "left_anti")
    fresh = materialize(payloads.distinct_polls(latest_payloads), f"{workspace}/staging/polls/batch={batch:06d}")

    def write(rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").parquet(f"{workspace}/{table}/batch={batch:06d}")

    wide = payloads.poll_snapshots(fresh, location_payloads).withColumns({m: nan_to_null(F.col(m)) for m in MEASURES})
    found = Observation("ingest")  # counts taken while the rows are written
    routed = routing.route_readings(wide).observe(found, F.count(F.lit(1)).alias("readings"))
    routed = materialize(routed, f"{workspace}/staging/readings/batch={batch:06d}")
    errors = payloads.empty_polls(fresh)
    if not found.get["readings"] and errors.isEmpty():
        return ingest_report(spark, workspace)
    write(errors, "poll_errors")
    write(routed.select("poll_id", "station_id", "measured_at", "route").unionByName(
        errors.select("poll_id", "station_id", F.col("polled_at").alias("measured_at"), F.lit(NO_RESULTS).alias("route"))),
        "polls")

    processed, anomalies = (routed.where(F.col("route") == r) for r in ("processed", "anomalies"))
    for topic, rows in ((RAW_TOPIC, routed), (PROCESSED_TOPIC, processed), (ANOMALY_TOPIC, anomalies)):
        write(topics.as_records(reading_json(rows), topic, key_col="key"), f"topics/{topic}")
    for table, schema, rows in (("readings", READINGS_TABLE, processed), ("anomalies", ANOMALIES_TABLE, anomalies)):
        stored = committed(spark, workspace, table)
        write(tables.TableContract(schema).rows(rows, 1 if stored is None else tables.next_id(stored)), table)

    waiting, blocks = spark.createDataFrame([], WIDE), committed(spark, workspace, "block_metrics")
    if versions:
        waiting = spark.read.schema(WIDE).parquet(f"{workspace}/open_readings/batch={versions[-1]:06d}")
    rows = materialize(waiting.unionByName(processed.select(*waiting.columns)), f"{workspace}/staging/open/batch={batch:06d}")
    rows = sequence_rows(rows, ["station_id"], ["measured_at", "poll_id"], total_col="_n")
    whole = F.col("seq") <= F.col("_n") - F.col("_n") % block_rows
    full = block_statistics(rows.where(whole).withColumn("block_no", F.floor((F.col("seq") - 1) / block_rows).cast("int")),
                            ["station_id", "block_no"])
    if blocks is not None:
        so_far = blocks.groupBy("station_id").agg(F.count(F.lit(1)).cast("int").alias("_so_far"))
        full = full.join(so_far, "station_id", "left").withColumn(
            "block_no", F.col("block_no") + F.coalesce("_so_far", F.lit(0))).drop("_so_far")
    write(full, "block_metrics")
    write(rows.where(~whole).select(*waiting.columns), "open_readings")
    spark.range(batch, batch + 1).write.mode("overwrite").parquet(f"{workspace}/commits/v={batch:06d}")
    return ingest_report(spark, workspace)


REPORT = ("station_id long, n_polls long, n_no_results long, n_processed long, n_anomalies long, n_incomplete long, "
          "n_blocks long, last_reading_at timestamp, aqi int, aqi_category string")


def ingest_report(spark: SparkSession, workspace: str) -> DataFrame:
    """Per station, what became of its polls so far and the index of its newest complete block."""
    polls = committed(spark, workspace, "polls", POLLS)
    if polls is None:
        return spark.createDataFrame([], REPORT)
    counts = {"n_no_results": NO_RESULTS, "n_processed": "processed", "n_anomalies": "anomalies", "n_incomplete": "incomplete"}
    report = polls.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_polls"), *[F.count_if(F.col("route") == r).alias(c) for c, r in counts.items()],
        F.max(F.when(F.col("route") == "processed", F.col("measured_at"))).alias("last_reading_at"))
    blocks = committed(spark, workspace, "block_metrics").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.max_by(F.struct("aqi", "aqi_category"), "block_no").alias("newest"))
    return report.join(blocks, "station_id", "left").select(
        "station_id", "n_polls", *counts, F.coalesce("n_blocks", F.lit(0)).alias("n_blocks"), "last_reading_at",
        "newest.aqi", "newest.aqi_category")


def load_history_gaps(history_export: DataFrame, readings: DataFrame, workspace: str) -> DataFrame:
    """Fill hours without any reading from the exported hourly history.

    A row of the history is loaded if its station has no reading in the same UTC hour,
    neither in ``readings`` nor loaded before. Routes are those of readings, judged on
    measures rounded to 4 places: ``processed`` rows go to the ``readings`` table of the
    workspace, ``anomalies`` to its ``anomalies`` table, ``incomplete`` ones only to
    ``loaded``. One commit covers all of them. Returns every row loaded so far.
    """
    spark = readings.sparkSession
    versions, loaded = tables.snapshot_versions(spark, f"{workspace}/commits"), committed(spark, workspace, "loaded")
    batch = (versions[-1] if versions else 0) + 1
    hour = time_bucket(F.col("measured_at"), 3600).alias("_hour")
    taken = readings.select("station_id", hour)
    if loaded is not None:
        taken = taken.unionByName(loaded.select("station_id", hour))
    rows = history_pivot(history_export).withColumns({m: F.when(~F.isnan(m), F.col(m)) for m in MEASURES})
    rows = rows.withColumn("_hour", hour).join(taken.distinct(), ["station_id", "_hour"], "left_anti").drop("_hour")
    rounded = routing.route_readings(rows.select(
        "station_id", "measured_at", *[round_half_away(F.col(m), 4).alias(m) for m in MEASURES], F.struct(*MEASURES).alias("_own")))
    found = materialize(rounded.select("station_id", "measured_at", "_own.*", "route"), f"{workspace}/loaded/batch={batch:06d}")
    if found.isEmpty():
        return spark.createDataFrame([], found.schema) if loaded is None else loaded.select(*found.columns)
    for table, schema, route in (("readings", READINGS_TABLE, "processed"), ("anomalies", ANOMALIES_TABLE, "anomalies")):
        stored = [readings] if table == "readings" else []
        before = committed(spark, workspace, table)
        first = max([1, *[tables.next_id(t) for t in [*stored, *([before] if before is not None else [])]]])
        tables.TableContract(schema).rows(found.where(F.col("route") == route), first).write.mode("overwrite").parquet(
            f"{workspace}/{table}/batch={batch:06d}")
    spark.range(batch, batch + 1).write.mode("overwrite").parquet(f"{workspace}/commits/v={batch:06d}")
    return committed(spark, workspace, "loaded").select(*found.columns)
