"""Daily metrics that are restated when late values arrive, with every published version kept.

A run takes place at each 00:00 UTC and publishes the days for which new values came in.
Runs that are due are computed together: a value's run follows from its times alone, so
running totals over the runs give all their versions in one job, after a night as after
a month of standstill.

Tables of the workspace: ``versions`` (every published version with its totals),
``daily_metrics`` (the newest version of each day) and ``commits`` (the last finished run
of each batch). Only batches with a commit count, so a call that stops halfway is repeated
by the next one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.functions.timeparse import utc_date, utc_midnight
from smogwatch.operators.daily import DAILY_COLUMNS, TOTALS, measure_totals, usable_values, with_daily_means
from smogwatch.plans.ingest_run import committed
from smogwatch.session import materialize
from smogwatch.sources import tables

KEYS = ["station_id", "day"]
FIGURES = [*DAILY_COLUMNS.values(), "aqi", "aqi_category"]
VERSIONS = ("station_id long, day date, version int, published_at timestamp, n_new long, "
            + ", ".join(f"{c} double" for c in DAILY_COLUMNS.values()) + ", aqi int, aqi_category string")


def midnight(day: Column) -> Column:
    """00:00 UTC of a date, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def restate_days(parameter_readings: DataFrame, workspace: str, until: date | None = None) -> DataFrame:
    """Carry out the runs after the last finished one, up to 00:00 UTC of ``until``.

    A value enters at the first run later than its ``received_at``, but not before its own
    day has ended. Without ``until`` the runs go on until every value has entered. Days
    without new values are left alone. Returns ``published_versions``.
    """
    spark = parameter_readings.sparkSession
    finished = tables.read_snapshot(spark, f"{workspace}/commits")
    batch = (tables.snapshot_versions(spark, f"{workspace}/commits") or [0])[-1] + 1
    received, measured = F.col("received_at"), F.col("measured_at")
    if finished is not None:
        last = utc_midnight(str(finished.first()["run"]))
        parameter_readings = parameter_readings.where((received >= last) | (measured >= last))
    if until is not None:
        end = utc_midnight(str(until))
        parameter_readings = parameter_readings.where((received < end) & (measured < end))

    run = F.date_add(F.greatest(utc_date(received), "day"), 1)
    entered = materialize(
        usable_values(parameter_readings, "received_at").groupBy(*KEYS, run.alias("run"))
        .agg(F.count(F.lit(1)).alias("n_new"), *measure_totals()).withColumn("version", F.lit(1)),
        f"{workspace}/staging/entered/batch={batch:06d}")
    span = entered.agg(F.min("day").alias("first_day"), F.max("run").alias("run")).first()
    if span["run"] is None:
        return published_versions(spark, workspace)

    steps = entered
    if finished is not None:
        # The newest version of a day goes first: its number and totals are carried on.
        held = committed(spark, workspace, "versions").where(F.col("day") >= F.lit(span["first_day"]))
        newest = held.groupBy(*KEYS).agg(F.max_by(F.struct("version", *TOTALS), "version").alias("_v"))
        steps = entered.unionByName(newest.select(*KEYS, "_v.*"), allowMissingColumns=True)
    so_far = Window.partitionBy(*KEYS).orderBy(F.col("run").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = steps.withColumns({c: F.sum(c).over(so_far) for c in ("version", *TOTALS)}).where(F.col("run").isNotNull())
    versions = materialize(
        with_daily_means(totals).select(*KEYS, F.col("version").cast("int").alias("version"),
                                        midnight(F.col("run")).alias("published_at"), "n_new", *FIGURES, *TOTALS),
        f"{workspace}/versions/batch={batch:06d}")

    current = versions.groupBy(*KEYS).agg(F.max_by(F.struct(*FIGURES, "published_at"), "version").alias("_v"))
    tables.upsert_partitions(current.select(*KEYS, "_v.*").withColumnRenamed("published_at", "computed_at"),
                             f"{workspace}/daily_metrics", KEYS, "day", f"{workspace}/staging/daily/batch={batch:06d}")
    spark.range(1).select(F.lit(until or span["run"]).alias("run")).write.mode("overwrite").parquet(
        f"{workspace}/commits/v={batch:06d}")
    return published_versions(spark, workspace)


def published_versions(spark: SparkSession, workspace: str) -> DataFrame:
    """Every published version; ``is_current`` marks the newest one of a station's day."""
    versions = committed(spark, workspace, "versions")
    if versions is None:
        versions = spark.createDataFrame([], VERSIONS)
    newest = F.max("version").over(Window.partitionBy(*KEYS))
    return versions.select(*KEYS, "version", "published_at", "n_new", *FIGURES,
                           (F.col("version") == newest).alias("is_current"))
