"""Threshold checks of stored readings against the thresholds table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.functions.timeparse import utc_date
from smogwatch.operators.series import running_counts
from smogwatch.schemas import DEFAULT_THRESHOLDS, MEASURES

EPISODE = ("first_id long, parameter string, station_id long, started_at timestamp, ended_at timestamp, "
           "n_readings long, peak_value double, severity string, is_open boolean")


def measure_levels(thresholds: DataFrame) -> DataFrame:
    """Threshold rows that name one of the six measures.

    The parameter column is unique, so this is at most six rows: a proven
    bound that makes the table safe to broadcast.
    """
    return thresholds.filter(F.col("parameter").isin(*MEASURES)).select(
        F.col("parameter").alias("failed_parameter"), "warning_level", "danger_level")


def anomaly_details(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per (reading, measure) at or above its warning or danger level."""
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("failed_parameter"),
                                         F.col(m).alias("value")) for m in MEASURES]))
    long = (readings.select("id", "station_id", "measured_at", stack.alias("m"))
            .select("id", "station_id", "measured_at", "m.failed_parameter", "m.value")
            .filter(F.col("value").isNotNull()))
    joined = long.join(F.broadcast(measure_levels(thresholds)), on="failed_parameter")
    severity = (F.when(F.col("value") >= F.col("danger_level"), F.lit("danger"))
                .when(F.col("value") >= F.col("warning_level"), F.lit("warning")))
    threshold = (F.when(F.col("value") >= F.col("danger_level"), F.col("danger_level"))
                 .when(F.col("value") >= F.col("warning_level"), F.col("warning_level")))
    return (joined.select("id", "failed_parameter", "station_id", "measured_at", "value",
                          threshold.alias("threshold"), severity.alias("severity"))
            .filter(F.col("severity").isNotNull()))


def daily_anomaly_summary(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Count and worst value of threshold crossings per station, day, parameter, severity."""
    details = anomaly_details(readings, thresholds)
    return (details.groupBy("station_id", utc_date(F.col("measured_at")).alias("day"),
                            "failed_parameter", "severity")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.max("value").alias("max_value")))


def anomaly_episodes(readings: DataFrame, thresholds: DataFrame, bucket_seconds: float | None = None) -> DataFrame:
    """Unbroken runs of readings at or above a warning or danger level, per station and measure.

    Readings follow each other by (measured_at, id); one without a value neither ends nor
    extends an episode. All readings of an episode have the same number of normal readings
    before them, so that number is its key: episodes may span any number of time buckets
    and are aggregated like any other group. An episode is open if no normal reading follows.
    """
    levels = {r[0]: (F.lit(r[1]), F.lit(r[2])) for r in measure_levels(thresholds).collect()}  # six rows at most
    if not levels:
        return readings.sparkSession.createDataFrame([], EPISODE)
    rows = readings.select("id", "station_id", "measured_at", *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in levels])
    normal = {f"{m}_normal": (F.col(m) < warning) & (F.col(m) < danger) for m, (warning, danger) in levels.items()}
    rows = running_counts(rows, ["station_id"], ["measured_at", "id"], "measured_at", normal, bucket_seconds)
    crossings = [F.when((F.col(m) >= warning) | (F.col(m) >= danger), F.struct(
        F.lit(m).alias("parameter"), F.col(m).alias("value"), (F.col(m) >= danger).alias("danger"),
        F.col(f"{m}_normal").alias("before"), F.col(f"{m}_normal_total").alias("total")))
        for m, (warning, danger) in levels.items()]
    place = F.struct("measured_at", "id")
    return (rows.select("id", "station_id", "measured_at", F.explode(F.array_compact(F.array(*crossings))).alias("c"))
            .groupBy("station_id", F.col("c.parameter").alias("parameter"), F.col("c.before").alias("_before"))
            .agg(F.min_by("id", place).alias("first_id"), F.min("measured_at").alias("started_at"),
                 F.max("measured_at").alias("ended_at"), F.count(F.lit(1)).alias("n_readings"),
                 F.max("c.value").alias("peak_value"), F.bool_or("c.danger").alias("_danger"), F.max("c.total").alias("_total"))
            .select("first_id", "parameter", "station_id", "started_at", "ended_at", "n_readings", "peak_value",
                    F.when(F.col("_danger"), F.lit("danger")).otherwise(F.lit("warning")).alias("severity"),
                    (F.col("_before") == F.col("_total")).alias("is_open")))


def default_thresholds(spark: SparkSession) -> DataFrame:
    """The default warning and danger levels as a DataFrame."""
    return spark.createDataFrame(
        list(DEFAULT_THRESHOLDS),
        "parameter string, warning_level double, danger_level double, units string")


def seed_thresholds(thresholds: DataFrame) -> DataFrame:
    """Existing thresholds plus defaults for parameters not yet present."""
    defaults = default_thresholds(thresholds.sparkSession)
    missing = defaults.join(thresholds.select("parameter"), on="parameter", how="left_anti")
    return thresholds.select("parameter", "warning_level", "danger_level", "units") \
        .unionByName(missing)
