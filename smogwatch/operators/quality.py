"""Data-quality gates and snapshots over stored readings and other assets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.numeric import ratio_rounded
from smogwatch.functions.timeparse import seconds_between, utc_instant, utc_midnight
from smogwatch.schemas import MEASURES, REQUIRED_FOR_FORECAST


def complete(cols: Sequence[str] = REQUIRED_FOR_FORECAST) -> Column:
    """True when every column in ``cols`` is non-NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
    return cond


def null_rate_gate(readings: DataFrame, max_pct: float = 50.0) -> DataFrame:
    """Per station: NULL share of pm25, pm10 and pm1 (2 places) and whether it passes.

    A station fails when the rounded pm25 or pm10 share is above ``max_pct``.
    """
    agg = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(m).isNull()).alias(f"_null_{m}") for m in ("pm25", "pm10", "pm1")])
    pct = {m: ratio_rounded(F.col(f"_null_{m}"), F.col("n_rows"), 2, 100) for m in ("pm25", "pm10", "pm1")}
    out = agg.select("station_id", "n_rows", *[pct[m].alias(f"null_pct_{m}") for m in ("pm25", "pm10", "pm1")])
    passed = ~((F.col("null_pct_pm25") > max_pct) | (F.col("null_pct_pm10") > max_pct))
    return out.withColumn("passed", passed)


def table_summary(df: DataFrame, time_col: str = "measured_at") -> DataFrame:
    """Row count and newest record time of a table, in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.max(time_col).alias("latest_at"))


def last_training(training_log: DataFrame) -> DataFrame:
    """The latest training time of each station in the training log."""
    return training_log.groupBy("station_id").agg(F.max("trained_at").alias("last_trained_at"))


def retrain_gate(readings: DataFrame, training_log: DataFrame, min_rows: int = 2) -> DataFrame:
    """Per station: readings strictly after the last training, and whether enough arrived.

    The per-station table of last trainings is small; adaptive execution
    broadcasts it when its measured size allows and otherwise splits skewed
    partitions of the shuffle join.
    """
    last = last_training(training_log)
    joined = readings.select("station_id", "measured_at").join(last, on="station_id", how="left")
    new = F.col("last_trained_at").isNull() | (F.col("measured_at") > F.col("last_trained_at"))
    agg = joined.groupBy("station_id").agg(F.max("last_trained_at").alias("last_trained_at"),
                                           F.count_if(new).alias("new_rows"))
    return agg.withColumn("ready", F.col("new_rows") >= F.lit(min_rows))


def in_range(start_date: str, end_date: str, col: str = "measured_at") -> Column:
    """start 00:00 UTC <= t < (end + 1 day) 00:00 UTC; the end date is included."""
    start = utc_midnight(start_date)
    end = utc_midnight(end_date) + F.expr("INTERVAL 1 DAY")
    return (F.col(col) >= start) & (F.col(col) < end)


def range_availability(readings: DataFrame, start_date: str, end_date: str,
                       min_rows: int = 100) -> DataFrame:
    """Per station: rows in the date range, complete rows among them, and a status."""
    inr = in_range(start_date, end_date)
    agg = readings.groupBy("station_id").agg(
        F.count_if(inr).alias("rows_in_range"),
        F.count_if(inr & complete()).alias("complete_rows"))
    status = (F.when(F.col("rows_in_range") == 0, F.lit("no_data"))
              .when(F.col("complete_rows") < min_rows, F.lit("too_few"))
              .otherwise(F.lit("ready")))
    return agg.withColumn("status", status)


def require_rows_in_range(availability: DataFrame) -> None:
    """Raise when no station has any reading in the requested range."""
    total = availability.agg(F.sum("rows_in_range").alias("n")).first()["n"]
    if not total:
        raise ValueError("no readings in the requested date range")


def retrain_readiness(readings: DataFrame, training_log: DataFrame, min_new_rows: int = 2,
                      min_complete_rows: int = 100, max_null_pct: float = 50.0) -> DataFrame:
    """One decision per station: 'wait', 'invalid', 'too_few' or 'train', from one pass over the readings."""
    last = last_training(training_log)
    rows = readings.select("station_id", "measured_at", *{"pm25", "pm10", *REQUIRED_FOR_FORECAST}).join(
        last, "station_id", "left")
    new = F.col("last_trained_at").isNull() | (F.col("measured_at") > F.col("last_trained_at"))
    counts = rows.groupBy("station_id").agg(
        F.count_if(new).alias("new_rows"), F.count_if(complete()).alias("complete_rows"), F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(m).isNull()).alias(f"_null_{m}") for m in ("pm25", "pm10")])
    too_many = [ratio_rounded(F.col(f"_null_{m}"), F.col("_n"), 2, 100) > max_null_pct for m in ("pm25", "pm10")]
    joined = (counts.withColumn("gate_ready", F.col("new_rows") >= F.lit(min_new_rows))
              .withColumn("nulls_ok", ~(too_many[0] | too_many[1])))
    decision = (F.when(~F.col("gate_ready"), F.lit("wait"))
                .when(~F.col("nulls_ok"), F.lit("invalid"))
                .when(F.col("complete_rows") < min_complete_rows, F.lit("too_few"))
                .otherwise(F.lit("train")))
    return joined.select("station_id", "new_rows", "gate_ready", "nulls_ok", "complete_rows",
                         decision.alias("decision"))


def station_quality(readings: DataFrame, as_of: str, stale_after_mins: float = 120.0) -> DataFrame:
    """Per station: rows, mean NULL share of the six measures, newest reading, freshness."""
    agg = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(m).isNull()).alias(f"_null_{m}") for m in MEASURES],
        F.max("measured_at").alias("last_measured_at"))
    shares = [F.lit(100.0) * F.col(f"_null_{m}") / F.col("n_rows") for m in MEASURES]
    null_pct = shares[0]
    for s in shares[1:]:
        null_pct = null_pct + s
    fresh = seconds_between(utc_instant(as_of), F.col("last_measured_at")) / F.lit(60.0)
    out = agg.select("station_id", "n_rows", (null_pct / F.lit(float(len(MEASURES)))).alias("null_pct"),
                     "last_measured_at", fresh.alias("freshness_mins"))
    return out.withColumn("status", F.when(F.col("freshness_mins") > stale_after_mins, F.lit("stale"))
                          .otherwise(F.lit("fresh")))


def asset_quality(df: DataFrame, asset_name: str, time_col: str, as_of: Column,
                  stale_after_mins: float = 120.0) -> DataFrame:
    """One quality row for a whole table, from a single aggregate pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(cols)],
                 F.max(time_col).alias("_last"))
    shares = [F.lit(100.0) * (F.col("row_count") - F.col(f"_nn_{i}")) / F.col("row_count")
              for i in range(len(cols))]
    total = shares[0]
    for s in shares[1:]:
        total = total + s
    nonempty = F.col("row_count") > 0
    null_pct = F.when(nonempty, total / F.lit(float(len(cols))))
    fresh = F.when(nonempty, seconds_between(as_of, F.col("_last")) / F.lit(60.0))
    status = (F.when(~nonempty, F.lit("empty"))
              .when(fresh > stale_after_mins, F.lit("stale")).otherwise(F.lit("fresh")))
    return agg.select(F.lit(asset_name).alias("asset_name"), as_of.alias("checked_at"),
                      "row_count", null_pct.alias("null_pct"), fresh.alias("freshness_mins"),
                      status.alias("status"))


def quality_snapshot(assets: dict[str, tuple[DataFrame, str]], as_of: str,
                     stale_after_mins: float = 120.0) -> DataFrame:
    """Quality rows for several assets: ``{name: (dataframe, record time column)}``."""
    as_of_col = utc_instant(as_of)
    parts = [asset_quality(df, name, tcol, as_of_col, stale_after_mins)
             for name, (df, tcol) in assets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
