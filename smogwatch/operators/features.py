"""Supervised samples and serving inputs built from lagged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.operators.daily import history_pivot
from smogwatch.operators.quality import complete
from smogwatch.operators.series import newest_rows, sequence_rows, with_lags
from smogwatch.schemas import LOOKBACK, MEASURES, lag_feature_names
from smogwatch.session import checkpointed

TEST_FRACTION_DENOMINATOR = 5  # the last ceil(s / 5) = ceil(0.2 * s) samples are test
NEXT_STEP_TARGETS = ("pm25_t_plus_1", "pm10_t_plus_1")
HORIZON = 6
HORIZON_TARGETS = tuple(f"pm25_t_plus_{h}" for h in range(1, HORIZON + 1))


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings with pm1, pm10 and pm25 all present (repeats stay)."""
    return readings.filter(complete())


def _no_nulls(cols) -> F.Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
    return cond


def chronological_split(samples: DataFrame, keys, order, time_col: str = "measured_at") -> DataFrame:
    """Mark the last ceil(0.2 * s) samples of each series (in ``order``) as test.

    Only keys and order columns are numbered, to find the last training sample of each
    series; samples are then compared with it. Rows that agree in ``order`` with that one
    are counted as training samples too.
    """
    place = checkpointed(samples.select(*keys, *order))
    ranked = sequence_rows(place, keys, order, time_col=time_col, seq_col="_r", total_col="_s")
    n_test = F.ceil(F.col("_s") / F.lit(TEST_FRACTION_DENOMINATOR))
    # One row for each series with training samples.
    cuts = ranked.where(F.col("_r") == F.col("_s") - n_test).select(*keys, F.struct(*order).alias("_cut"))
    return (samples.join(cuts, list(keys), "left")
            .withColumn("is_test", F.coalesce(F.struct(*order) > F.col("_cut"), F.lit(True))).drop("_cut"))


def lagged_samples(rows: DataFrame, order, lookback: int = LOOKBACK) -> DataFrame:
    """Samples for next-step forecasting from all rows of each station, in ``order``.

    Row i of a station's n rows gives a sample for 7 <= i <= n - 1: the measures of the
    six rows before it as features, its own pm25 and pm10 as targets. Samples with a NULL
    feature or target are dropped; the last ceil(0.2 * s) remaining ones are the test split.
    """
    numbered = sequence_rows(rows, ["station_id"], order, total_col="_n")
    lagged = with_lags(numbered, ["station_id"], MEASURES, lookback)
    feats = lag_feature_names(lookback)
    samples = (lagged.filter((F.col("seq") >= lookback + 1) & (F.col("seq") <= F.col("_n") - 1))
               .select("station_id", *reversed(order), *feats,
                       F.col("pm25").alias(NEXT_STEP_TARGETS[0]),
                       F.col("pm10").alias(NEXT_STEP_TARGETS[1]))
               .filter(_no_nulls([*feats, *NEXT_STEP_TARGETS])))
    return chronological_split(samples, ["station_id"], order)


def next_step_samples(readings: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Next-step samples from stored readings that have pm1, pm10 and pm25."""
    rows = complete_readings(readings).select("station_id", "id", "measured_at", *MEASURES)
    return lagged_samples(rows, ["measured_at", "id"], lookback)


def history_samples(history_export: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Next-step samples from the hourly history, incomplete hours included."""
    return lagged_samples(history_pivot(history_export), ["measured_at"], lookback)


def horizon_samples(history_export: DataFrame, lookback: int = LOOKBACK,
                    horizon: int = HORIZON) -> DataFrame:
    """Six-step pm25 samples from the pivoted hourly history (next row = next step)."""
    wide = history_pivot(history_export)
    numbered = sequence_rows(wide, ["station_id"], ["measured_at"], total_col="_n")
    leads = {f"pm25_t_plus_{h}": ("pm25", h - 1) for h in range(2, horizon + 1)}
    lagged = with_lags(numbered, ["station_id"], MEASURES, lookback, leads=leads)
    feats = lag_feature_names(lookback)
    targets = [f"pm25_t_plus_{h}" for h in range(1, horizon + 1)]
    samples = (lagged.withColumn("pm25_t_plus_1", F.col("pm25"))
               .filter((F.col("seq") >= lookback + 1) & (F.col("seq") <= F.col("_n") - horizon))
               .select("station_id", "measured_at", *feats, *targets)
               .filter(_no_nulls([*feats, *targets])))
    return chronological_split(samples, ["station_id"], ["measured_at"])


def serving_features(readings: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Each station's newest six complete readings as one row of 36 inputs."""
    rows = complete_readings(readings).select("station_id", "id", "measured_at", *MEASURES)
    newest = newest_rows(rows, ["station_id"], [F.col("measured_at").desc(), F.col("id").desc()],
                         lookback, "_rank")
    aggs = [F.count(F.lit(1)).alias("_k"),
            F.max_by(F.struct("id", "measured_at"), F.struct("measured_at", "id")).alias("_last")]
    for k in range(lookback, 0, -1):
        for m in MEASURES:
            aggs.append(F.max(F.when(F.col("_rank") == k, F.col(m))).alias(f"{m}_t_minus_{k}"))
    wide = newest.groupBy("station_id").agg(*aggs)
    return (wide.filter(F.col("_k") == lookback)
            .select("station_id", F.col("_last.id").alias("input_id"),
                    F.col("_last.measured_at").alias("inputs_until"), *lag_feature_names(lookback)))


def _windows(rows: DataFrame, order, lookback: int) -> DataFrame:
    """The last ``lookback`` rows up to each row as features, the row itself as the newest."""
    numbered = sequence_rows(rows, ["station_id"], order)
    lagged = with_lags(numbered, ["station_id"], MEASURES, lookback - 1,
                       name=lambda c, k: f"{c}_t_minus_{k + 1}")
    return lagged.withColumns({f"{m}_t_minus_1": F.col(m) for m in MEASURES}).filter(F.col("seq") >= lookback)


def serving_feature_replay(readings: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Every window of six consecutive complete readings, newest row last."""
    rows = complete_readings(readings).select("station_id", "id", "measured_at", *MEASURES)
    return (_windows(rows, ["measured_at", "id"], lookback)
            .select("station_id", F.col("id").alias("input_id"),
                    F.col("measured_at").alias("inputs_until"), *lag_feature_names(lookback)))


def newest_history_window(history_export: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Each station's newest six consecutive rows of the hourly history that have every measure."""
    feats = lag_feature_names(lookback)
    windows = _windows(history_pivot(history_export), ["measured_at"], lookback).dropna(subset=feats)
    newest = windows.groupBy("station_id").agg(F.max_by(F.struct("measured_at", *feats), "measured_at").alias("w"))
    return newest.select("station_id", F.col("w.measured_at").alias("inputs_until"), *[f"w.{f}" for f in feats])
