"""Continuous forecasting with reconciliation against the next actual reading.

A stateful step per station keeps the last five complete readings and the
windows still waiting for their actual. For every arriving reading (in id
order) it first settles pending windows whose actual this reading is, then,
if the reading is complete, forms a new six-reading window. Each micro-batch
scores its new windows with the production models current at that moment
(the registry is re-read every batch, so a newly promoted version is picked
up), stores them, and joins the settled windows with their stored scores to
emit each reconciled prediction exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from smogwatch.functions.timeparse import utc_date
from smogwatch.operators import monitor
from smogwatch.plans.serving import PREDICTION_COLUMNS, score_windows
from smogwatch.schemas import LOOKBACK, MEASURES, lag_feature_names
from smogwatch.sources.tables import path_exists
from smogwatch.streaming.common import batch_folder, run_available

FEATURES = lag_feature_names()

EVENT_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("station_id", T.LongType()),
     T.StructField("input_id", T.LongType()), T.StructField("inputs_until", T.TimestampType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("actual_id", T.LongType()), T.StructField("measured_at", T.TimestampType()),
       T.StructField("pm25_actual", T.DoubleType()), T.StructField("pm10_actual", T.DoubleType())])

STATE_SCHEMA = T.StructType(
    [T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in MEASURES]
    + [T.StructField("pending_ids", T.ArrayType(T.LongType())),
       T.StructField("pending_times", T.ArrayType(T.LongType()))])


def _windows_and_matches(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One station's step: new windows, and earlier ones whose actual has arrived."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values("id", ignore_index=True)
    ids, values = rows["id"].to_numpy(), rows[list(MEASURES)].to_numpy(dtype=float)
    times = rows["measured_at"].astype("datetime64[ns]").astype("int64").to_numpy()
    has_actual = rows[["pm25", "pm10"]].notna().all(axis=1).to_numpy()
    complete = has_actual & rows["pm1"].notna().to_numpy()

    recent_ids, recent_times, waiting = [], [], []
    recent = np.empty((0, len(MEASURES)))
    if state.exists:
        recent_ids, recent_times, *measures, pending_ids, pending_times = state.get
        recent = np.array(measures, dtype=float).T.reshape(-1, len(MEASURES))
        waiting = list(zip(pending_times, pending_ids))
        heapify(waiting)
    # The reading that ends each new window: all complete ones after the first few.
    ends = complete & (len(recent) + np.cumsum(complete) >= LOOKBACK)

    # Windows wait in order of time until a later arrival is also later in time.
    settled = []
    for at, (row_id, time) in enumerate(zip(ids.tolist(), times.tolist())):
        while has_actual[at] and waiting and waiting[0][0] < time:
            settled.append((*heappop(waiting), at))
        if ends[at]:
            heappush(waiting, (time, row_id))

    series = np.concatenate([recent, values[complete]])
    last = slice(max(0, len(series) - LOOKBACK + 1), None)
    state.update(((list(recent_ids) + ids[complete].tolist())[last],
                  (list(recent_times) + times[complete].tolist())[last],
                  *[[None if np.isnan(v) else v for v in m] for m in series[last].T.tolist()],
                  [i for _, i in waiting], [t for t, _ in waiting]))
    if ends.any() or settled:
        yield _events(int(key[0]), ids[ends], times[ends], _lags(series), settled, rows, times)


def _lags(series: np.ndarray) -> np.ndarray:
    """One row per window of ``LOOKBACK`` readings: all measures of the oldest, then of the next."""
    if len(series) < LOOKBACK:
        return np.empty((0, LOOKBACK * series.shape[1]))
    windows = np.lib.stride_tricks.sliding_window_view(series, LOOKBACK, axis=0)
    return windows.transpose(0, 2, 1).reshape(len(windows), -1)


def _events(station, window_ids, window_times, lags, settled, rows, times) -> pd.DataFrame:
    """New windows, then settled ones with the reading that settled them."""
    n, at = len(window_ids), [s[2] for s in settled]
    actual = rows.iloc[at]
    none = [None] * n
    # Times and ids travel as exact integers; a float column would round them.
    out = {"kind": ["window"] * n + ["match"] * len(at), "station_id": station,
           "input_id": window_ids.tolist() + [s[1] for s in settled],
           "inputs_until": pd.to_datetime(pd.Series(window_times.tolist() + [s[0] for s in settled], dtype="int64")),
           "actual_id": pd.Series(none + actual["id"].tolist(), dtype="Int64"),
           "measured_at": pd.to_datetime(pd.Series(none + times[at].tolist(), dtype="Int64"), unit="ns")}
    for measure in ("pm25", "pm10"):
        out[f"{measure}_actual"] = pd.Series(none + actual[measure].tolist(), dtype="float64")
    features = pd.DataFrame(lags, columns=FEATURES).reindex(range(n + len(at)))
    return pd.concat([pd.DataFrame(out), features], axis=1)[EVENT_SCHEMA.fieldNames()]


def stream_predict_reconcile(readings: DataFrame, workspace: str, production_fn) -> None:
    """Forecast every new window and emit it reconciled once its actual arrives.

    ``production_fn(spark)`` returns the current production model rows
    (with ``model_version``); it is called for every micro-batch.
    """
    rows = readings.select("station_id", "id", "measured_at", *MEASURES)
    events = rows.groupBy("station_id").applyInPandasWithState(
        _windows_and_matches, EVENT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    scored_table = f"{workspace}/scored_windows"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        windows = batch.filter(F.col("kind") == "window").select(
            "station_id", "input_id", "inputs_until", *FEATURES)
        scored = score_windows(windows, production_fn(spark))
        # Stored by window day: only the folders of the days that settled windows
        # come from are listed and read, however long the stream has run.
        scored = scored.withColumn("day", utc_date(F.col("inputs_until"))).withColumn("batch_id", F.lit(batch_id))
        (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(scored_table))
        matches = batch.filter(F.col("kind") == "match").select(
            "station_id", "input_id", utc_date(F.col("inputs_until")).alias("day"), "actual_id",
            "measured_at", "pm25_actual", "pm10_actual")
        days = [f"{scored_table}/day={row.day}" for row in matches.select("day").distinct().collect()]
        days = [folder for folder in days if path_exists(spark, folder)]
        stored = (spark.read.schema(scored.schema).option("basePath", scored_table).parquet(*days)
                  if days else scored.where("false"))
        joined = stored.drop("batch_id").join(matches, ["station_id", "input_id", "day"])
        out = monitor.error_columns(joined).select(*PREDICTION_COLUMNS)
        out.write.mode("overwrite").parquet(batch_folder(f"{workspace}/predictions", batch_id))
        batch.unpersist()

    run_available(events, f"{workspace}/checkpoint", on_batch)


def reconciled_predictions(spark: SparkSession, workspace: str) -> DataFrame:
    """Every reconciled prediction emitted so far."""
    return spark.read.parquet(f"{workspace}/predictions").select(*PREDICTION_COLUMNS)
