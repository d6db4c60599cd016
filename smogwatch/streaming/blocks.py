"""Count-window statistics on a stream of stored readings.

Per station, rows are numbered in arrival (id) order; every 60 rows close a
block. The stateful step keeps only the open block (at most 59 rows per
station) and emits the rows of each block once it is complete; the block's
statistics are then computed by the same Spark aggregate as the batch job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from smogwatch.operators.metrics import BLOCK_ROWS, block_statistics
from smogwatch.schemas import MEASURES
from smogwatch.streaming.common import batch_folder, run_available

_ROW_FIELDS = [T.StructField("id", T.LongType()), T.StructField("measured_at", T.TimestampType())] + \
    [T.StructField(m, T.DoubleType()) for m in MEASURES]

BLOCK_ROW_SCHEMA = T.StructType([T.StructField("station_id", T.LongType()),
                                 T.StructField("block_no", T.IntegerType())] + _ROW_FIELDS)

# Open-block rows kept exactly: ids, times (as the naive values pandas
# receives, in nanoseconds) and one array per measure.
STATE_SCHEMA = T.StructType(
    [T.StructField("next_block", T.IntegerType()), T.StructField("ids", T.ArrayType(T.LongType())),
     T.StructField("times", T.ArrayType(T.LongType()))]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in MEASURES])


def _rows_from_state(values) -> pd.DataFrame:
    _, ids, times, *measures = values
    df = pd.DataFrame({"id": pd.Series(list(ids), dtype="int64"),
                       "measured_at": pd.to_datetime(pd.Series(list(times), dtype="int64"))})
    for m, vals in zip(MEASURES, measures):
        df[m] = pd.Series([float("nan") if v is None else v for v in vals], dtype="float64")
    return df


def _state_from_rows(next_block: int, rows: pd.DataFrame):
    times = rows["measured_at"].astype("datetime64[ns]").astype("int64").tolist()
    measures = [[None if pd.isna(v) else float(v) for v in rows[m]] for m in MEASURES]
    return (next_block, [int(i) for i in rows["id"]], times, *measures)


def _close_blocks(block_rows: int):
    cols = ["id", "measured_at", *MEASURES]

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        station = int(key[0])
        if state.exists:
            values = state.get
            next_block, buffered = values[0], _rows_from_state(values)
        else:
            next_block, buffered = 0, None
        # Arrival order is id order; a micro-batch does not arrive sorted.
        new = pd.concat([b[cols] for b in batches], ignore_index=True).sort_values("id")
        rows = new if buffered is None or buffered.empty else pd.concat([buffered, new], ignore_index=True)
        rows = rows.reset_index(drop=True)
        block_no = next_block + np.arange(len(rows)) // block_rows
        closed = len(rows) - len(rows) % block_rows
        state.update(_state_from_rows(next_block + closed // block_rows, rows.iloc[closed:]))
        if closed:
            yield rows.assign(station_id=station, block_no=block_no).iloc[:closed][BLOCK_ROW_SCHEMA.fieldNames()]

    return step


def stream_block_metrics(readings: DataFrame, workspace: str, block_rows: int = BLOCK_ROWS) -> None:
    """Emit each station's block statistics once, when its 60th row arrives."""
    rows = readings.select("station_id", "id", "measured_at", *MEASURES)
    closed = rows.groupBy("station_id").applyInPandasWithState(
        _close_blocks(block_rows), BLOCK_ROW_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stats = block_statistics(batch, ["station_id", "block_no"])
        stats.write.mode("overwrite").parquet(batch_folder(f"{workspace}/metrics", batch_id))

    run_available(closed, f"{workspace}/checkpoint", on_batch)


def emitted_blocks(spark: SparkSession, workspace: str) -> DataFrame:
    """Every block emitted so far by the stream."""
    out = spark.read.parquet(f"{workspace}/metrics").drop("batch_id")
    return out
