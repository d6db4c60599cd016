"""Shared pieces of the streaming jobs.

Every stream reads a landing folder of Parquet files (or a topic), runs with
an ``availableNow`` trigger so that each run processes what is unread and
stops, and keeps its progress in a checkpoint. Micro-batch outputs are
written to folders keyed by the batch id in overwrite mode: a batch that is
replayed after a failure rewrites the same folder, so it is never stored
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landing(spark: SparkSession, folder: str, schema: T.StructType,
                 files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet files of a landing folder, ``files_per_batch`` per micro-batch
    (None: all that have arrived)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_folder(table: str, batch_id: int) -> str:
    """Output folder of one micro-batch of a table."""
    return f"{table}/batch_id={batch_id:09d}"


def run_available(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
