"""Checkpointed drain of the processed and anomaly topics into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.plans.ingest import DRAIN_TARGETS, DRAINED_COLUMNS, decode_drained
from smogwatch.schemas import MEASURES
from smogwatch.streaming.common import batch_folder, run_available


def stream_drain(messages: DataFrame, workspace: str) -> None:
    """Each trigger stores the unread messages: accepted rows to the readings
    or anomalies table, a count of rejected ones to a rejects table."""
    decoded = decode_drained(messages)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = batch.filter("accepted")
        for table in DRAIN_TARGETS.values():
            (rows.filter(F.col("target") == table)
             .select("id", "message_id", "target", "station_id", "measured_at", *MEASURES)
             .write.mode("overwrite").parquet(batch_folder(f"{workspace}/{table}", batch_id)))
        (batch.filter(~F.col("accepted")).groupBy("topic").agg(F.count(F.lit(1)).alias("rejected"))
         .write.mode("overwrite").parquet(batch_folder(f"{workspace}/rejected", batch_id)))
        batch.unpersist()

    run_available(decoded, f"{workspace}/checkpoint", on_batch)


def drained_rows(spark: SparkSession, workspace: str) -> DataFrame:
    """Rows stored so far in the readings and anomalies tables."""
    parts = [spark.read.parquet(f"{workspace}/{t}").select(*DRAINED_COLUMNS) for t in DRAIN_TARGETS.values()]
    return parts[0].unionByName(parts[1])
