"""Continuous routing of raw reading messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.operators import routing
from smogwatch.plans.ingest import ANOMALY_TOPIC, PROCESSED_TOPIC, reading_json
from smogwatch.schemas import MEASURES
from smogwatch.sources import topics
from smogwatch.streaming.common import batch_folder, run_available

ROUTED_COLUMNS = ("message_id", "station_id", "measured_at", *MEASURES, "route")


def newest_per_station(routed: DataFrame) -> DataFrame:
    """Newest routed row per station by (measured_at, message_id)."""
    w = Window.partitionBy("station_id").orderBy(F.col("measured_at").desc(), F.col("message_id").desc())
    valid = routed.filter(F.col("station_id").isNotNull() & F.col("measured_at").isNotNull())
    return valid.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def stream_route(messages: DataFrame, workspace: str, limits=routing.ROUTING_LIMITS,
                 latest_only: bool = False) -> None:
    """Route a stream of topic messages; every micro-batch is written once to
    the routed table and, for processed and anomaly rows, to topic folders.

    Uses the same column expressions as the batch routing, so batch and
    stream agree row for row. Late messages are routed like any other. With
    ``latest_only`` each micro-batch keeps only each station's newest
    message, as a scheduled consumer that routes one reading per run does.
    """
    routed = routing.route_raw_messages(messages, limits)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if latest_only:
            batch = newest_per_station(batch)
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(batch_folder(f"{workspace}/routed", batch_id))
        for route, topic in (("processed", PROCESSED_TOPIC), ("anomalies", ANOMALY_TOPIC)):
            rows = batch.filter(F.col("route") == route)
            records = topics.as_records(reading_json(rows), topic, key_col="key")
            records.write.mode("overwrite").parquet(
                batch_folder(topics.topic_folder(f"{workspace}/topics", topic), batch_id))
        batch.unpersist()

    run_available(routed, f"{workspace}/checkpoint", on_batch)


def routed_rows(spark: SparkSession, workspace: str) -> DataFrame:
    """Every message routed so far."""
    return spark.read.parquet(f"{workspace}/routed").select(*ROUTED_COLUMNS)
