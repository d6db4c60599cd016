"""Count-window statistics on a stream that keeps late readings apart.

Readings arrive in id order. One is late if an earlier arrival of its station has
a newer time; it enters no block and goes to a table of its own. Every 60 others
close a block.

Each micro-batch is worked on with the batch operators, so a busy station's share
is spread over many tasks. Between batches a snapshot keeps what they have to know
of each station: its newest time, its number of blocks, the readings of the open
block (fewer than 60) and how many late ones came since the last block. A replayed
batch starts from the same snapshot and overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.operators.metrics import BLOCK_ROWS, block_statistics
from smogwatch.operators.series import running_counts, running_max_before
from smogwatch.schemas import MEASURES, READING_COLUMNS
from smogwatch.session import materialize
from smogwatch.streaming.common import batch_folder, run_available

OPEN = ("station_id long, newest timestamp, n_blocks long, n_late long, "
        "open array<struct<id: long, measured_at: timestamp, " + ", ".join(f"{m}: double" for m in MEASURES) + ">>")


def _work_on(batch: DataFrame, before: DataFrame, folder, block_rows: int) -> None:
    """Split late readings off, close blocks, and write both and the next snapshot."""
    # Arrival is a count; read as microseconds it can be cut into buckets like time.
    arrived = batch.select(*READING_COLUMNS, F.timestamp_micros("id").alias("_at"))
    arrived = running_max_before(arrived, ["station_id"], ["_at"], "_at", "measured_at", "_max")
    known = before.select("station_id", "newest")
    arrived = (arrived.join(known, "station_id", "left")
               .withColumn("_late", F.coalesce(F.col("measured_at") < F.greatest("_max", "newest"), F.lit(False)))
               .drop("_max", "newest"))
    waiting = before.select("station_id", F.explode("open").alias("r")).select(
        "station_id", "r.*", F.timestamp_micros("r.id").alias("_at"), F.lit(False).alias("_late"))
    rows = running_counts(waiting.unionByName(arrived), ["station_id"], ["_at"], "_at", {"_kept": ~F.col("_late")})
    # A late reading belongs to the block that is open when it arrives.
    block = F.floor((F.col("_kept") - F.when(F.col("_late"), 0).otherwise(1)) / block_rows)
    rows = materialize(rows.withColumn("_block", block), folder("numbered"))
    rows.where("_late").select(*READING_COLUMNS).write.mode("overwrite").parquet(folder("late"))

    whole = F.col("_block") < F.floor(F.col("_kept_total") / block_rows)
    earlier = before.select("station_id", "n_blocks", F.col("n_late").alias("_waiting"))
    late = rows.where("_late").groupBy("station_id", "_block").agg(F.count(F.lit(1)).alias("n_late"))
    blocks = block_statistics(rows.where(~F.col("_late") & whole), ["station_id", "_block"])
    blocks = (blocks.join(late, ["station_id", "_block"], "left").join(earlier, "station_id", "left")
              .fillna(0, ["n_late", "n_blocks", "_waiting"])
              .withColumn("n_late", F.col("n_late") + F.when(F.col("_block") == 0, F.col("_waiting")).otherwise(0))
              .withColumn("block_no", (F.col("_block") + F.col("n_blocks")).cast("int")))
    names = [c for c in blocks.columns if c not in ("block_no", "n_blocks", "_waiting", "_block", "n_late", "station_id")]
    blocks.select("station_id", "block_no", *names, "n_late").write.mode("overwrite").parquet(folder("metrics"))

    reading = F.struct("id", "measured_at", *MEASURES)
    now = rows.groupBy("station_id").agg(
        F.max(F.when(~F.col("_late"), F.col("measured_at"))).alias("_newest"),
        F.floor(F.max("_kept_total") / block_rows).alias("_closed"),
        F.count_if(F.col("_late") & ~whole).alias("_late"),
        F.collect_list(F.when(~F.col("_late") & ~whole, reading)).alias("_open"))
    after = before.join(now, "station_id", "full").select(
        "station_id", F.greatest("newest", "_newest").alias("newest"),
        (F.coalesce("n_blocks", F.lit(0)) + F.coalesce("_closed", F.lit(0))).alias("n_blocks"),
        (F.coalesce("_late", F.lit(0)) + F.when(F.coalesce("_closed", F.lit(0)) == 0, F.coalesce("n_late", F.lit(0)))
         .otherwise(0)).alias("n_late"), F.coalesce("_open", "open").alias("open"))
    after.write.mode("overwrite").parquet(folder("open"))


def stream_block_metrics_late(readings: DataFrame, workspace: str, block_rows: int = BLOCK_ROWS) -> None:
    """Write each block's statistics once, when its last reading arrives, and late readings apart.

    ``n_late`` of a block counts the late readings that arrived since the block before it.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(OPEN).parquet(batch_folder(f"{workspace}/open", batch_id - 1)) if batch_id
                  else spark.createDataFrame([], OPEN))
        _work_on(batch, before, lambda table: batch_folder(f"{workspace}/{table}", batch_id), block_rows)

    run_available(readings, f"{workspace}/checkpoint", on_batch)


def emitted_blocks(spark: SparkSession, workspace: str) -> DataFrame:
    """Every block emitted so far."""
    return spark.read.parquet(f"{workspace}/metrics").drop("batch_id")


def late_readings(spark: SparkSession, workspace: str) -> DataFrame:
    """Every late reading so far."""
    return spark.read.parquet(f"{workspace}/late").drop("batch_id")
