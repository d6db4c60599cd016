"""Streams over landing folders built here: restarts lose and repeat nothing,
and results equal the batch jobs for in-order arrival."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from smogwatch.operators import metrics, routing
from smogwatch.streaming import blocks, common, route

T0 = dt.datetime(2025, 1, 1)
READING_SCHEMA = ("id long, station_id long, measured_at timestamp, pm1 double, pm10 double, "
                  "pm25 double, rh double, temperature double, pm003 double")


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files in id order, one append per file."""
    n = df.count()
    size = n // parts + 1
    for i in range(parts):
        df.filter((F.col("_k") >= i * size) & (F.col("_k") < (i + 1) * size)).drop("_k") \
            .coalesce(1).write.mode("append").parquet(folder)


def test_block_stream_with_restart_equals_batch(spark):
    rows = [(i, i % 2, T0 + dt.timedelta(minutes=i), float(i % 7), 2.0, float(i % 13), 50.0, 10.0, None)
            for i in range(250)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    ws = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keyed = df.withColumn("_k", F.col("id"))
    _land(keyed.filter("_k < 120"), f"{ws}/landing", 2)
    blocks.stream_block_metrics(common.read_landing(spark, f"{ws}/landing", df.schema), ws)
    _land(keyed.filter("_k >= 120").withColumn("_k", F.col("_k") - 120), f"{ws}/landing", 3)
    blocks.stream_block_metrics(common.read_landing(spark, f"{ws}/landing", df.schema), ws)
    blocks.stream_block_metrics(common.read_landing(spark, f"{ws}/landing", df.schema), ws)
    got = blocks.emitted_blocks(spark, ws)
    want = metrics.block_metrics(df)
    assert got.count() == 4   # 125 rows per station: two full blocks each
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_route_stream_with_restart_equals_batch(spark):
    # Messages are made up for the test; one is truncated and one has a string measure.
    bodies = []
    for i in range(40):
        b = {"measured_at": f"2025-01-01T00:{i:02d}:00", "station_id": i % 3,
             "pm1": 1, "pm10": 1, "pm25": 10 * (i % 6), "rh": 1, "temperature": 1, "pm003": 1}
        bodies.append(json.dumps(b))
    bodies[5] = bodies[5][:20]
    bodies[7] = bodies[7].replace('"pm1": 1', '"pm1": "1"')
    msgs = spark.createDataFrame(
        [(i, "raw_data", 0, i, T0, None, v.encode()) for i, v in enumerate(bodies)],
        "message_id long, topic string, topic_partition int, msg_offset long, msg_timestamp timestamp, "
        "msg_key binary, value binary")
    ws = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keyed = msgs.withColumn("_k", F.col("message_id"))
    _land(keyed.filter("_k < 20"), f"{ws}/landing", 2)
    route.stream_route(common.read_landing(spark, f"{ws}/landing", msgs.schema), ws)
    _land(keyed.filter("_k >= 20").withColumn("_k", F.col("_k") - 20), f"{ws}/landing", 2)
    route.stream_route(common.read_landing(spark, f"{ws}/landing", msgs.schema), ws)
    got = route.routed_rows(spark, ws)
    assert got.count() == 40 and got.select("message_id").distinct().count() == 40
    assert sorted(got.collect()) == sorted(routing.route_raw_messages(msgs).collect())
    published = spark.read.parquet(f"{ws}/topics/processed_data").count() + \
        spark.read.parquet(f"{ws}/topics/anomalies").count()
    assert published == got.filter(F.col("route") != "incomplete").count()
