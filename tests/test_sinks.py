"""Upserts, insert-if-absent and the topic drain are idempotent."""

import datetime as dt
import json
import tempfile
from smogwatch.sources import tables


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_upsert_by_key_overwrites_listed_columns(spark):
    path = f"{_scratch()}/t"
    first = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "k long, name string, v double")
    tables.upsert_by_key(first, path, ["k"])
    second = spark.createDataFrame([(2, "B", 20.0), (3, "c", 3.0)], "k long, name string, v double")
    out = tables.upsert_by_key(second, path, ["k"], update_cols=["v"])
    got = {r["k"]: (r["name"], r["v"]) for r in out.collect()}
    assert got == {1: ("a", 1.0), 2: ("b", 20.0), 3: ("c", 3.0)}
    again = tables.upsert_by_key(second, path, ["k"], update_cols=["v"])
    assert sorted(again.collect()) == sorted(out.collect())


def test_partition_upsert_keeps_one_row_per_key(spark):
    root = _scratch()
    day = dt.date(2025, 1, 1)
    a = spark.createDataFrame([(1, day, 1.0), (2, day, 2.0)], "station_id long, day date, v double")
    tables.upsert_partitions(a, f"{root}/daily", ["station_id", "day"], "day", f"{root}/s1")
    b = spark.createDataFrame([(1, day, 10.0)], "station_id long, day date, v double")
    out = tables.upsert_partitions(b, f"{root}/daily", ["station_id", "day"], "day", f"{root}/s2")
    got = {r["station_id"]: r["v"] for r in out.collect()}
    assert got == {1: 10.0, 2: 2.0}


def test_insert_if_absent_existing_rows_win(spark):
    path = f"{_scratch()}/t"
    tables.insert_if_absent(spark.createDataFrame([(1, "old")], "k long, v string"), path, ["k"])
    out = tables.insert_if_absent(spark.createDataFrame([(1, "new"), (2, "x")], "k long, v string"), path, ["k"])
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [(1, "old"), (2, "x")]


def _topic_rows(spark):
    # Made-up topic messages; the last one lacks its time on purpose.
    rows = []
    for i in range(10):
        topic = "processed_data" if i % 2 == 0 else "anomalies"
        body = {"measured_at": f"2025-01-01T00:00:0{i}", "station_id": 5, "pm25": float(i)}
        if i == 9:
            body.pop("measured_at")            # rejected: no time
        rows.append((i, topic, 0, i, dt.datetime(2025, 1, 1), None, json.dumps(body).encode()))
    return spark.createDataFrame(rows, "message_id long, topic string, topic_partition int, msg_offset long, "
                                       "msg_timestamp timestamp, msg_key binary, value binary")


def test_conform_fills_absent_fields(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("pm25", T.DoubleType()),
                           T.StructField("rh", T.DoubleType())])
    out = tables.conform(spark.createDataFrame([(1, 2)], "pm25 int, id int"), schema)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schema]
    assert out.first() == (2, 1.0, None)


def test_history_csv_reader_keeps_named_columns(spark):
    folder = _scratch()
    with open(f"{folder}/h.csv", "w") as f:
        f.write("location_id,sensors_id,location,datetimeUtc,datetimeLocal,timezone,latitude,longitude,"
                "parameter,units,value\n")
        f.write('7,70,"Somewhere",2025-01-01T00:00:00Z,2025-01-01T04:00:00+04:00,Asia/Dubai,1.0,2.0,pm25,ug,3.5\n')
    from smogwatch.sources import landing
    row = landing.read_history_csv(spark, folder).first()
    assert (row["location_id"], row["parameter"], row["value"]) == (7, "pm25", 3.5)


def test_history_csv_is_read_by_name(spark, tmp_path):
    from smogwatch.sources import landing
    (tmp_path / "a.csv").write_text("value,extra,parameter,datetimeUtc,location_id\n"
                                    "1.5,x,pm25,2025-01-01T00:00:00Z,7\nbad,x,pm10,2025-01-01T01:00:00Z,7\n")
    rows = landing.read_history_csv(spark, str(tmp_path)).orderBy("datetimeUtc").collect()
    assert [(r.location_id, r.parameter, r.value, r.units) for r in rows] == [(7, "pm25", 1.5, None),
                                                                              (7, "pm10", None, None)]


def test_landed_polls_name_their_station_and_repeat(spark, tmp_path):
    from smogwatch.sources import landing
    (tmp_path / "polls.json").write_text('{"results": [{"sensorsId": 3, "locationsId": 7, "value": 1.0}]}\n'
                                         '{"results": [{"sensorsId": 4, "value": 2.0}]}\n')
    first, again = (sorted(map(tuple, landing.read_latest_payloads(spark, str(tmp_path), 9).drop("results").collect()))
                    for _ in range(2))
    assert first == again
    assert {row[1] for row in first} == {7, 9}
