"""Column builders: AQI bands and categories, linear index, rounding, decoding."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from smogwatch.functions import aqi, numeric
from smogwatch.operators import routing

BANDED_CASES = [
    # pm25, pm10, index, category
    (3.0, None, 12, "Good"),            # 12.5 rounds to even
    (12.0, None, 50, "Good"),           # upper edge
    (12.1, None, 51, "Moderate"),       # lower edge
    (12.05, 54.5, None, None),          # both between bands
    (12.05, 30.0, 28, "Good"),          # pm10 decides alone
    (20.0, 100.0, 73, "Moderate"),      # larger of 68 and 73
    (35.5, None, 101, "Unhealthy for Sensitive Groups"),
    (500.4, 604.0, 500, "Hazardous"),   # top edge
    (500.5, 20.0, 19, "Good"),          # off-scale pm25 ignored
    (-1.0, None, None, None),           # negative has no sub-index
    (0.0, 0.0, 0, "Good"),              # zero is a valid value here
]


def test_banded_index_and_category(spark):
    df = spark.createDataFrame(BANDED_CASES, "pm25 double, pm10 double, want int, cat string")
    out = df.select("want", "cat", aqi.banded_aqi(F.col("pm25"), F.col("pm10")).alias("got"))
    out = out.withColumn("got_cat", aqi.banded_category(F.col("got"))).collect()
    for r in out:
        assert r["got"] == r["want"], r
        assert r["got_cat"] == r["cat"], r


def test_zero_counts_as_missing_for_blocks(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 30.0)], "pm25 double, pm10 double")
    got = [r[0] for r in df.select(aqi.banded_aqi(F.col("pm25"), F.col("pm10"), zero_is_missing=True)).collect()]
    assert got == [None, 28]


LINEAR_CASES = [
    (12.0, 30.0, 40, "Good"),
    (35.0, 0.0, 100, "Moderate"),
    (20.0, 100.0, 133, "Unhealthy for Sensitive Groups"),
    (200.0, 0.0, 500, "Hazardous"),
    (-1.0, -3.0, -2, "Good"),
    (None, 3.0, None, None),
]


def test_linear_index(spark):
    df = spark.createDataFrame(LINEAR_CASES, "a double, b double, want int, cat string")
    out = df.select("want", "cat", aqi.linear_aqi(F.col("a"), F.col("b")).alias("got"))
    for r in out.withColumn("got_cat", aqi.linear_category(F.col("got"))).collect():
        assert (r["got"], r["got_cat"]) == (r["want"], r["cat"])


def test_exact_mean_rounds_half_away_from_zero(spark):
    # Means whose fifth decimal is exactly 5: 0.00005 -> 0.0001, -0.00005 -> -0.0001.
    rows = [(1, 0.0001), (1, 0.0), (2, -0.0001), (2, 0.0), (3, 2.675), (3, 2.675)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = dict(df.groupBy("g").agg(numeric.exact_mean_rounded(F.col("x")).alias("m")).collect())
    assert got == {1: 0.0001, 2: -0.0001, 3: 2.675}


def test_ratio_rounded(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (1, 4000), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(numeric.ratio_rounded(F.col("a"), F.col("b"), 2, 100)).collect()]
    assert got == [12.5, 33.33, 0.03, 0.0]


def _messages(spark, values):
    rows = [(i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "message_id long, value binary")


BASE = {"measured_at": "2025-01-01T00:00:00", "station_id": 7,
        "pm1": 1, "pm10": 1, "pm25": 1, "rh": 1, "temperature": 1, "pm003": 1}


def _with(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_routing_cases(spark):
    # Messages are made up for the test, including the truncated and corrupted ones.
    cases = [
        (_with(), "processed"),
        (_with(pm25=39.99), "processed"),
        (_with(pm25=40), "anomalies"),
        (_with(rh=None), "incomplete"),
        (_with(rh=..., pm10=30), "anomalies"),
        ('{"measured_at": "2025-01-01T00:00:00", "pm25": 1', "incomplete"),  # truncated
        (_with(pm25="50"), "incomplete"),                                      # mistyped
        (_with().replace('"pm25": 1', '"pm25": NaN'), "incomplete"),
    ]
    df = _messages(spark, [c[0] for c in cases]).withColumn("topic", F.lit("raw_data"))
    routed = {r["message_id"]: r["route"] for r in routing.route_raw_messages(df).collect()}
    assert [routed[i] for i in range(len(cases))] == [c[1] for c in cases]


def test_malformed_reasons(spark):
    # Deliberately broken messages, made up for the test.
    values = ["not json", _with(measured_at=...), _with(station_id="7"), _with(pm25="5"),
              _with(pm25=None), _with()]
    df = _messages(spark, values).withColumn("topic", F.lit("raw_data"))
    got = {r["message_id"]: r["reason"] for r in routing.malformed_messages(df).collect()}
    assert got == {0: "not_json", 1: "no_time", 2: "no_station", 3: "bad_measure"}


@pytest.mark.parametrize("text,ok", [("2025-01-01T00:00:00", True), ("2025-01-01T00:00:00.123456", True),
                                     ("2025-01-01T00:00:00.1234567", False), ("2025-01-01T00:00:00Z", False)])
def test_iso_pattern(spark, text, ok):
    from smogwatch.functions.timeparse import parse_iso_utc
    got = spark.range(1).select(parse_iso_utc(F.lit(text)).alias("t")).first()["t"]
    assert (got is not None) == ok
