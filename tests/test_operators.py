"""Edge cases of the operators on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from smogwatch.operators import (anomalies, daily, features, metrics, payloads, quality,
                                 registry, series)

T0 = dt.datetime(2025, 1, 1)
READING_SCHEMA = ("id long, station_id long, measured_at timestamp, pm1 double, pm10 double, "
                  "pm25 double, rh double, temperature double, pm003 double")


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def series_rows(n, station=1, pm25=lambda i: float(i), start_id=0):
    return [(start_id + i, station, T0 + dt.timedelta(minutes=10 * i), 1.0, 2.0, pm25(i), 50.0, 10.0, 100.0)
            for i in range(n)]


def test_block_statistics_population_std(spark):
    df = readings(spark, series_rows(60, pm25=lambda i: float(i + 1)))
    r = metrics.block_metrics(df).first()
    assert (r["min_pm25"], r["max_pm25"], r["mean_pm25"], r["std_pm25"]) == (1.0, 60.0, 30.5, 17.3181)
    assert r["aqi"] == 90 and r["std_pm1"] == 0.0


@pytest.mark.parametrize("n,blocks", [(59, 0), (60, 1), (119, 1), (120, 2)])
def test_complete_blocks_only(spark, n, blocks):
    assert metrics.block_metrics(readings(spark, series_rows(n))).count() == blocks


def test_all_null_measure_gives_null_statistics(spark):
    rows = [(i, 1, T0 + dt.timedelta(minutes=i), None, 2.0, 3.0, 4.0, 5.0, 6.0) for i in range(60)]
    r = metrics.block_metrics(readings(spark, rows)).first()
    assert r["min_pm1"] is None and r["mean_pm1"] is None and r["std_pm1"] is None


def test_sequence_rows_matches_a_plain_window(spark):
    # Many equal timestamps, several stations, tiny buckets: numbering must
    # equal row_number over the whole station.
    rows = [(i, i % 3, T0 + dt.timedelta(seconds=(i * 7) % 50), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
            for i in range(300)]
    df = readings(spark, rows)
    got = series.sequence_rows(df, ["station_id"], ["measured_at", "id"], bucket_seconds=3)
    w = Window.partitionBy("station_id").orderBy("measured_at", "id")
    want = df.withColumn("want", F.row_number().over(w))
    bad = got.join(want, ["id"]).filter(F.col("seq") != F.col("want")).count()
    assert bad == 0


def test_lags_cross_chunk_boundaries(spark):
    df = readings(spark, series_rows(50)).withColumn("seq", F.col("id") + 1)
    got = series.with_lags(df, ["station_id"], ["pm25"], 6, chunk_rows=7)
    rows = {r["id"]: r for r in got.collect()}
    for i in range(50):
        for k in range(1, 7):
            want = float(i - k) if i - k >= 0 else None
            assert rows[i][f"pm25_t_minus_{k}"] == want


def test_next_step_samples_counts_and_layout(spark):
    df = readings(spark, series_rows(100))
    s = features.next_step_samples(df).orderBy("measured_at").collect()
    assert len(s) == 93
    assert sum(r["is_test"] for r in s) == 19
    first = s[0]
    assert first["pm25_t_minus_6"] == 0.0 and first["pm25_t_minus_1"] == 5.0 and first["pm25_t_plus_1"] == 6.0
    # No feature comes from the target's row or later.
    for r in s:
        assert r["pm25_t_minus_1"] < r["pm25_t_plus_1"]


def test_horizon_samples_counts(spark):
    rows = []
    for i in range(100):
        t = (T0 + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M:%SZ")
        for p, v in (("pm1", 1.0), ("pm10", 2.0), ("pm25", float(i)), ("relativehumidity", 3.0),
                     ("temperature", 4.0), ("um003", 5.0)):
            rows.append((1, t, p, v))
    hist = spark.createDataFrame(rows, "location_id long, datetimeUtc string, parameter string, value double")
    s = features.horizon_samples(hist).orderBy("measured_at").collect()
    assert len(s) == 88 and sum(r["is_test"] for r in s) == 18
    assert s[0]["pm25_t_plus_1"] == 6.0 and s[0]["pm25_t_plus_6"] == 11.0


def test_serving_features_need_six_complete_rows(spark):
    rows = series_rows(5) + [(99, 1, T0 + dt.timedelta(days=1), None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    assert features.serving_features(readings(spark, rows)).count() == 0
    rows = series_rows(8)
    r = features.serving_features(readings(spark, rows)).first()
    assert r["input_id"] == 7 and r["pm25_t_minus_1"] == 7.0 and r["pm25_t_minus_6"] == 2.0


def test_gate_counts_only_rows_after_training(spark):
    df = readings(spark, series_rows(3))
    log = spark.createDataFrame([(1, 1, T0 + dt.timedelta(minutes=10), 5)],
                                "id long, station_id long, trained_at timestamp, rows_used long")
    r = quality.retrain_gate(df, log).first()
    assert r["new_rows"] == 1 and not r["ready"]


@pytest.mark.parametrize("nulls,passed", [(2, True), (3, False)])
def test_null_rate_gate(spark, nulls, passed):
    rows = [(i, 1, T0, None, 1.0, None if i < nulls else 1.0, 1.0, 1.0, 1.0) for i in range(4)]
    r = quality.null_rate_gate(readings(spark, rows)).first()
    assert r["passed"] == passed and r["null_pct_pm1"] == 100.0


def test_range_includes_the_whole_end_date(spark):
    rows = [(1, 1, dt.datetime(2025, 1, 31, 23, 59, 59, 999999), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (2, 1, dt.datetime(2025, 2, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    r = quality.range_availability(readings(spark, rows), "2025-01-05", "2025-01-31").first()
    assert r["rows_in_range"] == 1 and r["status"] == "too_few"


def test_anomaly_levels(spark):
    rows = [(i, 1, T0, None, None, v, None, None, None) for i, v in enumerate([14.0, 15.0, 35.0])]
    th = anomalies.default_thresholds(spark)
    got = {r["id"]: (r["severity"], r["threshold"]) for r in anomalies.anomaly_details(readings(spark, rows), th).collect()}
    assert got == {1: ("warning", 15.0), 2: ("danger", 35.0)}


def test_seed_thresholds_keeps_existing_levels(spark):
    existing = spark.createDataFrame([("pm25", 1.0, 2.0, None), ("no2", 3.0, 4.0, "x")],
                                     "parameter string, warning_level double, danger_level double, units string")
    once = anomalies.seed_thresholds(existing)
    twice = anomalies.seed_thresholds(once)
    got = {r["parameter"]: r["warning_level"] for r in twice.collect()}
    assert once.count() == twice.count() == 7 and got["pm25"] == 1.0 and got["pm10"] == 45.0


def test_promotion_walk(spark):
    versions = spark.createDataFrame([("m", v, r) for v, r in [(1, 5.0), (2, 6.0), (3, 5.0), (4, 4.0)]],
                                     "model_name string, model_version int, rmse double")
    got = {r["model_version"]: r for r in registry.promote_alias(versions).collect()}
    assert [got[v]["promoted"] for v in (1, 2, 3, 4)] == [True, False, False, True]
    assert [got[v]["incumbent_version"] for v in (1, 2, 3, 4)] == [None, 1, 1, 1]
    assert [got[v]["stage"] for v in (1, 2, 3, 4)] == ["Archived"] * 3 + ["Production"]


def test_best_run_ties_go_to_algorithm_order(spark):
    runs = spark.createDataFrame([
        ("a", "e", "m", 1, "gradient_boosting", T0, "FINISHED", 1.0, 1.0),
        ("b", "e", "m", 1, "random_forest", T0, "FINISHED", 1.0, 2.0),
        ("c", "e", "m", 1, "linear", T0, "FAILED", None, None),
    ], "run_id string, experiment string, model_name string, training_id long, algorithm string, "
       "started_at timestamp, status string, rmse double, mae double")
    assert registry.select_best_runs(runs).first()["algorithm"] == "random_forest"


def test_payload_resolution(spark):
    loc = spark.createDataFrame(
        [(1, T0, [(1, "s", "UTC", [(10, "x", (1, "pm25", "u", None)), (11, "y", (2, "no2", "u", None))])])],
        "station_id long, fetched_at timestamp, results array<struct<id:long,name:string,timezone:string,"
        "sensors:array<struct<id:long,name:string,parameter:struct<id:int,name:string,units:string,displayName:string>>>>>")
    latest = spark.createDataFrame([
        (100, 1, T0, [(0, 10, 5.0, ("2025-01-01T00:00:00Z", None)), (None, 10, 6.0, None),
                      (99, None, 1.0, None), (11, None, 2.0, None), (10, None, None, None)]),
        (101, 1, T0, []),
    ], "poll_id long, station_id long, polled_at timestamp, results array<struct<sensorsId:long,"
       "sensorId:long,value:double,datetime:struct<utc:string,local:string>>>")
    resolved = payloads.resolve_sensor_values(latest, loc).orderBy("pos").collect()
    assert [(r["pos"], r["sensor_id"], r["value"]) for r in resolved] == [(1, 10, 5.0), (2, 10, 6.0)]
    bad = {(r["poll_id"], r["pos"]): r["reason"] for r in payloads.unresolved_payload_entries(latest, loc).collect()}
    assert bad == {(100, 3): "unknown_sensor", (100, 4): "unmapped_parameter", (100, 5): "null_value",
                   (101, 0): "no_results"}
    snap = payloads.poll_snapshots(latest, loc).collect()
    assert len(snap) == 1 and snap[0]["pm25"] == 6.0   # the last usable entry wins


def test_daily_means_count_copies_once(spark):
    rows = [(1, 1, 1, "pm25", T0, 10.0, T0), (1, 1, 1, "pm25", T0, 10.0, T0), (2, 1, 1, "pm25", T0, 20.0, T0),
            (3, 1, 1, "PM25", T0, 1.0, T0)]
    df = spark.createDataFrame(rows, "reading_id long, station_id long, sensor_id long, parameter string, "
                                     "measured_at timestamp, value double, received_at timestamp")
    means = {r["parameter"]: (r["avg_value"], r["n_values"]) for r in daily.daily_parameter_means(df).collect()}
    assert means == {"pm25": (15.0, 2), "PM25": (1.0, 1)}
    wide = daily.daily_metrics(df).first()
    assert wide["avg_pm25"] == 15.0 and wide["aqi"] == 57


def test_repeated_readings_treat_null_as_equal(spark):
    rows = [(1, 1, T0, None, 1.0, 1.0, 1.0, 1.0, 1.0), (2, 1, T0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
            (3, 1, T0, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    got = [(r["id"], r["kept_id"]) for r in metrics.repeated_readings(readings(spark, rows)).collect()]
    assert got == [(2, 1)]


def test_results_do_not_depend_on_partitioning(spark):
    rows = [r for s in range(3) for r in series_rows(130, station=s, start_id=1000 * s)]
    df = readings(spark, rows)
    a = sorted(metrics.block_metrics(df.repartition(1)).collect())
    b = sorted(metrics.block_metrics(df.repartition(7, "id")).collect())
    assert a == b



def test_bucket_width_follows_the_densest_series(spark):
    # Station 1: 100 rows over 99 s; station 2: 10 rows over 99 s.
    rows = [(i, 1, T0 + dt.timedelta(seconds=i * 99 / 99.0), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(100)]
    rows += [(1000 + i, 2, T0 + dt.timedelta(seconds=i * 11), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(10)]
    df = readings(spark, rows)
    assert series.auto_bucket_seconds(df, ["station_id"], "measured_at", rows_per_bucket=10) == 10


def test_stray_times_leave_buckets_bounded(spark):
    times = [dt.datetime(1970, 1, 2), dt.datetime(2262, 1, 1)]
    times += [T0 + dt.timedelta(seconds=7 * i) for i in range(600)]
    df = readings(spark, [(i, 1, t, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i, t in enumerate(times)])
    width = series.auto_bucket_seconds(df, ["station_id"], "measured_at", rows_per_bucket=50)
    sizes = df.groupBy(series.time_bucket(F.col("measured_at"), width)).count()
    assert 25 <= sizes.agg(F.max("count")).first()[0] <= 50
    numbered = series.sequence_rows(df, ["station_id"], ["measured_at", "id"], bucket_seconds=width)
    order = sorted(range(len(times)), key=lambda i: times[i])
    assert {r.id: r.seq for r in numbered.collect()} == {i: n for n, i in enumerate(order, 1)}


def test_table_summary_and_time_order(spark):
    df = readings(spark, series_rows(30)[::-1])
    s = quality.table_summary(df).first()
    assert s["row_count"] == 30 and s["latest_at"] == T0 + dt.timedelta(minutes=290)
    ordered = series.time_ordered(df, ["station_id"], partitions=3)
    ids = [r["id"] for r in ordered.collect()]
    assert ids == sorted(ids)
