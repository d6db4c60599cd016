"""Laws the model jobs must satisfy on the landed tables."""

import math

from pyspark.sql import functions as F

from smogwatch import jobs
from smogwatch.functions.aqi import linear_aqi, linear_category


def _check_candidates(rows):
    by_station = {}
    for r in rows:
        assert r["rmse"] >= r["mae"] >= 0
        assert r["n_train"] > 0
        by_station.setdefault(r["station_id"], []).append(r)
    for station, rs in by_station.items():
        assert sum(r["is_best"] for r in rs) == 1, station
        best = [r for r in rs if r["is_best"]][0]
        assert best["rmse"] == min(r["rmse"] for r in rs)
        assert {r["algorithm"] for r in rs} == {"linear", "random_forest", "gradient_boosting"}


def test_retrain_candidates(spark, sf001):
    rows = jobs.retrain_models(spark, sf001).collect()
    _check_candidates(rows)
    trained = {r["station_id"] for r in jobs.retrain_readiness(spark, sf001).collect() if r["decision"] == "train"}
    assert {r["station_id"] for r in rows} == trained
    for r in rows:   # the test split is the last ceil(0.2 s) samples
        s = r["n_train"] + r["n_test"]
        assert r["n_test"] == math.ceil(s / 5)


def test_backfill_and_horizon_candidates(spark, sf001):
    _check_candidates(jobs.backfill_models(spark, sf001).collect())
    _check_candidates(jobs.horizon_forecast(spark, sf001).collect())


def test_tree_diagnostics(spark, sf001):
    for fn, count in ((jobs.fit_forest_forecaster, "n_trees"), (jobs.fit_boosted_forecaster, "n_stages")):
        for r in fn(spark, sf001).collect():
            assert r[count] == 100
            assert 0 <= r["train_rmse"] <= r["baseline_rmse"] + 1e-9
            assert r["test_rmse"] is None or r["test_rmse"] >= 0


def test_replayed_predictions_follow_their_laws(spark, sf001):
    df = jobs.predict_and_reconcile(spark, sf001)
    bad = df.filter(
        (F.abs(F.col("pm25_error") - F.abs(F.col("pm25_predicted") - F.col("pm25_actual"))) > 1e-12)
        | (F.col("measured_at") <= F.col("inputs_until"))
        | ~F.col("aqi_predicted").eqNullSafe(linear_aqi(F.col("pm25_predicted"), F.col("pm10_predicted")))
        | ~F.col("aqi_category").eqNullSafe(linear_category(F.col("aqi_predicted"))))
    assert df.count() > 0 and bad.count() == 0
    assert df.select("input_id").distinct().count() == df.count()


def test_nowcast_uses_the_newest_complete_window(spark, sf001):
    now = {r["station_id"]: r for r in jobs.station_nowcast(spark, sf001).collect()}
    windows = {r["station_id"]: r for r in jobs.serving_features(spark, sf001).collect()}
    assert now and all(now[s]["inputs_until"] == windows[s]["inputs_until"] for s in now)
    for s, r in now.items():
        # A prediction is missing exactly when one of the window's inputs is.
        has_gap = any(v is None for k, v in windows[s].asDict().items() if "_t_minus_" in k)
        assert r["model_version"] is not None
        assert (r["pm25_predicted"] is None) == has_gap and (r["pm10_predicted"] is None) == has_gap
