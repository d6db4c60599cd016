"""Retrains repeated over time, models from the hourly history, and the backtest of served models."""

import collections
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogwatch.operators import features
from smogwatch.plans import training
from smogwatch.session import read_table
from smogwatch.sources import tables

TIMES = ("2025-01-22 00:00:00", "2025-02-05 00:00:00", "2025-02-19 00:00:00")


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return read_table(spark, sf001, "readings")


@pytest.fixture(scope="module")
def trained(spark, readings):
    workspace = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = training.scheduled_retrains(readings, TIMES, f"{workspace}/run", workspace, n_estimators=5).collect()
    return workspace, rows


def test_each_retrain_continues_the_versions_before(spark, trained):
    workspace, rows = trained
    held = {}
    for row in sorted(rows, key=lambda r: (r.trained_at, r.station_id)):
        version, incumbent, rmse = held.get(row.station_id, (0, None, float("inf")))
        assert (row.model_version, row.incumbent_version, row.promoted) == (version + 1, incumbent, row.rmse < rmse)
        held[row.station_id] = (version + 1, *((version + 1, row.rmse) if row.promoted else (incumbent, rmse)))
    assert len({r.trained_at for r in rows}) == 3 and max(v[0] for v in held.values()) == 3
    log = spark.read.parquet(f"{workspace}/training_log")
    assert sorted(tuple(r) for r in log.select("station_id", "trained_at").collect()) == sorted(
        (r.station_id, r.trained_at) for r in rows)
    active = tables.read_snapshot(spark, f"{workspace}/model_registry").where("is_active").groupBy("model_name").count()
    assert active.count() == len(held) and active.where("count > 1").isEmpty()


def test_a_later_call_trains_nothing_again(spark, readings, trained):
    workspace, rows = trained
    runs = spark.read.parquet(f"{workspace}/runs").count()
    again = training.scheduled_retrains(readings, TIMES, f"{workspace}/again", workspace, n_estimators=5)
    assert sorted(again.collect()) == sorted(rows) and spark.read.parquet(f"{workspace}/runs").count() == runs


def test_history_models_join_the_stations_versions(spark, sf001, trained):
    workspace, rows = trained
    history = read_table(spark, sf001, "history_export")
    served = tables.read_snapshot(spark, f"{workspace}/model_registry").count()
    wide = collections.Counter()
    for r in features.history_samples(history).collect():
        wide[r.station_id, r.is_test] += 1
    found = training.train_from_history(history, f"{workspace}/history", workspace, n_estimators=3).collect()
    assert all((r.n_train, r.n_test) == (wide[r.station_id, False], wide[r.station_id, True]) for r in found)
    assert len(found) == 3 * len({s for s, test in wide if not test})
    versions = training.stored_versions(spark, workspace)
    trainings = collections.Counter(r.station_id for r in rows) + collections.Counter({r.station_id for r in found})
    assert {r[0]: r[1] for r in versions.groupBy("station_id").agg(F.max("model_version")).collect()} == trainings
    assert tables.read_snapshot(spark, f"{workspace}/model_registry").count() == served
