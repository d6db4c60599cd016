"""Training pipelines: scheduled retrain, date-range backfill and six-hour horizon.

Each pipeline builds its samples once (written to the run folder, which also
cuts the lineage), fits the three candidate algorithms per station and scores
the test split with the common scorer. What outlives a run goes to the
workspace: logged runs, their models, registered versions with the one in
production, and audit rows. A later training in the same workspace registers
the next versions and is promoted only where it has a lower error.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.timeparse import utc_instant
from smogwatch.operators import audit, features, learners, quality, registry, tree_fits
from smogwatch.schemas import LOOKBACK, lag_feature_names
from smogwatch.session import materialize
from smogwatch.sources import tables

ALGORITHMS = ("linear", "random_forest", "gradient_boosting")
FEATURES = tuple(lag_feature_names())

STORED_MODEL = T.StructType([*learners.TREE_SCHEMA.fields, T.StructField("run_id", T.StringType()),
                             T.StructField("training", T.StringType())])

EXPERIMENTS = {
    "next_hour": {"prefix": "pm_next_hour_", "targets": features.NEXT_STEP_TARGETS},
    "backfill": {"prefix": "pm_backfill_", "targets": features.NEXT_STEP_TARGETS},
    "horizon_6h": {"prefix": "pm25_six_hour_", "targets": features.HORIZON_TARGETS},
}


def fit_candidates(samples: DataFrame, targets: Sequence[str], run_dir: str, workspace: str, training: str,
                   algorithms: Sequence[str] = ALGORITHMS, n_estimators: int | None = None) -> DataFrame:
    """Models of every algorithm per station, stored in the workspace under their run ids, one row per tree."""
    binned, models = tree_fits.bin_samples(samples, FEATURES, targets, work_dir=f"{run_dir}/fits"), None
    for algorithm in algorithms:
        if algorithm == "linear":
            fitted = learners.by_tree(learners.fit_linear(samples.filter(~F.col("is_test")), FEATURES, targets))
        else:
            fitted = tree_fits.grow_trees(binned, algorithm, n_estimators)
        models = fitted if models is None else models.unionByName(fitted)
    # One write fits them all: tasks of one algorithm fill the cores that the last ones of another leave idle.
    return materialize(models.withColumn("run_id", _run_id(training)), f"{workspace}/models/training={training}")


def _run_id(training: str) -> Column:
    return F.concat_ws("-", F.lit(training), "station_id", "algorithm")


def score_with_truth(samples: DataFrame, models: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Predictions of samples beside their true values (``_y_<target>``) and ``is_test``."""
    truth = [f"_y_{t}" for t in targets]
    inputs = samples.select("station_id", "measured_at", "is_test", *FEATURES,
                            *[F.col(t).alias(y) for t, y in zip(targets, truth)])
    return learners.score(inputs, models, FEATURES, targets, ["station_id", "measured_at", "is_test", *truth])


def evaluate(samples: DataFrame, models: DataFrame, targets: Sequence[str]) -> DataFrame:
    """n_train, n_test, pooled test RMSE and MAE, and is_best per (station, algorithm)."""
    scored = score_with_truth(samples.filter("is_test"), models, targets)
    m = regression_metrics(scored, ["station_id", "algorithm"], [(t, f"_y_{t}") for t in targets]) \
        .withColumnRenamed("n_rows", "n_test")
    n_train = samples.groupBy("station_id").agg(F.count_if(~F.col("is_test")).alias("n_train"))
    algos = models.select("station_id", "algorithm").distinct()
    out = (algos.join(n_train, "station_id").join(m, ["station_id", "algorithm"], "left")
           .withColumn("n_test", F.coalesce("n_test", F.lit(0)).cast("long")))
    w = Window.partitionBy("station_id")
    mine = F.struct(F.col("rmse").isNull(), "rmse", registry.algorithm_rank())
    return out.withColumn("is_best", mine == F.min(mine).over(w)).select(
        "station_id", "algorithm", "n_train", "n_test", "rmse", "mae", "is_best")


def fit_diagnostics(samples: DataFrame, models: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Per (station, target): sample counts, RMSE on both splits, and the training
    RMSE of always predicting the training mean."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("p"), F.col(f"_y_{t}").alias("y")) for t in targets]))
    rows = score_with_truth(samples, models, targets).select("station_id", "is_test", pairs.alias("_"))
    error = (F.col("_.p") - F.col("_.y")) ** 2

    def rmse(split):
        return F.round(F.sqrt(F.avg(F.when(split, error))), 9)

    train = ~F.col("is_test")
    return rows.groupBy("station_id", F.col("_.target").alias("target")).agg(
        F.count_if(train).alias("n_train"), rmse(train).alias("train_rmse"), rmse(~train).alias("test_rmse"),
        F.round(F.stddev_pop(F.when(train, F.col("_.y"))), 9).alias("baseline_rmse"))


def regression_metrics(scored: DataFrame, keys: Sequence[str],
                       pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """RMSE and MAE pooled over every (prediction, truth) pair of columns:
    one square root of the mean of all squared errors, per group."""
    sq = sum(F.coalesce((F.col(p) - F.col(y)) ** 2, F.lit(0.0)) for p, y in pairs)
    ab = sum(F.coalesce(F.abs(F.col(p) - F.col(y)), F.lit(0.0)) for p, y in pairs)
    n = sum(F.count(F.col(p) - F.col(y)) for p, y in pairs)
    agg = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(sq).alias("_sq"),
                                    F.sum(ab).alias("_ab"), n.alias("_n"))
    return agg.select(*keys, "n_rows", F.sqrt(F.col("_sq") / F.col("_n")).alias("rmse"),
                      (F.col("_ab") / F.col("_n")).alias("mae"))


def record_runs(metrics: DataFrame, experiment: str, workspace: str, training: str,
                params: dict[str, str], started_at: Column | None = None) -> None:
    """Log every candidate of a training as a run: parameters, metrics and where its model is."""
    pmap = F.create_map(*[x for k, v in params.items() for x in (F.lit(k), F.lit(v))],
                        F.lit("model"), F.col("algorithm"),
                        F.lit("train_rows"), F.col("n_train").cast("string"),
                        F.lit("test_rows"), F.col("n_test").cast("string"),
                        F.lit("artifact"), F.lit(f"{workspace}/models/training={training}"))
    runs = metrics.select(
        _run_id(training).alias("run_id"), F.lit(experiment).alias("experiment"),
        F.concat(F.lit(EXPERIMENTS[experiment]["prefix"]), "station_id").alias("model_name"),
        F.xxhash64(F.lit(training), "station_id").alias("training_id"), "algorithm",
        (F.current_timestamp() if started_at is None else started_at).alias("started_at"),
        F.when(F.col("rmse").isNotNull(), F.lit("FINISHED")).otherwise(F.lit("FAILED")).alias("status"),
        "rmse", "mae", pmap.alias("params"), "station_id")
    tables.append_rows(runs, f"{workspace}/runs")


def register_and_promote(spark: SparkSession, workspace: str, experiment: str, sync_served: bool) -> DataFrame:
    """Number the winners of all trainings so far, decide which is in production,
    and (for served models) bring the registry table up to date."""
    runs = spark.read.parquet(f"{workspace}/runs")
    versions = registry.register_model_versions(
        registry.select_best_runs(runs.filter(F.col("experiment") == experiment)))
    promotion = registry.promote_alias(versions)
    decided = (versions.join(promotion.drop("rmse"), ["model_name", "model_version"])
               .join(runs.select("run_id", "station_id"), "run_id"))
    decided = tables.upsert_by_key(decided, f"{workspace}/versions/{experiment}", ["model_name", "model_version"])
    if sync_served:
        rows = registry.registry_rows(versions, promotion, experiment)
        tables.upsert_by_key(rows, f"{workspace}/model_registry", ["run_id"])
    return decided


def stored_versions(spark: SparkSession, workspace: str, experiment: str = "next_hour") -> DataFrame | None:
    """Every registered version of an experiment's models, or None if there is none yet."""
    return tables.read_snapshot(spark, f"{workspace}/versions/{experiment}")


def production_models(spark: SparkSession, workspace: str, experiment: str = "next_hour",
                      as_of: Column | None = None) -> DataFrame | None:
    """Model rows of each station's production version, tagged with the version;
    None if the workspace has no versions yet.

    With ``as_of``, the versions that were in production right after the trainings of that time.
    """
    versions = stored_versions(spark, workspace, experiment)
    if versions is None:
        return None
    if as_of is None:
        production = versions.filter("is_production")
    else:  # the newest promoted version holds production
        production = versions.filter(F.col("promoted") & (F.col("trained_at") <= as_of)).groupBy("model_name").agg(
            F.max_by(F.struct("run_id", "model_version"), "model_version").alias("v")).select("v.*")
    production = production.select(
        F.substring_index("run_id", "-", 1).alias("training"), "run_id",
        F.col("model_version").cast("string").alias("model_version"))
    # The training is the folder a model lies in: other trainings are not read.
    models = spark.read.option("basePath", f"{workspace}/models").schema(STORED_MODEL).parquet(f"{workspace}/models")
    return models.join(production, ["training", "run_id"]).drop("training", "run_id")


def _train(samples: DataFrame, experiment: str, run_dir: str, workspace: str, n_estimators: int | None,
           params: dict[str, str], sync_served: bool = False, trained_at: Column | None = None) -> DataFrame:
    """Fit, evaluate, log and register the candidates; returns their metrics."""
    targets = EXPERIMENTS[experiment]["targets"]
    samples = materialize(samples, f"{run_dir}/samples")
    training = uuid.uuid4().hex
    models = fit_candidates(samples, targets, run_dir, workspace, training, n_estimators=n_estimators)
    metrics = materialize(evaluate(samples, models, targets), f"{run_dir}/metrics")
    record_runs(metrics, experiment, workspace, training, {"lookback": str(LOOKBACK), **params}, trained_at)
    register_and_promote(samples.sparkSession, workspace, experiment, sync_served)
    return metrics


def retrain(readings: DataFrame, training_log: DataFrame | None, run_dir: str, workspace: str | None = None,
            n_estimators: int | None = None, trained_at: Column | None = None) -> DataFrame:
    """Scheduled retrain of stations whose decision is 'train'; returns the metrics.

    Trainings logged in the workspace count as well as those of ``training_log``. With
    ``trained_at`` the retrain takes place at that time: later readings are not seen, and
    runs, versions and log rows carry it. Without it the time is now.
    """
    workspace, spark = workspace or run_dir, readings.sparkSession
    if trained_at is not None:
        readings = readings.where(F.col("measured_at") <= trained_at)
    own_log, logs = f"{workspace}/training_log", [] if training_log is None else [training_log]
    if tables.path_exists(spark, own_log):
        logs.append(spark.read.parquet(own_log))
    log = spark.createDataFrame([], "station_id long, trained_at timestamp")
    for part in logs:
        log = log.unionByName(part.select("station_id", "trained_at"))
    decisions = materialize(quality.retrain_readiness(readings, log), f"{run_dir}/decisions")
    trained = decisions.filter(F.col("decision") == "train").select("station_id")
    selected = readings.join(trained, "station_id", "left_semi")
    metrics = _train(features.next_step_samples(selected), "next_hour", run_dir, workspace, n_estimators,
                     {"targets": "pm25_t+1,pm10_t+1", "data_source": "table"}, True, trained_at)
    fitted = decisions.join(metrics, "station_id", "left_semi")
    tables.append_rows(audit.training_rows(readings, fitted, trained_at), own_log)
    return metrics


def scheduled_retrains(readings: DataFrame, times: Sequence[str], run_dir: str, workspace: str | None = None,
                       n_estimators: int | None = None) -> DataFrame:
    """Run the scheduled retrain at each of ``times`` ('YYYY-MM-DD HH:MM:SS', UTC, ascending).

    Each run continues the versions, promotions and log that earlier ones left in the
    workspace; times that it already holds trainings for are not run again. Returns a row
    for each station and time trained.
    """
    workspace, spark = workspace or run_dir, readings.sparkSession
    for number, time in enumerate(times):
        held = stored_versions(spark, workspace)
        if held is None or held.where(F.col("trained_at") >= utc_instant(time)).isEmpty():
            retrain(readings, None, f"{run_dir}/{number}", workspace, n_estimators, utc_instant(time))
    versions = stored_versions(spark, workspace).where(F.col("trained_at").isin(*[utc_instant(t) for t in times]))
    runs = spark.read.parquet(f"{workspace}/runs").select("run_id", "params")
    return versions.join(runs, "run_id").select(
        "station_id", "trained_at", "model_version", "algorithm", F.col("params")["train_rows"].cast("long").alias("n_train"),
        F.col("params")["test_rows"].cast("long").alias("n_test"), "rmse", "mae", "incumbent_version", "promoted")


def train_from_history(history: DataFrame, run_dir: str, workspace: str | None = None,
                       n_estimators: int | None = None) -> DataFrame:
    """Next-hour models from the exported hourly history, for stations with few readings of their own.

    The best becomes the next version of the station's model and is promoted like any
    other; the table of served models is not touched. Returns the metrics.
    """
    return _train(features.history_samples(history), "next_hour", run_dir, workspace or run_dir, n_estimators,
                  {"targets": "pm25_t+1,pm10_t+1", "data_source": "csv"})


def backfill(readings: DataFrame, start_date: str, end_date: str, run_dir: str, workspace: str | None = None,
             n_estimators: int | None = None) -> DataFrame:
    """Train on a date range only, under the backfill model names (never served)."""
    workspace = workspace or run_dir
    avail = materialize(quality.range_availability(readings, start_date, end_date), f"{run_dir}/availability")
    quality.require_rows_in_range(avail)
    stations = audit.backfill_stations(readings, start_date, end_date).select("station_id")
    in_range = readings.filter(quality.in_range(start_date, end_date)).join(stations, "station_id", "left_semi")
    metrics = _train(features.next_step_samples(in_range), "backfill", run_dir, workspace, n_estimators,
                     {"targets": "pm25_t+1,pm10_t+1", "data_source": "table",
                      "start_date": start_date, "end_date": end_date})
    # Stations whose samples were all dropped have no model and no log row.
    logged = audit.backfill_rows(readings, start_date, end_date).join(metrics, "station_id", "left_semi")
    tables.append_rows(logged, f"{workspace}/backfill_log")
    return metrics


def horizon(history_export: DataFrame, run_dir: str, workspace: str | None = None,
            n_estimators: int | None = None) -> DataFrame:
    """Six-step pm25 forecasters from the hourly history, staged Production/Archived."""
    return _train(features.horizon_samples(history_export), "horizon_6h", run_dir, workspace or run_dir,
                  n_estimators, {"horizon": "6", "n_estimators": str(n_estimators or tree_fits.FOREST_TREES)})
