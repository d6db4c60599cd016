"""Named jobs over a folder of landed Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<name>.parquet`` and returns the job's result as a DataFrame.
Jobs with write steps (topic folders, tables, models) put their outputs in a
fresh run folder under ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.operators import (anomalies, audit, daily, features, learners, metrics, monitor,
                                 payloads, quality, registry, routing, tree_fits)
from smogwatch.plans import history_export, ingest, restatements, serving, training
from smogwatch.plans import ingest_run as loading
from smogwatch.session import materialize, new_run_dir, read_table
from smogwatch.sources import tables

# Reporting parameters of the scheduled jobs.
QUALITY_AS_OF = "2025-03-02 00:00:00"
STALE_AFTER_MINS = 120.0
BACKFILL_START = "2025-01-05"
BACKFILL_END = "2025-01-31"
RETRAIN_TIMES = ("2025-01-22 00:00:00", "2025-02-05 00:00:00", "2025-02-19 00:00:00")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- routing of raw messages -------------------------------------------------

def route_latest_message(spark, tables_dir):
    """Each station's newest raw message, routed: what a scheduled consumer that
    routes one reading per run would do."""
    return routing.route_latest_message(_t(spark, tables_dir, "topic_messages"))


def malformed_messages(spark, tables_dir):
    """Quarantine report: raw messages that cannot be fully decoded, with the first reason."""
    return routing.malformed_messages(_t(spark, tables_dir, "topic_messages"))


def flow_counts(spark, tables_dir):
    """Counts of one routing run: messages read, undecodable, and sent to each route."""
    return routing.flow_counts(_t(spark, tables_dir, "topic_messages"))


def late_messages(spark, tables_dir):
    """Raw messages that arrived after a newer reading of their station (what a stream treats as late)."""
    return routing.late_messages(_t(spark, tables_dir, "topic_messages"))


def daily_route_counts(spark, tables_dir):
    """Per station and UTC day, raw messages per route."""
    return routing.daily_route_counts(_t(spark, tables_dir, "topic_messages"))


# --- statistics of stored readings --------------------------------------------

def reading_aqi(spark, tables_dir):
    """Banded AQI sub-indices, index and category of every stored reading."""
    return metrics.reading_aqi(_t(spark, tables_dir, "readings"))


def block_metrics(spark, tables_dir):
    """Statistics and AQI of every complete block of 60 consecutive readings per station."""
    return metrics.block_metrics(_t(spark, tables_dir, "readings"))


def latest_block_stats(spark, tables_dir):
    """Statistics and AQI of each station's newest 60 readings."""
    return metrics.latest_block_stats(_t(spark, tables_dir, "readings"))


def latest_reading(spark, tables_dir):
    """The newest stored reading of every station."""
    return metrics.latest_reading(_t(spark, tables_dir, "readings"))


def last_n_readings(spark, tables_dir):
    """The six newest readings per station, oldest first, as a forecaster reads them."""
    return metrics.last_n_readings(_t(spark, tables_dir, "readings"), 6)


def series_positions(spark, tables_dir):
    """Position of each reading in its station's series and the gap to the previous one."""
    return metrics.series_positions(_t(spark, tables_dir, "readings"))


def repeated_readings(spark, tables_dir):
    """Retried inserts (same station, time and measures) with the id to keep."""
    return metrics.repeated_readings(_t(spark, tables_dir, "readings"))


# --- long readings -------------------------------------------------------------

def daily_parameter_means(spark, tables_dir):
    """Daily mean and count of every reported parameter per station."""
    return daily.daily_parameter_means(_t(spark, tables_dir, "parameter_readings"))


def history_pivot(spark, tables_dir):
    """The hourly history export as one wide row per station and hour."""
    return daily.history_pivot(_t(spark, tables_dir, "history_export"))


# --- thresholds ------------------------------------------------------------------

def anomaly_details(spark, tables_dir):
    """Every measure of every reading at or above its warning or danger level."""
    return anomalies.anomaly_details(_t(spark, tables_dir, "readings"),
                                     _t(spark, tables_dir, "thresholds"))


def daily_anomaly_summary(spark, tables_dir):
    """Threshold crossings per station, day, parameter and severity."""
    return anomalies.daily_anomaly_summary(_t(spark, tables_dir, "readings"),
                                           _t(spark, tables_dir, "thresholds"))


def anomaly_episodes(spark, tables_dir):
    """When each run of threshold crossings began, how bad it got and whether it lasts."""
    return anomalies.anomaly_episodes(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "thresholds"))


# --- quality gates -------------------------------------------------------------

def null_rate_gate(spark, tables_dir):
    """Training-data gate: NULL shares of pm25, pm10 and pm1 per station and pass/fail."""
    return quality.null_rate_gate(_t(spark, tables_dir, "readings"))


def retrain_gate(spark, tables_dir):
    """Readings since each station's last training, and whether enough arrived to retrain."""
    return quality.retrain_gate(_t(spark, tables_dir, "readings"),
                                _t(spark, tables_dir, "training_log"), min_rows=2)


def retrain_readiness(spark, tables_dir):
    """One retraining decision per station from the new-row, NULL-rate and size gates."""
    return quality.retrain_readiness(_t(spark, tables_dir, "readings"),
                                     _t(spark, tables_dir, "training_log"))


def station_quality(spark, tables_dir):
    """Completeness and freshness of each station's readings."""
    return quality.station_quality(_t(spark, tables_dir, "readings"), QUALITY_AS_OF,
                                   STALE_AFTER_MINS)


# --- features --------------------------------------------------------------------

def next_step_samples(spark, tables_dir):
    """Lag samples for next-step pm25/pm10 forecasting, with a chronological split."""
    return features.next_step_samples(_t(spark, tables_dir, "readings"))


def horizon_samples(spark, tables_dir):
    """Lag samples for six-step pm25 forecasting from the hourly history."""
    return features.horizon_samples(_t(spark, tables_dir, "history_export"))


def serving_features(spark, tables_dir):
    """Each station's newest complete six-reading window as model inputs."""
    return features.serving_features(_t(spark, tables_dir, "readings"))


def serving_feature_replay(spark, tables_dir):
    """Every complete six-reading window, for replaying forecasts over history."""
    return features.serving_feature_replay(_t(spark, tables_dir, "readings"))


# --- forecasts ---------------------------------------------------------------------

def _reconciled(spark, tables_dir):
    return monitor.reconcile_forecasts(_t(spark, tables_dir, "forecasts"),
                                       _t(spark, tables_dir, "readings"))


def forecast_accuracy(spark, tables_dir):
    """Pooled RMSE and MAE of reconciled forecasts per model version."""
    return monitor.forecast_accuracy(_reconciled(spark, tables_dir))


def forecast_error_daily(spark, tables_dir):
    """Daily forecast error per station and model version, for drift monitoring."""
    return monitor.forecast_error_daily(_reconciled(spark, tables_dir))


def recent_predictions(spark, tables_dir):
    """The 50 newest reconciled predictions per station, newest first."""
    return monitor.recent_predictions(_reconciled(spark, tables_dir), 50)


def latest_prediction(spark, tables_dir):
    """The newest reconciled prediction of each station."""
    return monitor.latest_prediction(_reconciled(spark, tables_dir))


def linear_aqi_forecasts(spark, tables_dir):
    """Linear AQI and category of every stored forecast, before actuals exist."""
    return monitor.linear_aqi_forecasts(_t(spark, tables_dir, "forecasts"))


# --- model registry ----------------------------------------------------------------

def select_best_runs(spark, tables_dir):
    """The winning candidate run of each training (least RMSE, fixed tie order)."""
    return registry.select_best_runs(_t(spark, tables_dir, "model_runs"))


def promote_alias(spark, tables_dir):
    """Which model versions took production, and which holds it now."""
    best = registry.select_best_runs(_t(spark, tables_dir, "model_runs"))
    return registry.promote_alias(registry.register_model_versions(best))


# --- payloads -------------------------------------------------------------------------

def sensor_catalog(spark, tables_dir):
    """The sensor lookup built from metadata payloads."""
    return payloads.sensor_catalog(_t(spark, tables_dir, "location_payloads"))


def resolve_sensor_values(spark, tables_dir):
    """Usable sensor values of the latest-value payloads, one long row each."""
    return payloads.resolve_sensor_values(_t(spark, tables_dir, "latest_payloads"),
                                          _t(spark, tables_dir, "location_payloads"))


def unresolved_payload_entries(spark, tables_dir):
    """Quarantine report of payload content that ingestion cannot use."""
    return payloads.unresolved_payload_entries(_t(spark, tables_dir, "latest_payloads"),
                                               _t(spark, tables_dir, "location_payloads"))


def hourly_station_aqi(spark, tables_dir):
    """Hourly means and AQI per station, as dashboards plot them."""
    return daily.hourly_station_aqi(_t(spark, tables_dir, "readings"))


def sensor_uptime(spark, tables_dir):
    """Per station, parameter and day, the share of expected ten-minute values received."""
    return daily.sensor_uptime(_t(spark, tables_dir, "parameter_readings"))


# --- jobs with write steps ------------------------------------------------------------

def _run_dir(spark, job):
    return new_run_dir(spark, job)


def route_raw_messages(spark, tables_dir):
    """Route raw messages; publish processed and anomaly rows to topic folders."""
    run = _run_dir(spark, "route_raw_messages")
    return ingest.route_and_publish(_t(spark, tables_dir, "topic_messages"), run, f"{run}/topics")


def ingest_poll_snapshots(spark, tables_dir):
    """Wide readings per poll, published to the raw topic; empty polls set aside."""
    run = _run_dir(spark, "ingest_poll_snapshots")
    return ingest.snapshot_and_publish(_t(spark, tables_dir, "latest_payloads"),
                                       _t(spark, tables_dir, "location_payloads"), run, f"{run}/topics")


def load_history_gaps(spark, tables_dir, workspace=None):
    """Hours without readings filled from the exported hourly history, by route."""
    return loading.load_history_gaps(_t(spark, tables_dir, "history_export"), _t(spark, tables_dir, "readings"),
                                     workspace or _run_dir(spark, "load_history_gaps"))


def drain_topics_to_tables(spark, tables_dir):
    """Drain processed and anomaly topics into tables; a second drain adds nothing."""
    run = _run_dir(spark, "drain_topics_to_tables")
    messages = _t(spark, tables_dir, "topic_messages")
    ingest.drain_topics(messages, run)
    return ingest.drain_topics(messages, run)


def people_filter_enrich(spark, tables_dir):
    """Demo topic-to-topic job: adults kept, a sentence added, counts recorded."""
    run = _run_dir(spark, "people_filter_enrich")
    return ingest.filter_enrich_people(_t(spark, tables_dir, "people_feed"), run, f"{run}/topics")


def publish_readings_json(spark, tables_dir):
    """Stored readings published as JSON messages to a topic folder."""
    run = _run_dir(spark, "publish_readings_json")
    return ingest.publish_readings(_t(spark, tables_dir, "readings"), f"{run}/topics")


DAILY_ROLLUP_COLUMNS = ("station_id", "day", "avg_pm25", "avg_pm10", "avg_pm1", "avg_pm03",
                        "avg_temp", "avg_rh", "aqi", "aqi_category", "computed_at")


def daily_rollup(spark, tables_dir):
    """Daily metrics per station, upserted into a day-partitioned table."""
    run = _run_dir(spark, "daily_rollup")
    rows = daily.daily_metrics(_t(spark, tables_dir, "parameter_readings"))
    table = tables.upsert_partitions(rows, f"{run}/daily_metrics", ["station_id", "day"], "day",
                                     f"{run}/staging")
    return table.select(*DAILY_ROLLUP_COLUMNS)


def daily_restatements(spark, tables_dir, workspace=None):
    """Every version of the daily metrics, restated at midnight as late values come in."""
    return restatements.restate_days(_t(spark, tables_dir, "parameter_readings"),
                                     workspace or _run_dir(spark, "daily_restatements"))


def export_hourly_history(spark, tables_dir, workspace=None):
    """The stations' own values as hourly history, written to CSV files and read back."""
    return history_export.export_hourly_history(
        _t(spark, tables_dir, "parameter_readings"), _t(spark, tables_dir, "location_payloads"),
        workspace or _run_dir(spark, "export_hourly_history"))


def seed_thresholds(spark, tables_dir):
    """Existing thresholds plus defaults for missing parameters, written as a table."""
    run = _run_dir(spark, "seed_thresholds")
    return tables.insert_if_absent(anomalies.seed_thresholds(_t(spark, tables_dir, "thresholds")),
                                   f"{run}/thresholds", ["parameter"])


def quality_snapshot(spark, tables_dir):
    """Quality rows of four assets, appended to a catalog quality table."""
    run = _run_dir(spark, "quality_snapshot")
    assets = {
        "readings": (_t(spark, tables_dir, "readings"), "measured_at"),
        "parameter_readings": (_t(spark, tables_dir, "parameter_readings"), "received_at"),
        "forecasts": (_t(spark, tables_dir, "forecasts"), "predicted_at"),
        "topic_messages": (_t(spark, tables_dir, "topic_messages"), "msg_timestamp"),
    }
    snap = quality.quality_snapshot(assets, QUALITY_AS_OF, STALE_AFTER_MINS)
    tables.append_rows(snap, f"{run}/catalog_quality")
    return spark.read.parquet(f"{run}/catalog_quality")


def reconcile_forecasts(spark, tables_dir):
    """Forecasts matched with their next actual, appended to a predictions table."""
    run = _run_dir(spark, "reconcile_forecasts")
    tables.append_rows(_reconciled(spark, tables_dir), f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


def register_model_versions(spark, tables_dir):
    """Store every candidate run, then number each model name's winners."""
    run = _run_dir(spark, "register_model_versions")
    runs = _t(spark, tables_dir, "model_runs")
    tables.append_rows(runs, f"{run}/runs")
    stored = spark.read.parquet(f"{run}/runs")
    versions = registry.register_model_versions(registry.select_best_runs(stored))
    return versions.drop("experiment")


def registry_sync(spark, tables_dir):
    """Upsert served next-hour versions into the registry table by run_id."""
    run = _run_dir(spark, "registry_sync")
    versions = registry.register_model_versions(registry.select_best_runs(_t(spark, tables_dir, "model_runs")))
    rows = registry.registry_rows(versions, registry.promote_alias(versions))
    return tables.upsert_by_key(rows, f"{run}/model_registry", ["run_id"])


def range_availability(spark, tables_dir):
    """Backfill availability per station; fails when the range has no readings."""
    run = _run_dir(spark, "range_availability")
    avail = materialize(quality.range_availability(_t(spark, tables_dir, "readings"),
                                                   BACKFILL_START, BACKFILL_END), f"{run}/availability")
    quality.require_rows_in_range(avail)
    return avail


def training_audit_log(spark, tables_dir):
    """One training-log row per station the retrain decision trains."""
    run = _run_dir(spark, "training_audit_log")
    readings = _t(spark, tables_dir, "readings")
    decision = quality.retrain_readiness(readings, _t(spark, tables_dir, "training_log"))
    rows = audit.training_rows(readings, decision)
    tables.append_rows(rows, f"{run}/training_log")
    return spark.read.parquet(f"{run}/training_log")


def backfill_audit_log(spark, tables_dir):
    """One backfill-log row per station the backfill trains."""
    run = _run_dir(spark, "backfill_audit_log")
    rows = audit.backfill_rows(_t(spark, tables_dir, "readings"), BACKFILL_START, BACKFILL_END)
    tables.append_rows(rows, f"{run}/backfill_log")
    return spark.read.parquet(f"{run}/backfill_log")


# --- models -------------------------------------------------------------------------------

def retrain_models(spark, tables_dir, workspace=None):
    """Scheduled retrain: metrics per (station, algorithm). Runs, models, versions,
    registry and training log are added to the workspace (by default the run folder)."""
    run = _run_dir(spark, "retrain_models")
    return training.retrain(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "training_log"), run, workspace)


def scheduled_retrains(spark, tables_dir, workspace=None):
    """The scheduled retrain at three times, each continuing what the earlier ones left."""
    run = _run_dir(spark, "scheduled_retrains")
    return training.scheduled_retrains(_t(spark, tables_dir, "readings"), RETRAIN_TIMES, run, workspace)


def backtest_served_models(spark, tables_dir, workspace=None):
    """Errors of the models in production since each retrain, beside a no-change forecast.

    A workspace without the scheduled retrains gets them first."""
    run = _run_dir(spark, "backtest_served_models")
    workspace = workspace or f"{run}/workspace"
    if training.stored_versions(spark, workspace) is None:
        scheduled_retrains(spark, tables_dir, workspace)
    return serving.backtest(_t(spark, tables_dir, "readings"), workspace, RETRAIN_TIMES, run)


def backfill_models(spark, tables_dir, workspace=None):
    """Date-range training under the backfill model names, which are never served."""
    run = _run_dir(spark, "backfill_models")
    return training.backfill(_t(spark, tables_dir, "readings"), BACKFILL_START, BACKFILL_END, run, workspace)


def horizon_forecast(spark, tables_dir, workspace=None):
    """Six-step pm25 forecasters per station, staged Production or Archived."""
    run = _run_dir(spark, "horizon_forecast")
    return training.horizon(_t(spark, tables_dir, "history_export"), run, workspace)


def six_hour_outlook(spark, tables_dir, workspace=None):
    """pm25 of the next six hours per station; horizon models are trained first if the workspace has none."""
    run = _run_dir(spark, "six_hour_outlook")
    workspace = workspace or f"{run}/workspace"
    if training.stored_versions(spark, workspace, "horizon_6h") is None:
        horizon_forecast(spark, tables_dir, workspace)
    return serving.horizon_outlook(_t(spark, tables_dir, "history_export"), workspace, run)


def _production(spark, tables_dir, workspace):
    """The workspace's production models; trained first if it has none."""
    models = training.production_models(spark, workspace)
    if models is None:
        retrain_models(spark, tables_dir, workspace)
        models = training.production_models(spark, workspace)
    # Scoring reads the models several times: pick them out of the workspace once.
    return materialize(models, f"{_run_dir(spark, 'production_models')}/models")


def predict_and_reconcile(spark, tables_dir, workspace=None):
    """Replay predictions of the workspace's production models over history,
    appended to a predictions table."""
    run = _run_dir(spark, "predict_and_reconcile")
    production = _production(spark, tables_dir, workspace or run)
    predictions = serving.predict_and_reconcile(_t(spark, tables_dir, "readings"), production)
    tables.append_rows(predictions, f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


def station_nowcast(spark, tables_dir, workspace=None):
    """Current next-step forecast per station from its production model."""
    production = _production(spark, tables_dir, workspace or _run_dir(spark, "station_nowcast"))
    return serving.station_nowcast(_t(spark, tables_dir, "readings"), production)


def fit_linear_forecaster(spark, tables_dir):
    """Least-squares coefficients per station and target on the train split."""
    samples = features.next_step_samples(_t(spark, tables_dir, "readings"))
    models = learners.fit_linear(samples.filter(~F.col("is_test")), training.FEATURES,
                                 features.NEXT_STEP_TARGETS)
    names = F.element_at(F.array(*[F.lit(f) for f in training.FEATURES]), F.col("node") + 1)
    term = F.when(F.col("node") < 0, F.lit("intercept")).otherwise(names)
    return models.select("station_id", "target", term.alias("term"), F.col("value").alias("coefficient"))


def _tree_diagnostics(spark, tables_dir, algorithm, count, count_col):
    run = _run_dir(spark, f"fit_{algorithm}")
    targets = features.NEXT_STEP_TARGETS
    samples = materialize(features.next_step_samples(_t(spark, tables_dir, "readings")), f"{run}/samples")
    binned = tree_fits.bin_samples(samples, training.FEATURES, targets, work_dir=f"{run}/fits")
    models = materialize(tree_fits.grow_trees(binned, algorithm, count), f"{run}/models")
    return training.fit_diagnostics(samples, models, targets).select(
        "station_id", "target", F.lit(count).alias(count_col), "n_train", "train_rmse", "test_rmse",
        "baseline_rmse")


def fit_forest_forecaster(spark, tables_dir):
    """Per station and target, a 100-tree forest with fit diagnostics; models saved."""
    return _tree_diagnostics(spark, tables_dir, "random_forest", tree_fits.FOREST_TREES, "n_trees")


def fit_boosted_forecaster(spark, tables_dir):
    """Per station and target, 100-stage boosted trees with fit diagnostics; models saved."""
    return _tree_diagnostics(spark, tables_dir, "gradient_boosting", tree_fits.BOOST_STAGES, "n_stages")
