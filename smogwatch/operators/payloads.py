"""Flattening landed provider payloads into sensor values and wide readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.timeparse import parse_iso_utc_z
from smogwatch.operators.daily import map_parameter
from smogwatch.schemas import MEASURES, SENSOR_PARAMETER_COLUMNS


def sensor_catalog(location_payloads: DataFrame,
                   mapping: dict[str, str] = SENSOR_PARAMETER_COLUMNS) -> DataFrame:
    """One row per sensor id in the metadata payloads, with its target column."""
    loc = location_payloads.select(F.explode("results").alias("r"))
    sensors = loc.select(F.col("r.id").alias("station_id"), F.explode("r.sensors").alias("s"))
    flat = sensors.select(F.col("s.id").alias("sensor_id"), "station_id",
                          F.col("s.parameter.name").alias("parameter"),
                          F.col("s.parameter.units").alias("units")).filter(F.col("sensor_id").isNotNull())
    one = flat.groupBy("sensor_id").agg(F.min(F.struct("station_id", "parameter", "units")).alias("x"))
    return one.select("sensor_id", "x.station_id", "x.parameter", "x.units",
                      map_parameter(F.col("x.parameter"), mapping).alias("target_column"))


def distinct_polls(latest_payloads: DataFrame) -> DataFrame:
    """One row per poll_id (rows sharing a poll_id are copies)."""
    return latest_payloads.dropDuplicates(["poll_id"])


def payload_entries(latest_payloads: DataFrame, location_payloads: DataFrame,
                    mapping: dict[str, str] = SENSOR_PARAMETER_COLUMNS) -> DataFrame:
    """Every entry of every distinct poll with its resolved sensor and column.

    ``pos`` is the 1-based position in the results list. ``known`` tells
    whether the sensor is in the metadata; ``target_column`` is NULL when its
    parameter name is not mapped. The catalog join is a plain equi-join:
    adaptive execution broadcasts the catalog when its measured size is small
    and splits skewed sensor keys otherwise.
    """
    polls = distinct_polls(latest_payloads)
    entries = polls.select("poll_id", "station_id", "polled_at",
                           F.posexplode("results").alias("_pos", "e"))
    sensor = F.when(F.col("e.sensorsId").isNull() | (F.col("e.sensorsId") == 0),
                    F.col("e.sensorId")).otherwise(F.col("e.sensorsId"))
    flat = entries.select("poll_id", (F.col("_pos") + 1).cast("int").alias("pos"), "station_id",
                          "polled_at", sensor.alias("sensor_id"), F.col("e.value").alias("value"),
                          F.col("e.datetime.utc").alias("_utc"))
    catalog = sensor_catalog(location_payloads, mapping).select(
        "sensor_id", F.col("parameter").alias("_name"), "target_column", F.lit(True).alias("known"))
    return flat.join(catalog, on="sensor_id", how="left") \
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def resolve_sensor_values(latest_payloads: DataFrame, location_payloads: DataFrame) -> DataFrame:
    """One long row per usable sensor value: known sensor, mapped name, non-NULL value."""
    e = payload_entries(latest_payloads, location_payloads)
    usable = e.filter(F.col("known") & F.col("target_column").isNotNull() & F.col("value").isNotNull())
    return usable.select("poll_id", "pos", "station_id", "polled_at", "sensor_id",
                         F.col("target_column").alias("parameter"), "value",
                         parse_iso_utc_z(F.col("_utc")).alias("measured_at"))


def unresolved_payload_entries(latest_payloads: DataFrame, location_payloads: DataFrame) -> DataFrame:
    """Quarantine report: empty polls and entries that give no sensor value."""
    polls = distinct_polls(latest_payloads)
    empty = (polls.filter(F.col("results").isNull() | (F.size("results") == 0))
             .select("poll_id", F.lit(0).alias("pos"), "station_id",
                     F.lit(None).cast("long").alias("sensor_id"), F.lit("no_results").alias("reason")))
    e = payload_entries(latest_payloads, location_payloads)
    reason = (F.when(~F.col("known"), F.lit("unknown_sensor"))
              .when(F.col("target_column").isNull(), F.lit("unmapped_parameter"))
              .when(F.col("value").isNull(), F.lit("null_value")))
    bad = e.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("poll_id", "pos", "station_id", "sensor_id", "reason")
    return empty.unionByName(bad)


def poll_snapshots(latest_payloads: DataFrame, location_payloads: DataFrame) -> DataFrame:
    """One wide reading per poll with a non-empty results list.

    Per column the last usable entry in list order wins (``max_by`` on the
    position); a poll with no usable entry still gives a row of NULLs.
    """
    e = payload_entries(latest_payloads, location_payloads)
    usable = F.col("known") & F.col("target_column").isNotNull() & F.col("value").isNotNull()
    aggs = [F.max_by(F.col("value"), F.when(usable & (F.col("target_column") == m), F.col("pos"))).alias(m)
            for m in MEASURES]
    return (e.groupBy("poll_id", "station_id", F.col("polled_at").alias("measured_at")).agg(*aggs)
            .select("poll_id", "station_id", "measured_at", *MEASURES))


def empty_polls(latest_payloads: DataFrame) -> DataFrame:
    """Polls whose results are NULL or empty: set aside as ingest errors."""
    return (distinct_polls(latest_payloads)
            .filter(F.col("results").isNull() | (F.size("results") == 0))
            .select("poll_id", "station_id", "polled_at"))
