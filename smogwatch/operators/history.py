"""The stations' own sensor values as an hourly history, in the layout that training reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.timeparse import clock_text, zone_names, zoned_text
from smogwatch.operators.daily import distinct_readings

HISTORY_COLUMNS = ["location_id", "sensors_id", "location", "datetimeUtc", "datetimeLocal", "timezone",
                   "parameter", "units", "value"]


def sensor_metadata(location_payloads: DataFrame) -> DataFrame:
    """What each station's newest payload with results says about its sensors.

    If a sensor is listed twice, its first entry counts.
    """
    newest = (location_payloads.where(F.size("results") > 0)
              .groupBy("station_id").agg(F.max_by(F.get("results", F.lit(0)), "fetched_at").alias("r")))
    listed = newest.select("station_id", F.col("r.name").alias("location"), "r.timezone",
                           F.posexplode("r.sensors").alias("_pos", "s"))
    first = F.min_by(F.struct("location", "timezone", "s.parameter.name", "s.parameter.units"), "_pos")
    return (listed.where(F.col("s.id").isNotNull()).groupBy("station_id", F.col("s.id").alias("sensor_id"))
            .agg(first.alias("m")).select("station_id", "sensor_id", "m.location", "m.timezone",
                                          F.col("m.name").alias("parameter"), "m.units"))


def hourly_values(parameter_readings: DataFrame, location_payloads: DataFrame) -> DataFrame:
    """Hourly mean and count of each sensor's values with its metadata.

    Values are averaged before metadata joins them, so a row per sensor and hour is joined,
    not one per value. ``parameter`` is NULL for sensors without metadata.
    """
    rows = distinct_readings(parameter_readings.select("reading_id", "station_id", "sensor_id", "measured_at", "value"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("measured_at") / 3600) * 3600)
    means = (rows.where(F.col("value").isNotNull() & ~F.isnan("value"))
             .groupBy("station_id", "sensor_id", hour.alias("hour"))
             .agg(F.avg("value").alias("value"), F.count("value").alias("n_values")))
    return means.join(sensor_metadata(location_payloads), ["station_id", "sensor_id"], "left")


def hourly_history(values: DataFrame) -> DataFrame:
    """Rows of the history export from ``hourly_values``; sensors without metadata are left out."""
    zone = F.when(F.col("timezone").isin(zone_names(values.sparkSession)), F.col("timezone"))
    return values.where(F.col("parameter").isNotNull()).select(
        F.col("station_id").alias("location_id"), F.col("sensor_id").alias("sensors_id"), "location",
        F.concat(clock_text(F.unix_seconds("hour")), F.lit("Z")).alias("datetimeUtc"),
        zoned_text(F.col("hour"), zone).alias("datetimeLocal"), "timezone", "parameter", "units", "value")


def sensors_without_metadata(values: DataFrame) -> DataFrame:
    """Sensors whose values the export leaves out, with how many there are and since when."""
    return values.where(F.col("parameter").isNull()).groupBy("station_id", "sensor_id").agg(
        F.sum("n_values").alias("n_values"), F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
