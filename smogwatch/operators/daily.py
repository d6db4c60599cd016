"""Daily and hourly rollups of long (one value per row) sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.aqi import banded_aqi, banded_category
from smogwatch.functions.numeric import exact_sum_units, rounded_mean_from_units
from smogwatch.functions.timeparse import parse_iso_utc_z, utc_date
from smogwatch.schemas import HISTORY_PARAMETER_COLUMNS, MEASURES

# Output column of the daily table for each reading column.
DAILY_COLUMNS = {"pm25": "avg_pm25", "pm10": "avg_pm10", "pm1": "avg_pm1",
                 "pm003": "avg_pm03", "temperature": "avg_temp", "rh": "avg_rh"}


def map_parameter(parameter: Column, mapping: dict[str, str]) -> Column:
    """Exact lookup of a parameter name; NULL for names outside ``mapping``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), parameter)


def distinct_readings(parameter_readings: DataFrame) -> DataFrame:
    """One row per reading_id (rows sharing a reading_id are copies).

    ``dropDuplicates`` is a hash aggregate that map tasks pre-combine, so a
    heavily copied reading costs one row per map task in the shuffle.
    """
    return parameter_readings.dropDuplicates(["reading_id"])


def daily_parameter_means(parameter_readings: DataFrame) -> DataFrame:
    """Mean and count of non-NULL values per station, UTC day and parameter."""
    rows = distinct_readings(parameter_readings.select(
        "reading_id", "station_id", "parameter", "measured_at", "value"))
    rows = rows.filter(F.col("value").isNotNull())
    grouped = rows.groupBy("station_id", utc_date(F.col("measured_at")).alias("day"), "parameter") \
        .agg(exact_sum_units(F.col("value")).alias("_s"), F.count("value").alias("n_values"))
    return grouped.select("station_id", "day", "parameter",
                          rounded_mean_from_units(F.col("_s"), F.col("n_values")).alias("avg_value"),
                          "n_values")


def usable_values(parameter_readings: DataFrame, *more: str,
                  mapping: dict[str, str] = HISTORY_PARAMETER_COLUMNS) -> DataFrame:
    """Distinct non-NULL values of mapped parameters, with their UTC day; ``more`` names columns to keep."""
    rows = distinct_readings(parameter_readings.select(
        "reading_id", "station_id", "parameter", "measured_at", "value", *more))
    return (rows.withColumns({"_col": map_parameter(F.col("parameter"), mapping), "day": utc_date(F.col("measured_at"))})
            .filter(F.col("_col").isNotNull() & F.col("value").isNotNull()))


# Exact sum (in units of 10^-6) and count of each measure's values: totals that can be added up later.
TOTALS = [f"_{kind}_{m}" for m in MEASURES for kind in ("s", "n")]


def measure_totals() -> list[Column]:
    """Aggregates over ``usable_values`` that give the columns ``TOTALS``."""
    aggs = []
    for m in MEASURES:
        v = F.when(F.col("_col") == m, F.col("value"))
        aggs += [exact_sum_units(v).alias(f"_s_{m}"), F.count(v).alias(f"_n_{m}")]
    return aggs


def with_daily_means(totals: DataFrame) -> DataFrame:
    """Adds the rounded means, AQI and category that follow from ``TOTALS``.

    Zero is a valid concentration for the index here.
    """
    means = {name: F.when(F.col(f"_n_{m}") > 0, rounded_mean_from_units(F.col(f"_s_{m}"), F.col(f"_n_{m}")))
             for m, name in DAILY_COLUMNS.items()}
    aqi = banded_aqi(F.col("avg_pm25"), F.col("avg_pm10"), zero_is_missing=False)
    return totals.withColumns(means).withColumn("aqi", aqi).withColumn("aqi_category", banded_category(F.col("aqi")))


def daily_metrics(parameter_readings: DataFrame,
                  mapping: dict[str, str] = HISTORY_PARAMETER_COLUMNS) -> DataFrame:
    """One wide row per station and UTC day with rounded means, AQI and category.

    Conditional aggregates build the wide row in one pass.
    """
    totals = usable_values(parameter_readings, mapping=mapping).groupBy("station_id", "day").agg(*measure_totals())
    return with_daily_means(totals).drop(*TOTALS).withColumn("computed_at", F.current_timestamp())


def history_long(history_export: DataFrame,
                 mapping: dict[str, str] = HISTORY_PARAMETER_COLUMNS) -> DataFrame:
    """Usable rows of the hourly export: (station_id, measured_at, column, value)."""
    return (history_export
            .select(F.col("location_id").alias("station_id"),
                    parse_iso_utc_z(F.col("datetimeUtc")).alias("measured_at"),
                    map_parameter(F.col("parameter"), mapping).alias("_col"),
                    "value")
            .filter(F.col("measured_at").isNotNull() & F.col("value").isNotNull()
                    & F.col("_col").isNotNull()))


def history_pivot(history_export: DataFrame,
                  mapping: dict[str, str] = HISTORY_PARAMETER_COLUMNS) -> DataFrame:
    """One wide row per station and hour; repeated values are averaged."""
    long = history_long(history_export, mapping)
    aggs = [F.avg(F.when(F.col("_col") == m, F.col("value"))).alias(m) for m in MEASURES]
    return long.groupBy("station_id", "measured_at").agg(*aggs)


HOUR_MICROS = 3_600_000_000
SLOT_MICROS = 600_000_000
SLOTS_PER_DAY = 144


def hourly_station_aqi(readings: DataFrame) -> DataFrame:
    """Hourly means, banded AQI and category per station; NULL and NaN values are ignored."""
    micros = F.unix_micros("measured_at")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))
    value = {m: F.when(~F.isnan(m), F.col(m)) for m in MEASURES}
    rounded = {m: rounded_mean_from_units(exact_sum_units(value[m]), F.count(value[m])) for m in ("pm25", "pm10")}
    means = readings.groupBy("station_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.avg(value[m]).alias(name) for m, name in DAILY_COLUMNS.items()],
        banded_aqi(rounded["pm25"], rounded["pm10"]).alias("aqi"))
    return means.withColumn("aqi_category", banded_category(F.col("aqi")))


def sensor_uptime(parameter_readings: DataFrame) -> DataFrame:
    """Share of a day's ten-minute slots with a value, per station and parameter.

    Days run from the parameter's first row to the station's last one, silent days included.
    """
    slot = F.floor(F.pmod(F.unix_micros("measured_at"), F.lit(24 * HOUR_MICROS)) / F.lit(SLOT_MICROS))
    has_value = F.col("value").isNotNull() & ~F.isnan("value")
    keys = ["station_id", "parameter", "day"]
    days = (parameter_readings.where(F.col("measured_at").isNotNull())
            .groupBy("station_id", "parameter", utc_date(F.col("measured_at")).alias("day"), slot.alias("_slot"))
            .agg(F.max(has_value.cast("long")).alias("n"))
            .groupBy(*keys).agg(F.sum("n").alias("n_received")))
    spans = days.groupBy("station_id", "parameter").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    last = F.max("_last").over(Window.partitionBy("station_id"))
    silent = spans.withColumn("_last", last).select(
        "station_id", "parameter", F.explode(F.sequence("_first", "_last")).alias("day"),
        F.lit(0).cast("long").alias("n_received"))
    return (days.unionByName(silent).groupBy(*keys).agg(F.sum("n_received").alias("n_received"))
            .withColumn("uptime", F.col("n_received") / F.lit(SLOTS_PER_DAY)))
