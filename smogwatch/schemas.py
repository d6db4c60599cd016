"""Column names, limits and lookup values shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six measures of a wide reading, in the fixed order that also fixes the
# layout of lag features.
MEASURES = ("pm1", "pm10", "pm25", "rh", "temperature", "pm003")

# Short names used in statistics columns (min_temp, mean_temp, ...).
STAT_SUFFIX = {"pm1": "pm1", "pm10": "pm10", "pm25": "pm25", "rh": "rh",
               "temperature": "temp", "pm003": "pm003"}

# Measures that must be present for a reading to feed a forecast.
REQUIRED_FOR_FORECAST = ("pm1", "pm10", "pm25")

# Routing limits: a measure at or above its limit makes a reading an anomaly.
ROUTING_LIMITS = {"pm1": 25.0, "pm10": 30.0, "pm25": 40.0, "rh": 95.0,
                  "temperature": 50.0, "pm003": 5000.0}

# Sensor parameter names as reported by the data provider -> reading column.
# Matching is exact (case and spaces matter).
SENSOR_PARAMETER_COLUMNS = {"pm1": "pm1", "pm10": "pm10", "pm25": "pm25",
                            "relativehumidity": "rh", "temperature": "temperature",
                            "um003": "pm003"}

# The history export and the daily job also accept the column name itself
# for the particle count.
HISTORY_PARAMETER_COLUMNS = dict(SENSOR_PARAMETER_COLUMNS, pm003="pm003")

# Default warning and danger levels (parameter, warning, danger, units) used
# to seed the thresholds table.
DEFAULT_THRESHOLDS = (
    ("pm1", 10.0, 25.0, "µg/m³"),
    ("pm10", 45.0, 75.0, "µg/m³"),
    ("pm25", 15.0, 35.0, "µg/m³"),
    ("rh", 80.0, 95.0, "%"),
    ("temperature", 35.0, 40.0, "°C"),
    ("pm003", 500.0, 1000.0, "particles/cm³"),
)

# Stored tables. An anomaly also has room for the measure that failed.
_STORED = [T.StructField("id", T.LongType(), False), T.StructField("station_id", T.LongType()),
           T.StructField("measured_at", T.TimestampType(), False), *[T.StructField(m, T.DoubleType()) for m in MEASURES]]
_WRITTEN = [T.StructField("created_at", T.TimestampType(), False)]
READINGS_TABLE = T.StructType(_STORED + _WRITTEN)
ANOMALIES_TABLE = T.StructType(_STORED + [
    T.StructField("failed_parameter", T.StringType()), T.StructField("failed_value", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("severity", T.StringType())] + _WRITTEN)

READING_COLUMNS = ("id", "station_id", "measured_at") + MEASURES

LOOKBACK = 6


def lag_feature_names(lookback: int = LOOKBACK, measures=MEASURES) -> list[str]:
    """Names of lag features, oldest first: pm1_t_minus_6 ... pm003_t_minus_1."""
    return [f"{m}_t_minus_{k}" for k in range(lookback, 0, -1) for m in measures]
