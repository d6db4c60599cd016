"""Readers for landed files: provider payloads (JSON) and history exports (CSV).

Both use explicit schemas, never inference, so that a malformed file cannot
change the types of a whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.timeparse import parse_iso_utc

_PARAMETER = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("units", T.StringType()), T.StructField("displayName", T.StringType())])
_SENSOR = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                        T.StructField("parameter", _PARAMETER)])
LOCATION_PAYLOAD_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("timezone", T.StringType()), T.StructField("sensors", T.ArrayType(_SENSOR))])))])
# A fetcher may note the poll beside the provider's answer.
_POLL = [T.StructField("poll_id", T.LongType()), T.StructField("station_id", T.LongType()),
         T.StructField("polled_at", T.StringType())]
LATEST_PAYLOAD_SCHEMA = T.StructType([*_POLL, T.StructField("results", T.ArrayType(T.StructType([
    T.StructField("sensorsId", T.LongType()), T.StructField("sensorId", T.LongType()),
    T.StructField("locationsId", T.LongType()), T.StructField("value", T.DoubleType()),
    T.StructField("datetime", T.StructType([T.StructField("utc", T.StringType()),
                                            T.StructField("local", T.StringType())]))])))])

HISTORY_CSV_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("sensors_id", T.LongType()),
    T.StructField("location", T.StringType()), T.StructField("datetimeUtc", T.StringType()),
    T.StructField("datetimeLocal", T.StringType()), T.StructField("timezone", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("parameter", T.StringType()), T.StructField("units", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def read_location_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Station metadata payloads (one JSON document per line), with the file
    they came from and the time it was written."""
    return (spark.read.schema(LOCATION_PAYLOAD_SCHEMA).json(path)
            .withColumn("source_file", F.input_file_name())
            .withColumn("fetched_at", F.col("_metadata.file_modification_time")))


def read_latest_payloads(spark: SparkSession, path: str, station_id: int | None = None) -> DataFrame:
    """Latest-value payloads (one JSON document per line) as polls of stations.

    A document may say which poll it is (``poll_id``, ``station_id`` and ``polled_at``, an
    ISO time in UTC). Otherwise the station is the one that the payload's values name, or
    the argument if they name none; ``polled_at`` is when the file was written, and the poll
    id follows from file and content, so reading a file again gives the same rows.
    """
    df = spark.read.schema(LATEST_PAYLOAD_SCHEMA).json(path)
    named = F.get(F.filter("results.locationsId", lambda i: i.isNotNull()), F.lit(0))
    content = F.xxhash64("_metadata.file_path", F.to_json("results"))
    return df.select(F.coalesce("poll_id", content).alias("poll_id"),
                     F.coalesce("station_id", named, F.lit(station_id).cast("long")).alias("station_id"),
                     F.coalesce(parse_iso_utc(F.col("polled_at")), "_metadata.file_modification_time").alias("polled_at"), "results",
                     F.col("_metadata.file_path").alias("source_file"))


# Text reads back as written: quotes are doubled, outer spaces and line breaks are kept.
_EXACT_CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EMPTY = "\0empty"  # stands for an empty text while reading, which would become NULL otherwise


def read_history_csv(spark: SparkSession, path: str, exact_text: bool = False) -> DataFrame:
    """Hourly history exports with a header row.

    Columns are found by name, in any order; extra ones are ignored, and those
    that the file lacks, like values of another type, are NULL. With ``exact_text``, texts of
    ``write_history_csv`` come back unchanged, line breaks included; a file is then read by one task.
    """
    options = {**_EXACT_CSV, "multiLine": True, "emptyValue": _EMPTY} if exact_text else {"header": True}
    rows = spark.read.options(**options).csv(path)
    if exact_text:
        rows = rows.replace(_EMPTY, "")
    return rows.select(*[(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in rows.columns
                          else F.lit(None).cast(f.dataType)).alias(f.name) for f in HISTORY_CSV_SCHEMA])


def write_history_csv(rows: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write an hourly history as CSV files with a header to a new folder."""
    rows.write.options(**_EXACT_CSV, maxRecordsPerFile=rows_per_file).csv(path)
