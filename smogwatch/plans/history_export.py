"""Export of the hourly history as CSV files, in place of a manual download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import history
from smogwatch.session import materialize
from smogwatch.sources import tables
from smogwatch.sources.landing import read_history_csv, write_history_csv


def export_hourly_history(parameter_readings: DataFrame, location_payloads: DataFrame, workspace: str) -> DataFrame:
    """Write the next export and return what its files say.

    Each run writes a whole new snapshot under ``history`` that takes the place of the one
    before, which readers at work can finish reading. Sensors without metadata are reported in
    the table ``sensors_without_metadata``, one snapshot per run as well.
    """
    spark = parameter_readings.sparkSession
    exports = f"{workspace}/history"
    number = (tables.snapshot_versions(spark, exports) or [0])[-1] + 1
    while tables.path_exists(spark, f"{exports}/v={number:06d}"):  # left by a run that stopped halfway
        number += 1
    values = materialize(history.hourly_values(parameter_readings, location_payloads),
                         f"{workspace}/staging/v={number:06d}")
    history.sensors_without_metadata(values).write.mode("overwrite").parquet(
        f"{workspace}/sensors_without_metadata/v={number:06d}")
    write_history_csv(history.hourly_history(values), f"{exports}/v={number:06d}")
    return newest_export(spark, workspace)


def newest_export(spark: SparkSession, workspace: str) -> DataFrame:
    """The newest complete export, read from its CSV files."""
    number = tables.snapshot_versions(spark, f"{workspace}/history")[-1]
    return read_history_csv(spark, f"{workspace}/history/v={number:06d}", exact_text=True).select(
        *history.HISTORY_COLUMNS)
