"""Statistics over stored readings: per-reading AQI, 60-row blocks, newest rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.aqi import (PM10_BANDS, PM25_BANDS, banded_aqi, banded_category,
                                     banded_subindex)
from smogwatch.functions.numeric import (exact_sum_units, round_half_away,
                                         rounded_mean_from_units)
from smogwatch.functions.timeparse import seconds_between
from smogwatch.operators.series import newest_rows, sequence_rows, with_lags
from smogwatch.schemas import MEASURES, STAT_SUFFIX

BLOCK_ROWS = 60
READING_ORDER = ("measured_at", "id")


def reading_aqi(readings: DataFrame) -> DataFrame:
    """Banded sub-indices, index and category of every reading."""
    i25 = banded_subindex(F.col("pm25"), PM25_BANDS)
    i10 = banded_subindex(F.col("pm10"), PM10_BANDS)
    return (readings.select("id", "station_id", "measured_at",
                            i25.alias("pm25_index"), i10.alias("pm10_index"))
            .withColumn("aqi", F.greatest("pm25_index", "pm10_index"))
            .withColumn("aqi_category", banded_category(F.col("aqi"))))


def _block_aggregates() -> list:
    """Partial-aggregatable statistics: min, max, exact sum, count, sum of squares."""
    aggs = [F.min("measured_at").alias("first_at"), F.max("measured_at").alias("last_at"),
            F.count(F.lit(1)).alias("_rows")]
    for m in MEASURES:
        s = STAT_SUFFIX[m]
        aggs += [F.min(m).alias(f"min_{s}"), F.max(m).alias(f"max_{s}"),
                 exact_sum_units(F.col(m)).alias(f"_sum_{s}"),
                 F.count(m).alias(f"_n_{s}"),
                 F.stddev_pop(m).alias(f"_std_{s}")]
    return aggs


def _finish_block(df: DataFrame, keys: list[str]) -> DataFrame:
    out = [F.col(k) for k in keys] + [F.col("first_at"), F.col("last_at")]
    for m in MEASURES:
        s = STAT_SUFFIX[m]
        n = F.col(f"_n_{s}")
        out += [F.col(f"min_{s}"), F.col(f"max_{s}"),
                F.when(n > 0, rounded_mean_from_units(F.col(f"_sum_{s}"), n)).alias(f"mean_{s}"),
                F.when(n > 0, round_half_away(F.col(f"_std_{s}"), 4)).alias(f"std_{s}")]
    stats = df.select(*out)
    aqi = banded_aqi(F.col("mean_pm25"), F.col("mean_pm10"), zero_is_missing=True)
    return stats.withColumn("aqi", aqi).withColumn("aqi_category", banded_category(F.col("aqi")))


def block_statistics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Block statistics of already-grouped rows (one output row per key)."""
    return _finish_block(rows.groupBy(*keys).agg(*_block_aggregates()), keys)


def block_metrics(readings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Statistics of every complete block of ``block_rows`` consecutive readings.

    Rows are numbered per station in (measured_at, id) order without a
    whole-station window; block b holds rows 60b+1..60b+60 and only full
    blocks are kept.
    """
    numbered = sequence_rows(readings, ["station_id"], list(READING_ORDER))
    blocks = numbered.withColumn("block_no", F.floor((F.col("seq") - 1) / block_rows).cast("int"))
    grouped = blocks.groupBy("station_id", "block_no").agg(*_block_aggregates())
    full = grouped.filter(F.col("_rows") == block_rows)
    return _finish_block(full, ["station_id", "block_no"])


def latest_block_stats(readings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Statistics of each station's newest ``block_rows`` readings."""
    newest = newest_rows(readings, ["station_id"],
                         [F.col("measured_at").desc(), F.col("id").desc()], block_rows)
    grouped = newest.groupBy("station_id").agg(*_block_aggregates())
    return _finish_block(grouped.filter(F.col("_rows") == block_rows), ["station_id"])


def latest_reading(readings: DataFrame) -> DataFrame:
    """The reading with the greatest (measured_at, id) of every station."""
    row = F.struct("id", "measured_at", *MEASURES)
    best = readings.groupBy("station_id").agg(
        F.max_by(row, F.struct("measured_at", "id")).alias("r"))
    return best.select("station_id", "r.id", "r.measured_at", *[f"r.{m}" for m in MEASURES])


def last_n_readings(readings: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` newest readings per station, numbered oldest first as ``pos``."""
    newest = newest_rows(readings, ["station_id"],
                         [F.col("measured_at").desc(), F.col("id").desc()], n, "_rank")
    count = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return (newest.withColumn("pos", (count - F.col("_rank") + 1).cast("int"))
            .select("station_id", "pos", "id", "measured_at", *MEASURES))


def series_positions(readings: DataFrame) -> DataFrame:
    """Position of each reading in its station's series and the gap to the previous one.

    The previous row is found inside chunks of consecutive positions, so a hot
    station is spread over many tasks.
    """
    numbered = sequence_rows(readings.select("id", "station_id", "measured_at"),
                             ["station_id"], list(READING_ORDER))
    lagged = with_lags(numbered, ["station_id"], ["measured_at"], 1, name=lambda c, k: "_prev_at")
    return lagged.select("id", "station_id", "measured_at", "seq",
                         seconds_between(F.col("measured_at"), F.col("_prev_at"))
                         .alias("gap_seconds"))


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Readings that repeat an earlier one (same station, time and measures).

    NULL equals NULL within a group. The kept row (smallest id) comes from an
    aggregate that map tasks pre-combine, so a group of copies holding a large
    share of the rows costs one row per map task; the join back is a
    null-safe equi-join whose skewed partitions adaptive execution splits.
    """
    group = ["station_id", "measured_at", *MEASURES]
    kept = (readings.groupBy(*group)
            .agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).drop("_n"))
    k = kept.select(*[F.col(c).alias(f"_k_{c}") for c in group], "kept_id")
    cond = [readings[c].eqNullSafe(k[f"_k_{c}"]) for c in group]
    joined = readings.select("id", *group).join(k, on=cond, how="inner")
    return (joined.filter(F.col("id") != F.col("kept_id"))
            .select("id", "kept_id", "station_id", "measured_at"))
