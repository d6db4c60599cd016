"""Ordered per-series operations that stay parallel inside one hot series.

A window partitioned only by station sends a whole station to one task; a
station can hold a large share of all rows. These helpers split each series
into time buckets (or fixed-size chunks of positions), do the ordered work
inside those bounded pieces, and stitch the pieces together with small
per-bucket summaries:

* ``sequence_rows`` numbers rows 1..n per series from per-bucket counts;
* ``with_lags`` copies the last ``lookback`` rows of each chunk into the next
  chunk, so ``lag`` inside a chunk sees across the boundary;
* ``running_max_before`` gives the greatest earlier value per series;
* ``running_counts`` counts the flagged rows so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket when it is not sized from the data. Smaller
# buckets bound the work of one window partition more tightly; the
# per-bucket summary tables grow with (series x time span / width), not with
# the number of rows.
DEFAULT_BUCKET_SECONDS = 3600
# Rows per bucket aimed at when the width is sized from the data.
ROWS_PER_BUCKET = 1_000_000
_MAX_BUCKET_SECONDS = 366 * 86400
# Spans, in seconds, whose rows are counted to find the width.
BUCKET_UNITS = (3600, 60, 1, 1e-3, 1e-6)


def auto_bucket_seconds(df: DataFrame, keys: Sequence[str], time_col: str,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> float:
    """The widest bucket that no series fills with more than ``rows_per_bucket`` rows.

    The width is a whole number of hours, sized from the busiest hour of any series,
    so a stray reading far from the rest changes nothing. If that hour alone holds too
    many rows, minutes, seconds and so on are counted instead. Only rows of one series
    that share a microsecond cannot be parted.
    """
    times = df.where(F.col(time_col).isNotNull())
    for unit in BUCKET_UNITS:
        counts = times.groupBy(*keys, time_bucket(F.col(time_col), unit).alias("_unit")).count()
        busiest = counts.agg(F.max("count")).first()[0]
        if busiest is None:
            return DEFAULT_BUCKET_SECONDS
        if busiest <= rows_per_bucket:
            return min(unit * (rows_per_bucket // busiest), _MAX_BUCKET_SECONDS)
    return BUCKET_UNITS[-1]


# Rows per chunk when windows run over positions.
DEFAULT_CHUNK_ROWS = 4096


def time_bucket(ts: Column, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> Column:
    """Index of the ``bucket_seconds`` wide time bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(float(bucket_seconds) * 1e6)).cast("long")


def sequence_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  time_col: str = "measured_at", seq_col: str = "seq",
                  total_col: str | None = None,
                  bucket_seconds: float | None = None) -> DataFrame:
    """Add ``seq`` = 1..n per series in ``order``.

    ``order`` must start with ``time_col`` (ascending) so that time buckets
    are contiguous ranges of the order. With ``total_col`` the series length
    n is added too. Without ``bucket_seconds`` the width is sized from the
    data (``auto_bucket_seconds``).
    """
    keys = list(keys)
    if bucket_seconds is None:
        bucket_seconds = auto_bucket_seconds(df, keys, time_col)
    bucketed = df.withColumn("_bucket", time_bucket(F.col(time_col), bucket_seconds))
    w_local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = bucketed.withColumn("_local", F.row_number().over(w_local))
    # Bucket sizes straight from the scan: a plain count that map tasks
    # pre-aggregate, so this branch shuffles one row per (series, bucket, task).
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    w_prefix = (Window.partitionBy(*keys).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(w_prefix), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_bucket_rows").over(Window.partitionBy(*keys)))
    offsets = offsets.drop("_bucket_rows")
    joined = local.join(offsets, on=[*keys, "_bucket"], how="inner")
    return (joined.withColumn(seq_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def with_lags(df: DataFrame, keys: Sequence[str], columns: Sequence[str], lookback: int,
              seq_col: str = "seq", chunk_rows: int = DEFAULT_CHUNK_ROWS,
              name=lambda c, k: f"{c}_t_minus_{k}", leads: dict[str, int] | None = None) -> DataFrame:
    """Add ``lag(c, k)`` for k = lookback..1 by position ``seq``.

    Rows are grouped in chunks of ``chunk_rows`` consecutive positions; the
    last ``lookback`` rows of a chunk are also sent to the next chunk as
    context, and the first ``max(leads)`` rows of a chunk to the previous
    one, so every lag and lead is found inside one bounded window partition.
    ``leads`` maps an output column to ``(source column, k)`` pairs given as
    ``{out_name: (column, k)}``.
    """
    keys = list(keys)
    leads = leads or {}
    lead_span = max([k for _, k in leads.values()], default=0)
    if chunk_rows <= max(lookback, lead_span):
        raise ValueError("chunk_rows must exceed the lookback and lead span")
    pos = F.col(seq_col) - 1
    own = F.floor(pos / chunk_rows).cast("long")
    offset = pos - own * chunk_rows
    targets = F.array(own)
    if lookback:
        targets = F.when(offset >= chunk_rows - lookback, F.array(own, own + 1)).otherwise(targets)
    if lead_span:
        targets = F.when(offset < lead_span,
                         F.array_union(targets, F.array(own - 1))).otherwise(targets)
    spread = df.withColumn("_own", own).withColumn("_chunk", F.explode(targets))
    w = Window.partitionBy(*keys, "_chunk").orderBy(seq_col)
    out_cols = []
    for k in range(lookback, 0, -1):
        for c in columns:
            out_cols.append(F.lag(c, k).over(w).alias(name(c, k)))
    for out_name, (c, k) in leads.items():
        out_cols.append(F.lead(c, k).over(w).alias(out_name))
    result = spread.select("*", *out_cols)
    return result.filter(F.col("_chunk") == F.col("_own")).drop("_chunk", "_own")


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                       time_col: str, value_col: str, out_col: str,
                       bucket_seconds: float | None = None) -> DataFrame:
    """Add the greatest ``value_col`` among strictly earlier rows (by ``order``).

    ``order`` must start with ``time_col`` ascending. Inside a time bucket a
    window gives the running maximum; earlier buckets contribute one summary
    row each.
    """
    keys = list(keys)
    if bucket_seconds is None:
        bucket_seconds = auto_bucket_seconds(df, keys, time_col)
    bucketed = df.withColumn("_bucket", time_bucket(F.col(time_col), bucket_seconds))
    w_local = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = bucketed.withColumn("_local_max", F.max(value_col).over(w_local))
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bmax"))
    w_prefix = (Window.partitionBy(*keys).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_bucket.withColumn("_prefix_max", F.max("_bmax").over(w_prefix)).drop("_bmax")
    joined = local.join(prefix, on=[*keys, "_bucket"], how="inner")
    return (joined.withColumn(out_col, F.greatest("_prefix_max", "_local_max"))
            .drop("_bucket", "_local_max", "_prefix_max"))


def running_counts(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], time_col: str,
                   flags: dict[str, Column], bucket_seconds: float | None = None) -> DataFrame:
    """Count rows that have a flag, from the start of each series up to the row itself.

    Adds a column for each of ``flags`` and, as ``<name>_total``, the count of the whole
    series. ``order`` must start with ``time_col`` ascending. Rows are counted inside time
    buckets; earlier buckets contribute one summary row each.
    """
    keys = list(keys)
    if bucket_seconds is None:
        bucket_seconds = auto_bucket_seconds(df, keys, time_col)
    marks = {name: F.coalesce(flag.cast("int"), F.lit(0)) for name, flag in flags.items()}
    bucketed = df.withColumn("_bucket", time_bucket(F.col(time_col), bucket_seconds)).withColumns(
        {f"_is_{name}": mark for name, mark in marks.items()})
    here = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.withColumns({name: F.sum(f"_is_{name}").over(here) for name in flags})
    sums = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(f"_is_{name}").alias(f"_{name}") for name in flags])
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, "_bucket", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in flags],
                         *[F.sum(f"_{n}").over(series).alias(f"{n}_total") for n in flags])
    return (local.join(before, [*keys, "_bucket"])
            .withColumns({name: F.col(name) + F.col(f"_{name}") for name in flags})
            .drop("_bucket", *[f"_{n}" for n in flags], *[f"_is_{n}" for n in flags]))


def newest_rows(df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column],
                n: int, rank_col: str = "_rank") -> DataFrame:
    """The ``n`` first rows per series in ``order_desc`` with their rank.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per series.
    """
    w = Window.partitionBy(*keys).orderBy(*order_desc)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def time_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("measured_at", "id"),
                 partitions: int | None = None) -> DataFrame:
    """The series in ascending time, as range partitions sorted within.

    Range partitioning samples the keys, so one series can span several
    partitions; reading the partitions in order gives the whole order.
    """
    cols = [*keys, *order]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)
