"""Exact duplicates by radix partitioning, most significant bytes first.

Texts are split by their length and first bytes, then each group that still has
several members by the next bytes, and so on until a group has one member or
its texts have ended. Texts that end in one group are equal byte for byte; no
digest decides. Later steps read more bytes at once, so the number of steps
grows with the logarithm of the longest text up to ``MOST_BYTES``, and only
texts that are still in company take part in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.session import checkpointed

# Bytes read in the first step; each later step reads 64 times as many, up to MOST_BYTES.
FIRST_BYTES, MOST_BYTES = 64, 1 << 20


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose ``text`` is equal.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    ``doc_id`` of the group), ``group_size``, ``kept`` (whether this is the row
    that stays) and the columns named in ``carry``. A null text equals an empty
    one. Rows that repeat a ``doc_id`` together with its text get the same
    answer. A null ``doc_id`` stays only if its whole group has none.
    """
    rest = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", *carry, rest.alias("_rest"), F.lit(0).cast("long").alias("_group"),
                       F.octet_length(rest).alias("_length"))
    width, done = FIRST_BYTES, None
    while True:
        rows = rows.withColumn("_digit", F.substring("_rest", 1, width))
        key = ["_group", "_length", "_digit"]
        shared = (rows.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                  .where("group_size > 1"))
        # Written once, so that every task sees the same group numbers.
        shared = checkpointed(shared.withColumn("_next", F.monotonically_increasing_id()))
        split = rows.join(shared, key, "left")
        ended = F.col("_next").isNull() | (F.col("_length") <= width)
        out = split.where(ended).select(
            "doc_id", F.when(F.col("_next").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), *carry)
        done = out if done is None else done.unionByName(out)
        open_ = split.where(~ended).select(
            "doc_id", *carry, F.expr(f"substring(_rest, {width + 1})").alias("_rest"), F.col("_next").alias("_group"),
            (F.col("_length") - width).alias("_length"))
        if shared.where(F.col("_length") > width).isEmpty():
            return done.select("doc_id", "keep_id", "group_size",
                               F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *carry)
        rows, width = checkpointed(open_), min(width * 64, MOST_BYTES)
