"""A filter that spares texts the shuffle of a join when only few ids can match.

Ids are marked in a bitmap that every task gets. It never takes more than
``PLACES`` bits, however many ids there are: a filled one lets more rows through,
so the join that follows still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 26
# Bits in one value of Spark's bitmap functions.
MAP_BITS = 1 << 15


def _place() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(PLACES))


def mark_possible(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``possible``: false only where ``doc_id`` is not among those of ``ids``."""
    number, bit = F.floor(_place() / MAP_BITS), _place() % MAP_BITS
    maps = ids.groupBy(number.alias("_map")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.col("_bits").substr((bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0
    return (docs.withColumn("_map", number).join(F.broadcast(maps), "_map", "left")
            .select(*docs.columns, F.coalesce(marked, F.lit(False)).alias("possible")))
