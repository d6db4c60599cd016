"""Sources mixed to target weights by Poisson replication.

Each source gets the repetition rate that brings it to its share of the mix.
A document is repeated as often as a Poisson variable with that mean says; the
variable comes from a hash of the document's id and a seed, so a rerun, a lost
executor or another partitioning gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.session import checkpointed

# Sources whose rates are broadcast (a few hundred bytes each); beyond it Spark picks the join.
BROADCAST_SOURCES = 20_000


def uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0 ** -53)


def poisson_count(rate: Column, draw: Column) -> Column:
    """The Poisson variable with mean ``rate`` that a uniform ``draw`` stands for.

    Counts the cumulative probabilities of 0, 1, 2, ... that are not above the draw. They
    end 12 standard deviations and 20 above the mean, where less than 1e-16 is left.
    Logarithms keep large rates from underflowing.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")

    def below(total):
        return F.when(total <= draw, 1).otherwise(0)

    def step(state, k):
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("total"), (state["count"] + below(total)).alias("count"))

    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("total"), below(F.exp(-rate)).alias("count"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["count"]))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5,
                 growth: float = 1.0) -> DataFrame:
    """``source``, its ``size`` in bytes of text, target ``share`` and repetition ``rate``.

    ``weights`` gives targets by source (they are scaled to sum to 1; a source
    that is missing there gets 0). Without it a source's target is its size to
    ``power``: 1 keeps the proportions, 0 makes all sources equal. The mix has
    ``growth`` times the size of the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double")
                                       .alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        pairs = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
        known = F.element_at(F.create_map(*pairs), F.col("source")) if pairs else F.lit(None).cast("double")
        sizes = sizes.withColumn("weight", F.coalesce(known, F.lit(0.0)))
    sizes = checkpointed(sizes)
    size, weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    scale = growth * size / weight if weight else 0.0
    return sizes.select("source", "size", (F.col("weight") / F.lit(weight or 1.0)).alias("share"),
                        (F.col("weight") * F.lit(scale) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, growth: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares, in random order.

    Returns the columns of ``docs``, a document once for each copy. Documents
    without a source form a source of their own. Repeated rows get equal
    numbers of copies; a row without ``doc_id`` is told apart by its text.
    """
    rates = checkpointed(source_rates(docs, weights, power, growth)
                         .select(F.col("source").alias("_source"), F.col("rate").alias("_rate")))
    small = rates.count() <= BROADCAST_SOURCES
    rows = docs.select(F.struct("*").alias("_row"), F.col("source").alias("_of"),
                       F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("_id"))
    rows = rows.join(F.broadcast(rates) if small else rates, F.col("_of").eqNullSafe(F.col("_source")))
    copies = poisson_count(F.col("_rate"), uniform("_id", F.lit(seed)))
    copied = (rows.withColumn("_copies", copies).where("_copies > 0")
              .select("_row", "_id", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
              .select("_row", F.xxhash64("_id", "_copy", F.lit(seed)).alias("_order")))
    return copied.repartition("_order").sortWithinPartitions("_order").select("_row.*")
