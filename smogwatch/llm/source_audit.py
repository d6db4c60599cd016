"""How the sources of each language differ in their words.

1. A first pass counts in how many documents of a language each term occurs; those
   with enough are kept.
2. The kept terms are sorted and turned into minimal transducers (``transducer``),
   each of a bounded number of terms, that map a term to its place in its language.
3. A second pass streams all texts through them and counts places by source. The
   transducers are broadcast in blocks of bounded size, with a pass for each; one
   block holds tens of millions of terms.
4. Blocks of terms are compared for all sources of a language at once. Places break
   ties and are turned back into terms only for the rows of the report.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.transducer import Transducer
from smogwatch.llm.words import text_bytes, text_pieces
from smogwatch.session import materialize, new_run_dir

# Letters are A-Z, a-z and everything beyond ASCII; only A-Z are made small.
LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])
SMALL = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
UNIT = 1000 ** 3
PIECE_BYTES = 8 << 20
# Counts that a task compares at once.
CELLS = 2_000_000


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Terms of several texts: the text's number of each, the distinct ones, and which each is."""
    data, bounds = text_bytes(texts)
    inside = LETTER[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=offsets[1:])
    terms = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets),
                                                                  pa.py_buffer(SMALL[data[inside]])]).dictionary_encode()
    return np.searchsorted(bounds, start, "right") - 1, terms.dictionary, terms.indices.to_numpy()


def shares(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / (total + terms)), exact for totals up to 10**15."""
    left, out = count + 1, 0
    for _ in range(3):
        whole, left = np.divmod(left * 1000, np.maximum(total + terms, 1))
        out = out * 1000 + whole
    return out + 1


def _by_language(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang`` and ``term`` of the terms in at least ``min_docs`` documents of a language."""
    def count(batches):
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=PIECE_BYTES):
                text, terms, which = terms_of(piece["text"])
                if not len(terms):
                    continue
                langs = piece["lang"].dictionary_encode()
                once = np.unique(text * len(terms) + which)
                keys = langs.indices.to_numpy().astype(np.int64)[once // len(terms)] * len(terms) + once % len(terms)
                keys, docs = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys // len(terms))).cast(pa.string()),
                     terms.take(pa.array(keys % len(terms))).cast(pa.string()), pa.array(docs)], ["lang", "term", "docs"])

    return (docs.select("lang", "text").mapInArrow(count, "lang string, term string, docs long").groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term"))


def term_transducers(terms: DataFrame, most: int = 250_000) -> DataFrame:
    """Transducers of at most ``most`` terms each, in order: ``lang``, ``shard``, ``n`` and ``data``."""
    def build(batches):
        shard, lang, held = TaskContext.get().partitionId() << 32, None, []

        def made():
            return pa.RecordBatch.from_pydict({"lang": [lang], "shard": [shard], "n": [len(held)],
                                               "data": [Transducer.build(held).to_bytes()]})
        for batch in batches:
            for name, term in zip(batch["lang"].to_pylist(), batch["term"].cast(pa.binary()).to_pylist()):
                if held and (name != lang or len(held) == most):
                    yield made()
                    shard, held = shard + 1, []
                lang = name
                held.append(term)
        if held:
            yield made()

    return (terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(build, "lang string, shard long, n long, data binary"))


def _blocks(shards: DataFrame, block_bytes: int):
    """Lists of (lang, first place, transducer) of about ``block_bytes`` each; the driver holds one at a time."""
    block, size = [], 0
    for row in shards.select("lang", "first", "data").toLocalIterator():
        if block and size + len(row["data"]) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row["lang"], row["first"], bytes(row["data"])))
        size += len(row["data"])
    if block:
        yield block


def count_places(docs: DataFrame, block: list[tuple[str, int, bytes]]) -> DataFrame:
    """Stream texts through transducers: how often each source has each ``place`` of its language."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches):
        machines: dict[str, list] = {}
        for lang, first, data in shared.value:
            machines.setdefault(lang, []).append((first, Transducer.from_bytes(data)))
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=PIECE_BYTES):
                text, terms, which = terms_of(piece["text"])
                if not len(terms):
                    continue
                groups = pa.StructArray.from_arrays([piece["lang"], piece["source"]], ["lang", "source"])
                names: dict[tuple, int] = {}
                group = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()])
                keys, counts = np.unique(group[text] * len(terms) + which, return_counts=True)
                owner, which = keys // len(terms), keys % len(terms)
                for lang in {lang for lang, _ in names} & machines.keys():
                    mine = np.flatnonzero(np.array([name == lang for name, _ in names])[owner])
                    used, back = np.unique(which[mine], return_inverse=True)
                    sought = terms.take(pa.array(used))
                    for first, machine in machines[lang]:
                        place = machine.places(sought)[back]
                        hit = np.flatnonzero(place >= 0)
                        if len(hit):
                            source = pa.array([s for _, s in names]).take(pa.array(owner[mine[hit]]))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([lang]).take(pa.array(np.zeros(len(hit), np.int64))), source,
                                 pa.array(place[hit] + first), pa.array(counts[mine[hit]])],
                                ["lang", "source", "place", "count"])

    return (docs.mapInArrow(count, "lang string, source string, place long, count long")
            .groupBy("lang", "source", "place").agg(F.sum("count").alias("count")))


def _compare(top: int):
    """Differences of all sources of a language over one block of its terms."""
    def compare(cells: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        total, terms = sources["total"].to_numpy(), sources["terms"][0].as_py()
        lang, first = sources["lang"][0].as_py(), sources["block"][0].as_py() * sources["width"][0].as_py()
        counts = np.zeros((len(names), min(sources["width"][0].as_py(), terms - first)), np.int64)
        row = {name: i for i, name in enumerate(names)}
        counts[[row[s] for s in cells["source"].to_pylist()], cells["place"].to_numpy() - first] = cells["count"].to_numpy()
        share, common = shares(counts, total[:, None], terms), shares(counts.sum(0), int(total.sum()), terms)
        out = []
        for i, name in enumerate(names):
            values = ((share[i] - share) ** 2 // share).sum(1)
            out += [(lang, name, other, None, value) for other, value in zip(names, values.tolist()) if other != name]
            more = np.flatnonzero((counts[i] > 0) & (share[i] > common))
            value = (share[i, more] - common[more]) ** 2 // common[more]
            best = np.argsort(-value, kind="stable")[:top]
            out += [(lang, name, None, place, v) for place, v in zip((first + more[best]).tolist(), value[best].tolist())]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [()] * 5, schema)], schema=schema)

    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("place", pa.int64()),
                        ("value", pa.int64())])
    return compare


def _spell(rows: pa.Table, shards: pa.Table) -> pa.Table:
    """Turn places back into terms."""
    if not rows.num_rows:
        machine, first = None, 0
    else:
        machine, first = Transducer.from_bytes(shards["data"][0].as_py()), shards["first"][0].as_py()
    terms = [machine.term(place - first).decode() for place in rows["place"].to_pylist()]
    return rows.select(["lang", "source", "value", "rank"]).append_column("item", pa.array(terms, pa.string()))


def compare_sources(docs: DataFrame, min_docs: int = 3, top: int = 200, block_bytes: int = 64 << 20) -> DataFrame:
    """Report which sources of a language differ, and by which terms.

    A term is a run of letters (A-Z made small, anything beyond ASCII as it is); a
    language keeps those in at least ``min_docs`` of its documents. A term's share in a
    source is its count plus one, relative to all, in billionths and plus one. The
    difference of a share p from q is floor((p - q)**2 / q); all arithmetic is exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: each other source of the language, with the sum of the differences
      from its shares;
    * part ``term``: the ``top`` terms with a greater share in the source than in the
      whole language, with that difference.

    Nulls in ``lang``, ``source`` and ``text`` count as empty. Each row counts as a
    document, copies too. Other columns are ignored.
    """
    docs, folder = _by_language(docs), new_run_dir(docs.sparkSession, "source_audit")
    shards = materialize(term_transducers(kept_terms(docs, min_docs)), f"{folder}/transducers")
    before = Window.partitionBy("lang").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    shards = materialize(shards.join(sizes, "shard"), f"{folder}/shards")  # a row for 250,000 terms
    empty = docs.sparkSession.createDataFrame([], "lang string, source string, place long, count long")
    empty.write.parquet(f"{folder}/counts")
    for block in _blocks(shards, block_bytes):
        count_places(docs, block).write.mode("append").parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.schema(empty.schema).parquet(f"{folder}/counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    langs = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.lit(CELLS) / F.count("*"))).alias("width")).join(
        shards.groupBy("lang").agg(F.sum("n").alias("terms")), "lang", "left").fillna(0, ["terms"])
    last = F.greatest(F.lit(0), F.floor((F.col("terms") - 1) / F.col("width")))
    sources = groups.fillna(0, ["total"]).join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), last)))
    cells = counts.join(langs.select("lang", "width"), "lang").select(
        "lang", F.floor(F.col("place") / F.col("width")).alias("block"), "source", "place", "count")
    found = materialize(cells.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        _compare(top), "lang string, source string, item string, place long, value long"), f"{folder}/found")

    group = Window.partitionBy("lang", "source")
    pairs = found.where("place is null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item")))
    terms = (found.where("place is not null").withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "place")))
             .where(F.col("rank") <= top))
    spans = shards.select(F.col("lang").alias("_lang"), F.col("shard").alias("owner"), "first", "n")
    terms = terms.join(spans, (F.col("lang") == F.col("_lang")) & (F.col("place") >= F.col("first"))
                       & (F.col("place") < F.col("first") + F.col("n")))
    terms = (terms.select("lang", "source", "place", "value", "rank", "owner").groupBy("owner")
             .cogroup(shards.groupBy("shard"))
             .applyInArrow(_spell, "lang string, source string, value long, rank int, item string"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(terms.withColumn("part", F.lit("term")).select(*columns)))
