"""Removal of passages that repeat across a corpus, by seed and extend.

Every run of ``min_words`` words is represented by one seed inside it: of its
short word sequences the one with the smallest hash. Equal runs have equal
seeds at equal places, so only occurrences of the same seed have to meet.

1. Each task finds the seeds of its documents. A seed stands for the
   consecutive runs that chose it, and carries a short hash of each: how far
   the match around it reaches to the left and to the right. A seed whose whole
   surroundings occur earlier in the same batch is settled there, so a passage
   that a third of all documents share reaches the shuffle once per batch.
2. Seeds meet in buckets. There a match is extended run by run on both sides of
   the seed; runs that occur earlier in the corpus become spans.
3. Spans return to their documents, where overlapping ones merge into maximal
   repeats and are cut out.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.blocks import bucket_count, bucket_of, packed, unpacked, with_columns
from smogwatch.llm.words import WordReader, group_starts, mix, text_pieces

SEED = np.dtype([("key", "<u8"), ("doc", "<i8"), ("mark", "<u4"), ("home", "<u4"), ("start", "<i4"),
                 ("runs", "<u2")])
SPAN = np.dtype([("doc", "<i8"), ("mark", "<u4"), ("home", "<u4"), ("start", "<i4"), ("end", "<i4")])
NO_ID = -(1 << 63)
# Runs that a task holds before it sends their seeds on.
RUNS_AT_ONCE = 1_500_000
# Text that a bucket gets.
BUCKET_BYTES = 4 << 20


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value among ``width`` from each position on."""
    at, span = np.arange(len(values)), 1

    def better(left, right):
        return np.where(values[left] <= values[right], left, right)

    while 2 * span <= width:
        at, span = better(at[:-span], at[span:]), 2 * span
    return better(at[:len(values) - width + 1], at[width - span:][:len(values) - width + 1])


def _seeds(reader: WordReader, batch: pa.RecordBatch, min_words: int, seed_words: int):
    """Seeds of a piece of the corpus and the hashes of the runs they stand for."""
    words = reader.read(batch["text"])
    runs, whole = words.runs(min_words)
    at = np.flatnonzero(whole)
    if not len(at):
        return np.zeros(0, SEED), np.zeros(0, np.uint64)
    grams = words.runs(seed_words)[0]
    chosen = _smallest(grams, min_words - seed_words + 1)[at]
    new = group_starts(chosen)
    seeds = np.zeros(len(new), SEED)
    text = words.text[at[new]]
    seeds["key"] = grams[chosen[new]]
    seeds["doc"] = batch["doc_id"].to_numpy()[text]
    seeds["mark"] = batch["mark"].to_numpy().astype(np.uint32)[text]
    seeds["home"] = batch["home"].to_numpy().astype(np.uint32)[text]
    seeds["start"] = at[new] - words.first[text]
    seeds["runs"] = np.diff(np.append(new, len(at)))
    return seeds, runs[at]


def _bucket(seeds: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each seed; seeds are the smallest of many hashes, so they are spread out again."""
    return bucket_of(mix(seeds["key"], 12), buckets)


def _later(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which entries have an equal key at an earlier (doc, start)."""
    order = np.lexsort((start, doc, key))
    new = group_starts(key[order])
    first = np.repeat(order[new], np.diff(np.append(new, len(order))))
    later = np.zeros(len(key), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def _spans(seeds: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    spans = np.zeros(len(seeds), SPAN)
    for name in ("doc", "mark", "home"):
        spans[name] = seeds[name]
    spans["start"], spans["end"] = start, end
    return spans


def repeated_spans(docs: DataFrame, buckets: int, min_words: int = 20, seed_words: int = 5) -> DataFrame:
    """Spans of words that occur earlier in the corpus, packed as ``SPAN`` records.

    ``docs`` has ``doc_id``, ``mark`` (32 bits that tell rows with one id apart), ``home``
    (the bucket, below ``buckets``, that its spans go to) and ``text``. Returns ``home`` and
    ``data``. The spans of a document may overlap.
    """

    def find(batches):
        reader, parts = WordReader(), []
        for batch in batches:
            for piece in text_pieces(batch):
                parts.append(_seeds(reader, piece, min_words, seed_words))
                if sum(len(runs) for _, runs in parts) >= RUNS_AT_ONCE:
                    yield from settle(parts)
                    parts = []
        yield from settle(parts)

    def settle(parts):
        seeds, runs = (np.concatenate(x) for x in zip(*parts)) if parts else ((), ())
        if not len(seeds):
            return
        begin = np.cumsum(seeds["runs"], dtype=np.int64) - seeds["runs"]
        around = mix(np.add.reduceat(mix(runs, 2), begin)) ^ seeds["key"]
        settled = _later(around, seeds["doc"], seeds["start"])
        known = seeds[settled]
        if len(known):
            ends = known["start"] + known["runs"].astype(np.int32) + (min_words - 1)
            yield with_columns(packed(_spans(known, known["start"], ends), _bucket(known, buckets), "spans"), names, types)
        rest = seeds[~settled]
        bucket = _bucket(rest, buckets)
        short = (runs[np.repeat(~settled, seeds["runs"])] >> np.uint64(32)).astype("<u4")
        yield with_columns(pa.RecordBatch.from_arrays(
            [*packed(rest, bucket, "seeds").columns, packed(short, np.repeat(bucket, rest["runs"]))["data"]],
            ["bucket", "seeds", "runs"]), names, types)

    def extend(table):
        seeds, runs = unpacked(table, SEED, "seeds"), unpacked(table, np.dtype("<u4"), "runs")
        known = unpacked(table, SPAN, "spans")
        owner = np.repeat(np.arange(len(seeds)), seeds["runs"])
        begin = np.cumsum(seeds["runs"], dtype=np.int64) - seeds["runs"]
        start = seeds["start"][owner] + (np.arange(len(owner)) - begin[owner]).astype(np.int32)
        key = mix(seeds["key"][owner], 3) + mix(runs.astype(np.uint64), 4)
        later = np.flatnonzero(_later(key, seeds["doc"][owner], start))
        # Neighbouring runs of one seed make one span.
        new = group_starts(owner[later], later - np.arange(len(later)))
        last = later[np.append(new[1:], len(later)) - 1] if len(new) else later
        found = _spans(seeds[owner[later[new]]], start[later[new]], start[last] + min_words)
        spans = np.concatenate([known, found])
        return pa.Table.from_batches([packed(spans, spans["home"].astype(np.int64))]).rename_columns(["home", "data"])

    names, types = ("bucket", "seeds", "runs", "spans"), (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return (docs.select("doc_id", "mark", "home", "text")
            .mapInArrow(find, "bucket long, seeds binary, runs binary, spans binary")
            .groupBy("bucket").applyInArrow(extend, "home long, data binary"))


def remove_repeats(docs: DataFrame, min_words: int = 20, seed_words: int = 5) -> DataFrame:
    """Cut every passage of ``min_words`` words or more that occurs earlier in the corpus.

    A run of ``min_words`` consecutive words of one document is a repeat if the
    same words also start earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one. Every word that a repeat covers is removed; runs
    are judged on the input. Runs are compared by hashes of 96 bits.

    Returns one row per input row: ``doc_id``, ``text`` (the kept words joined
    by one space), ``n_words`` and ``n_removed``. A null or blank text has no
    words and gives an empty text. Equal rows get equal results and do not count
    as repeats of each other. A null ``doc_id`` sorts before all others. Other
    columns of ``docs`` are ignored.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("mark"), "text")
    buckets = bucket_count(rows, BUCKET_BYTES)
    rows = rows.withColumn("home", F.pmod(F.xxhash64("doc_id", "mark"), F.lit(buckets)))
    spans = repeated_spans(rows, buckets, min_words, seed_words)

    def cut(texts, spans):
        found = np.unique(unpacked(spans, SPAN))
        starts = group_starts(found["doc"], found["mark"])
        where = {(int(found["doc"][a]), int(found["mark"][a])): found[a:b]
                 for a, b in zip(starts, [*starts[1:], len(found)])}
        out = []
        for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
            data = (text or "").encode()
            words = data.split()
            gone = where.get((doc_id, zlib.crc32(data)))
            kept = words
            if gone is not None:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, gone["start"], 1)
                np.add.at(depth, gone["end"], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            out.append((None if doc_id == NO_ID else doc_id, b" ".join(kept).decode(), len(words),
                        len(words) - len(kept)))
        return pa.table(dict(zip(("doc_id", "text", "n_words", "n_removed"), map(list, zip(*out))))
                        if out else {n: [] for n in schema.names}, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
                        ("n_removed", pa.int64())])
    return (rows.select("home", "doc_id", "text").groupBy("home")
            .cogroup(spans.groupBy("home"))
            .applyInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))
