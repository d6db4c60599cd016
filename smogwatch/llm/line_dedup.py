"""Repeated runs of lines, found by winnowing.

Of every ``min_lines`` consecutive lines the one with the smallest hash is a
fingerprint, so two documents that share such a run share a fingerprint at the
same place in it. Fewer lines have one too if they hold ``min_words`` words: a
long passage counts however it is broken into lines. Fingerprints that occur
once are dropped. Around the others, a match extends as far as the runs that hold the
fingerprint agree, on both sides of it; runs that occur earlier in the corpus are
deleted. DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.session import checkpointed


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` loops over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(pieces: Column) -> Column:
    """Place, hash and number of words of each line that isn't blank."""
    return F.filter(F.transform(pieces, lambda line, at: F.struct(
        at.alias("at"), F.when(F.trim(line) != "", F.xxhash64(F.trim(line))).alias("hash"),
        F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))),
        lambda line: line["hash"].isNotNull())


def _runs(text: Column, min_lines: int, min_words: int) -> Column:
    """Each run of ``min_lines`` lines, and each shorter one of ``min_words`` words.

    A run has its start and number of lines, its fingerprint and where that is, and its hash.
    """
    def run(lines, start, length):
        part = F.slice(lines, start, length)
        enough = F.size(part) == length
        if length < min_lines:
            enough &= F.aggregate(part["words"], F.lit(0), lambda total, words: total + words) >= min_words
        return F.when(enough, _let(part["hash"], lambda hashes: F.struct(
            start.alias("start"), F.lit(length).alias("lines"), F.array_min(hashes).alias("key"),
            (start + F.array_position(hashes, F.array_min(hashes)).cast("int")).alias("at"),
            F.xxhash64(hashes).alias("run"))))

    return _let(_lines(F.split(text, "\n", -1)), lambda lines: F.array_compact(F.flatten(F.transform(
        lines, lambda _, at: F.array(*[run(lines, at + 1, length) for length in range(1, min_lines + 1)])))))


def repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """``doc`` and ``found``: ``start`` and ``lines`` of its runs that also occur earlier in the corpus.

    ``docs`` has ``doc`` (anything that sorts) and ``text``; starts count lines
    that aren't blank, from 1.
    """
    runs = docs.select("doc", _runs(F.col("text"), min_lines, min_words).alias("runs"))
    prints = F.array_distinct(F.transform("runs", lambda r: F.struct(r["key"], r["at"])))
    shared = (runs.select(F.inline(prints).alias("key", "at")).groupBy("key").count().where("count > 1")
              .select("key"))
    near = checkpointed(runs.select("doc", F.inline("runs")).join(shared, "key", "left_semi"))
    first = (near.groupBy("key", "run").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    later = near.join(first, ["key", "run"]).where(F.struct("doc", "start") > F.col("first"))
    return later.groupBy("doc").agg(F.collect_set(F.struct("start", "lines")).alias("found"))


def _without(text: Column, runs: Column) -> Column:
    """The text without the lines of ``runs``."""
    covered = F.array_distinct(F.flatten(F.transform(
        runs, lambda r: F.sequence(r["start"], r["start"] + r["lines"] - 1))))
    return _let(F.split(text, "\n", -1), lambda pieces: _let(
        F.transform(_lines(pieces), lambda line: line["at"]), lambda places: _let(
            F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1),
                           F.transform(covered, lambda n: F.get(places, n - 1))),
            lambda kept: F.array_join(F.transform(kept, lambda at: F.get(pieces, at)), "\n"))))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """Delete runs of ``min_lines`` lines or ``min_words`` words or more that occur earlier in the corpus.

    Earlier means in a row with a smaller ``doc_id``, or further up in the same
    text. Lines are compared without outer spaces; blank lines don't count and
    stay. Returns the columns of ``docs`` with the shortened ``text``; every row
    stays, also one whose text is now empty. A null text stays null. Rows with the
    same ``doc_id`` and text are one document and don't repeat each other; a null
    ``doc_id`` comes first.
    """
    doc = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("mark"))
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"), "text")
    found = (repeated_runs(rows.select("doc", "text"), min_lines, min_words)
             .select(F.col("doc.id").alias("id"), F.col("doc.mark").alias("mark"), "found"))
    rows = rows.join(found, F.col("doc.id").eqNullSafe(F.col("id")) & (F.col("doc.mark") == F.col("mark")), "left")
    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("found")))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
