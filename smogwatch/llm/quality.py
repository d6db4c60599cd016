"""Quality rules by divergence from what a language looks like.

For each language the corpus itself gives two reference histograms: classes of
characters, and common words. A document is measured by its Jensen-Shannon
distance to them. Plain counts come first: texts that are too short to judge, or
mostly repeat themselves, fail without a look at their histograms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.words import WordReader, group_starts, mix, text_bytes, text_pieces

SYMBOLS = "#*$%&|<>"
CLASSES = ("small letter", "capital", "digit", "space", "punctuation", "symbol", "other")
# Words are counted by 12 bits of their hash: a common word stands out from its bucket.
WORD_BUCKETS = 4096
# Share of a language's words from which a word is common: 333 of them at most.
COMMON_SHARE = 0.003


def _classes() -> np.ndarray:
    """Class of each byte; all bytes of a character beyond ASCII are letters."""
    of = np.full(256, 6, np.int64)
    for code in range(256):
        char = chr(code)
        if code >= 128 or char.islower():
            of[code] = 0
        elif char.isupper():
            of[code] = 1
        elif char.isdigit():
            of[code] = 2
        elif char.isspace():
            of[code] = 3
        elif char in ".,;:!?'\"()-":
            of[code] = 4
        elif char in SYMBOLS:
            of[code] = 5
    return of


def _histograms(reader: WordReader, classes: np.ndarray, texts: pa.Array) -> np.ndarray:
    """One row per text: counts of its words by bucket, then of its characters by class."""
    data, bounds = text_bytes(texts)
    words, width = reader.read(texts, lower=True), WORD_BUCKETS + len(CLASSES)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    bucket = (words.hash >> np.uint64(52)).astype(np.int64)
    cells = np.concatenate([words.text * width + bucket, owner * width + WORD_BUCKETS + classes[data]])
    return np.bincount(cells, minlength=len(texts) * width).reshape(len(texts), width)


def language_references(docs: DataFrame, rules: QualityRules,
                        min_words: int = 1000) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Common words' buckets, their shares and the shares of character classes, for each language.

    Counts cover the documents with a ``lang`` that aren't too short or
    repetitive. Equal texts count once, so that a text copied many times doesn't
    pass for the language. A language needs ``min_words`` words in all to serve
    as a reference.
    """
    def count(batches):
        plain, letters, classes = WordReader(), WordReader(letters=True), _classes()
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=1 << 19):
                words = plain.read(piece["text"])
                piece = piece.filter(pa.array(~_base_failed(words, _repeat_words(words), rules)))
                found = _histograms(letters, classes, piece["text"])
                text, cell = np.nonzero(found)
                ends = pa.array(np.searchsorted(text, np.arange(len(found) + 1)).astype(np.int32))
                cells, n = (pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (cell, found[text, cell]))
                yield pa.RecordBatch.from_arrays([piece["lang"], piece["mark"], cells, n], ["lang", "mark", "cell", "n"])

    counts = (docs.where("lang is not null").select("lang", F.xxhash64("text").alias("mark"), "text")
              .mapInArrow(count, "lang string, mark long, cell array<int>, n array<int>")
              .dropDuplicates(["lang", "mark"]).select("lang", F.inline(F.arrays_zip("cell", "n")))
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")))
    is_word = F.col("cell") < WORD_BUCKETS
    by_lang = counts.groupBy("lang").agg(
        F.sum(F.when(is_word, F.col("n"))).alias("words"),
        F.collect_list(F.struct("cell", "n")).alias("cells"))  # 4103 cells at most
    rows = by_lang.where(F.col("words") >= min_words).select("lang", "words", F.filter(
        "cells", lambda c: (c["cell"] >= WORD_BUCKETS) | (c["n"] >= F.col("words") * COMMON_SHARE)).alias("cells"))
    references = {}
    for row in rows.orderBy("lang").toLocalIterator():
        cells = sorted((c.cell, c.n) for c in row.cells)
        common = [(cell, n / row.words) for cell, n in cells if cell < WORD_BUCKETS]
        chars = np.zeros(len(CLASSES))
        for cell, n in cells[len(common):]:
            chars[cell - WORD_BUCKETS] = n
        shares = np.array([share for _, share in common])
        references[row.lang] = (np.array([cell for cell, _ in common], np.int64), np.append(shares, 1 - shares.sum()),
                                chars / chars.sum())
    return references


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to a distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2

    def against(a):
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.clip((against(p) + against(np.broadcast_to(reference, p.shape))) / 2, 0, 1))


def _repeat_words(words) -> np.ndarray:
    """Per text, the words inside three-word windows that occur twice or more in it."""
    windows, whole = words.runs(3)
    at = np.flatnonzero(whole)
    key = windows[at] + mix(words.text[at].astype(np.uint64), 9)
    order = np.argsort(key, kind="stable")
    new = group_starts(key[order])
    size = np.diff(np.append(new, len(order)))
    often = at[order[np.repeat(size > 1, size)]]
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[often + shift] = True
    return np.bincount(words.text[inside], minlength=len(words.first) - 1)


def _base_failed(words, repeats: np.ndarray, rules: QualityRules) -> np.ndarray:
    """Whether each text is too short or mostly repeats itself."""
    count = np.diff(words.first)
    return (count < rules.min_words) | (100 * repeats > rules.max_repeat_percent * count)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class QualityRules:
    """Limits of the quality rules.

    A text fails at once with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them inside repeated three-word windows. Otherwise
    it is kept if its distances stay below ``max_chars`` and ``max_common``, or if
    there is no reference for its language that it could be held against. Short texts differ by chance, so each limit is eased by its ``noise`` over
    the square root of the word count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_chars: float = 0.16
    max_common: float = 0.15
    noise: tuple[float, float] = (1.0, 2.0)


class Judge:
    """Applies the rules to pieces of the corpus; one per task."""

    def __init__(self, references: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]], rules: QualityRules):
        self.references, self.rules = references, rules
        self.plain, self.letters, self.classes = WordReader(), WordReader(letters=True), _classes()
        self.symbols = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])

    def measure(self, texts: pa.Array, langs: pa.Array) -> dict[str, np.ndarray]:
        """Counts, distances and verdicts by column name."""
        n, rules = len(texts), self.rules
        data, bounds = text_bytes(texts)
        words = self.plain.read(texts)
        owner = np.repeat(np.arange(n), np.diff(bounds))
        count = np.diff(words.first)
        spaces = np.isin(data, [32, *range(9, 14)])
        lines = [[line for line in bytes(data[a:b]).split(b"\n") if line.strip()] for a, b in zip(bounds, bounds[1:])]
        repeats = _repeat_words(words)
        failed = _base_failed(words, repeats, rules)
        chars, common = self._distances(texts)
        known = np.array([lang in self.references for lang in langs.to_pylist()], bool)
        by_chance = 1 / np.sqrt(np.maximum(count, 1))
        return {"n_words": count, "word_chars": np.bincount(owner[((data & 0xC0) != 0x80) & ~spaces], minlength=n),
                "n_symbols": np.bincount(owner[self.symbols[data]], minlength=n),
                "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64), "n_repeat_words": repeats,
                "base_failed": failed, "char_distance": chars, "word_distance": common,
                "kept": ~failed & (~known | (chars <= rules.max_chars + rules.noise[0] * by_chance)
                                   & (common <= rules.max_common + rules.noise[1] * by_chance))}

    def _distances(self, texts: pa.Array) -> np.ndarray:
        """Distance of characters and of common words to the language that fits best; 0 without references."""
        found = _histograms(self.letters, self.classes, texts)
        words, chars = found[:, :WORD_BUCKETS], found[:, WORD_BUCKETS:]
        best = np.full((3, len(texts)), np.inf if self.references else 0.0)
        for common, word_shares, char_shares in self.references.values():
            known = words[:, common]
            rest = words.sum(axis=1, keepdims=True) - known.sum(axis=1, keepdims=True)
            distance = np.array([divergence(chars, char_shares), divergence(np.hstack([known, rest]), word_shares)])
            total = distance.sum(axis=0)
            best = np.where(total < best[0], np.vstack([total, distance]), best)
        return best[1:]


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Counts, distances and the verdict for each document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``SYMBOLS``), ``n_dup_lines`` (lines with a word that equal
    an earlier line), ``n_repeat_words`` (words in three-word windows found
    twice or more), ``base_failed``, ``char_distance``, ``word_distance`` (to the
    language that fits best) and ``kept``. Distances reject a text only if its
    ``lang`` has a reference; without any references they are 0. A null text has
    no words and fails.
    """
    references = language_references(docs, rules)

    def score(batches):
        judge = Judge(references, rules)
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=1 << 19):
                found = judge.measure(piece["text"], piece["lang"])
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").mapInArrow(
        score, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)
               + ", base_failed boolean, char_distance double, word_distance double, kept boolean")


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs``, with all their columns, that pass the rules."""
    references = language_references(docs, rules)

    def keep(batches):
        judge = Judge(references, rules)
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=1 << 19):
                yield piece.filter(pa.array(judge.measure(piece["text"], piece["lang"])["kept"]))

    return docs.mapInArrow(keep, docs.schema)
