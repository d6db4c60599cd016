"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share
their hash functions and are stored side by side: one slot holds a bit for each
language, so one look-up tells all languages that contain an n-gram. The number
of a text's n-grams that each language knows, less what its filter would answer
by mistake, decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.words import mix, small_letters, text_bytes, text_pieces

UNKNOWN = "und"


def letter_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of ``size`` bytes of each text, as numbers, and the text of each.

    Capitals are made small; whatever is not a letter counts as a space, and
    n-grams that begin with two spaces are left out.
    """
    data, bounds = text_bytes(texts)
    data = small_letters(data)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, np.uint8(32))
    n = max(len(data) - size + 1, 0)
    grams = np.zeros(n, np.uint64)
    for at in range(size):
        grams = grams << np.uint64(8) | data[at:at + n]
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    use = (owner[:n] == owner[size - 1:]) & ((data[:n] != 32) | (data[1:n + 1] != 32)) if n else np.zeros(0, bool)
    return grams[use], owner[:n][use]


@dataclass
class LanguageFilters:
    """Bloom filters of all languages; slot ``i`` has a bit for each language in ``slots[i]``."""

    languages: list[str]
    slots: np.ndarray
    size: int
    hashes: int

    @classmethod
    def build(cls, languages: list[str], grams: dict[str, np.ndarray], size: int, hashes: int = 3) -> LanguageFilters:
        """Filters with about 16 slots for each n-gram of the largest language."""
        width = 1 << int(max((len(g) for g in grams.values()), default=1) * 16).bit_length()
        filters = cls(languages, np.zeros((width, (len(languages) + 7) // 8), np.uint8), size, hashes)
        for number, language in enumerate(languages):
            for slot in filters._places(grams[language]):
                filters.slots[slot, number // 8] |= np.uint8(1 << number % 8)
        return filters

    def _places(self, grams: np.ndarray):
        for salt in range(self.hashes):
            yield (mix(grams, 20 + salt) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def mistakes(self) -> np.ndarray:
        """Share of unknown n-grams that each language's filter takes for known."""
        bits = np.unpackbits(self.slots, axis=1, bitorder="little")[:, :len(self.languages)]
        return bits.mean(axis=0) ** self.hashes

    def known(self, grams: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Per text and language, how many n-grams the language's filter has."""
        found = np.full((len(grams), self.slots.shape[1]), 255, np.uint8)
        for slot in self._places(grams):
            found &= self.slots[slot]
        return np.stack([np.bincount(text[(found[:, n // 8] >> (n % 8) & 1).astype(bool)], minlength=texts)
                         for n in range(len(self.languages))], axis=1)


def learn_languages(docs: DataFrame, size: int = 4, min_share: float = 2e-5) -> LanguageFilters:
    """Filters of the n-grams that make up ``min_share`` or more of a language's.

    Counts cover every row with ``text`` and ``lang``. A language has at most
    ``1 / min_share`` such n-grams, however large the corpus is. Languages are
    ordered by their number of n-grams.
    """
    def count(batches):
        for batch in batches:
            for piece in text_pieces(batch):
                langs = piece["lang"].dictionary_encode()
                grams, text = letter_ngrams(piece["text"], size)
                index = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[text]
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    found, n = np.unique(grams[index == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()),
                                                      pa.array(found.view(np.int64)), pa.array(n)],
                                                     ["lang", "gram", "n"])

    counts = (docs.where("text is not null and lang is not null").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").where(F.col("n") >= F.col("total") * min_share)
    grams, weight = {}, {}
    for row in frequent.groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.first("total").alias("total")).collect():
        grams[row.lang], weight[row.lang] = np.array(row.grams, np.int64).view(np.uint64), row.total
    return LanguageFilters.build(sorted(grams, key=lambda lang: (-weight[lang], lang)), grams, size)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the share of the text's
    n-grams that the language knows (0 to 1). A text that is null or has no
    letters gets ``UNKNOWN`` and 0, and so do all texts if no language was
    learned. Between equal counts the larger language wins. Only ``text`` is
    looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(  # sized by min_share and the number of languages
        (filters.languages, filters.slots.tobytes(), filters.slots.shape, filters.size, filters.hashes))

    def identify(batches):
        languages, slots, shape, size, hashes = shared.value
        own = LanguageFilters(languages, np.frombuffer(slots, np.uint8).reshape(shape), size, hashes)
        wrong = own.mistakes()
        for batch in batches:
            for piece in text_pieces(batch):
                texts = piece["text"]
                grams, text = letter_ngrams(texts, size)
                total = np.bincount(text, minlength=len(texts))[:, None]
                if languages:
                    known = np.clip((own.known(grams, text, len(texts)) - total * wrong) / (1 - wrong), 0, None)
                else:
                    known = np.zeros((len(texts), 1))
                best = known.argmax(axis=1)
                score = np.clip(known.max(axis=1) / np.maximum(total[:, 0], 1), 0, 1)
                named = [bool(languages) and t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array([languages[b] if ok else UNKNOWN for b, ok in zip(best, named)], pa.string()),
                     pa.array(np.where(named, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")
