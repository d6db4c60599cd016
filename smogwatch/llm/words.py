"""Words of a batch of texts, found and hashed with array operations.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, so the same words come out of ``bytes.split()``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier of the polynomial hashes and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of text worked on at once; a longer text is one piece of its own.
PIECE_BYTES = 1 << 20


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values over the whole range (one-to-one for each salt)."""
    x = values + np.uint64((salt * BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_pieces(batch: pa.RecordBatch, column: str = "text",
                piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``piece_bytes`` of text each."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // piece_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text begins and ends in it.

    A null text counts as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def small_letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals of Western Europe made small."""
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    data[1:][capital] += np.uint8(32)
    return data


class Words:
    """Words of several texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``text`` holds the
    text number, ``hash`` a 64-bit hash and ``start``/``end`` the byte range of each word.
    """

    def __init__(self, first, text, start, end, hashes, powers, inverses):
        self.first, self.text, self.start, self.end, self.hash = first, text, start, end, hashes
        self._powers, self._inverses = powers, inverses

    def __len__(self) -> int:
        return len(self.text)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the ``length`` words from each word on, and whether they lie in one text.

        Both arrays are ``length - 1`` shorter than the words.
        """
        n = len(self) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hash * self._powers[:len(self)], out=sums[1:])
        hashes = (sums[length:] - sums[:n]) * self._inverses[:n]
        return mix(hashes, length), self.text[:n] == self.text[length - 1:]


class WordReader:
    """Reads words; keeps the tables that hashing needs, so make one per task.

    With ``letters``, words are runs of letters only: of A-Z, a-z and everything beyond ASCII.
    """

    def __init__(self, letters: bool = False):
        self._byte = mix(np.arange(256, dtype=np.uint64), 1)
        self._space = np.zeros(256, bool)
        self._space[[32, *range(9, 14)]] = True
        if letters:
            self._space[:128] = [not chr(c).isalpha() for c in range(128)]
        self._letters = letters
        self._lower = np.arange(256, dtype=np.uint8)
        self._lower[65:91] += 32
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self._powers):
            size = max(size, 2 * len(self._powers))
            for name, base in (("_powers", BASE), ("_inverses", INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))

    def read(self, texts: pa.Array, lower: bool = False) -> Words:
        """Words of ``texts``; ``lower`` makes A-Z small before hashing."""
        data, bounds = text_bytes(texts)
        if lower:
            data = small_letters(data) if self._letters else self._lower[data]
        self._grow(len(data) + 1)
        inside = ~self._space[data]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        ends[:-1] &= ~inside[1:]
        ends[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte[data] * self._powers[:len(data)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * self._inverses[start])
        first = np.searchsorted(start, bounds)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        return Words(first, text, start, end, hashes, self._powers, self._inverses)


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Positions at which a new group of equal neighbours begins."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)
