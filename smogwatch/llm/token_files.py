"""Token ids of a corpus as flat binary files that can be memory-mapped.

Each task writes the documents of one range of ids as three files:

* ``00007.ids``      ids of all documents, one after another: unsigned, little-endian,
  16 bits wide if the vocabulary fits and 32 otherwise;
* ``00007.offsets``  where each document begins, and where the last one ends, as
  unsigned 64-bit positions in the ``ids`` file;
* ``00007.docs``     the documents' ids, signed 64-bit.

``files.json`` lists the files with the number of documents and ids before each:
prefix sums over the counts that the tasks return. A file gets its name when it is
complete, so a task that runs again replaces it by the same content.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.words import text_pieces

NO_ID = -(1 << 63)
SUFFIXES = ("ids", "offsets", "docs")
# A word of small Latin letters, perhaps with a punctuation mark behind it.
PLAIN = re.compile("([a-zß-öø-ɏ]+)([.,;:!?]?)").fullmatch
# Byte-level vocabularies write each byte as a character: printable ones of Latin-1 as themselves.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - PRINTABLE))}


def read_tokenizer(path: str | None = None) -> str:
    """Definition of a tokenizer: the file at ``path``, or the 49k word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def mounted(folder: str) -> str:
    """Path of a folder that all machines have mounted, as memory mapping needs."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a mounted folder, not {folder}")
    return unquote(parts.path) if parts.scheme else folder


class TextEncoder:
    """Ids of many texts at once.

    If the tokenizer drops white space, words are encoded apart and each distinct one
    once. If it then also leaves words of plain letters whole, they go straight to its model.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._marks = {mark: self._encode(mark) for mark in ("", *".,;:!?")}
        self._apart = self._encode("a b\n!c") == [i for t in ("a", "b", "!c") for i in self._encode(t)]
        self._plain = self._apart and all(self._encode(w + m) == self._letters(w.lower()) + ids
                                          for w in ("Word", "wORDING", "xqzj", "Àéñß") for m, ids in self._marks.items())

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTES)
        return [token.id for token in self._model.tokenize(word)]

    def _word(self, word: str) -> list[int]:
        plain = PLAIN(word.lower()) if self._plain else None
        return self._letters(plain[1]) + self._marks[plain[2]] if plain else self._encode(word)

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each ended by ``end_id``, and how many each text has."""
        kind, texts = f"<u{self.width}", pc.fill_null(texts, "")
        if not self._apart:
            found = [np.array([*self._encode(t), end_id], kind) for t in texts.to_pylist()]
            return np.concatenate(found), np.array([len(i) for i in found])
        words = pc.ascii_split_whitespace(texts)
        counts, coded = np.diff(words.offsets.to_numpy()), words.flatten().dictionary_encode()
        table, sizes = array("HI"[self.width > 2]), array("q")
        for word in coded.dictionary.to_numpy(zero_copy_only=False):
            ids = self._word(word)
            table.extend(ids)
            sizes.append(len(ids))
        # The end of a text is one more word behind its own.
        table.append(end_id)
        table, sizes = np.array(table, kind), np.array([*sizes, 1])
        begin, ends = np.cumsum(sizes) - sizes, np.cumsum(counts + 1) - 1
        word = np.full(len(coded) + len(texts), len(sizes) - 1, np.int32)
        inner = np.ones(len(word), bool)
        inner[ends] = False
        word[inner] = coded.indices.to_numpy()
        out = []
        for first in range(0, len(word), 500_000):
            part = word[first:first + 500_000]
            length = sizes[part]
            shift = begin[part] - (np.cumsum(length) - length)
            out.append(table[np.repeat(shift, length) + np.arange(length.sum())])
        return np.concatenate(out), np.diff(np.cumsum(sizes[word])[ends], prepend=0)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all documents to ``folder``, in ascending order of ``doc_id``.

    Each document ends with ``end_id``. A null text counts as empty; documents without
    id come first, and those with equal ids lie side by side. Other columns are ignored.
    """
    path, shared = mounted(folder), docs.sparkSession.sparkContext.broadcast(tokenizer)  # one file of fixed size
    os.makedirs(path, exist_ok=True)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    order = ["doc_id", F.xxhash64("text"), F.monotonically_increasing_id()]

    def write(batches):
        task = TaskContext.get()
        name, attempt = f"{path}/{task.partitionId():05d}", task.taskAttemptId()
        encode, end = TextEncoder(shared.value), 0
        ids, offsets, ends = (open(f"{name}.{kind}-{attempt}", "wb") for kind in SUFFIXES)
        with ids, offsets, ends:
            offsets.write(np.zeros(1, "<u8"))
            count = 0
            for batch in batches:
                for piece in text_pieces(batch, piece_bytes=16 << 20):
                    found, sizes = encode(piece["text"], end_id)
                    ids.write(found)
                    offsets.write((end + np.cumsum(sizes)).astype("<u8"))
                    ends.write(piece["doc_id"].to_numpy().astype("<i8"))
                    end, count = end + len(found), count + piece.num_rows
        for kind in SUFFIXES:
            os.replace(f"{name}.{kind}-{attempt}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"file": [task.partitionId()], "documents": [count], "tokens": [end],
                                          "width": [encode.width]})

    written = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(write, "file long, documents long, tokens long, width long").collect())  # one row a file
    files, documents, tokens = [], 0, 0
    for row in sorted(written):
        files.append({**row.asDict(), "first_document": documents, "first_token": tokens})
        documents, tokens = documents + row["documents"], tokens + row["tokens"]
    with open(f"{path}/files.json.new", "w") as out:
        json.dump(files, out)
    os.replace(f"{path}/files.json.new", f"{path}/files.json")


def mapped_file(path: str, file: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Memory-mapped ids, offsets and document ids of one of the files in ``files.json``."""
    sizes = (file["tokens"], file["documents"] + 1, file["documents"])
    kinds = (f"<u{file['width']}", "<u8", "<i8")
    return tuple(np.memmap(f"{path}/{file['file']:05d}.{suffix}", kind, "r", shape=(size,)) if size
                 else np.zeros(0, kind) for suffix, kind, size in zip(SUFFIXES, kinds, sizes))


def read_token_files(spark: SparkSession, folder: str, tokens_at_once: int = 2_000_000) -> DataFrame:
    """Documents of a folder of token files, a task for each file.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (unsigned little-endian 32-bit numbers).
    """
    path = mounted(folder)
    with open(f"{path}/files.json") as listed:
        files = json.load(listed)

    def read(batches):
        for batch in batches:
            for number in batch["id"].to_pylist():
                ids, offsets, docs = mapped_file(path, files[number])
                offsets, first = offsets.astype(np.int64), 0
                while first < len(docs):
                    last = max(int(np.searchsorted(offsets, offsets[first] + tokens_at_once, "right")) - 1, first + 1)
                    begin, cuts = offsets[first], offsets[first:last + 1]
                    data = ids[begin:cuts[-1]].astype("<u4")
                    values = pa.Array.from_buffers(pa.large_binary(), last - first, [
                        None, pa.py_buffer((cuts - begin) * 4), pa.py_buffer(data)]).cast(pa.binary())
                    doc_id = docs[first:last]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.array(doc_id), mask=doc_id == NO_ID), pa.array(cuts[:-1] + files[number]["first_token"]),
                        pa.array(np.diff(cuts)), values], ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    return spark.range(0, len(files), 1, max(len(files), 1)).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
