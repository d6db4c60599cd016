"""Token ids of documents, cut into pieces that fit a sequence."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
END_ID = 2


def read_vocabulary(path: str | None = None) -> bytes:
    """A byte-level BPE vocabulary: the rank file at ``path``, or the 50k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return ranks.read()


def encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """Function from a text to its ids; the end-of-text marker in a text gives its own id."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def piece_bounds(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and end of each piece: all have ``capacity`` tokens, but the first may be shorter."""
    start, end = 0, length % capacity or min(length, capacity)
    while start < length:
        yield start, end
        start, end = end, end + capacity


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document, ended by ``END_ID``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (unsigned little-endian 32-bit numbers). A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of fixed size

    def cut(batches):
        encode = encoder(shared.value)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                for piece, (start, end) in enumerate(piece_bounds(len(ids), capacity)):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                held += len(ids)
                if held > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names, types = ["doc_id", "piece", "start", "length", "ids"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                   pa.binary()]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")
