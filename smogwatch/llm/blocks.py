"""Packed records in Spark's shuffle.

A corpus has hundreds of small records for every document. Sent as rows they
cost more than their content, so a task packs the records of one bucket into
one binary value. Buckets are sized from the corpus: their number grows with it
and each fits in the memory of a task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_count(docs: DataFrame, bytes_each: int, column: str = "text") -> int:
    """Number of buckets that gives each about ``bytes_each`` of the corpus' text."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return int(total // bytes_each) + 1


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each 64-bit hash: ranges of equal width."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def packed(records: np.ndarray, bucket: np.ndarray, name: str = "data") -> pa.RecordBatch:
    """One row per bucket that has records: ``bucket`` and the records' bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = np.append(starts, len(records)).astype(np.int32) * np.int32(records.dtype.itemsize)
    values = pa.Array.from_buffers(pa.binary(), len(starts),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(records))])
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int64)), values], ["bucket", name])


def unpacked(table: pa.Table, dtype: np.dtype, name: str = "data") -> np.ndarray:
    """All records of the binary values in a column."""
    return np.frombuffer(b"".join(v for v in table[name].to_pylist() if v), dtype)


def with_columns(batch: pa.RecordBatch, names: Sequence[str], types: Sequence[pa.DataType]) -> pa.RecordBatch:
    """The batch with the named columns, those it lacks filled with nulls."""
    have = dict(zip(batch.schema.names, batch.columns))
    return pa.RecordBatch.from_arrays(
        [have[n] if n in have else pa.nulls(batch.num_rows, t) for n, t in zip(names, types)], list(names))
