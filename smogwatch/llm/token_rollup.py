"""Token totals kept up to date by signed changes.

Every batch of new, revised or deleted documents is written as signed entries:
what a document counted before is taken back, what it counts now is added. A
batch also stores the sums of its entries, so totals by source, language and
tokenizer are sums over batches and never need the documents again.

A batch is written under a name of its own and becomes valid with one marker
file that can only be created once. A repeated or half-written batch changes
nothing.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.tokens import encoder

BY = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: bytes, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (its version) and ``tokens`` of every whole text.

    A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of fixed size

    def count(batches):
        encode = encoder(shared.value)
        for batch in batches:
            n = np.fromiter((len(encode(text.as_py() or "")) for text in batch["text"]), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], batch["lang"], pa.array(n)],
                                             ["doc_id", "source", "lang", "tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
            .mapInArrow(count, "doc_id long, source string, lang string, tokens long")
            .withColumn("tokenizer", F.lit(tokenizer)))


class TokenRollup:
    """Totals in a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def batches(self) -> dict[str, str]:
        """Valid batches and the folders that hold them."""
        folder = self._path(f"{self.root}/valid")
        if not self._files.exists(folder):
            return {}
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return {name: self._read(f"{self.root}/valid/{name}") for name in names}

    def _read(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return stream.readUTF()
        finally:
            stream.close()

    def _table(self, kind: str, schema: str) -> DataFrame:
        paths = [f"{self.root}/data/{name}/{kind}" for name in self.batches().values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def entries(self) -> DataFrame:
        """Signed entries of all valid batches."""
        return self._table("entries", ENTRIES)

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``docs`` and ``tokens``; combinations without documents are left out."""
        sums = self._table("totals", ENTRIES.removeprefix("doc_id long, "))
        return sums.groupBy(*BY).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")

    def commit(self, batch: str, counts: DataFrame, deleted: DataFrame | None = None) -> bool:
        """Apply a batch of new or revised ``counts`` and of ``deleted`` documents; False if it was applied before.

        ``counts`` is what ``count_tokens`` returns; it replaces what its
        documents counted under the same tokenizer. ``deleted`` has ``doc_id``;
        these documents lose their counts under every tokenizer. Rows that repeat
        an id within a batch add up. Rows without ``doc_id`` count too, but can't
        be revised or deleted. One writer at a time may commit.
        """
        if batch in self.batches():
            return False
        added = counts.groupBy("doc_id", *BY).agg(F.count("*").alias("docs"), F.sum("tokens").alias("tokens"))
        changes = added
        if self.batches():
            known = self.entries()
            old = known.join(counts.select("doc_id", "tokenizer").distinct(), ["doc_id", "tokenizer"], "left_semi")
            if deleted is not None:
                gone = deleted.select("doc_id").distinct()
                old = old.join(gone, "doc_id", "left_anti").unionByName(known.join(gone, "doc_id", "left_semi"))
            taken = old.groupBy("doc_id", *BY).agg((-F.sum("docs")).alias("docs"), (-F.sum("tokens")).alias("tokens"))
            changes = added.unionByName(taken.where("docs <> 0"))
        name = uuid.uuid4().hex
        data = f"{self.root}/data/{name}"
        changes.write.parquet(f"{data}/entries")
        (self.spark.read.schema(ENTRIES).parquet(f"{data}/entries").groupBy(*BY)
         .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(f"{data}/totals"))
        marker = self._files.create(self._path(f"{self.root}/valid/{batch}"), False)
        marker.writeUTF(name)
        marker.close()
        return True
