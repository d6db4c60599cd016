"""Flat token files: an exact round trip against the tokenizers library."""

import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogwatch.llm.token_files import mapped_file, mounted, read_token_files, read_tokenizer, write_token_files
from smogwatch.session import read_table

TEXTS = [None, "", " \n\t", "It's <|endoftext|> a 'test'. WORDS, words; ́x x́ y!?", "ΣΑΣ İx ǅ \x85 12.5", "a\x1cb", "w" * 3000, "Àé. À, é!",
         "ﬁ K Å", "One two. " * 2000, "東京 タワー"]


@pytest.mark.parametrize("name, width", [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 2)])
def test_files_hold_what_the_tokenizer_gives(spark, odd, name, width):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    made = spark.createDataFrame([(9_000_000 - i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "x", 0)] * 2, "doc_id long, text string, start int")
    docs = made.unionByName(read_table(spark, odd, "documents").select("doc_id", "text", F.lit(1).alias("start")).limit(300))
    folder, tokenizer = tempfile.mkdtemp(prefix="run-", dir="/tmp"), Tokenizer.from_file(path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files
    write_token_files(docs, f"file://{folder}", read_tokenizer(path), end_id=2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = docs.withColumn("h", F.xxhash64("text")).collect()
    rows.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.h))
    got, before = sorted(read_token_files(spark, folder, tokens_at_once=500).collect(), key=lambda r: r.start), 0
    for row, stored in zip(rows, got, strict=True):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (stored.doc_id, stored.start, stored.n_tokens) == (row.doc_id, before, len(ids))
        assert np.frombuffer(stored.ids, "<u4").tolist() == ids
        before += len(ids)
    files = json.load(open(f"{folder}/files.json"))
    assert len(files) > 1 and files[-1]["first_token"] + files[-1]["tokens"] == before
    ids, offsets, _ = mapped_file(folder, files[0])
    assert ids.itemsize == width and offsets.dtype == np.uint64 and isinstance(ids, np.memmap)


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, read_tokenizer(), end_id=2)
    assert read_token_files(spark, folder).count() == 0


def test_only_mounted_folders():
    assert mounted("file:///a%20b") == "/a b" and mounted("/a") == "/a"
    with pytest.raises(ValueError):
        mounted("hdfs://host/a")
