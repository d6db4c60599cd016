"""Corpus jobs over a folder of tables, as functions of ``(spark, tables_dir)``.

All read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.exact_dedup import exact_duplicates, single_spaced
from smogwatch.llm.language import identify_languages, learn_languages
from smogwatch.llm.line_dedup import remove_repeated_lines
from smogwatch.llm.mixing import mix_sources
from smogwatch.llm.ngram_join import similar_documents
from smogwatch.llm.packing import pack_documents
from smogwatch.llm.quality import score_quality
from smogwatch.llm.repeats import remove_repeats
from smogwatch.llm.source_audit import compare_sources
from smogwatch.llm.token_files import read_token_files, read_tokenizer, write_token_files
from smogwatch.llm.token_rollup import TokenRollup, count_tokens
from smogwatch.llm.tokens import read_vocabulary
from smogwatch.llm.toxicity import learn_toxicity, score_toxicity
from smogwatch.session import new_run_dir, read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_vocabulary())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held = held_out(5, 0)
    found = identify_languages(docs, learn_languages(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic passages, learned from three quarters of ``labels``."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held = held_out(4, 2)
    found = score_toxicity(docs, learn_toxicity(docs, labels.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                        "passages")


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for the kind and amount of white space."""
    text = single_spaced(F.col("text"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", text.alias("text"),
                                                             F.sha2(text, 256).alias("text_sha256"))
    return exact_duplicates(docs, carry=("text_sha256",))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of three lines or 50 words or more that occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, distances and verdict of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer, from a rollup that all documents enter as one batch."""
    rollup = TokenRollup(spark, new_run_dir(spark, "token_totals"))
    docs = read_table(spark, tables_dir, "documents")
    rollup.commit("documents", count_tokens(docs, read_vocabulary(), "byte_bpe_50k"))
    return rollup.totals()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words or more, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"), min_words=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that mark each."""
    return compare_sources(read_table(spark, tables_dir, "documents"), min_docs=3, top=200)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in flat token files written for the corpus."""
    folder = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, read_tokenizer(), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
