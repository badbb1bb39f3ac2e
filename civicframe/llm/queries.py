"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm import (
    cover_tree,
    encoding,
    exact_copies,
    languages,
    lexical_search,
    licenses,
    near_copies,
    packing,
    repeats,
    shared_passages,
    token_counts,
    toxicity,
    whitening,
)
from civicframe.llm.frames import tokenizer_spec
from civicframe.sources.readers import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    spec = tokenizer_spec(spark, None, "byte_bpe_50k.json")
    return encoding.round_trip_digests(_table(spark, data_dir, "documents"), spec)


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document's group of equal texts."""
    return exact_copies.find_copies(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    return toxicity.cross_checked_toxicity(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    spec = tokenizer_spec(spark, None, "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), spec)


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), width=4)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return cover_tree.near_vectors(_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    return repeats.without_repeats(_table(spark, data_dir, "documents")).drop("kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    return languages.cross_checked_languages(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    spec = tokenizer_spec(spark, None, "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), spec)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest uncorrelated components of every embedding."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has too."""
    return shared_passages.without_shared_passages(_table(spark, data_dir, "documents")).drop("kept")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
