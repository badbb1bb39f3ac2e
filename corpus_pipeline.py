"""Prepares a corpus for training: from raw documents to packed sequences of tokens.

Each stage takes the documents that the one before it kept, with the columns of
``documents``, and its result is written before the next one reads it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.exact_copies import find_copies, text_digest
from civicframe.llm.frames import tokenizer_spec
from civicframe.llm.languages import identify_languages, learn_prototypes
from civicframe.llm.near_copies import near_copies
from civicframe.llm.packing import pack_documents
from civicframe.llm.repeats import without_repeats
from civicframe.sources.readers import table_path
from civicframe.sources.store import work_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Bytes from which a repeated passage counts as long: 50 words of running text are seldom shorter.
PASSAGE_BYTES = 250


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that can't have a language: null texts and texts without a letter.

    Others stay, also if no row has a language to learn from.
    """
    found = identify_languages(docs.select(*COLUMNS), learn_prototypes(docs), tuple(COLUMNS[1:]))
    return found.where("has_letters").select(*COLUMNS)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of those with equal texts: one with the largest id, or without an id if none has any."""
    copies = find_copies(docs)
    dropped = copies.where("not kept").select(F.concat_ws(":", "text_sha256", "doc_id").alias("row")).distinct()

    # Rows that repeat an id with an equal text share a decision, so only one of them may go on.
    row = F.concat_ws(":", text_digest("text"), F.col("doc_id").cast("long")).alias("row")
    single = docs.groupBy(row).agg(F.min(F.struct(*COLUMNS)).alias("doc"))
    return single.join(dropped, "row", "left_anti").select("doc.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the row with the smallest id of each group of near copies; rows without an id come last.

    Texts are compared under a number for each id and text, as ids may be missing or used for several texts.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), *COLUMNS)
    groups = near_copies(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").select(*COLUMNS)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long passages that occur more than once; documents with nothing else go."""
    left = without_repeats(docs.select(*COLUMNS), PASSAGE_BYTES, carried=("lang", "source", "n_chars"))

    # A cut may leave parts of a character, which go too.
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.replace(whole, F.lit("\ufffd"), F.lit(""))).otherwise(whole)
    texts = left.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
    chars = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return texts.withColumn("n_chars", chars).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_spec(spark, None, "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("repeated passages", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder and returns the packed pieces.

    Results of stages are written below the session's checkpoint folder and stay there for inspection.
    """
    folder = posixpath.join(work_root(spark), f"corpus-{uuid.uuid4().hex[:12]}")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = posixpath.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
