"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.sources.store import work_root

#: Bytes that a worker's cache of words may hold before it starts anew.
CACHE_BYTES = 32 << 20
#: Bytes of text that a task works on at a time; a longer text is worked on alone.
BLOCK_BYTES = 1 << 20


class Memo(dict):
    """A cache of bounded size for texts: ``memo[key]`` computes, keeps and returns ``make(key)``."""

    def __init__(self, make, limit: int = CACHE_BYTES):
        super().__init__()
        self.make, self.limit, self.size = make, limit, 0

    def __missing__(self, key):
        value = self.make(key)
        self.size += 200 + len(key) + 8 * (len(value) if hasattr(value, "__len__") else 0)
        if self.size > self.limit:
            self.clear()
            self.size = 0
        self[key] = value
        return value


def text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of ``text`` each, so that only so much is turned into Python objects."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = size = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, size + BLOCK_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first, size = last, int(ends[last - 1])


def per_text(docs: DataFrame, columns: str, start: Callable, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``carried`` columns and new ``columns`` computed from every text, without a shuffle.

    In each task, ``start()`` returns a function that takes a list of texts (null as
    empty) and returns the values of each new column. A call gets whole texts, of about
    ``BLOCK_BYTES`` together, which bounds the memory of a task.
    """
    others = [c for c in carried if c != "text"]
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *others, "text")
    kept = ["doc_id", *carried]
    names = [*kept, *(part.split()[0] for part in columns.split(", "))]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = start()
        for batch in batches:
            for block in text_blocks(batch):
                new = values([t or "" for t in block.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*map(block.column, kept), *map(pa.array, new)], names)

    fields = [f"`{name}` {source.schema[name].dataType.simpleString()}" for name in kept]
    return source.mapInArrow(work, ", ".join([*fields, columns]))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later steps never redo or change it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from Parquet files below the checkpoint folder.

    For large results: the files are smaller than a checkpoint's, and Spark can split a skewed join of them.
    """
    path = posixpath.join(work_root(df.sparkSession), f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_spec(spark: SparkSession, folder: str | None, name: str) -> Broadcast:
    """A tokenizer's JSON file (a few megabytes) for every executor; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def ascii_lower(text):
    """``text`` with A-Z lower-cased and every other character as it is.

    Spark's own ``lower`` does that for ASCII text, and much faster than ``translate``.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
