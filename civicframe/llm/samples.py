"""Bounded samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose checksum has this remainder are held out: no classifier learns from them.
FOLDS, HELD_OUT = 4, 2


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing; a null id never is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` of ``rows`` at most, chosen by a hash of ``key``, so the same ones in every run."""
    rank = F.xxhash64(F.lit("sample"), key)
    last = rows.select(rank.alias("rank")).orderBy("rank").limit(size).agg(F.max("rank")).first()[0]
    return rows.where(rank <= F.lit(last)) if last is not None else rows.limit(0)
