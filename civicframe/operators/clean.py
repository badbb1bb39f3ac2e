"""Row-level cleaning: repeated rows, incomplete rows, restated records, key conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop repeated identical rows, keeping one copy.

    Planned as a hash aggregate on all columns with a map-side partial step,
    so repeats landed in the same file collapse before the shuffle.
    """
    return df.dropDuplicates()


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating-point columns (all of them by default)."""
    cols = set(_float_columns(df) if columns is None else columns)
    return df.select(
        *[
            (F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in cols else F.col(c))
            for c in df.columns
        ]
    )


def incomplete(df: DataFrame) -> Column:
    """True for rows with a null in any column or a NaN in any floating column."""
    floats = set(_float_columns(df))
    checks = [F.col(c).isNull() | F.isnan(F.col(c)) if c in floats else F.col(c).isNull() for c in df.columns]
    expr = checks[0]
    for check in checks[1:]:
        expr = expr | check
    return expr


def complete_cases(df: DataFrame) -> DataFrame:
    """Keep rows with no null and no NaN in any column, used later or not.

    An empty string is a value, not a missing one. Apply before projecting,
    since a row is judged on every column it has.
    """
    return df.where(~incomplete(df))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value.

    Written as ``max`` over a struct led by ``order_by``, an ordinary
    aggregate with a map-side partial step, so restated records shrink before
    the shuffle and no sort is needed. Ties on ``order_by`` are broken by the
    remaining columns, which makes the choice deterministic.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in [order_by, *others]]).select(
        *df.columns
    )


def split_key_conflicts(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into (clean, conflicting) by whether their key is unique.

    Rows with a null key count as conflicting. Repeats are removed first by
    an aggregate with a map-side partial step, so even a row copied into a
    third of the table reaches the shuffle once per map task; only then are
    the distinct rows partitioned by key to count versions per key.
    """
    distinct = df.dropDuplicates()
    counted = distinct.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key)))
    clean = counted.where((F.col("_versions") == 1) & F.col(key).isNotNull()).drop("_versions")
    conflicts = counted.where((F.col("_versions") > 1) | F.col(key).isNull()).drop("_versions")
    return clean, conflicts


def distinct_copies(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Distinct rows projected on ``key`` and ``columns``, for tables whose repeats are whole copies.

    When rows that share a key are identical copies (as the census and
    company exports guarantee: a repeat is a page landed twice), the distinct
    projected rows correspond one to one with the distinct full rows. Projecting first lets the scan
    read, and the shuffle move, only the columns an analysis needs.
    """
    cols = [key, *[c for c in columns if c != key]]
    return df.select(*cols).dropDuplicates()
