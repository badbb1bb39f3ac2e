"""Free-text search over every column of a table, as a dashboard table offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matches_anywhere(df: DataFrame, term: str) -> Column:
    """True when the lower-cased text form of any column contains the lower-cased term.

    Nulls never match. Evaluated as one JVM expression per row.
    """
    needle = F.lit(term.lower())
    checks = [F.coalesce(F.lower(F.col(c).cast("string")).contains(needle), F.lit(False)) for c in df.columns]
    expr = checks[0]
    for check in checks[1:]:
        expr = expr | check
    return expr


def search_table(df: DataFrame, term: str) -> DataFrame:
    """Rows of ``df`` matching ``term`` in any column, case-insensitively."""
    return df.where(matches_anywhere(df, term))
