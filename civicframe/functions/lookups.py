"""Lookup and banding expressions built from literal maps and CASE chains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions._util import ColumnOrName, to_col


def recode(c: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Map exact values through a literal dictionary; unmapped values and null give null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), to_col(c))


def _band(c: ColumnOrName, ranges: Sequence[tuple[float, float | None]], outputs: Sequence[object]) -> Column:
    if len(ranges) != len(outputs):
        raise ValueError("one output per band is needed")
    v = to_col(c)
    expr = None
    # Each band is an inclusive range; an open upper end is written as None.
    # Values outside every range (negatives, fractions between two integer
    # ranges) and nulls match no band.
    for (lo, hi), out in zip(ranges, outputs):
        cond = v >= F.lit(lo) if hi is None else v.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return expr


def band_ordinal(c: ColumnOrName, ranges: Sequence[tuple[float, float | None]]) -> Column:
    """Band number 1..n of the inclusive range holding the value; outside every range is null."""
    return _band(c, ranges, list(range(1, len(ranges) + 1)))


def band_label(c: ColumnOrName, ranges: Sequence[tuple[float, float | None]], labels: Sequence[str]) -> Column:
    """Label of the inclusive range holding the value; outside every range is null."""
    return _band(c, ranges, labels)
