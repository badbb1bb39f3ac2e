"""Tests whether two categories depend on each other, group by group."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chi_square_tail(value: float, df: int) -> float:
    """The probability that a chi-square variable with ``df`` degrees of freedom is at least ``value``."""
    half = value / 2
    if half <= 0:
        return 1.0
    start, total = (0.5, math.erfc(math.sqrt(half))) if df % 2 else (0.0, 0.0)
    for step in range(df // 2):
        k = start + step
        total += math.exp(k * math.log(half) - half - math.lgamma(k + 1))
    return min(1.0, total)


def independence_test(rows: DataFrame, keys: Sequence[str], first: str, second: str, count: str = "n") -> DataFrame:
    """Pearson's chi-square test of ``first`` against ``second`` for each group of ``keys``.

    Columns: the keys, ``count`` (rows of the group), ``chi_square``, ``df``, ``p_value``, ``cramers_v`` and
    ``min_expected`` (the smallest expected count of a cell). Both categories should have no nulls and few values.
    With a single value of either, ``chi_square`` is 0 and ``p_value`` and ``cramers_v`` are null.

    Rows are counted per cell first; windows and the tail function see only those counts.
    """

    @F.pandas_udf("double")
    def tail(values: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series([chi_square_tail(x, int(d)) if d > 0 else None for x, d in zip(values, freedom)], dtype="float64")

    cells = rows.groupBy(*keys, first, second).agg(F.count(F.lit(1)).alias("_n"))
    totals = {"_all": keys, "_first": [*keys, first], "_second": [*keys, second]}
    for name, by in totals.items():
        cells = cells.withColumn(name, F.sum("_n").over(Window.partitionBy(*by)))
    expected = F.col("_first") * F.col("_second") / F.col("_all")
    groups = cells.withColumn("_expected", expected).groupBy(*keys).agg(
        F.sum("_n").alias(count),
        F.sum((F.col("_n") - F.col("_expected")) ** 2 / F.col("_expected")).alias("_filled"),
        F.sum("_expected").alias("_met"),
        F.count(F.lit(1)).alias("_cells"),
        F.size(F.collect_set(first)).alias("_r"),
        F.size(F.collect_set(second)).alias("_c"),
        (F.min("_first") * F.min("_second") / F.max("_all")).alias("min_expected"),
    )
    # An empty cell adds its expected count; together they add what the filled cells leave of the total.
    empty = F.when(F.col("_cells") < F.col("_r") * F.col("_c"), F.col(count) - F.col("_met")).otherwise(0.0)
    freedom = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    tested = groups.withColumn("df", freedom).withColumn(
        "chi_square", F.when(F.col("df") > 0, F.col("_filled") + empty).otherwise(0.0)
    )
    strength = F.sqrt(F.col("chi_square") / (F.col(count) * (F.least("_r", "_c") - 1)))
    return tested.select(
        *keys,
        count,
        "chi_square",
        "df",
        F.when(F.col("df") > 0, tail("chi_square", "df")).alias("p_value"),
        F.when(F.col("df") > 0, strength).alias("cramers_v"),
        "min_expected",
    )
