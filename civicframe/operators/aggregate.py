"""Grouped aggregates: counts, sums, ratios of sums, shares and weighted indices.

All are single ``groupBy`` aggregations (partial aggregation before the
shuffle) or windows over already-aggregated rows, so the data moved is one
row per group per partition, not one per input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicframe.functions import recode, safe_ratio


def count_by_group(df: DataFrame, by: Sequence[str], name: str = "count", of: str | None = None) -> DataFrame:
    """Rows per group (or non-null ``of`` values per group); null keys form their own group."""
    counter = F.count(F.lit(1)) if of is None else F.count(F.col(of))
    return df.groupBy(*by).agg(counter.alias(name))


def sum_measures(df: DataFrame, by: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Sum several measures per group in one pass: ``{output: input}``."""
    return df.groupBy(*by).agg(*[F.sum(F.col(src)).alias(out) for out, src in measures.items()])


def sum_skip_missing(column: str):
    """A sum that skips nulls and gives 0 for an all-null group."""
    return F.coalesce(F.sum(F.col(column)), F.lit(0))


def ratio_of_sums(
    df: DataFrame,
    by: Sequence[str],
    numerator: str,
    denominator: str,
    name: str,
    numerator_name: str | None = None,
    denominator_name: str | None = None,
) -> DataFrame:
    """``sum(numerator) / sum(denominator)`` per group: a ratio of totals, not a mean of row ratios.

    Null when the denominator total is 0.
    """
    n_name = numerator_name or numerator
    d_name = denominator_name or denominator
    totals = df.groupBy(*by).agg(F.sum(F.col(numerator)).alias(n_name), F.sum(F.col(denominator)).alias(d_name))
    return totals.withColumn(name, safe_ratio(n_name, d_name))


def category_share(
    df: DataFrame,
    by: Sequence[str],
    category: str,
    count_name: str = "total",
    total_name: str = "group_total",
    share_name: str = "share",
    weight: str | None = None,
) -> DataFrame:
    """Each category's share of its group.

    The group total includes rows whose category is null, but null categories
    get no output row, so shares can sum to less than 1. Counts are aggregated
    first; the group total is a window over the aggregated rows, partitioned
    by the group keys.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    counts = df.groupBy(*by, category).agg(measure.alias(count_name))
    with_total = counts.withColumn(total_name, F.sum(count_name).over(Window.partitionBy(*by)))
    return with_total.where(F.col(category).isNotNull()).withColumn(
        share_name, safe_ratio(count_name, total_name)
    )


def weighted_index(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    scores: Mapping[str, float],
    name: str,
    weight: str | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Weighted mean of an ordinal score per group; unscored rows add weight but no score.

    ``sum(weight * score) / sum(weight)``, 0 when no row of the group is
    scored. Labels are mapped to scores with ``scores``.
    """
    score = recode(label, scores)
    w = F.lit(1) if weight is None else F.col(weight)
    aggs = [
        F.sum(w).alias("_weight"),
        F.sum(w * score).alias("_scored"),
    ]
    out = df.groupBy(*by).agg(*aggs)
    index = F.coalesce(F.try_divide(F.col("_scored").cast("double"), F.col("_weight")), F.lit(0.0))
    out = out.withColumn(name, F.when(F.col("_scored").isNull(), F.lit(0.0)).otherwise(index))
    if count_name:
        out = out.withColumnRenamed("_weight", count_name)
    return out.drop("_weight", "_scored")


def mean_by_group(df: DataFrame, by: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Mean per group, every row included (outliers too)."""
    return df.groupBy(*by).agg(F.avg(F.col(value)).alias(name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(column).distinct()
