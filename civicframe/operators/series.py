"""Chart series as table rows: one ordered list of (x, y) points per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def series_by_group(df: DataFrame, by: Sequence[str], x: str, y: str, name: str = "series") -> DataFrame:
    """Collect (x, y) points per group, sorted by x ascending with a null x last.

    Meant for aggregated input (one point per group and x), so each list is
    bounded by the number of distinct x values, never by the table size.
    """
    point = F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    points = F.collect_list(point)
    ordered = F.array_sort(
        points,
        lambda a, b: F.when(a["x"].isNull() & b["x"].isNull(), F.lit(0))
        .when(a["x"].isNull(), F.lit(1))
        .when(b["x"].isNull(), F.lit(-1))
        .when(a["x"] < b["x"], F.lit(-1))
        .when(a["x"] > b["x"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    return df.groupBy(*by).agg(ordered.alias(name))
