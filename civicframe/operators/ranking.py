"""Ordering, ranking, top-k, previews and paging with explicit, total orders.

Spark tables have no row order, so every operator here takes the sort keys
and breaks ties by further keys; positions are numbered from 1.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.sources.store import work_root


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order.

    Use on aggregated rows: the window sorts each group inside one task.
    With no group keys every row goes to one task, so rank only small results
    (a few thousand groups) globally.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    ``row_number`` with a filter on it is planned as a per-group limit that
    drops rows before the window sort (``WindowGroupLimit``).
    """
    return rank_within(df, by, order, name).where(F.col(name) <= F.lit(k))


def page_rows(
    df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0, name: str = "position"
) -> DataFrame:
    """One page: skip ``offset`` rows in the given order and return the next ``limit``.

    Planned as a top-(offset + limit) per partition followed by a merge, so
    only that many rows per task reach the final step. Pages with the same
    ``limit`` partition the table when the order is total. ``position`` runs
    from ``offset + 1``.
    """
    page = df.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return page.withColumn(name, (F.row_number().over(w) + F.lit(offset)).cast("long"))


def head_rows(df: DataFrame, order: Sequence[Column], n: int = 6, name: str = "position") -> DataFrame:
    """The first ``n`` rows in the given order, numbered 1..n."""
    return page_rows(df, order, n, 0, name).withColumn(name, F.col(name).cast("int"))


def nth_largest_group(df: DataFrame, key: str, n: int) -> DataFrame:
    """The key value of the ``n``-th largest group (by row count, ties by key), as a one-row frame."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), F.col(key).asc_nulls_last()).offset(n - 1).limit(1).select(key)


def sorted_options(
    df: DataFrame, column: str, label: str = "label", value: str = "value", drop_nulls: bool = True
) -> DataFrame:
    """Distinct non-null values as (position, label, value), sorted ascending.

    Pass ``drop_nulls=False`` when the column cannot be null: the null filter
    would otherwise be pushed below earlier aggregates and evaluate an
    expensive column expression once per input row.
    """
    present = df.where(F.col(column).isNotNull()) if drop_nulls else df
    present = present.select(F.col(column).alias(value))
    distinct = present.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")).select(value)
    ranked = rank_within(distinct, [], [F.col(value).asc()])
    return ranked.select(F.col("position").cast("int"), F.col(value).alias(label), F.col(value))


def distinct_page(
    df: DataFrame, order: Sequence[str], limit: int, offset: int = 0, name: str = "position"
) -> DataFrame:
    """One page of the distinct rows of ``df`` ordered by the (non-null) columns ``order``.

    Removing repeats from a whole table only to show a few rows would
    shuffle the table. Instead:

    1. every partition keeps the ``offset + limit`` smallest distinct sort
       keys it holds (``mapInPandas`` over the key columns only, bounded
       output per partition, however many copies a key has);
    2. the largest of the overall ``offset + limit`` smallest keys is the
       bound, one small row brought to the driver;
    3. only rows at or below the bound are read (a literal filter the Parquet
       reader can use to skip row groups), deduplicated with a map-side
       partial step, sorted and paged.
    """
    k = offset + limit
    cols = list(order)
    keys = df.select(*cols)

    def smallest_keys(batches):
        best = None
        for batch in batches:
            pool = batch if best is None else pd.concat([best, batch], ignore_index=True)
            best = pool.drop_duplicates().sort_values(cols, kind="mergesort").head(k)
        if best is not None:
            yield best

    candidates = keys.mapInPandas(smallest_keys, keys.schema).dropDuplicates()
    top = candidates.orderBy(*[F.col(c).asc() for c in cols]).limit(k)
    bound = top.agg(F.max(F.struct(*cols)).alias("b")).collect()[0]["b"]
    if bound is None:
        return page_rows(df.limit(0), [F.col(c).asc() for c in cols], limit, offset, name)
    if len(cols) == 1:
        within = F.col(cols[0]) <= F.lit(bound[0])
    else:
        within = F.struct(*cols) <= F.struct(*[F.lit(v).alias(c) for c, v in zip(cols, bound)])
    rows = df.where(within).dropDuplicates()
    return page_rows(rows, [F.col(c).asc() for c in cols], limit, offset, name)


def numbered_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1, 2, ... in the given order, however many there are.

    Rows are sorted in ranges, one for each task; the sizes of the ranges before it turn a row's place in its
    range into its number. The order has to tell all rows apart.
    """
    work_root(df.sparkSession)
    # The id of a row: the number of its range in the upper bits and its place there in the lower 33.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33).alias("_part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # as many rows as there are ranges
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    number = F.col("_offset") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("_part", part).join(offsets, "_part").select(*df.columns, number.alias(name))
