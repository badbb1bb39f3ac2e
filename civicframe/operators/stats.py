"""Distribution statistics: box plots, outlier flags, column summaries, sketches.

Exact quartiles interpolate linearly between order statistics (position
``(n - 1) p`` counting from 0, R's default), so 1..7 and 100 give 2.75, 4.5
and 6.25. They are computed without holding any group in one task:

1. rows are counted per (group, value), with a map-side partial step, so a
   value repeated in a third of the table is one histogram row;
2. histogram rows are cut into value buckets (fixed split points from
   approximate quantiles, applied by binary search) and running counts are
   taken within each (group, bucket);
3. a small table of per-(group, bucket) totals gives every bucket its
   offset within its group, turning running counts into ranks;
4. only the histogram rows holding the two order statistics around each
   requested position are kept, and interpolated per group.

Each task sorts one (group, bucket) slice of the histogram, whatever the
size of the largest group or the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicframe.operators.clean import nan_to_null
from civicframe.sources.store import work_root

QUARTILES = (0.25, 0.5, 0.75)


def value_histogram(df: DataFrame, by: Sequence[str], value: str, count_name: str = "_n") -> DataFrame:
    """Rows per (group, non-null value)."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias(count_name))


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used for intermediate tables read more than once: the histogram (bucket
    split points, running counts, bucket totals) and the per-group fences
    (size check, then the join). Reading one written copy computes each once
    and cuts the lineage, so a lost executor does not recompute the input
    scan and shuffles.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _whole_table_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped statistic one constant group key, so results join back on a key."""
    if by:
        return df, list(by)
    return df.withColumn("_whole_table", F.lit(0)), ["_whole_table"]


def _join_back(rows: DataFrame, per_group: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join one-row-per-group results back onto ``rows`` on the group keys, null-safely.

    The group keys of ``per_group`` are renamed first, since it usually
    derives from ``rows`` and a self-join on shared columns is ambiguous.
    Adaptive execution broadcasts the per-group side when its measured size is
    small and splits skewed partitions otherwise.
    """
    renamed = per_group.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(by)],
        *[F.col(c) for c in per_group.columns if c not in by],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(by)]
    joined = rows.join(renamed, reduce(and_, cond), how)
    return joined.drop(*[f"_key{i}" for i in range(len(by))])


# Upper limit on value buckets; a bucket bounds the rows one task sorts, not the result.
MAX_VALUE_BUCKETS = 10_000


def _bucketed(hist: DataFrame, value: str) -> DataFrame:
    """Add ``_bucket``: the index of the value range holding each histogram row.

    The ranges split the histogram rows into roughly equal parts (approximate
    quantiles of the values, computed once), and are applied with a binary
    search. The split points are fixed literals, so every use of the result
    assigns the same bucket to the same row.
    """
    spark = hist.sparkSession
    n_buckets = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), MAX_VALUE_BUCKETS))
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    numeric = hist.withColumn("_vd", F.col(value).cast("double"))
    inner = numeric.stat.approxQuantile("_vd", probabilities, 1.0 / (4 * n_buckets)) if probabilities else []
    if not inner:  # one partition, or no values
        return numeric.withColumn("_bucket", F.lit(0.0)).drop("_vd")
    splits = [float("-inf"), *sorted({b for b in inner if b == b and abs(b) != float("inf")}), float("inf")]
    # NaN sorts above every number in Spark; "keep" puts it in an extra last bucket, in the same order.
    bucketizer = Bucketizer(splits=splits, inputCol="_vd", outputCol="_bucket", handleInvalid="keep")
    return bucketizer.transform(numeric).drop("_vd")


def quantiles_from_histogram(
    hist: DataFrame,
    by: Sequence[str],
    value: str,
    count: str,
    probabilities: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Exact interpolated quantiles per group from a (group, value, count) histogram.

    Returns the group keys, ``n`` (total count) and one double column per
    probability. Null group keys form their own group.
    """
    by = list(by)
    joined = ranked_histogram(hist, by, value, count)
    first = F.col("_first")
    last = first + F.col(count) - F.lit(1)
    n = F.col("_total")
    positions = [(n - F.lit(1)).cast("double") * F.lit(float(p)) for p in probabilities]

    def holds(rank):
        return (first <= rank) & (rank <= last)

    picks = []
    keep = F.lit(False)
    for i, pos in enumerate(positions):
        lo, hi = F.floor(pos), F.ceil(pos)
        keep = keep | holds(lo) | holds(hi)
        picks.append((i, holds(lo), holds(hi), pos - lo))
    selected = joined.select(
        *[F.col(k) for k in by],
        n.alias("_n"),
        F.col(value).cast("double").alias("_v"),
        *[c.alias(f"_lo{i}") for i, c, _, _ in picks],
        *[c.alias(f"_hi{i}") for i, _, c, _ in picks],
        *[f.alias(f"_frac{i}") for i, _, _, f in picks],
    ).where(keep)
    aggs = [F.max("_n").alias("n")]
    for i, _, _, _ in picks:
        aggs += [
            F.max(F.when(F.col(f"_lo{i}"), F.col("_v"))).alias(f"_vlo{i}"),
            F.max(F.when(F.col(f"_hi{i}"), F.col("_v"))).alias(f"_vhi{i}"),
            F.max(F.col(f"_frac{i}")).alias(f"_f{i}"),
        ]
    per_group = selected.groupBy(*by).agg(*aggs)
    outs = [
        (F.col(f"_vlo{i}") + (F.col(f"_vhi{i}") - F.col(f"_vlo{i}")) * F.col(f"_f{i}")).alias(name)
        for i, name in enumerate(names)
    ]
    return per_group.select(*by, "n", *outs)


def ranked_histogram(hist: DataFrame, by: Sequence[str], value: str, count: str) -> DataFrame:
    """A (group, value, count) histogram with ``_first``, the 0-based rank of each value's first row, and ``_total`` of the group.

    Histogram rows are cut into value buckets; running counts are taken
    within each (group, bucket), and a small table of per-(group, bucket)
    totals gives each bucket its offset within its group, so running counts
    become ranks without any task holding a whole group.
    """
    by = list(by)
    bucketed = _bucketed(hist, value)
    within = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.withColumn("_local_end", F.sum(count).over(within))

    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum(count).alias("_bucket_total"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)))
        .withColumn("_total", F.sum("_bucket_total").over(Window.partitionBy(*by)))
        .select(
            F.col("_bucket").alias("_offset_bucket"),
            "_offset",
            "_total",
            *[F.col(k).alias(f"_key{i}") for i, k in enumerate(by)],
        )
    )
    cond = [F.col("_bucket") == F.col("_offset_bucket"), *[F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(by)]]
    joined = local.join(offsets, cond, "inner").drop("_offset_bucket", *[f"_key{i}" for i in range(len(by))])
    return joined.withColumn("_first", F.col("_offset") + F.col("_local_end") - F.col(count))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group (nulls skipped), plus the count ``n``."""
    hist = materialized(value_histogram(df, by, value))
    return quantiles_from_histogram(hist, by, value, "_n", probabilities, names)


def _fences(quartiles: DataFrame, coef: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("low_fence", F.col("q1") - F.lit(coef) * iqr).withColumn(
        "high_fence", F.col("q3") + F.lit(coef) * iqr
    )


def box_stats(df: DataFrame, by: Sequence[str], value: str, coef: float = 1.5) -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    Columns: the group keys, ``n``, ``mean``, ``q1``, ``median``, ``q3``,
    ``whisker_low`` and ``whisker_high`` (the smallest and largest observed
    values inside the fences ``q1 - coef*IQR`` and ``q3 + coef*IQR``) and
    ``n_outliers`` (values strictly outside the fences). Outliers still count
    in the mean and the quartiles. Null group keys form their own group.

    The per-group quartiles (one small row per group) are joined back to the
    value histogram, and one more aggregate gives mean, whiskers and outliers.
    """
    keyed, keys = _whole_table_group(df, by)
    hist = materialized(value_histogram(keyed, keys, value))
    quartiles = quantiles_from_histogram(hist, keys, value, "_n", QUARTILES, ["q1", "median", "q3"])
    fences = materialized(_fences(quartiles, coef).withColumnRenamed("n", "_count"))
    joined = _join_back(hist, fences, keys)
    v = F.col(value)
    inside = (v >= F.col("low_fence")) & (v <= F.col("high_fence"))
    out = joined.groupBy(*keys).agg(
        F.max("_count").alias("n"),
        (F.sum(v.cast("double") * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    )
    return out.select(*by, "n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def outlier_fences(df: DataFrame, by: Sequence[str], value: str, coef: float = 1.5) -> DataFrame:
    """One row per group with ``low_fence`` and ``high_fence``."""
    quartiles = exact_quantiles(df, by, value, [0.25, 0.75], ["q1", "q3"])
    return _fences(quartiles, coef).select(*by, "low_fence", "high_fence")


def flag_outliers(df: DataFrame, by: Sequence[str], value: str, coef: float = 1.5) -> DataFrame:
    """Every row of ``df`` with its group's fences and ``is_outlier`` (strictly outside them).

    The fences (one row per group) are joined back null-safely on the group
    keys; adaptive execution broadcasts them when their measured size is small.
    """
    keyed, keys = _whole_table_group(df, by)
    fences = materialized(outlier_fences(keyed, keys, value, coef))
    joined = _join_back(keyed, fences, keys, "left")
    v = F.col(value)
    flag = (v < F.col("low_fence")) | (v > F.col("high_fence"))
    return joined.select(*df.columns, "low_fence", "high_fence", F.coalesce(flag, F.lit(False)).alias("is_outlier"))


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: missing count (null or NaN), min, quartiles, mean and max.

    One row per column, named ``column_name``. The columns are stacked with
    ``unpivot`` into (column_name, value), so every statistic is a grouped
    aggregate keyed by column name over one shared value histogram.
    """
    cleaned = nan_to_null(df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    long = cleaned.unpivot([], list(columns), "column_name", "value")
    hist = materialized(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    present = hist.where(F.col("value").isNotNull())
    simple = hist.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_missing"),
        F.min("value").alias("min"),
        F.try_divide(F.sum(F.col("value") * F.col("_n")), F.sum(F.when(F.col("value").isNotNull(), F.col("_n")))).alias(
            "mean"
        ),
        F.max("value").alias("max"),
    )
    quartiles = quantiles_from_histogram(present, ["column_name"], "value", "_n", QUARTILES, ["q1", "median", "q3"])
    # An empty table has no values to stack, but its columns still get their rows.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(simple, "column_name", "left").join(quartiles.drop("n"), "column_name", "left")
    n_missing = F.coalesce("n_missing", F.lit(0)).alias("n_missing")
    return out.select("column_name", n_missing, "min", "q1", "median", "mean", "q3", "max")


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate quantiles per group with a mergeable sketch (``percentile_approx``).

    Each result is an observed value whose rank is within ``n / accuracy`` of
    the exact rank. Memory per group is bounded by ``accuracy``, whatever the
    group size. Also returns the exact row count ``n``.
    """
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct count per group with HyperLogLog++ (relative std. error ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(F.col(value), rsd).alias(name))


def heavy_hitters(df: DataFrame, by: Sequence[str], item: str, min_share: float, count_name: str) -> DataFrame:
    """Items whose count is at least ``min_share`` of their group's rows.

    Counts are exact: one aggregate per (group, item) with partial
    aggregation, and the group total is a window over those aggregated rows.
    The output is bounded by ``1 / min_share`` rows per group.
    """
    counts = df.groupBy(*by, item).agg(F.count(F.lit(1)).alias(count_name))
    totals = counts.withColumn("_group_total", F.sum(count_name).over(Window.partitionBy(*by)))
    # The share is a decimal literal so the threshold is exact (0.01 * 300 is 3, not 3.0000000000000004).
    threshold = F.lit(Decimal(repr(min_share))) * F.col("_group_total")
    return totals.where(F.col(count_name) >= threshold).drop("_group_total")
