"""Heavily repeated keys and copies: results stay exact (small skewed tables built here)."""

from pyspark.sql import functions as F

from civicframe.operators.aggregate import category_share
from civicframe.operators.clean import distinct_copies, split_key_conflicts
from civicframe.operators.ranking import distinct_page
from civicframe.operators.stats import box_stats


def skewed(spark, n=3000):
    # One row copied into a third of the table, plus ordinary unique rows.
    hot = [(1, "hot", 5)] * (n // 3)
    rest = [(i, "g" + str(i % 7), i % 50) for i in range(2, n - n // 3 + 2)]
    return spark.createDataFrame(hot + rest, "k long, g string, v int").repartition(6, F.rand(7))


def test_pages_and_conflicts_with_a_hot_copy(spark):
    df = skewed(spark)
    page = [r.k for r in distinct_page(df, ["k"], 3, 0).orderBy("position").collect()]
    assert page == [1, 2, 3]
    clean, conflicts = split_key_conflicts(df, "k")
    assert clean.where(F.col("k") == 1).count() == 1
    assert conflicts.isEmpty()
    assert distinct_copies(df, "k", ["g"]).count() == df.select("k").distinct().count()


def test_statistics_with_a_hot_group(spark):
    df = skewed(spark)
    groups = {r.g: r for r in box_stats(df, ["g"], "v").collect()}
    assert groups["hot"].n == 1000 and groups["hot"].median == 5.0 and groups["hot"].n_outliers == 0
    rows = [r.v for r in df.where(F.col("g") == "g3").collect()]
    assert groups["g3"].n == len(rows)
    shares = category_share(df.withColumn("grp", F.lit("all")), ["grp"], "g").collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    assert {r.g: r.total for r in shares}["hot"] == 1000
