"""Streaming landing jobs end equal to their batch versions, in any batching, across restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicframe.functions import utc_date
from civicframe.operators.clean import latest_per_key
from civicframe.plans.trees import tree_counts
from civicframe.sources.ingest import snap_current
from civicframe.sources.readers import read_table
from civicframe.sources.store import read_loads
from civicframe.streaming import jobs
from civicframe.streaming.sinks import add_changes


def land_in_pages(df, folder, prefix, n_pages, order_col):
    """Split a table into page files, in ``order_col`` order, the way a landing process drops them."""
    ordered = df.withColumn("_page", F.ntile(n_pages).over(Window.orderBy(order_col)))
    for page in range(1, n_pages + 1):
        ordered.where(F.col("_page") == page).drop("_page").coalesce(1).write.parquet(
            os.path.join(folder, f"{prefix}-{page:03d}.parquet")
        )


def test_tree_counts_stream_matches_batch_and_survives_restart(spark, data_root, tmp_path):
    trees = read_table(spark, os.path.join(data_root, "sf0.001"), "trees")
    landing = str(tmp_path / "landing")
    land_in_pages(trees, landing, "trees", 4, "loaded_at")
    source = os.path.join(landing, "trees*.parquet")
    out = str(tmp_path / "out")
    first = jobs.tree_counts_stream(spark, source, out, max_files_per_trigger=1)
    expected = tree_counts(trees)
    assert first.exceptAll(expected).isEmpty() and expected.exceptAll(first).isEmpty()
    # Restart with a page of repeated rows: nothing is counted twice.
    trees.limit(50).coalesce(1).write.parquet(os.path.join(landing, "trees-999.parquet"))
    again = jobs.tree_counts_stream(spark, source, out, max_files_per_trigger=1)
    assert again.exceptAll(expected).isEmpty() and expected.exceptAll(again).isEmpty()


def test_snap_stream_any_order_equals_batch(spark, data_root, tmp_path):
    snap = read_table(spark, os.path.join(data_root, "sf0.001"), "snap")
    landing = str(tmp_path / "landing")
    # Pages land newest first, so restatements arrive before the rows they replace.
    land_in_pages(snap, landing, "snap", 3, F.col("fetched_at").desc())
    result = jobs.snap_ingest_stream(spark, os.path.join(landing, "snap*.parquet"), str(tmp_path / "out"), 1)
    expected = snap_current(snap)
    assert result.exceptAll(expected).isEmpty() and expected.exceptAll(result).isEmpty()


def test_daily_intake_counts_late_rows_in_survey_day(spark, data_root, tmp_path):
    trees = read_table(spark, os.path.join(data_root, "sf0.001"), "trees")
    landing = str(tmp_path / "landing")
    land_in_pages(trees, landing, "trees", 3, "loaded_at")
    result = jobs.tree_intake_daily_stream(spark, os.path.join(landing, "trees*.parquet"), str(tmp_path / "out"), 1)
    expected = trees.dropDuplicates().groupBy("boroname", utc_date("created_at").alias("survey_date")).agg(
        F.count(F.lit(1)).alias("n_trees"))
    assert result.exceptAll(expected).isEmpty() and expected.exceptAll(result).isEmpty()


def test_replayed_batch_is_applied_once(spark, tmp_path):
    sink = add_changes(str(tmp_path / "t"))
    first = spark.createDataFrame([("a", 1), (None, 2)], "k string, n long")
    sink(first, 0)
    sink(first, 0)
    sink(spark.createDataFrame([(None, 5)], "k string, n long"), 1)
    found = latest_per_key(read_loads(spark, str(tmp_path / "t"), "k string, n long, written_at timestamp"), ["k"], "written_at")
    assert sorted(((r.k, r.n) for r in found.collect()), key=str) == sorted([("a", 1), (None, 5)], key=str)


def test_stream_with_no_pages_yet_returns_empty_table(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    result = jobs.tree_counts_stream(spark, str(landing), str(tmp_path / "out"))
    assert result.isEmpty()
    assert result.columns == ["boroname", "spc_common", "health", "steward", "count_tree_id"]
