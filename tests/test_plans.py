"""Plan checks: scans read only needed columns, no Python runs in the analyses, results ignore partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from civicframe.plans import snap, trees
from civicframe.sources.readers import read_table
from jobs import job


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


@pytest.mark.parametrize(
    "name",
    ["tree_counts", "tree_health_share", "tree_steward_index", "snap_enriched", "snap_year_over_year",
     "employment_by_industry", "revenue_per_employee", "district_profile", "species_share_by_district"],
)
def test_no_python_in_analysis_plans(spark, data_root, name):
    text = plan_text(job(name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_scan_is_pruned(spark, data_root):
    df = trees.tree_late_arrivals(read_table(spark, os.path.join(data_root, "sf0.001"), "trees"))
    text = plan_text(df)
    assert "ReadSchema: struct<tree_id:bigint,created_at:timestamp,loaded_at:timestamp,boroname:string>" in text


def test_alive_filter_reaches_the_scan(spark, data_root):
    df = trees.species_share_by_district(read_table(spark, os.path.join(data_root, "sf0.001"), "trees"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Alive)]" in plan_text(df)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, data_dir, "trees")
    a = trees.tree_health_share(raw)
    b = trees.tree_health_share(raw.repartition(7, F.rand(3)))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    s = read_table(spark, data_dir, "snap")
    d = read_table(spark, data_dir, "districts")
    x = snap.snap_year_over_year(s, d)
    y = snap.snap_year_over_year(s.repartition(5, F.rand(1)), d)
    assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()
