"""Sketch-based analyses stay within their stated error against exact brute-force answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from civicframe.functions import normalize_name
from civicframe.operators.clean import complete_cases
from civicframe.plans import companies, trees
from civicframe.sources.readers import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder missing")
    return path


def _rank_ok(values, got, p, n):
    """``got`` is a value whose 1-based ascending rank lies within max(1, n/100) of ceil(p*n)."""
    target = math.ceil(p * n)
    slack = max(1.0, 0.01 * n)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return lo - slack <= target <= hi + slack


def test_dbh_median_rank_error(spark, data_dir):
    result = {(r.boroname, r.spc_common): r for r in trees.dbh_median_approx_job(spark, data_dir).collect()}
    raw = read_table(spark, data_dir, "trees").dropDuplicates().where(F.col("status") == "Alive")
    raw = raw.where(F.col("spc_common").isNotNull() & F.col("boroname").isNotNull())
    groups = {}
    for r in raw.select("boroname", normalize_name("spc_common").alias("s"), "tree_dbh").collect():
        groups.setdefault((r.boroname, r.s), []).append(r.tree_dbh)
    assert set(groups) == set(result)
    for key, values in groups.items():
        assert result[key].n == len(values)
        assert _rank_ok(values, result[key].median_dbh, 0.5, len(values)), key


def test_employment_quartiles_rank_error(spark, data_dir):
    result = {(r.State, r.Industry): r for r in companies.employment_box_approx_job(spark, data_dir).collect()}
    rows = complete_cases(read_table(spark, data_dir, "companies").dropDuplicates()).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.state, r.industry), []).append(r.employees)
    assert set(groups) == set(result)
    for key, values in groups.items():
        r = result[key]
        for p, got in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert _rank_ok(values, got, p, len(values)), (key, p)


def test_distinct_species_within_five_percent(spark, data_dir):
    result = {r.boroname: r.n_species for r in trees.distinct_species_approx_job(spark, data_dir).collect()}
    raw = read_table(spark, data_dir, "trees").where(F.col("spc_common").isNotNull() & F.col("boroname").isNotNull())
    exact = raw.groupBy("boroname").agg(F.count_distinct(normalize_name("spc_common")).alias("n")).collect()
    assert set(result) == {r.boroname for r in exact}
    for r in exact:
        assert abs(result[r.boroname] - r.n) <= 0.05 * r.n


def test_heavy_hitters_bounds(spark, data_dir):
    got = {(r.boroname, r.spc_common): r.n_trees for r in trees.species_heavy_hitters_job(spark, data_dir).collect()}
    raw = read_table(spark, data_dir, "trees").dropDuplicates().where((F.col("status") == "Alive") & F.col("spc_common").isNotNull())
    counts = raw.groupBy("boroname", normalize_name("spc_common").alias("s")).count().collect()
    totals = {}
    for r in counts:
        totals[r.boroname] = totals.get(r.boroname, 0) + r["count"]
    for r in counts:
        n = totals[r.boroname]
        if r["count"] >= 0.011 * n:
            assert (r.boroname, r.s) in got
        if r["count"] < 0.009 * n:
            assert (r.boroname, r.s) not in got
        if (r.boroname, r.s) in got:
            assert abs(got[(r.boroname, r.s)] - r["count"]) <= 0.001 * n
