"""Properties over generated tables (small random inputs built here)."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicframe.operators.aggregate import category_share, weighted_index
from civicframe.operators.ranking import page_rows
from civicframe.operators.stats import box_stats

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
GRADES = st.sampled_from(["Good", "Fair", "Poor"])


@SETTINGS
@given(keys=st.lists(st.integers(-1000, 1000), min_size=0, max_size=40, unique=True), size=st.integers(1, 7))
def test_pages_cover_every_row_once(spark, keys, size):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    seen = []
    for offset in range(0, len(keys) + size, size):
        seen.extend(r.k for r in page_rows(df, [F.col("k")], size, offset).collect())
    assert sorted(seen) == sorted(keys)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), GRADES), min_size=1, max_size=40))
def test_shares_sum_to_one_without_unknown_grades(spark, rows):
    df = spark.createDataFrame(rows, "g string, h string").repartition(3)
    totals = category_share(df, ["g"], "h").groupBy("g").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in totals)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), GRADES), min_size=1, max_size=40))
def test_index_lies_between_one_and_three_when_all_scored(spark, rows):
    df = spark.createDataFrame(rows, "g string, h string")
    out = weighted_index(df, ["g"], "h", {"Poor": 1, "Fair": 2, "Good": 3}, "idx").collect()
    assert all(1.0 <= r.idx <= 3.0 for r in out)


@SETTINGS
@given(values=st.lists(st.integers(0, 500), min_size=1, max_size=60))
def test_box_stats_agree_with_numpy(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v int").repartition(4)
    r = box_stats(df, ["g"], "v").collect()[0]
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (r.q1, r.median, r.q3) == (q1, med, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in values if lo <= v <= hi]
    assert (r.whisker_low, r.whisker_high) == (min(inside), max(inside))
    assert r.n_outliers == len(values) - len(inside)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.floats(-1e6, 1e6, allow_nan=False, width=32)),
        min_size=1,
        max_size=80,
    ),
    hot=st.integers(0, 40),
)
def test_exact_quantiles_per_group_agree_with_numpy(spark, rows, hot):
    from civicframe.operators.stats import exact_quantiles

    # A hot group: many copies of one value, as a heavily repeated key would give.
    data = rows + [("a", 7.0)] * hot
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["p10", "p50", "p90"]).collect()}
    groups = {}
    for g, v in data:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        expected = np.percentile(values, [10, 50, 90])
        r = got[g]
        assert r.n == len(values)
        assert np.allclose([r.p10, r.p50, r.p90], expected, rtol=1e-9, atol=1e-6), (g, values)


@SETTINGS
@given(
    versions=st.lists(
        st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 10_000), st.integers(-5, 5)),
        min_size=1,
        max_size=40,
        unique_by=lambda t: (t[0], t[1]),
    ),
    parts=st.integers(1, 6),
)
def test_newest_row_wins_whatever_the_order(spark, versions, parts):
    from civicframe.operators.clean import latest_per_key

    df = spark.createDataFrame(versions, "k string, t int, v int").repartition(parts, F.rand())
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], "t").collect()}
    expected = {}
    for k, t, v in versions:
        if k not in expected or t > expected[k][0]:
            expected[k] = (t, v)
    assert got == expected
