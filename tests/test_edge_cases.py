"""Hand-worked cases for the operators and column functions (small frames built here)."""

import math

import pytest
from pyspark.sql import functions as F

from civicframe.functions import (
    band_ordinal,
    cast_integer,
    normalize_name,
    parse_decimal_trunc,
    replace_literal,
    rounded_percent,
    title_case,
    utc_week_start,
    zero_pad,
)
from civicframe.operators.aggregate import category_share, ratio_of_sums, weighted_index
from civicframe.operators.clean import complete_cases, latest_per_key, split_key_conflicts
from civicframe.operators.ranking import distinct_page, nth_largest_group, page_rows, top_k_per_group
from civicframe.operators.reshape import period_change, pivot_wide
from civicframe.operators.search import search_table
from civicframe.operators.series import series_by_group
from civicframe.operators.stats import box_stats, flag_outliers, summary_stats
from civicframe.plans.districts import district_keys
from civicframe.plans.snap import BAND_BOUNDS


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_box_stats_interpolates_and_finds_whiskers(spark):
    df = spark.createDataFrame([("a", v) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "g string, v int")
    r = box_stats(df, ["g"], "v").collect()[0]
    assert (r.q1, r.median, r.q3) == (2.75, 4.5, 6.25)
    assert (r.whisker_low, r.whisker_high, r.n_outliers, r.n) == (1, 7, 1, 8)
    assert r.mean == 16.0


def test_box_stats_single_row_and_null_group(spark):
    df = spark.createDataFrame([(None, 5), ("b", 9)], "g string, v int")
    got = {r.g: r for r in box_stats(df, ["g"], "v").collect()}
    assert (got[None].q1, got[None].median, got[None].q3, got[None].n_outliers) == (5.0, 5.0, 5.0, 0)
    assert got["b"].whisker_low == got["b"].whisker_high == 9


def test_flag_outliers_strictly_outside(spark):
    df = spark.createDataFrame([("a", v) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "g string, v int")
    flagged = {r.v: r.is_outlier for r in flag_outliers(df, ["g"], "v").collect()}
    assert [v for v, o in flagged.items() if o] == [100]


def test_ratio_of_sums_after_complete_cases(spark):
    df = spark.createDataFrame([("x", 100.0, 1), ("x", 100.0, 9), ("x", 500.0, None)], "k string, r double, e int")
    out = ratio_of_sums(complete_cases(df), ["k"], "r", "e", "ratio").collect()[0]
    assert out.ratio == 20.0
    skipped = ratio_of_sums(df.na.fill({"e": 0}), ["k"], "r", "e", "ratio").collect()[0]
    assert skipped.ratio == 70.0


def test_complete_cases_treats_nan_as_missing_and_blank_as_present(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (1.0, ""), (None, "b")], "x double, s string")
    assert rows(complete_cases(df), "x", "s") == [(1.0, "")]


def test_district_keys(spark):
    df = spark.createDataFrame(
        [("Bronx", "1", "a"), ("Queens", "12", "b"), ("Manhattan", "123", "c"), ("Elsewhere", "1", "d"), ("Queens ", "3", "e")],
        "borough string, cd_number string, cd_name string",
    )
    got = sorted(rows(district_keys(df), "cd_name", "cd", "boro_cd"))
    assert got == [("a", "B01", 201), ("b", "Q12", 412), ("c", "M23", 123), ("d", None, None), ("e", None, None)]


def test_bands_are_inclusive_integer_ranges(spark):
    values = [-1.0, 0.0, 14999.0, 14999.5, 15000.0, 30000.0, 59999.0, 60000.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r.b for r in df.select("i", band_ordinal("v", BAND_BOUNDS).alias("b")).orderBy("i").collect()]
    assert got == [None, 1, 1, None, 2, 3, 4, 5, None]


def test_bands_compare_numbers_not_text(spark):
    df = spark.createDataFrame([("5000",), ("8000",), ("100000",)], "s string")
    got = [r.b for r in df.select(band_ordinal(parse_decimal_trunc("s"), BAND_BOUNDS).alias("b")).collect()]
    assert got == [1, 1, 5]


def test_parse_decimal_trunc(spark):
    texts = [" 12.7", "-3.9", "23,456", "", None, "42.0", "7", "1e5", "abc"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r.n for r in df.select("i", parse_decimal_trunc("s").alias("n")).orderBy("i").collect()]
    assert got == [12, -3, None, None, None, 42, 7, None, None]


def test_cast_integer_truncates(spark):
    df = spark.createDataFrame([(0, "12.7"), (1, " 12 "), (2, "x")], "i int, s string")
    assert [r.n for r in df.select("i", cast_integer("s").alias("n")).orderBy("i").collect()] == [12, 12, None]


def test_rounded_percent_halves_away_from_zero_and_null_divisor(spark):
    df = spark.createDataFrame([(0, 1, 8), (1, -1, 8), (2, 5, 0), (3, None, 4), (4, 0, -5)], "i int, n int, d int")
    got = [r.p for r in df.select("i", rounded_percent("n", "d").alias("p")).orderBy("i").collect()]
    assert got[:4] == [12.5, -12.5, None, None]
    assert got[4] == 0.0 and math.copysign(1.0, got[4]) == 1.0


def test_shares_of_borough_and_city(spark):
    from pyspark.sql import Window

    df = spark.createDataFrame([("m", "Bronx", "B01", 10000), ("m", "Bronx", "B02", 30000), ("m", "Brooklyn", "K01", 60000)],
                               "month string, boro string, cd string, v long")
    out = df.select(
        "cd",
        rounded_percent("v", F.sum("v").over(Window.partitionBy("month", "boro"))).alias("of_boro"),
        rounded_percent("v", F.sum("v").over(Window.partitionBy("month"))).alias("of_all"),
    )
    assert sorted(rows(out, "cd", "of_boro", "of_all")) == [("B01", 25.0, 10.0), ("B02", 75.0, 30.0), ("K01", 100.0, 60.0)]


def test_pivot_and_period_change(spark):
    data = [("a", "2018", 1000), ("a", "2019", 1100), ("a", "2020", 990), ("b", "2019", 500), ("b", "2020", 600),
            ("c", "2018", 0), ("c", "2019", 10), ("c", "2020", 10), ("d", "2018", 16), ("d", "2019", 17), ("d", "2020", 17)]
    df = spark.createDataFrame(data, "id string, yr string, v long")
    wide = pivot_wide(df, ["id"], "yr", "v", ["2018", "2019", "2020"], ["y2018", "y2019", "y2020"])
    out = period_change(wide, ["y2018", "y2019", "y2020"], ["c2019", "c2020"])
    assert sorted(rows(out, "id", "c2019", "c2020")) == [("a", 10.0, -10.0), ("b", None, 20.0), ("c", None, 0.0), ("d", 6.3, 0.0)]


def test_pivot_rejects_duplicates(spark):
    df = spark.createDataFrame([("a", "2018", 1), ("a", "2018", 2)], "id string, yr string, v long")
    with pytest.raises(Exception, match="repeated value"):
        pivot_wide(df, ["id"], "yr", "v", ["2018"]).collect()


def test_title_case_matches_python_title(spark):
    words = ["american beech", "Douglas-fir", "o'brien's OAK", "3or4x", "ärbor hill", "", "  two  spaces "]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    got = [r.t for r in df.select("i", title_case("w").alias("t")).orderBy("i").collect()]
    assert got == [w.title() for w in words]
    twice = df.select(title_case(title_case("w")).alias("t")).collect()
    assert sorted(r.t for r in twice) == sorted(got)


def test_normalize_and_encode_names(spark):
    df = spark.createDataFrame([("  Bay-Leaf\tElm  ",), ("PIN  OAK",)], "s string")
    got = sorted(r.t for r in df.select(replace_literal(normalize_name("s"), " ", "%20").alias("t")).collect())
    assert got == ["bay-leaf%20elm", "pin%20oak"]


def test_zero_pad_keeps_last_two(spark):
    df = spark.createDataFrame([("1",), ("12",), ("123",)], "s string")
    assert sorted(r.p for r in df.select(zero_pad("s").alias("p")).collect()) == ["01", "12", "23"]


def test_week_start_is_monday_utc(spark):
    df = spark.sql("SELECT TIMESTAMP '2021-04-04 23:30:00' AS ts UNION ALL SELECT TIMESTAMP '2021-04-05 00:10:00'")
    got = sorted(str(r.w) for r in df.select(utc_week_start("ts").alias("w")).collect())
    assert got == ["2021-03-29", "2021-04-05"]


COUNTS = [
    ("Bronx", "pin oak", "Good", "None", 6),
    ("Bronx", "pin oak", "Fair", "None", 2),
    ("Bronx", "pin oak", "Poor", "None", 1),
    ("Bronx", "pin oak", None, "None", 1),
    ("Bronx", "pin oak", None, "1or2", 5),
    ("Bronx", "pin oak", "Good", None, 5),
    ("Bronx", None, "Good", "None", 7),
]
SCHEMA = "boroname string, spc_common string, health string, steward string, n long"


def test_category_share_counts_unknown_grades_in_total(spark):
    df = spark.createDataFrame(COUNTS, SCHEMA).where(F.col("spc_common").isNotNull())
    out = category_share(df, ["boroname", "spc_common"], "health", "total", "all", "ratio", weight="n")
    got = {r.health: r.ratio for r in out.collect()}
    assert got == pytest.approx({"Good": 0.55, "Fair": 0.10, "Poor": 0.05})


def test_weighted_index_unscored_rows_add_weight_only(spark):
    df = spark.createDataFrame(COUNTS, SCHEMA).where(F.col("spc_common").isNotNull() & F.col("steward").isNotNull())
    out = weighted_index(df, ["boroname", "spc_common", "steward"], "health", {"Poor": 1, "Fair": 2, "Good": 3}, "idx", weight="n")
    assert {r.steward: r.idx for r in out.collect()} == pytest.approx({"None": 2.3, "1or2": 0.0})


def test_latest_per_key_and_conflicts(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 2, "new"), ("k", 2, "new"), ("j", 1, "x")], "k string, t int, v string")
    assert sorted(rows(latest_per_key(df, ["k"], "t"), "k", "v")) == [("j", "x"), ("k", "new")]
    clean, conflicts = split_key_conflicts(df, "k")
    assert rows(clean, "k") == [("j",)]
    assert sorted(rows(conflicts, "t")) == [(1,), (2,)]


def test_pages_partition_the_table(spark):
    df = spark.range(23).withColumnRenamed("id", "k").repartition(4)
    seen = []
    for offset in range(0, 25, 5):
        page = page_rows(df, [F.col("k")], 5, offset)
        got = rows(page.orderBy("position"), "position", "k")
        assert all(p == k + 1 for p, k in got)
        seen.extend(k for _, k in got)
    assert sorted(seen) == list(range(23))


def test_distinct_page_skips_repeats(spark):
    df = spark.createDataFrame([(i // 2, "x") for i in range(20)], "k long, s string").repartition(3)
    got = rows(distinct_page(df, ["k"], 3, 2).orderBy("position"), "position", "k")
    assert got == [(3, 2), (4, 3), (5, 4)]


def test_top_k_and_nth_largest(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1), ("c", 2)], "g string, v int")
    assert rows(nth_largest_group(df, "g", 2), "g") == [("c",)]
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 2)
    assert sorted(rows(top, "g", "v", "position")) == [("a", 2, 2), ("a", 3, 1), ("b", 1, 1), ("c", 1, 2), ("c", 2, 1)]


def test_search_is_case_insensitive_and_skips_nulls(spark):
    df = spark.createDataFrame([("Grofi Heights", 1), (None, 2), ("x", 3)], "name string, n int")
    assert rows(search_table(df, "HEIGHTS"), "n") == [(1,)]


def test_series_sorted_with_null_last(spark):
    df = spark.createDataFrame([("a", 2, 0.5), ("a", None, 0.1), ("a", 1, 0.2)], "g string, x int, y double")
    s = series_by_group(df, ["g"], "x", "y").collect()[0].series
    assert [p.x for p in s] == [1, 2, None]


def test_summary_stats_quartiles_and_missing(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]] + [(float("nan"),), (None,)], "x double")
    r = summary_stats(df, ["x"]).collect()[0]
    assert (r.n_missing, r.min, r.q1, r.median, r.q3, r.max) == (2, 1.0, 2.75, 4.5, 6.25, 100.0)
    assert r.mean == 16.0


def test_exact_quantiles_keep_nan_as_the_largest_value(spark):
    from civicframe.operators.stats import exact_quantiles

    df = spark.createDataFrame([("g", v) for v in [1.0, 2.0, 3.0, float("nan")]], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", [0.0, 0.5], ["lo", "mid"]).collect()[0]
    assert (r.n, r.lo, r.mid) == (4, 1.0, 2.5)


def test_undefined_change_can_show_as_zero(spark):
    df = spark.createDataFrame([("b", None, 500), ("c", 0, 10)], "id string, y1 long, y2 long")
    default = {r.id: r.c for r in period_change(df, ["y1", "y2"], ["c"]).collect()}
    zeroed = {r.id: r.c for r in period_change(df, ["y1", "y2"], ["c"], null_as_zero=True).collect()}
    assert default == {"b": None, "c": None}
    assert zeroed == {"b": 0.0, "c": 0.0}
