"""Independence tests, undeclared schemas and profiles of stored columns, on rows made up for the tests."""

import math
import os

import pytest
from pyspark.sql import functions as F

from civicframe.operators.independence import chi_square_tail, independence_test
from civicframe.operators.profile import table_structure
from civicframe.plans import companies, overview
from civicframe.sources.inference import column_kinds
from civicframe.sources.readers import read_table, scan_csv, scan_json


@pytest.mark.parametrize("value, df, tail", [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (7.814727903251179, 3, 0.05),
                                             (9.487729036781154, 4, 0.05), (18.307038053275146, 10, 0.05), (0.0, 3, 1.0), (5000.0, 1, 0.0)])
def test_chi_square_tail_has_the_tabulated_values(value, df, tail):
    assert math.isclose(chi_square_tail(value, df), tail, abs_tol=1e-9)


def test_independence_counts_empty_cells(spark):
    cells = {("a", "x", "p"): 10, ("a", "y", "q"): 10, ("b", "x", "p"): 4, (None, "x", "p"): 1, (None, "x", "q"): 2}
    cells |= {("c", s, h): 5 for s in "xy" for h in "pq"}
    rows = spark.createDataFrame([key for key, n in cells.items() for _ in range(n)], "k string, s string, h string")
    found = {r.k: r for r in independence_test(rows, ["k"], "s", "h").collect()}
    assert found["a"].chi_square == pytest.approx(20) and found["a"].cramers_v == pytest.approx(1)
    assert found["a"].p_value == pytest.approx(math.erfc(math.sqrt(10)), abs=1e-12) and found["a"].min_expected == 5
    assert tuple(found["b"])[1:] == (4, 0.0, 0, None, None, 4.0) and tuple(found[None])[1:] == (3, 0.0, 0, None, None, 1.0)
    assert tuple(found["c"])[1:] == (20, 0.0, 1, 1.0, 0.0, 5.0)
    assert independence_test(rows.limit(0), ["k"], "s", "h").count() == 0


def test_kinds_fit_every_value(spark):
    columns = {"whole": ["1", "-20", None], "real": ["1", "2.5e3", "NaN"], "time": ["2020-01-02T03:04:05", "2020-01-02 03:04", "NA"],
               "text": ["1", "", "2"], "none": [None, "NA", "NaN"], "line": ["1\n", "2", "3"]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    found = {r.column_name: (r.kind, r.n_missing) for r in column_kinds(df, "NA").collect()}
    assert found == {"whole": ("integer", 1), "real": ("double", 1), "time": ("timestamp", 1), "text": ("string", 0),
                     "none": ("string", 3), "line": ("string", 0)}


def test_each_value_is_judged_once(spark):
    kinds = column_kinds(spark.createDataFrame([("1", "2020-01-02 03:04"), ("1.5", "2")], "mixed string, other string"))
    assert {r.column_name: r.kind for r in kinds.collect()} == {"mixed": "double", "other": "string"}
    plan = kinds._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("Aggregate" in line and "RLIKE" in line for line in plan)
    assert column_kinds(spark.createDataFrame([], "none string")).collect() == [("none", "string", 0, None)]


def test_files_load_without_a_declared_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,share,name,code\n1,2.5,"x, y",123456789012345678901\n2,NA,,7\n')
    table = scan_csv(spark, str(tmp_path / "a.csv"))
    assert [t for _, t in table.dtypes] == ["bigint", "double", "string", "string"]
    assert [tuple(r) for r in table.orderBy("id").collect()] == [(1, 2.5, "x, y", "123456789012345678901"), (2, None, "", "7")]
    (tmp_path / "a.json").write_text('[{"n": "12", "t": "x"}, {"n": null, "t": ""}]')
    table = scan_json(spark, str(tmp_path / "a.json"))
    assert table.dtypes == [("n", "bigint"), ("t", "string")]
    assert {tuple(r) for r in table.collect()} == {(12, "x"), (None, "")}


def test_profiles_report_the_stored_columns(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in overview.TABLE_NAMES:
        df = read_table(spark, source, name).limit(20)
        (df.withColumn("added", F.lit(7)) if name == "districts" else df).write.parquet(str(tmp_path / f"{name}.parquet"))
    shape = {r.table_name: r.n_columns for r in overview.table_shape_job(spark, str(tmp_path)).collect()}
    assert shape["districts"] == 4 and shape["snap"] == 6
    added = overview.table_structure_job(spark, str(tmp_path)).where("column_name = 'added'").collect()
    assert [(r.position, r.data_type, r.examples) for r in added] == [(4, "int", ["7"])]


def test_structure_keeps_the_smallest_distinct_values(spark):
    nan = math.nan
    rows = [(i % 7, [nan, -0.0, 0.0, 2.0][i % 4], i % 2 == 0, [i], None, f"t{i}") for i in range(40)] + [(None, None, None, None, None, "")]
    df = spark.createDataFrame(rows, "a int, b double, c boolean, d array<int>, e date, `f.g` string").repartition(5)
    found = {r.column_name: (r.n_null, r.examples) for r in table_structure({"t": df}).collect()}
    assert found == {"a": (1, ["0", "1", "2"]), "b": (1, ["0.0", "2.0", "NaN"]), "c": (1, ["false", "true"]),
                     "d": (1, ["[0]", "[10]", "[11]"]), "e": (41, []), "f.g": (0, ["", "t0", "t1"])}
    assert [(r.n_null, r.examples) for r in table_structure({"t": df.limit(0)}).collect()] == [(0, [])] * 6


def test_the_text_summary_of_an_empty_table_has_four_rows(spark, data_root):
    empty = read_table(spark, os.path.join(data_root, "sf0.001"), "companies").limit(0)
    found = sorted(tuple(r) for r in companies.companies_text_summary(empty).collect())
    assert found == [(c, 0, 0, [], 0) for c in ("city", "industry", "name", "state")]
