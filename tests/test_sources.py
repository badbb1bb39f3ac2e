"""Readers, sinks and profiles: round trips through the formats the source systems use."""

import json
import os

import pytest

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from civicframe.plans import overview, snap
from civicframe.sources import schemas
from civicframe.sources.readers import read_table, scan_csv, scan_json_pages
from civicframe.sources.sinks import export_table, read_export


def test_scan_csv_keeps_blank_text_and_reads_na_as_missing(spark, tmp_path):
    path = tmp_path / "companies.csv"
    # A made-up export: a blank state, an NA revenue and a quoted name with a comma.
    path.write_text(
        "company_id,rank,name,growth_rate,revenue,industry,employees,city,state\n"
        '1,1,"Acme, Inc",1.5,100.0,Software,12,Springfield,\n'
        "2,2,Beta,0.5,NA,Retail,x,Shelbyville,NY\n"
    )
    df = scan_csv(spark, str(path), schemas.COMPANIES)
    got = {r.company_id: r for r in df.collect()}
    assert got[1].name == "Acme, Inc" and got[1].state == ""
    assert got[2].revenue is None and got[2].employees is None


def test_scan_json_pages_reads_quoted_numbers(spark, tmp_path):
    pages = tmp_path / "pages"
    pages.mkdir()
    # Made-up pages of a paged JSON dataset, one array per file.
    for i, recs in enumerate([[{"tree_id": "11", "boroname": "Bronx"}], [{"tree_id": 12, "health": "Good"}]]):
        (pages / f"page-{i}.json").write_text(json.dumps(recs))
    df = scan_json_pages(spark, str(pages), schemas.TREES)
    got = sorted((r.tree_id, r.boroname, r.health) for r in df.collect())
    assert got == [(11, "Bronx", None), (12, None, "Good")]


def test_csv_export_round_trip_equals_table(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    result = snap.snap_table_export(
        spark, read_table(spark, data_dir, "snap"), read_table(spark, data_dir, "districts"), str(tmp_path)
    )
    expected = snap.snap_year_over_year(read_table(spark, data_dir, "snap"), read_table(spark, data_dir, "districts"))
    assert result.schema == expected.schema
    assert result.exceptAll(expected).isEmpty() and expected.exceptAll(result).isEmpty()
    enriched = snap.snap_enriched(read_table(spark, data_dir, "snap"), read_table(spark, data_dir, "districts"))
    by_year = read_export(spark, os.path.join(str(tmp_path), "snap_enriched_by_year"), enriched.schema, "parquet")
    by_year = by_year.select(*enriched.columns)
    assert by_year.exceptAll(enriched).isEmpty() and enriched.exceptAll(by_year).isEmpty()


def test_export_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "out")
    table = spark.range(3).withColumn("s", F.lit(None).cast("string"))
    export_table(table, path, "csv")
    with pytest.raises(AnalysisException):
        export_table(spark.range(10).withColumn("s", F.lit("a")), path, "csv")
    assert sorted((r.id, r.s) for r in read_export(spark, path, table.schema).collect()) == [(0, None), (1, None), (2, None)]


def test_table_structure_counts_and_examples(spark, data_root):
    import duckdb

    data_dir = os.path.join(data_root, "odd")
    got = {(r.table_name, r.column_name): r for r in overview.table_structure_job(spark, data_dir).collect()}
    con = duckdb.connect()
    for table in ["companies", "districts", "snap"]:
        path = os.path.join(data_dir, f"{table}.parquet")
        cols = [c[0] for c in con.sql(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        for pos, c in enumerate(cols, start=1):
            r = got[(table, c)]
            assert r.position == pos
            n_null = con.sql(f"SELECT count(*) FILTER (WHERE \"{c}\" IS NULL) FROM '{path}'").fetchall()[0][0]
            assert r.n_null == n_null, (table, c)
            if r.data_type == "string":
                smallest = [v for (v,) in con.sql(
                    f"SELECT DISTINCT \"{c}\" FROM '{path}' WHERE \"{c}\" IS NOT NULL ORDER BY 1 LIMIT 3").fetchall()]
                assert list(r.examples) == smallest, (table, c)
