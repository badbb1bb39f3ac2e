"""Empty and tiny inputs, exact exports and truncation, and restarted streams."""

import os

import pytest
from pyspark.sql import functions as F

from civicframe.functions.numbers import parse_decimal_trunc
from civicframe.plans import companies, trees
from civicframe.sources.readers import read_table
from civicframe.sources.sinks import export_table, read_export
from civicframe.streaming.jobs import snap_ingest_stream

BOXES = [companies.employment_by_industry, companies.employment_box_by_state_industry, companies.company_outlier_flags]


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_box_plots_of_empty_tables_have_no_rows(spark, data_root, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        folder = os.path.join(data_root, "sf0.001")
        empty = read_table(spark, folder, "companies").limit(0)
        assert [box(empty).count() for box in BOXES] == [0, 0, 0]
        assert trees.tree_dbh_box_by_species(read_table(spark, folder, "trees").limit(0)).count() == 0
        assert [(r.n_missing, r.median) for r in companies.companies_summary(empty).collect()] == [(0, None)] * 5
        assert companies.employment_box_by_state_industry(read_table(spark, folder, "companies")).count() > 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_exported_text_comes_back_unchanged(spark, tmp_path):
    texts = [" lead", "trail ", "", None, 'a "quote"', "back\\slash", "two\nlines", "comma, tab\t", '"', "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    export_table(df, str(tmp_path / "out"))
    back = read_export(spark, str(tmp_path / "out"), df.schema)
    assert [r.text for r in back.orderBy("n").collect()] == texts


def test_decimal_text_is_truncated_toward_zero(spark):
    cases = {"12.9999999999": 12, "-0.99999999999": 0, ".5": 0, "-3.9": -3, "7.": 7, "23,456": None, "9" * 30: None}
    df = spark.createDataFrame(list(cases.items()), "text string, want bigint")
    assert df.where(~parse_decimal_trunc("text").eqNullSafe(F.col("want"))).count() == 0


def test_a_stream_with_a_new_checkpoint_still_adds_pages(spark, data_root, tmp_path):
    snap = read_table(spark, os.path.join(data_root, "sf0.001"), "snap")
    first, second = tmp_path / "a", tmp_path / "b"
    snap.where("cd < 'M'").write.parquet(str(first))
    snap.where("cd >= 'M'").write.parquet(str(second))
    out = tmp_path / "out"
    before = snap_ingest_stream(spark, str(first), str(out)).count()
    (out / "checkpoint").rename(tmp_path / "old")
    after = snap_ingest_stream(spark, str(second), str(out))
    assert after.count() > before
    assert after.where("cd < 'M'").count() == before
