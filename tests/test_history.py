"""Versions of restated months, totals that restatements change, published dashboards, and plain functions over columns."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from civicframe.plans import dashboards, history
from civicframe.plans.companies import search_key
from civicframe.sources.inference import load_report
from civicframe.sources.ingest import snap_current
from civicframe.sources.readers import csv_text, json_text, read_table
from civicframe.streaming import jobs


@pytest.fixture
def snap(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "snap")


def test_history_is_the_same_in_any_order_and_gives_every_past_table(spark, snap, tmp_path):
    times = [r.fetched_at for r in snap.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    middle = times[len(times) // 2]
    whole = history.snap_history(spark, snap, str(tmp_path / "a"))
    # The newest pages first, then an old one, then all of them again.
    late = str(tmp_path / "b")
    history.snap_history(spark, snap.where(F.col("fetched_at") > middle), late)
    history.snap_history(spark, snap.where(F.col("fetched_at") <= middle), late)
    parts = history.snap_history(spark, snap, late)
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
    for moment in (times[0], middle - timedelta(microseconds=1), middle, times[-1]):
        valid = whole.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        then = snap_current(snap.where(F.col("fetched_at") <= moment))
        columns = [c for c in then.columns if c != "fetched_at"]
        assert valid.select(*columns).exceptAll(then.select(*columns)).isEmpty() and valid.count() == then.count()


def test_later_years_never_change_a_past_projection(spark, snap):
    before = {(r.cd, r.Yr): r.projected for r in history.snap_projection_backtest(snap).collect()}
    later = F.substring("month", 1, 4) >= "2019"
    changed = snap.withColumn("bc_snap_recipients", F.when(later, "7").otherwise(F.col("bc_snap_recipients")))
    after = {(r.cd, r.Yr): r.projected for r in history.snap_projection_backtest(changed).collect()}
    same = {k: v for k, v in before.items() if k[1] <= "2019"}
    assert same and all(after[k] == v for k, v in same.items())


def test_totals_are_right_after_every_batch(spark, snap, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    parts = snap.randomSplit([1.0, 1.0, 1.0], seed=4)
    landed = None
    for at, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(landing / f"snap-{at}.parquet"))
        landed = part if landed is None else landed.unionByName(part)
        found = jobs.snap_totals_stream(spark, str(landing / "snap*.parquet"), out, 1)
        current = snap_current(landed).groupBy("boro", "month").agg(F.sum("bc_snap_recipients").alias("recipients"))
        assert found.select(*current.columns).exceptAll(current).isEmpty() and found.count() == current.count()


def test_a_failed_refresh_leaves_the_published_tables(spark, data_root, tmp_path):
    names = ("trees", "companies", "snap", "districts", "boundaries")
    landed = {n: read_table(spark, os.path.join(data_root, "sf0.001"), n) for n in names}
    folder = str(tmp_path)
    with pytest.raises(LookupError):
        dashboards.published_table(spark, folder, "companies_by_state")
    counts = {r.table_name: r.n_rows for r in dashboards.dashboards_refresh(spark, landed, folder).collect()}
    assert set(counts) == set(dashboards.DASHBOARDS)
    broken = landed | {"trees": landed["trees"].drop("steward"), "companies": landed["companies"].limit(0)}
    with pytest.raises(Exception):
        dashboards.dashboards_refresh(spark, broken, folder)
    assert dashboards.published_table(spark, folder, "companies_by_state").count() == counts["companies_by_state"] > 0


def test_search_keys_ignore_accents_case_and_punctuation():
    assert search_key("Café Ørn & Sons ") == "cafe-ørn-sons"
    assert search_key("CAFÉ  ørn--sons!") == search_key(search_key("Café Ørn & Sons ")) == "cafe-ørn-sons"
    assert search_key(" & ") == ""


def test_one_misfit_decides_the_kind_of_a_column(spark, tmp_path):
    # Made-up files: a blank text, a missing number, and a postcode kept as text.
    (tmp_path / "a.csv").write_text("n,x,t,none\n1,1.5,,NA\n2,NA,b,NA\n3x,1e3,NaN,NA\n")
    (tmp_path / "b.json").write_text('{"code": "01234", "at": "2021-04-01T10:00:00.5", "gone": null}\n{"code": "7", "at": null, "gone": null}\n')
    tables = {"a": (csv_text(spark, str(tmp_path / "a.csv")), "NA"), "b": (json_text(spark, str(tmp_path / "b.json")), None)}
    found = {(r.table_name, r.column_name): (r.kind, r.n_missing) for r in load_report(tables).collect()}
    assert found == {
        ("a", "n"): ("string", 0), ("a", "x"): ("double", 1), ("a", "t"): ("string", 1), ("a", "none"): ("string", 3),
        ("b", "code"): ("integer", 0), ("b", "at"): ("timestamp", 1), ("b", "gone"): ("string", 2),
    }
