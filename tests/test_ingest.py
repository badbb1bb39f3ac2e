"""Landing jobs: typed output, quarantine, idempotent re-runs, loads that leave earlier ones alone."""

import os

from pyspark.sql import functions as F

from civicframe.sources import ingest
from civicframe.sources.readers import read_table
from civicframe.sources.store import add_load, read_loads


def test_snap_ingest_is_idempotent_and_newest_wins(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, data_dir, "snap")
    target = str(tmp_path / "snap")
    first = ingest.snap_ingest(spark, raw, target)
    n1 = first.table.count()
    again = ingest.snap_ingest(spark, raw, target)
    assert again.table.count() == n1
    assert again.table.exceptAll(first.table).isEmpty()
    assert len(os.listdir(target)) == 2
    # A restatement older than the held row never replaces it.
    row = first.table.orderBy("month", "cd").limit(1).collect()[0]
    stale = raw.where((F.col("cd") == row.cd) & (F.substring("month", 1, 10) == str(row.month))).limit(1)
    stale = stale.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 3650 DAYS")).withColumn(
        "bc_snap_recipients", F.lit("1")
    )
    after = ingest.snap_ingest(spark, stale, target).table
    kept = after.where((F.col("cd") == row.cd) & (F.col("month") == row.month)).collect()[0]
    assert kept.bc_snap_recipients == row.bc_snap_recipients
    assert after.count() == n1


def test_snap_ingest_quarantines_unreadable_counts(spark, tmp_path):
    # Made-up pages: one count with a thousands separator, one blank.
    rows = [
        ("2020-09-01T00:00:00.000", "Bronx", "B01", "23,456", "10", "2020-10-01 00:00:00"),
        ("2020-09-01T00:00:00.000", "Bronx", "B02", "", "10", "2020-10-01 00:00:00"),
        ("2020-09-01T00:00:00.000", "Bronx", "B03", " 12.7", "10", "2020-10-01 00:00:00"),
    ]
    raw = spark.createDataFrame(rows, "month string, boro string, cd string, bc_snap_recipients string, "
                                      "bc_snap_households string, fetched_at string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp"))
    result = ingest.snap_ingest(spark, raw, str(tmp_path / "snap"))
    counts = {r.cd: r.bc_snap_recipients for r in result.table.collect()}
    assert counts == {"B01": None, "B02": None, "B03": 12}
    assert [r.cd for r in result.quarantine.collect()] == ["B01"]


def test_trees_ingest_sets_aside_conflicts_and_merges(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, data_dir, "trees")
    ids = [r.tree_id for r in raw.select("tree_id").distinct().orderBy("tree_id").limit(2).collect()]
    changed = raw.where(F.col("tree_id") == ids[0]).limit(1).withColumn("tree_dbh", F.lit(999))
    target = str(tmp_path / "trees")
    result = ingest.trees_ingest(spark, raw.unionByName(changed), target)
    assert result.table.where(F.col("tree_id") == ids[0]).isEmpty()
    assert result.quarantine.where(F.col("tree_id") == ids[0]).count() >= 2
    n = result.table.count()
    assert n == raw.select("tree_id").distinct().count() - 1
    # Reloading the clean pages adds no copies, and the contradicted tree stays set aside.
    reloaded = ingest.trees_ingest(spark, raw, target)
    assert reloaded.table.count() == n
    assert reloaded.quarantine.where(F.col("tree_id") == ids[0]).count() >= 2
    # A later load that contradicts a kept tree sets it aside.
    later = raw.where(F.col("tree_id") == ids[1]).limit(1).withColumn("tree_dbh", F.lit(998))
    result = ingest.trees_ingest(spark, later, target)
    assert result.table.count() == n - 1
    assert {r.tree_id for r in result.quarantine.collect()} >= set(ids)


def test_companies_ingest_keeps_text_and_nulls_nan(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    raw = read_table(spark, data_dir, "companies")
    table = ingest.companies_ingest(spark, raw, str(tmp_path / "companies")).table
    assert table.where(F.isnan("revenue")).isEmpty()
    assert table.groupBy("company_id").count().where("count > 1").isEmpty()
    assert table.where(F.col("state") == "").count() == raw.dropDuplicates().where(F.col("state") == "").count()


def test_boundaries_ingest_quarantines_non_numeric_ids(spark, tmp_path):
    raw = spark.createDataFrame([(" 312 ", "POLYGON((0 0,1 0,1 1,0 0))", 1.0, 2.0), ("x1", "POLYGON((0 0,1 1,0 1,0 0))", 1.0, 2.0),
                                 ("101.9", "POLYGON((1 1,2 1,2 2,1 1))", 3.0, 4.0)],
                                "borough_cd_id string, geometry string, shape_area double, shape_leng double")
    result = ingest.boundaries_ingest(spark, raw, str(tmp_path / "shapes"))
    assert sorted(r.borough_cd_id for r in result.table.collect()) == [101, 312]
    assert [r.borough_cd_id for r in result.quarantine.collect()] == ["x1"]


def test_a_load_leaves_earlier_files_alone(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_loads(spark, table, "id long").isEmpty()
    files = lambda: {os.path.join(a, f): os.path.getmtime(os.path.join(a, f)) for a, _, names in os.walk(table) for f in names}
    add_load(spark.range(3), table)
    before = files()
    add_load(spark.range(3, 5), table)
    assert sorted(r.id for r in read_loads(spark, table, "id long").collect()) == [0, 1, 2, 3, 4]
    assert before.items() < files().items()


def test_a_load_that_stopped_half_way_is_invisible(spark, tmp_path):
    table = str(tmp_path / "t")
    add_load(spark.range(3), table)
    # What a writer leaves that was stopped before it was done.
    spark.range(100).write.parquet(str(tmp_path / "t" / "load=20200101T000000-stopped" / "_temporary" / "0"))
    assert read_loads(spark, table, "id long").count() == 3


def test_reading_a_keyed_table_moves_its_rows_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d")], "tree_id long, address string")
    table = ingest.trees_ingest(spark, rows, str(tmp_path / "trees")).table
    assert table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in table.collect()] == [(1, "a")]
