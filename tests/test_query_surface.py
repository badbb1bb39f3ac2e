"""Ways to query the tables besides the analyses: SQL over frames, source-style queries, Python functions."""

import os

from pyspark.sql import functions as F

from civicframe.functions import apply_scalar, normalize_name, title_case
from civicframe.operators.query import dataset_query
from civicframe.plans import snap, trees
from civicframe.sources.readers import read_table


def test_sql_over_frames_matches_dataframe_version(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    s = read_table(spark, data_dir, "snap")
    d = read_table(spark, data_dir, "districts")
    enriched = snap.snap_enriched(s, d)
    by_sql = spark.sql(
        "SELECT Yr, cd, bc_snap_recipients, percentofboro FROM {e} WHERE Yr = {year} AND cd LIKE 'K%'",
        e=enriched,
        year="2019",
    )
    by_df = enriched.where((F.col("Yr") == "2019") & F.col("cd").startswith("K")).select(
        "Yr", "cd", "bc_snap_recipients", "percentofboro"
    )
    assert by_sql.exceptAll(by_df).isEmpty() and by_df.exceptAll(by_sql).isEmpty()


def test_dataset_query_groups_and_names_counts(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "trees")
    via_query = dataset_query(
        raw.dropDuplicates().withColumn("spc_common", normalize_name("spc_common")),
        where="boroname = 'Bronx'",
        group=["spc_common"],
        count=["tree_id"],
    )
    expected = trees.borough_species_counts(raw)
    assert via_query.exceptAll(expected).isEmpty() and expected.exceptAll(via_query).isEmpty()


def test_dataset_query_pages_in_order(spark):
    df = spark.range(12).withColumnRenamed("id", "k")
    page = dataset_query(df, select=["k"], order_by=[F.col("k").desc()], limit=5, offset=5)
    assert [r.k for r in page.orderBy("position").collect()] == [6, 5, 4, 3, 2]


def test_apply_scalar_passes_nulls_and_agrees_with_builtin(spark):
    df = spark.createDataFrame([("douglas-fir",), (None,), ("o'brien's oak",)], "s string")
    out = df.select(apply_scalar("s", str.title).alias("py"), title_case("s").alias("jvm")).collect()
    assert all(r.py == r.jvm for r in out)
    assert sum(r.py is None for r in out) == 1


def test_cluster_settings_scale_partitions():
    from civicframe.session import cluster_settings

    small = cluster_settings(10 * 1024 * 1024, 8)
    big = cluster_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 20480
    # Blocks that the driver tracks: one for each pair of a read task and a shuffle partition.
    read_tasks = 100 * 1024**4 / int(big["spark.sql.files.maxPartitionBytes"])
    assert read_tasks * int(big["spark.sql.shuffle.partitions"]) < 3e9
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_selections_filter_without_changing_positions(spark, data_root):
    from civicframe.plans import companies

    data_dir = os.path.join(data_root, "sf0.001")
    s, d, b = (read_table(spark, data_dir, t) for t in ["snap", "districts", "boundaries"])
    full = snap.snap_district_ranking(s, d, b)
    one = snap.snap_district_ranking(s, d, b, borough="Bronx", year="2019")
    expected = full.where((F.col("borough") == "Bronx") & (F.col("Yr") == "2019"))
    assert one.exceptAll(expected).isEmpty() and expected.exceptAll(one).isEmpty()
    assert snap.snap_band_map(s, d, b, year="2020").where(F.col("Yr") != "2020").isEmpty()

    t = read_table(spark, data_dir, "trees")
    name = trees.tree_health_share(t).select("spc_common").first()[0]
    picked = trees.tree_health_share(t, species=name)
    assert picked.select("spc_common").distinct().collect()[0][0] == name
    assert trees.tree_steward_index(t, species=name).where(F.col("spc_common") != name).isEmpty()

    c = read_table(spark, data_dir, "companies")
    third = companies.employment_by_industry(c).select("State").first()[0]
    given = companies.employment_by_industry(c, state=third)
    base = companies.employment_by_industry(c)
    assert given.exceptAll(base).isEmpty() and base.exceptAll(given).isEmpty()


def test_command_line_publishes_a_job(spark, data_root, tmp_path):
    from civicframe.__main__ import available_jobs, main
    from civicframe.sources.sinks import read_export

    assert {"tree_counts", "snap_year_over_year", "companies_by_state"} <= set(available_jobs())
    out = str(tmp_path / "counts")
    assert main(["companies_by_state", os.path.join(data_root, "sf0.001"), out]) == 0
    written = read_export(spark, out, None, "parquet")
    assert written.count() == available_jobs()["companies_by_state"](spark, os.path.join(data_root, "sf0.001")).count()
