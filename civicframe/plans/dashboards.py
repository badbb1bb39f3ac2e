"""All dashboard tables rebuilt in one run and published together."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.plans import companies, snap, trees
from civicframe.sources.readers import read_table
from civicframe.sources.store import add_load, new_name, read_loads, table_location

#: Each dashboard table with the landed tables that it is made from.
DASHBOARDS = {
    "companies_by_state": (companies.companies_by_state, "companies"),
    "employment_by_industry": (companies.employment_by_industry, "companies"),
    "revenue_per_employee": (companies.revenue_per_employee, "companies"),
    "snap_enriched": (snap.snap_enriched, "snap", "districts"),
    "snap_district_ranking": (snap.snap_district_ranking, "snap", "districts", "boundaries"),
    "snap_band_map": (snap.snap_band_map, "snap", "districts", "boundaries"),
    "snap_year_over_year": (snap.snap_year_over_year, "snap", "districts"),
    "tree_health_share": (trees.tree_health_share, "trees"),
    "tree_steward_index": (trees.tree_steward_index, "trees"),
}
RELEASES = "release string, published_at timestamp"


def published_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A dashboard table as last published in ``folder``."""
    newest = read_loads(spark, posixpath.join(folder, "releases"), RELEASES).agg(F.max_by("release", "published_at")).first()[0]
    if newest is None:
        raise LookupError(f"nothing is published in {folder} yet")
    return spark.read.parquet(posixpath.join(folder, newest, name))


def dashboards_refresh(spark: SparkSession, landed: dict[str, DataFrame], folder: str) -> DataFrame:
    """Rebuild all tables of ``DASHBOARDS`` and publish them: ``table_name`` and ``n_rows`` of each, as readers find it.

    The tables are written to a folder of their own. Readers learn of it from one row, added when all tables are
    complete, so they see all new tables or all old ones, and a run that fails changes nothing for them.
    """
    release = new_name()
    for name, (build, *sources) in DASHBOARDS.items():
        build(*[landed[s] for s in sources]).write.parquet(posixpath.join(folder, release, name))
    row = spark.range(1).select(F.lit(release).alias("release"), F.current_timestamp().alias("published_at"))
    add_load(row, posixpath.join(folder, "releases"))
    counts = [
        published_table(spark, folder, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows")) for name in DASHBOARDS
    ]
    whole = counts[0]
    for part in counts[1:]:
        whole = whole.unionByName(part)
    return whole


def dashboards_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = {name: read_table(spark, data_dir, name) for name in ("trees", "companies", "snap", "districts", "boundaries")}
    return dashboards_refresh(spark, landed, table_location(spark, data_dir, "dashboards"))
