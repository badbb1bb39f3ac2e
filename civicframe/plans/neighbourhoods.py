"""Analyses that hang census and benefit facts on community districts and their shapes.

Trees carry the integer district id (``cb_num``), shapes an id in text, and
benefit facts a text code; ``district_keys`` links the three. Facts are
aggregated to one row per district before any join, so each join pairs a
few hundred rows at most, whatever the size of the census.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import recode, safe_ratio
from civicframe.operators.ranking import rank_within
from civicframe.plans.districts import district_keys, shape_ids
from civicframe.plans.trees import ALIVE, HEALTH_SCORE, distinct_trees
from civicframe.sources.ingest import snap_current
from civicframe.sources.readers import read_table

SQUARE_FEET_PER_SQUARE_MILE = 27_878_400


def _alive_health(trees: DataFrame) -> DataFrame:
    """Per cb_num: all trees, live trees, live trees in good health and the live score sum."""
    rows = distinct_trees(trees, "cb_num", "status", "health")
    alive = F.col("status") == F.lit(ALIVE)
    score = recode("health", HEALTH_SCORE)
    return rows.groupBy("cb_num").agg(
        F.count(F.lit(1)).alias("n_trees"),
        F.count_if(alive).alias("n_alive"),
        F.count_if(alive & (F.col("health") == F.lit("Good"))).alias("_n_good"),
        F.sum(F.when(alive, score)).alias("_score_sum"),
    )


def tree_health_by_district(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Per cb_num: tree counts, share of live trees in good health and their health index."""
    per_district = _alive_health(trees)
    keys = district_keys(districts).where(F.col("boro_cd").isNotNull()).select(
        F.col("boro_cd").alias("cb_num"), "cd", "cd_name"
    )
    joined = per_district.join(keys, "cb_num", "left")
    alive = F.when(F.col("n_alive") > 0, F.col("n_alive"))
    return joined.select(
        "cb_num",
        "cd",
        "cd_name",
        "n_trees",
        "n_alive",
        safe_ratio("_n_good", alive).alias("good_share"),
        safe_ratio(F.coalesce(F.col("_score_sum"), F.lit(0)), alive).alias("health_index"),
    )


def tree_map_by_district(trees: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every shape with its tree count, live-tree count and trees per square mile."""
    per_district = _alive_health(trees).select("cb_num", "n_trees", "n_alive")
    shapes = shape_ids(boundaries).select("borough_cd_id", "geometry", "shape_area")
    joined = shapes.join(per_district, shapes["borough_cd_id"] == per_district["cb_num"], "left")
    n_trees = F.coalesce(F.col("n_trees"), F.lit(0)).alias("n_trees")
    square_miles = F.col("shape_area") / F.lit(float(SQUARE_FEET_PER_SQUARE_MILE))
    return joined.select(
        "borough_cd_id",
        "geometry",
        n_trees,
        F.coalesce(F.col("n_alive"), F.lit(0)).alias("n_alive"),
        F.try_divide(F.coalesce(F.col("n_trees"), F.lit(0)).cast("double"), square_miles).alias("trees_per_sq_mile"),
    )


def district_profile(trees: DataFrame, snap: DataFrame, districts: DataFrame, year: int = 2020) -> DataFrame:
    """Per district: live trees, their health index and September recipients, ranked by trees per 1000.

    Districts are those with both keys. ``trees_per_1000`` is null when the
    recipient count is missing or not positive; positions run ascending with
    nulls last, ties by code.
    """
    keys = district_keys(districts).where(F.col("cd").isNotNull() & F.col("boro_cd").isNotNull())
    keys = keys.select("cd", "cd_name", "borough", "boro_cd")
    per_district = _alive_health(trees).select(F.col("cb_num").alias("boro_cd"), "n_alive", "_score_sum")
    facts = snap_current(snap).where(
        (F.year("month") == F.lit(year)) & (F.month("month") == F.lit(9))
    ).select("cd", F.col("bc_snap_recipients").alias("recipients_2020"))
    joined = keys.join(per_district, "boro_cd", "left")
    joined = joined.join(facts, "cd", "left")
    n_alive = F.coalesce(F.col("n_alive"), F.lit(0))
    positive = F.when(F.col("recipients_2020") > 0, F.col("recipients_2020"))
    out = joined.select(
        "cd",
        "cd_name",
        "borough",
        n_alive.alias("n_alive"),
        safe_ratio(F.coalesce(F.col("_score_sum"), F.lit(0)), F.when(n_alive > 0, n_alive)).alias("health_index"),
        "recipients_2020",
        F.try_divide(F.lit(1000.0) * n_alive, positive).alias("trees_per_1000"),
    )
    return rank_within(out, [], [F.col("trees_per_1000").asc_nulls_last(), F.col("cd").asc()])


def tree_health_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_health_by_district(read_table(spark, data_dir, "trees"), read_table(spark, data_dir, "districts"))


def tree_map_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_map_by_district(read_table(spark, data_dir, "trees"), read_table(spark, data_dir, "boundaries"))


def district_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_profile(
        read_table(spark, data_dir, "trees"), read_table(spark, data_dir, "snap"), read_table(spark, data_dir, "districts")
    )
