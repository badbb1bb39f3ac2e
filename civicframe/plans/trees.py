"""Analyses of the street-tree census.

Census rows land page by page; a row landed twice is an identical copy with
the same ``tree_id`` and counts once. Species names are hand-typed, so the
species of a tree is its common name trimmed, inner white space collapsed and
lower-cased; displays title-case it afterwards. Null borough, species, health
or stewardship values are groups of their own where an analysis keeps them.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import (
    normalize_name,
    recode,
    replace_literal,
    safe_ratio,
    title_case,
    utc_month_start,
    utc_week_start,
)
from civicframe.operators.aggregate import category_share, weighted_index
from civicframe.operators.clean import distinct_copies
from civicframe.operators.independence import independence_test
from civicframe.operators.odds import adjusted_odds
from civicframe.operators.query import dataset_pages
from civicframe.operators.ranking import distinct_page, rank_within, sorted_options, top_k_per_group
from civicframe.operators.series import series_by_group
from civicframe.operators.stats import approx_distinct, approx_quantiles, box_stats, heavy_hitters
from civicframe.plans.districts import district_keys
from civicframe.sources.readers import read_table
from civicframe.sources.schemas import TREES

# Health grade to score, and stewardship level text to its ordinal.
HEALTH_SCORE = {"Poor": 1, "Fair": 2, "Good": 3}
STEWARD_LEVEL = {"None": 1, "1or2": 2, "3or4": 3, "4orMore": 4}
ALIVE = "Alive"
TREE_COLUMNS = [f.name for f in TREES.fields]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trees")


def distinct_trees(trees: DataFrame, *columns: str) -> DataFrame:
    """Distinct census rows projected on ``tree_id`` and ``columns``."""
    return distinct_copies(trees, "tree_id", columns)


def _distinct_names(trees: DataFrame) -> DataFrame:
    """Distinct non-null raw species texts.

    A plain ``distinct()`` under a later distinct is removed by the optimizer
    (the later one would drop the duplicates anyway), and the per-name text
    functions then run on every census row. Grouping with a row count and a
    HAVING-style filter on it keeps this pre-aggregation in the plan, so the
    text functions run once per distinct name.
    """
    named = trees.where(F.col("spc_common").isNotNull())
    counts = named.groupBy("spc_common").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > F.lit(0)).select("spc_common")


def with_species(df: DataFrame, name: str = "spc_common") -> DataFrame:
    """Replace the raw common name with the normalized species."""
    return df.withColumn(name, normalize_name("spc_common"))


def species_rows(trees: DataFrame, *columns: str, where=None) -> DataFrame:
    """Distinct census rows on tree_id and ``columns``, kept by ``where`` on raw values, species normalized.

    The filter runs before deduplication (copies agree on every column), so
    the shuffle carries only kept rows, and it tests raw columns: a test on
    the normalized species would be pushed to the scan and evaluate the text
    functions on every row. The normalized species is null exactly when the
    raw name is.
    """
    source = trees if where is None else trees.where(where)
    rows = distinct_trees(source, *columns)
    return with_species(rows) if "spc_common" in columns else rows


def _known(*columns: str):
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _alive():
    return F.col("status") == F.lit(ALIVE)


def tree_counts(trees: DataFrame) -> DataFrame:
    """Trees per (borough, species, health, stewardship); nulls are groups of their own."""
    rows = species_rows(trees, "boroname", "spc_common", "health", "steward")
    return rows.groupBy("boroname", "spc_common", "health", "steward").agg(F.count("tree_id").alias("count_tree_id"))


def problem_tags() -> Column:
    """The tags in the comma-separated ``problems``, without spaces around them; empty ones are left out."""
    return F.filter(F.transform(F.split("problems", ","), F.trim), lambda tag: tag != F.lit(""))


def tree_problem_counts(trees: DataFrame) -> DataFrame:
    """Trees per borough and problem tag; a tree counts once under each of its tags.

    Trees whose problems are null count under a null tag; empty tags are left out.
    """
    tags = problem_tags()
    tags = F.coalesce(F.array_distinct(tags), F.array(F.lit(None).cast("string")))
    rows = distinct_trees(trees, "boroname", "problems").select("boroname", F.explode(tags).alias("problem"))
    return rows.groupBy("boroname", "problem").agg(F.count(F.lit(1)).alias("count_tree_id"))


def steward_health_test(trees: DataFrame) -> DataFrame:
    """Whether health depends on stewardship, for each borough and species; unknown values are left out."""
    known = _known("spc_common", "steward", "health")
    rows = species_rows(trees, "boroname", "spc_common", "steward", "health", where=known)
    return independence_test(rows, ["boroname", "spc_common"], "steward", "health", count="n_trees")


def stewardship_effect(trees: DataFrame) -> DataFrame:
    """How much stewardship changes the odds that a live tree is in good health.

    Species, borough and trunk diameter are held equal; the odds are a multiple of those without stewards.
    """
    known = _alive() & _known("spc_common", "steward", "health", "tree_dbh")
    rows = species_rows(trees, "boroname", "spc_common", "steward", "health", "tree_dbh", where=known)
    rows = rows.withColumn("good", F.col("health") == "Good")
    odds = adjusted_odds(rows, "good", "steward", "None", ["boroname", "spc_common"], ["tree_dbh"], count="n_trees")
    return odds.select("steward", "n_trees", F.col("share").alias("good_share"), "odds_ratio")


def tree_health_share(trees: DataFrame, species: str | None = None) -> DataFrame:
    """Share of each health grade among a borough's trees of one species.

    Trees of unknown health count in the total but get no row, so shares can
    sum below 1. The species is title-cased after grouping, as displayed;
    ``species`` selects one displayed name.
    """
    rows = species_rows(trees, "boroname", "spc_common", "health", where=_known("boroname", "spc_common"))
    shares = category_share(
        rows, ["boroname", "spc_common"], "health", "total", "total_for_specie_in_borough", "ratio"
    )
    out = shares.select(
        "boroname",
        title_case("spc_common").alias("spc_common"),
        "health",
        "total",
        "total_for_specie_in_borough",
        "ratio",
    )
    return out if species is None else out.where(F.col("spc_common") == F.lit(species))


def tree_health_share_by_borough(trees: DataFrame) -> DataFrame:
    """Share of each health grade among all of a borough's trees that have a species."""
    rows = distinct_trees(trees.where(_known("boroname", "spc_common")), "boroname", "spc_common", "health")
    shares = category_share(rows, ["boroname"], "health", "total", "total_in_borough", "ratio")
    return shares.select("boroname", "health", "total", "total_in_borough", "ratio")


def _steward_index(trees: DataFrame, by: list[str]) -> DataFrame:
    known = _known("boroname", "spc_common", "steward")
    rows = species_rows(trees, "boroname", "spc_common", "health", "steward", where=known)
    out = weighted_index(rows, by, "health", HEALTH_SCORE, "overall_health_index", count_name="n_trees")
    return out.withColumn("steward_level", recode("steward", STEWARD_LEVEL))


def tree_steward_index(trees: DataFrame, species: str | None = None) -> DataFrame:
    """Count-weighted health index per borough, species and stewardship level.

    Poor 1, Fair 2, Good 3; unscored trees weigh in with no score; 0 when no
    tree of the group is scored. ``species`` selects one displayed name.
    """
    out = _steward_index(trees, ["boroname", "spc_common", "steward"])
    out = out.select(
        "boroname", title_case("spc_common").alias("spc_common"), "steward", "overall_health_index", "steward_level"
    )
    return out if species is None else out.where(F.col("spc_common") == F.lit(species))


def steward_index_by_borough(trees: DataFrame) -> DataFrame:
    """Count-weighted health index per borough and stewardship level, over all species."""
    out = _steward_index(trees, ["boroname", "steward"])
    return out.select("boroname", "steward", "n_trees", "overall_health_index", "steward_level")


def tree_species_options(trees: DataFrame) -> DataFrame:
    """Distinct title-cased species names, sorted, as (position, label, value) for a picker."""
    names = _distinct_names(trees).select(title_case(normalize_name("spc_common")).alias("species"))
    return sorted_options(names, "species", drop_nulls=False)


def borough_species_counts(trees: DataFrame, borough: str = "Bronx") -> DataFrame:
    """Trees per species within one borough (exact borough text); null species is a group."""
    rows = species_rows(trees, "boroname", "spc_common", where=F.col("boroname") == F.lit(borough))
    return rows.groupBy("spc_common").agg(F.count("tree_id").alias("count_tree_id"))


def tree_health_series(trees: DataFrame) -> DataFrame:
    """One bar-chart series per borough and species: health grade against its share."""
    return series_by_group(tree_health_share(trees), ["boroname", "spc_common"], "health", "ratio")


def tree_steward_series(trees: DataFrame) -> DataFrame:
    """One scatter series per borough and species: stewardship level against health index."""
    return series_by_group(tree_steward_index(trees), ["boroname", "spc_common"], "steward_level", "overall_health_index")


def tree_page(trees: DataFrame, limit: int = 5, offset: int = 5) -> DataFrame:
    """One page of distinct census rows ordered by tree_id."""
    return distinct_page(trees, ["tree_id"], limit, offset).select("position", *TREE_COLUMNS)


def species_title_case(trees: DataFrame) -> DataFrame:
    """Every distinct raw species text with its display form."""
    return _distinct_names(trees).select(F.col("spc_common").alias("raw"), title_case("spc_common").alias("title"))


def species_query_terms(trees: DataFrame) -> DataFrame:
    """Distinct species with spaces written as ``%20`` for use in query addresses."""
    species = _distinct_names(trees).select(normalize_name("spc_common").alias("spc_common")).distinct()
    return species.select("spc_common", replace_literal("spc_common", " ", "%20").alias("term"))


def tree_health_pivot(trees: DataFrame) -> DataFrame:
    """Tree counts per borough and species with one column per health grade.

    Conditional counts in one aggregate; missing combinations are 0.
    """
    rows = species_rows(trees, "boroname", "spc_common", "health", where=_known("boroname", "spc_common"))
    h = F.col("health")
    known = h.isin("Good", "Fair", "Poor")
    out = rows.groupBy("boroname", "spc_common").agg(
        F.count_if(h == F.lit("Good")).alias("good"),
        F.count_if(h == F.lit("Fair")).alias("fair"),
        F.count_if(h == F.lit("Poor")).alias("poor"),
        F.count_if(h.isNull() | ~known).alias("unknown"),
        F.count(F.lit(1)).alias("total"),
    )
    return out


def top_species_per_borough(trees: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common species of each borough with their counts and rank."""
    rows = species_rows(trees, "boroname", "spc_common", where=_known("boroname", "spc_common"))
    counts = rows.groupBy("boroname", "spc_common").agg(F.count(F.lit(1)).alias("n_trees"))
    top = top_k_per_group(counts, ["boroname"], [F.col("n_trees").desc(), F.col("spc_common").asc()], k)
    return top.select("boroname", F.col("position").cast("int"), "spc_common", "n_trees")


def species_share_by_district(trees: DataFrame) -> DataFrame:
    """Each species' share of a community district's live trees, numbered by count.

    The district total (null species included) is a window over the
    aggregated (district, species) rows, not over trees, so the most common
    species adds one row per district to the window, not its tree count.
    """
    rows = species_rows(trees, "cb_num", "spc_common", where=_alive())
    shares = category_share(rows, ["cb_num"], "spc_common", "n_trees", "district_total", "share")
    ranked = rank_within(shares, ["cb_num"], [F.col("n_trees").desc(), F.col("spc_common").asc()])
    return ranked.select("cb_num", "spc_common", "n_trees", "district_total", "share", "position")


def tree_dbh_box_by_species(trees: DataFrame) -> DataFrame:
    """Box-plot statistics of trunk diameter per species of live trees."""
    rows = species_rows(trees, "spc_common", "tree_dbh", where=_alive() & _known("spc_common"))
    return box_stats(rows, ["spc_common"], "tree_dbh")


def dbh_median_approx(trees: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median trunk diameter of live trees per borough and species."""
    rows = species_rows(trees, "boroname", "spc_common", "tree_dbh", where=_alive() & _known("spc_common", "boroname"))
    out = approx_quantiles(rows, ["boroname", "spc_common"], "tree_dbh", [0.5], ["median_dbh"], accuracy)
    return out.select("boroname", "spc_common", "n", "median_dbh")


def distinct_species_approx(trees: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct species per borough with HyperLogLog++; repeats cannot change it."""
    rows = trees.where(_known("boroname", "spc_common"))
    rows = rows.select("boroname", normalize_name("spc_common").alias("species"))
    return approx_distinct(rows, ["boroname"], "species", "n_species", rsd)


def species_heavy_hitters(trees: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Species making up at least ``min_share`` of a borough's live trees that have a species."""
    rows = species_rows(trees, "boroname", "spc_common", where=_alive() & _known("spc_common"))
    return heavy_hitters(rows, ["boroname"], "spc_common", min_share, "n_trees").select(
        "boroname", "spc_common", "n_trees"
    )


def tree_late_arrivals(trees: DataFrame, late_after_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Census rows per borough and UTC survey month, and how many landed late."""
    rows = distinct_trees(trees, "boroname", "created_at", "loaded_at")
    lag = F.unix_micros("loaded_at") - F.unix_micros("created_at")
    late = lag > F.lit(late_after_seconds * 1_000_000)
    out = rows.groupBy("boroname", utc_month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")
    )
    return out.withColumn("late_share", safe_ratio("n_late", "n_rows"))


def tree_survey_progress(trees: DataFrame) -> DataFrame:
    """Trees surveyed per borough and week (Monday, UTC) with the running total."""
    rows = distinct_trees(trees, "boroname", "created_at")
    weekly = rows.groupBy("boroname", utc_week_start("created_at").alias("week")).agg(
        F.count(F.lit(1)).alias("n_surveyed")
    )
    running = Window.partitionBy("boroname").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("cumulative", F.sum("n_surveyed").over(running))


def tree_quality_report(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Problem rows of the landed census by kind; all six kinds, zero counts included."""
    # Copies of a census row share its tree_id, so grouping on the id and the
    # tested columns counts the same copies as grouping on every column.
    tested = ["tree_id", "status", "spc_common", "health", "tree_dbh", "cb_num"]
    grouped = trees.groupBy(*tested).agg(F.count(F.lit(1)).alias("_copies"))
    ids = district_keys(districts).where(F.col("boro_cd").isNotNull()).select(F.col("boro_cd").alias("_boro_cd")).distinct()
    joined = grouped.join(ids, grouped["cb_num"] == ids["_boro_cd"], "left")
    alive = F.col("status") == F.lit(ALIVE)
    counts = joined.agg(
        F.coalesce(F.sum(F.col("_copies") - F.lit(1)), F.lit(0)).alias("duplicate_row"),
        F.count_if(alive & F.col("spc_common").isNull()).alias("alive_without_species"),
        F.count_if(alive & F.col("health").isNull()).alias("alive_without_health"),
        F.count_if(F.col("spc_common") != normalize_name("spc_common")).alias("species_not_normalized"),
        F.count_if(F.col("tree_dbh") > F.lit(100)).alias("dbh_over_100"),
        F.count_if(F.col("_boro_cd").isNull()).alias("no_district"),
    )
    issues = [
        "duplicate_row",
        "alive_without_species",
        "alive_without_health",
        "species_not_normalized",
        "dbh_over_100",
        "no_district",
    ]
    return counts.select(*[F.col(c).cast("bigint").alias(c) for c in issues]).unpivot([], issues, "issue", "n_rows")


# Entry points: read the landed census from ``data_dir`` and run one analysis.


def tree_counts_cube(trees: DataFrame) -> DataFrame:
    """The grouped tree counts with every subtotal; ``grouped_by`` names the keys that a row is grouped by.

    Trees are grouped by all keys first, so the 16 groupings only add up the few rows that this leaves.
    """
    keys = ["boroname", "spc_common", "health", "steward"]
    cube = tree_counts(trees).cube(*keys).agg(F.sum("count_tree_id").alias("count_tree_id"), F.grouping_id().alias("left_out"))
    chosen = [F.when(F.col("left_out").bitwiseAND(1 << (len(keys) - 1 - at)) == 0, key) for at, key in enumerate(keys)]
    return cube.select(F.concat_ws(",", *chosen).alias("grouped_by"), *keys, "count_tree_id")


def tree_problem_sets(trees: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of problems that at least ``least_share`` of the trees with a known state have together.

    ``lift`` compares this share with that of problems that meet by chance. Spark's frequent-pattern growth finds the sets.
    """
    baskets = distinct_trees(trees, "problems").where("problems is not null").select(F.array_distinct(problem_tags()).alias("items"))
    n = baskets.count()
    columns = "problems string, n_tags int, n_trees bigint, share double, lift double"
    if not n:
        return trees.sparkSession.createDataFrame([], columns)
    # A little less than the share, as it is rounded; the exact share is checked below.
    found = FPGrowth(minSupport=least_share * (1 - 1e-9)).fit(baskets).freqItemsets.where(F.col("freq") >= F.lit(least_share) * n - 1e-6)
    share = F.col("freq") / n
    single = found.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("tag"), share.alias("tag_share"))
    sets = found.where(F.size("items") > 1).select(F.array_join(F.sort_array("items"), ",").alias("problems"), "items", "freq")
    tags = sets.select("problems", F.size("items").alias("n_tags"), "freq", F.explode("items").alias("tag")).join(single, "tag")
    by_chance = tags.groupBy("problems", "n_tags", "freq").agg(F.product("tag_share").alias("by_chance"))
    return by_chance.select("problems", "n_tags", F.col("freq").alias("n_trees"), share.alias("share"), (share / F.col("by_chance")).alias("lift"))


def live_trees_per_block(trees: DataFrame) -> DataFrame:
    """Live trees per city block, most first, in pages as an open-data service returns them."""
    return dataset_pages(
        distinct_trees(trees, "block_id", "status"),
        [F.desc("count_tree_id"), F.asc("block_id")],
        where=F.col("status") == ALIVE,
        group=["block_id"],
        count=["tree_id"],
    )


def tree_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_counts(load(spark, data_dir))


def tree_health_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_health_share(load(spark, data_dir))


def tree_health_share_by_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_health_share_by_borough(load(spark, data_dir))


def tree_steward_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_steward_index(load(spark, data_dir))


def steward_index_by_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return steward_index_by_borough(load(spark, data_dir))


def tree_species_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_species_options(load(spark, data_dir))


def borough_species_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_species_counts(load(spark, data_dir))


def tree_health_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_health_series(load(spark, data_dir))


def tree_steward_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_steward_series(load(spark, data_dir))


def tree_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_page(load(spark, data_dir))


def species_title_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_title_case(load(spark, data_dir))


def species_query_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_query_terms(load(spark, data_dir))


def tree_health_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_health_pivot(load(spark, data_dir))


def top_species_per_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_species_per_borough(load(spark, data_dir))


def species_share_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_share_by_district(load(spark, data_dir))


def tree_dbh_box_by_species_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_dbh_box_by_species(load(spark, data_dir))


def dbh_median_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbh_median_approx(load(spark, data_dir))


def distinct_species_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_species_approx(load(spark, data_dir))


def species_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_heavy_hitters(load(spark, data_dir))


def tree_late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_late_arrivals(load(spark, data_dir))


def tree_survey_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_survey_progress(load(spark, data_dir))


def tree_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_quality_report(load(spark, data_dir), read_table(spark, data_dir, "districts"))


def tree_problem_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_problem_counts(load(spark, data_dir))


def steward_health_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return steward_health_test(load(spark, data_dir))


def stewardship_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship_effect(load(spark, data_dir))


def tree_counts_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_counts_cube(load(spark, data_dir))


def tree_problem_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_problem_sets(load(spark, data_dir))


def dataset_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live trees per city block, as pages of a request to the source."""
    return live_trees_per_block(load(spark, data_dir))
