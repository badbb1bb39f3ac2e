"""Analyses of the fast-growing-companies list.

The export holds one row per company (state, industry, revenue, head count).
Repeated identical rows are landing artefacts and count once everywhere.
"Complete" rows have no null and no NaN in any column; an empty string is a
value. Text is compared exactly: ``ny`` and ``NY`` are different states.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import apply_scalar, safe_ratio, strip_space
from civicframe.operators.clean import complete_cases, distinct_copies, incomplete
from civicframe.operators.ranking import distinct_page, nth_largest_group, rank_within
from civicframe.operators.stats import (
    approx_quantiles,
    box_stats,
    exact_quantiles,
    flag_outliers,
    materialized,
    ranked_histogram,
    summary_stats,
    value_histogram,
)
from civicframe.sources.readers import read_table

NUMERIC_COLUMNS = ["company_id", "rank", "growth_rate", "revenue", "employees"]
TEXT_COLUMNS = ["name", "industry", "city", "state"]
ALL_COLUMNS = ["company_id", "rank", "name", "growth_rate", "revenue", "industry", "employees", "city", "state"]
BOX_COLUMNS = ["n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def _distinct(companies: DataFrame, *columns: str) -> DataFrame:
    """Distinct company rows projected on company_id and ``columns``.

    Repeats in the export are whole copies sharing a company_id, so the
    projection keeps one row per distinct company and the shuffle carries
    only the columns an analysis uses.
    """
    return distinct_copies(companies, "company_id", columns)


def _complete(companies: DataFrame, *columns: str) -> DataFrame:
    """Distinct complete rows (no null or NaN in any column) projected on company_id and ``columns``.

    Completeness is judged on every column before projecting; the filter
    runs in the scan, ahead of the deduplicating shuffle.
    """
    return _distinct(complete_cases(companies), *columns)


def companies_by_state(companies: DataFrame) -> DataFrame:
    """Companies per state text, before incomplete rows are dropped, most first."""
    counts = _distinct(companies, "state").groupBy(F.col("state").alias("State")).agg(F.count(F.lit(1)).alias("Count"))
    return rank_within(counts, [], [F.col("Count").desc(), F.col("State").asc()])


def employment_by_industry(companies: DataFrame, rank: int = 3, state: str | None = None) -> DataFrame:
    """Head-count box plots per industry in the state with the ``rank``-th most companies.

    The state is chosen over all distinct rows (or given as ``state``); the
    statistics use only its complete rows. Industries are numbered by mean
    head count, ascending.
    """
    # One deduplication serves both steps: the state ranking counts every
    # distinct row, the statistics use those flagged complete.
    flagged = companies.withColumn("_complete", ~incomplete(companies))
    rows = _distinct(flagged, "state", "industry", "employees", "_complete")
    complete = rows.where(F.col("_complete")).drop("_complete")
    if state is None:
        chosen = nth_largest_group(rows, "state", rank)
        in_state = complete.join(chosen, "state", "left_semi")
    else:
        in_state = complete.where(F.col("state") == F.lit(state))
    stats = box_stats(in_state, ["state", "industry"], "employees")
    stats = stats.select(F.col("state").alias("State"), F.col("industry").alias("Industry"), *BOX_COLUMNS)
    return rank_within(stats, [], [F.col("mean").asc(), F.col("Industry").asc()])


def revenue_per_employee(companies: DataFrame) -> DataFrame:
    """Revenue over head count per industry: a ratio of sums over complete rows."""
    rows = _complete(companies, "industry", "revenue", "employees")
    totals = rows.groupBy(F.col("industry").alias("Industry")).agg(
        F.sum("revenue").alias("Revenue"), F.sum("employees").alias("Employees")
    )
    out = totals.withColumn("RevenuePerEmployee", safe_ratio("Revenue", "Employees"))
    return rank_within(out, [], [F.col("RevenuePerEmployee").desc_nulls_last(), F.col("Industry").asc()])


def companies_growth_by_industry(companies: DataFrame) -> DataFrame:
    """Median growth rate per industry beside its revenue per employee, complete rows only."""
    rows = _complete(companies, "industry", "growth_rate", "revenue", "employees")
    medians = exact_quantiles(rows, ["industry"], "growth_rate", [0.5], ["median_growth_rate"])
    totals = rows.groupBy("industry").agg(safe_ratio(F.sum("revenue"), F.sum("employees")).alias("RevenuePerEmployee"))
    joined = medians.join(totals, "industry")
    return joined.select(F.col("industry").alias("Industry"), "n", "median_growth_rate", "RevenuePerEmployee")


def revenue_per_employee_by_state(companies: DataFrame) -> DataFrame:
    """Revenue over head count for every (state, industry) pair of complete rows."""
    rows = _complete(companies, "state", "industry", "revenue", "employees")
    totals = rows.groupBy(F.col("state").alias("State"), F.col("industry").alias("Industry")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("Revenue"), F.sum("employees").alias("Employees")
    )
    return totals.withColumn("RevenuePerEmployee", safe_ratio("Revenue", "Employees"))


def employment_box_by_state_industry(companies: DataFrame) -> DataFrame:
    """Head-count box plots for every (state, industry) pair of complete rows."""
    rows = _complete(companies, "state", "industry", "employees")
    stats = box_stats(rows, ["state", "industry"], "employees")
    return stats.select(F.col("state").alias("State"), F.col("industry").alias("Industry"), *BOX_COLUMNS)


def company_outlier_flags(companies: DataFrame) -> DataFrame:
    """Each complete row with its industry's fences and whether its head count lies outside."""
    rows = _complete(companies, "industry", "employees")
    flagged = flag_outliers(rows, ["industry"], "employees")
    return flagged.select("company_id", "industry", "employees", "low_fence", "high_fence", "is_outlier")


def industry_employment_share(companies: DataFrame) -> DataFrame:
    """Each industry's share of its state's head count, complete rows only."""
    rows = _complete(companies, "state", "industry", "employees")
    sums = rows.groupBy(F.col("state").alias("State"), F.col("industry").alias("Industry")).agg(
        F.sum("employees").alias("employees")
    )
    sums = sums.withColumn("state_employees", F.sum("employees").over(Window.partitionBy("State")))
    return sums.withColumn("share", safe_ratio("employees", "state_employees"))


def companies_head(companies: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` companies of the ranking (rank, then company_id)."""
    page = distinct_page(companies, ["rank", "company_id"], n, 0)
    return page.select(F.col("position").cast("int"), *ALL_COLUMNS)


def companies_page(companies: DataFrame, limit: int = 5, offset: int = 5) -> DataFrame:
    """One page of the company list ordered by company_id."""
    page = distinct_page(companies, ["company_id"], limit, offset)
    return page.select("position", *ALL_COLUMNS)


def companies_summary(companies: DataFrame) -> DataFrame:
    """Missing count, minimum, quartiles, mean and maximum of every numeric column."""
    return summary_stats(_distinct(companies, *NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def companies_quality_report(companies: DataFrame) -> DataFrame:
    """Problem rows of the export by kind; all seven kinds, zero counts included."""
    # Copies of an exported row share its company_id, so grouping on the key and
    # the tested columns counts the same copies as grouping on every column.
    tested = ["company_id", "name", "revenue", "employees", "industry", "state"]
    grouped = companies.groupBy(*tested).agg(F.count(F.lit(1)).alias("_copies"))
    state = F.col("state")
    blank = strip_space(state) == F.lit("")
    untrimmed = (F.col("industry") != strip_space("industry")) | (F.col("name") != strip_space("name"))
    counts = grouped.agg(
        F.coalesce(F.sum(F.col("_copies") - F.lit(1)), F.lit(0)).alias("duplicate_row"),
        F.count_if(F.col("revenue").isNull() | F.isnan("revenue")).alias("revenue_missing"),
        F.count_if(F.col("employees").isNull()).alias("employees_missing"),
        F.count_if(F.col("industry").isNull()).alias("industry_missing"),
        F.count_if(blank).alias("state_blank"),
        F.count_if(~blank & (state != F.upper(state))).alias("state_not_upper"),
        F.count_if(untrimmed).alias("text_untrimmed"),
    )
    issues = [
        "duplicate_row",
        "revenue_missing",
        "employees_missing",
        "industry_missing",
        "state_blank",
        "state_not_upper",
        "text_untrimmed",
    ]
    return counts.select(*[F.col(c).cast("bigint").alias(c) for c in issues]).unpivot([], issues, "issue", "n_rows")


def companies_text_summary(companies: DataFrame, top: int = 6) -> DataFrame:
    """Missing and distinct values of each text column, its ``top`` most frequent values and the rows with others.

    Values are compared exactly and ties are ordered by value. The limited rank lets every
    task drop all but its own first values before the window's shuffle.
    """
    values = _distinct(companies, *TEXT_COLUMNS).unpivot([], TEXT_COLUMNS, "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = counts.where(F.col("value").isNotNull())
    totals = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_known"),
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), "value")
    first = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    first = first.groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("place", "value", "n"))).alias("ranked"), F.sum("n").alias("n_top")
    )
    columns = companies.sparkSession.createDataFrame([(c,) for c in TEXT_COLUMNS], "column_name string")
    pairs = F.transform("ranked", lambda x: F.struct(x["value"].alias("value"), x["n"].alias("n")))
    count = lambda name: F.coalesce(name, F.lit(0))
    return columns.join(totals, "column_name", "left").join(first, "column_name", "left").select(
        "column_name",
        count("n_missing").alias("n_missing"),
        count("n_distinct").alias("n_distinct"),
        F.coalesce(pairs, F.array().cast("array<struct<value:string,n:bigint>>")).alias("top"),
        (count("n_known") - count("n_top")).alias("n_other"),
    )


def employment_box_approx(companies: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate head-count quartiles per (state, industry) with a bounded-memory sketch."""
    rows = _complete(companies, "state", "industry", "employees")
    out = approx_quantiles(rows, ["state", "industry"], "employees", [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy)
    return out.select(F.col("state").alias("State"), F.col("industry").alias("Industry"), "n", "q1", "median", "q3")


def search_key(name: str) -> str:
    """A plain key that finds a name however its accents, capitals and punctuation are typed."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] != "M").lower()
    kept = (c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain)
    return "-".join("".join(kept).split())


def company_search_keys(companies: DataFrame, key: Callable[[str], str] = search_key) -> DataFrame:
    """Every company's name beside what the function ``key`` makes of it."""
    return _distinct(companies, "name").select("company_id", "name", apply_scalar("name", key).alias("search_key"))


def company_peer_rank(companies: DataFrame) -> DataFrame:
    """Where each complete company stands within its industry by revenue per employee.

    Equal values share a position. Values are ranked as a histogram in parts, so no task holds a whole industry.
    """
    rows = _complete(companies, "industry", "revenue", "employees").where("employees > 0")
    rows = rows.select("company_id", "industry", (F.col("revenue") / F.col("employees")).alias("revenue_per_employee"))
    hist = materialized(value_histogram(rows, ["industry"], "revenue_per_employee"))
    ranks = ranked_histogram(hist, ["industry"], "revenue_per_employee", "_n")
    above = F.col("_total") - F.col("_first") - F.col("_n")
    ranks = ranks.select(
        "industry",
        "revenue_per_employee",
        F.col("_total").alias("n_peers"),
        (above + 1).alias("position"),
        safe_ratio("_first", F.col("_total") - 1).alias("share_below"),
    )
    found = rows.join(ranks, ["industry", "revenue_per_employee"])
    return found.select("company_id", "industry", "revenue_per_employee", "n_peers", "position", "share_below")


# Entry points: read the landed table from ``data_dir`` and run one analysis.


def companies_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_by_state(load(spark, data_dir))


def employment_by_industry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_by_industry(load(spark, data_dir))


def revenue_per_employee_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_per_employee(load(spark, data_dir))


def revenue_per_employee_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_per_employee_by_state(load(spark, data_dir))


def employment_box_by_state_industry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_box_by_state_industry(load(spark, data_dir))


def company_outlier_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_outlier_flags(load(spark, data_dir))


def industry_employment_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry_employment_share(load(spark, data_dir))


def companies_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_head(load(spark, data_dir))


def companies_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_page(load(spark, data_dir))


def companies_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_summary(load(spark, data_dir))


def companies_text_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_text_summary(load(spark, data_dir))


def companies_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_quality_report(load(spark, data_dir))


def employment_box_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_box_approx(load(spark, data_dir))


def companies_growth_by_industry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_growth_by_industry(load(spark, data_dir))


def apply_scalar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keys of company names, made by a plain Python function."""
    return company_search_keys(load(spark, data_dir))


def company_peer_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_peer_rank(load(spark, data_dir))
