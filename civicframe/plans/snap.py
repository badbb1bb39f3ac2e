"""Analyses of monthly food-benefit (SNAP) recipients per community district.

Facts are the landed benefit pages reduced to one current row per (month,
district code): the row fetched last, with counts read from trimmed decimal
text and truncated (unreadable text gives null). September is the month the
yearly views compare. Percent shares have one decimal, halves away from zero,
and are null, never 0, when a part is missing or a total is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import (
    band_label,
    band_ordinal,
    is_plain_decimal,
    month_label,
    rounded_percent,
    safe_ratio,
    strip_space,
    year_label,
)
from civicframe.operators.ranking import page_rows, rank_within
from civicframe.operators.reshape import period_change, pivot_wide
from civicframe.operators.search import search_table
from civicframe.plans.districts import district_keys, shape_ids
from civicframe.sources.ingest import snap_current
from civicframe.sources.readers import read_table
from civicframe.sources.sinks import export_table, read_export
from civicframe.sources.store import new_name, table_location

SEPTEMBER = 9
YEARS = [2016, 2017, 2018, 2019, 2020]
# Recipient bands of the map legend: inclusive ranges (the last is open above) and their labels.
BAND_BOUNDS = [(0, 14999), (15000, 29999), (30000, 44999), (45000, 59999), (60000, None)]
BAND_LABELS = ["Less Than 15k", "Between 15k-30k", "Between 30k-45k", "Between 45k-60k", "Greater Than 60k"]


def _with_totals(facts: DataFrame) -> DataFrame:
    """Borough and city totals per month on every fact, and the two percent shares.

    Both windows run over facts (one row per district and month), never raw
    rows; the month partitioning of the city total also serves the borough one.
    """
    by_month = Window.partitionBy("month")
    by_boro = Window.partitionBy("month", "boro")
    return (
        facts.withColumn("totaloverall", F.sum("bc_snap_recipients").over(by_month))
        .withColumn("totalbyboro", F.sum("bc_snap_recipients").over(by_boro))
        .withColumn("percentofboro", rounded_percent("bc_snap_recipients", "totalbyboro"))
        .withColumn("percentofoverall", rounded_percent("bc_snap_recipients", "totaloverall"))
    )


def _september_facts(snap: DataFrame) -> DataFrame:
    return snap_current(snap).where(F.month("month") == F.lit(SEPTEMBER))


def _enriched(snap: DataFrame, districts: DataFrame) -> DataFrame:
    keys = district_keys(districts).select("cd", "borough", "cd_name", "cd_number", "cd_number2", "boro_cd")
    facts = _september_facts(snap).drop("bc_snap_households", "fetched_at")
    joined = facts.join(keys, "cd", "left")
    out = (
        _with_totals(joined)
        .withColumn("Mth", month_label("month"))
        .withColumn("Yr", year_label("month"))
        .withColumn("SnapRecipientLevels", band_label("bc_snap_recipients", BAND_BOUNDS, BAND_LABELS))
    )
    return out


ENRICHED_COLUMNS = [
    "month",
    "boro",
    "cd",
    "bc_snap_recipients",
    "borough",
    "cd_name",
    "cd_number",
    "cd_number2",
    "Mth",
    "Yr",
    "totalbyboro",
    "totaloverall",
    "percentofboro",
    "percentofoverall",
    "SnapRecipientLevels",
]


def snap_enriched(snap: DataFrame, districts: DataFrame) -> DataFrame:
    """September facts with district names, borough and city totals, shares and a recipient band.

    Facts left-join the district list on the exact code, so a code with no
    district keeps null district columns.
    """
    return _enriched(snap, districts).select(*ENRICHED_COLUMNS)


def snap_district_ranking(
    snap: DataFrame,
    districts: DataFrame,
    boundaries: DataFrame,
    borough: str | None = None,
    year: str | None = None,
) -> DataFrame:
    """Districts of every borough and year numbered by September recipients, largest first.

    Only districts with a shape are kept (a semi join on the shape id), so
    facts without a district drop out. ``borough`` and ``year`` select one
    ranking (as a dashboard does); they filter after ranking, so positions
    do not change.
    """
    ids = shape_ids(boundaries).select(F.col("borough_cd_id").alias("boro_cd")).where(F.col("boro_cd").isNotNull())
    rows = _enriched(snap, districts).join(ids, "boro_cd", "left_semi")
    ranked = rank_within(
        rows.select("borough", "Yr", "cd", "bc_snap_recipients"),
        ["borough", "Yr"],
        [F.col("bc_snap_recipients").desc_nulls_last(), F.col("cd").asc()],
    )
    return _select(ranked, borough=borough, Yr=year)


def _select(df: DataFrame, **choices: str | None) -> DataFrame:
    """Keep rows equal to every given choice (``None`` means all); nulls never match."""
    for column, value in choices.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def snap_band_map(snap: DataFrame, districts: DataFrame, boundaries: DataFrame, year: str | None = None) -> DataFrame:
    """Each district shape and year with its September recipient band 1-5, for a map.

    Facts are reduced to one row per district and year (or the one ``year``
    chosen) before the shapes, the widest column, are attached; shapes with
    no fact give no row.
    """
    facts = _enriched(snap, districts).select(
        "boro_cd",
        "cd",
        "Yr",
        band_ordinal("bc_snap_recipients", BAND_BOUNDS).alias("SnapRecipientLevels"),
        F.col("bc_snap_recipients").cast("double").alias("bc_snap_recipients"),
    )
    facts = _select(facts, Yr=year)
    shapes = shape_ids(boundaries).select("borough_cd_id", "geometry")
    joined = shapes.join(facts, shapes["borough_cd_id"] == facts["boro_cd"], "inner")
    return joined.select("borough_cd_id", "geometry", "cd", "Yr", "SnapRecipientLevels", "bc_snap_recipients")


YOY_VALUE_COLUMNS = [f"y{y}" for y in YEARS]
YOY_CHANGE_COLUMNS = [f"pct_change_{y}" for y in YEARS[1:]]
YOY_COLUMNS = ["cd", "cd_name", "borough", *YOY_VALUE_COLUMNS, *YOY_CHANGE_COLUMNS]


def snap_year_over_year(snap: DataFrame, districts: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """One row per district code: September recipients per year and the change from the year before."""
    rows = _enriched(snap, districts).select("cd", "cd_name", "borough", "Yr", "bc_snap_recipients")
    values = [f"y{y}" for y in years]
    wide = pivot_wide(rows, ["cd", "cd_name", "borough"], "Yr", "bc_snap_recipients", [str(y) for y in years], values)
    changes = [f"pct_change_{y}" for y in years[1:]]
    return period_change(wide, values, changes).select("cd", "cd_name", "borough", *values, *changes)


def snap_search(
    snap: DataFrame, districts: DataFrame, term: str = "heights", page: int = 1, page_size: int = 10
) -> DataFrame:
    """Case-insensitive search over every column of the year-over-year table, sorted by code and paged."""
    table = snap_year_over_year(snap, districts)
    hits = search_table(table, term)
    out = page_rows(hits, [F.col("cd").asc()], page_size, (page - 1) * page_size)
    return out.select(F.col("position").cast("int"), *YOY_COLUMNS)


def snap_monthly_shares(snap: DataFrame) -> DataFrame:
    """Every month's district recipients with borough and city totals and percent shares."""
    facts = snap_current(snap).select("month", "boro", "cd", "bc_snap_recipients")
    return _with_totals(facts).select(
        "month", "boro", "cd", "bc_snap_recipients", "totalbyboro", "totaloverall", "percentofboro", "percentofoverall"
    )


def _month_index(c: str):
    return F.year(c) * F.lit(12) + F.month(c)


def snap_borough_trend(snap: DataFrame) -> DataFrame:
    """Monthly recipients and households per borough text, with the change from a year earlier.

    The prior value is read with a range frame exactly twelve months back, so
    a missing month yields null rather than a comparison with the wrong month.
    """
    facts = snap_current(snap)
    monthly = facts.groupBy("boro", "month").agg(
        F.sum("bc_snap_recipients").alias("recipients"), F.sum("bc_snap_households").alias("households")
    )
    year_ago = Window.partitionBy("boro").orderBy(_month_index("month")).rangeBetween(-12, -12)
    prior = F.max("recipients").over(year_ago)
    return monthly.withColumn("yoy_pct", rounded_percent(F.col("recipients") - prior, prior)).select(
        "boro", "month", "recipients", "households", "yoy_pct"
    )


def snap_borough_share(snap: DataFrame) -> DataFrame:
    """Each borough's share of the city's recipients, month by month."""
    monthly = snap_current(snap).groupBy("boro", "month").agg(F.sum("bc_snap_recipients").alias("recipients"))
    with_total = monthly.withColumn("city_total", F.sum("recipients").over(Window.partitionBy("month")))
    return with_total.withColumn("percent", rounded_percent("recipients", "city_total")).select(
        "boro", "month", "recipients", "city_total", "percent"
    )


def snap_band_counts(snap: DataFrame) -> DataFrame:
    """Districts per recipient band for every September, all five bands listed even when empty.

    One aggregate per year with a conditional count per band, then unpivoted
    to (Yr, band, n_districts): no join is needed to list empty bands.
    """
    facts = _september_facts(snap).withColumn("_band", band_ordinal("bc_snap_recipients", BAND_BOUNDS))
    names = [f"b{i}" for i in range(1, len(BAND_BOUNDS) + 1)]
    per_year = facts.groupBy(year_label("month").alias("Yr")).agg(
        *[F.count_if(F.col("_band") == F.lit(i)).alias(n) for i, n in enumerate(names, start=1)]
    )
    long = per_year.unpivot(["Yr"], names, "_name", "n_districts")
    return long.select("Yr", F.substring("_name", 2, 2).cast("int").alias("band"), "n_districts")


def snap_coverage_gaps(snap: DataFrame, districts: DataFrame) -> DataFrame:
    """Each (district code, month) in the published span with no benefit row at all.

    The span's first and last months come from one scalar subquery, so the
    month grid is generated per district with ``sequence`` (no cross join),
    then rows present in the pages are removed with an anti join.
    """
    present = snap.select("cd", F.substring("month", 1, 10).try_cast("date").alias("month"))
    month = F.trunc("month", "month")
    span = present.agg(F.struct(F.min(month).alias("first"), F.max(month).alias("last"))).scalar()
    codes = district_keys(districts).where(F.col("cd").isNotNull()).select("cd").distinct()
    months = F.sequence(span.getField("first"), span.getField("last"), F.expr("INTERVAL 1 MONTH"))
    grid = codes.select("cd", F.explode(months).alias("month"))
    return grid.join(present.distinct(), ["cd", "month"], "left_anti")


def snap_quality_report(snap: DataFrame, districts: DataFrame) -> DataFrame:
    """Problem rows of the landed pages by kind; all six kinds, zero counts included."""
    cols = snap.columns
    grouped = snap.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = grouped.withColumn("_month", F.substring("month", 1, 10).try_cast("date"))
    latest = F.max("fetched_at").over(Window.partitionBy("_month", "cd"))
    marked = keyed.withColumn("_superseded", F.col("fetched_at") < latest)
    codes = district_keys(districts).where(F.col("cd").isNotNull()).select(F.col("cd").alias("_code")).distinct()
    with_district = marked.join(codes, marked["cd"] == codes["_code"], "left")
    text = strip_space("bc_snap_recipients")
    readable = is_plain_decimal("bc_snap_recipients")
    negative = readable & text.startswith("-") & text.rlike("[1-9]")
    kept = ~F.col("_superseded")
    counts = with_district.agg(
        F.coalesce(F.sum(F.col("_copies") - F.lit(1)), F.lit(0)).alias("duplicate_row"),
        F.count_if(F.col("_superseded")).alias("superseded"),
        F.count_if(kept & (F.col("bc_snap_recipients").isNull() | (text == F.lit("")))).alias("missing_count"),
        F.count_if(kept & (text != F.lit("")) & ~readable).alias("unreadable_count"),
        F.count_if(kept & negative).alias("negative_count"),
        F.count_if(kept & F.col("_code").isNull()).alias("unknown_district"),
    )
    issues = ["duplicate_row", "superseded", "missing_count", "unreadable_count", "negative_count", "unknown_district"]
    return counts.select(*[F.col(c).cast("bigint").alias(c) for c in issues]).unpivot([], issues, "issue", "n_rows")


def snap_rank_change(snap: DataFrame, districts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Change in each district's within-borough September rank from the year before.

    The prior position is read with a range frame exactly one year back, so
    a district missing a year gets no row for the year after the gap.
    """
    ranked = snap_district_ranking(snap, districts, boundaries)
    year_before = Window.partitionBy("borough", "cd").orderBy(F.col("Yr").cast("int")).rangeBetween(-1, -1)
    with_prior = ranked.withColumn("prior_position", F.max("position").over(year_before))
    return with_prior.where(F.col("prior_position").isNotNull()).select(
        "borough",
        "cd",
        "Yr",
        "position",
        "prior_position",
        (F.col("prior_position") - F.col("position")).cast("int").alias("rank_change"),
    )


def snap_recipient_projection(snap: DataFrame, districts: DataFrame) -> DataFrame:
    """Next September's recipients per district code, from a least-squares line through its Septembers.

    Per code: the number of Septembers with a count, the last year and its
    count, the fitted yearly slope, and the projection for the year after the
    last one that any district has, never below zero. A code with one September is projected flat.
    Uses the built-in regression aggregates, one grouped pass over the facts.
    """
    rows = _enriched(snap, districts).where(F.col("bc_snap_recipients").isNotNull())
    year = F.col("Yr").cast("int")
    fit = rows.groupBy("cd", "cd_name", "borough").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.max(year).alias("last_year"),
        F.max_by("bc_snap_recipients", year).alias("last_recipients"),
        F.regr_slope(F.col("bc_snap_recipients").cast("double"), year.cast("double")).alias("slope"),
        F.regr_intercept(F.col("bc_snap_recipients").cast("double"), year.cast("double")).alias("intercept"),
    )
    # One row per district, so the latest September of all of them is found in a single task.
    next_year = F.max("last_year").over(Window.partitionBy(F.lit(0))) + F.lit(1)
    line = F.col("intercept") + F.col("slope") * next_year.cast("double")
    projected = F.when(F.col("n_years") >= 2, line).otherwise(F.col("last_recipients").cast("double"))
    return fit.select(
        "cd",
        "cd_name",
        "borough",
        "n_years",
        "last_year",
        "last_recipients",
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope_per_year"),
        next_year.alias("projected_year"),
        F.greatest(F.round(projected), F.lit(0.0)).cast("bigint").alias("projected_recipients"),
    )


def snap_households_per_recipient(snap: DataFrame) -> DataFrame:
    """Households per recipient, and recipients per household, of every district and September.

    Both are null where a count is missing or negative or the divisor is 0.
    """
    people, households = F.col("bc_snap_recipients"), F.col("bc_snap_households")
    counted = (people >= 0) & (households >= 0)
    return _september_facts(snap).select(
        "cd",
        year_label("month").alias("Yr"),
        "bc_snap_recipients",
        "bc_snap_households",
        F.when(counted, safe_ratio(households, people)).alias("households_per_recipient"),
        F.when(counted, safe_ratio(people, households)).alias("household_size"),
        band_label("bc_snap_recipients", BAND_BOUNDS, BAND_LABELS).alias("SnapRecipientLevels"),
    )


def snap_table_export(spark: SparkSession, snap: DataFrame, districts: DataFrame, out_dir: str) -> DataFrame:
    """Write the year-over-year table as CSV with a header and the enriched rows as Parquet by year.

    ``out_dir`` is a new folder for each export. Returns the CSV as read back
    with the declared types, which equals the year-over-year table.
    """
    wide = snap_year_over_year(snap, districts)
    csv_path = f"{out_dir.rstrip('/')}/snap_year_over_year_csv"
    export_table(wide, csv_path, "csv")
    export_table(snap_enriched(snap, districts), f"{out_dir.rstrip('/')}/snap_enriched_by_year", "parquet", ["Yr"])
    return read_export(spark, csv_path, wide.schema, "csv")


# Entry points: read the landed tables from ``data_dir`` and run one analysis.


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def district_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_keys(read_table(spark, data_dir, "districts"))


def snap_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_enriched(*_tables(spark, data_dir, "snap", "districts"))


def snap_district_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_district_ranking(*_tables(spark, data_dir, "snap", "districts", "boundaries"))


def snap_band_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_band_map(*_tables(spark, data_dir, "snap", "districts", "boundaries"))


def snap_year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_year_over_year(*_tables(spark, data_dir, "snap", "districts"))


def snap_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_search(*_tables(spark, data_dir, "snap", "districts"))


def snap_monthly_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_monthly_shares(read_table(spark, data_dir, "snap"))


def snap_borough_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_borough_trend(read_table(spark, data_dir, "snap"))


def snap_borough_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_borough_share(read_table(spark, data_dir, "snap"))


def snap_band_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_band_counts(read_table(spark, data_dir, "snap"))


def snap_coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_coverage_gaps(*_tables(spark, data_dir, "snap", "districts"))


def snap_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_quality_report(*_tables(spark, data_dir, "snap", "districts"))


def snap_rank_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_rank_change(*_tables(spark, data_dir, "snap", "districts", "boundaries"))


def snap_recipient_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_recipient_projection(*_tables(spark, data_dir, "snap", "districts"))


def snap_table_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snap, districts = _tables(spark, data_dir, "snap", "districts")
    out_dir = table_location(spark, data_dir, f"exports/{new_name()}")
    return snap_table_export(spark, snap, districts, out_dir)


def snap_households_per_recipient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_households_per_recipient(read_table(spark, data_dir, "snap"))
