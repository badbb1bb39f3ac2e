"""How benefit counts changed: versions of restated months, projections tested on past years, unbroken rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import year_label
from civicframe.operators.clean import latest_per_key
from civicframe.plans.districts import district_keys
from civicframe.plans.snap import SEPTEMBER
from civicframe.sources.ingest import SNAP_TYPES, snap_current, snap_typed
from civicframe.sources.readers import read_table
from civicframe.sources.store import add_load, read_loads, table_location

VERSION_KEY = ["month", "cd", "fetched_at"]


def with_validity(versions: DataFrame) -> DataFrame:
    """Every version of a district's month with the time from which, and until which, it was the current one.

    The time is worked out from all versions there are, so it doesn't matter in which order they arrived: an older page
    that comes late shortens the version before it.
    """
    single = latest_per_key(versions, VERSION_KEY, "boro")
    ends = F.lead("fetched_at").over(Window.partitionBy("month", "cd").orderBy("fetched_at"))
    return single.select(
        "month",
        "cd",
        "boro",
        "bc_snap_recipients",
        "bc_snap_households",
        F.col("fetched_at").alias("valid_from"),
        ends.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def snap_history(spark: SparkSession, snap: DataFrame, table: str) -> DataFrame:
    """Add landed pages to the history ``table`` and return it whole; pages loaded again change nothing."""
    add_load(latest_per_key(snap_typed(snap), VERSION_KEY, "boro"), table)
    return with_validity(read_loads(spark, table, SNAP_TYPES))


def snap_projection_backtest(snap: DataFrame) -> DataFrame:
    """What the projection of recipients would have said of each past September, from earlier years alone.

    The projection is a least-squares line through all earlier Septembers of the district with a count above 0, rounded
    and never below 0. Years with fewer than two of these before them are left out.
    """
    facts = snap_current(snap).where((F.month("month") == SEPTEMBER) & (F.col("bc_snap_recipients") > 0))
    rows = facts.select("cd", year_label("month").alias("Yr"), F.year("month").cast("double").alias("x"), F.col("bc_snap_recipients").alias("recipients"))
    earlier = Window.partitionBy("cd").orderBy("x").rangeBetween(Window.unboundedPreceding, -1)
    y = F.col("recipients").cast("double")
    line = F.regr_intercept(y, "x").over(earlier) + F.regr_slope(y, "x").over(earlier) * F.col("x")
    fitted = rows.select("*", line.alias("line"), F.count("*").over(earlier).alias("years")).where("years >= 2")
    projected = F.greatest(F.round(F.round("line", 6)), F.lit(0.0))  # halves go up whatever the last digits say
    return fitted.select(
        "cd", "Yr", "recipients", projected.alias("projected"), (100 * (projected - y) / y).alias("error_pct")
    )


#: The longest unbroken run of months in which recipients rose, for each district.
LONGEST_RISE = """
WITH counts AS (
    SELECT cd, month, 12 * year(month) + month(month) AS at, bc_snap_recipients AS n
    FROM {facts} WHERE bc_snap_recipients IS NOT NULL
), rises AS (
    SELECT now.cd, now.month, now.at, now.n, before.n AS n_before,
           now.at - row_number() OVER (PARTITION BY now.cd ORDER BY now.at) AS run
    FROM counts now JOIN counts before ON now.cd = before.cd AND now.at = before.at + 1
    WHERE now.n > before.n
), runs AS (
    SELECT cd, struct(CAST(count(*) AS INT) AS n_months, max(month) AS last_month, min(month) AS first_month,
                      max_by(n, at) - min_by(n_before, at) AS gain) AS run
    FROM rises GROUP BY cd, run
), longest AS (
    SELECT cd, max(run) AS run FROM runs GROUP BY cd
)
SELECT all_cds.cd, names.cd_name, coalesce(run.n_months, 0) AS n_months, run.first_month, run.last_month, run.gain
FROM (SELECT DISTINCT cd FROM counts) all_cds
LEFT JOIN longest ON all_cds.cd = longest.cd
LEFT JOIN {names} names ON all_cds.cd = names.cd
"""


def sql_over_frames(spark: SparkSession, question: str, **tables: DataFrame) -> DataFrame:
    """Answer a question in SQL over any tables, named in braces: ``SELECT count(*) FROM {trees}``."""
    return spark.sql(question, **tables)


def snap_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_history(spark, read_table(spark, data_dir, "snap"), table_location(spark, data_dir, "snap_history"))


def snap_projection_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_projection_backtest(read_table(spark, data_dir, "snap"))


def sql_over_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which districts have recipients risen longest without a break?"""
    facts, names = snap_current(read_table(spark, data_dir, "snap")), district_keys(read_table(spark, data_dir, "districts"))
    return sql_over_frames(spark, LONGEST_RISE, facts=facts, names=names.where("cd is not null"))
