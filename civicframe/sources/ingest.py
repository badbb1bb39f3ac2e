"""Landing jobs: typed, deduplicated tables with quarantine.

Each job reads landed rows with a declared schema and adds them to its table as one more load (see
``civicframe.sources.store``); earlier loads stay as they are. Reading decides which rows are current: the
newest of each key, or the only version of it. Other rows are set aside with a reason. So loading the same
input again changes nothing, loads may come in any order, and a job that stops half-way adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import is_plain_decimal, parse_date_prefix, parse_decimal_trunc, strip_space
from civicframe.operators.clean import latest_per_key, nan_to_null, split_key_conflicts
from civicframe.sources import schemas
from civicframe.sources.readers import read_table, table_path
from civicframe.sources.store import add_load, read_loads, table_location

SNAP_COLUMNS = ["month", "boro", "cd", "bc_snap_recipients", "bc_snap_households", "fetched_at"]
SNAP_TYPES = (
    "month date, boro string, cd string, bc_snap_recipients bigint, bc_snap_households bigint, fetched_at timestamp"
)


@dataclass
class IngestResult:
    table: DataFrame
    quarantine: DataFrame


# --- benefit pages -------------------------------------------------------


def snap_typed(snap: DataFrame) -> DataFrame:
    """Benefit rows with the month as a date and both counts as bigints (unreadable text gives null)."""
    return snap.select(
        parse_date_prefix("month").alias("month"),
        "boro",
        "cd",
        parse_decimal_trunc("bc_snap_recipients").alias("bc_snap_recipients"),
        parse_decimal_trunc("bc_snap_households").alias("bc_snap_households"),
        "fetched_at",
    )


def snap_current(snap: DataFrame) -> DataFrame:
    """One current row per (month, cd): the one fetched last, typed.

    Identical repeats collapse in the same aggregate that picks the latest
    restatement, so no separate distinct pass is needed.
    """
    return latest_per_key(snap_typed(snap), ["month", "cd"], "fetched_at").select(*SNAP_COLUMNS)


def snap_unreadable(snap: DataFrame) -> DataFrame:
    """Landed rows whose non-empty count text is not a plain decimal number, with a reason."""
    bad = []
    for c in ["bc_snap_recipients", "bc_snap_households"]:
        text = strip_space(c)
        bad.append(F.when((text != F.lit("")) & ~is_plain_decimal(c), F.lit(f"unreadable {c}")))
    return snap.dropDuplicates().withColumn("reason", F.concat_ws("; ", *bad)).where(F.col("reason") != F.lit(""))


def snap_landed(spark: SparkSession, table_path_: str) -> DataFrame:
    """The current rows of a benefit table that was loaded in any number of parts."""
    return latest_per_key(read_loads(spark, table_path_, SNAP_TYPES), ["month", "cd"], "fetched_at")


def snap_set_aside(spark: SparkSession, table_path_: str) -> DataFrame:
    """The rows with unreadable counts that all loads of a benefit table had, once each."""
    schema = schemas.SNAP.simpleString()[len("struct<") : -1] + ", reason: string"
    return read_loads(spark, table_path_ + "_quarantine", schema.replace(":", " ")).dropDuplicates()


def snap_ingest(spark: SparkSession, snap: DataFrame, table_path_: str) -> IngestResult:
    """Add landed benefit pages to the typed table at ``table_path_``.

    Newer restatements win by ``fetched_at``; an older row never replaces a
    newer one. Rows with unreadable counts are kept (with null counts) and also
    written to the quarantine table next to it for review.
    """
    add_load(snap_current(snap), table_path_)
    add_load(snap_unreadable(snap), table_path_ + "_quarantine")
    return IngestResult(snap_landed(spark, table_path_), snap_set_aside(spark, table_path_))


def snap_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the benefit table of ``data_dir`` and return the current typed table."""
    raw = spark.read.schema(schemas.SNAP).parquet(table_path(data_dir, "snap"))
    return snap_ingest(spark, raw, table_location(spark, data_dir, "snap")).table


# --- keyed tables ----------------------------------------------------------


def _add_by_key(spark: SparkSession, rows: DataFrame, key: str, table_path_: str) -> IngestResult:
    """Add distinct rows to the table; rows of null or conflicting keys are set aside when it is read.

    All loads are read together, so the result doesn't depend on how rows are dealt to loads: a key that a
    later load contradicts is set aside from then on.
    """
    add_load(rows.dropDuplicates(), table_path_)
    # A load holds no row twice, so rows can go straight to the task of their key, where they are compared and counted.
    landed = read_loads(spark, table_path_, rows.schema).repartition(key)
    clean, conflicts = split_key_conflicts(landed, key)
    reason = F.when(F.col(key).isNull(), F.lit(f"null {key}")).otherwise(F.lit(f"conflicting {key}"))
    return IngestResult(clean, conflicts.withColumn("reason", reason))


# --- company export ------------------------------------------------------


def companies_ingest(spark: SparkSession, companies: DataFrame, table_path_: str) -> IngestResult:
    """Add a company export to the table at ``table_path_``, keyed by company_id.

    NaN revenue becomes null; identical repeats count once; rows without a
    key, and every row of a key that appears with different values, in one load
    or in several, go to quarantine.
    """
    return _add_by_key(spark, nan_to_null(companies, ["revenue"]), "company_id", table_path_)


def companies_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "companies")
    return companies_ingest(spark, raw, table_location(spark, data_dir, "companies")).table


# --- tree census ---------------------------------------------------------

def trees_ingest(spark: SparkSession, trees: DataFrame, table_path_: str) -> IngestResult:
    """Add landed census rows to the table at ``table_path_``, keyed by tree_id.

    Page-overlap repeats (identical rows) collapse to one; a tree_id landed
    with differing values is quarantined whole. Reloading the same pages adds
    nothing; new tree_ids are added; a tree_id that a later load contradicts is
    set aside too.
    """
    return _add_by_key(spark, trees, "tree_id", table_path_)


def trees_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "trees")
    return trees_ingest(spark, raw, table_location(spark, data_dir, "trees")).table


# --- district shapes -----------------------------------------------------


def boundaries_ingest(spark: SparkSession, boundaries: DataFrame, table_path_: str) -> IngestResult:
    """Add shapes with an integer id to the table; shapes whose id is not a number are set aside.

    The id is the trimmed text read as a decimal number, truncated toward
    zero. Geometry and measurements pass through untouched. A shape loaded again counts once.
    """
    add_load(boundaries.dropDuplicates(), table_path_)
    landed = read_loads(spark, table_path_, boundaries.schema).dropDuplicates()
    typed = landed.withColumn("_id", parse_decimal_trunc("borough_cd_id").try_cast("int"))
    good = typed.where(F.col("_id").isNotNull()).select(
        F.col("_id").alias("borough_cd_id"), "geometry", "shape_area", "shape_leng"
    )
    bad = typed.where(F.col("_id").isNull()).drop("_id").withColumn("reason", F.lit("non-numeric borough_cd_id"))
    return IngestResult(good, bad)


def boundaries_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "boundaries")
    return boundaries_ingest(spark, raw, table_location(spark, data_dir, "boundaries")).table
