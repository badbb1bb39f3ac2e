"""Streaming landing jobs for the benefit pages and the tree census."""

from __future__ import annotations

import posixpath
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import normalize_name, utc_date
from civicframe.operators.clean import latest_per_key
from civicframe.sources import schemas
from civicframe.sources.ingest import snap_current, snap_landed, snap_typed, snap_unreadable
from civicframe.sources.store import add_load, read_loads, table_location
from civicframe.streaming.sinks import add_changes, add_parts

# Late census records arrive up to 130 days after their survey; state is kept a little longer.
LATENESS = "140 days"

COUNTS_SCHEMA = "boroname string, spc_common string, health string, steward string, count_tree_id bigint"
TOTALS_SCHEMA = "boro string, month date, recipients bigint, n_restated bigint, revised_by bigint"
DAILY_SCHEMA = "boroname string, survey_date date, n_trees bigint"


def landed_pages(spark: SparkSession, data_dir: str, name: str) -> str:
    """The file-stream path of a landed table: every ``<name>*.parquet`` page in ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}*.parquet")


def _read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: Optional[int]) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _newest(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest value of every group that a stream has written; empty before the first rows arrive."""
    changes = read_loads(spark, table, schema + ", written_at timestamp")
    return latest_per_key(changes, keys, "written_at").drop("written_at")


def _run(df: DataFrame, sink, checkpoint: str, mode: str) -> None:
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def snap_ingest_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: Optional[int] = None,
) -> DataFrame:
    """Keep the typed benefit table current as pages land; returns the table.

    Each micro-batch is reduced to its newest row per (month, cd) and added
    to the table, where the newest ``fetched_at`` wins, so batches may
    arrive in any order. Rows with unreadable counts are also added to a
    quarantine table. The table itself is the only state.
    """
    table = posixpath.join(out_dir, "table")
    raw = _read_stream(spark, source, schemas.SNAP, max_files_per_trigger)
    parts = {table: snap_current, table + "_quarantine": snap_unreadable}
    _run(raw, add_parts(parts), posixpath.join(out_dir, "checkpoint"), "append")
    return snap_landed(spark, table)


COUNT_KEYS = ["boroname", "spc_common", "health", "steward"]


def tree_counts_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Keep grouped tree counts current while census pages land; returns the counts table.

    A tree_id already seen is dropped by checkpointed deduplication state,
    so a repeated row never adds to a count; each micro-batch adds the new
    counts of the groups that changed.
    """
    table = posixpath.join(out_dir, "table")
    raw = _read_stream(spark, source, schemas.TREES, max_files_per_trigger)
    rows = raw.select("tree_id", *COUNT_KEYS).dropDuplicates(["tree_id"])
    counts = rows.withColumn("spc_common", normalize_name("spc_common")).groupBy(*COUNT_KEYS).agg(
        F.count("tree_id").alias("count_tree_id")
    )
    _run(counts, add_changes(table), posixpath.join(out_dir, "checkpoint"), "update")
    return _newest(spark, table, COUNTS_SCHEMA, COUNT_KEYS)


def tree_intake_daily_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Daily surveyed-tree counts per borough, maintained as records land; returns the table.

    The watermark on the survey time keeps state for 140 days, so records
    landing up to that late still count in their survey day; repeats of a
    tree_id within that window count once.
    """
    table = posixpath.join(out_dir, "table")
    raw = _read_stream(spark, source, schemas.TREES, max_files_per_trigger)
    rows = raw.select("tree_id", "boroname", "created_at").withWatermark("created_at", LATENESS)
    rows = rows.dropDuplicatesWithinWatermark(["tree_id"])
    daily = rows.groupBy("boroname", utc_date("created_at").alias("survey_date")).agg(
        F.count(F.lit(1)).alias("n_trees")
    )
    _run(daily, add_changes(table), posixpath.join(out_dir, "checkpoint"), "update")
    return _newest(spark, table, DAILY_SCHEMA, ["boroname", "survey_date"])


def benefit_totals(versions: DataFrame) -> DataFrame:
    """Per borough and month: current recipients, restated districts and what restatements changed.

    ``versions`` holds the first and the last version of each district's month, in any number of parts.
    """
    first, last = F.min("first").alias("first"), F.max("last").alias("last")
    single = versions.groupBy("month", "cd").agg(first, last)
    change = F.coalesce(F.sum(F.col("last.n") - F.col("first.n")), F.lit(0))
    return single.groupBy(F.col("last.boro").alias("boro"), "month").agg(
        F.sum("last.n").alias("recipients"),
        F.count_if(F.col("last.fetched_at") > F.col("first.fetched_at")).alias("n_restated"),
        change.alias("revised_by"),
    )


def snap_totals_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Keep each borough's monthly recipients right while restated pages land; returns the totals.

    Each micro-batch adds the first and the last version that it has of each district's month to the ``versions``, then
    the new totals of the months it touched to the ``totals``. A restated count so takes the place of the old one. Pages
    may come in any order, and a batch that is replayed after a stop changes nothing.
    """
    versions, totals = (posixpath.join(out_dir, name) for name in ("versions", "totals"))
    version = "struct<fetched_at:timestamp,n:bigint,boro:string>"
    kept = f"month date, cd string, first {version}, last {version}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        value = F.struct("fetched_at", F.col("bc_snap_recipients").alias("n"), "boro")
        rows = snap_typed(batch).groupBy("month", "cd").agg(F.min(value).alias("first"), F.max(value).alias("last"))
        add_load(rows, versions)
        months = rows.select(F.col("month").alias("touched")).distinct()
        touched = read_loads(spark, versions, kept).join(months, F.col("month").eqNullSafe(F.col("touched")), "left_semi")
        add_load(benefit_totals(touched).withColumn("written_at", F.current_timestamp()), totals)

    raw = _read_stream(spark, source, schemas.SNAP, max_files_per_trigger)
    _run(raw, sink, posixpath.join(out_dir, "checkpoint"), "append")
    # A month is written as a whole, so what its newest batch didn't write is out of date.
    written = read_loads(spark, totals, TOTALS_SCHEMA + ", written_at timestamp")
    newest = F.max("written_at").over(Window.partitionBy("month"))
    return written.withColumn("newest", newest).where("written_at = newest").drop("written_at", "newest")


def snap_ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = table_location(spark, data_dir, "streams/snap_ingest")
    return snap_ingest_stream(spark, landed_pages(spark, data_dir, "snap"), out)


def tree_counts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = table_location(spark, data_dir, "streams/tree_counts")
    return tree_counts_stream(spark, landed_pages(spark, data_dir, "trees"), out)


def tree_intake_daily_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = table_location(spark, data_dir, "streams/tree_intake_daily")
    return tree_intake_daily_stream(spark, landed_pages(spark, data_dir, "trees"), out)


def snap_totals_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = table_location(spark, data_dir, "streams/snap_totals")
    return snap_totals_stream(spark, landed_pages(spark, data_dir, "snap"), out)
