"""Budgets of stores that sell to benefit recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.operators.clean import distinct_copies
from civicframe.sources.sinks import export_table, read_export


def projected_sales(stores: DataFrame, changes: DataFrame, change: str = "pct_change_2020") -> DataFrame:
    """Next year's sales of every store if they change as the benefit recipients of its district did.

    ``stores`` has ``store_id``, ``cd`` and ``sales``; identical repeats count once. ``changes`` is the year-over-year
    table, with the column ``change`` in percent. Stores of unknown districts stay. Without a known change the
    projection is null: it isn't a change of 0.
    """
    rows = distinct_copies(stores, "store_id", ["cd", "sales"])
    found = rows.join(changes.select("cd", F.col(change).alias("pct_change")), "cd", "left")
    projected = F.col("sales") * (1 + F.col("pct_change") / 100)
    return found.select("store_id", "cd", "sales", "pct_change", projected.alias("projected_sales"))


def store_sales_export(spark: SparkSession, stores: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Write the projected sales to the new folder ``path`` as CSV with a header; returns the rows of the file."""
    rows = projected_sales(stores, changes)
    export_table(rows, path, "csv")
    return read_export(spark, path, rows.schema)
