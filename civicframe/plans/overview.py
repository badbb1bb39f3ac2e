"""A first look at the five landed tables before any analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicframe.operators.profile import table_shape, table_structure
from civicframe.sources.readers import read_stored

TABLE_NAMES = ["trees", "companies", "snap", "districts", "boundaries"]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_stored(spark, data_dir, name) for name in TABLE_NAMES}


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each table, repeated rows included."""
    return table_shape(_tables(spark, data_dir))


def table_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type, null count and the three smallest distinct values of every column."""
    return table_structure(_tables(spark, data_dir))
