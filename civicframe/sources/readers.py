"""Readers for the landed tables and for the formats the source systems export.

Landed tables have declared schemas; the export readers take one or find the types themselves. Parquet tables are read column-pruned
with filters pushed into the scan by Catalyst; CSV and JSON exports are read
as text first and cast afterwards, so that one malformed value becomes a null
in one row rather than a failed or silently mistyped column.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicframe.sources import schemas
from civicframe.sources.inference import inferred_schema


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the five landed Parquet tables with its declared schema."""
    schema = schemas.BY_NAME[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with the columns that its files have; declared ones get their declared types."""
    path = table_path(data_dir, name)
    declared = {f.name: f for f in schemas.BY_NAME[name].fields}
    stored = spark.read.parquet(path).schema.fields
    return spark.read.schema(StructType([declared.get(f.name, f) for f in stored])).parquet(path)


def _all_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV export with a header as text, with the columns that its header names; blank fields are empty texts."""
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).csv(path)
    return raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])


def json_text(spark: SparkSession, path: str) -> DataFrame:
    """JSON records, one in a line, as text, with all columns that any record has."""
    return spark.read.option("primitivesAsString", True).json(path)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, na_marker: str = "NA", multi_line: bool = False
) -> DataFrame:
    """Read a CSV export with a header, the way spreadsheet tools write it.

    Blank text fields stay empty strings (they are values, not missing), the
    ``na_marker`` text becomes null, and every column is cast to ``schema``
    with ``try_cast`` so bad text is null instead of an error. Without a ``schema``, one more scan finds types that
    hold every value. Set ``multi_line`` if quoted text has line breaks; each file is then read by one task.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    raw = (reader.schema(_all_text(schema)) if schema else reader).csv(path)
    schema = schema or inferred_schema(raw, na_marker)
    text_cols = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    cleaned = raw.select(
        *[
            F.when(F.col(f.name) == F.lit(na_marker), F.lit(None)).otherwise(
                F.coalesce(F.col(f.name), F.lit("")) if f.name in text_cols else F.col(f.name)
            ).alias(f.name)
            for f in schema.fields
        ]
    )
    return _typed(cleaned, schema)


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON-array pages (one array per file) as text, then cast to ``schema``.

    Reading as text first keeps quoted numbers such as ``"1234"``; a numeric
    schema applied directly would turn them into nulls. Without a ``schema``, types that hold every value are found.
    """
    reader = spark.read.option("multiLine", True).option("primitivesAsString", True)
    raw = (reader.schema(_all_text(schema)) if schema else reader).json(path)
    return _typed(raw, schema or inferred_schema(raw))


def scan_json_pages(spark: SparkSession, directory: str, schema: StructType | None = None) -> DataFrame:
    """Read every landed page of a paged dataset in ``directory`` as one table."""
    return scan_json(spark, posixpath.join(directory.rstrip("/"), "*.json"), schema)


def scan_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read a district-shape table: text id and an untouched geometry column."""
    return spark.read.schema(schemas.BOUNDARIES).parquet(path)
