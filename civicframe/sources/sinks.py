"""Tables handed to other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Quotes inside a value are doubled; outer white space and line breaks stay.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Stands for an empty text while a file is read, where an empty field means null.
EMPTY = "\ue000empty"


def export_table(df: DataFrame, path: str, fmt: str = "csv", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to the new folder ``path`` as CSV with a header, or Parquet; an existing folder is an error.

    Every executor writes its own part files; nothing passes through the
    driver. CSV nulls are written as empty fields.
    """
    options = {**CSV_OPTIONS, "emptyValue": '""'} if fmt == "csv" else {}
    df.write.partitionBy(*partition_by).format(fmt).options(**options).save(path)


def read_export(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "csv") -> DataFrame:
    """Read the export at ``path`` back with a declared schema; texts are as they were written."""
    reader = spark.read.schema(schema) if schema else spark.read
    if fmt != "csv":
        return reader.format(fmt).load(path)
    df = reader.options(**CSV_OPTIONS, multiLine="true", emptyValue=EMPTY).csv(path)
    texts = {f.name for f in df.schema if f.dataType == StringType()}
    restored = lambda c: F.when(F.col(c) == EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
    return df.select(*map(restored, df.columns))
