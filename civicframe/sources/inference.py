"""Finding the types of columns that arrive as text without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

# Whole values only. Each value is matched until the first kind that fits it.
PATTERNS = {
    "integer": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z",
}
TYPES = {"integer": LongType(), "double": DoubleType(), "timestamp": TimestampType(), "string": StringType()}
#: Whole numbers with more digits than this stay text, as they may not fit into a bigint.
MOST_DIGITS = 18


def column_kinds(text: DataFrame, na_marker: str | None = None) -> DataFrame:
    """One row per column of an all-text table: ``column_name``, ``kind``, ``n_missing`` and ``longest``.

    ``kind`` is ``integer``, ``double``, ``timestamp`` or else ``string``, judged on all values in one scan.
    Nulls, ``NaN`` and the ``na_marker`` are missing; an empty string is a value. A column
    without values is ``string``. ``longest`` is the length of its longest value.
    """
    markers = ["NaN", *([na_marker] if na_marker is not None else [])]
    judged, facts = [], []
    for i, name in enumerate(text.columns):
        column = F.col(f"`{name}`")
        value = F.when(~column.isin(markers), column)
        fits = [F.when(value.rlike(pattern), number) for number, pattern in enumerate(PATTERNS.values())]
        fits = F.coalesce(*fits, F.when(value.isNotNull(), len(PATTERNS)))
        judged += [fits.alias(f"fits{i}"), F.length(value).alias(f"length{i}")]
        counts = [F.count_if(F.col(f"fits{i}").isNull()).alias("n_missing"), F.max(f"length{i}").alias("longest")]
        facts.append(F.struct(F.lit(name).alias("column_name"), *counts, F.min(f"fits{i}").alias("first"), F.max(f"fits{i}").alias("last")))
    integer, double, timestamp = range(len(PATTERNS))
    # Every integer is a double too, so a column of both is double; no other kinds mix.
    kind = F.when(F.col("last") == integer, "integer").when(F.col("last") == double, "double")
    kind = kind.when((F.col("first") == timestamp) & (F.col("last") == timestamp), "timestamp").otherwise("string")
    found = text.select(*judged).agg(F.array(*facts).alias("facts")).select(F.inline("facts"))
    return found.select("column_name", kind.alias("kind"), "n_missing", "longest")


def inferred_schema(text: DataFrame, na_marker: str | None = None) -> StructType:
    """The types that hold every value of an all-text table; only one small row per column reaches the driver."""
    kinds = {r.column_name: r for r in column_kinds(text, na_marker).collect()}
    fits = lambda r: r.kind != "integer" or r.longest <= MOST_DIGITS
    return StructType([StructField(c, TYPES[kinds[c].kind] if fits(kinds[c]) else StringType()) for c in text.columns])


def load_report(tables: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """The kind and the missing values of every column of several all-text tables, each with its own marker for them."""
    parts = [
        column_kinds(text, marker).select(F.lit(name).alias("table_name"), "column_name", "kind", "n_missing")
        for name, (text, marker) in tables.items()
    ]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
