"""First-look profiles of whole tables: shape and per-column structure."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StructField, StructType, VariantType


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``n_rows`` (all stored rows) and ``n_columns``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _least(held: pa.Array | None, values: pa.Array, k: int) -> pa.Array:
    """The ``k`` smallest distinct values of both arrays, ascending; NaN is the largest value."""
    values = values.drop_null()
    if pa.types.is_floating(values.type):
        values = pc.add(values, pa.scalar(0.0, values.type))  # -0.0 equals 0.0
    if held is not None:
        if len(held) == k and held[-1].as_py() == held[-1].as_py():
            values = values.filter(pc.less(values, held[-1]))
        values = pa.concat_arrays([held, values])
    values = values.unique()
    return values.take(pc.array_sort_indices(values)[:k])


def _condensed(df: DataFrame, k: int, counted: bool) -> DataFrame:
    """For each task at most ``k`` rows: each column's smallest distinct values and, in the first row, its nulls.

    Columns that count nulls are the second half; they are there already if ``counted``.
    """
    fields = df.schema.fields[: len(df.columns) // 2] if counted else df.schema.fields
    width = len(fields)

    def condense(batches):
        held, nulls = [None] * width, [0] * width
        for batch in batches:
            for i in range(width):
                column = batch.column(i)
                held[i] = _least(held[i], column, k)
                nulls[i] += (pc.sum(batch.column(width + i)).as_py() or 0) if counted else column.null_count
        if held and held[0] is not None:
            rows = max(1, *map(len, held))
            values = [pa.concat_arrays([h, pa.nulls(rows - len(h), h.type)]) for h in held]
            counts = [pa.array([n] + [None] * (rows - 1), pa.int64()) for n in nulls]
            yield pa.RecordBatch.from_arrays(values + counts, names)

    names = [f"v{i}" for i in range(width)] + [f"n{i}" for i in range(width)]
    types = [f.dataType for f in fields] + [LongType()] * width
    return df.mapInArrow(condense, StructType([StructField(n, t, True) for n, t in zip(names, types)]))


def _structure(name: str, df: DataFrame, k: int) -> DataFrame:
    nested = (ArrayType, MapType, StructType, VariantType)
    columns = df.toDF(*[f"v{i}" for i in range(len(df.columns))])
    plain = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, nested) else f.name for f in columns.schema.fields]
    # What the tasks of the scan return is condensed once more, so the last step gets little from however many.
    few = _condensed(_condensed(columns.select(*plain), k, counted=False).hint("rebalance"), k, counted=True)
    facts = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias("n_null"),
            F.slice(F.array_distinct(F.sort_array(F.collect_set(f"v{i}"))), 1, k).cast("array<string>").alias("examples"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return few.agg(F.array(*facts).alias("facts")).select(F.inline("facts"))


def table_structure(tables: Mapping[str, DataFrame], n_examples: int = 3) -> DataFrame:
    """One row per (table, column): position, type, null count and the smallest distinct values.

    ``data_type`` is the lower-case SQL type name; ``n_null`` counts nulls
    (NaN is a value); ``examples`` holds up to ``n_examples`` smallest
    distinct non-null values, ascending by value (nested ones by their text), as
    text. Each table is scanned once.
    """
    return reduce(DataFrame.unionByName, [_structure(name, df, n_examples) for name, df in tables.items()])
