"""Applying a caller's own Python function to a column, on the vectorized path."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from civicframe.functions._util import ColumnOrName, to_col


def apply_scalar(c: ColumnOrName, fn: Callable[[object], object], return_type: DataType = StringType()) -> Column:
    """Apply ``fn`` to every non-null value of a column; nulls stay null.

    Runs as a pandas UDF, so values cross to Python in Arrow batches rather
    than one row at a time. Prefer a built-in expression where one exists
    (``title_case`` replaces ``str.title``, for instance): built-ins stay in
    the JVM and inside whole-stage code generation.
    """

    @F.pandas_udf(return_type)
    def mapped(values):
        return values.map(fn, na_action="ignore")

    return mapped(to_col(c))
