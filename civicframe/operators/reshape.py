"""Long-to-wide reshaping and period-over-period change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.functions import rounded_percent


def pivot_wide(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    values: Sequence[object],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One column per listed ``key`` value; the ``ids`` columns identify a row.

    Missing cells are null. Two rows with the same ids and key are an error
    (raised by the job), never silently combined. The key values are passed
    in, so no extra job runs to discover them and the width cannot grow with
    the data. Planned as one aggregate with a conditional ``max`` per column.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    cells = []
    for v, name in zip(values, names):
        hit = F.col(key) == F.lit(v)
        dup = F.count_if(hit) > F.lit(1)
        msg = F.concat(F.lit(f"pivot_wide: repeated value for {key}={v} and ids "), F.to_json(F.struct(*ids)))
        cells.append(F.when(dup, F.raise_error(msg)).otherwise(F.max(F.when(hit, F.col(value)))).alias(name))
    return df.groupBy(*ids).agg(*cells)


def period_change(
    df: DataFrame, periods: Sequence[str], names: Sequence[str], null_as_zero: bool = False
) -> DataFrame:
    """Percent change between adjacent period columns, one decimal place.

    ``names[i]`` receives the change from ``periods[i]`` to ``periods[i + 1]``:
    ``round(1000 * (b - a) / a) / 10``, null when either is null or ``a`` is 0,
    so a missing year never shows as a 0% change (unless ``null_as_zero``
    asks for the spreadsheet-style 0.0).
    """
    out = df
    for (a, b), name in zip(zip(periods, periods[1:]), names):
        out = out.withColumn(name, rounded_percent(F.col(b) - F.col(a), F.col(a), null_as_zero))
    return out
