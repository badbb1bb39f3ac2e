"""A select / where / group / order / page query over any table, as open-data APIs offer."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Optional, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.operators.ranking import numbered_rows, page_rows

Condition = Union[Column, str]
#: Rows that an open-data service returns at a time if no limit is given.
DEFAULT_PAGE = 1000


def dataset_query(
    df: DataFrame,
    select: Sequence[str] = (),
    where: Optional[Condition] = None,
    group: Sequence[str] = (),
    count: Sequence[str] = (),
    order_by: Sequence[Column] = (),
    limit: Optional[int] = None,
    offset: int = 0,
) -> DataFrame:
    """Filter, group and page a table in one declarative call.

    ``where`` is a Column or a SQL condition string. With ``group``, each
    column in ``count`` yields ``count_<column>`` (non-null values per group),
    the naming open-data query services use. Ordering is required for paging
    (``limit``/``offset``), and results are whole when ``limit`` is None.
    Catalyst pushes the filter and the column selection into the scan.
    """
    out = df if where is None else df.where(F.expr(where) if isinstance(where, str) else where)
    if group:
        out = out.groupBy(*group).agg(*[F.count(F.col(c)).alias(f"count_{c}") for c in count]) if count else (
            out.select(*group).distinct()
        )
    elif select:
        out = out.select(*select)
    if limit is None:
        return out.orderBy(*order_by) if order_by else out
    if not order_by:
        raise ValueError("paging needs an explicit order")
    return page_rows(out, order_by, limit, offset)


def dataset_pages(df: DataFrame, order_by: Sequence[Column], page_rows: int = DEFAULT_PAGE, **request) -> DataFrame:
    """All pages of a ``dataset_query`` at once: its rows with their ``page``, from 0, and ``position``, from 1.

    A client that asks for one page after the other gets the same rows; here the request is computed once.
    """
    rows = numbered_rows(dataset_query(df, **request), order_by)
    page = F.floor((F.col("position") - 1) / page_rows).cast("int").alias("page")
    return rows.select(page, "position", *[c for c in rows.columns if c != "position"])
