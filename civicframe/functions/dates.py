"""Date expressions that do not depend on the session time zone.

Calendar dates of instants are taken in UTC from epoch seconds, so a job
gives the same days, weeks and months whatever ``spark.sql.session.timeZone``
the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions._util import ColumnOrName, to_col

_SECONDS_PER_DAY = 86400


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(to_col(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_week_start(ts: ColumnOrName) -> Column:
    """The Monday on or before the UTC date of a timestamp."""
    d = utc_date(ts)
    return F.date_sub(d, F.weekday(d))


def utc_month_start(ts: ColumnOrName) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def parse_date_prefix(c: ColumnOrName, length: int = 10) -> Column:
    """Calendar date from the first ``length`` characters (``2019-09-01T00:00:00.000``)."""
    return F.substring(to_col(c), 1, length).try_cast("date")


def date_from_epoch_days(c: ColumnOrName) -> Column:
    """Days since 1970-01-01 to a date."""
    return F.date_from_unix_date(to_col(c).cast("int"))


def month_label(d: ColumnOrName) -> Column:
    """Two-digit month of a date as text (``09``)."""
    return F.lpad(F.month(to_col(d)).cast("string"), 2, "0")


def year_label(d: ColumnOrName) -> Column:
    """Four-digit year of a date as text (``2019``)."""
    return F.lpad(F.year(to_col(d)).cast("string"), 4, "0")
