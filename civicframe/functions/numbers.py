"""Numeric parsing and arithmetic that is safe under ANSI mode.

Bad text and zero divisors give null instead of raising, so one malformed
record never fails a job over a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions._util import ColumnOrName, to_col
from civicframe.functions.text import strip_space

# A plain decimal number: optional sign, digits, optional fraction. No
# thousands separators, exponents or currency signs.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_plain_decimal(c: ColumnOrName) -> Column:
    """True when the trimmed text is a plain decimal number, null when the input is null."""
    return strip_space(c).rlike(PLAIN_DECIMAL)


def parse_decimal_trunc(c: ColumnOrName) -> Column:
    """Trimmed decimal text truncated toward zero to a bigint.

    ``" 12.7"`` gives 12, ``"-3.9"`` gives -3; empty text, ``"23,456"`` and
    other non-plain numbers give null, as do values beyond the bigint range.
    """
    s = strip_space(c)
    whole = F.regexp_replace(s, r"\..*$", "")
    number = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(s.rlike(PLAIN_DECIMAL), number)


def cast_integer(c: ColumnOrName) -> Column:
    """Integer cast that truncates like R's ``as.integer``: ``"12.7"`` gives 12, bad text null."""
    return F.trim(to_col(c).cast("string")).try_cast("double").try_cast("int")


def cast_double(c: ColumnOrName) -> Column:
    """Text or number to double; bad text gives null."""
    return to_col(c).try_cast("double")


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """True division as double; null when either side is null or the divisor is 0."""
    return F.try_divide(to_col(numerator).cast("double"), to_col(denominator))


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName, null_as_zero: bool = False) -> Column:
    """Percentage with one decimal: ``round(1000 * n / d) / 10``, halves away from zero.

    Null when a part is null or the divisor is 0; with ``null_as_zero`` such
    cases show as 0.0 instead, as spreadsheet-style reports print them.
    Adding 0.0 turns a negative zero into zero so equal results hash equally.
    """
    ratio = F.try_divide(to_col(numerator).cast("double") * F.lit(1000.0), to_col(denominator))
    percent = F.round(ratio) / F.lit(10.0) + F.lit(0.0)
    return F.coalesce(percent, F.lit(0.0)) if null_as_zero else percent
