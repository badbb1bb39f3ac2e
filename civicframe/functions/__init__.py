"""Column expressions. Every function takes and returns ``pyspark.sql.Column``."""

from civicframe.functions.text import (
    concat_key,
    normalize_name,
    replace_literal,
    strip_space,
    title_case,
    zero_pad,
)
from civicframe.functions.numbers import (
    cast_double,
    cast_integer,
    is_plain_decimal,
    parse_decimal_trunc,
    rounded_percent,
    safe_ratio,
)
from civicframe.functions.lookups import band_label, band_ordinal, recode
from civicframe.functions.udf import apply_scalar
from civicframe.functions.dates import (
    date_from_epoch_days,
    month_label,
    parse_date_prefix,
    utc_date,
    utc_month_start,
    utc_week_start,
    year_label,
)

__all__ = [
    "apply_scalar",
    "band_label",
    "band_ordinal",
    "cast_double",
    "cast_integer",
    "concat_key",
    "date_from_epoch_days",
    "is_plain_decimal",
    "month_label",
    "normalize_name",
    "parse_date_prefix",
    "parse_decimal_trunc",
    "recode",
    "replace_literal",
    "rounded_percent",
    "safe_ratio",
    "strip_space",
    "title_case",
    "utc_date",
    "utc_month_start",
    "utc_week_start",
    "year_label",
    "zero_pad",
]
