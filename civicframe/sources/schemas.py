"""Declared schemas of the landed tables, so readers never infer types."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TREES = _schema(
    ("tree_id", LongType()),
    ("block_id", LongType()),
    ("created_at", TimestampType()),
    ("loaded_at", TimestampType()),
    ("tree_dbh", IntegerType()),
    ("stump_diam", IntegerType()),
    ("curb_loc", StringType()),
    ("status", StringType()),
    ("health", StringType()),
    ("spc_latin", StringType()),
    ("spc_common", StringType()),
    ("steward", StringType()),
    ("guards", StringType()),
    ("sidewalk", StringType()),
    ("user_type", StringType()),
    ("problems", StringType()),
    ("address", StringType()),
    ("postcode", StringType()),
    ("boroname", StringType()),
    ("borocode", IntegerType()),
    ("cb_num", IntegerType()),
    ("nta", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

COMPANIES = _schema(
    ("company_id", LongType()),
    ("rank", IntegerType()),
    ("name", StringType()),
    ("growth_rate", DoubleType()),
    ("revenue", DoubleType()),
    ("industry", StringType()),
    ("employees", IntegerType()),
    ("city", StringType()),
    ("state", StringType()),
)

# Benefit pages arrive as text; counts are typed only after validation.
SNAP = _schema(
    ("month", StringType()),
    ("boro", StringType()),
    ("cd", StringType()),
    ("bc_snap_recipients", StringType()),
    ("bc_snap_households", StringType()),
    ("fetched_at", TimestampType()),
)

DISTRICTS = _schema(
    ("borough", StringType()),
    ("cd_number", StringType()),
    ("cd_name", StringType()),
)

BOUNDARIES = _schema(
    ("borough_cd_id", StringType()),
    ("geometry", StringType()),
    ("shape_area", DoubleType()),
    ("shape_leng", DoubleType()),
)

BY_NAME = {
    "trees": TREES,
    "companies": COMPANIES,
    "snap": SNAP,
    "districts": DISTRICTS,
    "boundaries": BOUNDARIES,
}
