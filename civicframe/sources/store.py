"""Where jobs keep their tables, and tables that grow load by load.

A table of loads is a folder of Parquet folders, one for each load:

    <table>/load=20240131T120000-<uuid>/...

Writing a load never touches earlier ones, so a small load costs little however large the table is. Spark makes
the files of a load visible when all of them are written. Which rows are current is decided when the
table is read: see ``civicframe.sources.ingest``.

Outputs go under the session's ``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable outputs: the session's checkpoint directory.

    ``spark.checkpoint.dir`` is read from the session. Only a local-mode
    session without one gets a fresh temporary folder; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="civicframe-")
    sc.setCheckpointDir(root)
    return root


def dataset_namespace(source: str) -> str:
    """A stable folder name for outputs derived from one source location."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]


def table_location(spark: SparkSession, source: str, name: str) -> str:
    """Where the table ``name`` built from ``source`` lives under the work root."""
    return posixpath.join(work_root(spark), "civicframe", dataset_namespace(source), name)


def new_name() -> str:
    """A name that no other load or run has; names sort by the time they were made."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def add_load(rows: DataFrame, table: str) -> None:
    """Write ``rows`` as one more load of the table in the folder ``table``."""
    rows.write.parquet(posixpath.join(table, f"load={new_name()}"))


def read_loads(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows of all loads of a table, repeated ones too; none if nothing was ever loaded."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(table).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
