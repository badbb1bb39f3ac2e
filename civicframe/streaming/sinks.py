"""``foreachBatch`` sinks that add each micro-batch to a table of loads.

A batch never touches what earlier ones wrote. A batch that is replayed after a stop is written again, which
changes nothing: its rows are the same, and reading keeps one row of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.sources.store import add_load

BatchSink = Callable[[DataFrame, int], None]


def add_changes(table: str) -> BatchSink:
    """Add the changed groups of a stream in update mode, with the time ``written_at`` that tells the newest value."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            add_load(batch.withColumn("written_at", F.current_timestamp()), table)

    return sink


def add_parts(parts: dict[str, Callable[[DataFrame], DataFrame]]) -> BatchSink:
    """Add what each function makes of a batch to its table; the batch is kept for all of them."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                for table, part in parts.items():
                    add_load(part(batch), table)
        finally:
            batch.unpersist()

    return sink
