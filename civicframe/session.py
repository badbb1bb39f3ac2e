"""Session settings for running the analyses on a cluster.

The jobs assume adaptive execution (runtime broadcast decisions, skew-join
splitting, partition coalescing) and enough shuffle partitions that each
holds a few hundred megabytes. ``cluster_settings`` turns an input size and
a core count into those settings; apply them when building the session.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MiB = 1024 * 1024


def cluster_settings(
    input_bytes: int, total_cores: int, partition_bytes: int = 256 * MiB, shuffled_share: float = 0.05
) -> dict[str, str]:
    """Spark settings sized for ``input_bytes`` of Parquet on ``total_cores`` cores.

    Shuffle partitions are the larger of two waves of tasks and one
    partition per ``partition_bytes`` of what is shuffled: the few columns an
    analysis uses, ``shuffled_share`` of the input. Large inputs are read in larger
    splits, up to 1 GiB for ten waves of tasks, because the driver tracks a block for each
    pair of a read task and a shuffle partition. Adaptive execution then merges small partitions and splits
    skewed ones at run time. Streams keep their state in RocksDB, off the JVM
    heap, because deduplication state grows with the number of keys. The
    histograms that exact quantiles checkpoint are removed by Spark once no
    longer referenced.
    """
    shuffle_partitions = max(2 * total_cores, math.ceil(input_bytes * shuffled_share / partition_bytes))
    split_bytes = min(1024 * MiB, max(128 * MiB, input_bytes // (10 * total_cores)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(
    app_name: str, input_bytes: int, total_cores: int, checkpoint_dir: str, master: str | None = None
) -> SparkSession:
    """A session with ``cluster_settings`` and a shared checkpoint folder for outputs and state."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in cluster_settings(input_bytes, total_cores).items():
        builder = builder.config(key, value)
    return builder.config("spark.checkpoint.dir", checkpoint_dir).getOrCreate()
