"""Session settings recommended for running these jobs on a cluster.

The jobs never set session options themselves (the caller owns the session);
:func:`apply_adaptive_settings` is offered for callers that want adaptive
execution tuned for large joins and aggregations: join strategies chosen at
run time from real sizes, post-shuffle partitions coalesced towards a target
size, and skewed join partitions split.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target size of a partition after adaptive coalescing (512 MiB).
ADVISORY_PARTITION_BYTES = 512 * 1024 * 1024


def adaptive_settings(advisory_partition_bytes: int = ADVISORY_PARTITION_BYTES) -> dict[str, str]:
    """SQL settings for adaptive execution with size-driven coalescing and skew handling."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Honour the advisory size instead of keeping the default parallelism.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    }


def apply_adaptive_settings(spark: SparkSession, advisory_partition_bytes: int = ADVISORY_PARTITION_BYTES) -> None:
    """Set :func:`adaptive_settings` on a running session (all are runtime SQL settings)."""
    for key, value in adaptive_settings(advisory_partition_bytes).items():
        spark.conf.set(key, value)


def streaming_settings() -> dict[str, str]:
    """Settings for the stateful streaming jobs: state kept in RocksDB on local disk.

    Checkpointed incrementally, so large state (such as the exact report
    deduplication of the hourly delay windows) is not held on the JVM heap.
    """
    return {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
