"""Spark settings for running the jobs on large inputs.

The jobs themselves set nothing; these are the settings we run them with.
Adaptive execution re-plans shuffles at run time: it coalesces the small
post-aggregation partitions (one row per period or station-year), splits
skewed partitions in joins, and turns joins with a small side into
broadcast joins only after measuring that side.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LARGE_INPUT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits of about one HDFS block; the reader keeps whole-stage codegen.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # A side is broadcast only when its measured size is below this bound.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    # Streaming state (running sums per station-month) lives in RocksDB, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Observation dates are read as text; landing times are compared in UTC.
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """Initial shuffle partition count for an input size; adaptive execution coalesces it."""
    return max(minimum, -(-input_bytes // target_bytes))


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply :data:`LARGE_INPUT_CONF` (and a shuffle partition count) to a session builder."""
    for key, value in LARGE_INPUT_CONF.items():
        builder = builder.config(key, value)
    if input_bytes:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return builder
