"""Spark configuration helpers. The library runs in any session and restores settings it changes."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# RocksDB keeps streaming state off-heap and spills to disk, so state can exceed memory. Row count
# tracking for progress reports is disabled because it costs a lookup on every write.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, a partitioned write sorts each task's rows by partition. Concurrent writers keep one
# file open per partition instead, and sort only the rows remaining once this limit is reached.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_SESSION_LOCK = threading.RLock()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block retain them."""
    with _SESSION_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_parallelism(spark: SparkSession) -> int:
    """Return default parallelism. Under dynamic allocation, set ``spark.default.parallelism``."""
    return spark.sparkContext.defaultParallelism
