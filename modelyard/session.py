"""Helpers for creating a Spark session, reading library configuration and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

BROADCAST_BYTES = "spark.modelyard.broadcastBytes"
SINGLE_TASK_ROWS = "spark.modelyard.singleTaskRows"
SPARK_ML_TREE_ROWS = "spark.modelyard.sparkMlTreeRows"
CONCURRENT_ACTIONS = "spark.modelyard.concurrentActions"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark delete its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # State for per-key counts grows with key cardinality, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "modelyard", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the ``spark-submit`` setting is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **settings}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def single_task_rows(spark: SparkSession) -> int:
    """Return the maximum row count that may be sorted without range partitioning."""
    return int(spark.conf.get(SINGLE_TASK_ROWS, "100000"))


def spark_ml_tree_rows(spark: SparkSession, default: int) -> int:
    """Return the row limit for Spark ML trees, summed over all models in a fit. Larger inputs are binned in blocks."""
    return int(spark.conf.get(SPARK_ML_TREE_ROWS, str(default)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which also determines bucket and salt counts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_ACTIONS, "8"))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
