"""Spark session setup and tuning for the library's jobs."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming and iterative jobs checkpoint often; let Spark delete those files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on the executors' disks instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site per column expression slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

TASK_ROWS_SETTING = "spark.tablemill.taskRows"
_DEFAULT_ROWS_PER_TASK = 250_000
_BUCKET_BYTES = 256 << 20


def build_session(
    app_name: str = "tablemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the recommended ones.

    Using this is optional: every job runs on whichever session it is given.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll([*RECOMMENDED_SETTINGS.items(), *(settings or {}).items()])
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to average at most ``spark.tablemill.taskRows`` rows per task."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )


def compute_balanced_task_count(spark: SparkSession, row_count: int) -> int:
    """Return ``compute_task_count`` rounded up to a multiple of the number of cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(compute_task_count(spark, row_count) / cores)


def bounded_task_size(spark: SparkSession, row_count: int) -> AbstractContextManager:
    """Return a context manager that bounds task size by scaling the partition count to about ``row_count`` narrow rows.

    Spark sizes tasks by compressed bytes, and narrow rows take ten times as much space once sorted or grouped.
    """
    num_partitions = str(
        max(get_shuffle_partitions(spark), compute_task_count(spark, row_count))
    )
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    return changed_settings(spark, settings)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def compute_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets to partition ``df`` into by key, so that reading a few keys prunes most of them."""
    return min(max(estimate_size_bytes(df) // _BUCKET_BYTES, 8), 1024)


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {
        name: old_value
        for name, value in values.items()
        if (old_value := spark.conf.get(name, None)) != value
    }
    for name in previous:
        spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name, old_value in previous.items():
            if old_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, old_value)
