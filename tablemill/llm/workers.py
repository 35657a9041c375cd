"""Per-worker Python state and tree aggregation of fixed-size summaries."""

import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce, wraps
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.session import changed_settings, get_shuffle_partitions

T = TypeVar("T")

_FAN_IN = 8
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.block.size": str(4 << 20),
}


def in_small_batches(operator: Callable[..., T]) -> Callable[..., T]:
    """Decorate a DataFrame operator so its jobs use Parquet and Arrow batches of only a few MB.

    With large rows, Spark's default batch sizes use hundreds of MB in both the JVM and the Python workers.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *arguments: Any, **options: Any) -> T:
        with changed_settings(df.sparkSession, _SMALL_BATCH_CONF):
            return operator(df, *arguments, **options)

    return wrapper


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Spark keeps idle workers alive, which would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_executor_heaps(spark: SparkSession) -> None:
    """Request garbage collection on the executor JVMs to free memory for Python workers.

    A JVM does not release unused heap until a full GC. This is best effort: Spark schedules this job's few tasks
    round-robin, so an executor that is busy with other work may be skipped.
    """
    num_executors = len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos())
    spark.range(num_executors, numPartitions=num_executors).select(
        F.reflect(F.lit("java.lang.System"), F.lit("gc"))
    ).collect()


class WorkerSingleton(Generic[T]):
    """An object created once per Python worker with ``build(*arguments)`` and reused across tasks.

    The arguments are broadcast, so they must be plain data of bounded size. A worker releases the object when it
    moves on to other work.
    """

    def __init__(self, spark: SparkSession, build: Callable[..., T], *arguments: Any):
        self._build = build
        self._holder = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, building it on first access."""
        cache = self._holder.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
            release_memory()
        return cache["built"]


@in_small_batches
def summarize(
    rows: DataFrame,
    fold: Callable[[Iterable[pa.RecordBatch]], T],
    merge: Callable[[T, T], T],
) -> T:
    """Fold each partition into a summary of bounded size and merge the summaries with a tree reduction.

    At most ``_FAN_IN`` summaries are collected to the driver. Summaries must be plain data.
    """

    def serialize_summary(summary: T) -> pa.RecordBatch:
        return pa.record_batch({"summary": [zlib.compress(pickle.dumps(summary), 1)]})

    def merge_summaries(summaries: Iterable[bytes]) -> T:
        return reduce(
            merge,
            (pickle.loads(zlib.decompress(summary)) for summary in summaries),
            fold([]),
        )

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_summary(fold(batches))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_summary(
            merge_summaries(
                value.as_py() for batch in batches for value in batch["summary"]
            )
        )

    summaries_df, num_partitions = rows.mapInArrow(
        fold_partition, "summary binary"
    ), get_shuffle_partitions(rows.sparkSession)
    while True:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        repartitioned_df = summaries_df.withColumn(
            "sender", F.spark_partition_id()
        ).repartitionById(num_partitions, "sender")
        summaries_df = repartitioned_df.mapInArrow(merge_partition, "summary binary")
        if num_partitions <= _FAN_IN:
            return merge_summaries(row.summary for row in summaries_df.collect())
