"""Global sorting and row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import constant_array
from tablemill.scratch import checkpoint_to_scratch

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row counter in this many low bits and the partition id above them.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order: SortOrder, name: str = "position", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order``. An empty ``order`` avoids the shuffle.

    An unpartitioned ``row_number`` would run in a single task. Instead, each range partition numbers its own
    rows and adds the row count of the preceding partitions as an offset. The result is checkpointed, so the
    numbers are stable across reads, even for tied rows.
    """
    if order:
        # Break ties by source partition id so the sort can split a long run of equal rows across partitions.
        df = (
            df.withColumn("_source", F.spark_partition_id())
            .orderBy(*order, "_source")
            .drop("_source")
        )
    indexed = checkpoint_to_scratch(
        df.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    local_index = F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    return indexed.withColumn(
        name, F.get(constant_array(list(offsets), "bigint"), partition_id) + local_index
    )


def get_top_rows(
    df: DataFrame, order: SortOrder, limit: int = 20, name: str = "position"
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, numbered from 1. Each task keeps only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn(name, (F.monotonically_increasing_id() + 1).cast("int"))
