"""Skew-resistant window calculations that stay parallel when one key holds a large share of the rows.

Spark's ``Window.partitionBy(key)`` sends all rows of a key to one task. This module samples the data to find skewed
keys and picks cut points that split each of them into contiguous slices. The window is partitioned by key and slice,
and values from preceding slices are joined in from a carry-over table with at most two rows per cut point. The cut
points affect only load balancing, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tablemill.session import get_shuffle_partitions, compute_task_count

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.tablemill.minSliceRows"
_MIN_SLICE_ROWS = 25_000
_MAX_SLICES = 32_768
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_FULL_PRECISION_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first. Create one with ``fit``."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column | None = None
    cut_key_hashes: Sequence[int] = ()
    key_types: Sequence[DataType] = ()
    row_count: int = 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_slices: int | None = None,
    ) -> "SlicedWindow":
        """Choose cut points from a sample of at most about a million rows of ``df``.

        The fitted window can be applied to other DataFrames. Fit it on the cheapest one with a similar
        distribution, such as the input before deduplication.
        """
        row_count = df.count()
        num_slices = min(num_slices or _compute_slice_count(df, row_count), row_count)
        if num_slices <= 1:
            return cls(keys, order, row_count=row_count)
        step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
        positions = df.select(F.struct(*keys, *order).alias("position"))
        cuts_type = ArrayType(positions.schema.toNullable()["position"].dataType)

        def hash_keys(position: Column) -> Column:
            return _key_hash([position[key] for key in keys])

        def is_cut_point(position: Column, index: Column) -> Column:
            # Only split a key if at least half a slice of its rows precedes the cut point.
            lookback = F.get("sample", index - math.ceil(step / 2))
            return (
                (index > 0)
                & (index % step == 0)
                & (hash_keys(position) == hash_keys(lookback))
            )

        cuts_json, hashes = (
            positions.sample(fraction=step * num_slices / row_count, seed=0)
            .agg(F.sort_array(F.collect_set("position")).alias("sample"))
            .select(
                F.to_json(
                    F.filter("sample", is_cut_point), _FULL_PRECISION_FORMATS
                ).alias("cuts")
            )
            .select(
                "cuts",
                F.transform(
                    F.from_json("cuts", cuts_type, _FULL_PRECISION_FORMATS), hash_keys
                ),
            )
            .first()
        )
        key_types = [df.schema[key].dataType for key in keys]
        return cls(
            keys,
            order,
            F.from_json(F.lit(cuts_json), cuts_type, _FULL_PRECISION_FORMATS),
            hashes,
            key_types,
            row_count,
        )

    @property
    def cut_count(self) -> int:
        """The number of cut points. Slice IDs range from 0 to this value, inclusive."""
        return len(self.cut_key_hashes)

    @property
    def is_split(self) -> Column:
        """Whether a row's key may span multiple slices."""
        keys = [
            F.col(key).try_cast(fitted_type)
            for key, fitted_type in zip(self.keys, self.key_types)
        ]
        return _key_hash(keys).isin(sorted(set(self.cut_key_hashes)))

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add the slice ID as ``SLICE_COLUMN``. It is non-decreasing within a key, and 0 for unsplit keys."""
        if not self.cut_count:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        position = F.struct(*self.keys, *self.order)
        search_steps = F.lit(
            [2**bit for bit in reversed(range(self.cut_count.bit_length()))]
        )

        def binary_search_step(acc: Column, step: Column) -> Column:
            return F.when(
                F.get(self.cuts, acc + step - 1) <= position, acc + step
            ).otherwise(acc)

        slice_id = F.aggregate(search_steps, F.lit(0), binary_search_step)
        return df.withColumn(SLICE_COLUMN, F.when(self.is_split, slice_id).otherwise(0))

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by key and slice, with the partition count based on the fitted row count."""
        spark = sliced_df.sparkSession
        if (task_count := compute_task_count(spark, self.row_count)) <= 1:
            return sliced_df.repartition(*self.keys, SLICE_COLUMN)
        return sliced_df.repartition(
            max(task_count, spark.sparkContext.defaultParallelism),
            *self.keys,
            SLICE_COLUMN,
        )

    def running(
        self,
        df: DataFrame,
        *,
        sums: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running totals and previous values per key.

        Each entry in ``sums`` adds a cumulative sum that includes the current row and treats nulls as 0. Each entry
        in ``previous`` adds the last non-null value before the current row. The result keeps ``SLICE_COLUMN``, so a
        second call on it avoids another shuffle. ``df`` is evaluated twice and must be deterministic.
        """
        sums, previous = sums or {}, previous or {}
        if SLICE_COLUMN in df.columns:
            sliced_df = partitioned_df = df
        else:
            sliced_df = self.with_slices(df)
            # Repartition explicitly, or Spark would reuse an existing partitioning on the keys alone.
            partitioned_df = sliced_df.repartition(*self.keys, SLICE_COLUMN)
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        cumulative, preceding = (
            slice_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
        )
        local_df = partitioned_df.withColumns(
            {
                name: F.coalesce(F.sum(value).over(cumulative), F.lit(0))
                for name, value in sums.items()
            }
            | {
                name: F.last(value, ignorenulls=True).over(preceding)
                for name, value in previous.items()
            }
        )
        if not self.cut_count:
            return local_df

        carryover = F.col("_carried")
        join_condition = [
            F.col(name).eqNullSafe(carryover[name])
            for name in (*self.keys, SLICE_COLUMN)
        ]
        joined_df = local_df.join(
            F.broadcast(self._carried_in(sliced_df, sums, previous)),
            join_condition,
            "left",
        )
        return joined_df.withColumns(
            {name: F.col(name) + F.coalesce(carryover[name], F.lit(0)) for name in sums}
            | {name: F.coalesce(name, carryover[name]) for name in previous}
        ).drop("_carried")

    def _carried_in(
        self,
        sliced_df: DataFrame,
        sums: Mapping[str, Column],
        previous: Mapping[str, Column],
    ) -> DataFrame:
        """Return the running values carried over from preceding slices, for each slice of a split key."""
        position = F.struct(*self.order)
        slice_aggs = {name: F.sum(value) for name, value in sums.items()} | {
            name: F.max_by(value, F.when(value.isNotNull(), position))
            for name, value in previous.items()
        }
        grouped = sliced_df.filter(self.is_split).groupBy(*self.keys, SLICE_COLUMN)
        totals_df = grouped.agg(
            *(agg_expr.alias(name) for name, agg_expr in slice_aggs.items())
        )
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = totals_df.withColumns(
            {name: F.sum(name).over(preceding) for name in sums}
            | {
                name: F.last(name, ignorenulls=True).over(preceding)
                for name in previous
            }
        )
        return carryover_df.select(F.struct("*").alias("_carried"))


def _compute_slice_count(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    task_count = max(
        get_shuffle_partitions(spark), compute_task_count(spark, row_count)
    )
    return min(
        math.ceil(row_count / min_rows), _SLICES_PER_TASK * task_count, _MAX_SLICES
    )


def _key_hash(keys: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(len(keys)), *keys)
