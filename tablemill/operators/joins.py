"""Joins that handle data skew, where one key accounts for a large share of the rows."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import constant_array
from tablemill.session import estimate_size_bytes, get_shuffle_partitions

JoinKeys = str | Sequence[str] | Mapping[str, str]

_MIN_BUCKETS, _MAX_BUCKETS = 1_024, 65_536
_SPLITS_PER_TASK = 4
_MAX_BROADCAST_BYTES = 4 << 20


def join_skewed(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where ``left`` may have hot keys, including null. Equivalent to ``left.join``.

    ``on`` either names shared join keys, which appear once in the result, or maps keys of ``left`` to differently
    named keys of ``right``, in which case both are kept. ``how`` is inner, left, right, full, semi or anti.

    If Spark estimates that ``right`` is small enough to broadcast, a plain join is used. Otherwise hot keys are salted
    with a hash of the whole row, so select the columns of ``left`` before the join rather than after. Adaptive query
    execution alone is not enough: it does not split a skewed join if the other side is aggregated by the join key,
    and it cannot split the nullable side of a right or full join.
    """
    keys = _normalize_join_keys(on)
    if how in ("right", "full"):
        matched = join_skewed(left, right, keys, "inner" if how == "right" else "left")
        swapped_keys = {right_key: left_key for left_key, right_key in keys.items()}
        unmatched = join_skewed(
            right, left.select(*keys).distinct(), swapped_keys, "anti"
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unknown join type {how!r}")

    if left.isStreaming or _is_broadcastable(right):
        return _equi_join(left, right, keys, how)

    # Cast both sides to their common types before hashing so that equal keys get the same hash.
    key_types = [
        field.dataType
        for field in left.select(*keys).union(right.select(*keys.values())).schema
    ]

    def hash_keys(names: Iterable[str]) -> Column:
        return F.hash(
            *(F.col(name).cast(data_type) for name, data_type in zip(names, key_types))
        )

    salt_counts = _compute_salt_counts(left, hash_keys(keys))
    if max(salt_counts) == 1:
        return _equi_join(left, right, keys, how)

    def get_salt_count(names: Iterable[str]) -> Column:
        return F.get(
            constant_array(salt_counts, "int"),
            F.pmod(hash_keys(names), F.lit(len(salt_counts))),
        )

    # Hashing the partition id spreads out duplicate rows. Unlike a random salt, it is deterministic on task retry.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), F.struct("*")), get_salt_count(keys)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), get_salt_count(keys.values()) - 1))
    right_salt_name = "_salt" if _have_same_key_names(keys) else "_their_salt"
    salted = left.withColumn("_salt", salt), right.withColumn(
        right_salt_name, exploded_salts
    )
    return _equi_join(*salted, {**keys, "_salt": right_salt_name}, how).drop(
        "_salt", right_salt_name
    )


def cross_join_options(
    df: DataFrame, options: DataFrame, option_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Cross join ``df`` with ``options``, a small table such as a catalogue.

    If ``options`` is no larger than ``option_bytes``, it is sent to every task as a single array and
    ``df`` is not shuffled. A larger table is split into blocks of that size, and each task joins one shard
    of ``df`` with one block.
    """
    option_struct = F.struct("*")
    size_bytes = (
        options.select(F.sum(F.octet_length(F.to_json(option_struct)))).first()[0] or 0
    )
    if size_bytes <= option_bytes:
        return df.select(
            "*", F.inline(options.select(F.collect_list(option_struct)).scalar())
        )

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod(F.hash(F.spark_partition_id(), F.struct("*")), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    num_blocks = math.ceil(size_bytes / option_bytes)
    num_shards = get_shuffle_partitions(df.sparkSession)
    sharded_df = df.withColumn("_share", assign_bucket(num_shards)).withColumn(
        "_block", explode_buckets(num_blocks)
    )
    option_blocks = options.withColumn("_block", assign_bucket(num_blocks)).withColumn(
        "_share", explode_buckets(num_shards)
    )
    return sharded_df.join(option_blocks, ["_share", "_block"]).drop("_share", "_block")


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _have_same_key_names(keys: Mapping[str, str]) -> bool:
    return all(left_key == right_key for left_key, right_key in keys.items())


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str], how: str
) -> DataFrame:
    if _have_same_key_names(keys):
        return left.join(right, list(keys), how)
    return left.join(
        right,
        [left[left_key] == right[right_key] for left_key, right_key in keys.items()],
        how,
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _compute_salt_counts(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the number of salt values each hash bucket of keys needs to avoid oversized splits.

    Counting by bucket instead of by key keeps the map-side aggregation at a fixed size. The target split size is
    at least four times the average bucket, so salting grows the other side of the join by at most 50%.
    """
    target_splits = _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    num_buckets = min(max(4 * target_splits, _MIN_BUCKETS), _MAX_BUCKETS)
    bucket_counts = dict(
        df.groupBy(F.pmod(key_hash, F.lit(num_buckets))).count().collect()
    )
    rows_per_split = max(
        1, math.ceil(sum(bucket_counts.values()) / min(target_splits, num_buckets // 4))
    )
    return [
        math.ceil(bucket_counts.get(bucket, 1) / rows_per_split)
        for bucket in range(num_buckets)
    ]
