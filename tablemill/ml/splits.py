"""Random train/test splits that avoid shuffling the data.

Rows are assigned by a seeded hash of their id. The same ids and seed therefore give the same split regardless
of partitioning or row order, and a task retry cannot move a row between the train and test sets.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_ID = "generated_id"

_LOWEST_LOT, _LOT_BITS = -(2**63), 64
_BUCKET_BITS = 12
_MAX_COLLECTED_HASHES = 100_000


def bernoulli_sample_mask(id_column: str, share: float, seed: int) -> Column:
    """Return a boolean column that selects each row with probability ``share``."""
    _validate_fraction(share)
    return (
        _seeded_hash(id_column, seed) < _LOWEST_LOT + int(share * 2**_LOT_BITS)
        if share < 1
        else F.lit(True)
    )


def exact_sample_mask(
    rows: DataFrame,
    id_column: str,
    share: float,
    seed: int,
    few_lots: int = _MAX_COLLECTED_HASHES,
) -> Column:
    """Return a boolean column that selects exactly the fraction ``share`` of ``rows``, rounded up.

    Ids must be unique. The rows with the lowest hashes are selected. The cutoff hash is found by radix selection:
    count hashes per bucket and narrow to the bucket containing the cutoff, until it has at most ``few_lots`` rows
    and can be sorted on the driver.
    """
    _validate_fraction(share)
    id_hash = _seeded_hash(id_column, seed)
    candidates_df = rows.select(id_hash.alias("lot"), F.col(id_column).alias("id"))
    cutoff_rank = None
    for shift in range(_LOT_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = F.shiftright("lot", shift)
        bucket_counts = sorted(candidates_df.groupBy(bucket).count().collect())
        if cutoff_rank is None:
            cutoff_rank = math.ceil(
                sum(count for _, count in bucket_counts) * Fraction(str(share))
            )
        if not cutoff_rank:
            return F.lit(False)
        for bucket_id, count in bucket_counts:
            if cutoff_rank <= count:
                break
            cutoff_rank -= count
        candidates_df = candidates_df.filter(bucket == bucket_id)
        if count <= few_lots:
            cutoff = sorted(candidates_df.collect())[cutoff_rank - 1]
            return (id_hash < cutoff["lot"]) | (
                (id_hash == cutoff["lot"]) & (F.col(id_column) <= cutoff["id"])
            )
    raise ValueError(f"{id_column} must be unique, but {count} rows share one value")


def split_name_column(is_test: Column) -> Column:
    """Build a ``split`` column that labels each row 'test' or 'train'."""
    return F.when(is_test, "test").otherwise("train").alias("split")


def _seeded_hash(id_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), id_column)


def _validate_fraction(share: float) -> None:
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")
