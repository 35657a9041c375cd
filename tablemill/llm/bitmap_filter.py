"""Bitmap filtering of candidate set pairs, for buckets too large to shuffle all of their pairs.

Each token flips one bit of its set's bitmap. A shared token flips the same bit in both, so the Hamming distance of two
bitmaps is a lower bound on the symmetric difference of their sets (Sandes et al., 2020). There are no false negatives.

A hot bucket is split into tiles of bounded size, and each task compares two tiles. Bitmaps are shuffled, not pairs.
"""

from collections.abc import Iterator
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemill.llm.arrays import lengths_to_bounds, mix_hash, run_starts
from tablemill.llm.texts import Texts
from tablemill.session import get_shuffle_partitions

TILE_SIZE_SETTING = "spark.tablemill.tilePostings"
NUM_PRECEDING_TOKENS = 4

# Allocate several bits per token by which similar sets may differ, so that few differences cancel out.
_BITS_PER_DIFFERENCE = 6
_FEWEST_BITS, _MOST_BITS = 128, 1 << 14
_PAIR_BATCH_SIZE = 1 << 16
_PAIR_SCHEMA = pa.schema(
    {"ordering": pa.int32(), "one": pa.int64(), "other": pa.int64()}
)


class _Tile(NamedTuple):
    """Postings with the same bitmap width. Row ``k`` of ``bits`` holds the ``k``-th 64-bit word of each bitmap."""

    id: np.ndarray
    part: np.ndarray
    size: np.ndarray
    rest: np.ndarray
    unshared: np.ndarray
    earlier: np.ndarray
    bits: np.ndarray

    def folded(self, num_words: int) -> np.ndarray:
        """XOR-fold the bitmaps down to ``num_words`` 64-bit words."""
        return np.bitwise_xor.reduce(self.bits.reshape(-1, num_words, len(self.id)))


def build_bitmaps(
    tokens: np.ndarray, sizes: np.ndarray, threshold_percent: int
) -> pa.Array:
    """Build one bitmap per set from concatenated ``tokens`` and set ``sizes``. Widths are powers of two."""
    target_bits = np.clip(
        _BITS_PER_DIFFERENCE
        * 2
        * sizes
        * (100 - threshold_percent)
        / (100 + threshold_percent),
        _FEWEST_BITS,
        _MOST_BITS,
    )
    widths = (sizes > 0) << np.ceil(np.log2(target_bits)).astype(np.int64)
    bounds = lengths_to_bounds(widths)
    bit_positions = np.repeat(bounds[:-1], sizes) + (
        mix_hash(tokens).view(np.int64) & np.repeat(widths - 1, sizes)
    )
    bits = np.bincount(bit_positions, minlength=bounds[-1]).astype(np.uint8) & 1
    return Texts(np.packbits(bits), bounds // 8).to_arrow()


def find_candidate_pairs(postings: DataFrame, threshold_percent: int) -> DataFrame:
    """Return candidate pairs (``ordering``, ``one``, ``other``) of postings that share a bucket but differ in ``part``.

    Each posting has its bucket's ``ordering`` and ``token``; its set's ``id``, ``part``, ``size``, ``bitmap`` and
    ``unshared`` token count; the suffix length from its token on (``rest``); and the preceding tokens (``earlier``).
    It counts towards its bucket's ``outsiders`` if ``outside`` is true, and otherwise towards the ``insiders``, which
    all belong to the same part. A pair that shares a preceding token is skipped, as that token's bucket handles it.
    """
    spark, tile = postings.sparkSession, F.col("tile")
    tile_size = int(spark.conf.get(TILE_SIZE_SETTING, "4096"))
    num_outer_tiles, num_inner_tiles = (
        F.ceil(F.col(side) / tile_size) for side in ("outsiders", "insiders")
    )
    id_hash = F.xxhash64("id")
    tile_id = F.when(F.col("outside"), F.pmod(id_hash, num_outer_tiles)).otherwise(
        num_outer_tiles + F.pmod(id_hash, num_inner_tiles)
    )
    partner_tiles = F.explode(
        F.sequence(
            F.lit(0),
            num_outer_tiles
            + F.when(F.col("outside"), num_inner_tiles).otherwise(0)
            - 1,
        )
    )
    tile_pair_cols = {
        "low": F.least(tile, "partner"),
        "high": F.greatest(tile, "partner"),
    }
    tiled_df = (
        postings.withColumn("tile", tile_id)
        .withColumn("partner", partner_tiles)
        .withColumns(tile_pair_cols)
    )
    group_cols = "ordering", "token", *tile_pair_cols
    partitioned_df = tiled_df.select(
        *group_cols, tile, *_Tile._fields[:-1], "bitmap"
    ).repartition(get_shuffle_partitions(spark), *group_cols)

    def compare_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _compare_tiles(
            threshold_percent, key, pa.Table.from_batches(batches)
        )

    return partitioned_df.groupBy(*group_cols).applyInArrow(
        compare_group, from_arrow_schema(_PAIR_SCHEMA)
    )


def _compare_tiles(
    threshold_percent: int, group_key: tuple, postings: pa.Table
) -> Iterator[pa.RecordBatch]:
    ordering, _, low, high = (value.as_py() for value in group_key)
    low_tiles, high_tiles = (
        list(_split_by_bitmap_width(postings.filter(pc.equal(postings["tile"], tile))))
        for tile in (low, high)
    )
    for pairs in chain.from_iterable(
        _filter_tile_pairs(left, right, threshold_percent)
        for left, right in product(low_tiles, high_tiles)
    ):
        left_ids, right_ids = pairs[:, pairs[0] < pairs[1]] if low == high else pairs
        if len(left_ids):
            yield pa.record_batch(
                [np.full(len(left_ids), ordering, np.int32), left_ids, right_ids],
                schema=_PAIR_SCHEMA,
            )


def _split_by_bitmap_width(postings: pa.Table) -> Iterator[_Tile]:
    widths = pc.binary_length(postings["bitmap"]).to_numpy()
    order = np.argsort(widths)
    for rows in np.split(order, run_starts(widths[order]))[1:]:
        (batch,) = postings.take(rows).combine_chunks().to_batches()
        preceding_tokens = batch["earlier"].flatten().to_numpy().reshape(len(rows), -1)
        bits = (
            Texts.of(batch["bitmap"])
            .data.view(np.uint64)
            .reshape(len(rows), -1)
            .T.copy()
        )
        yield _Tile(
            *(batch[name].to_numpy() for name in _Tile._fields[:-2]),
            preceding_tokens,
            bits
        )


def _filter_tile_pairs(
    left: _Tile, right: _Tile, threshold_percent: int
) -> Iterator[np.ndarray]:
    """Yield batches of the id pairs that pass all filters."""
    num_words = min(len(left.bits), len(right.bits))
    batch_rows = _PAIR_BATCH_SIZE // len(right.id) + 1
    left_bits = left.folded(num_words)
    right_bits = right.folded(num_words)
    # Two sets are similar if they differ in no more shared tokens than the sum of their distance budgets.
    budgets = (
        tile.size * (100 - threshold_percent) / (100 + threshold_percent)
        - tile.unshared
        for tile in (left, right)
    )
    left_budget, right_budget = (np.ceil(budget).astype(np.int32) for budget in budgets)
    for start in range(0, len(left.id), batch_rows):
        rows = slice(start, start + batch_rows)
        hamming_distances = np.zeros((len(left.id[rows]), len(right.id)), np.uint16)
        for left_word, right_word in zip(left_bits[:, rows], right_bits):
            hamming_distances += np.bitwise_count(left_word[:, None] ^ right_word)
        within_budget = hamming_distances <= left_budget[rows, None] + right_budget
        left_idx, right_idx = np.divmod(
            np.flatnonzero(within_budget) + start * len(right.id), len(right.id)
        )
        max_overlap = np.minimum(left.rest[left_idx], right.rest[right_idx])
        size_sums = left.size[left_idx] + right.size[right_idx]
        is_candidate = (left.part[left_idx] != right.part[right_idx]) & (
            max_overlap * (100 + threshold_percent) >= size_sums * threshold_percent
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        is_first_match = ~(
            left.earlier[left_idx, :, None] == right.earlier[right_idx, None, :]
        ).any(axis=(1, 2))
        yield np.array(
            [left.id[left_idx[is_first_match]], right.id[right_idx[is_first_match]]]
        )
