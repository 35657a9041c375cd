"""Shared NumPy utilities for the operators: byte span hashing, factorization and range operations."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << (8 * count)) - 1 for count in range(9)], np.uint64)
_CHUNK_SIZE = 1 << 18


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct values never collide."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine several integer columns into one hash per row. The result depends on column order."""
    hashes = mix_hash(first)
    for other in others:
        hashes = mix_hash(hashes + np.asarray(other).astype(np.uint64, copy=False))
    return hashes


def chain(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of hashes. Both are already mixed, so half a round of ``mix_hash`` is enough."""
    hashes = before >> 29
    hashes ^= before
    hashes *= _FIRST
    hashes += after
    return hashes


def reduce_sliding_windows(
    values: np.ndarray,
    length: int,
    combine: Callable[..., np.ndarray],
    reached: int = 1,
) -> np.ndarray:
    """Extend window aggregates from size ``reached`` to ``length`` by combining halves that may overlap."""
    while reached < length:
        step = min(reached, length - reached)
        values = combine(values[:-step], values[step:])
        reached = reached + step
    return values


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` hashes starting at each position, zero-padding past the end."""
    return reduce_sliding_windows(
        np.concatenate([hashes, np.zeros(length - 1, np.uint64)]), length, chain
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including the end offset, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def read_span_prefixes(
    blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a uint64. ``blocks`` is the output of ``sliding_uint64``."""
    return blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``.

    The hash cannot be inverted to craft a word with a chosen hash. It is not cryptographic, though: like any public
    hash of this width, it is vulnerable to a brute-force search of billions of trials.
    """
    blocks = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for chunk in iter_chunk_slices(len(starts)):
        hashes[chunk] = _hash_blocks(blocks, starts[chunk], ends[chunk] - starts[chunk])
    return hashes


def _hash_blocks(
    blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    def one_way_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
        # ``mix_hash`` alone is invertible; adding the input back (feed-forward) prevents inversion.
        return mix_hash(values + salts.astype(np.uint64) * _GOLDEN) + values

    hashes = one_way_hash(read_span_prefixes(blocks, starts, lengths), lengths)
    if len(long_spans := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = read_span_prefixes(
            blocks, starts[span_ids] + offsets, lengths[span_ids] - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            one_way_hash(tail_blocks, -offsets), lengths_to_bounds(tail_counts)[:-1]
        )
    return hashes


def iter_chunk_slices(count: int) -> Iterator[slice]:
    """Yield at least one slice covering ``count`` positions, in chunks that keep intermediate arrays small."""
    return (
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, max(count, 1), _CHUNK_SIZE)
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    bounds[1:] = lengths
    return np.cumsum(bounds, out=bounds)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every window of size ``length`` that fits within a single segment."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. ``bounds`` must cover all values. Empty segments sum to 0."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of rows that differ from the previous row, including the first row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans. ``starts`` must be sorted."""
    if not len(starts):
        return starts, ends
    max_ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > max_ends[:-1]
    return starts[np.append(True, gaps)], max_ends[np.append(gaps, True)]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any half-open span. ``starts`` must be sorted."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def factorize_rows(
    first: np.ndarray, *others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the rows of integer columns. Return each row's code and the index of each code's first row."""
    codes = pd.factorize(np.ascontiguousarray(first))[0]
    first_indices = run_starts(np.maximum.accumulate(codes))
    for other in others:
        if (other != other[first_indices][codes]).any():
            codes, first_indices = factorize_rows(
                codes * len(other) + factorize_rows(other)[0]
            )
    return codes, first_indices


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative integers. Downcasting lets NumPy radix sort small values."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse of the permutation ``order``."""
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


class HashGroups:
    """Positions grouped by a 64-bit hash and an optional secondary hash.

    Groups are sorted by ``keys``. ``sizes`` holds the size of each group and ``firsts`` its first position.
    """

    def __init__(self, hashes: np.ndarray, secondary_hashes: np.ndarray | None = None):
        # Packing positions into the low bits of the hashes and sorting is several times faster than an argsort.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        packed = hashes & ~index_mask
        packed |= np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
        columns = (
            [hashes[order]]
            if secondary_hashes is None
            else [hashes[order], secondary_hashes[order]]
        )
        starts = run_starts(*columns)
        self.keys = columns[0][starts]
        if ((self.keys[1:] ^ self.keys[:-1]) <= index_mask).any():
            exact_order = np.lexsort(columns[::-1])
            order = order[exact_order]
            starts = run_starts(*(column[exact_order] for column in columns))
            self.keys = hashes[order[starts]]
        self._order = order
        self._bounds = np.append(starts, len(order))
        self.firsts, self.sizes = order[starts], np.diff(self._bounds)

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-position values into one value per group."""
        return operation.reduceat(values[self._order], self._bounds[:-1])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values by group. Most groups are tiny, so this is faster than ``reduce``."""
        return np.diff(lengths_to_bounds(values[self._order])[self._bounds])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to all of its positions."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes)
        return result

    def first_per_owner(self, owner_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the first position of each (group, owner) pair. ``owner_ids`` must be sorted."""
        is_first = np.zeros(len(self._order), bool)
        is_first[self.firsts] = is_first[
            self._order[run_starts(owner_ids[self._order])]
        ] = True
        return is_first


class FactorizedGroups(NamedTuple):
    """A sort-free alternative to ``HashGroups`` for keys that are already factorized."""

    keys: np.ndarray
    numbers: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values by group."""
        return np.bincount(self.numbers, values, len(self.keys)).astype(np.int64)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to all of its positions."""
        return values.take(self.numbers)


class HashIndex:
    """An open-addressing hash table that maps up to ``capacity`` 64-bit hashes to ids in insertion order."""

    def __init__(self, capacity: int):
        self.size = 0
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._slots = np.full(2 << max(capacity - 1, 1).bit_length(), -1, np.int32)
        self._mask = len(self._slots) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> "HashIndex":
        """Build an index of exactly these keys, which must be distinct."""
        index = cls(len(keys))
        index.add(keys)
        return index

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already present."""
        ids = self.size + np.arange(len(keys))
        slots = keys.view(np.int64) & self._mask
        self._keys[ids] = keys
        self.size += len(keys)
        while len(ids):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = ids[is_free]
            collided = self._slots[slots] != ids
            ids = ids[collided]
            slots = (slots[collided] + 1) & self._mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is missing."""
        slots = keys.view(np.int64) & self._mask
        ids = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((ids >= 0) & (self._keys[ids] != keys))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & self._mask
            ids[pending] = probed_ids = self._slots[next_slots]
            pending = pending[
                (probed_ids >= 0) & (self._keys[probed_ids] != keys[pending])
            ]
        return ids
