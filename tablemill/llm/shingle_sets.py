"""Per-document word shingle sets, with prefixes under several global orderings for prefix filtering.

Every ordering sorts rare shingles first, bucketed by the floor of log2 of their exact document frequency. Each ordering
uses a different hash to break ties within a bucket. Shingles unique to one document sort first in every ordering and
can never match, so they count towards set sizes and positions but are not stored.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import (
    HashGroups,
    lengths_to_bounds,
    mix_hash,
    bounds_to_segment_ids,
    concat_ranges,
    segment_sums,
    rolling_hashes,
    window_starts,
)
from tablemill.llm.bitmap_filter import build_bitmaps
from tablemill.llm.blocks import (
    Block,
    LookupGenerator,
    ShardHandler,
    LookupRequest,
    load_word_hashes,
    build_word_blocks,
)
from tablemill.llm.texts import select_texts_with_id_flag, restore_nullable_ids
from tablemill.llm.workers import in_small_batches
from tablemill.scratch import written

_DOC_FREQUENCY_DTYPE = np.dtype([("key", "u8"), ("documents", "u4")])
_SHINGLE_SET_SCHEMA = (
    "doc_id long, named boolean, size long, sum long, checksum long, oddness double,"
    " shared array<long>, prefixes array<struct<ordering: int, token: long, rest: long>>, bitmap binary"
)


@in_small_batches
def shingle_sets(docs: DataFrame, length: int, percent: int, orders: int) -> DataFrame:
    """Materialise one row per document, with the ``size`` of its shingle set and two checksums that identify the set.

    A set can only reach ``percent`` similarity if at least that share of its shingles occurs in other documents. For
    these candidate sets, the row also holds the ``shared`` shingles, their ``bitmap``, and the ``prefixes``: the
    leading tokens under each ``ordering``, each with the number of tokens from that position on (``rest``).
    ``oddness`` measures mean shingle rarity, so it is low for the most representative of many near-duplicates.
    """
    blocks = build_word_blocks(
        select_texts_with_id_flag(docs), lower_case=True, share=0.5
    )
    handler = ShardHandler(
        _DOC_FREQUENCY_DTYPE, np.dtype("u1"), _log_document_frequencies
    )
    sets_df = written(
        restore_nullable_ids(
            blocks.inquire(
                partial(_build_set_signatures, length, percent, orders),
                handler,
                _SHINGLE_SET_SCHEMA,
            )
        )
    )
    blocks.drop()
    return sets_df.withColumn("identity", F.struct("sum", "checksum")).drop(
        "sum", "checksum"
    )


def _hash_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle. Non-empty texts that are too short are padded to one shingle."""
    word_counts = np.diff(bounds)
    padded_bounds = lengths_to_bounds(
        np.where(word_counts > 0, np.maximum(word_counts, length), 0)
    )
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = word_hashes
    starts = window_starts(padded_bounds, length)
    return (
        rolling_hashes(padded, length)[starts],
        bounds_to_segment_ids(padded_bounds)[starts],
    )


def _log_document_frequencies(_: int, holders: np.ndarray) -> np.ndarray:
    groups = HashGroups(holders["key"])
    return groups.spread(np.log2(groups.sums(holders["documents"])).astype(np.uint8))


def _build_set_signatures(
    length: int, percent: int, orders: int, block: Block
) -> LookupGenerator:
    word_hashes, word_bounds, columns = load_word_hashes(block)
    tokens, doc_indices = _hash_shingles(word_hashes, word_bounds, length)
    groups = HashGroups(tokens)
    first_in_doc = groups.first_per_owner(doc_indices)
    log_freqs = yield LookupRequest(
        groups.keys, lambda: {"documents": groups.sums(first_in_doc)}
    )

    tokens, doc_indices, log_freqs = (
        tokens[first_in_doc],
        doc_indices[first_in_doc],
        groups.spread(log_freqs)[first_in_doc],
    )
    bounds = np.searchsorted(doc_indices, np.arange(len(word_bounds)))
    sizes = np.diff(bounds)
    shared_sizes = segment_sums(log_freqs > 0, bounds)
    checksums = [
        segment_sums(hashes.view(np.int64), bounds)
        for hashes in (tokens, mix_hash(tokens))
    ]
    rarities = (1 << 30) >> log_freqs.astype(np.int64)
    mean_rarity = segment_sums(rarities, bounds) / np.maximum(sizes, 1)

    min_overlap = -(-sizes * percent // 100)
    is_candidate = (shared_sizes >= min_overlap) & (sizes > 0) & columns["named"]
    keep_mask = is_candidate[doc_indices] & (log_freqs > 0)
    shared_sizes, prefix_sizes = (
        shared_sizes * is_candidate,
        (shared_sizes - min_overlap + 1) * is_candidate,
    )
    shared_tokens = pa.ListArray.from_arrays(
        lengths_to_bounds(shared_sizes), tokens[keep_mask].view(np.int64)
    )
    prefixes = _select_prefix_tokens(
        tokens[keep_mask], log_freqs[keep_mask], shared_sizes, prefix_sizes, orders
    )
    bitmaps = build_bitmaps(tokens[keep_mask], shared_sizes, percent)
    yield columns["doc_id"], columns[
        "named"
    ], sizes, *checksums, mean_rarity, shared_tokens, prefixes, bitmaps


def _select_prefix_tokens(
    tokens: np.ndarray,
    log_freqs: np.ndarray,
    set_sizes: np.ndarray,
    prefix_sizes: np.ndarray,
    orders: int,
) -> pa.Array:
    """Return the first ``prefix_sizes`` tokens of each set under each ordering. ``tokens`` concatenates the sets."""
    bounds = lengths_to_bounds(set_sizes)
    prefix_positions = concat_ranges(bounds[:-1], prefix_sizes)
    sort_keys = (bounds_to_segment_ids(bounds) << 8) | log_freqs
    prefix_tokens = [
        tokens[
            np.lexsort([mix_hash(tokens + np.uint64(ordering)), sort_keys])[
                prefix_positions
            ]
        ]
        for ordering in range(orders)
    ]
    fields = {
        "ordering": np.tile(np.arange(orders, dtype=np.int32), len(prefix_positions)),
        "token": np.column_stack(prefix_tokens).ravel().view(np.int64),
        "rest": np.repeat(
            np.repeat(bounds[1:], prefix_sizes) - prefix_positions, orders
        ),
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(lengths_to_bounds(prefix_sizes * orders), entries)
