"""One shard of a hash-to-counts lookup table, stored as sorted arrays that can be searched while memory-mapped.

The leading bits of a hash are implied by its shard and a small bucket directory, so only the following bits (the
remainder) are stored. Few rows of counts are distinct, so they are dictionary-encoded and each hash stores a row index.
"""

from collections.abc import Mapping

import numpy as np

from tablemill.llm.arrays import lengths_to_bounds, combine_hashes, factorize_rows

_HASHES_PER_BUCKET = 16


def build_hash_table(
    hashes: np.ndarray,
    counts: Mapping[str, np.ndarray],
    shard_bits: int,
    remainder_dtype: type[np.unsignedinteger],
) -> dict[str, np.ndarray]:
    """Build the table's arrays from distinct, sorted ``hashes``, storing the remainders as ``remainder_dtype``.

    With 32-bit remainders, the false positive rate is about one in 300 million. With 64 bits, lookups are exact.
    """
    bucket_bits = max(len(hashes) // _HASHES_PER_BUCKET, 1).bit_length()
    buckets, remainders = _split_hashes(
        hashes, shard_bits, bucket_bits, np.dtype(remainder_dtype)
    )
    row_ids, first_indices = factorize_rows(combine_hashes(*counts.values()))
    # A trailing sentinel entry represents all missing hashes and points to an extra row of zeros.
    return {
        "directory": lengths_to_bounds(
            np.bincount(buckets, minlength=1 << bucket_bits)
        ).astype(np.uint32),
        "rests": np.append(remainders, remainder_dtype(0)),
        "rows": np.append(row_ids, len(first_indices)).astype(
            np.min_scalar_type(len(first_indices))
        ),
        **{
            name: np.append(values[first_indices].astype(np.int64), 0)
            for name, values in counts.items()
        },
    }


def lookup_rows(
    table: Mapping[str, np.ndarray], hashes: np.ndarray, shard_bits: int
) -> np.ndarray:
    """Return each hash's row index into the table's count arrays."""
    directory = table["directory"]
    stored_remainders = table["rests"]
    buckets, remainders = _split_hashes(
        hashes, shard_bits, len(directory).bit_length() - 1, stored_remainders.dtype
    )
    positions = directory[buckets].astype(np.int64)
    ends = directory[buckets + 1].astype(np.int64)
    for bit in reversed(range(int((ends - positions).max(initial=0)).bit_length())):
        probes = positions + (1 << bit)
        positions = np.where(
            (probes < ends)
            & (stored_remainders.take(probes, mode="clip") <= remainders),
            probes,
            positions,
        )
    return table["rows"][
        np.where(
            (positions < ends) & (stored_remainders[positions] == remainders),
            positions,
            -1,
        )
    ]


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, bucket_bits: int, remainder_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    after_shard = hashes << shard_bits
    after_bucket = after_shard << bucket_bits
    buckets = after_shard >> (64 - bucket_bits)
    remainders = after_bucket >> (64 - 8 * remainder_dtype.itemsize)
    return buckets.view(np.int64), remainders.astype(remainder_dtype)
