"""Sparse suffix arrays that are guaranteed to detect every repeat of a minimum length.

Each window of that length selects one of the suffixes that start in it based only on content (a minimizer), so equal
windows select equal suffixes. Only selected suffixes are sorted, and only by a fixed-length prefix, the ``head``. The
windows that select a suffix are consecutive and form its span. When adjacent sorted entries have the same head, their
spans are either identical (``REPEATED``) or different (``DISPUTED``). Disputed spans may still share some windows.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tablemill.llm.arrays import (
    sliding_uint64,
    run_starts,
    reduce_sliding_windows,
    span_hashes,
    window_starts,
)
from tablemill.llm.packets import to_records
from tablemill.llm.texts import Texts

MIN_MATCH_LENGTH = 8

# Bit flags in an entry's state, recording what has already been reported for its span.
REPEATED, DISPUTED = 1, 2

_PREFIX_BYTES = 32
_WINDOW_BATCH_SIZE = 100_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def entry_dtype(min_length: int) -> np.dtype:
    """Return the dtype of an entry: the suffix's ``head``, its span's ``digest`` and location, and its ``state``."""
    location_fields = [
        ("doc", "i8"),
        ("version", "i8"),
        ("start", "u4"),
        ("length", "u4"),
    ]
    return np.dtype(
        [
            ("head", f"S{min(min_length, _PREFIX_BYTES)}"),
            ("digest", "u8"),
            *location_fields,
            ("state", "u1"),
        ]
    )


def select_minimizers(data: np.ndarray, num_candidates: int) -> np.ndarray:
    """For each position, select which of the next ``num_candidates`` suffixes has the smallest 8-byte prefix hash."""
    # Pack the position into the low 32 bits so that ties go to the leftmost suffix.
    hash_bits = (sliding_uint64(data) * _HASH_MULTIPLIER) & ~np.uint64(0xFFFFFFFF)
    return reduce_sliding_windows(
        hash_bits + np.arange(len(data) + 1, dtype=np.uint64),
        num_candidates,
        np.minimum,
    ).astype(np.uint32)


def sample_suffixes(
    texts: Texts, doc_ids: np.ndarray, versions: np.ndarray, min_length: int
) -> Iterator[np.ndarray]:
    """Yield the unsorted suffix array entries for a batch of texts.

    Windows are processed in bounded batches, because in a run of identical bytes each one selects a different suffix.
    """
    dtype = entry_dtype(min_length)
    head_dtype = dtype["head"]
    for offset in range(0, len(texts.data), _WINDOW_BATCH_SIZE):
        data = np.ascontiguousarray(
            texts.data[offset : offset + _WINDOW_BATCH_SIZE + min_length - 1]
        )
        if not len(
            windows := window_starts(
                np.clip(texts.bounds - offset, 0, len(data)), min_length
            )
        ):
            continue
        minimizers = select_minimizers(data, min_length - head_dtype.itemsize + 1)[
            windows
        ]
        first_windows = run_starts(minimizers)
        starts = windows[first_windows]
        lengths = np.diff(first_windows, append=len(windows)) + min_length - 1
        doc_indices = np.searchsorted(texts.bounds, offset + starts, "right") - 1
        yield to_records(
            dtype,
            head=np.ndarray(
                len(data) - head_dtype.itemsize + 1, head_dtype, data, strides=(1,)
            )[minimizers[first_windows]],
            digest=span_hashes(data, starts, starts + lengths),
            doc=doc_ids[doc_indices],
            version=versions[doc_indices],
            start=offset + starts - texts.bounds[doc_indices],
            length=lengths,
        )


def sort_and_scan(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort entries and compare adjacent ones. Return a suffix array deduplicated by head, and the new findings.

    A finding is an entry whose state holds only the newly set flag. Dropped entries have already been reported, so no
    information is lost, and a frequent passage takes no more space than a rare one.
    """
    entries = entries.take(np.lexsort([entries["digest"], entries["head"]]))
    digest_group_starts = run_starts(entries["head"], entries["digest"])
    group_sizes = np.diff(digest_group_starts, append=len(entries))
    repeated = _build_findings(
        entries, np.repeat(group_sizes > 1, group_sizes), REPEATED
    )
    # Merge the flags of identical spans, since one disputed span represents all of its duplicates.
    states = np.bitwise_or.reduceat(entries["state"], digest_group_starts)
    entries = entries.take(digest_group_starts)
    entries["state"] = states

    head_group_starts = run_starts(entries["head"])
    group_sizes = np.diff(head_group_starts, append=len(entries))
    disputed = _build_findings(
        entries, np.repeat(group_sizes > 1, group_sizes), DISPUTED
    )
    return entries.take(head_group_starts), np.concatenate([repeated, disputed])


def merge_scan(
    new_array: np.ndarray, levels: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Scan a new suffix array against older ``levels``, given oldest first. Return the updated array and the findings.

    If a head appears in several levels, the entry in the latest level takes precedence.
    """
    unmatched_heads = np.ascontiguousarray(new_array["head"])
    matches = []
    for level in reversed([level for level in levels if len(level)]):
        # Both sides are sorted, so the search makes a single forward pass over the level.
        nearest = level.take(
            np.searchsorted(level["head"], unmatched_heads), mode="clip"
        )
        is_match = nearest["head"] == unmatched_heads
        matches.append(nearest[is_match])
        unmatched_heads = unmatched_heads[~is_match]
    return sort_and_scan(np.concatenate([*matches, new_array]))


def merge_suffix_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Merge suffix arrays, given oldest first, keeping the latest entry for each head."""
    entries = np.concatenate(arrays[::-1])
    entries = entries.take(np.argsort(entries["head"], kind="stable"))
    return entries.take(run_starts(entries["head"]))


def _build_findings(entries: np.ndarray, mask: np.ndarray, flag: int) -> np.ndarray:
    newly_flagged = np.flatnonzero(mask & ((entries["state"] & flag) == 0))
    entries["state"][newly_flagged] |= flag
    findings = entries.take(newly_flagged)
    findings["state"] = flag
    return findings
