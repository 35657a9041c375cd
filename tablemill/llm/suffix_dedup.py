"""Exact substring deduplication: remove every long byte string that occurs more than once (Lee et al., 2022).

The ``SuffixIndex`` finds the spans that are fully duplicated. In its ambiguous (``disputed``) spans, suffixes are
resampled and compared on much longer prefixes, which rules out text that only shares phrases, such as logs. The few
remaining candidate windows lie at the boundaries of true duplicates. They are compared on 96-bit fingerprints, so span
boundaries are byte-exact. If there are many, they are processed in several passes so that no shuffle is larger than
the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import (
    HashGroups,
    lengths_to_bounds,
    chain,
    sliding_uint64,
    mix_hash,
    concat_ranges,
    run_starts,
    reduce_sliding_windows,
    window_starts,
)
from tablemill.llm.blocks import (
    Arrays,
    Block,
    BlockStore,
    LookupGenerator,
    ShardHandler,
    LookupRequest,
)
from tablemill.llm.marks import (
    MARKS_SCHEMA,
    SPANS_TYPE,
    apply_marks,
    aggregate_marks,
    kept_bytes,
    windows_to_spans,
    marks_to_mask,
    document_key,
    mask_to_span_lists,
)
from tablemill.llm.suffix_arrays import MIN_MATCH_LENGTH, select_minimizers
from tablemill.llm.suffix_index import SuffixIndex
from tablemill.llm.texts import Texts, text_batches, text_bytes, total_bytes
from tablemill.llm.workers import in_small_batches
from tablemill.scratch import ScratchFolder, ScratchTable, written

_EXCERPT_WINDOWS = 1 << 18
_LEFT = "block long, windows long"
_HEAD = np.dtype([("key", "u8")])
_WINDOW = np.dtype([("key", "u8"), ("check", "u4")])


@in_small_batches
def remove_repeated_strings(
    docs: DataFrame, min_length: int = 200, batches: int = 4
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` in bytes, and the remainder as ``kept_bytes``.

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs at any other position, in any
    document. All occurrences are removed, including the first, and a span boundary may split a character. The corpus
    is indexed in ``batches`` parts, which reduces shuffle disk usage without affecting the result.

    Ids do not affect the result: rows with a null id are treated like any other, and duplicate rows match each other.
    Null text is treated as empty. Other columns are preserved unless a new column has the same name. Empty input gives
    empty output. Very long texts are indexed and compared in overlapping chunks.
    """
    if batches < 1:
        raise ValueError("batches must be positive")
    folder = ScratchFolder(docs.sparkSession, "suffixes")
    index = SuffixIndex(docs.sparkSession, folder.path, total_bytes(docs), min_length)
    for batch in range(batches):
        index.add(
            str(batch),
            docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch),
        )
    result = remove_indexed_repeats(docs, index)
    folder.drop()
    return result


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like ``remove_repeated_strings``, but use a persistent index. ``docs`` must be all the rows added to it."""
    matches_df = index.findings()
    texts_df = docs.select(text_bytes().alias("text"), *document_key())
    ambiguous_df = texts_df.join(
        aggregate_marks(matches_df.filter("disputed")), ["doc", "version"]
    ).select(*texts_df.columns, "marks")
    blocks = BlockStore(ambiguous_df, partial(_chunk_ambiguous_spans, index.min_length))
    counts_df = blocks.inquire(
        partial(_filter_candidate_windows, index.min_length),
        ShardHandler(_HEAD, np.dtype(bool), _is_duplicate),
        _LEFT,
    )
    candidate_counts = ScratchTable(counts_df, windows=F.sum("windows"))
    num_passes = math.ceil(
        (candidate_counts.totals["windows"] or 0)
        * _WINDOW.itemsize
        / max(index.expected_bytes, blocks.keys, 1)
    )
    handler = ShardHandler(_WINDOW, np.dtype(bool), _is_duplicate)
    candidate_blocks_df = candidate_counts.rows.filter("windows > 0")
    boundary_dfs = [
        written(
            blocks.inquire(
                partial(
                    _mark_duplicate_windows, index.min_length, pass_index, num_passes
                ),
                handler,
                MARKS_SCHEMA,
                candidate_blocks_df,
            )
        )
        for pass_index in range(num_passes)
    ]
    blocks.drop()
    marks_df = aggregate_marks(
        reduce(
            DataFrame.union,
            boundary_dfs,
            matches_df.filter("NOT disputed").drop("disputed"),
        )
    )
    return apply_marks(
        docs,
        marks_df,
        _remove_marked_bytes,
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary",
    )


def _chunk_ambiguous_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[Arrays, int]]:
    """Yield the ambiguous spans, splitting long ones into overlapping chunks that cover each window exactly once."""
    for texts, doc_keys, versions, marks in text_batches(batches):
        runs = texts.runs(marks_to_mask(marks, texts.bounds))
        chunk_counts = (runs.ends - runs.starts - length) // _EXCERPT_WINDOWS + 1
        starts = np.repeat(
            runs.starts, chunk_counts
        ) + _EXCERPT_WINDOWS * concat_ranges(0, chunk_counts)
        ends = np.minimum(
            starts + _EXCERPT_WINDOWS + length - 1, np.repeat(runs.ends, chunk_counts)
        )
        text_indices = np.repeat(runs.owners(), chunk_counts)
        locations = {
            "doc": doc_keys[text_indices],
            "version": versions[text_indices],
            "start": starts - texts.bounds[text_indices],
        }
        for indices in np.split(
            np.arange(len(starts)), run_starts(starts // _EXCERPT_WINDOWS)[1:]
        ):
            data, bounds = texts.excerpts(starts[indices], ends[indices])
            yield {
                "data": data,
                "length": np.diff(bounds),
                **{name: locations[name][indices] for name in locations},
            }, len(data)


def _filter_candidate_windows(length: int, block: Block) -> LookupGenerator:
    """Save as ``left`` the windows whose sampled suffix shares a prefix of five sixths of a window with another."""
    arrays = block.load()
    prefix_length = max(length - length // 6, MIN_MATCH_LENGTH)
    chunks = Texts(arrays["data"], lengths_to_bounds(arrays["length"]))
    starts = window_starts(chunks.bounds, length)
    minimizers = select_minimizers(chunks.data, length - prefix_length + 1)[starts]
    first_indices = run_starts(minimizers)
    groups = HashGroups(
        reduce_sliding_windows(
            mix_hash(sliding_uint64(chunks.data)), prefix_length, chain, reached=8
        )[minimizers[first_indices]]
    )
    in_other_block = yield LookupRequest(groups.keys)

    is_candidate = np.repeat(
        groups.spread(in_other_block | (groups.sizes > 1)),
        np.diff(first_indices, append=len(starts)),
    )
    chunk_indices, span_starts, span_ends = windows_to_spans(
        starts[is_candidate], length, chunks.bounds
    )
    data = chunks.excerpts(
        chunks.bounds[chunk_indices] + span_starts,
        chunks.bounds[chunk_indices] + span_ends,
    ).data
    key_columns = {name: arrays[name][chunk_indices] for name in ("doc", "version")}
    block.save(
        "left",
        data=data,
        length=span_ends - span_starts,
        start=arrays["start"][chunk_indices] + span_starts,
        **key_columns,
    )
    yield [block.number], [len(data) - (length - 1) * len(chunk_indices)]


def _mark_duplicate_windows(
    length: int, turn: int, turns: int, block: Block
) -> LookupGenerator:
    """Mark the duplicates among the candidate windows that hash to pass ``turn`` of ``turns``."""
    arrays = block.load("left")
    bounds = lengths_to_bounds(arrays["length"])
    starts, ngram_hashes = window_starts(bounds, length), mix_hash(
        sliding_uint64(arrays["data"])
    )
    checksums = reduce_sliding_windows(
        mix_hash(ngram_hashes), length, chain, reached=8
    ).astype(np.uint32)
    starts = starts[checksums[starts] % turns == turn]
    groups = HashGroups(
        reduce_sliding_windows(ngram_hashes, length, chain, reached=8)[starts],
        checksums[starts],
    )
    in_other_block = yield LookupRequest(
        groups.keys, lambda: {"check": checksums[starts[groups.firsts]]}
    )

    chunk_indices, *span = windows_to_spans(
        starts[groups.spread(in_other_block | (groups.sizes > 1))], length, bounds
    )
    yield arrays["doc"][chunk_indices], arrays["version"][chunk_indices], *(
        offset + arrays["start"][chunk_indices] for offset in span
    )


def _is_duplicate(_: int, questions: np.ndarray) -> np.ndarray:
    groups = HashGroups(*(questions[name] for name in questions.dtype.names))
    return groups.spread(groups.sizes > 1)


def _remove_marked_bytes(texts: Texts, marks: np.ndarray) -> tuple:
    is_removed = marks_to_mask(marks, texts.bounds)
    return (
        np.diff(texts.bounds),
        texts.tally(is_removed),
        mask_to_span_lists(is_removed, texts.bounds),
        kept_bytes(texts, ~is_removed),
    )
