"""Substring deduplication: remove passages that occur in an earlier document, using level-wise window doubling.

A window of words can only occur in two documents if both of its halves do. Short windows are therefore counted first,
and a window of twice the length becomes a candidate at the next level only if both halves are shared. This repeats
until every candidate is either pruned, or reaches the target length and is attributed to its earliest document.

The lower levels are only filters, so a hash collision there just keeps an extra candidate. Words are represented by
64-bit hashes, and the final level compares two hashes over those, so false matches require a word hash collision.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import (
    HashGroups,
    spans_to_mask,
    mix_hash,
    segment_sums,
    rolling_hashes,
    window_starts,
)
from tablemill.llm.blocks import (
    Block,
    LookupGenerator,
    ShardHandler,
    LookupRequest,
    load_word_hashes,
    build_word_blocks,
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
from tablemill.llm.texts import Texts, is_space, spread, text_bytes
from tablemill.llm.workers import in_small_batches
from tablemill.scratch import ScratchTable
from tablemill.sources.tables import table_from_rows

_KEY_DTYPE = np.dtype([("key", "u8")])
_OCCURRENCE_DTYPE = np.dtype([("key", "u8"), ("check", "u8"), ("doc", "i8")])


@in_small_batches
def remove_repeated_passages(
    docs: DataFrame, window: int = 13, first_length: int = 4
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (word offsets) and ``kept_text`` (the rest, space-joined).

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id. All
    windows are evaluated against the original input. Doubling starts at ``first_length`` words, which affects only
    performance.

    Null or empty texts have no words. Duplicates within a document, or between rows with the same id, are kept. Rows
    with a null id have nothing removed and cause no removals elsewhere. Existing columns are preserved unless an output
    column has the same name. Empty input gives empty output. A very long text is processed unsplit in its own block,
    which takes about 120 bytes of memory per word.
    """
    if min(window, first_length) < 1:
        raise ValueError("window and first_length must be positive")
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    blocks = build_word_blocks(
        spread(docs_with_id.select(text_bytes().alias("text"), *document_key()))
    )
    length = min(first_length, window)
    is_first_level = True
    active_blocks = blocks.numbers
    marks = table_from_rows(docs.sparkSession, [], MARKS_SCHEMA)
    num_candidates = blocks.keys
    while num_candidates and length < window:
        next_length = min(2 * length, window)
        extend_fn = partial(_extend_candidates, length, next_length, is_first_level)
        handler = ShardHandler(_KEY_DTYPE, np.dtype(bool), _occurs_in_multiple_docs)
        level_counts = ScratchTable(
            blocks.inquire(extend_fn, handler, "block long, left long", active_blocks),
            left=F.sum("left"),
        )
        length = next_length
        is_first_level = False
        active_blocks = level_counts.rows.filter("left > 0")
        num_candidates = level_counts.totals["left"]
    if num_candidates:
        handler = ShardHandler(
            _OCCURRENCE_DTYPE, np.dtype(bool), _occurs_in_earlier_doc
        )
        marks = blocks.inquire(
            partial(_mark_duplicate_windows, window, is_first_level),
            handler,
            MARKS_SCHEMA,
            active_blocks,
        )
    aggregated_marks = aggregate_marks(marks)
    blocks.drop()
    deduplicated_df = apply_marks(
        docs,
        aggregated_marks,
        _remove_marked_words,
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text binary",
    )
    return deduplicated_df.withColumn("kept_text", F.col("kept_text").cast("string"))


def _get_candidate_starts(
    block: Block, bounds: np.ndarray, length: int, first: bool
) -> np.ndarray:
    return (
        window_starts(bounds, length)
        if first
        else np.flatnonzero(block.load(f"length{length}")["candidates"])
    )


def _extend_candidates(
    length: int, longer: int, first: bool, block: Block
) -> LookupGenerator:
    """Save the next level's candidates: windows of ``longer`` words whose halves both occur in multiple documents."""
    word_hashes, bounds, columns = load_word_hashes(block)
    starts = _get_candidate_starts(block, bounds, length, first)
    groups = HashGroups(rolling_hashes(word_hashes, length)[starts])
    shared_across_blocks = yield LookupRequest(groups.keys)

    doc_ids = np.repeat(columns["doc"], np.diff(bounds))[starts]
    shared_within_block = groups.reduce(np.minimum, doc_ids) < groups.reduce(
        np.maximum, doc_ids
    )
    is_shared, is_candidate = np.zeros((2, len(word_hashes)), bool)
    is_shared[starts] = groups.spread(shared_across_blocks | shared_within_block)
    next_starts = window_starts(bounds, longer)
    is_candidate[next_starts] = (
        is_shared[next_starts] & is_shared[next_starts + longer - length]
    )
    block.save(f"length{longer}", candidates=is_candidate)
    yield [block.number], [np.count_nonzero(is_candidate)]


def _occurs_in_multiple_docs(_: int, questions: np.ndarray) -> np.ndarray:
    groups = HashGroups(questions["key"])
    return groups.spread(groups.sizes > 1)


def _mark_duplicate_windows(window: int, first: bool, block: Block) -> LookupGenerator:
    """Mark the candidate windows that also occur in a document with a smaller id."""
    word_hashes, bounds, columns = load_word_hashes(block)
    starts = _get_candidate_starts(block, bounds, window, first)
    keys = rolling_hashes(word_hashes, window)[starts]
    check_hashes = rolling_hashes(mix_hash(word_hashes), window)[starts]
    groups = HashGroups(keys, check_hashes)
    doc_ids = np.repeat(columns["doc"], np.diff(bounds))[starts]
    min_doc_ids = groups.reduce(np.minimum, doc_ids)
    has_earlier_doc = yield LookupRequest(
        groups.keys, lambda: {"check": check_hashes[groups.firsts], "doc": min_doc_ids}
    )

    is_duplicate = groups.spread(has_earlier_doc) | (
        doc_ids > groups.spread(min_doc_ids)
    )
    doc_indices, *span_columns = windows_to_spans(starts[is_duplicate], window, bounds)
    yield columns["doc"][doc_indices], columns["version"][doc_indices], *span_columns


def _occurs_in_earlier_doc(_: int, questions: np.ndarray) -> np.ndarray:
    groups = HashGroups(questions["key"], questions["check"])
    return groups.spread(groups.reduce(np.minimum, questions["doc"])) < questions["doc"]


def _remove_marked_words(texts: Texts, marks: np.ndarray) -> tuple:
    words = texts.words()
    is_removed = marks_to_mask(marks, words.bounds)
    doc_indices = words.owners()[~is_removed]
    # Keep one whitespace byte, normalised to a space, after every remaining word except the last in its text.
    has_next_word = doc_indices == np.append(doc_indices[1:], -1)
    keep_mask = spans_to_mask(
        len(texts.data),
        words.starts[~is_removed],
        words.ends[~is_removed] + has_next_word,
    )
    normalized = Texts(
        np.where(is_space(texts.data), np.uint8(ord(" ")), texts.data), texts.bounds
    )
    return (
        words.counts(),
        segment_sums(is_removed, words.bounds),
        mask_to_span_lists(is_removed, words.bounds),
        kept_bytes(normalized, keep_mask),
    )
