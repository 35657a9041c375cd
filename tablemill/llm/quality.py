"""Quality filtering using heuristic rules and the likelihood ratio of hashed n-grams.

Two multinomials over the same hash buckets are estimated in one pass: one from trusted documents and one from the full
raw corpus. A document's score is the mean log ratio of its n-grams. Text that resembles the trusted set scores near or
above zero, while text whose n-grams occur only in the raw corpus scores far below zero.

The features are word unigrams, word bigrams and word-shape bigrams. A word's shape is the character class of its first
and last byte. There are few distinct shapes, so their counts are reliable even when the trusted set is small.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.arrays import (
    combine_hashes,
    spans_to_mask,
    mix_hash,
    factorize_rows,
    segment_sums,
    iter_chunk_slices,
    rolling_hashes,
)
from tablemill.llm.texts import (
    Spans,
    Texts,
    annotate,
    is_continuation_byte,
    spread,
    text_batches,
    text_bytes,
)
from tablemill.llm.workers import in_small_batches, summarize
from tablemill.scratch import written

SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one class. Other bytes map to themselves.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint32)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_SHAPE_TABLE[_first : _last + 1] = _first

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"
_REPEAT_WINDOW = 5


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = 18,
    max_trusted: int = 200_000,
    prior: float = 1.0,
) -> np.ndarray:
    """Return the log ratio of trusted to raw probability for each of ``2 ** bucket_bits`` hash buckets.

    The raw multinomial is estimated from all of ``docs``, and the trusted one from documents whose ``doc_id`` is in
    ``trusted_ids``. At most ``max_trusted`` ids are used, sampled by hash, which bounds the broadcast size. Raw counts
    are scaled to the size of the trusted set and both are smoothed with ``prior`` pseudocounts per bucket, so buckets
    with little evidence stay near 0. If there is no trusted text, all log ratios are 0.
    """
    sampled_ids = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    flagged_docs = spread(docs.select(text_bytes().alias("text"), "doc_id")).join(
        F.broadcast(sampled_ids.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2 << bucket_bits, np.int64)
        for texts, is_trusted in text_batches(batches):
            words = texts.words()
            bucket_offsets = np.repeat(
                is_trusted.astype(np.int64) << bucket_bits, words.counts()
            )
            for chunk, buckets in _iter_ngram_buckets(
                texts, words, texts.hashes(words), bucket_bits
            ):
                counts += np.bincount(
                    (buckets + bucket_offsets[chunk]).ravel(), minlength=len(counts)
                )
        return counts

    training_rows = flagged_docs.select(
        "text", F.col("trusted").isNotNull().alias("trusted")
    )
    untrusted_counts, trusted_counts = summarize(
        training_rows, count_ngrams, np.add
    ).reshape(2, -1)
    raw_counts = untrusted_counts + trusted_counts
    return np.log(
        (trusted_counts + prior)
        / (raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1)) + prior)
    )


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = math.log(0.6),
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics, a ``score``, and the ``base_failed`` and ``kept`` flags to each document.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``SYMBOLS``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in five-word windows
    that occur more than once in the text). A document fails the base rules if it has too few words or too many repeated
    words. It is kept if it passes them and scores at least ``min_score``: by default, if its typical n-gram is at least
    0.6 times as likely in trusted text as in the corpus.

    Rows are processed independently, regardless of ids or duplicates. Null or empty text gets 0 for all metrics and the
    score. Other columns are preserved unless a new column has the same name. Empty input produces empty output. Very
    long texts are scored in chunks; detecting repeats at any distance takes about 90 bytes of memory per word.
    """
    bucket_bits = (len(log_ratios) - 1).bit_length()
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: Texts) -> tuple[np.ndarray, ...]:
        words = texts.words()
        hashes = texts.hashes(words)
        chunks = _iter_ngram_buckets(texts, words, hashes, bucket_bits)
        score_sums = segment_sums(
            np.concatenate(
                [broadcast_ratios.value[buckets].mean(axis=0) for _, buckets in chunks]
            ),
            words.bounds,
        )
        return (
            words.counts(),
            segment_sums(words.ends - words.starts, words.bounds)
            - texts.tally(is_continuation_byte(texts.data)),
            texts.tally(_IS_SYMBOL[texts.data]),
            _count_duplicate_lines(texts, words),
            _count_repeated_words(words, hashes),
            score_sums / np.maximum(words.counts(), 1),
        )

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_docs = annotate(spread(docs), compute_metrics, _METRICS_SCHEMA)
    return scored_docs.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


@in_small_batches
def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, **limits: float
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality`` with the given ``limits``, with only their original columns.

    The result is materialized eagerly, so Python workers receive a few MB per batch regardless of which job reads it.
    """
    wrapped = docs.select(
        "text", F.struct(*map(column, docs.columns)).alias("document")
    )
    return written(
        evaluate_quality(wrapped, log_ratios, **limits)
        .filter("kept")
        .select("document.*")
    )


def _iter_ngram_buckets(
    texts: Texts, words: Spans, hashes: np.ndarray, bucket_bits: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of the words, each with three rows of hash buckets: unigrams, bigrams and word-shape bigrams."""
    shapes = (_BYTE_SHAPE_TABLE[texts.data[words.starts]] << 8) | _BYTE_SHAPE_TABLE[
        texts.data[words.ends - 1]
    ]
    has_predecessor = np.ones(len(hashes) + 1, bool)
    has_predecessor[words.bounds] = False
    for chunk in iter_chunk_slices(len(hashes)):
        positions = np.arange(*chunk.indices(len(hashes)))
        prev_hashes, prev_shapes = (
            values[positions - 1] * has_predecessor[positions]
            for values in (hashes, shapes)
        )
        shape_bigrams = (prev_shapes << 16) | shapes[chunk]
        ngrams = np.stack(
            [
                hashes[chunk],
                combine_hashes(prev_hashes, hashes[chunk]),
                mix_hash(shape_bigrams),
            ]
        )
        yield chunk, (ngrams >> (64 - bucket_bits)).view(np.int64)


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    is_duplicate = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate[
        factorize_rows(combine_hashes(lines.owners(), texts.hashes(lines)))[1]
    ] = False
    return segment_sums(is_duplicate, lines.bounds)


def _count_repeated_words(words: Spans, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    window_ids, _ = factorize_rows(
        (rolling_hashes(hashes, _REPEAT_WINDOW) + words.owners().view(np.uint64))[
            starts
        ]
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return segment_sums(
        spans_to_mask(len(hashes), repeat_starts, repeat_starts + _REPEAT_WINDOW),
        words.bounds,
    )
