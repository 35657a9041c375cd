"""Token counting with a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of the corpus's most frequent pre-tokens. The second is
a per-worker cache, which calls the tokenizer on a miss. Rows are never keyed by pre-token. Both tiers compare the bytes
on a hit, so hash collisions cannot affect the counts.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablemill.llm.arrays import factorize_rows, segment_sums
from tablemill.llm.texts import Texts, annotate, spread, text_batches, text_bytes
from tablemill.llm.tokenizing import (
    Encoder,
    PretokenCache,
    StringIndex,
    iter_distinct_pretokens,
    read_tokenizer,
)
from tablemill.llm.workers import WorkerSingleton, summarize

# Longer pre-tokens are left to the per-worker caches, which bounds the size of a summary.
_MAX_FREQUENT_PRETOKEN_BYTES = 64


class FrequentPretokens(NamedTuple):
    """Frequent pre-tokens with their hashes and token counts."""

    pretokens: pa.Array
    hashes: np.ndarray
    lengths: np.ndarray


def find_frequent_pretokens(
    docs: DataFrame, tokenizer_path: str, size: int = 1 << 16
) -> FrequentPretokens:
    """Find at most ``size`` frequent pre-tokens using Misra-Gries summaries of all texts.

    The result includes every pre-token of up to 64 bytes whose relative frequency exceeds ``1 / size``.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    encoder = WorkerSingleton(docs.sparkSession, Encoder, *tokenizer)

    def summarize_partition(batches: Iterable[pa.RecordBatch]) -> pa.Table:
        count_tables = [
            _build_count_table(
                np.zeros(0, np.uint64),
                np.zeros(0, np.int64),
                pa.array([], pa.large_binary()),
            )
        ]
        for (texts,) in text_batches(batches):
            for strings, hashes, codes in iter_distinct_pretokens(
                texts, encoder.get().pretokens(texts)
            ):
                is_short = (
                    pc.binary_length(strings).to_numpy() <= _MAX_FREQUENT_PRETOKEN_BYTES
                )
                count_tables.append(
                    _build_count_table(hashes, np.bincount(codes), strings).filter(
                        is_short
                    )
                )
                if sum(map(len, count_tables)) > 8 * size:
                    count_tables = [_merge_heavy_hitters(count_tables, size)]
        return _merge_heavy_hitters(count_tables, size)

    frequent = summarize(
        spread(docs.select(text_bytes().alias("text"))),
        summarize_partition,
        lambda *pair: _merge_heavy_hitters(pair, size),
    )
    pretokens = frequent["pretoken"].combine_chunks()
    _, lengths = Encoder(*tokenizer).encode(Texts.of(pretokens))
    return FrequentPretokens(
        pretokens, frequent["hash"].to_numpy(), lengths.astype(np.uint16)
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, frequent: FrequentPretokens | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the token count of the whole text with no special tokens added.

    ``frequent`` affects only performance, never the counts. Reuse the table from an earlier corpus with the same
    tokenizer to skip the pass that computes it.

    Each row is counted independently, regardless of its id or any duplicates. Null or empty text gives 0 for both
    columns. Other columns are preserved unless a new column has the same name. Empty input gives empty output. Very
    long texts are looked up in chunks, unless the tokenizer's pre-tokenization is unknown and it needs the whole text.
    """
    frequent = frequent or find_frequent_pretokens(docs, tokenizer_path)
    tiers = WorkerSingleton(
        docs.sparkSession,
        _build_cache_tiers,
        *frequent,
        *read_tokenizer(tokenizer_path)
    )

    def count_batch(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        index, frequent_lengths, cache = tiers.get()
        pretokens = cache.encoder.pretokens(texts)
        chunks = []
        for strings, hashes, codes in iter_distinct_pretokens(texts, pretokens):
            entries = index.find(strings, hashes)
            lengths = frequent_lengths[entries]
            misses = np.flatnonzero(entries < 0)
            lengths[misses] = cache.lengths(strings.take(misses), hashes[misses])
            chunks.append(lengths[codes])
        return np.diff(texts.bounds), segment_sums(
            np.concatenate(chunks), pretokens.bounds
        )

    return annotate(spread(docs), count_batch, "n_bytes long, n_tokens long")


def _build_cache_tiers(
    pretokens: pa.Array, hashes: np.ndarray, lengths: np.ndarray, *tokenizer
) -> tuple[StringIndex, np.ndarray, PretokenCache]:
    index = StringIndex(len(hashes))
    index.add(pretokens, hashes)
    # Append a sentinel length for lookup misses, which have index -1.
    return index, np.append(lengths, 0).astype(np.int32), PretokenCache(*tokenizer)


def _build_count_table(
    hashes: np.ndarray, counts: np.ndarray, pretokens: pa.Array
) -> pa.Table:
    return pa.table({"hash": hashes, "count": counts, "pretoken": pretokens})


def _merge_heavy_hitters(count_tables: Iterable[pa.Table], size: int) -> pa.Table:
    """Merge Misra-Gries summaries: sum the counts by hash, then decrement all so at most ``size`` stay positive."""
    combined = pa.concat_tables(count_tables)
    hashes = combined["hash"].to_numpy()
    codes, first_indices = factorize_rows(hashes)
    counts = np.bincount(codes, combined["count"].to_numpy()).astype(np.int64)
    if len(counts) > size:
        counts -= np.partition(counts, -size - 1)[-size - 1]
    top_indices = first_indices[counts > 0]
    return _build_count_table(
        hashes[top_indices], counts[counts > 0], combined["pretoken"].take(top_indices)
    )
