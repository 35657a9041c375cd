"""Pack tokenized documents into fixed-length training sequences.

Documents are split into full-window chunks and one shorter remainder. Spark builds a histogram of chunk lengths,
``packing_plan`` turns it into packing patterns, and each chunk's sequence and offset are derived from its rank among
chunks of the same length. Patterns that would need too much padding are instead concatenated and split at window
boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import constant_array
from tablemill.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums
from tablemill.llm.packing_plan import Pattern, plan_sequences
from tablemill.llm.texts import (
    Texts,
    select_texts_with_id_flag,
    restore_nullable_ids,
    text_batches,
)
from tablemill.llm.tokenizing import PretokenCache, read_tokenizer
from tablemill.llm.workers import WorkerSingleton, in_small_batches
from tablemill.scratch import written
from tablemill.session import get_shuffle_partitions

_ID_BYTES = 4
_LANES_PER_TASK = 4
# Chunks of the same length are distributed round-robin over this many buckets to keep duplicate documents far apart.
_HANDS = 8


@in_small_batches
def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    payload: Mapping[str, Column] | None = None,
    **options: float,
) -> DataFrame:
    """Tokenize, chunk and pack documents, returning one row per chunk.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` and those added by ``pack_chunks``.
    ``end_id`` is appended to each document's token ids, and every token belongs to exactly one chunk. ``ids`` holds
    them as little-endian 32-bit integers. See ``pack_chunks`` for ``payload`` and ``options``.

    Every row is packed, including duplicates and rows without an id. A null or empty text yields a chunk containing
    only ``end_id``. A very long text is tokenized in parts. Other columns are ignored, and empty input returns no rows.
    """
    return pack_chunks(
        chunk_documents(docs, tokenizer_path, end_id, window),
        window,
        payload=payload,
        **options,
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document and split it into full-window chunks and one shorter remainder."""
    worker_cache = WorkerSingleton(
        docs.sparkSession, PretokenCache, *read_tokenizer(tokenizer_path)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, doc_ids, has_id in text_batches(batches):
            cache = worker_cache.get()
            pretokens = cache.encoder.pretokens(texts)
            ids, lengths = cache.ids(texts, pretokens)
            token_counts = segment_sums(lengths, pretokens.bounds)
            ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                "<u4", copy=False
            )
            chunk_counts = token_counts // window + 1
            starts = window * concat_ranges(0, chunk_counts)
            doc_tokens = np.repeat(token_counts + 1, chunk_counts)
            chunk_lengths = np.minimum(doc_tokens - starts, window)
            byte_bounds = _ID_BYTES * lengths_to_bounds(chunk_lengths)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(doc_ids, chunk_counts),
                    "named": np.repeat(has_id, chunk_counts),
                    "start": starts,
                    "length": chunk_lengths,
                    "doc_tokens": doc_tokens,
                    "ids": Texts(ids.view(np.uint8), byte_bounds)
                    .to_arrow()
                    .cast(pa.binary()),
                }
            )

    schema = "doc_id long, named boolean, start long, length long, doc_tokens long, ids binary"
    return restore_nullable_ids(
        select_texts_with_id_flag(docs).mapInArrow(chunk_batches, schema)
    )


def pack_chunks(
    chunks: DataFrame,
    window: int,
    depth: int = 3,
    sizes: int = 256,
    max_padding: float = 0.015,
    payload: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``copy`` to chunks that have ``start`` and ``length`` columns.

    Sequence ids are consecutive from 0, and ``copy`` numbers duplicate chunks from 0. See ``plan_least_squares`` for
    ``depth`` and ``sizes``. In every sequence but the last, padding is at most the fraction ``max_padding`` of the
    window; to achieve this, a chunk may be split in two, along with its ``ids`` if present. A value of 1 disables
    splitting. ``payload`` maps column names to expressions over ``ids`` that replace it, for callers that do not need
    the full token ids. The layout is independent of row order and partitioning.
    """
    materialized = written(chunks.withColumn("_draw", F.xxhash64("*")))
    length = F.col("length").cast("int")
    histogram = _counts(materialized, length, window + 1)
    layout = _Layout.of(plan_sequences(histogram, depth, sizes), window, max_padding)

    # Salt frequent lengths into several independently ranked lanes to avoid hot keys.
    chunks_per_lane = (
        histogram.sum()
        // (_LANES_PER_TASK * get_shuffle_partitions(chunks.sparkSession))
        + 1
    )
    lanes_per_length = -(-histogram // chunks_per_lane)
    first_lane, num_lanes = (
        _array_lookup(values, length)
        for values in (lengths_to_bounds(lanes_per_length), lanes_per_length)
    )
    salted = materialized.withColumn("_lane", first_lane + F.pmod("_draw", num_lanes))
    lane_starts = lengths_to_bounds(
        _counts(salted, F.col("_lane"), lanes_per_length.sum())
    )
    if payload is not None:
        may_be_split = (
            _array_lookup(np.isin(np.arange(window + 1), layout.cut_lengths), length)
            > 0
        )
        salted = salted.withColumns(
            {**payload, "ids": F.when(may_be_split, F.col("ids"))}
        )

    lane_window = Window.partitionBy("_lane").orderBy("_draw")
    ranked = salted.withColumns(
        {"_rank": F.row_number().over(lane_window), "copy": F.rank().over(lane_window)}
    )
    positioned = layout.with_positions(
        ranked, _array_lookup(lane_starts, F.col("_lane")) + F.col("_rank") - 1
    )
    packed = _split_at_window_boundaries(
        positioned.withColumn("copy", F.col("_rank") - F.col("copy")), window
    )
    if payload is not None:
        payload_cols = {
            name: F.when(F.isnull("ids"), F.col(name)).otherwise(value)
            for name, value in payload.items()
        }
        packed = packed.withColumns(payload_cols).drop("ids")
    output_cols = [
        name for name in (*chunks.columns, *(payload or ())) if name in packed.columns
    ]
    return packed.select(*output_cols, "sequence_id", "offset", "copy")


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, padded ``ids``, and its chunks' ``doc_ids`` and ``lengths``.

    A sequence is padded to the window size unless its length is a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("used")
    )
    pad_length = (
        F.when(F.bit_count("used") == 1, 0)
        .otherwise(window - F.col("used"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


class _Layout(NamedTuple):
    """Maps chunks to global token positions across all sequences.

    With all chunks sorted by length, each run of chunks is assigned round-robin to the repetitions of one pattern.
    For each run, ``repeats`` holds the number of repetitions, ``origins`` the first position, and ``strides`` the
    distance between repetitions.
    """

    length_starts: np.ndarray
    run_starts: np.ndarray
    origins: np.ndarray
    strides: np.ndarray
    repeats: np.ndarray
    cut_lengths: np.ndarray

    @classmethod
    def of(
        cls, plan: list[tuple[Pattern, int]], window: int, max_padding: float
    ) -> "_Layout":
        def exceeds_max_padding(entry: tuple[Pattern, int]) -> bool:
            return window - sum(entry[0]) > max_padding * window

        runs, origin = [], 0
        for entry in sorted(plan, key=exceeds_max_padding):
            pattern, repeats = entry
            stride = sum(pattern) if exceeds_max_padding(entry) else window
            offset = 0
            for length, count in Counter(pattern).items():
                runs.append((length, origin + offset, stride, repeats, count * repeats))
                offset += count * length
            origin += stride * repeats
        lengths, origins, strides, repeats, chunk_counts = (
            np.array(sorted(runs), np.int64).reshape(-1, 5).T
        )
        run_starts = lengths_to_bounds(chunk_counts)
        length_starts = run_starts[np.searchsorted(lengths, np.arange(window + 2))]
        return cls(
            length_starts,
            run_starts,
            origins,
            strides,
            repeats,
            lengths[strides < window],
        )

    def with_positions(self, chunks: DataFrame, global_rank: Column) -> DataFrame:
        """Add each chunk's ``_position``, given its zero-based ``global_rank`` among all chunks sorted by length."""
        length, first_rank, count, local_rank, run = map(
            F.col, ["length", "_first", "_count", "_turn", "_run"]
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            return F.when(
                _array_lookup(self.run_starts, index + step) <= F.col("_dealt"),
                index + step,
            ).otherwise(index)

        bucket = local_rank % _HANDS
        repeats = _array_lookup(self.repeats, run)
        bucket_start = (
            first_rank
            + bucket * _int_div(count, _HANDS)
            + F.least(bucket, count % _HANDS)
        )
        search_steps = F.lit(
            [2**bit for bit in reversed(range(len(self.run_starts).bit_length()))]
        )
        base_position = _array_lookup(
            self.origins, run
        ) + local_rank % repeats * _array_lookup(self.strides, run)
        return (
            chunks.withColumn("_first", _array_lookup(self.length_starts, length))
            .withColumns(
                {
                    "_count": _array_lookup(self.length_starts, length + 1)
                    - first_rank,
                    "_turn": global_rank - first_rank,
                }
            )
            .withColumn("_dealt", bucket_start + _int_div(local_rank, _HANDS))
            .withColumn("_run", F.aggregate(search_steps, F.lit(0), binary_search_step))
            .withColumn("_turn", F.col("_dealt") - _array_lookup(self.run_starts, run))
            .withColumn(
                "_position", base_position + _int_div(local_rank, repeats) * length
            )
        )


def _counts(df: DataFrame, bin_index: Column, num_bins: int) -> np.ndarray:
    counts_table = df.groupBy(bin_index.alias("number")).count().toArrow()
    counts = np.zeros(num_bins, np.int64)
    counts[counts_table["number"].to_numpy()] = counts_table["count"].to_numpy()
    return counts


def _array_lookup(values: np.ndarray, index: Column) -> Column:
    return F.get(
        constant_array(values.astype(np.int64).tolist(), "long"), index.cast("int")
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _split_at_window_boundaries(chunks: DataFrame, window: int) -> DataFrame:
    """Derive ``sequence_id`` and ``offset`` from ``_position``, moving any overflow to the next sequence's start."""
    capacity = window - F.col("_position") % window
    split_offset = F.col("_skipped")
    split_offsets = F.when(
        F.col("length") > capacity, F.array(F.lit(0), capacity)
    ).otherwise(F.array(F.lit(0)))
    length = F.when(split_offset == 0, F.least("length", capacity)).otherwise(
        F.col("length") - split_offset
    )
    position = F.col("_position") + split_offset
    split_cols = {
        "start": F.col("start") + split_offset,
        "length": length,
        "offset": position % window,
    }
    if "ids" in chunks.columns:
        split_cols["ids"] = F.substring(
            "ids",
            (_ID_BYTES * split_offset + 1).cast("int"),
            (_ID_BYTES * length).cast("int"),
        )
    exploded = chunks.withColumn("_skipped", F.explode(split_offsets))
    return exploded.withColumns(
        {**split_cols, "sequence_id": _int_div(position, window)}
    )
