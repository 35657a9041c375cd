"""Utilities for passing documents to NumPy as small batches of UTF-8 bytes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablemill.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    run_starts,
    span_hashes,
    window_starts,
)
from tablemill.llm.workers import release_memory
from tablemill.session import estimate_size_bytes
from tablemill.sources.tables import as_struct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# This batch size keeps NumPy's intermediate arrays close to the size of the CPU cache.
_BATCH_BYTES = 1 << 20
# Spark's minimum file split size, which leaves most cores idle on a small corpus.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 512 << 10


class Spans(NamedTuple):
    """Byte ranges within a batch. The spans of text ``i`` have indices ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each span belongs to."""
        return bounds_to_segment_ids(self.bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive spans within one text."""
        return window_starts(self.bounds, length)


class Texts(NamedTuple):
    """Whole texts concatenated into one byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def strings(self) -> list[str]:
        """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
        content = self.data.tobytes()
        bounds = self.bounds.tolist()
        return [
            content[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each ``data[start:end]`` as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_bounds(ends - starts),
        )

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper * np.uint8(0x20)), self.bounds)

    def runs(self, labels: np.ndarray) -> Spans:
        """Return the maximal runs of bytes with the same label within each text, skipping bytes labelled 0."""
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = labels[1:] != labels[:-1]
        is_boundary[self.bounds] = True
        in_run = labels.astype(bool, copy=False)
        starts = np.flatnonzero(is_boundary[:-1] & in_run)
        return Spans(
            starts,
            np.flatnonzero(is_boundary[1:] & in_run) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs(~is_space(self.data))

    def portions(self, mask: np.ndarray, overlap: int = 0) -> Iterator[Spans]:
        """Yield the runs selected by ``mask`` in batch-sized chunks, each repeating the previous ``overlap`` runs."""
        low = 0
        starts = np.zeros(0, np.int64)
        ends = np.zeros(0, np.int64)
        while low < len(mask):
            high = low + _BATCH_BYTES
            if (
                high + _BATCH_BYTES // 2 >= len(mask)
                or mask[high := high + int(mask[high:].argmin())]
            ):
                high = len(mask)
            runs = Texts(
                self.data[low:high], np.clip(self.bounds, low, high) - low
            ).runs(mask[low:high])
            carryover = slice(max(len(starts) - overlap, 0), None)
            starts = np.append(starts[carryover], runs.starts + low)
            ends = np.append(ends[carryover], runs.ends + low)
            yield Spans(starts, ends, np.searchsorted(starts, self.bounds))
            low = high

    def spellings(self, spans: Spans) -> pa.Array:
        """Return the bytes of each span as an Arrow array. The spans must be sorted and must not overlap."""
        offsets = np.append(np.column_stack([spans.starts, spans.ends]), len(self.data))
        return (
            Texts(self.data, offsets).to_arrow().take(np.arange(0, len(offsets) - 1, 2))
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return span_hashes(self.data, spans.starts, spans.ends)

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return (
        docs.select(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small for Spark to split across the cores. Larger ones are left unchanged."""
    size = estimate_size_bytes(docs)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if 2 * _MIN_BYTES_PER_TASK <= size < cores * _MIN_SPLIT_BYTES // 2:
        return docs.repartition(min(cores, size // _MIN_BYTES_PER_TASK))
    return docs


def select_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Select ``text`` as bytes and ``doc_id``, dropping rows with a null id.

    Each partition is sorted deterministically, so a retried task combines the same rows.
    """
    df = docs.select(
        text_bytes().alias("text"), F.col("doc_id").cast("long").alias("doc_id")
    )
    return spread(df.where(F.col("doc_id").isNotNull())).sortWithinPartitions(
        "doc_id", "text"
    )


def select_texts_with_id_flag(docs: DataFrame) -> DataFrame:
    """Select ``text`` as bytes and ``doc_id`` for all rows. NumPy has no nulls, so ``named`` flags non-null ids."""
    doc_id = F.col("doc_id").cast("long")
    df = docs.select(text_bytes(), F.coalesce(doc_id, F.lit(0)), doc_id.isNotNull())
    return spread(df.toDF("text", "doc_id", "named"))


def restore_nullable_ids(df: DataFrame) -> DataFrame:
    """Merge the ``doc_id`` and ``named`` columns of ``select_texts_with_id_flag`` back into a nullable ``doc_id``."""
    return df.withColumn("doc_id", F.when(F.col("named"), F.col("doc_id"))).drop(
        "named"
    )


def text_batches(
    batches: Iterable[pa.RecordBatch | Sequence[pa.Array]], size: int = _BATCH_BYTES
) -> Iterator[tuple]:
    """Split Arrow batches whose first column is text into ``Texts`` of about ``size`` bytes, keeping each text whole.

    Yields tuples of the ``Texts`` and the corresponding rows of the other columns as NumPy arrays.
    """
    for batch in batches:
        values, *other_columns = (
            batch.columns if isinstance(batch, pa.RecordBatch) else batch
        )
        data, bounds = Texts.of(values)
        other_columns = [
            column.to_numpy(zero_copy_only=False) for column in other_columns
        ]
        split_points = [*run_starts(bounds[:-1] // size), len(values)]
        for low, high in zip(split_points, split_points[1:]):
            texts = Texts(
                data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
            )
            yield texts, *(column[low:high] for column in other_columns)
    release_memory()


def annotate(
    docs: DataFrame,
    function: Callable[..., Sequence],
    schema: str,
    extra: Column | None = None,
) -> DataFrame:
    """Add the columns of ``schema``, which ``function`` computes from ``Texts`` and, if given, the ``extra`` column.

    Existing columns with the same names are replaced. Only the function's input leaves the JVM.
    """
    struct = as_struct(schema)
    fields = list(to_arrow_schema(struct))
    num_args = 1 if extra is None else 2

    def compute_columns(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in text_batches(batches):
            columns = zip(function(*batch[:num_args]), fields, strict=True)
            yield pa.StructArray.from_arrays(
                [as_arrow(values, field.type) for values, field in columns],
                fields=fields,
            )

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    udf = F.arrow_udf(compute_columns, struct).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    df = docs.withColumn(
        temp_col, udf(text_bytes(), F.lit(0) if extra is None else extra)
    )
    return df.withColumns({name: F.col(temp_col)[name] for name in struct.names}).drop(
        temp_col
    )


def as_arrow(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    """Convert Arrow, NumPy or Python values to an Arrow array of the given type."""
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
