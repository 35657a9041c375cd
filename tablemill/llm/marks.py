"""Join separately computed spans (marks) back to their documents.

The join key is the document id plus a hash of the text, so rows with a duplicate or null id still get their own spans.
"""

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import lengths_to_bounds, spans_to_mask, merge_spans
from tablemill.llm.texts import Texts, annotate, spread, text_bytes
from tablemill.scratch import written

MARKS_SCHEMA = "doc long, version long, start long, end long"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def document_key() -> tuple[Column, Column]:
    """Return a document's join key columns, ``doc`` and ``version``."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), F.xxhash64(
        text_bytes()
    ).alias("version")


def windows_to_spans(
    starts: np.ndarray, length: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the windows at the sorted ``starts``. Return each span's text index and its start and end in that text."""
    # Use inclusive ends so that windows in adjacent texts are not merged.
    starts, inclusive_ends = merge_spans(starts, starts + length - 1)
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    return (
        text_indices,
        starts - bounds[text_indices],
        inclusive_ends + 1 - bounds[text_indices],
    )


def aggregate_marks(marks: DataFrame) -> DataFrame:
    """Materialize one row per marked document with its key and sorted ``marks``, each packed into a long."""
    # Java hashes a long by XORing its halves, so pack the start with the length, not the end, to avoid collisions.
    packed = F.sort_array(
        F.collect_set(F.shiftleft("start", 32) + F.col("end") - F.col("start"))
    )
    return written(marks.groupBy("doc", "version").agg(packed.alias("marks")))


def marks_to_mask(marks: Sequence[np.ndarray], bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by the aggregated marks of the texts delimited by ``bounds``."""
    packed = np.concatenate(marks)
    starts = np.repeat(bounds[:-1], list(map(len, marks))) + (packed >> 32)
    return spans_to_mask(bounds[-1], starts, starts + (packed & 0xFFFFFFFF))


def mask_to_span_lists(mask: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the maximal runs of marked positions in each text as a column of type ``SPANS_TYPE``."""
    runs = Texts(mask, bounds).runs(mask)
    offsets = bounds[runs.owners()]
    spans = pa.StructArray.from_arrays(
        [runs.starts - offsets, runs.ends - offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(runs.bounds, spans)


def kept_bytes(texts: Texts, keep_mask: np.ndarray) -> pa.Array:
    """Return each text filtered to the bytes selected by ``keep_mask``."""
    runs = texts.runs(keep_mask)
    return Texts(
        texts.data[keep_mask], lengths_to_bounds(runs.ends - runs.starts)[runs.bounds]
    ).to_arrow()


def apply_marks(
    docs: DataFrame,
    aggregated_marks: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Left join the aggregated marks to ``docs`` and ``annotate`` every document with ``func(texts, marks)``."""
    temp_cols = [f"_{uuid.uuid4().hex}" for _ in aggregated_marks.columns]
    join_conditions = [
        key == F.col(name) for key, name in zip(document_key(), temp_cols)
    ]
    joined = spread(docs).join(
        aggregated_marks.toDF(*temp_cols), join_conditions, "left"
    )
    return annotate(
        joined, func, schema, F.coalesce(temp_cols[-1], F.array().cast("array<long>"))
    ).drop(*temp_cols)
