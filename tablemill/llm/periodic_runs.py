"""Detect and collapse periodic runs: spans in which a word sequence repeats consecutively.

Such runs are typical of degenerate model output, keyword stuffing and broken templates. Each document is processed
independently, so the corpus is scanned once with no shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import lengths_to_bounds, spans_to_mask, segment_sums
from tablemill.llm.square_catcher import TandemRepeatFinder
from tablemill.llm.texts import Texts, annotate, spread

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"

_WORDS_PER_CHUNK = 1 << 16


def collapse_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add ``runs``, ``n_words``, ``n_dropped`` and ``collapsed_text`` columns to each document.

    A run is a maximal span in which words one ``period`` apart are identical. The smallest period is reported, and its
    size is unbounded. A run must cover at least ``min_length`` words and ``min_repeats`` periods (two or more). Runs
    may overlap or nest. They are sorted by ``start``, a zero-based word index, then by period. A word is dropped if it
    falls after the first period of any run; the remaining words are joined with single spaces.

    Rows are processed independently, including duplicates and rows with a null id. Null text is treated as empty and
    has no runs. Very long texts are processed in chunks, but a run may still span the whole text; this takes about 80
    bytes of memory per word. Existing columns with the same names are replaced. Empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats at least twice")
    schema = f"n_words long, n_dropped long, runs {RUNS_TYPE}, collapsed_text binary"
    collapsed = annotate(
        spread(docs), partial(_collapse_batch, min_length, min_repeats), schema
    )
    return collapsed.withColumn(
        "collapsed_text", F.col("collapsed_text").cast("string")
    )


def most_repetitive_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (earliest on ties), or null if there are no runs."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)


def _collapse_batch(min_length: int, min_repeats: int, texts: Texts) -> Sequence:
    words, bounds = _dictionary_encode_words(texts)
    starts, ends, periods = _find_runs(
        words.indices.to_numpy(), bounds, min_length, min_repeats
    )
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [starts - bounds[text_indices], ends - starts, periods],
        ["start", "length", "period"],
    )

    order = np.argsort(starts + periods)
    drop_mask = spans_to_mask(bounds[-1], (starts + periods)[order], ends[order])
    n_words = np.diff(bounds)
    n_dropped = segment_sums(drop_mask, bounds)
    kept_words = pa.LargeListArray.from_arrays(
        lengths_to_bounds(n_words - n_dropped),
        words.filter(~drop_mask).dictionary_decode(),
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
    return (
        n_words,
        n_dropped,
        pa.ListArray.from_arrays(np.searchsorted(starts, bounds), runs),
        collapsed,
    )


def _dictionary_encode_words(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = texts.words()
    return pc.dictionary_encode(texts.spellings(words)), words.bounds


def _find_runs(
    word_ids: np.ndarray, bounds: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, ends and periods of the runs in concatenated texts, sorted by start and period."""
    # Terminate each text with a unique sentinel so that no run can cross a text boundary.
    text_indices = np.arange(len(bounds) - 1)
    stream = np.insert(word_ids, bounds[1:], -1 - text_indices)
    finder = TandemRepeatFinder(
        len(stream), min_length, int(np.diff(bounds).max()) // min_repeats
    )
    for start in range(0, len(stream), _WORDS_PER_CHUNK):
        finder.append(stream[start : start + _WORDS_PER_CHUNK])
    starts, ends, periods = np.array(finder.runs(), np.int64).reshape(-1, 3).T
    sentinels_before = np.searchsorted(bounds[1:] + text_indices, starts)
    runs = np.array([starts - sentinels_before, ends - sentinels_before, periods])
    runs = runs[:, ends - starts >= min_repeats * periods]
    return runs[:, np.lexsort((runs[2], runs[0]))]
