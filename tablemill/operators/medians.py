"""Exact and approximate medians for columns of any size. Null, NaN and infinite values are ignored.

Spark's built-in ``median`` collects every distinct value in one task. The exact median here uses a quantile sketch
only to narrow the bounds around the median, counts the values below those bounds exactly, and collects the values
within them once few enough remain. Each pass covers all columns and reduces the candidates more than 100-fold.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablemill.functions.columns import column, constant_array
from tablemill.functions.numeric import finite_or_null

# The sketch error is at most a tenth of a quantile interval, so a margin of one interval per side always covers it.
_QUANTILE_INTERVALS = 1_000
_SKETCH_ACCURACY = 10_000
_MAX_SKETCHES = 4_096
_MAX_COLLECTED_VALUES = 100_000


class _MedianBounds(NamedTuple):
    """Bounds [low, high] containing the middle values, with at most ``size`` values strictly between them."""

    low: float = -math.inf
    high: float = math.inf
    size: float = math.inf


def exact_medians(
    rows: DataFrame, names: Sequence[str], few_values: int = _MAX_COLLECTED_VALUES
) -> dict[str, float | None]:
    """Return each column's median (the mean of the two middle values for an even count), or None if it has no values."""
    medians = {}
    bounds_by_column = dict.fromkeys(names, _MedianBounds())
    while bounds_by_column:
        values = _select_finite_values(rows, list(bounds_by_column)).coalesce(
            _MAX_SKETCHES
        )
        summaries = values.agg(
            *(
                _summarize_bounds(column(name), bounds, few_values)
                for name, bounds in bounds_by_column.items()
            )
        )
        for (name, bounds), summary in zip(
            list(bounds_by_column.items()), summaries.first()
        ):
            if bounds.size > few_values and summary.inside:
                bounds_by_column[name] = _narrow_bounds(bounds, summary)
            else:
                medians[name] = _resolve_median(bounds_by_column.pop(name), summary)
    return medians


def approximate_medians(
    rows: DataFrame, names: Sequence[str], rank_error: float = 1e-4
) -> dict[str, float | None]:
    """Estimate each column's median in one pass, with a rank error of at most ``rank_error`` times the value count."""
    estimates = _select_finite_values(rows, names).approxQuantile(
        [f"`{name}`" for name in names], [0.5], rank_error
    )
    return {
        name: estimate[0] if estimate else None
        for name, estimate in zip(names, estimates)
    }


def _select_finite_values(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    return rows.select(
        [finite_or_null(column(name).cast("double")).alias(name) for name in names]
    )


def _summarize_bounds(value: Column, bounds: _MedianBounds, few_values: int) -> Column:
    """Build a struct of exact counts relative to ``bounds``, plus ``marks``.

    ``marks`` holds the sorted values inside the bounds if there are few enough to collect, otherwise their quantiles.
    """
    bounded_value = F.when((value > bounds.low) & (value < bounds.high), value)
    if bounds.size <= few_values:
        order_stats = F.sort_array(F.collect_list(bounded_value))
    else:
        probabilities = constant_array(
            [i / _QUANTILE_INTERVALS for i in range(_QUANTILE_INTERVALS + 1)], "double"
        )
        order_stats = F.percentile_approx(
            bounded_value, probabilities, _SKETCH_ACCURACY
        )
    return F.struct(
        F.count(value).alias("total"),
        F.count_if(value <= bounds.low).alias("up_to_low"),
        F.count(bounded_value).alias("inside"),
        order_stats.alias("marks"),
    )


def _get_median_positions(summary: Row) -> tuple[int, int]:
    """Return the indices of the two middle values among the values strictly inside the bounds.

    An out-of-range index means the value equals the lower or upper bound.
    """
    return (
        summary.total - 1
    ) // 2 - summary.up_to_low, summary.total // 2 - summary.up_to_low


def _narrow_bounds(bounds: _MedianBounds, summary: Row) -> _MedianBounds:
    lower_position, upper_position = _get_median_positions(summary)
    low_index = min(
        lower_position * _QUANTILE_INTERVALS // summary.inside - 1, _QUANTILE_INTERVALS
    )
    high_index = max(
        (upper_position + 1) * _QUANTILE_INTERVALS // summary.inside + 2, 0
    )
    return _MedianBounds(
        low=summary.marks[low_index] if low_index >= 0 else bounds.low,
        high=(
            summary.marks[high_index]
            if high_index <= _QUANTILE_INTERVALS
            else bounds.high
        ),
        size=8 * summary.inside / _QUANTILE_INTERVALS + 4,
    )


def _resolve_median(bounds: _MedianBounds, summary: Row) -> float | None:
    if not summary.total:
        return None
    lower, upper = (
        (
            bounds.low
            if position < 0
            else summary.marks[position] if position < summary.inside else bounds.high
        )
        for position in _get_median_positions(summary)
    )
    return lower if lower == upper else lower / 2 + upper / 2
