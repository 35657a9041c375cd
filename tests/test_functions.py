"""Property-based tests comparing column functions with Python's string, list and integer operations."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemill.functions import arrays, dates, numeric, rules, text
from tablemill.functions.mapping import apply_numpy_udf
from tablemill.plans.customers import normalize_names
from tablemill.sources.tables import table_from_rows
from tests.support import to_multiset

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def many(elements):
    return st.lists(elements, min_size=100, max_size=100)


TEXT_LISTS = many(st.text("aAbZ ß'-1\t\xa0\néÉǅǆİΣσςя📘" + chr(0x301), max_size=8))
INTEGERS = st.integers(-(2**31), 2**31 - 1) | st.integers(-9, 9)


def assert_matches_python(spark, values, sql_type, *cases):
    """Assert that column expressions match their Python reference functions and propagate nulls.

    Each case pairs an expression over the ``value`` column with its reference function.
    """
    df = table_from_rows(
        spark, [(value,) for value in [*values, None]], f"value {sql_type}"
    )
    for value, *results in df.select(
        "value", *(column for column, _ in cases)
    ).collect():
        assert results == [
            None if value is None else reference_fn(value) for _, reference_fn in cases
        ], repr(value)


def tidy_name(name):
    return re.sub(r"\s+", " ", name.strip(), count=1).title()


@few_examples
@given(values=TEXT_LISTS)
def test_case_conversion(spark, values):
    value = F.col("value")
    assert_matches_python(
        spark,
        [*values, "A'Σ", "AΣ'a", "aΣ"],
        "string",
        (text.upper_first(value), lambda s: s[:1].upper() + s[1:]),
        (
            text.capitalize(value),
            lambda s: s[:1].upper() + s.lower()[len(s[:1].lower()) :],
        ),
        (text.swap_case(value), str.swapcase),
        (text.title_case(value), str.title),
        (text.normalize_full_name(value), tidy_name),
    )


@few_examples
@given(values=TEXT_LISTS)
def test_string_splitting_and_slicing(spark, values):
    value = F.col("value")
    assert_matches_python(
        spark,
        values,
        "string",
        (text.strip(value), str.strip),
        (text.tokens(value), str.split),
        (text.char_at(value, 2), lambda s: s[2:3] or None),
        (text.char_at(value, -2), lambda s: s[-2:-1] or None),
        (text.slice_text(value, 1, 4), lambda s: s[1:4]),
        (text.slice_text(value, 3), lambda s: s[3:]),
        (
            text.replace_at(value, 2, "**"),
            lambda s: s[:2] + "**" + s[3:] if len(s) > 2 else None,
        ),
    )


@few_examples
@given(values=many(st.text("a.A📘 \xa0", max_size=12)))
def test_string_search(spark, values):
    value = F.col("value")

    def make_match_counter(substring):
        return lambda s: sum(
            s.startswith(substring, position) for position in range(len(s))
        )

    assert_matches_python(
        spark,
        values,
        "string",
        (text.find(value, "A."), lambda s: s.find("A.")),
        (text.find(value, "A.", ignore_case=True), lambda s: s.lower().find("a.")),
        (text.has_token(value, "a"), lambda s: "a" in s.split()),
        (text.has_token(value, "📘."), lambda s: "📘." in s.split()),
        *(
            (text.count_occurrences(value, substring), make_match_counter(substring))
            for substring in ("📘", "aa", "a.a", "a.", "📘📘")
        ),
    )


def test_alignment_pads_without_truncating(spark):
    df = table_from_rows(spark, [("📘b",), ("too wide",), (None,)], "value string")
    alignments = text.align_left, text.align_centre, text.align_right
    aligned_df = df.select([align(F.col("value"), 5) for align in alignments])
    assert to_multiset(aligned_df) == to_multiset(
        [("📘b   ", " 📘b  ", "   📘b"), ("too wide",) * 3, ("     ",) * 3]
    )


@few_examples
@given(values=many(st.lists(st.none() | st.integers(1, 3), max_size=6)))
def test_array_operations(spark, values):
    value = F.col("value")
    remaining, popped_value = arrays.pop_last(value)
    assert_matches_python(
        spark,
        values,
        "array<int>",
        (arrays.index_of(value, 2), lambda xs: xs.index(2) if 2 in xs else -1),
        (arrays.count_of(value, 2), lambda xs: xs.count(2)),
        (arrays.insert_at(value, 2, 6), lambda xs: xs[:2] + [6] + xs[2:]),
        (remaining, lambda xs: xs[:-1]),
        (popped_value, lambda xs: xs[-1] if xs else None),
        (
            arrays.remove_first(value, 2),
            lambda xs: xs[: xs.index(2)] + xs[xs.index(2) + 1 :] if 2 in xs else xs,
        ),
        (
            arrays.chunk_array(value, 2),
            lambda xs: [xs[start : start + 2] for start in range(0, len(xs), 2)],
        ),
    )


@few_examples
@given(values=many(st.lists(INTEGERS, min_size=2, max_size=2)))
def test_floor_division(spark, values):
    quotient, remainder = numeric.floor_divmod(F.col("value")[0], F.col("value")[1])
    assert_matches_python(
        spark,
        [*values, [-7, 2], [7, -2], [-(2**31), -1]],
        "array<int>",
        (quotient, lambda pair: pair[0] // pair[1] if pair[1] else None),
        (remainder, lambda pair: pair[0] % pair[1] if pair[1] else None),
    )


def test_percentages_are_exact_and_round_half_away_from_zero(spark):
    def make_percent_fn(rate):
        return lambda amount: (amount * Decimal(rate) / 100).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    amounts = list(
        map(Decimal, ["0.10", "-0.10", "0.09", "3500", "9999999999999999.99"])
    )
    value = F.col("value")
    assert_matches_python(
        spark,
        amounts,
        "decimal(18,2)",
        (numeric.percent_of(value, 5), make_percent_fn(5)),
        (
            numeric.adjust_by_percent(value, "-12.5"),
            lambda amount: amount + make_percent_fn("-12.5")(amount),
        ),
    )


def test_time_arithmetic_ignores_dst_and_does_not_wrap_at_midnight(spark):
    timestamps = [
        (datetime(2024, 3, 10, 1, 45, 0, 900_000), datetime(2024, 3, 23, 3, 0, 9))
    ]
    df = table_from_rows(spark, timestamps, "start timestamp_ntz, finish timestamp_ntz")
    start = dates.seconds_of_day(F.col("start"))
    elapsed = dates.seconds_between(F.col("start"), F.col("finish"))
    formatted_df = df.select(
        [
            dates.format_seconds(seconds)
            for seconds in (start, start + elapsed, -elapsed)
        ]
    )
    assert tuple(formatted_df.first()) == ("01:45:00", "315:00:09", None)


def test_numpy_udf_does_not_receive_nulls(spark):
    def reciprocal_sqrt(x):
        assert not np.isnan(x).any()
        return 1 / np.sqrt(x)

    mapped = apply_numpy_udf(F.col("value"), reciprocal_sqrt)
    assert_matches_python(
        spark, [4, 0, -1], "int", (mapped, lambda x: 0.5 if x == 4 else None)
    )


@pytest.mark.parametrize(
    ("codes", "labels"), [(["a", "b"], ["x"]), (["a", "a"], ["x", "y"])]
)
def test_recode_rejects_invalid_lookup(spark, codes, labels):
    with pytest.raises(ValueError, match="lookup"):
        rules.recode(F.col("value"), codes, labels)
