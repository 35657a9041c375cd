"""Test periodic run detection against a brute-force search over all periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemill.llm import queries
from tablemill.llm.periodic_runs import collapse_runs
from tablemill.llm.square_catcher import TandemRepeatFinder
from tests.llm.corpora import (
    generate_words,
    table,
    generate_dirty_corpus,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_multiset


def reference_periodic_runs(words, min_length, min_repeats, periods=None):
    """Return (start, length, period) for every run, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in periods or range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return len(dropped_positions), " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def reference_report(doc_id, words):
    runs = reference_periodic_runs(words, 24, 3)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        collapsed(words, runs)[1],
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth=3, vocab_size=3):
    """Generate nested repeats over a small vocabulary, each truncated at a random position."""
    if not depth:
        return [rng.randrange(vocab_size)]
    repeat_unit = [
        word
        for _ in range(rng.randint(1, 3))
        for word in generate_nested_repeats(rng, rng.randrange(depth), vocab_size)
    ]
    return (repeat_unit * 40)[
        : rng.randint(
            len(repeat_unit),
            rng.choice([2, 4, 4 + 36 // len(repeat_unit)]) * len(repeat_unit),
        )
    ]


def generate_adversarial_sequences():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    yield fibonacci
    yield [i.bit_count() % 2 for i in range(4096)]
    yield ([0] * 32 + [1] * 32 + [2] * 32) * 4
    yield ([0] * 100 + [1]) * 5
    yield [word for size in range(50) for word in [0] * size + [1]]
    rng = random.Random(5)
    for _ in range(120):
        yield generate_nested_repeats(rng) + generate_nested_repeats(rng, 4)[
            :700
        ] + generate_nested_repeats(rng)


def get_detected_runs(finder):
    return sorted(
        ((start, end - start, period) for start, end, period in finder.runs()),
        key=lambda run: run[::2],
    )


@pytest.mark.parametrize("min_length", [1, 5, 14, 24, 31])
def test_runs_are_independent_of_append_chunk_size(min_length):
    rng = random.Random(min_length)
    for words in generate_adversarial_sequences():
        finder = TandemRepeatFinder(len(words), min_length)
        while finder.size < len(words):
            finder.append(
                np.array(
                    words[finder.size :][: rng.choice([0, 1, 7, 60, 5000])], np.int32
                )
            )
        assert get_detected_runs(finder) == reference_periodic_runs(
            words, min_length, 2
        )


def test_tandem_repeat_is_reported_as_soon_as_it_completes():
    rng = random.Random(2)
    for min_length in (2, 9, 24):
        words = (
            next(generate_adversarial_sequences())[:90]
            + generate_nested_repeats(rng, 4)[:120]
        )
        finder = TandemRepeatFinder(len(words), min_length)
        for word in words:
            finder.append(np.array([word]))
            assert get_detected_runs(finder) == reference_periodic_runs(
                words[: finder.size], min_length, 2
            )


def test_fingerprint_collisions_do_not_affect_results(monkeypatch):
    original_fingerprints = TandemRepeatFinder._prints
    monkeypatch.setattr(
        TandemRepeatFinder, "_prints", lambda *args: original_fingerprints(*args) >> 63
    )
    for words in list(generate_adversarial_sequences())[2:40]:
        finder = TandemRepeatFinder(len(words), 6)
        for chunk in np.array_split(words, 3):
            finder.append(chunk)
        assert get_detected_runs(finder) == reference_periodic_runs(words, 6, 2)


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (4, 2)])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length, min_repeats):
    vocabulary = "é", "É", "e\xa0e"
    rows = generate_dirty_corpus() + [
        (7, " \n".join(vocabulary[word] for word in words))
        for words in generate_adversarial_sequences()
    ]
    rows += [(8, "a b " * 10)] * 5
    docs_df = add_conflicting_columns(table(spark, rows)).withColumn("runs", F.lit(1))
    result_df = collapse_runs(docs_df, min_length, min_repeats)
    expected = [
        (
            doc_id,
            len(words),
            runs := reference_periodic_runs(words, min_length, min_repeats),
            *collapsed(words, runs),
            "mine",
        )
        for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in rows)
    ]
    assert to_multiset(
        result_df.select(
            "doc_id", "n_words", "runs", "n_dropped", "collapsed_text", "start"
        )
    ) == to_multiset(expected)


def test_handles_multi_megabyte_texts_with_periods_longer_than_a_chunk(spark):
    repeat_unit = generate_words(random.Random(1), 200_000)
    repeat_unit[65_500:65_590] = ["x", "y", "z"] * 30
    words_by_id = {
        1: ["first", *repeat_unit * 3, *repeat_unit[:999], "last"],
        2: ["ha"] * 500_000 + ["!"] + ["ha"] * 500_001,
    }
    result_df = collapse_runs(
        table(
            spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
        )
    )
    for row in result_df.collect():
        runs = reference_periodic_runs(
            words_by_id[row.doc_id], 24, 3, periods=[*range(1, 40), 200_000]
        )
        assert list(map(tuple, row.runs)) == runs and len(runs) >= 2
        assert (row.n_dropped, row.collapsed_text) == collapsed(
            words_by_id[row.doc_id], runs
        )


def test_report_picks_earliest_run_with_most_repeats(spark):
    rows = [
        (1, None),
        (2, "a " * 23),
        (3, "a b " * 12 + "c d " * 12),
        (4, "a b c " * 11 + "a " + "d e " * 12 + "d"),
    ]
    assert to_multiset(
        queries.summarize_periodic_runs(table(spark, rows))
    ) == to_multiset(reference_report(doc_id, words_of(text)) for doc_id, text in rows)


def test_handles_empty_input_and_rejects_min_repeats_below_two(spark):
    for rows in ([], [(1, None)], [(1, " ")]):
        assert to_multiset(
            queries.summarize_periodic_runs(table(spark, rows))
        ) == to_multiset(reference_report(doc_id, []) for doc_id, _ in rows)
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(table(spark, []), min_repeats=1)
