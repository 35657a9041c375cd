"""Test source mixing (capped water-filling) against a reference that uses exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tablemill.llm.mixing import (
    fixed_weights,
    mix_sources,
    plan_mixture,
    round_robin_weights,
)
from tablemill.llm.queries import source_mixture
from tablemill.sources.tables import table_from_rows
from tests.awkward_tables import read_rows
from tests.llm.corpora import (
    long_corpus,
    generate_dirty_corpus,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, get_data_folder, get_executed_plan

ROUND_ROBIN_WEIGHTS = round_robin_weights([1, 2, 3])


def create_corpus_df(spark, rows, num_partitions=3):
    return table_from_rows(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(num_partitions)


def generate_skewed_rows():
    rng = random.Random(0)
    rows = generate_dirty_corpus() + [
        (10_000 + i, "w " * rng.randrange(80)) for i in range(600)
    ]
    sources = rng.choices(
        ["web", "Web", "é", "￿", "😀", "", None], [60, 15, 10, 1, 3, 2, 6], k=len(rows)
    )
    return [(*row, source) for row, source in zip(rows, sources)] + [
        (99_999, None, "no words")
    ]


def reference_target_sizes(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        water_level = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * water_level > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * water_level for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_plan_meets_targets(plan_rows, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan_rows
    ) == to_multiset(
        (doc_id, len(words_of(text)), source) for doc_id, text, source in rows
    )
    for source, target in reference_target_sizes(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_sources_reach_capped_targets(spark, at_scale):
    assert_plan_meets_targets(
        plan_mixture(
            add_conflicting_columns(create_corpus_df(spark, generate_skewed_rows())),
            ROUND_ROBIN_WEIGHTS,
        ).collect(),
        generate_skewed_rows(),
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_plan(num_partitions, seed):
        return to_multiset(
            plan_mixture(
                create_corpus_df(spark, generate_skewed_rows(), num_partitions),
                ROUND_ROBIN_WEIGHTS,
                seed=seed,
            )
        )

    assert collect_plan(1, seed=0) == collect_plan(5, seed=0) != collect_plan(5, seed=1)


def test_mixture_replicates_rows_according_to_plan(spark):
    docs_df = add_conflicting_columns(create_corpus_df(spark, generate_skewed_rows()))
    mixture_df = mix_sources(docs_df, ROUND_ROBIN_WEIGHTS)
    expected = [
        (row.doc_id, row.source)
        for row in plan_mixture(docs_df, ROUND_ROBIN_WEIGHTS).collect()
        for _ in range(row.copies)
    ]
    assert mixture_df.columns == docs_df.columns and to_multiset(
        mixture_df.select("doc_id", "source")
    ) == to_multiset(expected)


def test_leaves_budget_above_caps_unused_and_rejects_negative_weights(spark):
    docs_df = create_corpus_df(
        spark, [(1, "a b", "x"), (2, "c", None), (3, "d " * 100, "unwanted")]
    )
    plan_df = plan_mixture(docs_df, fixed_weights({"x": 1, None: 5}), max_epochs=2)
    assert to_multiset(plan_df.select("doc_id", "taken")) == to_multiset(
        [(1, 4), (2, 2), (3, 0)]
    )
    with pytest.raises(ValueError, match="weight"):
        plan_mixture(docs_df, fixed_weights({"x": -1}))


def test_fills_remaining_budget_with_best_fit_document(spark):
    rows = [(i, "w " * (3 * i + 1), "ab"[i % 2]) for i in range(120)]
    source_totals = (
        plan_mixture(create_corpus_df(spark, rows), ROUND_ROBIN_WEIGHTS)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        abs(sampled_size - target) < 0.003 * target
        for _, target, sampled_size in source_totals
    )


def test_samples_duplicate_rows_individually_and_counts_long_texts_in_full(spark):
    duplicate_rows = [(None, "a b c", "x")] * 500 + [(None, "d", "y")] * 900
    for rows in (
        duplicate_rows,
        [(*row, source) for row, source in zip(long_corpus(), "xyy")],
    ):
        assert_plan_meets_targets(
            plan_mixture(create_corpus_df(spark, rows), ROUND_ROBIN_WEIGHTS).collect(),
            rows,
        )


def test_handles_empty_table(spark):
    assert (
        plan_mixture(create_corpus_df(spark, []), ROUND_ROBIN_WEIGHTS).count()
        == mix_sources(create_corpus_df(spark, []), ROUND_ROBIN_WEIGHTS).count()
        == 0
    )


def test_report_meets_targets_without_python_udfs(spark):
    folder = get_data_folder("sf0.01")
    plan_df = source_mixture(spark, folder)
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(folder, "documents")
    ]
    assert_plan_meets_targets(plan_df.collect(), rows)
    assert not any(
        keyword in get_executed_plan(plan_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
