"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import hashlib
import random
from itertools import combinations

import pytest

from tablemill.llm.bitmap_filter import TILE_SIZE_SETTING
from tablemill.llm.jaccard_join import JaccardJoin, drop_near_copies
from tablemill.llm.queries import NEAR_COPY_COMPONENTS_SQL, near_duplicate_components
from tests.awkward_tables import read_rows
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    apply_random_edits,
    long_corpus,
    split_lowercase_words,
    generate_words,
    table,
    generate_near_duplicate_corpus,
    generate_dirty_corpus,
    add_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    get_data_folder,
    settings,
)


def build_shingles(text, length):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, percent):
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * len(left_set & right_set) >= percent * len(left_set | right_set):
            yield min(left_id, right_id), max(left_id, right_id), len(
                left_set & right_set
            ) / len(left_set | right_set)


def reference_connected_components(rows, length, percent):
    shingle_sets = [(doc_id, build_shingles(text, length)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in find_similar_pairs(shingle_sets, percent):
        low, high = sorted([labels[left_id], labels[right_id]])
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def generate_near_duplicate_chains(seed):
    """Generate chains of edited copies, so many pairs are near the threshold and no text is similar to all others."""
    rng = random.Random(seed)
    texts = [generate_words(rng, 70)]
    while len(texts) < 150:
        texts.append(
            apply_random_edits(rng, rng.choice(texts[-12:]), rng.randrange(1, 3))
        )
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "rows, length, percent, orders",
    [
        (generate_dirty_corpus(), 3, 90, 3),
        (generate_dirty_corpus(2), 1, 40, 4),
        (generate_near_duplicate_chains(0), 5, 80, 3),
        (generate_near_duplicate_chains(1), 3, 90, 1),
    ],
)
def test_components_match_brute_force(spark, rows, length, percent, orders):
    join = JaccardJoin(
        add_conflicting_columns(table(spark, rows)), length, percent, orders
    )
    assert to_multiset(join.components()) == to_multiset(
        reference_connected_components(rows, length, percent)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, at_scale, through_relays
):
    rows = [
        (doc_id, text)
        for doc_id, (_, text) in enumerate(
            generate_near_duplicate_corpus(3) + generate_near_duplicate_chains(3)
        )
    ]
    canonical_ids = {
        build_shingles(text, 5): doc_id
        for doc_id, text in reversed(rows)
        if build_shingles(text, 5)
    }
    join = JaccardJoin(table(spark, rows))
    assert_same_rows(
        join.pairs(),
        find_similar_pairs(
            [(doc_id, shingle_set) for shingle_set, doc_id in canonical_ids.items()], 80
        ),
    )
    members = [
        (
            doc_id,
            len(build_shingles(text, 5)),
            canonical_ids.get(build_shingles(text, 5), doc_id),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(join.members()) == to_multiset(members)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11]).upper()),
        (3, " ".join(words[:10])),
    ]
    assert to_multiset(
        JaccardJoin(table(spark, rows), 3, 90).components()
    ) == to_multiset([(1, 10, 1), (2, 9, 1), (3, 8, 3)])


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    base_words = generate_words(random.Random(0), 200, 10**6)
    rows = [
        (i, " ".join([*base_words[: i % 200], f"own{i}", *base_words[i % 200 :]]))
        for i in range(700)
    ]
    comparison_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates_df):
        comparison_counts.append(
            candidates_df.select("one", "other").distinct().count()
        )
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    assert {
        row.component_id
        for row in JaccardJoin(table(spark, rows), 3, 90).components().collect()
    } == {0}
    assert sum(comparison_counts) < 5 * len(rows)


def generate_templated_pages(num_pages, num_words=300, variant_interval=10, seed=0):
    """Generate pages from a single template in which some words have two variants."""
    rng = random.Random(seed)
    template = generate_words(rng, num_words, 10**6)
    for page_index in range(num_pages):
        variants = (
            word + rng.choice("xy") * (position % variant_interval == 0)
            for position, word in enumerate(template)
        )
        yield 10_000 * seed + page_index, " ".join(variants)


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_templated_pages_produce_few_candidate_pairs(
    spark, monkeypatch, length, percent
):
    rows = list(generate_templated_pages(400))
    candidates = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates_df):
        candidates.extend(candidates_df.collect())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    expected = reference_connected_components(rows, length, percent)
    assert to_multiset(
        JaccardJoin(table(spark, rows), length, percent).components()
    ) == to_multiset(expected)
    assert (
        len({frozenset(candidate[1:]) for candidate in candidates})
        < 0.05 * len(rows) ** 2 / 2
    )
    assert len({label for *_, label in expected}) < len(rows)


def test_tiling_finds_all_pairs_across_bitmap_widths(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, text.rsplit(" ", rng.randrange(25))[0])
        for doc_id, text in generate_templated_pages(250, 215, 14)
    ]
    canonical_ids = {build_shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    with settings(spark, {TILE_SIZE_SETTING: "50"}):
        join = JaccardJoin(table(spark, rows), 3, 90)
        assert_same_rows(
            join.pairs(),
            find_similar_pairs(
                [
                    (doc_id, shingle_set)
                    for shingle_set, doc_id in canonical_ids.items()
                ],
                90,
            ),
        )
        assert to_multiset(join.components()) == to_multiset(
            reference_connected_components(rows, 3, 90)
        )


def test_handles_multi_megabyte_texts_and_hash_collisions(spark):
    rows = [*long_corpus(), *enumerate(HASH_COLLISION_WORDS, 7)]
    assert to_multiset(
        JaccardJoin(table(spark, rows), 3, 90).components()
    ) == to_multiset(reference_connected_components(rows, 3, 90))


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = generate_dirty_corpus(4) + [(-99, "one text"), (-99, "another")]
    docs_df = add_conflicting_columns(table(spark, rows))
    deduped_df = drop_near_copies(docs_df)
    rows_by_key = {
        (row[0], hashlib.sha256((row[1] or "").encode()).digest()): row
        for row in rows
        if row[0] is not None
    }
    sorted_rows = [rows_by_key[key] for key in sorted(rows_by_key)]
    component_ids = {
        label
        for *_, label in reference_connected_components(
            [(i, row[1]) for i, row in enumerate(sorted_rows)], 5, 80
        )
    }
    expected = [sorted_rows[label] for label in component_ids] + [
        row for row in rows if row[0] is None
    ]
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        expected
    ) and {(-99, "one text"), (-99, "another")} < set(expected)
    assert deduped_df.columns == docs_df.columns and not to_multiset(
        deduped_df
    ) - to_multiset(docs_df)


def test_handles_empty_table(spark):
    join = JaccardJoin(table(spark, []))
    assert join.components().count() == join.pairs().count() == 0


def test_report_matches_reference_and_sql(spark):
    folder = get_data_folder("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    report_df = near_duplicate_components(spark, folder)
    assert to_multiset(report_df) == to_multiset(
        reference_connected_components(rows, 3, 90)
    )
    assert_matches_sql(report_df, NEAR_COPY_COMPONENTS_SQL, folder)
