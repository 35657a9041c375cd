"""Test exact deduplication against a dict-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm.exact_dedup import drop_exact_duplicates, find_copies
from tablemill.llm.queries import EXACT_COPIES_SQL, exact_duplicates
from tablemill.llm.radix_trie import RadixTrie
from tests.awkward_tables import read_rows
from tests.llm.corpora import (
    long_corpus,
    table,
    generate_dirty_corpus,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset, get_data_folder


def reference_duplicate_groups(rows, choose_id):
    groups = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(rows):
        groups[text or "", row_index if doc_id is None else None].append(doc_id)
    for (text, _), ids in groups.items():
        for position, doc_id in enumerate(ids):
            yield doc_id, choose_id(ids), len(ids), position == ids.index(
                choose_id(ids)
            ), hashlib.sha256(text.encode()).digest()


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", max_size=6).map(str.encode), min_size=1),
    st.sampled_from([1, 3000, 10**9]),
)
def test_trie_retains_or_spills_all_rows_of_a_key_together(strings, memory_bytes):
    trie = RadixTrie(memory_bytes)
    spilled = [
        entry
        for row_index, string in enumerate(strings)
        for entry in trie.insert(string, row_index)
    ]
    in_memory = list(trie.items())
    assert in_memory and all(
        (node.owner, node.weight) == (strings.index(key), strings.count(key))
        for key, node in in_memory
    )
    rows = [
        (row_index, string)
        for string, node in in_memory + spilled
        for row_index in [node.owner, *node.others]
    ]
    assert sorted(rows) == list(enumerate(strings))


@pytest.mark.parametrize(
    "keep, choose, memory_bytes",
    [("smallest", min, 96 << 20), ("largest", max, 12_000)],
)
def test_duplicate_groups_match_reference_with_and_without_spills(
    spark, at_scale, keep, choose, memory_bytes
):
    rows = generate_dirty_corpus() + [
        (10_000 + i, "a third of all rows") for i in range(40)
    ]
    assert to_multiset(
        find_copies(add_conflicting_columns(table(spark, rows)), keep, memory_bytes)
    ) == to_multiset(reference_duplicate_groups(rows, choose))


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (3, "a"),
        (2, "a"),
        (2, "a"),
        (4, "A"),
        (5, "a "),
        (6, None),
        (7, ""),
        (None, "a"),
        (4, "a"),
        (5, "other"),
    ]
    docs_df = add_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, "a"), (4, "A"), (5, "a "), (5, "other"), (6, None), (None, "a")]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_distinguishes_multi_megabyte_texts_by_last_byte(spark):
    text = long_corpus()[0][1]
    rows = [(1, text + "a"), (2, text + "b"), (3, text + "a"), (4, text)]
    assert to_multiset(
        find_copies(table(spark, rows), memory_bytes=1 << 20)
    ) == to_multiset(reference_duplicate_groups(rows, min))


def test_handles_empty_table(spark):
    assert (
        find_copies(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )


def test_exact_duplicates_matches_reference_and_sql(spark):
    folder = get_data_folder("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    report_df = exact_duplicates(spark, folder)
    assert to_multiset(report_df) == to_multiset(
        (*row[:4], row[4].hex()) for row in reference_duplicate_groups(rows, max)
    )
    assert_matches_sql(report_df, EXACT_COPIES_SQL, folder)
