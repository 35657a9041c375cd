"""Test decontamination against a brute-force n-gram search. All benchmark items and documents are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm import queries
from tablemill.llm.decontamination import ItemIndex, decontaminate, build_item_index
from tablemill.llm.suffix_automaton import SuffixAutomaton
from tablemill.sources.tables import table_from_rows
from tests.llm.corpora import (
    generate_words,
    table,
    generate_dirty_corpus,
    add_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_data_folder,
    get_executed_plan,
)

RESULT_COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "kept_text"


def find_normalized_words(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_decontaminate(rows, items, min_length, percent):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [word[0] for word in find_normalized_words(text)]
        length = min(min_length, -(-len(words) * percent // 100))
        for start in range(len(words) - length + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + length])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        word_matches, hit_positions, removed_offsets, matched_ids = (
            find_normalized_words(text),
            set(),
            set(),
            set(),
        )
        words = [word[0] for word in word_matches]
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    removed_offsets.update(
                        range(
                            word_matches[start].start(),
                            word_matches[start + length - 1].end(),
                        )
                    )
                    matched_ids |= item_ids
        kept_text = "".join(
            char
            for offset, char in enumerate(text or "")
            if offset not in removed_offsets
        )
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions), kept_text


def create_items_df(spark, items):
    return table_from_rows(spark, items, "item_id long, text string")


@settings(derandomize=True, deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=5),
    st.text("abcd", max_size=200),
)
def test_suffix_automaton_finds_longest_match_at_each_position(texts, stream):
    automaton = SuffixAutomaton.build(
        pa.array(map(list, texts)), [1] * len(texts), range(len(texts))
    )
    _, lengths = automaton.longest_matches(
        automaton.tokens(pa.array(list(stream), pa.large_binary())), reach=13
    )
    expected = [
        max(
            size
            for size in range(min(end, 12) + 1)
            if any(stream[end - size : end] in text for text in texts)
        )
        for end in range(1, len(stream) + 1)
    ]
    assert np.array_equal(lengths, expected) and len(automaton.links) <= 2 * sum(
        map(len, texts)
    )


@pytest.mark.parametrize(
    ("min_length", "percent", "shard_words"),
    [(10, 100, 400_000), (6, 70, 150), (1, 100, 900)],
)
def test_decontaminate_matches_reference(spark, min_length, percent, shard_words):
    rng = random.Random(min_length)
    rows = generate_dirty_corpus()
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ONE, two"),
        (5, "ha " * 30),
        (6, "ha ha"),
        (None, "same line other"),
    ]
    for i in range(40):
        words = rng.choice(rows[12:40])[1].split()
        start = rng.randrange(len(words))
        items.append(
            (
                i * 7 - 20,
                "; ".join(words[start : start + rng.choice([2, 5, 9, 10, 11, 90])]),
            )
        )
    items += [
        *items[8:11],
        (99, items[12][1]),
        (items[13][0], "é école"),
        (2**63 - 1, items[14][1].upper()),
    ]
    index = build_item_index(
        add_conflicting_columns(create_items_df(spark, items)),
        min_length,
        percent,
        shard_words=shard_words,
    )
    result_df = decontaminate(add_conflicting_columns(table(spark, rows)), index)
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        reference_decontaminate(rows, items, min_length, percent)
    )
    assert (len(index.shortest) > 1) == (shard_words == 150) or min_length == 1
    assert result_df.filter("size <> 'mine'").isEmpty()


def test_matches_do_not_cross_document_or_item_boundaries(spark, tmp_path):
    build_item_index(
        create_items_df(spark, [(1, "a b c d"), (2, "e f g h")]),
        min_length=3,
        path=str(tmp_path),
    )
    with pytest.raises(FileExistsError):
        build_item_index(create_items_df(spark, []), path=str(tmp_path))
    index = ItemIndex.load(spark, str(tmp_path))
    rows = [(1, "x a b"), (2, "c d e f"), (3, "g h"), (4, "X: B, c (d)! y")]
    contaminated_df = decontaminate(
        table(spark, rows, 1).sortWithinPartitions("doc_id"), index
    ).filter("contaminated")
    assert to_multiset(
        contaminated_df.select("doc_id", "removed_spans", "kept_text")
    ) == to_multiset([(4, [(3, 10)], "X: )! y")])


def test_handles_multi_megabyte_texts_and_long_item(spark):
    words = generate_words(random.Random(1), 700_000)
    items = [
        (0, " ".join(words[150_000:230_000])),
        *((start, " ".join(words[start:][:12])) for start in (5, 699_988)),
    ]
    rows = [(1, " ".join(words)), (2, "z" * 3_000_000 + " " + items[1][1])]
    result_df = decontaminate(
        table(spark, rows),
        build_item_index(create_items_df(spark, items), shard_words=50_000),
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        reference_decontaminate(rows, items, 10, 100)
    )


def test_handles_empty_tables_and_texts_without_words(spark):
    empty_index, nonempty_index = (
        build_item_index(create_items_df(spark, items)) for items in ([], [(1, "a")])
    )
    assert to_multiset(
        decontaminate(table(spark, [(1, "a")]), empty_index).select(*RESULT_COLUMNS)
    ) == to_multiset([(1, 1, 0, [], False, "a")])
    assert decontaminate(table(spark, []), nonempty_index).isEmpty()
    for text in (None, " ?"):
        result_df = decontaminate(table(spark, [(1, text)]), nonempty_index)
        assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
            [(1, 0, 0, [], False, text or "")]
        )


def test_benchmark_overlaps_matches_sql_without_shuffle(spark):
    folder = get_data_folder("sf0.001")
    report_df = queries.benchmark_overlaps(spark, folder)
    assert_matches_sql(report_df, queries.BENCHMARK_OVERLAPS_SQL, folder)
    assert (
        "Exchange" not in get_executed_plan(report_df)
        and not report_df.filter("contaminated").isEmpty()
    )
