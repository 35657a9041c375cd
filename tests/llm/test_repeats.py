"""Test passage and substring deduplication against brute-force sliding-window references."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tablemill.llm import suffix_dedup
from tablemill.llm.queries import (
    REPEATED_PASSAGES_SQL,
    repeated_passages,
    repeated_strings,
)
from tablemill.llm.substring_dedup import remove_repeated_passages
from tablemill.llm.suffix_dedup import remove_indexed_repeats, remove_repeated_strings
from tablemill.llm.suffix_index import SuffixIndex
from tests.awkward_tables import read_rows
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    long_corpus,
    table,
    generate_dirty_corpus,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, to_multiset, get_data_folder

PASSAGE_COLUMNS = ["doc_id", "n_words", "n_removed", "removed_spans", "kept_text"]
STRING_COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"]


def windows(items, length):
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def cut(items, length, is_duplicate):
    removal_mask = bytearray(len(items))
    for start, window in enumerate(windows(items, length)):
        if is_duplicate(window):
            removal_mask[start : start + length] = b"\1" * length
    remaining_items = [
        item for item, is_removed in zip(items, removal_mask) if not is_removed
    ]
    return (
        len(items),
        sum(removal_mask),
        [match.span() for match in re.finditer(b"\1+", removal_mask)],
        remaining_items,
    )


def reference_deduplicate_passages(rows, length):
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in (
            windows(tuple(words_of(text)), length) if doc_id is not None else []
        ):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words = tuple(words_of(text))
        *stats, remaining_words = cut(
            words,
            length,
            lambda window: doc_id is not None and min_doc_ids[window] < doc_id,
        )
        yield doc_id, *stats, " ".join(remaining_words)


def reference_deduplicate_substrings(rows, length):
    window_counts = Counter(
        window for _, text in rows for window in windows((text or "").encode(), length)
    )
    for doc_id, text in rows:
        *stats, remaining_bytes = cut(
            (text or "").encode(), length, lambda window: window_counts[window] > 1
        )
        yield doc_id, *stats, bytes(remaining_bytes)


def generate_two_letter_corpus(seed, separator):
    """Generate texts from a two-letter alphabet, so that windows repeat by chance with arbitrary overlaps."""
    rng = random.Random(seed)
    return [
        (doc_id, separator.join(rng.choices("ab", k=rng.randrange(150))))
        for doc_id in range(50)
    ]


@pytest.mark.parametrize(
    "rows, window, first_length",
    [
        (generate_dirty_corpus(), 13, 4),
        (generate_dirty_corpus(1), 5, 9),
        (generate_dirty_corpus(2), 1, 1),
        (generate_two_letter_corpus(0, " "), 11, 1),
    ],
)
def test_removes_passages_seen_in_earlier_documents(spark, rows, window, first_length):
    result_df = remove_repeated_passages(
        add_conflicting_columns(table(spark, rows)), window, first_length
    )
    assert to_multiset(result_df.select(*PASSAGE_COLUMNS, "marks")) == to_multiset(
        (*row, "mine") for row in reference_deduplicate_passages(rows, window)
    )


def test_prefix_doubling_stops_when_no_candidates_remain(spark):
    rows = [
        (doc_id, " ".join(f"w{doc_id}x{position}" for position in range(40)))
        for doc_id in range(5)
    ]
    assert to_multiset(
        remove_repeated_passages(table(spark, rows)).select(PASSAGE_COLUMNS)
    ) == to_multiset(reference_deduplicate_passages(rows, 13))


@pytest.mark.parametrize(
    "rows, length, batches",
    [
        (generate_dirty_corpus(size=120), 200, 4),
        (generate_dirty_corpus(1), 50, 3),
        (generate_two_letter_corpus(0, ""), 12, 1),
        (generate_two_letter_corpus(1, "\0" * 5), 70, 6),
    ],
)
def test_removes_all_occurrences_of_repeated_strings(
    spark, at_scale, rows, length, batches
):
    result_df = remove_repeated_strings(
        add_conflicting_columns(table(spark, rows)), length, batches
    )
    assert to_multiset(result_df.select(*STRING_COLUMNS, "doc")) == to_multiset(
        (*row, "mine") for row in reference_deduplicate_substrings(rows, length)
    )


def test_matches_require_min_length_and_never_span_documents(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=600))
    rows = [
        (1, text),
        (2, f"<{text[:199]}>"),
        (3, f"<{text[400:]}>"),
        (4, text[200:300]),
        (5, text[300:400]),
    ]
    spans_df = remove_repeated_strings(table(spark, rows, 1), batches=1).select(
        "doc_id", "removed_spans"
    )
    assert to_multiset(spans_df) == to_multiset(
        [(1, [(400, 600)]), (2, []), (3, [(1, 201)]), (4, []), (5, [])]
    )


def test_handles_long_texts_and_long_single_byte_runs(spark):
    text = "".join(random.Random(0).choices("abcdefgh ", k=250_000))
    rows = [
        (1, text),
        (2, text[99_900:100_100] + "!" + text[150_000:] + "?"),
        (3, f"<{'z' * 1_000_000}>"),
    ]
    result_df = remove_repeated_strings(table(spark, rows, 1), batches=1)
    assert to_multiset(result_df.select(STRING_COLUMNS)) == to_multiset(
        reference_deduplicate_substrings(rows, 200)
    )


def test_handles_multi_megabyte_texts_and_hash_collisions(spark):
    rows = [
        *long_corpus(),
        *(
            (doc_id, word + " and" * 12)
            for doc_id, word in enumerate(HASH_COLLISION_WORDS, 7)
        ),
    ]
    assert to_multiset(
        remove_repeated_passages(table(spark, rows)).select(PASSAGE_COLUMNS)
    ) == to_multiset(reference_deduplicate_passages(rows, 13))
    result_df = remove_repeated_strings(table(spark, rows[1:]), batches=2)
    assert to_multiset(result_df.select(STRING_COLUMNS)) == to_multiset(
        reference_deduplicate_substrings(rows[1:], 200)
    )


@pytest.mark.parametrize(("sentence_bytes", "share_left"), [(100, 0.02), (195, 1)])
def test_prunes_candidate_windows_in_log_lines(
    spark, monkeypatch, sentence_bytes, share_left
):
    def scratch_table_spy(*args, **kwargs):
        scratch_tables.append(scratch_table_cls(*args, **kwargs))
        return scratch_tables[-1]

    rng = random.Random(0)
    scratch_tables = []
    scratch_table_cls = suffix_dedup.ScratchTable
    sentence = "".join(rng.choices("abcdefgh ", k=sentence_bytes))
    texts = [
        "".join(f"{rng.randrange(10**9):09} {sentence}\n" for _ in range(20))
        for _ in range(100)
    ]
    rows = list(enumerate([*texts, texts[3][500:900]]))
    monkeypatch.setattr(suffix_dedup, "ScratchTable", scratch_table_spy)
    result_df = remove_repeated_strings(table(spark, rows), batches=1)
    assert to_multiset(result_df.select(STRING_COLUMNS)) == to_multiset(
        reference_deduplicate_substrings(rows, 200)
    )
    assert 0 < scratch_tables[0].totals["windows"] < share_left * sum(map(len, texts))


def test_persistent_index_merges_equal_size_levels_and_adds_batches_idempotently(
    spark, tmp_path, through_relays
):
    rows, level_sizes = generate_dirty_corpus(2), []
    for day in range(5):
        index = SuffixIndex(spark, str(tmp_path), expected_bytes=10**6, min_length=60)
        for _ in range(2):
            index.add(f"day {day}", table(spark, rows[day::5]))
        level_sizes.append(index.level_sizes())
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert to_multiset(
        remove_indexed_repeats(table(spark, rows), index).select(STRING_COLUMNS)
    ) == to_multiset(reference_deduplicate_substrings(rows, 60))


def test_handles_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0
    assert remove_repeated_strings(table(spark, []), batches=2).count() == 0


def test_deduplication_reports_match_reference(spark):
    folder = get_data_folder("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    expected_passages = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in reference_deduplicate_passages(rows, 13)
    ]
    expected_strings = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_deduplicate_substrings(rows, 200)
    ]
    report_df = repeated_passages(spark, folder)
    assert to_multiset(report_df) == to_multiset(expected_passages)
    assert_matches_sql(report_df, REPEATED_PASSAGES_SQL, folder)
    assert to_multiset(repeated_strings(spark, folder)) == to_multiset(expected_strings)
