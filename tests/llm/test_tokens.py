"""Test token counting and sequence packing against the upstream tokenizer libraries."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablemill.llm import tokenizing
from tablemill.llm.arrays import segment_sums
from tablemill.llm.packing import assemble_sequences, pack_documents, pack_chunks
from tablemill.llm.packing_plan import (
    enumerate_packing_patterns,
    plan_least_squares,
    non_negative_least_squares,
    plan_sequences,
)
from tablemill.llm.queries import packed_chunks, token_counts, get_tokenizer_path
from tablemill.llm.texts import Texts
from tablemill.llm.token_counts import count_tokens, find_frequent_pretokens
from tablemill.llm.tokenizing import PretokenCache, read_tokenizer
from tablemill.sources.tables import table_from_rows
from tests.awkward_tables import read_rows
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    long_corpus,
    table,
    generate_near_duplicate_corpus,
    generate_dirty_corpus,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder, get_executed_plan

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *"aZ7 \n\t\r\x0b\x1c\x00'.<|\x85  　̸́éΣİ😀",
    "'s",
    "'LL",
    "the",
    "  ",
    "<|endoftext|>",
]


@cache
def encoder(name):
    if name == PIECES:
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def small_cache(name):
    return PretokenCache(*read_tokenizer(get_tokenizer_path(name)), capacity=64)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=600, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_concatenated_pretoken_ids_match_full_text_encoding(name, strings):
    texts = Texts.of(pa.array(strings))
    pretoken_cache = small_cache(name)
    pretokens = pretoken_cache.encoder.pretokens(texts)
    ids, lengths = pretoken_cache.ids(texts, pretokens)
    assert ids.tolist() == [token for text in strings for token in encoder(name)(text)]
    assert segment_sums(lengths, pretokens.bounds).tolist() == [
        len(encoder(name)(text)) for text in strings
    ]


@pytest.mark.parametrize(
    "name, table_size", [(BYTES, 20), (BYTES, 1 << 16), (WORDS, 500), (PIECES, 20)]
)
def test_token_counts_are_exact_for_any_lookup_table_size(spark, name, table_size):
    rows = generate_dirty_corpus()
    tokenizer_path = get_tokenizer_path(name)
    docs_df = add_conflicting_columns(table(spark, rows))
    frequent_pretokens = find_frequent_pretokens(docs_df, tokenizer_path, table_size)
    counts_df = count_tokens(docs_df, tokenizer_path, frequent_pretokens).select(
        "doc_id", "n_bytes", "n_tokens", "size"
    )
    assert len(frequent_pretokens.hashes) <= table_size
    expected = [
        (doc_id, len((text or "").encode()), len(encoder(name)(text)), "mine")
        for doc_id, text in rows
    ]
    assert to_multiset(counts_df) == to_multiset(expected)


def test_token_counts_report_matches_reference_without_shuffle(spark):
    folder = get_data_folder("sf0.001")
    rows = read_rows(folder, "documents")
    expected = [
        (row["doc_id"], len(row["text"].encode()), len(encoder(BYTES)(row["text"])))
        for row in rows
    ]
    counts_df = token_counts(spark, folder)
    assert to_multiset(counts_df) == to_multiset(
        (*row, row[2] > 1024) for row in expected
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20, 12))
    target = rng.normal(size=20)
    solution = non_negative_least_squares(matrix, target)
    gradient = matrix.T @ (matrix @ solution - target)
    assert (
        solution.min() == 0
        and gradient.min() > -1e-8
        and np.abs(gradient[solution > 0]).max() < 1e-8
    )


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    assert sorted(enumerate_packing_patterns([2, 3, 4], 10, 3)) == [
        (2, 4, 4),
        (3, 3, 4),
    ]
    assert plan_sequences(np.bincount([3, 3, 4] * 1000, minlength=11)) == [
        ((3, 3, 4), 1000)
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_packing_plan_has_exactly_one_slot_per_chunk(counts):
    slot_counts = Counter()
    for pattern, repeats in plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(pattern) <= len(counts)
        for size in pattern:
            slot_counts[size] += repeats
    assert slot_counts == Counter(dict(enumerate(counts, 1)))


def get_packed_lengths(chunks, window):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def reference_token_chunks(rows, window):
    for doc_id, text in rows:
        ids = np.array([*encoder(WORDS)(text), 1], "<u4")
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start : start + window]), len(ids), ids[
                start : start + window
            ].tobytes()


def merge_split_chunks(chunks, window):
    """Return all chunks, merging any that were split across a sequence boundary."""
    merged = []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.start % window:
            doc_id, start, length, doc_tokens, ids = merged.pop()
            assert (doc_id, start + length, doc_tokens, 0) == (
                *chunk[:2],
                chunk.doc_tokens,
                chunk.offset,
            )
            merged.append(
                (doc_id, start, length + chunk.length, doc_tokens, ids + chunk.ids)
            )
        else:
            merged.append(chunk[:5])
    return merged


@pytest.mark.parametrize("window", [256, 1000])
def test_packs_every_token_exactly_once_without_gaps(spark, window):
    rows = generate_dirty_corpus()
    docs_df = add_conflicting_columns(table(spark, rows))
    tokenizer_path = get_tokenizer_path(WORDS)
    unsplit_chunks, split_chunks = (
        pack_documents(
            docs_df, tokenizer_path, 1, window, max_padding=max_padding
        ).collect()
        for max_padding in (1, 0)
    )
    assert (
        to_multiset(chunk[:5] for chunk in unsplit_chunks)
        == to_multiset(merge_split_chunks(split_chunks, window))
        == to_multiset(reference_token_chunks(rows, window))
    )
    assert np.mean(get_packed_lengths(unsplit_chunks, window)) > 0.93 * window
    assert set(sorted(get_packed_lengths(split_chunks, window))[1:]) == {window}


@pytest.mark.parametrize(
    ("shortest", "longest"),
    [(1100, 1100), (1030, 1400), (700, 900), (2, 20), (1, 2048)],
)
def test_padding_is_low_for_any_length_distribution(spark, shortest, longest):
    rng = random.Random(0)
    lengths = Counter(
        {doc_id: rng.randint(shortest, longest) for doc_id in range(20_000)}
    )
    chunks_df = table_from_rows(
        spark,
        ((*row, 0) for row in lengths.items()),
        "doc_id long, length long, start long",
    )
    chunks = pack_chunks(chunks_df, 2048).collect()
    assert np.mean(get_packed_lengths(chunks, 2048)) > 0.98 * 2048
    doc_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == doc_offsets[chunk.doc_id] and chunk.length > 0
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == lengths


def test_chunks_of_same_rare_length_do_not_share_a_sequence():
    histogram = np.bincount(
        random.Random(0).sample(range(1, 1200), 150) * 3, minlength=2049
    )
    assert all(
        len(set(pattern)) == len(pattern) for pattern, _ in plan_sequences(histogram)
    )


def test_duplicates_are_numbered_and_packed_into_separate_sequences(spark):
    rows = [(doc_id, 0, 30 + doc_id % 4) for doc_id in range(1000)] * 3
    chunks_df = pack_chunks(
        table_from_rows(spark, rows, "doc_id long, start long, length long"), 512
    ).filter("start = 0")
    assert to_multiset(chunks_df.select("doc_id", "copy")) == to_multiset(
        (doc_id, copy) for doc_id in range(1000) for copy in range(3)
    )
    assert max(to_multiset(chunks_df.select("doc_id", "sequence_id")).values()) == 1


def test_handles_multi_megabyte_texts(spark):
    rows = long_corpus()[1:]
    counts_df = count_tokens(table(spark, rows), get_tokenizer_path(BYTES)).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(encoder(BYTES)(text))) for doc_id, text in rows
    )
    chunks = pack_documents(table(spark, rows), get_tokenizer_path(WORDS), 1).collect()
    assert to_multiset(merge_split_chunks(chunks, 2048)) == to_multiset(
        reference_token_chunks(rows, 2048)
    )


def test_hash_collisions_do_not_affect_token_ids(spark, monkeypatch):
    monkeypatch.setattr(
        tokenizing,
        "span_hashes",
        lambda data, starts, ends: (ends - starts).astype(np.uint64),
    )
    rows = list(enumerate([*HASH_COLLISION_WORDS, "cat dog cow", "qzx xqz"] * 20))
    frequent_pretokens = find_frequent_pretokens(
        table(spark, rows[:1]), get_tokenizer_path(BYTES)
    )
    counts_df = count_tokens(
        table(spark, rows, 1), get_tokenizer_path(BYTES), frequent_pretokens
    ).select("doc_id", "n_tokens")
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(encoder(BYTES)(text))) for doc_id, text in rows
    )
    chunks = pack_documents(
        table(spark, rows, 1), get_tokenizer_path(WORDS), 1
    ).collect()
    assert to_multiset(merge_split_chunks(chunks, 2048)) == to_multiset(
        reference_token_chunks(rows, 2048)
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "word " * rng.choice([20, 20, 20, rng.randrange(64)]))
        for doc_id in range(600)
    ]
    single_partition_chunks, multi_partition_chunks = (
        pack_documents(
            table(spark, rows, num_partitions), get_tokenizer_path(WORDS), 1, 64
        ).collect()
        for num_partitions in (1, 5)
    )
    assert (
        to_multiset(single_partition_chunks) == to_multiset(multi_partition_chunks)
        and np.mean(get_packed_lengths(single_partition_chunks, 64)) > 62
    )


def test_sequences_concatenate_chunks_and_pad_unless_length_is_power_of_two(spark):
    chunks_df = pack_documents(
        table(spark, generate_near_duplicate_corpus(size=20)),
        get_tokenizer_path(WORDS),
        1,
        512,
    )
    ids_by_sequence = defaultdict(bytes)
    for chunk in chunks_df.orderBy("offset").collect():
        ids_by_sequence[chunk.sequence_id] += chunk.ids
    expected = [
        (sequence_id, ids if len(ids).bit_count() == 1 else ids.ljust(4 * 512, b"\0"))
        for sequence_id, ids in ids_by_sequence.items()
    ]
    assert to_multiset(
        assemble_sequences(chunks_df, 0, 512).select("sequence_id", "ids")
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert count_tokens(table(spark, []), get_tokenizer_path(BYTES)).count() == 0
    assert (
        pack_documents(table(spark, []), get_tokenizer_path(WORDS), 1).collect() == []
    )


def test_packing_report_covers_all_tokens_with_low_padding(spark):
    folder = get_data_folder("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    chunks = packed_chunks(spark, folder).collect()
    ids_by_doc = {
        doc_id: np.array([*encoder(WORDS)(text), 1], "<u4") for doc_id, text in rows
    }
    doc_offsets = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(chunks):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert length > 0 and checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length].tobytes()
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(get_packed_lengths(chunks, 2048)) > 0.985 * 2048

    histogram = np.bincount([chunk[2] for chunk in reference_token_chunks(rows, 2048)])
    assert (
        sum(
            len(pattern) * repeats for pattern, repeats in plan_least_squares(histogram)
        )
        > 0.7 * histogram.sum()
    )
