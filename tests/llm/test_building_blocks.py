"""Tests for the NumPy routines, array files and packets shared by the corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm.array_files import ArrayFolder
from tablemill.llm.arrays import (
    HashGroups,
    HashIndex,
    mix_hash,
    span_hashes,
    rolling_hashes,
)
from tablemill.llm.blocks import (
    ShardHandler,
    LookupRequest,
    load_word_hashes,
    build_word_blocks,
)
from tablemill.llm.components import connected_components
from tablemill.llm.hash_arrays import build_hash_table, lookup_rows
from tablemill.llm.packets import address, to_records, unpack_packets
from tablemill.llm.texts import Texts, select_texts_with_id_flag
from tablemill.sources.tables import table_from_rows
from tests.llm.corpora import table, words_of
from tests.support import to_multiset, get_executed_plan

no_deadline_settings = settings(deadline=None, derandomize=True)


@no_deadline_settings
@given(st.lists(st.text("ab \n\t\x0b\x1c é", max_size=20)))
def test_words_do_not_cross_text_boundaries(strings):
    texts = Texts.of(pa.array(strings, pa.string()))
    words = texts.words()
    assert texts.excerpts(words.starts, words.ends).strings() == [
        word for text in strings for word in words_of(text)
    ]
    assert words.counts().tolist() == [len(words_of(text)) for text in strings]


@no_deadline_settings
@given(st.lists(st.text("a\x00", max_size=26), min_size=1))
def test_span_hashes_match_iff_bytes_are_equal(strings):
    data, offsets = Texts.of(pa.array(strings))
    hashes = span_hashes(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@no_deadline_settings
@given(st.lists(st.integers(0, 1), min_size=13, max_size=200), st.integers(1, 13))
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = rolling_hashes(mix_hash(np.array(values)), window_size)[
        : len(windows)
    ].tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@no_deadline_settings
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 2**63, 2**64 - 1]), st.integers(0, 1)))
)
def test_hash_groups_distinguish_low_bits_and_check_values(pairs):
    groups = HashGroups(*np.array(pairs, np.uint64).reshape(-1, 2).T)
    assert groups.firsts.tolist() == [pairs.index(pair) for pair in sorted(set(pairs))]
    assert groups.spread(groups.sizes).tolist() == [pairs.count(pair) for pair in pairs]


def test_hash_index_finds_only_inserted_keys():
    keys = mix_hash(np.arange(4000))
    assert HashIndex.of(keys[:3000]).find(keys).tolist() == [*range(3000), *[-1] * 1000]


@pytest.mark.parametrize("width", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_table_returns_stored_counts_and_zero_for_missing_keys(size, width):
    hashes = mix_hash(np.arange(size + 100)) >> 3
    stored_hashes = np.sort(hashes[:size])
    hash_table = build_hash_table(
        stored_hashes, {"count": stored_hashes % 700 + 1}, 3, width
    )
    assert hash_table["count"][lookup_rows(hash_table, hashes, 3)].tolist() == [
        *(hashes[:size] % 700 + 1),
        *[0] * 100,
    ]


def test_saved_arrays_are_memory_mapped(spark, tmp_path):
    folder = ArrayFolder.create(spark, str(tmp_path / "with space"))
    folder.save("numbers", {"values": np.arange(100_000)})
    baseline_bytes = pa.total_allocated_bytes()
    values = folder.load("numbers")["values"]
    assert (
        values.sum() == sum(range(100_000))
        and pa.total_allocated_bytes() - baseline_bytes < 10_000
    )


def test_records_round_trip_through_packets():
    record_dtype = np.dtype([("key", "u8"), ("head", "S3")])
    records = to_records(
        record_dtype, key=np.arange(5), head=[b"a", b"bb", b"", b"ddd", b"e"]
    )
    packets = pa.table(address(records, np.array([7, 2, 7, 2, 9]), sender=1))
    assert packets["receiver"].to_pylist() == [2, 7, 9]
    assert (
        unpack_packets(packets, record_dtype)[0].tolist()
        == records[[1, 3, 0, 2, 4]].tolist()
    )


def test_shard_receives_one_request_per_block_for_hot_key(spark):
    request_dtype = np.dtype([("key", "u8")])

    def process_block(block):
        request_counts = yield LookupRequest(np.unique(load_word_hashes(block)[0]))
        yield [request_counts]

    def count_requests(_, requests):
        counts = Counter(requests["key"].tolist())
        return np.array([counts[key] for key in requests["key"].tolist()], np.int64)

    blocks = build_word_blocks(
        select_texts_with_id_flag(
            table(spark, [(doc_id, "hot " * 500) for doc_id in range(200)])
        )
    )
    counts_df = blocks.inquire(
        process_block,
        ShardHandler(request_dtype, np.dtype("i8"), count_requests),
        "heard long",
    )
    assert get_executed_plan(counts_df).count("Exchange") == 3
    assert to_multiset(counts_df) == {(blocks.numbers.count(),): blocks.numbers.count()}


def test_connected_components_handles_path_star_and_self_loops(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    star_edges = [(400, leaf) for leaf in range(100, 400)]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        (7, 7),
        (900, 900),
        (100, 400),
        (None, 3),
    ]
    components_df = connected_components(
        table_from_rows(spark, edges, "a long, b long")
    )
    assert to_multiset(components_df) == to_multiset(
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 100) for node in range(101, 401)),
        ]
    )
