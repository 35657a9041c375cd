"""Test the fill-in-the-middle (FIM) transform against a slicing-based reference, and verify that it is reversible."""

import hashlib
import random
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemill.llm import queries
from tablemill.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from tablemill.llm.skip_list import SkipList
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

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}
RESULT_COLUMNS = "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"


def reference_fill_in_middle(rows, unit, seed=1):
    for doc_id, text in rows:
        text = text or ""
        units = re.findall(UNIT_PATTERNS[unit], text)
        hash_key = text if doc_id is None else doc_id
        *split_hashes, fim_hash, spm_hash = struct.unpack(
            ">4I", hashlib.sha256(f"{seed}:{hash_key}".encode()).digest()[:16]
        )
        start, end = sorted(
            split_hash % (len(units) + 1) for split_hash in split_hashes
        )
        prefix, middle, suffix = map(
            "".join, (units[:start], units[start:end], units[end:])
        )
        if not text or re.search("<[PSM]>", text) or fim_hash % 100 >= 90:
            yield doc_id, len(units), "plain", None, None, text
        elif spm_hash % 100 < 20:
            yield doc_id, len(units), "spm", len(prefix), len(
                middle
            ), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            yield doc_id, len(units), "psm", len(prefix), len(
                middle
            ), f"<P>{prefix}<S>{suffix}<M>{middle}"


def generate_sentinel_like_rows(num_rows):
    rng = random.Random(num_rows)
    return [
        (doc_id, "".join(rng.choices("<<>>PSMé📘[`{@", k=rng.randrange(12))))
        for doc_id in range(num_rows)
    ]


@pytest.mark.parametrize("size", [0, 1, 15, 16, 17, 255, 256, 4095, 70_000])
def test_skip_list_maps_between_ranks_and_offsets(size):
    rng = np.random.default_rng(size)
    code_point_mask = rng.random(size) < 0.8
    unit_mask = code_point_mask & (rng.random(size) < np.linspace(-1, 1, size) ** 8)
    skip_list = SkipList(unit_mask, code_point_mask)
    offsets = np.append(np.flatnonzero(unit_mask), size)
    positions = skip_list.find(np.arange(len(offsets)))
    assert np.array_equal(positions.bytes, offsets)
    assert np.array_equal(
        positions.code_points, np.append(0, np.cumsum(code_point_mask))[offsets]
    )
    assert np.array_equal(
        skip_list.rank(np.arange(size + 1)), np.append(0, np.cumsum(unit_mask))
    )


@pytest.mark.parametrize(
    ("unit", "seed"), [("token", 1), ("character", 2), ("line", 3)]
)
def test_fill_in_middle_matches_reference(spark, unit, seed):
    rows = generate_dirty_corpus() + generate_sentinel_like_rows(600)
    docs_df = add_conflicting_columns(table(spark, rows)).withColumns(
        {"form": F.lit(1), "output": F.lit(2)}
    )
    fim_df = fill_in_middle(docs_df, unit, seed=seed)
    assert to_multiset(fim_df.select(*RESULT_COLUMNS)) == to_multiset(
        reference_fill_in_middle(rows, unit, seed)
    )
    assert set(fim_df.columns) == {*docs_df.columns, *RESULT_COLUMNS}


@pytest.mark.parametrize(
    "sentinels", [Sentinels(), Sentinels("<fim_prefix>", "📘S", "[M>")]
)
def test_restore_text_recovers_original_text(spark, sentinels):
    rows = generate_dirty_corpus() + generate_sentinel_like_rows(3000)
    fim_df = fill_in_middle(
        table(spark, rows), "character", 100, 50, sentinels=sentinels
    )
    restored_df = fim_df.select(
        "doc_id", restore_text(F.col("output"), F.col("form"), sentinels)
    )
    assert to_multiset(restored_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_handles_multi_megabyte_texts(spark):
    rows = [
        (1, " ".join(generate_words(random.Random(1), 700_000))),
        (2, "z" * 3_000_000),
        (3, "📘" * 800_000),
    ]
    assert to_multiset(
        fill_in_middle(table(spark, rows)).select(*RESULT_COLUMNS)
    ) == to_multiset(reference_fill_in_middle(rows, "token"))


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    for rows in ([], [(1, None)]):
        assert to_multiset(
            fill_in_middle(table(spark, rows)).select(*RESULT_COLUMNS)
        ) == to_multiset(reference_fill_in_middle(rows, "token"))
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle(table(spark, []), "sentence")
    for invalid_sentinels in [
        ("<a>", "<a>", "<b>"),
        ("ab", "bc", "x"),
        ("", "a", "b"),
        ("##", "a", "b"),
    ]:
        with pytest.raises(ValueError, match="sentinels"):
            Sentinels(*invalid_sentinels)


def test_fim_transforms_matches_sql_without_shuffle(spark):
    folder = get_data_folder("sf0.001")
    report_df = queries.fim_transforms(spark, folder)
    assert_matches_sql(report_df, queries.MIDDLE_FILLS_SQL, folder)
    assert (
        "Exchange" not in get_executed_plan(report_df)
        and get_executed_plan(report_df).count("ArrowEvalPython") == 1
    )
