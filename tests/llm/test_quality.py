"""Test quality metrics against a pure Python reference, and likelihood-ratio scores on held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tablemill.llm.arrays import combine_hashes, mix_hash
from tablemill.llm.quality import drop_low_quality, fit_log_ratios, evaluate_quality
from tablemill.llm.queries import quality_filter_results, load_trusted_ids
from tablemill.llm.texts import text_batches
from tablemill.llm.tokenizing import hash_strings
from tablemill.sources.tables import load_table
from tests.awkward_tables import read_rows
from tests.llm.corpora import (
    long_corpus,
    table,
    generate_dirty_corpus,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, to_multiset, get_data_folder

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    rows = generate_dirty_corpus()
    docs_df = add_conflicting_columns(table(spark, rows))
    log_ratios = fit_log_ratios(docs_df, table(spark, [(None, None)]))
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert to_multiset(
        evaluate_quality(docs_df, log_ratios).select(*METRIC_COLUMNS, "kept")
    ) == to_multiset((*row, not row[-1]) for row in expected)
    filtered_df = drop_low_quality(docs_df, log_ratios)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        row for row in docs_df.collect() if not reference_quality_metrics(row.text)[-1]
    )


def test_scores_favour_trusted_words_regardless_of_length_and_partitioning(spark):
    rows = [(1, "good fine " * 50), (2, "$$$ ### " * 50), (3, "good fine " * 500)]
    single_partition_ratios, multi_partition_ratios = (
        fit_log_ratios(table(spark, rows, num_partitions), table(spark, rows[:1] * 2))
        for num_partitions in (1, 3)
    )
    np.testing.assert_array_equal(single_partition_ratios, multi_partition_ratios)
    short_score, junk_score, long_score = (
        row.score
        for row in evaluate_quality(table(spark, rows), single_partition_ratios)
        .orderBy("doc_id")
        .collect()
    )
    assert junk_score < -1 < 0 < short_score and abs(short_score - long_score) < 0.02


def reference_feature_buckets(text):
    """Return hash buckets for unigrams, bigrams and word-shape bigrams. Only the hashing reuses library code."""

    def char_class(byte):
        return next(
            (
                low
                for low, high in (b"az", b"AZ", b"09", b"\x80\xff")
                if low <= byte <= high
            ),
            byte,
        )

    words = [word.encode() for word in words_of(text)]
    word_hashes = hash_strings(pa.array(words, pa.binary()))
    shapes = [256 * char_class(w[0]) + char_class(w[-1]) for w in words]
    shape_bigrams = [
        65536 * previous + current for previous, current in zip([0, *shapes], shapes)
    ]
    bigram_hashes = combine_hashes(
        np.append(np.uint64(0), word_hashes)[:-1], word_hashes
    )
    return [
        feature_hash >> 46
        for feature_hash in np.concatenate(
            [word_hashes, bigram_hashes, mix_hash(np.array(shape_bigrams))]
        ).tolist()
    ]


def test_scores_and_filter_results_match_reference_including_multi_megabyte_text(spark):
    rows = [
        *generate_dirty_corpus(),
        (-7, " ".join(f"${i}#" for i in range(900))),
        *long_corpus()[1:],
    ]
    trusted_ids = {doc_id for doc_id, _ in rows[15:45]} | {3}
    buckets_per_doc = [reference_feature_buckets(text) for _, text in rows]
    raw_counts = Counter(bucket for buckets in buckets_per_doc for bucket in buckets)
    target_counts = Counter(
        bucket
        for row, buckets in zip(rows, buckets_per_doc)
        if row[0] in trusted_ids
        for bucket in buckets
    )
    scale = target_counts.total() / raw_counts.total()
    expected = []
    for (doc_id, text), buckets in zip(rows, buckets_per_doc):
        score = sum(
            math.log((target_counts[bucket] + 1) / (raw_counts[bucket] * scale + 1))
            for bucket in buckets
        ) / max(len(buckets), 1)
        *metrics, base_failed = reference_quality_metrics(text)
        expected.append(
            (
                doc_id,
                *metrics,
                base_failed,
                score,
                not base_failed and score >= math.log(0.6),
            )
        )
    docs_df = table(spark, rows)
    scored_df = evaluate_quality(
        docs_df,
        fit_log_ratios(
            docs_df, table(spark, [(doc_id, None) for doc_id in trusted_ids])
        ),
    )
    assert_same_rows(scored_df.select(*METRIC_COLUMNS, "score", "kept"), expected)
    assert {(row[-3], row[-1]) for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_predicts_held_out_labels(spark):
    folder = get_data_folder("sf0.1")
    docs_df = load_table(spark, folder, "documents")
    scored_df = evaluate_quality(
        docs_df,
        fit_log_ratios(
            docs_df, load_trusted_ids(spark, folder).filter("doc_id % 2 = 0")
        ),
    )
    held_out_df = scored_df.join(
        load_table(spark, folder, "labels").filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = to_multiset(
        held_out_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )


def test_handles_empty_input(spark):
    assert (
        evaluate_quality(
            table(spark, []), fit_log_ratios(table(spark, []), table(spark, []))
        ).collect()
        == []
    )


def test_quality_report_matches_reference(spark):
    folder = get_data_folder("sf0.001")
    report_df = quality_filter_results(spark, folder)
    expected = [
        (row["doc_id"], *reference_quality_metrics(row["text"]))
        for row in read_rows(folder, "documents")
    ]
    assert to_multiset(report_df.select(METRIC_COLUMNS)) == to_multiset(expected)
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_filtering_limits_arrow_batch_size(spark, monkeypatch):
    def enforce_size_limit(batches):
        for batch in batches:
            if batch[0].nbytes > 4 << 20:
                raise MemoryError(f"A batch of {batch[0].nbytes} bytes")
            yield batch

    monkeypatch.setattr(
        "tablemill.llm.texts.text_batches",
        lambda batches: text_batches(enforce_size_limit(batches)),
    )
    text_expr = "concat_ws(' ', transform(sequence(id, id + 19), number -> repeat(string(number + 1000), 250)))"
    docs_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    assert drop_low_quality(docs_df, np.zeros(16)).count() == 500
