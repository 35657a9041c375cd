"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tablemill.llm import language_model
from tablemill.llm.blocks import BLOCK_SIZE_SETTING
from tablemill.llm.language_model import (
    BlockedCorpus,
    LanguageModel,
    estimate_discounts,
    score_documents,
    train_language_model,
)
from tablemill.llm.queries import language_model_scores
from tablemill.session import changed_settings
from tests.awkward_tables import read_rows
from tests.llm.corpora import (
    long_corpus,
    split_lowercase_words,
    table,
    generate_dirty_corpus,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder

BEGIN, END = " begin", " end"


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token for text in texts for token in [*split_lowercase_words(text), END]
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        self.discounts = {}
        self.extensions = defaultdict(list)
        for length in range(order, 0, -1):
            self.counts[length - 1] = Counter(
                ngram[1:] for ngram in self.counts[length]
            )
            counts_of_counts = Counter(self.counts[length].values())
            self.discounts[length] = [
                0,
                *estimate_discounts(
                    counts_of_counts[1],
                    counts_of_counts[2],
                    counts_of_counts[3],
                    counts_of_counts[4],
                ),
            ]
            for ngram, count in self.counts[length].items():
                self.extensions[ngram[:-1]].append(
                    (count, self.discounts[length][min(count, 3)])
                )
        self.contexts = {
            context: list(map(sum, zip(*rows)))
            for context, rows in self.extensions.items()
        }

    def ngrams(self, text):
        tokens = [*[BEGIN] * (self.order - 1), *split_lowercase_words(text), END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        count, (total, backoff_mass) = self.counts[len(ngram)][
            ngram
        ], self.contexts.get(ngram[:-1], (1, 1))
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total

    def score(self, text):
        ngrams = self.ngrams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_scores_match(scores_df, rows, reference_model):
    def sort_rows(results):
        return sorted(results, key=lambda row: (str(row[0]), row[1]))

    actual = sort_rows(
        scores_df.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        ).collect()
    )
    expected = sort_rows(
        (doc_id, *reference_model.score(text)) for doc_id, text in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-6
    )


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(100, 1, 50, 1)
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_on_dirty_corpus(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(language_model, "_WORTH_A_WAVE", 100)
    rows = generate_dirty_corpus()
    model = train_language_model(
        add_conflicting_columns(table(spark, rows[::2])), str(tmp_path), order
    )
    scores_df = score_documents(
        add_conflicting_columns(table(spark, rows)), model, waves=2
    )
    assert_scores_match(
        scores_df, rows, ReferenceLanguageModel([text for _, text in rows[::2]], order)
    )


def test_next_token_probabilities_sum_to_one():
    reference_model = ReferenceLanguageModel(
        [text for _, text in generate_dirty_corpus()], 3
    )
    for context in [(BEGIN, BEGIN), ("ha", "ha"), ("to", "mi"), ("unseen", "to")]:
        assert sum(
            reference_model.probability((*context, word))
            for word in [*reference_model.words, "unseen"]
        ) == pytest.approx(1)


def test_saved_model_scores_match_with_more_partitions_and_overwrite_is_rejected(
    spark, tmp_path, through_relays
):
    rows = generate_dirty_corpus(1)
    train_language_model(table(spark, rows), str(tmp_path), order=2)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        scores_df = score_documents(
            table(spark, rows), LanguageModel.load(spark, str(tmp_path)), waves=1
        )
    assert_scores_match(
        scores_df, rows, ReferenceLanguageModel([text for _, text in rows], 2)
    )
    with pytest.raises(FileExistsError):
        train_language_model(table(spark, rows), str(tmp_path))


def test_handles_multi_megabyte_text(spark, tmp_path):
    rows = long_corpus()[1:]
    scores_df = score_documents(
        table(spark, rows), train_language_model(table(spark, rows[:1]), str(tmp_path))
    )
    assert_scores_match(scores_df, rows, ReferenceLanguageModel([rows[0][1]], 3))


def test_handles_empty_tables(spark, tmp_path):
    model = train_language_model(table(spark, []), str(tmp_path), order=2)
    assert score_documents(table(spark, []), model, waves=1).count() == 0
    assert score_documents(table(spark, [(1, "a b")]), model, waves=1).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]


def test_report_beats_unigram_baseline_on_held_out_documents(spark):
    folder = get_data_folder("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    scores_df = language_model_scores(spark, folder)
    assert_scores_match(scores_df, rows, reference_model)
    held_out_rows = scores_df.filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in held_out_rows} == {
        (doc_id, reference_model.words.total()) for doc_id in held_out_ids
    }
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_report_looks_up_trigrams_only_for_held_out_documents(spark, monkeypatch):
    original_lookup = language_model._look_up
    trigram_lookups = spark.sparkContext.accumulator(0)

    def lookup_spy(*args):
        trigram_lookups.add(int((args[-1]["length"] == 3).sum()))
        return original_lookup(*args)

    monkeypatch.setattr(language_model, "_look_up", lookup_spy)
    held_out_rows = (
        language_model_scores(spark, get_data_folder("sf0.001"))
        .filter("held_out")
        .collect()
    )
    assert 0 < trigram_lookups.value <= sum(row.n_tokens + 1 for row in held_out_rows)


@pytest.mark.parametrize("order", [3, 4])
def test_skips_lookup_for_singleton_training_ngrams(
    spark, tmp_path, monkeypatch, order
):
    original_lookup = language_model._look_up
    ngram_lookups = spark.sparkContext.accumulator(0)

    def lookup_spy(*args):
        ngram_lookups.add(int((args[-1]["length"] > 1).sum()))
        return original_lookup(*args)

    monkeypatch.setattr(language_model, "_look_up", lookup_spy)
    rows = [
        (1, " ".join(f"w{i}" for i in range(2000))),
        (2, "w7 w8 w9 w3"),
        (2, None),
        (None, ""),
    ]
    corpus = BlockedCorpus(table(spark, rows))
    model = train_language_model(corpus, str(tmp_path), order)
    scores_df = score_documents(corpus, model)
    assert 0 < ngram_lookups.value < 50
    assert to_multiset(scores_df) == to_multiset(
        score_documents(table(spark, rows), model)
    )


@pytest.mark.parametrize("order", [1, 3])
def test_blocked_corpus_and_dataframe_scores_match_on_dirty_rows(
    spark, tmp_path, monkeypatch, own_scratch, order
):
    monkeypatch.setattr(language_model, "_WORTH_A_WAVE", 100)
    rows = [
        *generate_dirty_corpus(),
        (None, "ha ha"),
        (-5, None),
        (-5, ""),
        (-5, "ha ha"),
        (-5, "ha ha"),
    ]
    docs_df = table(spark, rows)
    corpus = BlockedCorpus(docs_df)
    corpus_paths = set(own_scratch.iterdir())
    model = train_language_model(corpus, str(tmp_path), order)
    scores_df = score_documents(corpus, model, waves=2)
    corpus.drop()
    assert corpus_paths and not corpus_paths & set(own_scratch.iterdir())
    assert to_multiset(scores_df) == to_multiset(
        score_documents(docs_df, model, waves=1)
    )
    assert_scores_match(
        scores_df, rows, ReferenceLanguageModel([text for _, text in rows], order)
    )


def test_cached_training_counts_are_not_reused_for_other_models(spark, tmp_path):
    rows = [(1, "a b c a b c"), (2, "a b d")]
    corpus = BlockedCorpus(table(spark, rows))
    empty_corpus = BlockedCorpus(table(spark, []))
    train_language_model(corpus, f"{tmp_path}/own", order=2)
    other_model = train_language_model(
        table(spark, rows[1:]), f"{tmp_path}/other", order=2
    )
    assert_scores_match(
        score_documents(corpus, other_model),
        rows,
        ReferenceLanguageModel([rows[1][1]], 2),
    )
    assert (
        score_documents(
            empty_corpus,
            train_language_model(empty_corpus, f"{tmp_path}/empty", order=2),
        ).count()
        == 0
    )


def test_failed_training_does_not_corrupt_earlier_model_scores(
    spark, tmp_path, monkeypatch
):
    rows = [(1, "a b c d"), (2, "a b c e")]
    corpus = BlockedCorpus(table(spark, rows))
    model = train_language_model(corpus, f"{tmp_path}/earlier")
    discounts_for_two_orders = [[0.5, 1.0, 1.5]] * 2
    monkeypatch.setattr(
        language_model, "estimate_discounts", lambda *_: discounts_for_two_orders.pop()
    )
    with pytest.raises(IndexError):
        train_language_model(corpus, f"{tmp_path}/later", order=4)
    assert_scores_match(
        score_documents(corpus, model),
        rows,
        ReferenceLanguageModel([text for _, text in rows], 3),
    )


@pytest.mark.parametrize("order", [3, 4])
def test_blocks_do_not_emit_zero_count_ngrams(spark, tmp_path, monkeypatch, order):
    original_store_counts = language_model._store_counts
    zero_count_ngrams = spark.sparkContext.accumulator(0)

    def store_counts_spy(folder, length, *args):
        if 1 < length < order:
            zero_count_ngrams.add(
                int(((args[-1]["count"] == 0) & (args[-1]["total"] == 0)).sum())
            )
        return original_store_counts(folder, length, *args)

    monkeypatch.setattr(language_model, "_store_counts", store_counts_spy)
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "e b c d"),
        (3, "a b c e"),
        (4, None),
        (None, ""),
        (None, "a b c d"),
    ]
    docs_df = table(spark, rows).repartitionByRange(4, "doc_id")
    with changed_settings(spark, {BLOCK_SIZE_SETTING: "1"}):
        corpus = BlockedCorpus(docs_df)
    assert corpus.blocks.numbers.count() > 2
    model = train_language_model(corpus, str(tmp_path), order)
    assert zero_count_ngrams.value == 0
    assert_scores_match(
        score_documents(corpus, model),
        rows,
        ReferenceLanguageModel([text for _, text in rows], order),
    )
