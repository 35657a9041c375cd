"""Test feature preprocessing and train/test splits."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablemill.ml.categories import CategoryIndexer, CategoryIndexModel
from tablemill.ml.preprocessing import TypeBasedPreprocessor
from tablemill.ml.splits import exact_sample_mask
from tablemill.ml.training import prepare_features
from tablemill.plans.samples import NUMERIC_FEATURES, approx_median_impute, split_exact
from tablemill.sources.csv import write_csv
from tablemill.sources.tables import load_table, table_from_rows
from tests.awkward_tables import read_rows
from tests.support import to_multiset, get_data_folder


def test_reloaded_model_outputs_numeric_then_one_hot_features(spark, tmp_path):
    schema = "colour string, size double, blank string, seen date"
    day = date(2024, 5, 6)
    train_df = table_from_rows(
        spark, [("red", 1.0, None, day), ("blue", 3.0, None, day)], schema
    )
    TypeBasedPreprocessor(train_df.columns).fit(train_df).save(f"{tmp_path}/model")
    test_rows = [
        ("red", 5.0, "x", date(2025, 5, 4)),
        (None, math.nan, None, None),
        ("green", 1.0, None, day),
    ]
    features_df = PipelineModel.load(f"{tmp_path}/model").transform(
        table_from_rows(spark, test_rows, schema)
    )
    assert {
        row.colour: row.features.toArray().tolist() for row in features_df.collect()
    } == {
        "red": [3, 1, 0, -2, 0, 1],
        None: [0, 0, 0, 0, 1, 0],
        "green": [-1, 0, 0, 0, 0, 0],
    }


@pytest.mark.parametrize("commonest_first", [False, True])
def test_indexes_high_and_low_cardinality_columns_consistently(
    spark, at_scale, tmp_path, commonest_first
):
    train_rows = [
        (f"📘{n % 300}" if n % 2 else f"ｚ{n % 170}", "ｚ📘a"[n % 3])
        for n in range(900)
    ]
    schema = "many string, few string"
    model = CategoryIndexer(["many", "few"], commonest_first).fit(
        table_from_rows(spark, train_rows, schema)
    )
    assert list(model["listed"]) == ["few"]
    model.save(f"{tmp_path}/model")

    def build_expected_index(values):
        counts = Counter(values)
        by_frequency = sorted(counts, key=lambda value: (-counts[value], value))
        index_by_value = {
            value: index
            for index, value in enumerate(
                by_frequency if commonest_first else sorted(counts)
            )
        }
        return index_by_value | {
            None: index_by_value[by_frequency[0]],
            "unseen": len(index_by_value),
        }

    rows, (high_cardinality_index, low_cardinality_index) = [
        *train_rows,
        (None, None),
        ("unseen", "unseen"),
    ], map(build_expected_index, zip(*train_rows))
    indexed_df = CategoryIndexModel.load(f"{tmp_path}/model").transform(
        table_from_rows(spark, rows, schema)
    )
    assert to_multiset(indexed_df) == to_multiset(
        (first, second, high_cardinality_index[first], low_cardinality_index[second])
        for first, second in rows
    )


def test_imputes_one_approximate_median_per_column(spark, awkward_folder):
    samples = read_rows(awkward_folder, "numeric_samples")
    imputed_rows = {
        row.sample_id: row
        for row in approx_median_impute(spark, awkward_folder).collect()
    }
    for column in NUMERIC_FEATURES:
        finite_values = {
            row["sample_id"]: row[column]
            for row in samples
            if row[column] is not None and math.isfinite(row[column])
        }
        assert all(
            imputed_rows[sample_id][column] == value
            for sample_id, value in finite_values.items()
        )
        (fill_value,) = {
            row[column]
            for sample_id, row in imputed_rows.items()
            if sample_id not in finite_values
        }
        values = np.array(list(finite_values.values()))
        assert max((values < fill_value).mean(), (values > fill_value).mean()) <= 0.501


@pytest.mark.parametrize(("count", "drawn"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_exact_sample_size_rounds_up(spark, count, drawn):
    df = spark.range(count)
    assert df.filter(exact_sample_mask(df, "id", 0.2, seed=1)).count() == drawn


def test_sample_depends_only_on_seed(spark):
    def collect_sample(df, seed, **kwargs):
        return to_multiset(df.filter(exact_sample_mask(df, "id", 0.2, seed, **kwargs)))

    df = spark.range(5_001)
    assert collect_sample(df, 1) == collect_sample(
        df.repartition(3).sortWithinPartitions(F.desc("id")), 1, few_lots=2
    )
    assert (collect_sample(df, 1) & collect_sample(df, 2)).total() == pytest.approx(
        200, abs=60
    )


def test_sample_is_uniform_across_id_ranges(spark):
    is_test = np.array(
        [
            row.split == "test"
            for row in sorted(split_exact(spark, get_data_folder("sf0.01")).collect())
        ]
    )
    assert is_test.sum() == math.ceil(len(is_test) / 5)
    assert all(
        abs(bucket.sum() - len(bucket) / 5) <= 2 * math.sqrt(len(bucket))
        for bucket in np.array_split(is_test, 10)
    )


def test_train_and_test_sets_are_scaled_and_disjoint(spark, awkward_folder, tmp_path):
    write_csv(load_table(spark, awkward_folder, "numeric_samples"), f"{tmp_path}/csv")
    splits = prepare_features(
        spark, f"{tmp_path}/csv", NUMERIC_FEATURES, "target", id_column="sample_id"
    )
    samples = np.array(
        [list(row.values()) for row in read_rows(awkward_folder, "numeric_samples")],
        dtype=float,
    )
    expected = np.array(sorted(samples[np.isfinite(samples).all(axis=1)].tolist()))
    expected[:, 1:4] /= expected[:, 1:4].std(axis=0, ddof=1)
    assert np.array(sorted(splits.as_table().drop("split").collect())) == pytest.approx(
        expected
    )

    train_ids, test_ids = (
        {row.sample_id for row in split_df.collect()}
        for split_df in (splits.train, splits.test)
    )
    assert splits.train.columns == ["sample_id", "features", "scaled_features", "label"]
    assert train_ids.isdisjoint(test_ids) and len(train_ids | test_ids) == len(expected)
    assert abs(len(train_ids) / len(expected) - 0.8) <= 2 / math.sqrt(len(expected))
