"""Test the large-dataset random forest trainer against Spark ML's tree models."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tablemill.ml import classifiers, forest
from tablemill.ml.classifiers import RandomForest


def generate_labelled_points(spark, num_rows: int, width: int = 2):
    """Generate three-class data with noisy labels derived from a continuous and a low-cardinality feature."""
    features = [
        F.sin("id"),
        F.col("id") % 7 - 2.0,
        *(F.cos(F.col("id") * i) for i in range(2, width)),
    ]
    noisy_score = features[0] + features[1] / 4 + F.hash("id") / 2**32
    label = (noisy_score > 0).cast("int") + (noisy_score > 0.8).cast("int")
    return spark.range(num_rows).select(
        "id", array_to_vector(F.array(features)).alias("features"), label.alias("label")
    )


def predict_probabilities(model, df) -> np.ndarray:
    return np.array(
        model.transform(df)
        .orderBy("id")
        .select(vector_to_array("probability"))
        .collect()
    )


def test_single_tree_without_bootstrap_matches_spark_decision_tree(spark, monkeypatch):
    monkeypatch.setattr(
        forest, "_bootstrap", lambda row_seeds, *_: np.ones(len(row_seeds), np.uint8)
    )
    df = generate_labelled_points(spark, 4_000)
    model = forest.train_random_forest(
        df, 4_000, RandomForestClassifier(numTrees=1, maxDepth=5, seed=1)
    )
    spark_model = DecisionTreeClassifier(maxDepth=5).fit(df)
    assert model.totalNumNodes == spark_model.numNodes
    assert predict_probabilities(model, df) == pytest.approx(
        predict_probabilities(spark_model, df), abs=1e-12
    )
    assert model.featureImportances.toArray() == pytest.approx(
        spark_model.featureImportances.toArray()
    )


def test_large_dataset_uses_block_training_on_all_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        RandomForestClassifier, "_fit", lambda *_: pytest.fail("fitted row by row")
    )
    model = RandomForest(trees=3, max_depth=2).fit(
        generate_labelled_points(spark, 1_000_000)
    )
    model.save(path := f"{tmp_path}/forest")
    sample_counts = {
        root.nodeData.rawCount
        for root in spark.read.parquet(f"{path}/data")
        .filter("nodeData.id = 0")
        .collect()
    }
    assert list(sample_counts) == pytest.approx([1_000_000] * 3, rel=0.005)
    assert (
        RandomForestClassificationModel.load(path).toDebugString == model.toDebugString
    )


def test_forest_is_independent_of_block_size_and_pass_count(spark, monkeypatch):
    df = generate_labelled_points(spark, 900, width=5)
    estimator = RandomForestClassifier(numTrees=3, maxDepth=2, seed=-7)
    expected = predict_probabilities(forest.train_random_forest(df, 900, estimator), df)
    monkeypatch.setattr(forest, "_BLOCK_ROWS", 17)
    monkeypatch.setattr(forest, "_PASS_CELLS", 1_000)
    assert (
        predict_probabilities(forest.train_random_forest(df, 900, estimator), df)
        == expected
    ).all()


def test_bootstrap_weights_are_poisson_and_uncorrelated_across_trees():
    rng = np.random.default_rng(0)
    row_seeds, multipliers = (
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (200_000, 5)
    )
    weights = np.array(
        [
            forest._bootstrap(row_seeds, multiplier, forest._poisson_quantiles())
            for multiplier in multipliers | 1
        ]
    )
    expected = [math.exp(-1) / math.factorial(count) for count in range(5)]
    assert np.bincount(weights.ravel())[:5] / weights.size == pytest.approx(
        expected, abs=0.002
    )
    assert np.corrcoef(weights) == pytest.approx(np.eye(5), abs=0.01)


@pytest.mark.parametrize(
    ("value", "label", "problem"),
    [(math.nan, 1, "must not be NaN"), (1.0, 0.5, "whole numbers")],
)
def test_rejects_invalid_training_rows(spark, value, label, problem):
    df = (
        spark.range(3)
        .select(array_to_vector(F.array(F.lit(value))), F.lit(label))
        .toDF("features", "label")
    )
    with pytest.raises(Exception, match=problem):
        forest.train_random_forest(df, 3, RandomForestClassifier(seed=1))


def test_nominal_features_use_categorical_splits_on_large_datasets(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "_LARGE_FOREST_ROWS", 1)
    category = (F.col("id") % 3.0).alias(
        "kind", metadata={"ml_attr": {"type": "nominal", "num_vals": 3}}
    )
    labelled_df = spark.range(90).select(
        category, (F.col("id") % 3 == 1).cast("int").alias("label")
    )
    df = VectorAssembler(inputCols=["kind"], outputCol="features").transform(
        labelled_df
    )
    assert (
        RandomForest(trees=3, max_depth=1)
        .fit(df)
        .transform(df)
        .filter("prediction <> label")
        .isEmpty()
    )
