"""Classifiers that jobs can select by name. Each is trained on the ``features`` and ``label`` columns."""

from collections.abc import Callable
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.ml.forest import train_random_forest, has_only_continuous_features
from tablemill.ml.network import DenseNetworkClassifier
from tablemill.ml.splits import ROW_ID

_FOREST_PARTITION_ROWS = 250_000
_LARGE_FOREST_ROWS = 1_000_000


def logistic_regression(**params: Any) -> LogisticRegression:
    """Create a Spark logistic regression that, by default, is unregularised and runs to convergence."""
    return LogisticRegression(**{"maxIter": 500, "tol": 1e-8, **params})


class PenalisedLogisticRegression(Estimator):
    """L2-regularised logistic regression: minimises ``sum(log loss) + penalty * ||w||^2 / 2`` (intercept excluded)."""

    def __init__(self, penalty: float = 1.0):
        super().__init__()
        self.penalty = penalty

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        # Spark uses the mean loss, and by default regularises the weights of the standardised features.
        return logistic_regression(
            regParam=self.penalty / dataset.count(), standardization=False
        ).fit(dataset)


class RandomForest(Estimator):
    """Random forest of bootstrapped trees that considers ``sqrt(num_features)`` candidate features per split.

    Spark samples per partition, so rows are first repartitioned and sorted by a hash of their content and ``ROW_ID``,
    if present. This makes a seed reproducible on any cluster. With a million rows or more, training uses
    ``train_random_forest``, a much faster implementation of the same algorithm that draws different random numbers.
    Its model has no training ``summary``.
    """

    def __init__(self, trees: int = 100, max_depth: int = 8, seed: int = 42):
        super().__init__()
        self.forest = RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt"
        )

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        row_count = dataset.count()
        # Every row is processed once per tree, so even a small table benefits from several tasks.
        num_partitions = max(row_count // _FOREST_PARTITION_ROWS, 8)
        row_hash = F.xxhash64(
            F.unwrap_udt("features"),
            *(name for name in ("label", ROW_ID) if name in dataset.columns),
        )
        train_df = dataset.repartition(num_partitions, row_hash).sortWithinPartitions(
            row_hash
        )
        if row_count >= _LARGE_FOREST_ROWS and has_only_continuous_features(train_df):
            return train_random_forest(train_df, row_count, self.forest)
        return self.forest.fit(train_df)


ALGORITHMS: dict[str, Callable[..., Estimator]] = {
    "LogisticRegression": PenalisedLogisticRegression,
    "RandomForest": RandomForest,
    "NeuralNetwork": DenseNetworkClassifier,
}


def create_classifier(algorithm: str, **options: Any) -> Estimator:
    """Create the named classifier from ``ALGORITHMS``, configured with ``options``."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"Unknown algorithm {algorithm!r}; choose one of {', '.join(ALGORITHMS)}"
        )
    return ALGORITHMS[algorithm](**options)
