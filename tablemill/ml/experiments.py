"""Tracked experiments: preprocess, split, fit a named algorithm, evaluate, log metrics and save the model."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.ml.classifiers import create_classifier
from tablemill.ml.network import DenseNetworkModel
from tablemill.ml.preprocessing import TypeBasedPreprocessor
from tablemill.ml.scoring import binary_label, score
from tablemill.ml.splits import ROW_ID, exact_sample_mask, split_name_column
from tablemill.ml.tracking import RunLog
from tablemill.ml.training import TrackedModel, repartition_and_cache
from tablemill.operators.cleaning import drop_incomplete
from tablemill.scratch import checkpoint_to_scratch
from tablemill.sources.csv import CsvSource, read_csv
from tablemill.sources.tables import Schema


def run_experiment(
    spark: SparkSession,
    algorithm: str,
    feature_columns: Sequence[str],
    source: CsvSource,
    *,
    target_column: str = "target",
    positive: Any = None,
    id_column: str | None = None,
    date_columns: Sequence[str] | None = None,
    fill_gaps: bool = True,
    learn_from_test: bool = True,
    test_share: float = 0.2,
    split_seed: int = 42,
    run_log: RunLog | None = None,
    experiment: str = "classification",
    schema: Schema | None = None,
    **options: Any,
) -> TrackedModel:
    """Train one of ``classifiers.ALGORITHMS``, configured with ``options``, on samples read from CSV files.

    The run logs the test set's metrics and confusion counts, and saves the model together with its preprocessing
    stages as ``<algorithm>_model``. Each scored sample has its ID, ``label``, ``split``, ``probability`` and
    ``prediction``.

    Args:
        positive: The target value of class 1; all other values, including null, are class 0. May also be a boolean
            Column, in which case rows where it is null are dropped. If omitted, the target must be 0 or 1.
        id_column: A unique ID column, which makes the split independent of the file layout.
        date_columns: See ``TypeBasedPreprocessor``.
        fill_gaps: Whether to impute missing features instead of dropping the affected samples.
        learn_from_test: Whether to fit preprocessing (medians, scales and categories) on all rows. Disable it to
            prevent test set leakage into preprocessing. The classifier itself is never trained on test rows.
    """
    classifier = create_classifier(algorithm, **options)
    run = (run_log or RunLog(spark)).start_run(experiment, algorithm)

    labelled_df = _add_binary_label(
        read_csv(spark, source, schema),
        target_column,
        positive,
        [id_column, *feature_columns],
    )
    samples_df = repartition_and_cache(
        labelled_df if fill_gaps else drop_incomplete(labelled_df, feature_columns),
        id_column,
    )
    id_column = id_column or ROW_ID
    is_test = exact_sample_mask(samples_df, id_column, test_share, split_seed)
    train_df = samples_df.filter(~is_test)
    if train_df.isEmpty():
        raise ValueError("No rows are left to train on")

    preprocessor = TypeBasedPreprocessor(
        feature_columns, date_columns, default_median=0.0
    )
    preprocessor_model = preprocessor.fit(samples_df if learn_from_test else train_df)
    features_df = preprocessor_model.transform(train_df).select(
        column(id_column).alias(ROW_ID), "features", "label"
    )
    classifier_model = classifier.fit(checkpoint_to_scratch(features_df))
    model = PipelineModel([*preprocessor_model.stages, classifier_model])
    samples_df = samples_df.select("*", split_name_column(is_test))
    scored_df = checkpoint_to_scratch(
        score(model, samples_df).select(
            id_column, "label", "split", "probability", "prediction"
        )
    )

    run.evaluate(
        scored_df.filter(F.col("split") == "test"), F.col("label"), F.col("prediction")
    )
    if isinstance(classifier_model, DenseNetworkModel):
        run.record(classifier_model["report"])
    run.save_model(f"{algorithm}_model", model)
    run.finish()
    return TrackedModel(model, run, scored_df, samples_df)


def _add_binary_label(
    df: DataFrame, target_column: str, positive: Any, keep_columns: Sequence[str | None]
) -> DataFrame:
    target = column(target_column)
    if positive is None:
        positive = F.when(target.isin(0, 1), target == 1)
    is_positive = (
        positive if isinstance(positive, Column) else target.eqNullSafe(positive)
    )
    return df.filter(is_positive.isNotNull()).select(
        *(column(name) for name in keep_columns if name), binary_label(is_positive)
    )
