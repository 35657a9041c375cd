"""Model training jobs for CSV datasets."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.ml.classifiers import logistic_regression
from tablemill.ml.preprocessing import UnitVarianceScaler, ZeroImputer
from tablemill.ml.scoring import binary_label
from tablemill.ml.splits import ROW_ID, bernoulli_sample_mask, split_name_column
from tablemill.ml.stage import FittedStage
from tablemill.ml.tracking import Run, RunLog
from tablemill.operators.cleaning import drop_incomplete, fill_with_zero, is_complete
from tablemill.scratch import checkpoint_to_scratch
from tablemill.sources.csv import CsvSource, read_csv
from tablemill.sources.tables import Schema, table_from_rows

log = logging.getLogger(__name__)

_MAX_CLASSES = 1_000


def repartition_and_cache(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Rebalance partitions and checkpoint the parsed rows, since fitting scans them many times.

    Adds a generated ``ROW_ID`` column if no ``id_column`` is given.
    """
    rebalanced_df = df.hint("rebalance")
    return checkpoint_to_scratch(
        rebalanced_df
        if id_column
        else rebalanced_df.withColumn(ROW_ID, F.monotonically_increasing_id())
    )


class FeatureSets(NamedTuple):
    """Train and test samples with ``features``, ``scaled_features``, ``label`` and ``split`` columns."""

    samples: DataFrame
    feature_columns: Sequence[str]

    @property
    def train(self) -> DataFrame:
        return self.samples.filter(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.samples.filter(F.col("split") == "test").drop("split")

    def as_table(self) -> DataFrame:
        """Return both splits with the scaled feature vector flattened into ``scaled1``, ``scaled2`` and so on."""
        scaled_array = vector_to_array("scaled_features")
        scaled_cols = (
            scaled_array[index].alias(f"scaled{index + 1}")
            for index in range(len(self.feature_columns))
        )
        return self.samples.select(
            self.samples.columns[0], *scaled_cols, "label", "split"
        )


def prepare_features(
    spark: SparkSession,
    source: CsvSource,
    feature_columns: Sequence[str],
    target_column: str,
    *,
    id_column: str | None = None,
    train_share: float = 0.8,
    seed: int = 42,
    schema: Schema | None = None,
) -> FeatureSets:
    """Drop rows with missing values, scale the features to unit variance, and assign a random train/test split."""
    samples_df = repartition_and_cache(
        drop_incomplete(read_csv(spark, source, schema)), id_column
    )
    id_column = id_column or ROW_ID
    scaled_df = (
        UnitVarianceScaler(feature_columns).fit(samples_df).transform(samples_df)
    )
    split = split_name_column(~bernoulli_sample_mask(id_column, train_share, seed))
    label = column(target_column).alias("label")
    return FeatureSets(
        scaled_df.select(id_column, "features", "scaled_features", label, split),
        feature_columns,
    )


class TrainedClassifier(NamedTuple):
    """A model fitted on raw feature columns, with its training row count."""

    model: PipelineModel
    training_rows: int

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and per-feature coefficients. Requires a linear model."""
        assembler, linear_model = self.model.stages
        terms = [
            ("intercept", linear_model.intercept),
            *zip(assembler.getInputCols(), linear_model.coefficients.toArray()),
        ]
        rows = ((term, weight, self.training_rows) for term, weight in terms)
        return table_from_rows(
            spark, rows, "term string, coefficient double, training_rows bigint"
        )


def fit_classifier(
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    classifier: Estimator | None = None,
) -> TrainedClassifier:
    """Fit a binary classifier on the rows that have no missing features and a label of 0 or 1.

    ``classifier`` can be any estimator that predicts ``label`` from ``features``. It defaults to unregularized
    logistic regression.
    """
    label = column(label_column)
    valid_df = df.filter(is_complete(df, feature_columns) & label.isin(0, 1))
    # Use handleInvalid="keep" so the saved model can also score rows with missing values.
    assembler = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features", handleInvalid="keep"
    )
    train_df = repartition_and_cache(
        assembler.transform(valid_df).select("features", binary_label(label == 1))
    )
    if not (count := train_df.count()):
        raise ValueError("No complete, labelled rows are left to train on")
    return TrainedClassifier(
        PipelineModel([assembler, (classifier or logistic_regression()).fit(train_df)]),
        count,
    )


def train_classifier(
    spark: SparkSession,
    source: CsvSource,
    feature_columns: Sequence[str],
    label_column: str,
    classifier: Estimator | None = None,
    schema: Schema | None = None,
) -> TrainedClassifier:
    """Run ``fit_classifier`` on CSV files."""
    return fit_classifier(
        read_csv(spark, source, schema), feature_columns, label_column, classifier
    )


class PredictionDecoder(FittedStage):
    """Maps ``prediction`` from a class index back to its original label in ``classes``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", F.get(F.lit(self["classes"]), F.col("prediction").cast("int"))
        )


class TrackedModel(NamedTuple):
    """A fitted model with its tracking run, and its training samples with and without scores."""

    model: PipelineModel
    run: Run
    scored: DataFrame
    samples: DataFrame


class ScaledFeatureSelector(FittedStage):
    """Replaces ``features``, the default classifier input column, with ``scaled_features``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop("features").withColumnRenamed("scaled_features", "features")


def fill_and_drop_missing(
    df: DataFrame, fill_columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Fill missing values in ``fill_columns`` with zero, then drop rows missing any ``required`` value."""
    return drop_incomplete(fill_with_zero(df, fill_columns), required)


def train_multiclass(
    spark: SparkSession,
    source: CsvSource,
    feature_columns: Sequence[str],
    label_column: str,
    classifier: Estimator | None = None,
    *,
    required: Sequence[str] = (),
    run_log: RunLog | None = None,
    experiment: str = "multiclass",
    schema: Schema | None = None,
) -> TrackedModel:
    """Fit and save a multiclass classifier on numeric, boolean and string features.

    ``classifier`` can be any estimator that predicts ``label`` from ``features`` and outputs a ``probability``. It
    defaults to unregularized multinomial logistic regression. Missing features and labels are filled with zero, then
    rows missing a ``required`` value are dropped. Row counts after loading, cleaning and feature preparation are
    logged and recorded as run metrics. Each scored row has a ``prediction`` and ``p_actual``, the predicted
    probability of its true label.
    """
    classifier = classifier or logistic_regression(family="multinomial")
    run = (run_log or RunLog(spark)).start_run(experiment, type(classifier).__name__)

    def record_and_check_row_count(stage: str, count: int) -> None:
        run.record({f"{stage}_rows": count})
        log.info("%s: %d rows are %s", experiment, count, stage)
        if not count:
            raise ValueError(f"No rows are left to train on once they are {stage}")

    raw_df = repartition_and_cache(read_csv(spark, source, schema)).drop(ROW_ID)
    record_and_check_row_count("loaded", raw_df.count())
    cleaned_df = fill_and_drop_missing(
        raw_df, [*feature_columns, label_column], required
    )
    class_counts = _count_rows_per_class(cleaned_df, label_column)
    record_and_check_row_count("cleaned", sum(class_counts.values()))

    classes = sorted(class_counts)
    class_index = (F.array_position(F.lit(classes), column(label_column)) - 1).cast(
        "int"
    )
    preprocessor = PipelineModel(
        [
            *UnitVarianceScaler(feature_columns).fit(cleaned_df).stages,
            ScaledFeatureSelector(),
        ]
    )
    label = class_index.alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}},
    )
    train_df = checkpoint_to_scratch(
        preprocessor.transform(cleaned_df).select("features", label)
    )
    record_and_check_row_count("prepared", train_df.count())

    imputer = ZeroImputer(names=list(feature_columns))
    model = PipelineModel(
        [
            imputer,
            *preprocessor.stages,
            classifier.fit(train_df),
            PredictionDecoder(classes=classes),
        ]
    )
    run.save_model("model", model)
    run.finish()
    p_actual = F.get(vector_to_array("probability"), class_index).alias("p_actual")
    scored_df = model.transform(cleaned_df).select(
        *map(column, raw_df.columns), p_actual, "prediction"
    )
    return TrackedModel(model, run, scored_df, cleaned_df)


def predict_class_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return one row per input row and ``class_label``, with its ``probability`` and a ``predicted`` flag."""
    classes = model.stages[-1]["classes"]
    class_probs = F.posexplode(
        F.slice(vector_to_array("probability"), 1, len(classes))
    ).alias("_class", "_chance")
    class_label = F.get(F.lit(classes), "_class")
    return (
        model.transform(df)
        .select(*map(column, df.columns), "prediction", class_probs)
        .select(
            *map(column, df.columns),
            class_label.alias("class_label"),
            F.col("_chance").alias("probability"),
            (class_label == F.col("prediction")).alias("predicted"),
        )
    )


def _count_rows_per_class(df: DataFrame, label_column: str) -> dict:
    class_counts = dict(df.groupBy(column(label_column)).count().take(_MAX_CLASSES + 1))
    if len(class_counts) > _MAX_CLASSES:
        raise ValueError(
            f"{label_column} has more than {_MAX_CLASSES} values, so it is no class label"
        )
    return class_counts
