"""Test fitted models against NumPy reference solutions (Newton's method) or by holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tablemill.ml import network
from tablemill.ml.classifiers import RandomForest, create_classifier
from tablemill.ml.experiments import run_experiment
from tablemill.ml.scoring import score_with_saved_model
from tablemill.ml.splits import ROW_ID
from tablemill.ml.tracking import RunLog
from tablemill.ml.training import train_classifier, train_multiclass
from tablemill.plans.exams import (
    EXAM_SCHEMA,
    HEART_FEATURES,
    diagnosis_probabilities,
    heart_feature_table,
    illness_experiment,
    run_metrics_log,
    train_heart_model,
)
from tablemill.plans.samples import (
    NUMERIC_FEATURES,
    mixed_experiment,
    numeric_experiment,
    saved_model_scoring,
    train_only_experiment,
)
from tablemill.session import TASK_ROWS_SETTING
from tablemill.sources.csv import CsvFiles, write_csv
from tablemill.sources.tables import load_table
from tests.support import to_multiset, get_data_folder, settings


def fit_reference_weights(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    """Return the intercept and weights minimising total log loss plus the L2 term ``penalty * ||w||^2 / 2``."""
    design_matrix = np.c_[np.ones(len(features)), features]
    ridge = np.diag([0.0] + [penalty] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = predict_probabilities(features, weights)
        hessian = (
            design_matrix.T
            @ (design_matrix * (probabilities * (1 - probabilities))[:, None])
            + ridge
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + ridge @ weights
        )
    return weights


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def to_pandas_by_id(df) -> pd.DataFrame:
    pdf = df.toPandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def filter_valid_samples(samples: pd.DataFrame, feature_cols) -> pd.DataFrame:
    return samples[
        np.isfinite(samples[list(feature_cols)]).all(axis=1)
        & samples.target.isin([0, 1])
    ]


@pytest.fixture
def exported(spark, tmp_path):
    """Provide a function that exports a table to CSV and returns its DataFrame and the output path."""

    def export(table: str, folder: str | None = None):
        df = load_table(spark, folder or get_data_folder("sf0.01"), table)
        write_csv(df, f"{tmp_path}/{table}")
        return df, f"{tmp_path}/{table}"

    return export


def test_logistic_regression_converges_to_optimum(spark, exported):
    df, path = exported("numeric_samples")
    valid_samples = filter_valid_samples(to_pandas_by_id(df), NUMERIC_FEATURES)
    terms = (
        train_classifier(spark, path, NUMERIC_FEATURES, "target")
        .coefficients(spark)
        .toPandas()
    )
    assert list(terms.term) == ["intercept", *NUMERIC_FEATURES] and set(
        terms.training_rows
    ) == {len(valid_samples)}
    expected = fit_reference_weights(
        valid_samples[list(NUMERIC_FEATURES)].to_numpy(),
        valid_samples.target.to_numpy(),
    )
    assert terms.coefficient.to_numpy() == pytest.approx(expected, rel=1e-5)


def test_training_accepts_custom_classifier_and_rejects_empty_dataset(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y,z\n1,0,\n2,1,\n")
    trained = train_classifier(
        spark, str(tmp_path), ["x"], "y", DecisionTreeClassifier()
    )
    assert isinstance(trained.model.stages[-1], DecisionTreeClassificationModel)
    with pytest.raises(ValueError, match="No complete"):
        train_classifier(
            spark, str(tmp_path), ["x", "z"], "y", schema="x double, y int, z double"
        )
    with pytest.raises(ValueError, match="once they are cleaned"):
        train_multiclass(spark, str(tmp_path), ["x"], "y", required=["z"])


def test_saved_model_scores_complete_rows_and_returns_null_otherwise(
    spark, awkward_folder
):
    samples = to_pandas_by_id(load_table(spark, awkward_folder, "numeric_samples"))
    valid_samples = filter_valid_samples(samples, NUMERIC_FEATURES)
    features = samples[list(NUMERIC_FEATURES)]
    weights = fit_reference_weights(
        valid_samples[list(NUMERIC_FEATURES)].to_numpy(),
        valid_samples.target.to_numpy(),
    )
    expected = predict_probabilities(
        features.where(np.isfinite(features)).to_numpy(), weights
    )
    scored_df = saved_model_scoring(spark, awkward_folder)
    assert to_pandas_by_id(scored_df).probability.to_numpy() == pytest.approx(
        expected, abs=1e-5, nan_ok=True
    )
    assert (
        scored_df.where("probability IS NULL AND prediction IS NULL").count()
        == np.isnan(expected).sum()
    )


def test_multiclass_model_converges_and_is_saved(spark, exported):
    df, path = exported("heart_exams")
    trained = train_heart_model(spark, path)
    feature_table = to_pandas_by_id(
        heart_feature_table(spark, get_data_folder("sf0.01"))
    )
    scored = to_pandas_by_id(trained.scored)
    design_matrix = np.c_[
        np.ones(len(feature_table)), feature_table[list(HEART_FEATURES)]
    ]

    saved_model = PipelineModel.load(trained.run.artifacts["model"])
    rescored = to_pandas_by_id(
        saved_model.transform(df.drop("num")).select("exam_id", "prediction")
    )
    assert list(rescored.prediction[scored.index]) == list(scored.prediction)

    lr_model = saved_model.stages[-2]
    exp_logits = np.exp(
        design_matrix
        @ np.c_[
            lr_model.interceptVector.toArray(), lr_model.coefficientMatrix.toArray()
        ].T
    )
    probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    one_hot_labels = pd.get_dummies(feature_table.num).to_numpy()
    assert (
        np.abs(design_matrix.T @ (probabilities - one_hot_labels)).max()
        / len(feature_table)
        < 1e-4
    )
    assert scored.p_actual.to_numpy() == pytest.approx(probabilities[one_hot_labels])
    assert list(scored.prediction) == list(probabilities.argmax(axis=1))
    assert trained.run.metrics == {
        "loaded_rows": df.count(),
        "cleaned_rows": len(feature_table),
        "prepared_rows": len(feature_table),
    }


@pytest.mark.parametrize("classes", [[-3, 10, 500], [7]])
def test_multiclass_supports_arbitrary_integer_labels(spark, tmp_path, classes):
    (tmp_path / "a.csv").write_text(
        "x,y\n" + "".join(f"{x},{y}\n" * 2 for x, y in enumerate(classes))
    )
    scored_df = train_multiclass(spark, str(tmp_path), ["x"], "y").scored
    assert all(
        row.prediction == row.y and row.p_actual > 0.99 for row in scored_df.collect()
    )


def assert_split_and_metrics_logged(spark, trained, scored: pd.DataFrame) -> None:
    """Assert that the test split has the exact expected size and its metrics and confusion counts are logged."""
    test_set = scored[scored.split == "test"]
    assert len(test_set) == math.ceil(len(scored) / 5)
    assert list(scored.prediction) == list((scored.probability > 0.5).astype(int))
    recall = test_set.prediction[test_set.label == 1].mean()
    precision = test_set.label[test_set.prediction == 1].mean()
    expected = {
        "accuracy": (test_set.label == test_set.prediction).mean(),
        "precision": precision,
        "recall": recall,
        "f1_score": 2 / (1 / precision + 1 / recall),
        "roc_auc": (recall + 1 - test_set.prediction[test_set.label == 0].mean()) / 2,
    }
    logged_metrics = {row.metric: row for row in trained.run.log.metrics().collect()}
    assert {
        name: logged_metrics[name].metric_value for name in expected
    } == pytest.approx(expected)
    confusion_df = spark.read.parquet(
        logged_metrics["accuracy"].artifacts["confusion_counts"]
    )
    assert to_multiset(confusion_df) == to_multiset(
        (*pair, size)
        for pair, size in test_set.groupby(["label", "prediction"]).size().items()
    )


def assert_near_penalised_optimum(scored: pd.DataFrame, features: np.ndarray) -> None:
    train_mask = (scored.split == "train").to_numpy()
    weights = fit_reference_weights(
        features[train_mask], scored.label.to_numpy()[train_mask], penalty=1
    )
    assert scored.probability.to_numpy() == pytest.approx(
        predict_probabilities(features, weights), abs=1e-4
    )


def test_numeric_experiment_matches_reference(spark, exported, awkward_folder):
    (df, path), feature_cols = exported("numeric_samples", awkward_folder), [
        "feature1",
        "feature2",
    ]
    trained = numeric_experiment(spark, "LogisticRegression", path)
    scored = to_pandas_by_id(trained.scored)
    features = filter_valid_samples(to_pandas_by_id(df), feature_cols)[feature_cols]
    assert list(scored.index) == list(features.index)
    assert_near_penalised_optimum(
        scored, ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    )
    assert_split_and_metrics_logged(spark, trained, scored)


def build_mixed_features(samples: pd.DataFrame) -> pd.DataFrame:
    well_formed = samples.data_col.str.fullmatch(
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", na=False
    )
    dates = pd.to_datetime(
        samples.data_col.where(well_formed), format="ISO8601", errors="coerce"
    ).dt
    return pd.DataFrame(
        {
            "col1": samples.col1,
            "year": dates.year,
            "month": dates.month,
            "day": dates.day,
        }
    )


def test_train_only_statistics_exclude_test_rows(spark, exported):
    df, path = exported("mixed_samples", get_data_folder("sf0.001"))
    samples = to_pandas_by_id(df)
    scored = to_pandas_by_id(train_only_experiment(spark, "LogisticRegression", path))
    train_mask = scored.split == "train"
    numeric = build_mixed_features(samples)
    numeric = numeric.fillna(numeric[train_mask].median())
    z_scores = (
        (numeric - numeric[train_mask].mean()) / numeric[train_mask].std(ddof=0)
    ).to_numpy()
    category = samples.col2.fillna(samples.col2[train_mask].mode().min())
    assert scored[["z_col1", "z_year", "z_month", "z_day"]].to_numpy() == pytest.approx(
        z_scores
    )
    assert list(scored.category) == list(category)
    assert_near_penalised_optimum(
        scored,
        np.c_[
            z_scores,
            pd.get_dummies(category)[category[train_mask].unique()].to_numpy(float),
        ],
    )


def test_column_with_missing_value_tokens_stays_numeric(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "x,target\nNA,1\n" + "".join(f"{i},{i % 2}\n" for i in range(100))
    )
    trained = run_experiment(
        spark,
        "LogisticRegression",
        ["x"],
        CsvFiles(str(tmp_path), missing_tokens=["NA"]),
    )
    assert trained.model.stages[-1].numFeatures == 1


def test_illness_experiment_imputes_missing_values_in_raw_csv(spark, tmp_path):
    df = load_table(spark, get_data_folder("sf0.001"), "heart_exams")
    df.write.csv(
        f"{tmp_path}/exams",
        header=True,
        nullValue="N/A",
        ignoreTrailingWhiteSpace=False,
    )
    scored = to_pandas_by_id(
        illness_experiment(spark, "LogisticRegression", f"{tmp_path}/exams")
    )
    exams = to_pandas_by_id(df.where("num IS NOT NULL"))
    numeric = exams[list(HEART_FEATURES)].select_dtypes("number")
    categorical = (
        exams[list(HEART_FEATURES)].drop(columns=numeric.columns).astype("string")
    )
    numeric = numeric.fillna(numeric.median())
    categorical = categorical.fillna(categorical.mode().iloc[0])
    features = np.c_[
        (numeric - numeric.mean()) / numeric.std(ddof=0),
        pd.get_dummies(categorical).to_numpy(float),
    ]
    assert list(scored.gap_count) == list(
        exams[list(HEART_FEATURES)].isna().sum(axis=1)
    )
    assert set(scored.feature_count) == {features.shape[1]} and list(
        scored.label
    ) == list(exams.num > 0)
    assert_near_penalised_optimum(scored, features)


def test_custom_classifier_returns_probability_for_every_class(spark, exported):
    _, path = exported("heart_exams")
    class_probs = diagnosis_probabilities(spark, path, RandomForest()).toPandas()
    per_exam = class_probs.groupby("exam_id")
    predictions = class_probs[class_probs.predicted].set_index("exam_id").sort_index()
    assert per_exam.probability.sum().to_numpy() == pytest.approx(1) and set(
        per_exam.size()
    ) == {5}
    assert list(predictions.probability) == list(per_exam.probability.max())
    assert (
        predictions.class_label == predictions.num
    ).mean() > predictions.num.value_counts(normalize=True).max() + 0.03
    mean_probs = (
        class_probs.groupby(["class_label", class_probs.class_label == class_probs.num])
        .probability.mean()
        .unstack()
    )
    assert (mean_probs[True] > mean_probs[False]).all()


def test_scoring_partitions_are_bounded_and_divide_evenly_across_cores(spark, tmp_path):
    fields = (field.split() for field in EXAM_SCHEMA.split(","))
    columns = [
        (F.col("id") % 3).cast(data_type).alias(name) for name, data_type in fields
    ]
    write_csv(
        spark.range(500, numPartitions=1).select(columns), path := f"{tmp_path}/exams"
    )
    with settings(spark, {TASK_ROWS_SETTING: "25"}):
        predictions_df = diagnosis_probabilities(
            spark, path, DecisionTreeClassifier(maxDepth=1)
        ).where("predicted")
    partition_sizes = [
        size
        for _, size in predictions_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) % spark.sparkContext.defaultParallelism == 0
        and max(partition_sizes) <= 25
    )


def test_mixed_logistic_experiment_matches_reference(spark, exported):
    df, path = exported("mixed_samples", get_data_folder("sf0.001"))
    trained = mixed_experiment(spark, "LogisticRegression", path)
    samples = to_pandas_by_id(df)
    scored = to_pandas_by_id(trained.scored)
    numeric = build_mixed_features(samples)
    numeric = numeric.fillna(numeric.median())
    one_hot = pd.get_dummies(samples.col2.fillna(samples.col2.mode().min())).to_numpy(
        float
    )
    assert list(scored.label) == list((samples.target == "positive").astype(int))
    assert_near_penalised_optimum(
        scored, np.c_[(numeric - numeric.mean()) / numeric.std(ddof=0), one_hot]
    )
    assert_split_and_metrics_logged(spark, trained, scored)


@pytest.mark.parametrize(
    ("algorithm", "options"),
    [("RandomForest", {}), ("NeuralNetwork", {"layers": [128, 64], "epochs": 20})],
)
def test_nonlinear_models_beat_majority_class_baseline_and_reload(
    spark, exported, algorithm, options
):
    df, path = exported("mixed_samples")
    trained = mixed_experiment(spark, algorithm, path, **options)
    scored = to_pandas_by_id(trained.scored)
    positive_rate = scored.label[scored.split == "test"].mean()
    assert (
        trained.run.metrics["accuracy"] >= max(positive_rate, 1 - positive_rate) + 0.10
    )
    assert_split_and_metrics_logged(spark, trained, scored)
    rescored_df = score_with_saved_model(
        trained.run.artifacts[f"{algorithm}_model"], df.drop("target")
    )
    assert to_pandas_by_id(rescored_df).probability.to_numpy() == pytest.approx(
        scored.probability.to_numpy(), abs=1e-12
    )


def test_preprocessing_can_be_fitted_on_training_split_only(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "tag,target\n" + "".join(f"tag{i},{i % 2}\n" for i in range(10))
    )
    trained = run_experiment(
        spark, "LogisticRegression", ["tag"], str(tmp_path), learn_from_test=False
    )
    assert trained.model.stages[-1].numFeatures == 8


def test_unknown_algorithm_fails_before_reading_input(spark):
    with pytest.raises(ValueError, match="Unknown algorithm 'Guessing'"):
        run_experiment(spark, "Guessing", ["x"], "no/such/folder")


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = [3, 4, 2, 1]
    weights = rng.normal(size=29)
    inputs = rng.normal(size=(6, 3))
    labels = rng.integers(2, size=6)

    def compute_loss(flat_weights):
        probabilities = network._forward_pass(
            network._layers(flat_weights, layer_sizes), inputs
        )[-1].ravel()
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(29) * 1e-6
    ]
    assert network._compute_gradient(
        network._layers(weights, layer_sizes), inputs, labels
    ) == pytest.approx(expected, abs=1e-6)


def test_shard_averaged_network_learns_nonlinear_boundary(spark):
    points_df = spark.range(12_000).select(
        F.randn(1).alias("x"), F.randn(200).alias("y")
    )
    label = (F.col("x") * F.col("y") > 0).cast("int").alias("label")
    train_df = points_df.select(
        array_to_vector(F.array("x", "y")).alias("features"), label
    ).orderBy("label")
    classifier = network.DenseNetworkClassifier(
        [16], learning_rate=0.01, epochs=3, shards=4, shard_rows=1_500
    )
    report = classifier.fit(train_df)["report"]
    assert report["validation_accuracy"] > 0.95 and report["validation_loss"] < 0.25


@pytest.mark.parametrize(
    ("algorithm", "options"),
    [("RandomForest", {"trees": 5}), ("NeuralNetwork", {"epochs": 2, "shards": 11})],
)
def test_seeded_training_is_independent_of_parallelism(spark, algorithm, options):
    def fit_and_score(parallelism: int):
        features = array_to_vector(F.array(F.sin("id"), F.cos(F.col("id") * 3)))
        df = spark.range(900, numPartitions=parallelism).select(
            "id", features, F.col("id") % 2
        )
        df = df.toDF(ROW_ID, "features", "label")
        sql_conf = {
            "leafNodeDefaultParallelism": parallelism,
            "execution.arrow.maxRecordsPerBatch": 9 * parallelism,
        }
        with settings(
            spark, {f"spark.sql.{name}": str(value) for name, value in sql_conf.items()}
        ):
            scored_df = create_classifier(algorithm, **options).fit(df).transform(df)
            return to_multiset(
                scored_df.select(ROW_ID, F.round(vector_to_array("probability")[1], 6))
            )

    assert fit_and_score(2) == fit_and_score(16)


def test_rejects_network_exceeding_max_weights(spark):
    df = (
        spark.range(10)
        .select(array_to_vector(F.array_repeat(F.lit(1.0), 1000)), F.lit(1))
        .toDF("features", "label")
    )
    with pytest.raises(ValueError, match="more than 5000 weights"):
        network.DenseNetworkClassifier([8], max_weights=5000).fit(df)


def test_run_log_retains_previous_runs_and_omits_failed_runs(
    spark, awkward_folder, tmp_path
):
    run_log = RunLog(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no rows"):
        run_log.start_run("screening", "empty").evaluate(
            spark.range(0), F.col("id"), F.col("id")
        )
    assert run_log.metrics().isEmpty()
    for _ in range(2):
        run_metrics_log(spark, awkward_folder, run_log.path)
    assert [
        count for _, count in run_log.metrics().groupBy("run_id").count().collect()
    ] == [5] * 4
