"""Feature engineering, model training and screening rule evaluation for the heart exam data."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.conversion import MISSING_TOKENS
from tablemill.ml.evaluation import (
    compute_binary_metrics,
    confusion_counts,
    complete_confusion_matrix,
)
from tablemill.ml.experiments import run_experiment
from tablemill.ml.preprocessing import UnitVarianceScaler
from tablemill.ml.scoring import score
from tablemill.ml.tracking import RunLog
from tablemill.ml.training import (
    TrackedModel,
    predict_class_probabilities,
    fill_and_drop_missing,
    train_multiclass,
)
from tablemill.operators.cleaning import cast_columns, nullify_non_finite
from tablemill.session import compute_balanced_task_count
from tablemill.sources.csv import CsvFiles, CsvSource
from tablemill.sources.tables import load_table

# Exam measurements and findings used as features to predict the diagnosis label ``num``.
HEART_FEATURES = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "fbs",
    "restecg",
    "thalch",
    "exang",
    "oldpeak",
    "slope",
    "ca",
    "thal",
)
EXAM_SCHEMA = (
    "exam_id bigint, age int, sex string, site string, cp string, trestbps int, chol int, fbs boolean, "
    "restecg string, thalch int, exang boolean, oldpeak double, slope string, ca int, thal string, num int"
)


def _load_diagnosed_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "heart_exams").filter(F.col("num").isNotNull())


def _is_ill() -> Column:
    return (F.col("num") > 0).cast("int")


def train_heart_model(
    spark: SparkSession,
    source: CsvSource,
    feature_columns: Sequence[str] = HEART_FEATURES,
    label_column: str = "num",
    classifier: Estimator | None = None,
    run_log: RunLog | None = None,
) -> TrackedModel:
    """Train, log and save a multiclass diagnosis model from CSV files. Exams without a site are dropped."""
    options = {
        "required": ["site"],
        "run_log": run_log,
        "experiment": "heart_disease",
        "schema": EXAM_SCHEMA,
    }
    return train_multiclass(
        spark, source, feature_columns, label_column, classifier, **options
    )


def diagnosis_probabilities(
    spark: SparkSession, source: CsvSource, classifier: Estimator, **options: Any
) -> DataFrame:
    """Run ``train_heart_model`` with the given classifier and return each exam's class probabilities."""
    trained = train_heart_model(spark, source, classifier=classifier, **options)
    # Scoring can cost far more than the input size in bytes suggests, so size the partitions by row count.
    exams = trained.samples.repartition(
        compute_balanced_task_count(spark, trained.run.metrics["cleaned_rows"])
    )
    probabilities = predict_class_probabilities(trained.model, exams)
    return probabilities.select(
        "exam_id", "class_label", "num", "probability", "predicted"
    )


def illness_experiment(
    spark: SparkSession,
    algorithm: str,
    source: CsvSource,
    feature_columns: Sequence[str] = HEART_FEATURES,
    missing_tokens: Collection[str] = MISSING_TOKENS,
    **options: Any,
) -> DataFrame:
    """Run a tracked binary classification experiment for illness on schemaless CSV files with missing-value tokens.

    Schema inference ignores ``missing_tokens``, so a stray 'NA' does not turn a numeric column into thousands of
    categories. Returns each diagnosed exam with its number of missing features (``gap_count``), the model's
    ``feature_count`` and the predicted ``probability``.
    """
    files = replace(
        CsvFiles.of(source), missing_tokens=missing_tokens, empty_type="double"
    )
    defaults = {
        "experiment": "heart_illness",
        "id_column": "exam_id",
        "positive": F.col("num") > 0,
    }
    trained = run_experiment(
        spark, algorithm, feature_columns, files, **(defaults | options)
    )
    missing_count = sum(
        nullify_non_finite(trained.samples, name).isNull().cast("int")
        for name in feature_columns
    )
    scored = score(
        trained.model,
        trained.samples,
        gap_count=missing_count,
        feature_count=F.size(vector_to_array("features")),
    )
    return scored.select(
        "exam_id", "label", "gap_count", "feature_count", "split", "probability"
    )


def heart_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heart model's features as scalar columns.

    Missing values are filled, strings are indexed by frequency, and all features are scaled to unit variance.
    """
    exams = fill_and_drop_missing(
        load_table(spark, data_dir, "heart_exams"),
        [*HEART_FEATURES, "num"],
        required=["site"],
    )
    scaled = UnitVarianceScaler(HEART_FEATURES).fit(exams).transform(exams)
    features = (
        F.col("values")[index].alias(name) for index, name in enumerate(HEART_FEATURES)
    )
    return scaled.withColumn("values", vector_to_array("scaled_features")).select(
        "exam_id", *features, "num"
    )


_RANK_SQL = "dense_rank() OVER (ORDER BY {0}_count DESC, {0}) - 1 AS {0}"
_TEXT_FEATURES = ("sex", "cp", "restecg", "slope", "thal")

HEART_FEATURE_TABLE_SQL = f"""
    WITH filled AS (
        SELECT exam_id, coalesce(COLUMNS({list(_TEXT_FEATURES)}), '0'),
               coalesce(COLUMNS(['age', 'trestbps', 'chol', 'fbs', 'thalch', 'exang', 'ca', 'num'])::INT, 0),
               if(isfinite(oldpeak), oldpeak, 0) AS oldpeak
        FROM heart_exams WHERE site IS NOT NULL),
    counted AS (
        SELECT *, {", ".join(f"count(*) OVER (PARTITION BY {name}) AS {name}_count" for name in _TEXT_FEATURES)}
        FROM filled),
    ranked AS (SELECT * REPLACE ({", ".join(map(_RANK_SQL.format, _TEXT_FEATURES))}) FROM counted)
    SELECT exam_id,
           {", ".join(f"coalesce({f} / nullif(stddev_samp({f}) OVER (), 0), 0) AS {f}" for f in HEART_FEATURES)}, num
    FROM ranked
"""


def cast_exam_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast exam columns between string, integer, float and boolean types. Values that cannot be cast become null."""
    exams = load_table(spark, data_dir, "heart_exams").select(
        "exam_id", "age", "chol", "fbs", "oldpeak", "slope"
    )
    converted = cast_columns(
        exams,
        {
            "age": "string",
            "chol": "double",
            "fbs": "int",
            "oldpeak": "int",
            "slope": "int",
        },
    )
    return converted.toDF(
        "exam_id", "age_text", "chol_float", "fbs_int", "oldpeak_int", "slope_int"
    )


CAST_EXAM_COLUMNS_SQL = r"""
    SELECT exam_id, age::VARCHAR AS age_text, chol::DOUBLE AS chol_float, fbs::INT AS fbs_int,
           try_cast(trunc(oldpeak) AS INT) AS oldpeak_int,
           try_cast(regexp_extract(slope, '^[ \t-\r]*([+-]?\d+)[ \t-\r]*$', 1) AS INT) AS slope_int
    FROM heart_exams
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics per site, using exercise-induced angina (``exang``) to predict illness."""
    exams = _load_diagnosed_exams(spark, data_dir).filter(F.col("exang").isNotNull())
    return compute_binary_metrics(
        confusion_counts(exams, _is_ill(), F.col("exang").cast("int"), by=["site"]),
        by=["site"],
    )


_METRICS_SQL = """
    count(*) FILTER (num > 0 AND yes) AS tp, count(*) FILTER (num <= 0 AND yes) AS fp,
    count(*) FILTER (num > 0 AND NOT yes) AS fn, count(*) FILTER (num <= 0 AND NOT yes) AS tn,
    (tp + tn) / count(*) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc
"""

CLASSIFICATION_METRICS_SQL = f"""
    SELECT site, {_METRICS_SQL}
    FROM (SELECT site, num, exang AS yes FROM heart_exams) WHERE num IS NOT NULL AND yes IS NOT NULL GROUP BY site
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full confusion matrix of diagnosis (``num``) against vessel count (``ca``), including zero counts."""
    exams = _load_diagnosed_exams(spark, data_dir).filter(F.col("ca").isNotNull())
    counts = confusion_counts(exams, F.col("num"), F.col("ca"))
    return complete_confusion_matrix(counts).withColumnRenamed(
        "sample_count", "exam_count"
    )


CONFUSION_MATRIX_SQL = """
    WITH used AS (SELECT num AS actual, ca AS predicted, exam_id FROM heart_exams WHERE num + ca::BIGINT IS NOT NULL),
    classes AS (SELECT actual FROM used UNION SELECT predicted FROM used)
    SELECT actual, predicted, count(exam_id) AS exam_count
    FROM (SELECT actual, unnest((SELECT list(actual) FROM classes)) AS predicted FROM classes)
    LEFT JOIN used USING (actual, predicted) GROUP BY 1, 2
"""


def run_metrics_log(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Evaluate two screening rules as runs of one experiment and return the logged metrics for comparison."""
    exams = _load_diagnosed_exams(spark, data_dir)
    run_log = RunLog(spark, log_path)
    for name, rule in {
        "exercise_pain": F.col("exang"),
        "low_peak_rate": F.col("thalch") < 140,
    }.items():
        run = run_log.start_run("screening", name)
        run.evaluate(exams, _is_ill(), F.when(rule, 1).otherwise(0))
        run.finish()
    return run_log.metrics().select("experiment", "run_name", "metric", "metric_value")


RUN_METRICS_LOG_SQL = f"""
    WITH runs AS (
        SELECT run_name, {_METRICS_SQL}
        FROM (SELECT num, unnest(['exercise_pain', 'low_peak_rate']) AS run_name,
                     unnest([exang IS TRUE, (thalch < 140) IS TRUE]) AS yes
              FROM heart_exams WHERE num IS NOT NULL)
        GROUP BY 1)
    SELECT 'screening' AS experiment, run_name,
           unnest(['accuracy', 'precision', 'recall', 'f1_score', 'roc_auc']) AS metric,
           unnest([accuracy, "precision", recall, f1_score, roc_auc]) AS metric_value
    FROM runs
"""
