"""Feature engineering, imputation, preprocessing, splits, scoring and experiments for the training sets."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions import numeric
from tablemill.functions.arrays import chunk_array
from tablemill.functions.dates import parse_timestamp
from tablemill.ml.categories import CategoryIndexModel
from tablemill.ml.experiments import run_experiment
from tablemill.ml.preprocessing import TypeBasedPreprocessor, StandardizerModel, impute
from tablemill.ml.scoring import binary_label, score, score_with_saved_model
from tablemill.ml.splits import exact_sample_mask, split_name_column
from tablemill.ml.training import TrackedModel, fit_classifier
from tablemill.operators.date_columns import add_date_parts
from tablemill.scratch import scratch_path
from tablemill.sources.csv import CsvSource
from tablemill.sources.tables import load_table

NUMERIC_FEATURES = ("feature1", "feature2", "feature3")
NUMERIC_SCHEMA = (
    "sample_id bigint, feature1 double, feature2 double, feature3 double, target int"
)
MIXED_SCHEMA = "sample_id bigint, col1 double, col2 string, col3 int, col4 double, data_col string, target string"


def numeric_features(
    spark: SparkSession, data_dir: str, point: tuple[float, float] = (4, 6)
) -> DataFrame:
    """Derive arithmetic, mean, comparison and distance-to-``point`` features. Non-finite results become null."""
    x, y, z = (numeric.finite_or_null(F.col(name)) for name in NUMERIC_FEATURES)
    features = {
        "sum_xy": numeric.finite_or_null(x + y),
        "diff_xy": numeric.finite_or_null(x - y),
        "product_xy": numeric.finite_or_null(x * y),
        "ratio_xy": numeric.ratio(x, y),
        "square_x": numeric.finite_or_null(x * x),
        "quadratic_x": numeric.quadratic(x, 2, 3, -5),
        "geometric_mean": numeric.geometric_mean(x, y),
        "harmonic_mean": numeric.harmonic_mean(x, y, z),
        "abs_x": F.abs(x),
        "exp_x": numeric.finite_or_null(F.exp(x)),
        "sin_x": F.sin(x),
        "compare_xy": numeric.compare(x, y),
        "distance": numeric.distance(x, y, *point),
    }
    return (
        load_table(spark, data_dir, "numeric_samples")
        .withColumns(features)
        .select("sample_id", *features)
    )


NUMERIC_FEATURES_SQL = """
    WITH inputs AS (
        SELECT sample_id, if(isfinite(feature1), feature1, NULL) AS x, if(isfinite(feature2), feature2, NULL) AS y,
               if(isfinite(feature3), feature3, NULL) AS z
        FROM numeric_samples),
    raw AS (
        SELECT sample_id, x + y AS sum_xy, x - y AS diff_xy, x * y AS product_xy, x / nullif(y, 0) AS ratio_xy,
               x * x AS square_x, 2 * x * x + 3 * x - 5 AS quadratic_x,
               CASE WHEN x * y >= 0 THEN sqrt(x * y) END AS geometric_mean,
               3 / nullif(1 / nullif(x, 0) + 1 / nullif(y, 0) + 1 / nullif(z, 0), 0) AS harmonic_mean,
               abs(x) AS abs_x, exp(x) AS exp_x, sin(x) AS sin_x,
               CASE WHEN x > y THEN 1 WHEN x = y THEN 0 WHEN x < y THEN -1 END AS compare_xy,
               sqrt((x - 4) ** 2 + (y - 6) ** 2) AS distance
        FROM inputs)
    SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM raw
"""


def nested_list_unnest(spark: SparkSession, data_dir: str, width: int = 8) -> DataFrame:
    """Reshape each embedding into a matrix with ``width`` columns, and explode it into one record per element."""
    return (
        load_table(spark, data_dir, "embeddings")
        .select(
            "vec_id",
            F.posexplode(chunk_array(F.col("embedding"), width)).alias(
                "row_index", "cells"
            ),
        )
        .select(
            "vec_id", "row_index", F.posexplode("cells").alias("column_index", "cell")
        )
    )


NESTED_LIST_UNNEST_SQL = """
    SELECT vec_id, (i // 8)::INT AS row_index, (i % 8)::INT AS column_index, cell
    FROM (SELECT vec_id, unnest(range(len(embedding))) AS i, unnest(embedding) AS cell FROM embeddings)
"""


def date_parts(
    spark: SparkSession, data_dir: str, date_column: str = "data_col"
) -> DataFrame:
    """Parse each sample's date string and extract the year, month and day."""
    sample_dates = load_table(spark, data_dir, "mixed_samples").select(
        "sample_id", date_column
    )
    return add_date_parts(sample_dates, [date_column]).withColumnRenamed(
        date_column, "parsed"
    )


_DATED_SAMPLES_SQL = r"""
    SELECT *, CASE WHEN regexp_full_match(data_col, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                        AND data_col NOT LIKE '0000%' THEN try_cast(data_col AS TIMESTAMP) END AS parsed
    FROM mixed_samples
"""

DATE_PARTS_SQL = f"""
    SELECT sample_id, parsed, year(parsed)::INT AS data_col_year, month(parsed)::INT AS data_col_month,
           day(parsed)::INT AS data_col_day
    FROM ({_DATED_SAMPLES_SQL})
"""


def impute_median_mode(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("col1", "col2", "col3", "col4"),
) -> DataFrame:
    """Impute missing values in the mixed samples: the exact median for numeric columns, the mode for strings."""
    return impute(
        load_table(spark, data_dir, "mixed_samples").select("sample_id", *columns),
        columns,
    )


_FINITE_SQL = "if(isfinite({0}), {0}::DOUBLE, NULL)"
_COMMONEST_SQL = "(SELECT col2 FROM {0} WHERE col2 IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"

IMPUTE_MEDIAN_MODE_SQL = f"""
    SELECT sample_id, coalesce(a, median(a) OVER ()) AS col1,
           coalesce(col2, {_COMMONEST_SQL.format("mixed_samples")}) AS col2,
           coalesce(b, median(b) OVER ()) AS col3, coalesce(c, median(c) OVER ()) AS col4
    FROM (SELECT sample_id, col2, {_FINITE_SQL.format("col1")} AS a, {_FINITE_SQL.format("col3")} AS b,
                 {_FINITE_SQL.format("col4")} AS c
          FROM mixed_samples)
"""


def approx_median_impute(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Impute missing values in the numeric samples with an approximate median computed in a single pass."""
    return impute(
        load_table(spark, data_dir, "numeric_samples").select("sample_id", *columns),
        columns,
        exact=False,
    )


def preprocess_by_type(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2025
) -> DataFrame:
    """Fit the preprocessor on the mixed samples dated before ``cutoff_year``, then transform all samples.

    The ``features`` vector is returned as separate columns: the standardised numeric values and the category's
    one-hot index, which is null if no indicator is set.
    """
    samples = load_table(spark, data_dir, "mixed_samples")
    train_samples = samples.filter(
        F.year(parse_timestamp(F.col("data_col"))) < cutoff_year
    )
    preprocessor = TypeBasedPreprocessor(
        ["col1", "col2", "col3", "col4", "data_col"], ["data_col"]
    ).fit(train_samples)
    one_hot_size = next(
        stage for stage in preprocessor.stages if isinstance(stage, CategoryIndexModel)
    )["sizes"]["col2"]
    return preprocessor.transform(samples).select(
        "sample_id",
        "z_col1",
        "z_col3",
        "z_col4",
        *(
            F.col(f"z_data_col_{part}").alias(f"z_{part}")
            for part in ("year", "month", "day")
        ),
        F.nullif(F.col("col2_index").cast("int"), F.lit(one_hot_size)).alias(
            "hot_index"
        ),
        F.lit(one_hot_size).alias("indicator_count"),
        binary_label(F.col("target").eqNullSafe("positive")),
    )


PREPROCESS_BY_TYPE_SQL = f"""
    WITH samples AS (SELECT *, coalesce(year(parsed) < 2025, false) AS learned FROM ({_DATED_SAMPLES_SQL})),
    earlier AS (SELECT * FROM samples WHERE learned),
    cells AS (
        SELECT sample_id, learned, unnest(range(6)) AS i,
               unnest([{_FINITE_SQL.format("v")} FOR v IN [col1, col3, col4, year(parsed), month(parsed), day(parsed)]])
                   AS v
        FROM samples),
    filled AS (SELECT *, coalesce(v, median(v) FILTER (learned) OVER (PARTITION BY i)) AS f FROM cells),
    scales AS (
        SELECT i, avg(f) AS centre, if(min(f) = max(f), 1, stddev_pop(f)) AS spread
        FROM filled WHERE learned GROUP BY i),
    scores AS (
        SELECT sample_id, list((f - centre) / spread ORDER BY i) AS z
        FROM filled LEFT JOIN scales USING (i) GROUP BY 1),
    known AS (
        SELECT col2 AS category, row_number() OVER (ORDER BY col2) - 1 AS place
        FROM earlier WHERE col2 IS NOT NULL GROUP BY col2)
    SELECT sample_id, z[1] AS z_col1, z[2] AS z_col3, z[3] AS z_col4, z[4] AS z_year, z[5] AS z_month, z[6] AS z_day,
           place::INT AS hot_index, (SELECT count(*)::INT FROM known) AS indicator_count,
           (target IS NOT DISTINCT FROM 'positive')::INT AS label
    FROM samples JOIN scores USING (sample_id)
    LEFT JOIN known ON category = coalesce(col2, {_COMMONEST_SQL.format("earlier")})
"""


def split_exact(
    spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Assign each mixed sample to the train or test set using a reproducible random split with exact sizes."""
    samples = load_table(spark, data_dir, "mixed_samples")
    return samples.select(
        "sample_id",
        split_name_column(exact_sample_mask(samples, "sample_id", test_fraction, seed)),
    )


def save_numeric_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> str:
    """Fit a logistic regression to the complete, labelled numeric samples, save it and return its path."""
    model_path = model_path or scratch_path(spark, "model")
    fit_classifier(
        load_table(spark, data_dir, "numeric_samples"), NUMERIC_FEATURES, "target"
    ).model.save(model_path)
    return model_path


def saved_model_scoring(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a model, then reload it and score every numeric sample, including unlabelled ones."""
    samples = load_table(spark, data_dir, "numeric_samples")
    scored = score_with_saved_model(
        save_numeric_model(spark, data_dir, model_path), samples
    )
    return scored.select("sample_id", "probability", "prediction")


def numeric_experiment(
    spark: SparkSession,
    algorithm: str,
    source: CsvSource,
    feature_columns: Sequence[str] = ("feature1", "feature2"),
    **options: Any,
) -> TrackedModel:
    """Run a tracked experiment on CSV files of numeric samples, dropping rows with missing values."""
    defaults = {
        "experiment": "numeric_samples",
        "schema": NUMERIC_SCHEMA,
        "id_column": "sample_id",
        "fill_gaps": False,
    }
    return run_experiment(
        spark, algorithm, feature_columns, source, **(defaults | options)
    )


def mixed_experiment(
    spark: SparkSession,
    algorithm: str,
    source: CsvSource,
    feature_columns: Sequence[str] = ("col1", "col2", "data_col"),
    **options: Any,
) -> TrackedModel:
    """Run a tracked experiment on CSV files of mixed samples, preprocessing each feature by its type."""
    defaults = {
        "experiment": "mixed_samples",
        "schema": MIXED_SCHEMA,
        "id_column": "sample_id",
        "date_columns": ["data_col"],
        "positive": "positive",
    }
    return run_experiment(
        spark, algorithm, feature_columns, source, **(defaults | options)
    )


def train_only_experiment(
    spark: SparkSession, algorithm: str, source: CsvSource, **options: Any
) -> DataFrame:
    """Run ``mixed_experiment`` with all statistics computed from the training set only, to prevent data leakage.

    Each scored sample includes the model's input features: the standardised numeric values and imputed category.
    """
    trained = mixed_experiment(
        spark, algorithm, source, learn_from_test=False, **options
    )
    feature_exprs = {}
    for stage in trained.model.stages:
        if isinstance(stage, StandardizerModel):
            feature_exprs |= {
                name.replace("data_col_", ""): F.col(name)
                for name in stage.learned_outputs
            }
        elif isinstance(stage, CategoryIndexModel):
            feature_exprs["category"] = F.coalesce(
                "col2", F.lit(stage["commonest"].get("col2"))
            )
    scored = score(trained.model, trained.samples, **feature_exprs)
    return scored.select(
        "sample_id", "label", "split", *feature_exprs, "probability", "prediction"
    )
