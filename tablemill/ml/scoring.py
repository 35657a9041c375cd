"""Scoring with fitted or saved binary classification models."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.functions.numeric import is_finite


def binary_label(is_positive: Column) -> Column:
    """Build a 0/1 ``label`` column.

    Its metadata declares two classes, so the model has both even if the training data contains only one.
    """
    return is_positive.cast("int").alias(
        "label", metadata={"ml_attr": {"type": "binary"}}
    )


def score(model: PipelineModel, rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction``, which is 1 if the probability exceeds 0.5.

    Both are null for rows with missing values that the model does not impute. Supports streaming DataFrames.
    ``extra_columns`` are added to the output and may reference columns produced by the model's stages.
    """
    features = vector_to_array("features")
    is_complete = is_finite(F.array_min(features)) & is_finite(F.array_max(features))
    probability = F.when(is_complete, vector_to_array("probability")[1])
    output_cols = (
        expr.alias(name)
        for name, expr in {**extra_columns, "probability": probability}.items()
    )
    scored_df = model.transform(rows).select(*map(column, rows.columns), *output_cols)
    return scored_df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def score_with_saved_model(model_path: str, rows: DataFrame) -> DataFrame:
    """Load a saved pipeline model, including its preprocessing stages, and ``score`` the rows."""
    return score(PipelineModel.load(model_path), rows)
