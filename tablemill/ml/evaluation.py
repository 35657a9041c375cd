"""Confusion matrices and classification metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import cross_join_options
from tablemill.scratch import checkpoint_to_scratch

METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")


def confusion_counts(
    df: DataFrame, actual: Column, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``sample_count`` of each observed (``actual``, ``predicted``) class pair, grouped by ``by``."""
    grouped = df.groupBy(*by, actual.alias("actual"), predicted.alias("predicted"))
    return grouped.agg(F.count("*").alias("sample_count"))


def complete_confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Zero-fill confusion counts into a square matrix over all actual and predicted classes."""
    counts_df = checkpoint_to_scratch(counts_df)
    classes_df = checkpoint_to_scratch(
        counts_df.select(
            F.explode(F.array("actual", "predicted")).alias("actual")
        ).distinct()
    )
    class_pairs_df = cross_join_options(classes_df, classes_df.toDF("predicted"))
    return class_pairs_df.join(counts_df, ["actual", "predicted"], "left").fillna(
        {"sample_count": 0}
    )


def compute_binary_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute TP, FP, FN, TN and ``METRICS`` from binary confusion counts, with 1 as the positive class.

    Precision, recall and F1 are 0 when their denominator is 0. ``roc_auc`` is computed from hard predictions, so it
    equals the mean recall of the two classes. It is null if the actual labels contain only one class.
    """

    def sum_counts(name: str, actual: int, predicted: int) -> Column:
        is_match = (F.col("actual") == actual) & (F.col("predicted") == predicted)
        return F.coalesce(
            F.sum(F.when(is_match, F.col("sample_count"))), F.lit(0)
        ).alias(name)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    confusion_df = counts_df.groupBy(*by).agg(
        sum_counts("tp", 1, 1),
        sum_counts("fp", 0, 1),
        sum_counts("fn", 1, 0),
        sum_counts("tn", 0, 0),
    )
    return confusion_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
            "roc_auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
        }
    )
