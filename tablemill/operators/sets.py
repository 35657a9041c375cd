"""Unions and subset tests over the values of a column."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import join_skewed
from tablemill.scratch import checkpoint_to_scratch


def union_with_counts(tables: Sequence[DataFrame], name: str) -> DataFrame:
    """Return each distinct value of column ``name`` across ``tables``, with its total number of ``occurrences``."""
    combined = reduce(DataFrame.unionByName, (table.select(name) for table in tables))
    return combined.groupBy(name).agg(F.count("*").alias("occurrences"))


def compute_subset_difference(
    df: DataFrame, key: str, item: str, is_used: Column
) -> DataFrame:
    """For each non-null key, check whether its used items are a subset of its allowed items and return the difference.

    A row's item counts as used if ``is_used`` is true and as allowed otherwise. ``remaining`` lists the unused
    allowed items in ascending order, and is null unless ``is_subset`` is true. The subset check uses only boolean
    aggregates, so items are collected into an array only for keys that pass it.
    """
    flags = F.bool_or(is_used).alias("used"), F.bool_or(~is_used).alias("allowed")
    items = checkpoint_to_scratch(df.groupBy(key, item).agg(*flags))
    subset_checks = items.groupBy(key).agg(F.bool_and("allowed").alias("is_subset"))
    differences = (
        join_skewed(items, subset_checks.filter("is_subset").select(key), key, "semi")
        .groupBy(key)
        .agg(
            F.lit(True).alias("is_subset"),
            F.sort_array(F.collect_list(F.when(~F.col("used"), F.col(item)))).alias(
                "remaining"
            ),
        )
    )
    return differences.unionByName(
        subset_checks.filter(~F.col("is_subset")), allowMissingColumns=True
    )
