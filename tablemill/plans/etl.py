"""CSV ETL jobs built from composable transformation steps.

A step is any function from a DataFrame to a DataFrame, so custom steps can be combined with the built-in ones.
Each step receives the previous step's output, and Spark optimises the chain as a single plan.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.operators.aggregates import describe, mean_and_sum
from tablemill.operators.cleaning import FillValues, deduplicate_and_fill
from tablemill.sources.csv import CsvSource, read_csv, write_csv
from tablemill.sources.tables import Schema

Step = Callable[[DataFrame], DataFrame]

# Fill value for missing strings in the shop's jobs.
DEFAULT_TEXT = "default_value"


def rename(old_name: str, new_name: str) -> Step:
    """Return a step that renames a column. It is a no-op if the column does not exist."""
    return lambda rows: rows.withColumnRenamed(old_name, new_name)


def select(*names: str) -> Step:
    """Return a step that selects the given columns in order."""
    return lambda rows: rows.select(*map(column, names))


def aggregate(group_column: str, *aggregates: Column) -> Step:
    """Return a step that groups by ``group_column`` and computes ``aggregates``. Nulls form their own group."""
    return lambda rows: rows.groupBy(column(group_column)).agg(*aggregates)


def clean_and_apply(
    rows: DataFrame, fill_values: FillValues | None = None, steps: Sequence[Step] = ()
) -> DataFrame:
    """Deduplicate rows, fill missing values, and apply ``steps`` in order."""
    return reduce(
        lambda df, step: step(df), steps, deduplicate_and_fill(rows, fill_values or {})
    )


def transform_csv(
    spark: SparkSession,
    source: CsvSource,
    output_path: str,
    fill_values: FillValues | None = None,
    steps: Sequence[Step] = (),
    schema: Schema | None = None,
) -> DataFrame:
    """Run ``clean_and_apply`` on CSV input, overwrite ``output_path`` with CSV output, and return the written rows."""
    return write_csv(
        clean_and_apply(read_csv(spark, source, schema), fill_values, steps),
        output_path,
    )


def aggregate_csv(
    spark: SparkSession,
    source: CsvSource,
    output_path: str,
    fill_values: FillValues | None,
    group_column: str,
    value_column: str,
    schema: Schema | None = None,
) -> DataFrame:
    """Clean CSV files and write the mean and sum of ``value_column`` per group."""
    steps = [aggregate(group_column, *mean_and_sum(value_column))]
    return transform_csv(spark, source, output_path, fill_values, steps, schema)


def describe_csv(spark: SparkSession, paths: Mapping[str, CsvSource]) -> DataFrame:
    """Profile the columns, inferred types and counts of CSV exports. ``paths`` maps table names to sources."""
    profiles = (
        describe(read_csv(spark, path)).select(F.lit(name).alias("table_name"), "*")
        for name, path in paths.items()
    )
    return reduce(DataFrame.unionByName, profiles)
