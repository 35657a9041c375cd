"""Table and column summary statistics. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from tablemill.functions.columns import column
from tablemill.operators.cleaning import require


def describe(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, type category, non-null count and the table's dimensions."""
    counts_df = df.agg(
        F.count("*").alias("row_count"),
        F.array([F.count(column(name)) for name in df.columns]).alias("non_null"),
    )
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(_get_type_category(field.dataType)).alias("column_type"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.col("non_null")[position].alias("non_null_count"),
        )
        for position, field in enumerate(df.schema)
    ]
    return counts_df.select(F.inline(F.array(column_profiles)))


def mean_and_sum(name: str) -> list[Column]:
    """Return the ``avg_<name>`` and ``sum_<name>`` aggregate expressions for a column, ignoring nulls."""
    return [
        F.avg(column(name)).alias(f"avg_{name}"),
        F.sum(column(name)).alias(f"sum_{name}"),
    ]


def compute_exact_totals(df: DataFrame, integer_col: Column) -> DataFrame:
    """Compute the count, sum, sum of squares and mean of an integer column, ignoring nulls.

    Sums are exact up to 38 digits. The job fails if a sum overflows or there are no non-null values.
    """
    decimal_col = integer_col.cast("decimal(19,0)")
    totals_df = df.agg(
        F.count(integer_col).alias("value_count"),
        F.try_sum(decimal_col.cast("decimal(38,0)")).alias("value_sum"),
        F.try_sum(decimal_col * decimal_col).alias("sum_of_squares"),
    )
    is_empty = F.col("value_count") == 0
    return (
        totals_df.transform(require, ~is_empty, "There are no values to total")
        .transform(
            require,
            is_empty | F.col("sum_of_squares").isNotNull(),
            "A total exceeds 38 digits",
        )
        .withColumn(
            "value_mean", F.col("value_sum").cast("double") / F.col("value_count")
        )
    )


def compute_mode_frequency(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's mode frequency, number of tied modes and their combined row count, ignoring nulls."""

    def summarize_column(name: str) -> DataFrame:
        values_df = df.select(column(name).alias("value")).filter(
            F.col("value").isNotNull()
        )
        frequencies_df = values_df.groupBy("value").agg(F.count("*").alias("frequency"))
        max_frequency = F.coalesce(F.max("frequency"), F.lit(0))
        mode_count = F.coalesce(F.max_by("count", "frequency"), F.lit(0))
        return (
            frequencies_df.groupBy("frequency")
            .count()
            .agg(
                F.lit(name).alias("column_name"),
                max_frequency.alias("max_frequency"),
                mode_count.alias("tied_values"),
                (max_frequency * mode_count).alias("total_frequency"),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_column, names))


def _get_type_category(data_type: DataType) -> str:
    categories = {IntegralType: "integer", FractionalType: "float", StringType: "text"}
    return next(
        (
            category
            for base_type, category in categories.items()
            if isinstance(data_type, base_type)
        ),
        data_type.simpleString(),
    )
