"""Deduplication, missing value handling, type casting, and row and key validation."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tablemill.functions.columns import column
from tablemill.functions.conversion import parse_strict
from tablemill.functions.numeric import finite_or_null
from tablemill.functions.rules import all_matching_rules

FillValues = Mapping[str, str | int | float | bool]

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def fill_gaps(rows: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls with a per-column constant, cast to the column's type."""
    return rows.fillna(dict(fill_values)) if fill_values else rows


def deduplicate_and_fill(rows: DataFrame, fill_values: FillValues) -> DataFrame:
    """Drop duplicate rows, then fill nulls. Rows that become duplicates after filling are kept."""
    return fill_gaps(rows.distinct(), fill_values)


def nullify_non_finite(rows: DataFrame, name: str) -> Column:
    """Return the column with NaN and infinity replaced by null, so a null check finds all missing values."""
    is_float = isinstance(rows.schema[name].dataType, (FloatType, DoubleType))
    return finite_or_null(column(name)) if is_float else column(name)


def is_complete(rows: DataFrame, names: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no null, NaN or infinity in the given columns (default: all)."""
    names = rows.columns if names is None else names
    return reduce(
        and_,
        (nullify_non_finite(rows, name).isNotNull() for name in names),
        F.lit(True),
    )


def drop_incomplete(rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null, NaN or infinity in any of the given columns (default: all)."""
    return rows.filter(is_complete(rows, names))


def fill_with_zero(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinity with the zero value of each column's type: 0, '0' or false."""
    zeros = {name: F.lit(0).cast(rows.schema[name].dataType) for name in names}
    return rows.withColumns(
        {
            name: F.coalesce(nullify_non_finite(rows, name), zeros[name])
            for name in names
        }
    )


def cast_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types, returning null for values that cannot be cast.

    Fractional values are truncated toward zero when cast to integers. Numeric strings may have leading or
    trailing ASCII whitespace.
    """

    def cast_column(name: str, target_type: DataType) -> Column:
        if isinstance(rows.schema[name].dataType, StringType) and isinstance(
            target_type, NumericType
        ):
            return parse_strict(
                F.btrim(column(name), F.lit(_ASCII_WHITE_SPACE)), target_type
            )
        return column(name).try_cast(target_type)

    return rows.withColumns(
        {
            name: cast_column(name, DataType.fromDDL(ddl))
            for name, ddl in column_types.items()
        }
    )


def validate_rows(rows: DataFrame, error_conditions: Mapping[str, Column]) -> DataFrame:
    """Add an ``is_valid`` flag and a ``reasons`` column naming all the ``error_conditions`` a row matches."""
    reasons = all_matching_rules(error_conditions)
    return rows.withColumns({"is_valid": reasons.isNull(), "reasons": reasons})


def require(rows: DataFrame, condition: Column, message: str) -> DataFrame:
    """Add a lazy assertion: any job that reads the result fails with ``message`` unless all rows meet ``condition``."""
    return rows.filter(F.assert_true(condition, message).isNull())


def check_primary_key(rows: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if the key column contains nulls or duplicates."""
    violation = (
        rows.groupBy(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .first()
    )
    if violation:
        raise ValueError(
            f"{key} must be unique and not null, but {violation[1]} rows hold {violation[0]!r}"
        )


def build_cleaning_report(rows: DataFrame, fill_values: FillValues) -> DataFrame:
    """Report the row counts after loading, deduplicating, filling nulls and dropping incomplete rows.

    All four counts come from one scan and one shuffle. They use aggregates rather than observed metrics,
    which can double count on task retries. The job fails if no rows remain after the last stage.
    """
    # Shuffled rows store string bytes at the end. Ordering string columns last puts their lengths right before
    # those bytes, which improves shuffle compression.
    group_cols = sorted(
        rows.columns,
        key=lambda name: isinstance(rows.schema[name].dataType, StringType),
    )
    deduplicated_df = rows.groupBy(*map(column, group_cols)).agg(
        F.count("*").alias("_copies")
    )
    counts_df = fill_gaps(deduplicated_df, fill_values).agg(
        F.sum("_copies").alias("loaded"),
        F.count("*").alias("deduplicated"),
        F.count("*").alias("filled"),
        F.count_if(is_complete(rows)).alias("complete"),
    )
    stages = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("row_count"),
        )
        for stage_no, stage in enumerate(counts_df.columns, start=1)
    ]
    return require(
        counts_df, F.col("complete") > 0, "No rows are left after cleaning"
    ).select(F.inline(F.array(stages)))
