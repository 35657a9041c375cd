"""Date column parsing and date part extraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablemill.functions.columns import column
from tablemill.functions.dates import parse_timestamp

_DATE_PART_FUNCTIONS = {"year": F.year, "month": F.month, "day": F.dayofmonth}


def find_date_column_names(names: Sequence[str]) -> list[str]:
    """Return the column names that contain 'date'."""
    return [name for name in names if "date" in name]


def build_date_part_columns(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Build ``<name>_year``, ``<name>_month`` and ``<name>_day`` expressions for each date column."""
    return {
        f"{name}_{part}": extract(_as_datetime_column(df, name))
        for name in names
        for part, extract in _DATE_PART_FUNCTIONS.items()
    }


def add_date_parts(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Parse date columns in place and add their year, month and day. Defaults to columns with 'date' in their name."""
    names = find_date_column_names(df.columns) if names is None else names
    parsed_df = df.withColumns({name: _as_datetime_column(df, name) for name in names})
    return parsed_df.withColumns(build_date_part_columns(parsed_df, names))


def _as_datetime_column(df: DataFrame, name: str) -> Column:
    is_string = isinstance(df.schema[name].dataType, StringType)
    return parse_timestamp(column(name)) if is_string else column(name)
