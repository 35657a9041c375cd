"""Helpers for comparing Spark results with pure Python and DuckDB references."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

# Spark config that makes a few hundred rows exercise the code paths meant for very large tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tablemill.minSliceRows": "20",
    "spark.tablemill.stretchRows": "150",
}

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def get_data_folder(name: str) -> str:
    """Return the path of a test dataset, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = to_multiset(actual), to_multiset(expected)
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(extra) == len(
        missing
    ), f"unexpected rows {extra[:3]}, missing rows {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        columns = connection.sql(f"DESCRIBE {sql}").fetchall()
        assert result_df.dtypes == [
            (name, _to_spark_type(sql_type)) for name, sql_type, *_ in columns
        ]
        assert_same_rows(result_df, connection.sql(sql).fetchall())


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type[:-2])}>"
    return _SPARK_TYPE_NAMES.get(sql_type.lower(), sql_type.lower())


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
