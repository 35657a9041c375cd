"""Create DataFrames from Parquet files, Python lists and SQL queries."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """Normalize a DDL string or ``StructType`` to a ``StructType``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table_from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from equal-length lists, one per column, inferring the schema from the values."""
    lengths = {name: len(values) for name, values in columns.items()}
    if len(set(lengths.values())) > 1:
        raise ValueError(
            f"Columns must be equally long, but their lengths are {lengths}"
        )
    return spark.createDataFrame(pa.table(dict(columns)))


def run_query(
    spark: SparkSession,
    sql_text: str,
    params: Sequence[Any] | Mapping[str, Any] = (),
    **tables: DataFrame,
) -> DataFrame:
    """Run a parameterized SQL query, binding ``params`` to its ``?`` or ``:name`` markers.

    Parameters are never interpolated into the query, which prevents SQL injection. The query can reference
    each DataFrame in ``tables`` as ``{its_name}``.
    """
    bound_params = dict(params) if isinstance(params, Mapping) else list(params)
    return spark.sql(sql_text, args=bound_params, **tables)
