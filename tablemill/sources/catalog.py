"""Typed tables registered in the session catalog, so that SQL can query them by name."""

import uuid

from pyspark.sql import SparkSession

from tablemill.sources.filesystem import Folder


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table created by ``recreate_table`` from the catalog, leaving its files in place."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table, so dropping it could destroy its data"
        )
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def recreate_table(
    spark: SparkSession, name: str, schema_ddl: str, folder: str
) -> None:
    """Create an empty Parquet table under ``folder``, replacing any existing table of that name.

    ``schema_ddl`` is DDL such as ``id BIGINT, name VARCHAR(50)``. Spark enforces the types and the length
    limits on every insert.
    """
    drop_table(spark, name)
    location = f"{folder}/{uuid.uuid4().hex}"
    Folder(spark, location).create()
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet LOCATION :location",
        args={"name": name, "location": location},
    )
