"""Batch ingestion of the CSV order files sent by stores, in which any line may be malformed.

These jobs operate on numbered lines: ``file_name``, a zero-based ``line_no`` and ``line_text``, read from the
``order_file_lines`` table or with ``read_lines``. See ``streaming.order_files`` to ingest files as they arrive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.conversion import narrowest_type
from tablemill.operators.joins import join_skewed
from tablemill.scratch import ScratchTable, scratch_path, written
from tablemill.sources.records import parse_lines, split_lines
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import load_table

ORDER_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product": "string",
    "quantity": "int",
    "price": "int",
}
ORDER_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in ORDER_TYPES.items())
LOADED_SCHEMA = f"file_name string, {ORDER_SCHEMA}"


def _is_data_line() -> Column:
    return (F.col("line_no") != 0) & (F.col("line_text") != "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter(_is_data_line())


def parse_orders(lines: DataFrame) -> DataFrame:
    """Parse the data lines into typed columns, with an ``is_good`` validity flag."""
    return parse_lines(data_lines(lines), ORDER_SCHEMA)


_FIELD_SQL = '("(?:[^"]|"")*"|[^",]*)'

ORDER_FIELDS_SQL = f"""
    SELECT *, regexp_full_match(line_text, '{",".join([_FIELD_SQL] * 5)}') AS well_formed,
           [if(v IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, v)
            FOR v IN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                      FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_SQL},', 1)]] AS fields
    FROM order_file_lines
"""

PARSED_ORDERS_SQL = f"""
    SELECT file_name, line_text, try_cast(fields[1] AS BIGINT) AS order_id,
           try_cast(fields[2] AS BIGINT) AS customer_id, fields[3] AS product,
           try_cast(fields[4] AS INT) AS quantity, try_cast(fields[5] AS INT) AS price,
           well_formed AND list_bool_and([
               fields[i] IS NULL OR (regexp_full_match(fields[i], '[+-]?[0-9]+')
                                     AND [order_id, customer_id, 0, quantity, price][i] IS NOT NULL)
               FOR i IN [1, 2, 4, 5]]) AS is_good
    FROM ({ORDER_FIELDS_SQL}) WHERE line_no <> 0 AND line_text <> ''
"""


def csv_infer_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's columns (inferred type, null and non-null counts) to detect schema drift."""
    lines = load_table(spark, data_dir, "order_file_lines")
    # Set headers to null instead of dropping them, so that files with no records are still reported.
    fields = split_lines(
        lines.withColumn(
            "line_text", F.when(F.col("line_no") != 0, F.col("line_text"))
        ),
        ORDER_TYPES,
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            narrowest_type(F.col(name)).alias("column_type"),
            (F.count_if("well_formed") - F.count(name)).alias("missing_count"),
            F.count(name).alias("present_count"),
        )
        for name in ORDER_TYPES
    ]
    per_file = fields.groupBy("file_name").agg(F.array(profiles).alias("profiles"))
    return per_file.select("file_name", F.inline("profiles"))


CSV_INFER_MISSING_TOKENS_SQL = rf"""
    WITH cells AS (
        SELECT file_name, unnest({list(ORDER_TYPES)}) AS column_name, well_formed AND line_no <> 0 AS used,
               unnest(if(well_formed AND line_no <> 0, fields, [])) AS v
        FROM ({ORDER_FIELDS_SQL}))
    SELECT file_name, column_name,
           CASE WHEN count(v) = 0 THEN 'empty'
                WHEN count(v) = count_if(regexp_full_match(v, '[+-]?\d+') AND try_cast(v AS BIGINT) IS NOT NULL)
                     THEN 'integer'
                WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'float'
                ELSE 'text' END AS column_type,
           count(*) FILTER (used AND v IS NULL) AS missing_count, count(v) AS present_count
    FROM cells GROUP BY 1, 2
"""


def load_valid_files(lines: DataFrame, table: StoredTable) -> DataFrame:
    """Append each file to ``table`` only if all its records are valid, and return a load report for every file.

    Files are validated in parallel, and those that pass are appended in one atomic commit. Files already in
    the table are skipped, so the job is idempotent and safe to retry after a failure.
    """
    # Keep headers and empty lines, with a null validity flag, so that files with no records are still reported.
    is_valid = F.when(_is_data_line(), F.col("is_good")).alias("is_good")
    parsed = ScratchTable(
        parse_lines(lines, ORDER_SCHEMA).select("file_name", *ORDER_TYPES, is_valid)
    )
    file_stats = written(
        parsed.rows.groupBy("file_name")
        .agg(
            F.count("is_good").alias("data_lines"),
            F.count_if(~F.col("is_good")).alias("bad_lines"),
        )
        .withColumn("committed", F.col("bad_lines") == 0)
    )
    stored_files = table.read().select("file_name").distinct()
    new_files = (
        file_stats.filter("committed")
        .select("file_name")
        .join(stored_files, "file_name", "anti")
    )
    table.append(
        join_skewed(
            parsed.rows.filter("is_good").drop("is_good"),
            new_files,
            "file_name",
            "semi",
        )
    )
    parsed.drop()
    stored_row_counts = (
        table.read().groupBy("file_name").agg(F.count("*").alias("stored_rows"))
    )
    return file_stats.join(stored_row_counts, "file_name", "left").fillna(
        {"stored_rows": 0}
    )


def checked_batch_load(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Load each order file into a stored table as an all-or-nothing batch."""
    table = StoredTable.open_or_create(
        spark, table_path or scratch_path(spark, "orders"), LOADED_SCHEMA
    )
    return load_valid_files(load_table(spark, data_dir, "order_file_lines"), table)


CHECKED_BATCH_LOAD_SQL = f"""
    SELECT file_name, count(is_good) AS data_lines, count(*) FILTER (NOT is_good) AS bad_lines,
           bad_lines = 0 AS committed, if(committed, data_lines, 0) AS stored_rows
    FROM (SELECT DISTINCT file_name FROM order_file_lines) LEFT JOIN ({PARSED_ORDERS_SQL}) USING (file_name)
    GROUP BY file_name
"""
