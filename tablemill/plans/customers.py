"""Queries over the shop's customers, and a typed client table built from them."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.text import normalize_full_name
from tablemill.operators.ordering import add_row_numbers
from tablemill.plans import etl
from tablemill.scratch import scratch_path
from tablemill.sources.catalog import recreate_table
from tablemill.sources.csv import CsvSource, load_csv_by_position
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import as_struct, load_table, run_query

log = logging.getLogger(__name__)

CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, age int, city string"
ADDRESS_SCHEMA = "customer_id bigint, customer_name string, age int, address string"
MAX_NAME_LENGTH = 50


def load_customer_files(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Load customers and addresses from a folder of CSV files from different systems, adding each row's ``file_name``.

    Values are preserved regardless of line endings. Malformed records are quarantined; see ``load_csv_by_position``.
    """
    columns = as_struct(ADDRESS_SCHEMA).names if infer_types else ADDRESS_SCHEMA
    return load_csv_by_position(
        spark, folder, columns, output_path or scratch_path(spark, "customers")
    ).rows


def clean_customers(
    spark: SparkSession, source: CsvSource, output_path: str
) -> DataFrame:
    """Clean a CSV export of customers and write each customer's ID, name and city as CSV."""
    steps = [
        etl.rename("customer_name", "name"),
        etl.select("customer_id", "name", "city"),
    ]
    return etl.transform_csv(
        spark, source, output_path, {"city": etl.DEFAULT_TEXT}, steps, CUSTOMER_SCHEMA
    )


def customers_over_age(spark: SparkSession, data_dir: str, age: int = 30) -> DataFrame:
    """Return the ID, name and age (cast to string) of customers older than ``age``."""
    customers = load_table(spark, data_dir, "shop_customers").filter(F.col("age") > age)
    return customers.select(
        "customer_id", F.col("customer_name").alias("name"), F.col("age").cast("string")
    )


CUSTOMERS_OVER_AGE_SQL = """
    SELECT customer_id, customer_name AS name, age::VARCHAR AS age FROM shop_customers WHERE age > 30
"""


def customer_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer rows and non-null names per age. Null ages form their own group."""
    grouped = load_table(spark, data_dir, "shop_customers").groupBy("age")
    return grouped.agg(
        F.count("*").alias("customer_rows"),
        F.count("customer_name").alias("named_rows"),
    )


CUSTOMER_AGE_COUNTS_SQL = """
    SELECT age, count(*) AS customer_rows, count(customer_name) AS named_rows FROM shop_customers GROUP BY age
"""


def sql_bound_parameters(
    spark: SparkSession, data_dir: str, min_age: int = 23, substring: str = "d'"
) -> DataFrame:
    """Return customers older than ``min_age`` whose name contains ``substring``, using a parameterized SQL query."""
    return run_query(
        spark,
        "SELECT * FROM {customers} WHERE age > :min_age AND contains(customer_name, :fragment)",
        {"min_age": min_age, "fragment": substring},
        customers=load_table(spark, data_dir, "shop_customers"),
    )


SQL_BOUND_PARAMETERS_SQL = (
    "SELECT * FROM shop_customers WHERE age > 23 AND contains(customer_name, 'd''')"
)


def sort_customers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's row number by ascending and by descending age, with nulls last in both."""
    ages = load_table(spark, data_dir, "shop_customers").select("customer_id", "age")

    def rank_by_age(direction: str, sort_order: Column) -> DataFrame:
        numbered = add_row_numbers(ages, [sort_order, "customer_id"])
        return numbered.select(
            F.lit(direction).alias("direction"), "position", *ages.columns
        )

    return rank_by_age("asc", F.asc_nulls_last("age")).unionByName(
        rank_by_age("desc", F.desc_nulls_last("age"))
    )


SORT_CUSTOMERS_BY_AGE_SQL = " UNION ALL ".join(f"""SELECT '{direction}' AS direction,
               row_number() OVER (ORDER BY age {direction} NULLS LAST, customer_id) AS position, customer_id, age
        FROM shop_customers""" for direction in ("asc", "desc"))


def load_clients(clients: DataFrame, table: str, folder: str) -> DataFrame:
    """Recreate the catalog table ``table`` and insert each ``name`` and ``age`` with a sequential ID.

    Following SQL ``VARCHAR`` semantics, a name over the length limit is rejected unless the excess is all trailing
    spaces, which are truncated. Rejected rows are written to ``<folder>/refused`` and returned.
    """
    spark = clients.sparkSession
    too_long = F.coalesce(F.length(F.rtrim("name")) > MAX_NAME_LENGTH, F.lit(False))
    recreate_table(
        spark, table, f"id BIGINT, name VARCHAR({MAX_NAME_LENGTH}), age INT", folder
    )
    add_row_numbers(clients.filter(~too_long), order=[], name="id").select(
        "id", "name", "age"
    ).write.insertInto(table)
    rejected_df = StoredTable(spark, f"{folder}/refused").replace(
        clients.filter(too_long)
    )
    if rejected_count := rejected_df.count():
        log.warning(
            "Refused %d clients whose name is too long; they are in %s/refused",
            rejected_count,
            folder,
        )
    return rejected_df


def client_table_session(
    spark: SparkSession,
    data_dir: str,
    table: str = "tablemill_clients",
    folder: str | None = None,
) -> DataFrame:
    """Load the customers into a new client table and count the stored clients per age."""
    customers = load_table(spark, data_dir, "shop_customers").select(
        F.col("customer_name").alias("name"), "age"
    )
    load_clients(customers, table, folder or scratch_path(spark, "clients"))
    clients = spark.table(table)
    return (
        clients.groupBy("age")
        .agg(F.count("*").alias("client_count"))
        .withColumns(
            {
                "over_23": F.col("age") > 23,
                "table_rows": clients.select(F.count("*")).scalar(),
            }
        )
    )


CLIENT_TABLE_SESSION_SQL = """
    SELECT age, count(*) AS client_count, age > 23 AS over_23, (sum(count(*)) OVER ())::BIGINT AS table_rows
    FROM shop_customers WHERE customer_name IS NULL OR length(rtrim(customer_name, ' ')) <= 50 GROUP BY age
"""


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name trimmed and in title case, with a single space after the given name."""
    customers = load_table(spark, data_dir, "shop_customers")
    return customers.select(
        "customer_id", normalize_full_name(F.col("customer_name")).alias("full_name")
    )
