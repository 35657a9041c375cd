"""Ingest and aggregate the CSV order files that stores upload to an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.operators.cleaning import deduplicate_and_fill
from tablemill.plans.etl import DEFAULT_TEXT
from tablemill.plans.order_files import (
    LOADED_SCHEMA,
    ORDER_SCHEMA,
    ORDER_TYPES,
    data_lines,
)
from tablemill.sources.records import parse_lines
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.text import (
    add_line_locations,
    add_line_numbers,
    decode_percent_escapes,
    drop_header_lines,
)
from tablemill.streaming.batches import (
    Pace,
    create_file_stream_reader,
    start_batch_writer,
)

QUARANTINE_SCHEMA = "file_name string, line_no bigint, raw_line string"


def ingest_order_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    trigger_config: Pace = Pace(),
) -> StreamingQuery:
    """Load valid records into a typed table and invalid lines into a quarantine table.

    Each file is ingested once, even across reruns. Quarantined lines keep their file name and line number.
    """
    orders_table, quarantine_table = _open_ingest_tables(
        spark, table_path, quarantine_path
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # add_line_numbers checkpoints its input, so parsing first lets both writes reuse the result.
        parsed_df = data_lines(
            add_line_numbers(parse_lines(batch_df, ORDER_SCHEMA), input_path)
        )
        parsed_df = parsed_df.withColumn("file_name", _source_file_name())
        if not quarantine_table.has_batch(batch_id):
            invalid_df = parsed_df.filter(~F.col("is_good")).withColumnRenamed(
                "line_text", "raw_line"
            )
            quarantine_table.append(
                invalid_df.select("file_name", "line_no", "raw_line"), batch_id
            )
        orders_table.append(
            parsed_df.filter("is_good").select("file_name", *ORDER_TYPES), batch_id
        )

    return start_batch_writer(
        add_line_locations(
            create_file_stream_reader(spark, trigger_config).text(input_path)
        ),
        orders_table,
        write_batch,
        trigger_config,
    )


def read_ingested_lines(
    spark: SparkSession, table_path: str, quarantine_path: str
) -> DataFrame:
    """Return every ingested line with its status: 'loaded' with parsed values, or 'rejected' with raw text."""
    orders_table, quarantine_table = _open_ingest_tables(
        spark, table_path, quarantine_path
    )
    loaded_df = orders_table.read().select(
        "file_name", F.lit("loaded").alias("status"), *ORDER_TYPES
    )
    rejected_df = quarantine_table.read().select(
        "file_name", F.lit("rejected").alias("status"), "raw_line"
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def start_product_totals_stream(
    spark: SparkSession, input_path: str, table_path: str, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Maintain each product's order count, total quantity and average quantity in a table.

    Each file's header line and all invalid records are skipped. Records are deduplicated without a watermark, so the
    stream keeps every distinct record in state, partitioned across the cluster by record.
    """
    lines_df = drop_header_lines(
        add_line_locations(
            create_file_stream_reader(spark, trigger_config).text(input_path)
        )
    )
    valid_df = (
        parse_lines(lines_df, ORDER_SCHEMA).filter("is_good").select(*ORDER_TYPES)
    )
    totals_df = (
        deduplicate_and_fill(valid_df, {"product": DEFAULT_TEXT})
        .groupBy("product")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("sum_quantity"),
            F.avg("quantity").alias("avg_quantity"),
        )
    )
    table = StoredTable.open_or_create(spark, table_path, totals_df.schema)
    return start_batch_writer(
        totals_df, table, table.replace, trigger_config, output_mode="complete"
    )


def _source_file_name() -> Column:
    """Return the name from a ``file_name=<name>`` parent partition directory, falling back to ``file_name``."""
    partition_value = F.nullif(
        F.regexp_extract("file_name", "(?:^|/)file_name=([^/]+)/[^/]+$", 1), F.lit("")
    )
    return F.coalesce(decode_percent_escapes(partition_value), "file_name")


def _open_ingest_tables(
    spark: SparkSession, table_path: str, quarantine_path: str
) -> tuple[StoredTable, StoredTable]:
    return (
        StoredTable.open_or_create(spark, table_path, LOADED_SCHEMA),
        StoredTable.open_or_create(spark, quarantine_path, QUARANTINE_SCHEMA),
    )
