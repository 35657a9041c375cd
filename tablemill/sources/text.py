"""Read text as numbered lines, from files of any size or from a column of multiline strings.

Lines end with LF, CRLF or CR. A trailing line terminator does not add an empty line, and numbering starts at 0.
"""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.functions.text import WHITE_SPACE
from tablemill.operators.joins import join_skewed
from tablemill.scratch import checkpoint_to_scratch, written
from tablemill.sources.filesystem import Folder, resolve_task_file_system

BYTE_ORDER_MARK = "\ufeff"


def add_line_locations(text_df: DataFrame) -> DataFrame:
    """Add the file path and block offset to each row of a batch or streaming text source."""
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )


def add_line_numbers(located_df: DataFrame, base_path: str) -> DataFrame:
    """Replace the location columns from ``add_line_locations`` with ``file_name`` and ``line_no``.

    The input must be unfiltered. Spark reads the blocks of a large file in parallel, so lines are numbered within
    each block and then offset by the line counts of the preceding blocks. No task needs to read a whole file.
    ``file_name`` is relative to ``base_path``, the path that was read.
    """
    block_keys = ["file_path", "file_block_start"]
    lines_df = checkpoint_to_scratch(
        located_df.withColumn("serial", F.monotonically_increasing_id())
    )
    block_stats_df = lines_df.groupBy(block_keys).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = (
        F.sum("lines").over(Window.partitionBy("file_path").orderBy("file_block_start"))
        - 1
    )
    offset = (last_line_no - F.col("last_serial")).alias("shift")
    offsets_df = block_stats_df.select(
        *block_keys, relative_file_path(located_df.sparkSession, base_path), offset
    )
    return join_skewed(lines_df, written(offsets_df), block_keys).select(
        "file_name",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        *located_df.drop(*block_keys).columns,
    )


def drop_header_lines(located_df: DataFrame) -> DataFrame:
    """Drop each file's first line from the output of ``add_line_locations`` and return only ``line_text``.

    Unlike ``add_line_numbers``, this supports streaming DataFrames.
    """

    def skip_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = pa.nulls(1, pa.int64())
        for batch in batches:
            file_hashes = pa.concat_arrays([previous_hash, batch["file"]])
            is_data_line = pc.or_kleene(
                batch["file"].is_null(), pc.equal(file_hashes[1:], file_hashes[:-1])
            )
            previous_hash = file_hashes[-1:]
            yield batch.select(["line_text"]).filter(is_data_line)

    # A task reads each block sequentially, so the header is the first row of the block at offset 0.
    file_hash = F.when(F.col("file_block_start") == 0, F.xxhash64("file_path")).alias(
        "file"
    )
    return located_df.select(file_hash, "line_text").mapInArrow(
        skip_headers, "line_text string"
    )


def read_lines(
    spark: SparkSession, path: str, keep_byte_order_marks: bool = False
) -> DataFrame:
    """Read a file, or a directory recursively, into rows of ``file_name``, ``line_no`` and ``line_text``."""
    lines_df = add_line_numbers(
        add_line_locations(spark.read.text(path, recursiveFileLookup=True)), path
    )
    if not keep_byte_order_marks:
        return lines_df
    # Spark's reader strips the BOM, so reread the first bytes of each file to detect it.
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path", "length"
    )
    has_bom = F.arrow_udf(_starts_with_bom, "boolean")("file_path")
    bom_files_df = written(
        files_df.filter(has_bom).select(
            relative_file_path(spark, path), F.lit(0).alias("line_no"), "length"
        )
    )
    bom = F.when(F.col("length").isNotNull(), BYTE_ORDER_MARK)
    first_lines_df = lines_df.filter("line_no = 0").join(
        bom_files_df, ["file_name", "line_no"], "full"
    )
    return lines_df.filter("line_no > 0").union(
        first_lines_df.select("file_name", "line_no", F.concat_ws("", bom, "line_text"))
    )


def explode_lines(df: DataFrame, text_column: str) -> DataFrame:
    """Explode ``text_column`` into one row per line, replacing it with ``line_no`` and ``line_text``."""
    normalized_text = F.replace(
        F.replace(text_column, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    lines = F.col(text_column)
    line_count = F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
    return (
        df.withColumn(text_column, F.split(normalized_text, "\n"))
        .select(
            "*",
            F.posexplode(F.slice(lines, 1, line_count)).alias("line_no", "line_text"),
        )
        .withColumn("line_no", F.col("line_no").cast("bigint"))
        .drop(text_column)
    )


def select_line_range(
    lines_df: DataFrame,
    start: int,
    end: int | None,
    lines_per_block: int = 25,
    blanks: str = WHITE_SPACE,
) -> DataFrame:
    """Select lines with ``start <= line_no < end``, trim ``blanks`` from both ends and add a ``block`` number."""
    line_no = F.col("line_no")
    selected_df = lines_df.filter(
        line_no >= start if end is None else (line_no >= start) & (line_no < end)
    )
    trimmed_text = F.btrim("line_text", F.lit(blanks))
    return selected_df.withColumns(
        {"block": F.floor(line_no / lines_per_block), "line_text": trimmed_text}
    )


def decode_percent_escapes(text: Column) -> Column:
    """Decode percent escapes in part of a path, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def relative_file_path(spark: SparkSession, base_path: str) -> Column:
    """Return ``file_path`` relative to ``base_path``. For a file or glob, the last non-glob directory is the base."""
    literal_prefix = re.sub(
        r"/[^/]*(\*|%3F|%5B|%7B).*", "", urlsplit(Folder(spark, base_path).uri()).path
    ).rstrip("/")
    prefix_pattern = (
        f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{0,{literal_prefix.count('/')}}}/"
    )
    return decode_percent_escapes(
        F.regexp_replace("file_path", prefix_pattern, "")
    ).alias("file_name")


def _starts_with_bom(uris: pa.Array) -> pa.Array:
    def has_bom(uri: str) -> bool:
        file_system, path = resolve_task_file_system(uri)
        with file_system.open_input_stream(path) as stream:
            return stream.read(3) == BYTE_ORDER_MARK.encode()

    return pa.array(map(has_bom, uris.to_pylist()), pa.bool_())
