"""Text search and line extraction over full documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.text import WHITE_SPACE, count_occurrences, find, has_token
from tablemill.sources.tables import load_table
from tablemill.sources.text import explode_lines, select_line_range, read_lines


def text_find(spark: SparkSession, data_dir: str, substring: str = "The") -> DataFrame:
    """Return the first case-sensitive and case-insensitive index of ``substring`` per document, or -1 if absent."""
    text = F.col("text")
    positions = load_table(spark, data_dir, "documents").select(
        "doc_id",
        find(text, substring).alias("exact_position"),
        find(text, substring, ignore_case=True).alias("any_case_position"),
    )
    return positions.withColumn("found", F.col("any_case_position") >= 0)


TEXT_FIND_SQL = """
    SELECT doc_id, (instr(text, 'The') - 1)::INT AS exact_position,
           (instr(lower(text), 'the') - 1)::INT AS any_case_position, any_case_position >= 0 AS found
    FROM documents
"""


def text_token_search(
    spark: SparkSession, data_dir: str, word: str = "und"
) -> DataFrame:
    """Return whether any document contains ``word`` as a whole token, per source and language."""
    found = F.coalesce(F.bool_or(has_token(F.col("text"), word)), F.lit(False))
    return (
        load_table(spark, data_dir, "documents")
        .groupBy("source", "lang")
        .agg(found.alias("found"))
    )


TEXT_TOKEN_SEARCH_SQL = r"""
    SELECT source, lang,
           coalesce(bool_or(list_contains(regexp_split_to_array(text, '[\pZ\t-\r\x85]'), 'und')), false) AS found
    FROM documents GROUP BY 1, 2
"""


def text_count_overlapping(
    spark: SparkSession, data_dir: str, letter: str = "a", substring: str = "ere"
) -> DataFrame:
    """Count occurrences of ``letter`` and ``substring`` in each document, including overlapping matches."""
    text = F.col("text")
    return load_table(spark, data_dir, "documents").select(
        "doc_id",
        count_occurrences(text, letter).alias("letter_count"),
        count_occurrences(text, substring).alias("substring_count"),
    )


TEXT_COUNT_OVERLAPPING_SQL = """
    SELECT doc_id, len(regexp_extract_all(text, 'a'))::INT AS letter_count,
           len(regexp_extract_all(replace(text, 'e', 'ee'), 'ere'))::INT AS substring_count
    FROM documents
"""


def text_line_range(
    spark: SparkSession, data_dir: str, start: int = 0, end: int = 100
) -> DataFrame:
    """Return each document's trimmed lines with line numbers in ``[start, end)``, in blocks of 25."""
    lines = explode_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), "text"
    )
    return select_line_range(lines, start, end).select(
        "doc_id", "line_no", F.col("block").cast("int"), "line_text"
    )


TEXT_LINE_RANGE_SQL = r"""
    WITH split AS (SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS pieces FROM documents),
    lines AS (SELECT doc_id, len(pieces) AS n, unnest(range(len(pieces))) AS line_no, unnest(pieces) AS line FROM split)
    SELECT doc_id, line_no, (line_no // 25)::INT AS block,
           regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS line_text
    FROM lines WHERE line_no < 100 AND NOT (line_no = n - 1 AND line = '')
"""


def file_line_range(
    spark: SparkSession, folder: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Return a range of trimmed lines, in blocks of 25, from each text file in ``folder`` and its subfolders.

    Files can be any size. The separator characters U+001C to U+001F are also trimmed. A byte order mark is preserved
    as part of the first line.
    """
    lines = read_lines(spark, folder, keep_byte_order_marks=True)
    selected_lines = select_line_range(
        lines, start, end, blanks=WHITE_SPACE + "\x1c\x1d\x1e\x1f"
    )
    return selected_lines.select(
        F.col("file_name").alias("file_path"), "line_no", "block", "line_text"
    )
