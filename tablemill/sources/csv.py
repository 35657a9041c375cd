"""Read and write CSV files with a header, in a lossless dialect.

Quoting follows RFC 4180. An empty field is null and a quoted empty field is an empty string, so no ordinary value
has to be reserved as a null marker. Spark's defaults would trim values and conflate those two cases.
"""

import logging
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tablemill.functions.columns import column
from tablemill.functions.conversion import (
    INFINITY_TOKENS,
    resolve_common_type,
    narrowest_type,
    infer_type_mask,
    null_if_missing,
)
from tablemill.sources.csv_blocks import MAX_RECORD_BYTES, read_records
from tablemill.sources.filesystem import Folder
from tablemill.sources.records import field_value, split_record_fields
from tablemill.sources.tables import Schema, as_struct

log = logging.getLogger(__name__)

# Spark compares every field with its null marker, and substitutes that marker for an unquoted empty field.
# Unicode reserves these noncharacters for internal use, so real text is not mistaken for null.
_NULL_MARKER = "\uffff\ufdd0\ufffe"

_CSV_DIALECT_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_SPARK_TYPES = {"integer": "bigint", "float": "double", "text": "string"}
# Matches the column limit of Spark's built-in reader.
_MAX_COLUMNS = 20_480
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")

ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file or folder with its read options. Every job accepts one in place of a plain path.

    Attributes:
        line_breaks: Whether values may contain line breaks. If false, Spark's built-in reader is used.
        line_end: The record terminator of files with line breaks. Setting it also selects Spark's built-in reader, which
            tolerates stray quotes but uses one task per file. If unset, line endings may be mixed freely.
        missing_tokens: Strings to read as null, such as ``conversion.MISSING_TOKENS``.
        empty_type: The type inferred for a column that contains only missing tokens.
    """

    path: str
    line_breaks: bool = True
    line_end: str | None = None
    missing_tokens: Collection[str] = ()
    empty_type: str = "string"

    @classmethod
    def of(cls, source: "CsvSource") -> "CsvFiles":
        """Wrap a plain path in ``CsvFiles``, or return an existing instance unchanged."""
        return cls(source) if isinstance(source, str) else source


CsvSource = CsvFiles | str


class LoadResult(NamedTuple):
    """The loaded ``rows``, and the ``file_name`` and ``broken_record`` of each quarantined record."""

    rows: DataFrame
    set_aside: DataFrame


def read_csv(
    spark: SparkSession, source: CsvSource, schema: Schema | None = None
) -> DataFrame:
    """Read CSV files, failing the job on any record that does not match the schema.

    Without a ``schema``, types are inferred from all non-missing values, which takes an extra pass. With one, every
    header must list its columns in order. Large files are split across tasks unless ``line_end`` is set.
    """
    files, struct = CsvFiles.of(source), schema and as_struct(schema)
    if struct and not any(isinstance(field.dataType, StringType) for field in struct):
        files = replace(files, line_breaks=False)
    if not files.missing_tokens:
        return _scan(spark, files, struct, infer=not struct)

    raw_df = _scan(
        spark,
        files,
        struct
        and StructType([StructField(name, StringType()) for name in struct.names]),
    )
    string_df = raw_df.select(
        [
            null_if_missing(column(name), files.missing_tokens).alias(name)
            for name in raw_df.columns
        ]
    )
    if struct:
        return string_df.select(
            [column(field.name).cast(field.dataType) for field in struct]
        )
    # Infinity is not a decimal literal, but it is valid in a float column.
    inference_cols = (
        F.when(column(name).isin(*INFINITY_TOKENS), "0.0").otherwise(column(name))
        for name in raw_df.columns
    )
    types = (
        _SPARK_TYPES.get(kind, files.empty_type)
        for kind in string_df.agg(*map(narrowest_type, inference_cols)).first()
    )
    return string_df.select(
        [column(name).cast(sql_type) for name, sql_type in zip(raw_df.columns, types)]
    )


def read_csv_by_position(
    spark: SparkSession, path: str, columns: Schema | Sequence[str]
) -> DataFrame:
    """Read CSV files from different systems by column position, ignoring header names and accepting any line endings.

    ``columns`` is a schema, or a list of names whose types are inferred from all well-formed records. Each row has its
    ``file_name``, the columns and a null ``broken_record``. A malformed record yields null columns and its raw text in
    ``broken_record`` instead of failing the job. An unclosed quote can corrupt the rest of its file, but no other file.
    """
    schema = as_struct(columns) if isinstance(columns, Schema) else None
    names = schema.names if schema else list(columns)
    records = read_records(spark, path).filter(~F.col("is_header"))
    types = (
        [field.dataType for field in schema]
        if schema
        else _infer_schema(records, len(names))[1]
    )
    split_df, (values, validity_checks) = _split_fields(records, len(names)), zip(
        *_cast_and_validate_columns(types)
    )
    raw_text = F.coalesce("record", F.lit(f"(more than {MAX_RECORD_BYTES} bytes)"))
    record = F.struct(*(value.alias(name) for name, value in zip(names, values)))
    parsed_df = split_df.withColumn(
        "parsed", F.explode(F.array(F.when(reduce(and_, validity_checks), record)))
    )
    return parsed_df.select(
        "origin.file_name",
        "parsed.*",
        F.when(F.isnull("parsed"), raw_text).alias("broken_record"),
    )


def load_csv_by_position(
    spark: SparkSession, path: str, columns: Schema | Sequence[str], output_path: str
) -> LoadResult:
    """Write the result of ``read_csv_by_position`` to a new Parquet folder, partitioned by the ``broken`` flag."""
    records = read_csv_by_position(spark, path, columns).withColumn(
        "broken", F.isnotnull("broken_record")
    )
    records.write.parquet(output_path, partitionBy="broken")
    stored_df = spark.read.schema(records.schema).parquet(output_path)
    quarantined_df = stored_df.filter("broken").select("file_name", "broken_record")
    if count := quarantined_df.count():
        log.warning(
            "%d records of %s are broken, and were set aside in %s",
            count,
            path,
            output_path,
        )
    return LoadResult(
        stored_df.filter("NOT broken").drop("broken", "broken_record"), quarantined_df
    )


def write_csv(
    df: DataFrame, path: str, *, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous export, and return the data read back from it.

    Raises an error if the path contains anything but a previous export, or if ``df`` reads from it. Rows per file are
    capped so that the output can be read in parallel even when values contain line breaks.
    """
    target = Folder(df.sparkSession, path)
    overwrite = target.exists()
    if overwrite and not all(map(_EXPORT_FILE_PATTERN.fullmatch, target.names())):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    if overwrite and target.holds_any(df.inputFiles()):
        raise ValueError(f"Cannot replace {path} with rows that are read from it")
    writer = df.write.options(
        **_CSV_DIALECT_OPTIONS,
        # In a single-column file, an empty field would be a blank line, which is not read as a record.
        nullValue="" if len(df.columns) > 1 else _NULL_MARKER,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    )
    writer.csv(path, mode="overwrite" if overwrite else "error")
    return read_csv(df.sparkSession, CsvFiles(path, line_end="\n"), df.schema)


def _scan(
    spark: SparkSession, files: CsvFiles, schema: StructType | None, infer: bool = False
) -> DataFrame:
    if files.line_breaks and not files.line_end:
        return _scan_records(read_records(spark, files.path), schema, infer)
    line_options = (
        {"multiLine": True, "lineSep": files.line_end} if files.line_breaks else {}
    )
    schema_options = {"mode": "FAILFAST", "enforceSchema": False, "inferSchema": infer}
    return spark.read.options(
        **_CSV_DIALECT_OPTIONS, **line_options, **schema_options, nullValue=_NULL_MARKER
    ).csv(files.path, schema)


def _scan_records(
    records: DataFrame, schema: StructType | None, infer: bool
) -> DataFrame:
    """Parse records into the columns that every header must list, followed by any ``name=value`` partition columns."""
    partition_cols = records.schema["origin"].dataType.names[1:]
    if schema:
        header, types = zip(
            *(
                (field.name, field.dataType)
                for field in schema
                if field.name not in partition_cols
            )
        )
    else:
        header, types = _infer_schema(
            records if infer else records.filter("is_header").limit(1)
        )

    def fail(message: str) -> Column:
        return F.raise_error(
            F.concat_ws(
                " ", "origin.file_name", F.lit(message), F.left("record", F.lit(200))
            )
        )

    def normalize_names(names: Column) -> Column:
        return F.transform(names, lambda name: F.lower(F.coalesce(name, F.lit(""))))

    header_matches = normalize_names(
        F.transform(split_record_fields(F.col("record")), field_value)
    ) == normalize_names(F.lit(list(header)))
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(fail(f"does not name {header}:"))
    )
    split_df = _split_fields(records.filter(is_data), len(header))
    malformed_error = fail("has a record that does not fit its columns:")
    values = (
        F.when(is_valid, value).otherwise(malformed_error)
        for value, is_valid in _cast_and_validate_columns(types)
    )
    return split_df.select(
        *values, *(F.col("origin")[name] for name in partition_cols)
    ).toDF(*_deduplicate_column_names(header), *partition_cols)


def _infer_schema(
    records: DataFrame, num_columns: int | None = None
) -> tuple[list[str], list[DataType]]:
    """Infer column names and types in one pass. If ``num_columns`` is given, records of other widths are ignored."""
    split_df = records.select(
        "is_header",
        F.explode(F.array(split_record_fields(F.col("record"), num_columns))).alias(
            "fields"
        ),
    )
    valid_df = split_df.filter(
        F.array_size("fields") == num_columns
        if num_columns
        else F.array_size("fields") <= _MAX_COLUMNS
    )
    fields_df = valid_df.select(
        "is_header", F.posexplode("fields").alias("place", "field")
    )
    name = F.when(F.col("is_header"), F.coalesce("text", F.lit(""))).alias("name")
    values_df = fields_df.withColumn("text", field_value(F.col("field")))
    type_masks_df = values_df.groupBy("place", name).agg(
        infer_type_mask(F.col("text")).alias("types")
    )
    column_stats = (
        type_masks_df.groupBy("place")
        .agg(F.min("name"), F.bit_or(F.when(F.isnull("name"), F.col("types"))))
        .collect()
    )
    names, type_masks = (
        {row[0]: row[index] for row in column_stats if row[index] is not None}
        for index in (1, 2)
    )
    if not (positions := range(num_columns or len(names))):
        raise ValueError(
            "The CSV files have no readable header to take the columns from"
        )
    return list(map(names.get, positions)), [
        DataType.fromDDL(resolve_common_type(type_masks.get(pos))) for pos in positions
    ]


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Suffix empty or duplicate column names with their position, as Spark's built-in reader does."""
    name_counts = Counter(map(str.lower, header))
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{pos}"
        for pos, name in enumerate(header)
    ]


def _split_fields(records: DataFrame, num_columns: int) -> DataFrame:
    """Split each record into string columns ``text_0``, ``text_1`` and so on, and add a ``well_formed`` flag."""
    # A generator blocks predicate pushdown, so a later filter cannot make Spark repeat the split for each reference.
    split_df = records.withColumn(
        "fields", F.explode(F.array(split_record_fields(F.col("record"), num_columns)))
    )
    text_cols = {
        f"text_{pos}": field_value(F.get("fields", pos)) for pos in range(num_columns)
    }
    if num_columns == 1:
        text_cols["text_0"] = F.nullif(text_cols["text_0"], F.lit(_NULL_MARKER))
    return split_df.withColumns(
        {"well_formed": F.array_size("fields").eqNullSafe(num_columns), **text_cols}
    )


def _cast_and_validate_columns(
    types: Sequence[DataType],
) -> Iterator[tuple[Column, Column]]:
    """Yield the cast value and validity check for each split column. Empty strings become null in non-string columns."""
    for pos, data_type in enumerate(types):
        text = F.col(f"text_{pos}")
        well_formed = F.col("well_formed")
        if isinstance(data_type, StringType):
            yield text, well_formed
        else:
            value = F.when(text != "", text).try_cast(data_type)
            yield value, well_formed & (
                text.isNull() | (text == "") | value.isNotNull()
            )
