"""Strict parsing of line-delimited CSV records.

Spark's CSV reader is lenient: it closes unterminated quotes, trims numbers and supports only one null marker.
External files need each line validated independently, so that malformed lines can be quarantined without
affecting adjacent records.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.conversion import MISSING_TOKENS, null_if_missing, parse_strict
from tablemill.sources.tables import Schema, as_struct

# One RFC 4180 field: either quoted with inner quotes doubled, or free of quotes and commas. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_lines(
    lines_df: DataFrame,
    column_names: Sequence[str],
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Split ``line_text`` into the string columns ``column_names`` and add a ``well_formed`` flag.

    A line is well formed if it has exactly one valid field per column. Malformed lines and missing tokens yield nulls.
    """
    fields = F.col("_fields")
    value_cols = {
        name: null_if_missing(_unquote_field(F.get(fields, i)), missing_tokens)
        for i, name in enumerate(column_names)
    }
    split_df = lines_df.withColumn(
        "_fields", _fields(F.col("line_text"), len(column_names))
    )
    return split_df.withColumns({**value_cols, "well_formed": fields.isNotNull()}).drop(
        "_fields"
    )


def parse_lines(
    lines_df: DataFrame,
    schema: Schema,
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse ``line_text`` into the typed columns of ``schema`` and add an ``is_good`` validity flag.

    A line is valid if it is well formed and every field is either missing or parses as its column's type.
    """
    struct = as_struct(schema)
    typed_cols = {
        field.name: parse_strict(F.col(field.name), field.dataType) for field in struct
    }
    type_checks = (
        F.col(name).isNull() | value.isNotNull() for name, value in typed_cols.items()
    )
    is_valid = reduce(and_, type_checks, F.col("well_formed"))
    record = F.struct(
        *(value.alias(name) for name, value in typed_cols.items()),
        is_valid.alias("is_good"),
    )
    # The generator blocks predicate pushdown. Without it, a downstream filter would inline the whole parse
    # expression once per column reference, and the generated code would exceed the JVM's method size limit.
    return split_lines(lines_df, struct.names, missing_tokens).select(
        *lines_df.columns, F.inline(F.array(record))
    )


def split_record_fields(record: Column, field_count: int | None = None) -> Column:
    """Split a possibly multiline record into raw (still quoted) fields, or return null if its quoting is invalid.

    A record that contains quotes also yields null if ``field_count`` is given and does not match.
    """
    return F.when(record.contains('"'), _fields(record, field_count)).otherwise(
        F.split(record, ",")
    )


def field_value(field: Column) -> Column:
    """Return a field's unquoted value. An empty field becomes null, and a quoted empty field an empty string."""
    return F.when(field != "", _unquote_field(field))


def _fields(line: Column, field_count: int | None) -> Column:
    """Split a line into raw fields, or return null if it is malformed or does not match a given ``field_count``."""
    quantifier = f"{{{field_count - 1}}}" if field_count else "*"
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){quantifier}+\z"
    )
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        is_well_formed,
        F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ",")),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
