"""Type inference and safe casts that return null for invalid values instead of failing."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Common representations of missing values in CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
_DATE_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:\z|[T ][0-9]{2}:)"

INFINITY_TOKENS = ("inf", "-inf", "Inf", "-Inf", "Infinity", "-Infinity")

# Type widening order: each family is listed from narrowest to widest.
_TYPE_FAMILIES = (
    ("int", "bigint", "decimal(38,0)", "double"),
    ("date", "timestamp"),
    ("boolean",),
    ("string",),
)
_TYPE_BITS = {
    name: 1 << index
    for index, name in enumerate(name for family in _TYPE_FAMILIES for name in family)
}


def null_if_missing(text: Column, tokens: Collection[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~text.isin(*tokens), text)


def parse_strict(text: Column, target_type: DataType) -> Column:
    """Parse a string as ``target_type``. Numbers must be plain ASCII, with no whitespace or type suffix."""
    if isinstance(target_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(target_type))
    if isinstance(target_type, FractionalType):
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(target_type))
    return text.try_cast(target_type)


def narrowest_type(text: Column) -> Column:
    """Aggregate to the first of 'empty', 'integer', 'float' and 'text' that fits all non-null values."""
    type_rank = (
        F.when(text.isNull(), 0)
        .when(text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    return F.get(
        F.lit(["empty", "integer", "float", "text"]),
        F.coalesce(F.max(type_rank), F.lit(0)),
    )


def infer_type_mask(text: Column) -> Column:
    """Aggregate the narrowest type of each non-null value into a bitmask for ``resolve_common_type``."""
    bits, num_bytes = _TYPE_BITS, F.octet_length(text)
    # Failed casts incur exception overhead, so check integers against the type bounds instead.
    number = text.try_cast("decimal(38,0)")
    integer_bit = (
        F.when(num_bytes < 10, bits["int"])
        .when(num_bytes > 38, bits["double"])
        .when(number.between(-(2**31), 2**31 - 1), bits["int"])
        .when(number.between(-(2**63), 2**63 - 1), bits["bigint"])
        .otherwise(bits["decimal(38,0)"])
    )
    datetime_bit = (
        F.when(text.try_cast("timestamp").isNull(), bits["string"])
        .when(num_bytes == len("yyyy-MM-dd"), bits["date"])
        .otherwise(bits["timestamp"])
    )
    return F.bit_or(
        F.when(text.rlike(_INTEGER_PATTERN), integer_bit)
        .when(
            text.rlike(_DECIMAL_PATTERN) | text.isin("NaN", *INFINITY_TOKENS),
            bits["double"],
        )
        .when(text.rlike(_DATE_PREFIX_PATTERN), datetime_bit)
        .when(text.rlike(_BOOLEAN_PATTERN), bits["boolean"])
        .when(text.isNotNull(), bits["string"])
    )


def resolve_common_type(type_mask: int | None) -> str:
    """Return the narrowest common type for an ``infer_type_mask`` result, or string if empty or incompatible."""
    names = [name for name, bit in _TYPE_BITS.items() if bit & (type_mask or 0)]
    return (
        names[-1]
        if names and any(set(names) <= set(family) for family in _TYPE_FAMILIES)
        else "string"
    )
