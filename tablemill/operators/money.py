"""Spark types for monetary amounts, and lossless conversions between Arrow decimals and integer cents."""

import pyarrow as pa

AMOUNT_TYPE = "decimal(18,2)"
BALANCE_TYPE = "decimal(28,2)"


def to_cents(money: pa.Array) -> list[int]:
    """Convert scale-2 decimals to integer cents, mapping null to 0. Uses a faster int64 cast when the values fit."""
    unscaled = money.view(pa.decimal128(money.type.precision, 0))
    try:
        return unscaled.cast(pa.int64()).fill_null(0).to_numpy().tolist()
    except pa.ArrowInvalid:
        return [int(cents or 0) for cents in unscaled.to_pylist()]


def cents_to_balance_array(cents: list[int]) -> pa.Array:
    """Convert integer cents to an Arrow decimal array matching ``BALANCE_TYPE``."""
    unscaled_type = pa.decimal128(28, 0)
    try:
        unscaled = pa.array(cents, pa.int64()).cast(unscaled_type)
    except OverflowError:
        unscaled = pa.array(cents, unscaled_type)
    return unscaled.view(pa.decimal128(28, 2))
