"""Safe arithmetic that returns null for undefined results instead of an error, NaN or infinity."""

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(number.cast("double")) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def has_remainder(number: Column, modulus: int, remainder: int) -> Column:
    """Check whether ``number`` modulo a positive ``modulus`` equals ``remainder``. Uses ``pmod``, so -1 is odd."""
    return F.pmod(number, F.lit(modulus)) == remainder


def floor_divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    """Return the exact floor-division quotient and the remainder, which takes the divisor's sign.

    Spark's built-in ``div`` and ``%`` truncate toward zero.
    """
    dividend = dividend.cast("bigint")
    divisor = F.nullif(divisor.cast("bigint"), F.lit(0))
    quotient = F.call_function("div", dividend, divisor)
    remainder = dividend % divisor
    needs_adjustment = (remainder != 0) & ((remainder < 0) != (divisor < 0))
    return quotient - needs_adjustment.cast("int"), remainder + F.when(
        needs_adjustment, divisor
    ).otherwise(0)


def percent_of(amount: Column, percent: int | str | Decimal) -> Column:
    """Compute ``percent`` of a monetary amount in exact decimals, rounded to the cent (half away from zero)."""
    return F.round(amount.cast("decimal(28,2)") * F.lit(Decimal(percent) / 100), 2)


def adjust_by_percent(amount: Column, percent: int | str | Decimal) -> Column:
    """Increase a monetary amount by ``percent``, or discount it if ``percent`` is negative."""
    return amount + percent_of(amount, percent)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Perform true division, returning null if the result is undefined or not finite."""
    return finite_or_null(F.try_divide(dividend, divisor))


def quadratic(x: Column, a: float, b: float, c: float) -> Column:
    """Evaluate the polynomial ``a * x**2 + b * x + c``."""
    return finite_or_null(a * x * x + b * x + c)


def geometric_mean(x: Column, y: Column) -> Column:
    """Return the square root of ``x * y``."""
    return finite_or_null(F.sqrt(x * y))


def harmonic_mean(*numbers: Column) -> Column:
    """Return the number of inputs divided by the sum of their reciprocals."""
    return ratio(
        F.lit(len(numbers)),
        reduce(add, (F.try_divide(F.lit(1.0), number) for number in numbers)),
    )


def compare(x: Column, y: Column) -> Column:
    """Return 1 if ``x > y``, 0 if ``x == y`` and -1 if ``x < y``."""
    return (x > y).cast("int") - (x < y).cast("int")


def distance(x1: Column, y1: Column, x2: Column | float, y2: Column | float) -> Column:
    """Return the Euclidean distance between two 2D points."""
    return finite_or_null(F.hypot(x1 - x2, y1 - y2))
