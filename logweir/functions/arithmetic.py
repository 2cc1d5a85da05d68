"""Exact integer arithmetic for results that must not depend on floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(number: Column) -> Column:
    """Cast to decimal(38,0) so that products of 64-bit values cannot overflow."""
    return number.cast("decimal(38,0)")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)
