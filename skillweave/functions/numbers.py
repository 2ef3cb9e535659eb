"""Exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when

MILLION = 1_000_000


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers, rounding down."""
    return call_function("div", numerator, lit(denominator))


def ceil_div(numerator: Column, denominator: int) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(numerator + (denominator - 1), denominator)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two integers (magnitude below ten) as a decimal, rounded once, half away from zero.

    This avoids double rounding: Spark's decimal division rounds to six places first, so a value just under a half
    can round up. The denominator must be positive wherever the numerator is not null.
    """
    scale = 10**places
    magnitude = floor_div(F.abs(numerator) * (2 * scale) + denominator, denominator * 2)
    signed = when(numerator < 0, -magnitude).otherwise(magnitude)
    return (signed.cast("decimal(20,0)") / scale).cast(
        f"decimal({places + 1},{places})"
    )


def to_millionths(value: Column) -> Column:
    """Convert a number to fixed-point integer millionths, so that sums do not depend on row order."""
    return rint(value * MILLION).cast("bigint")
