"""Percentage expressions over exact sums. A zero or null denominator yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql.functions import signum, try_divide, try_mod, when
from pyspark.sql.types import DoubleType

from starmart.schema import MONEY_TOTAL


def percent(
    numerator: Column, denominator: Column, undefined: float | None = None
) -> Column:
    """Return the unrounded percentage as a double, or `undefined` for a zero or null denominator."""
    quotient = try_divide(
        (numerator * 100).cast(DoubleType()), denominator.cast(DoubleType())
    )
    return (
        quotient
        if undefined is None
        else when(denominator != 0, quotient).otherwise(undefined)
    )


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded to two decimal places, half away from zero.

    Spark's decimal division rounds to six places, which can turn 0.0049996 into 0.005.
    Subtracting the remainder first truncates to three places and avoids double rounding.
    """
    scaled = numerator.cast(MONEY_TOTAL) * 100_000
    divisor = denominator.cast(MONEY_TOTAL)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor * 1000)
    return truncated.cast(MONEY_TOTAL)


def percent_above(numerator: Column, denominator: Column, threshold: int) -> Column:
    """Return whether the percentage is above `threshold`, avoiding division to stay exact."""
    return _compare_percent(numerator, denominator, threshold) > 0


def percent_below(numerator: Column, denominator: Column, threshold: int) -> Column:
    """Return whether the percentage is below `threshold`, avoiding division to stay exact."""
    return _compare_percent(numerator, denominator, threshold) < 0


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high]."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def _compare_percent(numerator: Column, denominator: Column, threshold: int) -> Column:
    return when(
        denominator != 0,
        signum(numerator * 100 - denominator * threshold) * signum(denominator),
    )
