"""Rounding rules for exact ratios in reports and floating-point means in summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TYPE = "decimal(38,2)"


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the ratio of two counts or amounts as a double, rounded half away from zero.

    Dividing first would cause double rounding, which can give the wrong result near a tie, so the
    last digit is computed exactly using a remainder. Returns null if the denominator is zero.
    """
    dividend = numerator.cast(_DECIMAL_TYPE)
    # `nullif` would add a projection that turns an upstream top-k into a full table sort.
    divisor = F.when(denominator != 0, denominator).cast(_DECIMAL_TYPE)
    scaled_divisor = F.abs(divisor) * 2
    scaled_dividend = F.abs(dividend) * (2 * 10**decimals) + F.abs(divisor)
    quotient = (scaled_dividend - scaled_dividend % scaled_divisor) / scaled_divisor
    signed_quotient = F.when((dividend < 0) != (divisor < 0), -quotient).otherwise(
        quotient
    )
    return signed_quotient.cast("double") / 10**decimals


def percentage(part: Column, total: Column, decimals: int) -> Column:
    """Return `part` as a percentage of `total`, rounded like `rounded_ratio`."""
    return rounded_ratio(part * 100, total, decimals)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale a double, round half to even to the nearest integer, and scale back.

    This matches NumPy and pandas, unlike `bround`, which rounds the decimal representation.
    Adding zero normalises -0.0 to 0.0.
    """
    return F.rint(value * 10**decimals) / 10**decimals + 0.0


def clip_at_zero(value: Column | str) -> Column:
    """Clip `value` to a minimum of 0. Null becomes 0."""
    return F.greatest(value, F.lit(0))


def round_to_units(value: Column | str) -> Column:
    """Convert a predicted quantity to whole units, clipping at 0 and rounding half to even."""
    return F.rint(clip_at_zero(value)).cast("bigint")
