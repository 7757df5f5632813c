"""Exact money arithmetic.

Amounts are summed as 64-bit integer cents. Unlike sums of doubles, integer sums are independent of
row order, and they run about twice as fast as wide decimals. A value can reach 92 quadrillion
dollars; beyond that it overflows and Spark's ANSI mode fails the job. Conversion to dollars and
rounding of ratios are deferred to the last step of a report.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_mod


def usd(cents: Column | str) -> Column:
    """Convert integer cents to dollars, as a double."""
    return _to_column(cents) / 100


def to_wide_decimal(number: Column | str | int) -> Column:
    """Cast an integer to decimal(38,0), for multiplications that could overflow 64 bits."""
    return _to_column(number).cast("decimal(38,0)")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Divide two integers, rounding half away from zero to `scale` decimal places. Division by 0 returns null.

    Double or decimal division would round the intermediate result, and that double rounding can push
    a value across the halfway point. Truncating the quotient after one extra digit avoids this.
    """
    scaled = to_wide_decimal(numerator) * 10 ** (scale + 1)
    divisor = to_wide_decimal(denominator)
    truncated_quotient = (scaled - try_mod(scaled, divisor)) / divisor
    return F.round(truncated_quotient, -1).cast("double") / 10 ** (scale + 1)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(_to_column(part) * 100.0, total)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return the `percent` of two integers, rounded to two decimal places."""
    return rounded_ratio(to_wide_decimal(part) * 100, total)


def _to_column(value: Column | str | int) -> Column:
    return col(value) if isinstance(value, str) else lit(value)
