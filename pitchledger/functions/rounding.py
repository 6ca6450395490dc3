"""Two-decimal rounding and safe division for feature columns.

Spark's `round` and `bround` operate on a double's shortest decimal representation, rather than
the original quotient or the exact binary value. Each rating depends on earlier ones, so a
rounding difference of 0.01 would propagate through the whole history.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column) -> Column:
    """Round a double to two decimals by its exact binary value, like Python's `round(x, 2)`."""
    scaled = value * 100
    # 100 = 64 + 32 + 4 and each step is exact, so this recovers the rounding error in `scaled`.
    error = value * 64 - scaled + value * 32 + value * 4
    is_halfway = F.abs(scaled - F.rint(scaled)) == 0.5
    return (
        F.rint(F.when(is_halfway, scaled + F.signum(error) / 4).otherwise(scaled)) / 100
    )


def rounded_quotient(total: Column, count: Column) -> Column:
    """Round the exact quotient of two integers to two decimals, with ties away from zero.

    `count` must be non-negative. Returns null when it is zero.
    """
    abs_total = F.abs(total.cast("bigint"))
    count = count.cast("bigint")
    integer_part = F.call_function("div", abs_total, count)
    hundredths = F.call_function("div", abs_total % count * 200 + count, count * 2)
    rounded = integer_part * 100 + hundredths
    return F.when(count > 0, F.when(total < 0, -1).otherwise(1) * rounded / 100)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
