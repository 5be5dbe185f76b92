"""Arithmetic that is exact where reports need it and never fails on a bad value."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A two-part sum. `huge` sums values of magnitude >= `_LARGE_VALUE_THRESHOLD`, in units of 2 ** 64.
SUM_TYPE = "struct<exact:decimal(38,16),huge:double>"
_LARGE_VALUE_THRESHOLD = "1e8D"
_LARGE_VALUE_SCALE = f"{2**64}D"
# Up to this magnitude, the sum of 90 trillion values scaled by 1e4 fits in a bigint.
_SMALL_VALUE_THRESHOLD = "10D"


def exact_sum(number: str) -> Column:
    """Sum a double SQL expression into a `SUM_TYPE`, without skipping values or overflowing.

    Values below `_LARGE_VALUE_THRESHOLD` are treated as the decimals they print as, so their
    `exact` sum is independent of row order. Decimal arithmetic is slow, so values are summed as
    integers scaled by 1e4, and only the rare value with more digits uses a decimal for its
    remainder. Values above `_SMALL_VALUE_THRESHOLD` are summed as doubles, which represent
    integers exactly and can't overflow.
    """
    is_small = f"abs({number}) <= {_SMALL_VALUE_THRESHOLD}"
    is_large = f"abs({number}) >= {_LARGE_VALUE_THRESHOLD}"
    scaled = f"rint({number} * 1e4D)"
    remainder = f"double(cast({number} as decimal(31,16)) - bigint({scaled}) * 0.0001)"
    small_sum = f"sum(if(not {is_small}, 0L, bigint({scaled})))"
    medium_sum = (
        f"cast(sum(if({is_small} or {is_large}, 0D, {scaled})) as decimal(25,0))"
    )
    remainder_sum = (
        f"sum(if({scaled} / 1e4D = {number} or {is_large}, 0D, {remainder}))"
    )
    fixed_point_sum = f"cast(({small_sum} + {medium_sum}) * 0.0001 as decimal(25,4))"
    exact_total = f"{fixed_point_sum} + cast({remainder_sum} as decimal(31,16))"
    large_sum = f"sum(if({is_large}, {number} / {_LARGE_VALUE_SCALE}, 0D))"
    return F.expr(f"cast(struct({exact_total}, {large_sum}) as {SUM_TYPE})")


def merge_exact_sums(partial_sums: str) -> Column:
    """Aggregate a column of `exact_sum` results into a single sum."""
    return F.expr(
        f"cast(struct(sum({partial_sums}.exact), sum({partial_sums}.huge)) as {SUM_TYPE})"
    )


def mean_from_sum(total: Column, count: Column) -> Column:
    """Divide an `exact_sum` by a count without rounding; return null if the count is 0."""
    exact_part, large_part = (
        F.try_divide(total[field].cast("double"), count) for field in ("exact", "huge")
    )
    return exact_part + large_part * F.expr(_LARGE_VALUE_SCALE)


def exact_mean(number: str) -> Column:
    """Return the unrounded mean of non-null values using `exact_sum`, or null if there are none."""
    return mean_from_sum(exact_sum(number), F.expr(f"count({number})"))


def rounded_mean(total: str, count: str, digits: int) -> Column:
    """Compute the mean from `exact_sum` and count columns, rounded half away from zero."""
    decimal_mean = rounded_ratio(f"{total}.exact", count, digits)
    double_mean = F.round(mean_from_sum(F.col(total), F.col(count)), digits)
    return F.when(F.col(total)["huge"] == 0, decimal_mean).otherwise(double_mean)


def rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Divide two integer or decimal SQL expressions, rounding half away from zero.

    Returns a double, or null if the denominator is 0. Decimal division already rounds, so rounding
    again can turn 7.1249996 into 7.13. Truncating to one extra digit first avoids this.
    """
    scale = 10 ** (digits + 1)
    step = Decimal(1) / scale
    return F.expr(
        f"round(({numerator}) div (nullif({denominator}, 0) * {step:f}), -1) / {scale}D"
    )


def percent(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, rounded to one decimal place."""
    return rounded_ratio(f"100 * {part}", total, 1)


def nan_to_null(number: str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return F.expr(f"if(isnan({number}), null, {number})")


def truncate(number: str) -> Column:
    """Truncate a number toward zero to a bigint; return null for NaN.

    Values outside the bigint range are clamped, so validation still rejects them as too large.
    """
    value = f"double({number})"
    return F.expr(
        f"if({value} < 0, ceil({value}), if(isnan({value}), null, floor({value})))"
    )
