"""Sums, means and rates with exact half-up rounding, independent of row order.

Summing doubles introduces floating-point error that depends on partitioning, and that error determines which way a tie
such as 10.005 rounds. These functions treat each input as its shortest decimal representation, use exact arithmetic,
and round ties away from zero. All results are doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    nullifzero,
    rint,
    shiftright,
    signum,
    try_divide,
    when,
)

from tallyhouse.functions.cleaning import as_column

_MILLION = 1_000_000
_EXACT_DECIMAL_TYPE = "decimal(37,18)"
# Below this magnitude, a double is precise to six decimal places.
_FAST_PATH_LIMIT = 1e9
# At or above this magnitude, a double no longer has cent precision.
_EXACT_LIMIT = 1e14


def rounded_sum(values: Column | str, scale: int = 2) -> Column:
    """Aggregate function: return the rounded sum of finite doubles, or 0 if there are no values."""
    values = as_column(values)
    return F.round(_exact_sum(values), scale).cast("double") + _oversized_sum(values)


def rounded_mean(values: Column | str, scale: int) -> Column:
    """Aggregate function: return the rounded mean of finite doubles, or null if there are no values."""
    values = as_column(values)
    count = F.count(values)
    return _rounded_quotient(_exact_sum(values), count, scale) + try_divide(
        _oversized_sum(values), count
    )


def rounded_integer_mean(values: Column | str, scale: int) -> Column:
    """Aggregate function: return the rounded mean of integers, or null if there are no values."""
    return rounded_ratio(F.sum(values), F.count(values), scale)


def rounded_percent(part: Column | str, total: Column | str, scale: int) -> Column:
    """Return 100 * part / total for integers, rounded, or null if `total` is 0."""
    return rounded_ratio(as_column(part) * 100, total, scale)


def rounded_change_percent(
    before: Column | str, after: Column | str, scale: int
) -> Column:
    """Return the rounded percent change between non-negative, cent-precision amounts, or null if `before` is 0."""
    before = as_column(before)
    after = as_column(after)
    approx_pct = percent(after - before, before)
    before_decimal = before.cast("decimal(18,2)")
    after_decimal = after.cast("decimal(18,2)")
    exact_pct = _rounded_quotient(
        (after_decimal - before_decimal) * 100, before_decimal, scale
    )
    return when(
        greatest(before, after, approx_pct) < _EXACT_LIMIT, exact_pct
    ).otherwise(F.round(approx_pct, scale))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total, unrounded, or null if `total` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide an integer by a positive integer and round the result. Return null if `denominator` is 0."""
    half_units = _integer_divide(
        F.abs(numerator).cast("bigint") * (2 * 10**scale), nullifzero(denominator)
    )
    return _round_from_half_units(half_units, signum(numerator), scale)


def _rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide a decimal by a positive decimal and round the result. Return null if `denominator` is 0."""
    half_unit = lit(Decimal(5).scaleb(-scale - 1))
    half_units = _integer_divide(F.abs(numerator), nullifzero(denominator) * half_unit)
    return _round_from_half_units(half_units, signum(numerator), scale)


def _exact_sum(values: Column) -> Column:
    """Sum doubles using exact decimal arithmetic.

    Casting every row to decimal would double the scan time. Values with up to six decimal places (in practice, all of
    them) take a fast path and are summed as two integers (units and millionths) that trillions of rows cannot overflow.
    """
    scaled = rint(values * _MILLION)
    is_fast_path = (F.abs(values) < _FAST_PATH_LIMIT) & (scaled / _MILLION == values)
    millionths = when(is_fast_path, scaled.cast("bigint"))
    fast_path_sum = F.sum(_integer_divide(millionths, lit(_MILLION))) + F.sum(
        millionths % _MILLION
    ) * lit(Decimal("1e-6"))
    fallback_sum = F.sum(
        when(
            ~is_fast_path & (F.abs(values) < _EXACT_LIMIT),
            values.cast(_EXACT_DECIMAL_TYPE),
        )
    )
    zero = lit(0).cast(_EXACT_DECIMAL_TYPE)
    return coalesce(fast_path_sum.cast(_EXACT_DECIMAL_TYPE), zero) + coalesce(
        fallback_sum.cast(_EXACT_DECIMAL_TYPE), zero
    )


def _oversized_sum(values: Column) -> Column:
    return coalesce(F.sum(when(F.abs(values) >= _EXACT_LIMIT, values)), lit(0.0))


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return call_function("div", numerator, denominator)


def _round_from_half_units(half_units: Column, sign: Column, scale: int) -> Column:
    return shiftright(half_units + 1, 1) * sign.cast("bigint") / float(10**scale)
