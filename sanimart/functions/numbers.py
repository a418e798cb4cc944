"""Exact arithmetic on money and counts, and statistics that return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    covar_pop,
    nullifzero,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def int_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend, divisor)


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide positive integers, rounding up."""
    return int_div(dividend + divisor - 1, divisor)


def to_cents(amount: Column) -> Column:
    return (amount.cast("decimal(33,2)") * 100).cast("decimal(33,0)")


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return total / count rounded once to cents, half away from zero, or null if count is 0.

    Spark's decimal division rounds to six places first, which would turn 0.0049997 into 0.01.
    """
    rounding_offset = when(total < 0, -count).otherwise(count)
    rounded_cents = int_div(
        to_cents(total) * 2 + rounding_offset, nullifzero(count) * 2
    )
    return (rounded_cents.cast("decimal(20,0)") / 100).cast("decimal(12,2)")


def per_capita(amount: Column, population: Column) -> Column:
    """Return the amount per capita, or null unless population > 0. Equal ratios compare equal."""
    return when(population > 0, to_cents(amount).cast("double") / (population * 100.0))


def per_100k(count_col: str, population_col: str) -> Column:
    return F.col(count_col) * 100_000.0 / F.col(population_col)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def has_multiple_values(col: Column) -> Column:
    """Aggregate: check for at least two distinct values.

    Compares min and max because the floating-point variance of a constant may not be exactly 0.
    """
    return F.min(col) < F.max(col)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs; null if x or y is constant."""
    x, y = when(y.isNotNull(), x.cast("double")), when(x.isNotNull(), y.cast("double"))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def slope(y: Column, x: Column) -> Column:
    """Aggregate: return the OLS slope of y on x, with an intercept; null if x is constant."""
    x = when(y.isNotNull(), x.cast("double"))
    y = y.cast("double")
    return when(has_multiple_values(x), try_divide(covar_pop(x, y), var_pop(x)))
