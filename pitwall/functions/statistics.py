"""Ratios and aggregates that safely handle empty or constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 for a zero denominator as classification metrics expect."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a percentage rounded half to even at one decimal place: 1 of 16 is 6.2."""
    return rint(try_divide(numerator, denominator) * 100 * 10) / 10


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to the closed interval ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either side is constant.

    Constant input is detected by comparing min and max over those pairs, because merging partial
    variances can give a constant column a nonzero variance due to floating-point error.
    """
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    stddev_product = stddev_pop(paired_x) * stddev_pop(paired_y)
    return when(
        both_vary & (stddev_product > 0),
        clamp(covar_pop(x, y) / stddev_product, -1.0, 1.0),
    )
