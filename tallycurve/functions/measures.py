"""Aggregate expressions for dashboard measures at any grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, try_divide, when

MANY_VALUES = "*"


def total_or_zero(column: str | Column) -> Column:
    """Sum ``column``, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over rows matching ``condition``; null if none of them has a value."""
    return F.sum(when(condition, col(column)))


def log_total(column: str | Column = "var") -> Column:
    """Return the base-10 logarithm of the sum, or null if the sum is not positive."""
    return log10(F.sum(column))


def growth_rate(
    delta_col: str = "new_cases_t0", prev_delta_col: str = "new_cases_t1"
) -> Column:
    """Divide summed deltas by summed previous deltas. 1.0 is flat; null if the divisor is 0."""
    return try_divide(F.sum(delta_col), F.sum(prev_delta_col))


def positivity() -> Column:
    """Divide total positives by total tests (not a mean of ratios); null if there are no tests."""
    return try_divide(F.sum("positive"), F.sum("total"))


def single_value(column: str) -> Column:
    """Return the group's only distinct value, or ``*`` if it has several; null counts as a value.

    Results can be re-aggregated with this function to roll up to a coarser grain.
    """
    min_value = F.min(column)
    n_non_null = count(column)
    all_equal = (n_non_null == 0) | (
        (n_non_null == count("*")) & (min_value == F.max(column))
    )
    return when(all_equal, min_value).otherwise(MANY_VALUES)


def weighted_mean(column: str, weight: Column) -> Column:
    """Compute the weighted mean of the non-null values, independent of row order.

    Floating-point sums depend on order, so a rerun could publish different trailing digits. The
    sum therefore uses decimals, falling back to doubles only if a value overflows the decimal type.
    """
    value = col(column)
    decimal_value = value.try_cast("decimal(21, 15)")
    total_weight = F.sum(when(value.isNotNull(), weight))
    exact_mean = (F.sum(decimal_value * weight) / total_weight).cast("double")
    return when(count(decimal_value) == count(value), exact_mean).otherwise(
        F.sum(value * weight) / total_weight
    )
