"""Expressions for parsing, cleaning and binning numbers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, substring_index, when

# Matches a count in the source feeds. Tools that store counts as floats append ".0".
WHOLE_NUMBER_PATTERN = r"-?[0-9]++(?:\.0)?+"


def cast_double(value: Column) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value.cast("double"), lit(None).cast("double"))


def whole_number(text: Column) -> Column:
    """Parse text like ``5``, ``-5`` or ``5.0`` as a bigint; null for anything else."""
    digits = substring_index(text, ".", 1)
    return when(text.rlike(rf"\A{WHOLE_NUMBER_PATTERN}\z"), digits.try_cast("bigint"))


def equal_width_bin(value: Column, low: float, high: float, n_bins: int = 5) -> Column:
    """Return the 1-based bin index among ``n_bins`` equal-width bins with inclusive lower edges.

    Out-of-range values are clamped to the outer bins and nulls are preserved. Edges are computed
    as fractions, so floating-point error never moves a value on an edge into the bin below.
    """
    width = (Fraction(high) - Fraction(low)) / n_bins
    edges = [float(Fraction(low) + i * width) for i in range(1, n_bins)]
    return sum(
        ((value >= edge).cast("int") for edge in edges), when(value.isNotNull(), 1)
    )
