"""Window operators on long-format time series.

Inputs must have at most one row per key and date. Window partition size is then bounded by the date
range, and operators with the same keys share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    row_number,
    unix_date,
)

from tallycurve.model import THRESHOLD


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def date_range_window(keys: Sequence[str], start: int | None, end: int) -> WindowSpec:
    """Return a window from ``start`` to ``end`` calendar days relative to the current row.

    If ``start`` is None, the frame begins at the first row of the series.
    """
    lower_bound = Window.unboundedPreceding if start is None else start
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("date"))
        .rangeBetween(lower_bound, end)
    )


def add_deltas(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Add deltas from the previous row; ``columns`` maps each output name to a cumulative column.

    A delta is null on the first row of a series or if either value is null. Negatives are kept.
    """
    return df.withColumns(
        {
            name: col(source) - lag(source).over(date_window(keys))
            for name, source in columns.items()
        }
    )


def add_previous_deltas(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Add the previous row's deltas; ``columns`` maps each output name to a delta column."""
    return df.withColumns(
        {name: lag(source).over(date_window(keys)) for name, source in columns.items()}
    )


def add_days_since_threshold(
    df: DataFrame, keys: Sequence[str], column: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Add ``days_since_100``: the zero-based row index minus the series' rows below ``threshold``.

    This counts rows, not calendar days, and treats null as 0. A series that never reaches the
    threshold ends at -1, and each row that drops back below it shifts day 0 one row later.
    """
    full_window = date_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_below = count_if(coalesce(column, lit(0)) < threshold).over(full_window)
    return df.withColumn(
        "days_since_100", row_number().over(date_window(keys)) - 1 - rows_below
    )


def find_streaks(
    df: DataFrame, keys: Sequence[str], condition: Column, *measures: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive calendar days where ``condition`` is true."""
    streak_id = unix_date("date") - row_number().over(date_window(keys))
    return (
        df.filter(condition)
        .withColumn("__run", streak_id)
        .groupBy(*keys, "__run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            *measures,
        )
        .drop("__run")
    )
