"""Operators on time series packed into one row per series.

A packed table has the series keys and two arrays: ``dates``, sorted ascending, and ``counts``. It
is much cheaper to shuffle than one row per date, and adjacent values can be read without a window.
Row size is bounded by the date range, regardless of table size.

The arrays are right-aligned. Counts before the first date are lookback values: they produce no
rows, but are used to compute the first deltas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tallycurve.functions.measures import total_or_zero
from tallycurve.model import PLACE_KEYS, THRESHOLD
from tallycurve.operators.joins import null_safe_join, shuffled, salt_hot_keys
from tallycurve.operators.reshape import with_columns_evaluated_once

# Maximum number of per-date columns in an aggregation. Longer date ranges are split into blocks.
BLOCK_SIZE = 96

# Target number of unpacked rows per sort or aggregation task.
CELLS_PER_TASK = 1_000_000


def key_columns(series: DataFrame) -> list[str]:
    """Return all column names except ``dates`` and ``counts``."""
    return [name for name in series.columns if name not in ("dates", "counts")]


def cell_count(series: DataFrame) -> int:
    """Return the unpacked row count of the materialized ``series``."""
    return series.agg(total_or_zero(size("dates"))).first()[0]


def task_count(series: DataFrame) -> int:
    """Return the number of tasks needed for the materialized ``series`` once unpacked.

    Spark cannot infer this because it only sees the packed size.
    """
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(cell_count(series) / CELLS_PER_TASK))


def repartition_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition the materialized ``series`` by ``keys`` into partitions of bounded size.

    A downstream aggregation task then holds per-date state only for its own keys. Hot keys are
    salted by place across several partitions, with the salt in the added ``__slice`` column.
    """
    return salt_hot_keys(series, keys, PLACE_KEYS).repartition(
        task_count(series), *keys, "__slice"
    )


def dated_counts() -> Column:
    """Return ``counts`` without lookback values, aligned element-wise with ``dates``."""
    return F.slice("counts", size("counts") - size("dates") + 1, size("dates"))


def index_of(day: Column, dates: Column | str) -> Column:
    """Return the zero-based index of ``day`` in ``dates``, or -1 if it is not found."""
    # The offset from the first or last date gives the index, unless there are gaps on both sides.
    from_start = datediff(day, get(dates, 0))
    from_end = size(dates) - 1 + datediff(day, try_element_at(dates, lit(-1)))
    candidates = (
        when(get(dates, index) == day, index) for index in (from_start, from_end)
    )
    return coalesce(*candidates, array_position(dates, day).cast("int") - 1)


def get_count_on_date(day: Column, dates: Column | str, counts: Column | str) -> Column:
    """Return the count for ``day``, or null if absent. ``counts`` must have no lookback values."""
    return get(counts, index_of(day, dates))


def has_decrease() -> Column:
    """Return whether any count is lower than an earlier one, ignoring nulls."""
    counts = col("counts")
    non_null = array_compact("counts")
    # The first check is much cheaper and short-circuits for non-decreasing series without nulls.
    return (counts != sort_array(counts)) & (non_null != sort_array(non_null))


def pack_series(
    df: DataFrame, keys: Sequence[str], column: str, *also: str
) -> DataFrame:
    """Pack ``column`` into one row per series. ``df`` must have one row per key and date.

    Additional columns in ``also`` are packed into arrays under their own names.
    """
    points = sort_array(collect_list(struct("date", col(column).alias("count"), *also)))
    return (
        df.groupBy(*keys)
        .agg(points.alias("points"))
        .select(*keys, *(f"points.{name}" for name in ("date", "count", *also)))
        .toDF(*keys, "dates", "counts", *also)
    )


def unpack_series(series: DataFrame, position: str | None = None) -> DataFrame:
    """Explode to one row per series and date, with the count and its current and previous deltas.

    ``new_cases_t0`` is ``var`` minus the previous count, and ``new_cases_t1`` is the prior delta.
    Both are 0 where a count is missing, and negative after a downward correction. If ``position``
    is set, a column of that name holds each row's zero-based index within its series.
    """
    exploded = series.select("*", posexplode("dates").alias("__day", "date"))
    index = col("__day") + size("counts") - size("dates")
    count, count_lag1, count_lag2 = (get("counts", index - lag) for lag in range(3))
    return exploded.select(
        *key_columns(series),
        "date",
        count.alias("var"),
        coalesce(count - count_lag1, lit(0)).alias("new_cases_t0"),
        coalesce(count_lag1 - count_lag2, lit(0)).alias("new_cases_t1"),
        *([col("__day").alias(position)] if position else []),
    )


def sum_series(
    series: DataFrame,
    keys: Sequence[str],
    length: int | None = None,
    changes: bool = False,
) -> DataFrame:
    """Sum series element-wise by ``keys``. Series in the same group must have identical dates.

    Nulls are ignored. If ``changes`` is true, daily deltas are summed instead of counts. The
    aggregation uses one column per date, so it hashes and shuffles one row per series rather than
    one per element. ``length`` is the maximum size of ``counts`` and is computed if omitted.
    """
    if length is None:
        length = series.agg(F.max(size("counts"))).first()[0] or 0
    term = (
        "coalesce(get(counts, {0}) - get(counts, {0} - 1), 0)"
        if changes
        else "get(counts, {0})"
    )
    if length > BLOCK_SIZE:
        terms = expr(f"transform(counts, (count, day) -> {term.format('day')})")
        return aggregate_in_blocks(
            series.withColumn("counts", terms), keys, "sum", ["dates"]
        )
    totals = F.slice(
        build_per_date_aggregates("sum", term, length), 1, F.max(size("counts"))
    )
    summed = series.groupBy(*keys, "dates").agg(totals.alias("totals"))
    return with_columns_evaluated_once(summed, counts=col("totals")).drop("totals")


def add_series(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add two packed tables over the union of their dates, treating missing counts as 0.

    Each table must have one series per key.
    """
    right = right.select(*keys, "dates", "counts").toDF(*keys, "__dates", "__counts")
    days = sort_array(coalesce(array_union("dates", "__dates"), "dates", "__dates"))
    joined = with_columns_evaluated_once(
        null_safe_join(left, shuffled(right), keys, "full"), __days=days
    )

    def sum_on_date(day: Column) -> Column:
        left_count = get_count_on_date(day, "dates", "counts")
        right_count = get_count_on_date(day, "__dates", "__counts")
        return coalesce(left_count, lit(0)) + coalesce(right_count, lit(0))

    summed = with_columns_evaluated_once(
        joined, __totals=transform("__days", sum_on_date)
    )
    return summed.select(*keys, "__days", "__totals").toDF(*keys, "dates", "counts")


def build_per_date_aggregates(agg_func: str, template: str, length: int) -> Column:
    """Build an array of the SQL aggregate ``agg_func`` over ``template``, formatted per index.

    Whole-stage codegen would fuse the aggregates into one method that takes the JVM tens of seconds
    to optimize. Codegen skips operators containing a lambda, so the first term is wrapped in an
    identity ``transform``.
    """
    terms = [template.format(index) for index in range(length)]
    terms[:1] = [f"transform(array({first}), same -> same)[0]" for first in terms[:1]]
    return expr(
        f"CAST(array({', '.join(f'{agg_func}({t})' for t in terms)}) AS ARRAY<BIGINT>)"
    )


def aggregate_in_blocks(
    series: DataFrame, keys: Sequence[str], agg_func: str, max_cols: Sequence[str]
) -> DataFrame:
    """Aggregate ``counts`` element-wise per key, in blocks that keep the query plan size constant.

    Columns in ``max_cols`` are carried on the first block only and reduced to their max per key.
    """
    start = explode(sequence(lit(1), greatest(size("counts"), lit(1)), lit(BLOCK_SIZE)))
    blocks = series.withColumn("__first", start).select(
        *keys,
        "__first",
        F.slice("counts", "__first", BLOCK_SIZE).alias("block"),
        *(when(col("__first") == 1, col(name)).alias(name) for name in max_cols),
    )
    max_aggs = [F.max(name).alias(name) for name in max_cols]
    block_agg = F.slice(
        build_per_date_aggregates(agg_func, "get(block, {})", BLOCK_SIZE),
        1,
        F.max(size("block")),
    )
    sorted_blocks = sort_array(collect_list(struct("__first", "block")))
    return (
        blocks.groupBy(*keys, "__first")
        .agg(*max_aggs, block_agg.alias("block"))
        .groupBy(*keys)
        .agg(*max_aggs, flatten(sorted_blocks["block"]).alias("counts"))
    )


def drop_null_counts(series: DataFrame) -> DataFrame:
    """Remove dates with a null count from each series."""
    counts = dated_counts()
    has_no_nulls = get(sort_array(counts), 0).isNotNull()
    masked_dates = zip_with(
        "dates", counts, lambda day, count: when(count.isNotNull(), day)
    )
    filtered = with_columns_evaluated_once(
        series,
        __dates=when(has_no_nulls, col("dates")).otherwise(array_compact(masked_dates)),
        __counts=when(has_no_nulls, counts).otherwise(array_compact(counts)),
    )
    return filtered.select(
        *key_columns(series),
        col("__dates").alias("dates"),
        col("__counts").alias("counts"),
    )


def drop_last_dates(series: DataFrame, days: int | Column) -> DataFrame:
    """Remove the last ``days`` dates from each series."""
    return series.withColumns(
        {
            c: F.slice(c, 1, greatest(size(c) - days, lit(0)))
            for c in ("dates", "counts")
        }
    )


def threshold_counts(series: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Add each series' row counts below and at or above ``threshold``, treating null as 0.

    ``first_reached`` is the earliest date at or above the threshold. ``day_zero`` is the date used
    to align the series, which is later if the count drops below the threshold again.
    """
    reached = transform(
        dated_counts(), lambda count: coalesce(count, lit(0)) >= threshold
    )
    rows_below = size(array_remove("__reached", True))
    first_index = array_position("__reached", True).cast("int") - 1
    stats = {
        "rows_below": rows_below.cast("bigint"),
        "rows_reached": (size("dates") - rows_below).cast("bigint"),
        "first_reached": get("dates", first_index),
        "day_zero": get("dates", rows_below),
    }
    return series.withColumn("__reached", reached).withColumns(stats).drop("__reached")


def unpack_aligned(series: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Unpack and add ``days_since_100``: row index minus the series' rows below ``threshold``."""
    with_rows_below = threshold_counts(series, threshold).select(
        *series.columns, "rows_below"
    )
    unpacked = unpack_series(with_rows_below, position="days_since_100")
    aligned_index = col("days_since_100") - col("rows_below")
    return unpacked.withColumn("days_since_100", aligned_index).drop("rows_below")
