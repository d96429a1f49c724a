"""Sorting, top-N and row numbering.

A ranking window processes each group in a single task, and one group can hold a third of the data.
Top-N queries therefore limit each group before the shuffle, and full rankings use range
partitioning to distribute even a single group across the cluster.

Strings are ordered by Unicode code point, and nulls sort last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    spark_partition_id,
)

from tallycurve.operators.joins import broadcast_if_small, null_safe_join, shuffled
from tallycurve.operators.reshape import move_keys_first
from tallycurve.runtime import materialize

# Spark pads part numbers to five digits, so only this many output files sort correctly by name.
_MAX_PARTITIONS = 100_000


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions for ``columns``, with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def order_by_measure(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``tie_breakers`` ascending."""
    return [desc_nulls_last(measure), *ascending(*tie_breakers)]


def order_by_members(column: str, members: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``members`` in the given order, then other values ascending."""
    member_position = nullif(array_position(lit(list(members)), col(column)), lit(0))
    return [member_position.asc_nulls_last(), *ascending(column)]


def top_n(
    df: DataFrame, order: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``position``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle, so each task
    shuffles at most ``n`` rows per group.
    """
    if not by:
        return (
            df.orderBy(*order)
            .limit(n)
            .select(_partition_row_number().cast("int").alias("position"), "*")
        )
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    ranked = df.withColumn("position", position).filter(col("position") <= n)
    return move_keys_first(ranked, [*by, "position"])


def sort_series(
    df: DataFrame, order: Sequence[Column], min_partitions: int = 1
) -> DataFrame:
    """Sort ``df`` across at least ``min_partitions`` partitions and materialize the result.

    Range partition boundaries come from random sampling. Materializing keeps row placement stable
    for downstream stages and task retries.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    default_partitions = int(
        initial_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(max(default_partitions, min_partitions), _MAX_PARTITIONS)
    return materialize(
        df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    )


def add_row_numbers(ordered: DataFrame) -> DataFrame:
    """Add a one-based ``position`` to the output of :func:`sort_series` without shuffling it.

    Only one row count per partition is collected to the driver.
    """
    sizes = dict(ordered.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
        spark_partition_id()
    ]
    return ordered.withColumn("position", offset + _partition_row_number())


def add_group_row_numbers(
    df: DataFrame, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's one-based ``position`` within its group, for groups of any size.

    The sort splits each group into at most one contiguous range per partition. The window runs only
    over the row counts of those ranges, to compute the starting position of each.
    """
    ordered = sort_series(df, [*ascending(*by), *order])
    if not by:
        return add_row_numbers(ordered)
    rows = ordered.withColumns(
        {"__slice": spark_partition_id(), "__row": monotonically_increasing_id()}
    )
    row_count = count("*")
    rows_before = (
        F.sum(row_count).over(Window.partitionBy(*by).orderBy("__slice")) - row_count
    )
    offset = (rows_before + 1 - F.min("__row")).alias("__shift")
    offsets = broadcast_if_small(rows.groupBy(*by, "__slice").agg(offset))
    return (
        null_safe_join(rows, offsets, [*by, "__slice"], "left")
        .withColumn("position", col("__row") + col("__shift"))
        .drop("__slice", "__row", "__shift")
    )


def join_at_offset(
    rows: DataFrame,
    source: DataFrame,
    by: Sequence[str],
    offset: int,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Emulate ``lag`` and ``lead`` for groups of any size by joining on ``position``.

    Adds ``columns`` evaluated on the ``source`` row at ``position + offset`` in the same group, or
    null if there is no such row.
    """
    shifted = source.select(
        *by,
        (col("position") - offset).alias("position"),
        *(value.alias(name) for name, value in columns.items()),
    )
    return null_safe_join(rows, shuffled(shifted), [*by, "position"], "left")


def _partition_row_number() -> Column:
    """Return the one-based row number within a partition, from the monotonic ID's low 33 bits."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
