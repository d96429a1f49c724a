"""Aggregation operators. Each uses partial aggregation, so hot keys are not a bottleneck."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from tallycurve.functions.measures import single_value, total_or_zero

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def sum_by(df: DataFrame, dims: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` by ``dims``, keeping their names; empty ``dims`` gives a grand total."""
    return df.groupBy(*dims).agg(*(F.sum(name).alias(name) for name in measures))


def record_count(df: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*dims).agg(count("*").alias("record_count"))


def distinct_members(
    df: DataFrame, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Return the distinct values of ``columns``, including null, in rows matching ``where``."""
    return (df if where is None else df.filter(where)).select(*columns).distinct()


def country_rollup(cells_df: DataFrame) -> DataFrame:
    """Sum ``var`` by country, date and metric (0 if all null), dropping rows with no country."""
    return (
        cells_df.filter(col("country").isNotNull())
        .groupBy("country", "date", "var_name")
        .agg(total_or_zero("var").alias("var"))
    )


def group_for_sort_aggregate(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` for a struct or string aggregate, which Spark runs as a sort aggregate.

    Sorting on a hash of the keys first avoids nearly all string comparisons.
    """
    return df.groupBy(xxhash64(*keys).alias("__hash"), *keys)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, nulls lowest; other columns break ties.

    Unlike a ranking window, this also works on streaming DataFrames.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = group_for_sort_aggregate(df, keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("best")
    )
    return max_df.select(
        *(name if name in keys else f"best.{name}" for name in df.columns)
    )


def drill_down(
    df: DataFrame,
    dims: Sequence[str],
    levels: Sequence[str],
    measures: Sequence[str],
    label: str,
) -> DataFrame:
    """Sum ``measures`` by ``dims`` at each depth of the ``levels`` hierarchy.

    ``level`` 0 is the top. Each row also has its input row count and the ``label`` those rows
    share. The rollup runs on totals pre-aggregated at the finest grain, so the input is not
    replicated for each level.
    """
    aggs = [
        single_value(label).alias(label),
        *(F.sum(name).alias(name) for name in measures),
    ]
    leaf_totals_df = df.groupBy(*dims, *levels).agg(
        *aggs, count("*").alias("record_count")
    )
    grouping_sets = [[*dims, *levels[:depth]] for depth in range(len(levels) + 1)]
    level = lit(len(levels)) - bit_count(grouping_id())
    return (
        leaf_totals_df.groupingSets(grouping_sets, *dims, *levels)
        .agg(level.alias("level"), *aggs, F.sum("record_count").alias("record_count"))
        .select(*dims, "level", *levels, label, *measures, "record_count")
    )


def filter_choices(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Return each filtered field's distinct values after applying all the other filters.

    ``filters`` maps each field to its predicate. ``chosen`` indicates whether a value also
    satisfies its own field's predicate.
    """
    predicates = {
        field: predicate.eqNullSafe(True) for field, predicate in filters.items()
    }
    choices = []
    for field, is_selected in predicates.items():
        other_predicates = (
            predicate for other, predicate in predicates.items() if other != field
        )
        choices.append(
            struct(
                lit(field).alias("field"),
                col(field).cast("string").alias("member"),
                is_selected.alias("chosen"),
                reduce(operator.and_, other_predicates, lit(True)).alias("offered"),
            )
        )
    choices_df = df.select(inline(array(*choices)))
    return distinct_members(
        choices_df, ["field", "member", "chosen"], where=col("offered")
    )


def percentiles(
    df: DataFrame,
    dims: Sequence[str],
    column: str,
    percents: Sequence[int],
    count_name: str,
) -> DataFrame:
    """Return each group's exact non-null count and approximate percentiles, named like ``p50``."""
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx(column, fractions, QUANTILE_ACCURACY)
    return df.groupBy(*dims).agg(
        count(column).alias(count_name),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
    )
