"""Operators for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move ``keys`` to the front, preserving the order of the other columns."""
    return df.select(*keys, *(name for name in df.columns if name not in keys))


def drop_matching_columns(df: DataFrame, substring: str) -> DataFrame:
    """Drop every column whose name contains ``substring``."""
    return df.drop(*(name for name in df.columns if substring in name))


def assign_where(
    df: DataFrame, condition: Column, columns: Sequence[str], value: object
) -> DataFrame:
    """Set ``columns`` to ``value`` on the rows that meet ``condition``."""
    return df.withColumns(
        {c: when(condition, value).otherwise(col(c)) for c in columns}
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It
    does not inline through a generator, so the columns are wrapped in a single-row generator.
    """
    row = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(row)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (col(f.name) if f.name in existing_cols else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from plan literals, so reading it starts no Python worker."""
    structs = array(*(struct(*map(lit, row)).cast(schema) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(ArrayType(schema)))
    )


def aggregate_and_unpivot(
    df: DataFrame,
    dims: Sequence[str],
    measures: Mapping[str, Column],
    hide: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``dims`` and unpivot the measures into (measure, measure_order, value) rows.

    The order follows ``measures``. Measures in ``hide`` are excluded; null values are kept.
    """
    visible_measures = [name for name in measures if name not in hide]
    structs = [
        struct(
            lit(name).alias("measure"),
            lit(order).alias("measure_order"),
            measures[name].cast("double").alias("value"),
        )
        for order, name in enumerate(visible_measures, start=1)
    ]
    return (
        df.groupBy(*dims)
        .agg(array(*structs).alias("pairs"))
        .select(*dims, inline("pairs"))
    )
