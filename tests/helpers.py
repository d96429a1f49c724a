"""Test helpers for comparing results, running SQL, inspecting plans and injecting failures."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, raise_error, rand

from tallycurve import catalog
from tallycurve.sources.keyed_table import KeyedTable


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source_path = os.path.join(path, "*.parquet") if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source_path}'")
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the reference SQL for ``query_name`` and return the result."""
    return run_sql(data_dir, catalog.get_reference_sql(query_name))


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in deterministic order, with timestamps as naive UTC datetimes."""
    table = _plain(table)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual, expected = _plain(actual), _plain(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual, expected = _sort_table(actual), _sort_table(expected)
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if not actual_col.equals(expected_col):
            for row_index, values in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert _is_close(*values), [
                    table.take([row_index]).to_pylist() for table in (actual, expected)
                ]
    assert len(actual) == len(expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that makes its tasks fail at execution time."""
    return df.filter(raise_error(concat(lit("stopped "), rand())).cast("boolean"))


@contextmanager
def stop_at_write(
    table: str, after: int = 0, completed: bool = False
) -> Iterator[None]:
    """Fail an upsert to ``table`` after ``after`` successful ones, and expect the block to raise.

    The failure occurs during the write, or immediately after it if ``completed`` is true.
    """
    original_upsert = KeyedTable.upsert
    write_counter = itertools.count()

    def failing_upsert(self: KeyedTable, df: DataFrame) -> DataFrame:
        if Path(self.path).name != table or next(write_counter) < after:
            return original_upsert(self, df)
        original_upsert(self, df if completed else with_task_failure(df))
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        yield


def _plain(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        pc.round(c, 6) if pa.types.is_floating(c.type) else c for c in table.columns
    ]
    sort_order = [(name, "ascending") for name in table.column_names]
    return table.take(
        pc.sort_indices(pa.table(sort_keys, names=table.column_names), sort_order)
    )


def _sort_key(value: object) -> tuple:
    return (value is None, round(value, 6) if isinstance(value, float) else value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
