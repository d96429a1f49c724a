"""Tests for KeyedTable upserts on Parquet directories."""

from __future__ import annotations

import os
import random
from datetime import date

import pytest

from tallycurve.model import DATE, INT, TEXT, schema
from tallycurve.sources.files import SUCCESS_MARKER
from tallycurve.sources.keyed_table import KeyedTable
from tests.helpers import with_task_failure, sorted_rows, settings

TABLE_SCHEMA = schema(key=TEXT, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, ["key"], fold_after=3
    )


def test_new_table_is_empty(table):
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == (TABLE_SCHEMA.names, 0)


def test_upsert_replaces_all_rows_for_matching_keys_across_snapshots(spark, table):
    rng, expected = random.Random(0), []
    for _ in range(8):
        rows = [
            (rng.choice(["a", "b", "c", "", None]), rng.randrange(99)) for _ in range(3)
        ]
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        written = table.upsert(spark.createDataFrame(rows, TABLE_SCHEMA))
        assert sorted(sorted_rows(written), key=str) == sorted(rows, key=str)
        assert sorted(sorted_rows(table.read()), key=str) == sorted(expected, key=str)
        assert {key for (key,) in table.written_keys().collect()} == dict(
            expected
        ).keys()
        assert len(table.live_folders()) <= 3


def test_read_filters_by_matching_keys(spark, table):
    table.upsert(spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], TABLE_SCHEMA))
    table.upsert(spark.createDataFrame([(None, 4), ("b", 5)], TABLE_SCHEMA))
    keys = spark.createDataFrame([("a",), (None,), (None,), ("z",)], "key string")
    assert sorted_rows(table.read(matching=keys)) == [("a", 1), (None, 4)]


def test_upsert_into_groups_returns_all_rows_of_affected_groups(spark, tmp_path):
    table_schema = schema(key=TEXT, day=DATE)
    table = KeyedTable(spark, str(tmp_path / "table"), table_schema, ["key"])
    day1, day2, day3 = (date(2020, 3, day) for day in (1, 2, 3))

    def upsert_and_get_keys(*rows):
        groups = table.upsert_into_groups(
            spark.createDataFrame(rows, table_schema), ["day"]
        )
        return "".join(key for key, _ in sorted_rows(groups))

    assert (
        upsert_and_get_keys(("a", day1), ("b", day2), ("c", day3), ("d", None))
        == "abcd"
    )
    assert upsert_and_get_keys(("e", day2), ("f", None)) == "bdef"
    assert upsert_and_get_keys(("d", None)) == "df"


def test_failed_upsert_is_not_committed_and_readers_keep_their_snapshot(spark, table):
    table.upsert(spark.createDataFrame([("a", 1)], TABLE_SCHEMA))
    snapshot = table.read()
    updates = spark.createDataFrame([("a", 2)], TABLE_SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_task_failure(updates))
    assert sorted_rows(table.read()) == [("a", 1)]
    table.upsert(updates)
    assert (sorted_rows(table.read()), sorted_rows(snapshot)) == (
        [("a", 2)],
        [("a", 1)],
    )


def test_small_batches_do_not_scan_or_rewrite_large_table(spark, table):
    table.start_from(
        spark.range(200_000).selectExpr("string(id) AS key", "id AS value"), "seed"
    )
    (base_dir,) = table.live_folders()
    for value in range(5):
        table.upsert(spark.range(1).selectExpr("'7' AS key", f"{value} AS value"))
    table.start_from(table.read().limit(0), "seed")
    assert table.live_folders()[0] == base_dir and len(table.live_folders()) <= 3

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matched = table.read(matching=spark.range(7, 9).selectExpr("string(id) AS key"))
        assert sorted(matched.collect()) == [("7", 4), ("8", 8)]
    scans = matched._jdf.queryExecution().executedPlan().collectLeaves()
    rows_read = [
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    ]
    assert sum(rows_read) < 10_000


def test_empty_batch_adds_no_directory_to_existing_table(spark, table):
    empty_df = spark.createDataFrame([], TABLE_SCHEMA)
    table.upsert(empty_df)
    table.upsert(spark.createDataFrame([("a", 1)], TABLE_SCHEMA))
    assert table.upsert(empty_df).collect() == []
    assert len(os.listdir(table.path)) == len(table.live_folders()) == 2


def test_directory_without_success_marker_is_ignored(spark, table):
    table.upsert(spark.createDataFrame([("a", 1)], TABLE_SCHEMA))
    table.upsert(spark.createDataFrame([("a", 2), ("b", 2)], TABLE_SCHEMA))
    os.remove(os.path.join(table.path, table.live_folders()[-1], SUCCESS_MARKER))
    table.upsert(spark.createDataFrame([("c", 3)], TABLE_SCHEMA))
    assert sorted_rows(table.read()) == [("a", 1), ("c", 3)]
