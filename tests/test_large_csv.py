"""Tests that large CSV tables are compressed and contain the same rows as uncompressed ones."""

from __future__ import annotations

import csv
import gzip
import random
from datetime import date

import pytest

from tallycurve import model
from tallycurve.operators import joins
from tallycurve.plans.dashboards import workbook
from tallycurve.plans.published import queries, refresh
from tallycurve.sources import csv_tables
from tests import example
from tests.helpers import assert_tables_equal, run_reference_sql, sorted_rows


@pytest.fixture(autouse=True)
def every_table_is_long(monkeypatch):
    monkeypatch.setattr(csv_tables, "PLAIN_ROWS", 10, raising=False)


def read_gzipped_rows(table_dir):
    """Read the rows of all part files in filename order. Every file must be gzip-compressed."""
    rows = []
    for path in sorted(table_dir.glob("part-*")):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_large_case_table_is_compressed(spark, awkward_dir, tmp_path):
    queries.clean_data(spark, awkward_dir, str(tmp_path))
    expected = run_reference_sql(awkward_dir, "clean_data")
    rows = read_gzipped_rows(tmp_path / "clean_data")
    assert (len(rows), list(rows[0])) == (len(expected), model.CLEAN_DATA_SCHEMA.names)
    assert_tables_equal(
        refresh.read_published(spark, str(tmp_path), "clean_data"), expected
    )


def test_large_run_on_table_is_compressed(spark, awkward_dir, tmp_path):
    queries.clean_data_run_on(spark, awkward_dir, str(tmp_path))
    expected = run_reference_sql(awkward_dir, "clean_data_run_on")
    table_dir = tmp_path / "clean_data_run_on"
    assert len(read_gzipped_rows(table_dir)) == len(expected)
    assert_tables_equal(
        csv_tables.scan_typed_csv(spark, str(table_dir), model.CLEAN_DATA_SCHEMA),
        expected,
    )


def test_large_refresh_compresses_all_three_tables(spark, awkward_dir, tmp_path):
    summary = queries.full_refresh(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(summary, run_reference_sql(awkward_dir, "full_refresh"))
    for row in summary.collect():
        assert len(read_gzipped_rows(tmp_path / row.table_name)) == row.row_count


def test_large_export_is_compressed_and_preserves_sort_order(
    spark, awkward_dir, tmp_path
):
    row_count = queries.sorted_series_export(spark, awkward_dir, str(tmp_path)).count()
    positions = [
        int(row["position"]) for row in read_gzipped_rows(tmp_path / "sorted_series")
    ]
    assert positions == list(range(1, row_count + 1))


def test_workbook_compresses_tables_and_scratch_copies(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "output"
    scratch_dir = tmp_path / "copies"
    monkeypatch.setattr(
        workbook, "scratch_folder", lambda _, name: str(scratch_dir / name)
    )
    contents = workbook.publish_workbook(
        spark, example.write_example_feeds(tmp_path / "landing"), str(output_dir)
    )
    assert contents.filter("sheet = 'confirmed_total'").first().value_sum == 233
    assert len(read_gzipped_rows(output_dir / "clean_data")) == 36
    assert {path.suffixes[-2] for path in scratch_dir.glob("*/part-*")} == {".zstd"}


def test_reload_from_compressed_files_preserves_all_columns(
    spark, awkward_dir, tmp_path
):
    column_stats = queries.reload_processed_tables(spark, awkward_dir, str(tmp_path))
    assert all(read_gzipped_rows(tmp_path / name) for name in model.PUBLISHED_TABLES)
    assert_tables_equal(
        column_stats, run_reference_sql(awkward_dir, "reload_processed_tables")
    )


def test_reload_matches_reference_without_broadcast_joins(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    column_stats = queries.reload_processed_tables(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(
        column_stats, run_reference_sql(awkward_dir, "reload_processed_tables")
    )
    table = refresh.read_published(spark, str(tmp_path), "clean_data")
    assert_tables_equal(table, run_reference_sql(awkward_dir, "clean_data"))


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_edge_case_rows_round_trip_through_compressed_csv(spark, tmp_path, line_breaks):
    # Synthetic labels built from characters that a CSV parser may mishandle.
    rng, alphabet = (
        random.Random(0),
        ',"\\\t #\x00\ufeff\u00a0\u2028a\U0001f600' + line_breaks,
    )
    labels = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3_000)]
    rows = [(label, date(2020, 3, 1), label, 1, None) for label in labels]
    input_df = spark.createDataFrame(
        [*rows, *rows[:9], *[(None,) * 5] * 2], model.DAYS_SINCE_SCHEMA
    )
    csv_tables.sink_csv(input_df, str(tmp_path / "days_since"), compress=True)
    assert sorted_rows(
        refresh.read_published(spark, str(tmp_path), "days_since")
    ) == sorted_rows(input_df)


def test_empty_table_round_trips_through_compressed_csv(spark, tmp_path):
    empty_df = spark.createDataFrame([], model.DAYS_SINCE_SCHEMA)
    csv_tables.sink_csv(empty_df, str(tmp_path / "days_since"), compress=True)
    assert_tables_equal(
        refresh.read_published(spark, str(tmp_path), "days_since"), empty_df
    )


def test_reads_external_compressed_csv_with_mixed_line_endings(spark, tmp_path):
    path = tmp_path / "codes.csv.gz"
    path.write_bytes(gzip.compress(b"code,name\nWA,Washington\r\n\n  \nOH,Ohio\n"))
    table_schema = model.schema(code=model.TEXT, name=model.TEXT)
    table = csv_tables.scan_typed_csv(spark, str(path), table_schema)
    assert sorted_rows(table) == [("OH", "Ohio"), ("WA", "Washington")]
