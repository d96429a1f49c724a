"""Test the published output, including its state after invalid input or an interrupted run.

The malformed feeds in these tests are synthetic.
"""

from __future__ import annotations

import csv

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallycurve.model import PUBLISHED_TABLES, InputError
from tallycurve.plans.dashboards import queries as dashboards
from tallycurve.plans.published import cases, queries, refresh
from tallycurve.sources import csv_tables
from tests import example
from tests.helpers import with_task_failure, sorted_rows, settings


def read_csv_lines(folder):
    """Return the distinct headers and the data rows of a folder's CSV files, in filename order."""
    headers, lines = set(), []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        lines += data_rows
    return headers, lines


def read_published_tables(output_dir):
    return {
        name: sorted(read_csv_lines(output_dir / name)[1]) for name in PUBLISHED_TABLES
    }


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("published")
    refresh.full_refresh(
        spark,
        example.write_example_feeds(tmp_path_factory.mktemp("landing")),
        str(folder),
    )
    return folder


def test_published_files_have_header_and_write_nulls_as_empty_fields(output):
    for name, schema in PUBLISHED_TABLES.items():
        assert read_csv_lines(output / name)[0] == {tuple(schema.names)}
    text = "".join(path.read_text() for path in (output / "clean_data").glob("*.csv"))
    assert (
        "\n2020-01-24,China,China,conf,Shanghai,32.0,122.0,,0,10,0,31.0,117.0\n" in text
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"death": None},
        {"tests": None},
        {"conf": ""},
        {"conf": "state,country,lat\n"},
        {"conf": "state,country,lat,1/22/20,1/23/20\n"},
        {"conf": "state,country,lat,long,1/22/20,Notes\n"},
        {"conf": "state,country,lat,long,2/30/20\n"},
        {"conf": "state,country,lat,long,1/22/20,2020-01-22\n"},
        {"conf": "state,country,lat,long,1/22/20\nOhio,US,1,2,unknown\n"},
        {"conf": "state,country,lat,long,1/22/20\nOhio,US,1,2\n"},
        {"tests": '[{"state": "WA", "date": 20200301, "positive": 1}]'},
        {"tests": '[{"state": "WA", "date": 20200301, "positive": 1, "total": 2.5}]'},
        {
            "tests": '{"state": "WA", "date": 20200301, "positive": 1, "total": 2}\n{"state": "N'
        },
    ],
)
def test_invalid_input_fails_before_publishing(spark, output, tmp_path, fault):
    mtimes_before = {path: path.stat().st_mtime_ns for path in output.rglob("*")}
    with pytest.raises((InputError, PySparkException, Py4JJavaError)):
        refresh.full_refresh(
            spark, example.write_example_feeds(tmp_path, **fault), str(output)
        )
    assert {
        path: path.stat().st_mtime_ns for path in output.rglob("*")
    } == mtimes_before


def test_interrupted_refresh_is_detected_and_completes_on_restart(
    spark, output, tmp_path, monkeypatch
):
    target = tmp_path / "published"
    old_landing = example.write_example_feeds(
        tmp_path / "earlier", conf=example.CONFIRMED + "Gone,US,1,2,3,4,5,6\n"
    )
    refresh.full_refresh(spark, old_landing, str(target))
    landing = example.write_example_feeds(tmp_path / "landing")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        original = cases.clean_data
        patch.setattr(
            cases, "clean_data", lambda *args: with_task_failure(original(*args))
        )
        refresh.full_refresh(spark, landing, str(target))
    with pytest.raises(InputError):
        refresh.read_published(spark, str(target), "clean_data")
    assert spark.read.parquet(str(target / refresh.SUMMARY)).isEmpty()

    summary = refresh.full_refresh(spark, landing, str(target))
    assert read_published_tables(target) == read_published_tables(output)
    assert sorted_rows(summary.select("row_count")) == [(7,), (18,), (36,)]


def test_invalid_testing_rows_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    queries.states_daily_tests(spark, awkward_dir, str(tmp_path))
    feed = spark.read.parquet(f"{awkward_dir}/test_feed.parquet").collect()
    valid_dates = {*range(20200225, 20200230), *range(20200301, 20200317)}
    expected = [
        [row.state or "", "" if row.date is None else str(row.date), reason]
        for row in feed
        if (reason := "bad_date" if row.state else "no_state")
        and not (row.state and row.date in valid_dates)
    ]
    lines = read_csv_lines(tmp_path / refresh.QUARANTINE)[1]
    assert sorted([*line[:2], line[-1]] for line in lines) == sorted(expected)


def test_export_preserves_row_order_across_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_tables, "ROWS_PER_FILE", 300)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        row_count = queries.sorted_series_export(
            spark, awkward_dir, str(tmp_path)
        ).count()
    folder = tmp_path / "sorted_series"
    assert len(list(folder.glob("*.csv"))) > 8
    assert [int(line[0]) for line in read_csv_lines(folder)[1]] == list(
        range(1, row_count + 1)
    )


def test_reports_write_sheet_partitions_maps_and_forecasts(spark, small_dir, tmp_path):
    for name, chart in [
        ("case_report", "area_map"),
        ("testing_report", "positivity_map"),
    ]:
        sheets = getattr(dashboards, name)(spark, small_dir, str(tmp_path))
        partition_dirs = {
            path.name for path in (tmp_path / name / "sheets").glob("sheet=*")
        }
        assert partition_dirs == {f"sheet={row.sheet}" for row in sheets.collect()}
        written = spark.read.parquet(str(tmp_path / name / chart))
        assert sorted_rows(written) == sorted_rows(
            getattr(dashboards, chart)(spark, small_dir)
        )

    estimates = spark.read.parquet(
        str(tmp_path / "case_report" / "confirmed_trend_estimates")
    )
    trends = spark.read.parquet(
        str(tmp_path / "case_report" / "sheets" / "sheet=confirmed_trend")
    )
    assert set(estimates.groupBy("selection_id").count().collect()) == {
        (row.selection_id, 14) for row in trends.collect()
    }
    columns = ["date", "estimate", "lower", "upper"]
    expected = dashboards.confirmed_trend(spark, small_dir).filter(
        "indicator = 'Estimate'"
    )
    unfiltered = estimates.filter("selection_id IS NULL")
    assert sorted_rows(unfiltered.select(columns)) == sorted_rows(
        expected.select(columns)
    )
