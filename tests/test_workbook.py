"""Tests for publishing the workbook from landing files and applying settings to its sheets."""

from __future__ import annotations

from functools import partial

import pytest

from tallycurve import catalog
from tallycurve.cli import main
from tallycurve.model import METRICS
from tallycurve.plans.dashboards import workbook
from tallycurve.plans.published import refresh
from tallycurve.runtime import run_concurrently
from tallycurve.sources.csv_tables import TIMESTAMP_OPTIONS, sink_csv
from tallycurve.sources.tables import read_table, read_wide_table
from tests import example
from tests.helpers import (
    assert_tables_equal,
    run_reference_sql,
    with_task_failure,
    sorted_rows,
)


def test_publishes_all_tables_and_sheets_from_edge_case_feeds(
    spark, awkward_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    for metric in METRICS:
        wide_df = read_wide_table(spark, awkward_dir, metric)
        sink_csv(wide_df.repartition(3), refresh.case_feed_path(landing_dir, metric))
    feed_df = read_table(spark, awkward_dir, "test_feed")
    writer = feed_df.withColumnRenamed("date_checked", "dateChecked").write.options(
        **TIMESTAMP_OPTIONS
    )
    writer.json(refresh.testing_feed_path(landing_dir))

    settings = workbook.Settings(
        compared=read_table(spark, awkward_dir, "watched_countries")
    )
    codes_df = read_table(spark, awkward_dir, "state_codes")
    manifest = workbook.publish_workbook(
        spark, landing_dir, output_dir, settings, codes_df
    ).collect()
    for name, table in refresh.read_all_published(spark, output_dir).items():
        assert_tables_equal(table, run_reference_sql(awkward_dir, name))
    assert len(manifest) == 20
    for name, row_count, value_sum in manifest:
        sheet_table = spark.read.parquet(f"{output_dir}/sheets/{name}").toArrow()
        values = sheet_table[workbook.SHEETS[name]].drop_null().to_pylist()
        assert row_count == len(sheet_table)
        assert value_sum == (pytest.approx(sum(values)) if values else None)
        if catalog.get_reference_sql(name):
            assert_tables_equal(sheet_table, run_reference_sql(awkward_dir, name))


def test_cli_applies_settings_and_failed_write_leaves_manifest_empty(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "output")
    filter_args = [
        "--areas",
        "Washington",
        "--states",
        "WA",
        "GU",
        "--compare",
        "China",
    ]
    assert (
        main(
            [
                "workbook",
                example.write_example_feeds(tmp_path / "landing"),
                output_dir,
                *filter_args,
            ]
        )
        == 0
    )
    sums = {
        row[0]: row[2]
        for row in spark.read.parquet(f"{output_dir}/sheet_contents").collect()
    }
    assert (sums["confirmed_total"], sums["area_map"]) == (20 + 50, 233)
    assert (sums["tested_total"], sums["aligned_growth"]) == (900, 90 + 130 + 200 + 290)

    sheet_args = [
        "confirmed_total",
        output_dir,
        "--output-dir",
        str(tmp_path),
        "--areas",
        "Georgia",
    ]
    assert main(["sheet", *sheet_args]) == 0
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "confirmed_total")).select("var")
    ) == [(160,)]

    monkeypatch.setattr(workbook, "sheet", lambda *_: with_task_failure(spark.range(1)))
    with pytest.raises(Exception, match="stopped"):
        workbook.write_sheets(spark, output_dir, workbook.Settings())
    assert spark.read.parquet(f"{output_dir}/sheet_contents").isEmpty()


# Synthetic edge cases: a duplicate row, null labels and counts, and a latest date that appears
# only in one country's death counts.
EDGE_CASE_CONFIRMED_CSV = (
    example.CONFIRMED
    + "Hubei,China,30,112,90,125,,260\n,US,1,2,3,,5,6\n,,1,2,3,4,5,6\n"
)
LATE_DEATHS_CSV = (
    "a,b,c,d,1/25/20,1/26/20\n,US,1,2,3,4\nWashington,US,47,-121,7,\nOhio,US,1,2,5,9\n"
)


@pytest.mark.parametrize(
    "country, areas, states",
    [
        (
            "US",
            ["Washington", "Washington", None],
            [("Guam", "GU"), (None, None), (None, "NY")],
        ),
        ("China", [], [("Washington", "WA")] * 2),
    ],
)
def test_published_sheets_match_individually_built_sheets(
    spark, tmp_path, country, areas, states
):
    output_dir = str(tmp_path / "output")
    landing_dir = example.write_example_feeds(
        tmp_path / "landing", conf=EDGE_CASE_CONFIRMED_CSV, death=LATE_DEATHS_CSV
    )
    settings = workbook.Settings(
        country,
        areas=spark.createDataFrame(list(zip(areas)), "final_state string"),
        states=spark.createDataFrame(states, "full_state string, state string"),
    )
    workbook.publish_workbook(spark, landing_dir, output_dir, settings)
    tables = refresh.read_all_published(spark, output_dir)

    def assert_sheet_matches(name):
        published_df = spark.read.parquet(f"{output_dir}/sheets/{name}")
        assert_tables_equal(published_df, workbook.sheet(name, tables, settings))

    run_concurrently(
        spark, *(partial(assert_sheet_matches, name) for name in workbook.SHEETS)
    )
