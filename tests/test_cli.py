"""Test the command-line interface."""

from __future__ import annotations

import pytest

from tallycurve import catalog
from tallycurve.cli import main
from tests import example
from tests.helpers import assert_tables_equal, run_reference_sql


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.queries())


def test_refresh_then_report(spark, tmp_path):
    published_dir = str(tmp_path / "published")
    reports_dir = tmp_path / "reports"
    codes_path = tmp_path / "codes.csv"
    selections_path = tmp_path / "picks.csv"
    codes_path.write_text("name,code\nEvergreen,WA\n")
    selections_path.write_text("selection_id,final_state\n1,Evergreen\n")
    landing_dir = example.write_example_feeds(tmp_path / "landing")
    assert (
        main(["refresh", landing_dir, published_dir, "--state-codes", str(codes_path)])
        == 0
    )
    options = ["--area-selections", str(selections_path), "--all-countries"]
    assert main(["report", published_dir, str(reports_dir), *options]) == 0

    totals = spark.read.parquet(
        str(reports_dir / "case_report/sheets/sheet=confirmed_total")
    )
    assert {row.selection_id: row.value for row in totals.collect()} == {
        None: 233,
        1: 20,
    }
    totals = spark.read.parquet(
        str(reports_dir / "country_reports/sheets/sheet=confirmed_total")
    )
    assert {row.country: row.value for row in totals.collect()}["US"] == 233
    tested = spark.read.parquet(
        str(reports_dir / "testing_report/sheets/sheet=tested_total")
    )
    assert [row.amount for row in tested.collect()] == [1900]


def test_run_writes_result_to_output_dir(spark, small_dir, tmp_path, caplog):
    assert main(["run", "top_overall", small_dir, "--output-dir", str(tmp_path)]) == 0
    result = spark.read.parquet(str(tmp_path / "results" / "top_overall"))
    assert_tables_equal(result, run_reference_sql(small_dir, "top_overall"))
    assert f"Writing {tmp_path}/results/top_overall took" in caplog.text


def test_reports_missing_feed_without_traceback(spark, tmp_path, capsys):
    landing_dir = example.write_example_feeds(tmp_path / "landing", recovered=None)
    assert main(["refresh", landing_dir, str(tmp_path / "published")]) == 1
    assert "recovered.csv does not exist" in capsys.readouterr().err


def test_run_accepts_country_option(spark, awkward_dir, tmp_path):
    options = ["--country", "Korea, South", "--output-dir", str(tmp_path)]
    assert main(["run", "top_overall", awkward_dir, *options]) == 0
    result = spark.read.parquet(str(tmp_path / "results" / "top_overall"))
    assert [row.final_state for row in result.collect()] == ["Korea, South"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["tested_total", "tables", "--country", "Italy"], "does not take --country"),
        (["top_new", "tables", "--every", "1 minute"], "does not take --every"),
        (["stream_area_totals", "tables", "--every", "1 minute"], "needs --output-dir"),
    ],
)
def test_run_rejects_invalid_option_combinations(capsys, arguments, complaint):
    assert main(["run", *arguments]) == 1
    assert complaint in capsys.readouterr().err
