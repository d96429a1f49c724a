"""Test the dashboards for other countries and for selections skewed towards one filter value."""

from __future__ import annotations

import inspect
from datetime import date

import pyarrow.compute as pc
import pytest

from tallycurve import catalog
from tallycurve.operators import joins
from tallycurve.plans.dashboards import queries, reports
from tests.helpers import assert_tables_equal, run_reference_sql, sorted_rows, run_sql

QUERIES = catalog.queries()
COUNTRY_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if "country" in inspect.signature(query).parameters
    and catalog.get_reference_sql(name)
]


@pytest.mark.parametrize("name", COUNTRY_QUERY_NAMES)
def test_sheet_filters_by_requested_country(spark, awkward_dir, name):
    prefix, country_filter, suffix = catalog.get_reference_sql(name).rpartition(
        "country = 'US'"
    )
    assert country_filter and f"{name} AS (" in prefix
    expected = run_sql(awkward_dir, f"{prefix}country = 'Georgia'{suffix}")
    assert_tables_equal(QUERIES[name](spark, awkward_dir, country="Georgia"), expected)


def test_country_reports_include_map_and_forecast_per_country(
    spark, awkward_dir, tmp_path
):
    queries.country_reports(spark, awkward_dir, str(tmp_path))
    map_points, estimates = (
        spark.read.parquet(str(tmp_path / "country_reports" / table_name)).toArrow()
        for table_name in ("area_map", "confirmed_trend_estimates")
    )
    columns = ["date", "estimate", "lower", "upper"]
    for country in ("US", "Korea, South"):
        in_country = pc.field("country") == country
        assert_tables_equal(
            map_points.filter(in_country), queries.area_map(spark, awkward_dir, country)
        )
        expected = queries.confirmed_trend(spark, awkward_dir, country).filter(
            "indicator = 'Estimate'"
        )
        assert sorted_rows(estimates.filter(in_country).select(columns)) == sorted_rows(
            expected.select(columns)
        )


def test_report_aggregates_by_area_and_date_before_fan_out_join(spark, monkeypatch):
    counties = spark.range(500).selectExpr(
        "'conf' AS var_name",
        "'US' AS country",
        "'Nevada' AS final_state",
        "double(id) AS state_lat",
        "0D AS state_long",
        "DATE'2020-03-01' AS date",
        *(f"1L AS {name}" for name in ("var", "new_cases_t0", "new_cases_t1")),
    )
    selections = spark.range(3).selectExpr(
        "id AS selection_id", "'Nevada' AS final_state"
    )
    original_join = joins.FanOutJoin.join
    input_counts = []

    def spy_join(self, df):
        input_counts.append(df.count())
        return original_join(self, df)

    monkeypatch.setattr(joins.FanOutJoin, "join", spy_join)
    report = reports.case_report(
        counties, selections, latest={"conf": date(2020, 3, 1)}
    )
    assert input_counts == [1, 2]
    assert report["area_map"].count() == 500


@pytest.mark.parametrize("name", ["case_report", "testing_report"])
def test_report_with_salted_join_matches_reference(
    spark, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "PARTNERS_PER_SLICE", 1)
    assert_tables_equal(
        QUERIES[name](spark, awkward_dir), run_reference_sql(awkward_dir, name)
    )
