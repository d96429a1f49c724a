"""End-to-end tests of published tables and dashboard sheets against hand-calculated values."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import asc_nulls_last, coalesce, col, day, lit

from tallycurve.operators.geo import area_centroids
from tallycurve.plans.dashboards import cases as case_sheets
from tallycurve.plans.dashboards import reports
from tallycurve.plans.dashboards import testing as state_sheets
from tallycurve.plans.published import refresh
from tallycurve.plans.published.cases import clean_data, days_since
from tallycurve.sources.state_codes import build_code_table
from tests import example
from tests.helpers import assert_tables_equal, sorted_rows

LAST_DAY = date(2020, 1, 25)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return example.write_example_feeds(tmp_path_factory.mktemp("landing"))


@pytest.fixture(scope="module")
def published(spark, landing, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    refresh.full_refresh(spark, landing, output_dir)
    return refresh.read_all_published(spark, output_dir)


def collect_by_series(df, keys, column):
    series = defaultdict(list)
    for row in df.orderBy("date").collect():
        series[next(row[key] for key in keys if row[key])].append(row[column])
    return series


def confirmed(df):
    return df.filter("var_name = 'conf'")


def test_areas_and_centroids(published):
    locations_df = confirmed(published["clean_data"]).select(
        coalesce("region", lit("")), "city", "final_state", "state_lat", "state_long"
    )
    assert sorted_rows(locations_df.distinct()) == [
        ("", 0, "Georgia", 42, 43),
        ("", 0, "Korea, South", 36, 128),
        ("Georgia", 0, "Georgia", 33, -84),
        ("Hubei", 0, "China", 31, 117),
        ("King County, WA", 1, "Washington", 47, -121),
        ("Shanghai", 0, "China", 31, 117),
        ("Washington", 0, "Washington", 47, -121),
        ("Washington, D.C.", 1, "Washington, D.C.", 39, -77),
    ]


def test_daily_changes_reset_per_location(published):
    confirmed_df = confirmed(published["clean_data"])
    current = collect_by_series(confirmed_df, ["region", "country"], "new_cases_t0")
    previous = collect_by_series(confirmed_df, ["region", "country"], "new_cases_t1")
    assert (current["Shanghai"], previous["Shanghai"]) == ([0, 10, 0, 0], [0, 0, 10, 0])
    assert (current["Washington"], previous["Washington"]) == (
        [0, 10, 30, -10],
        [0, 0, 10, 30],
    )
    assert (current["Korea, South"], previous["Korea, South"]) == (
        [0, 70, -30, 40],
        [0, 0, 70, -30],
    )


def test_run_on_mode_computes_changes_across_locations_within_each_metric(
    spark, landing
):
    cases_df = clean_data(
        refresh.load_case_feeds(spark, landing), build_code_table(spark), "run_on"
    )
    rows = cases_df.orderBy(
        "var_name", asc_nulls_last("region"), "country", "date"
    ).collect()
    new_cases = [0, 30, 60, 60, -70, 30, 80, 60, -259, 4, 0, 15, -20, 10, 0, 0]
    new_cases += [-10, 10, 30, -10, -50, 0, 2, 1, -3, 1, 0, 3, 46, 70, -30, 40]
    new_deaths = [0, 2, -1, 5]
    assert [row.new_cases_t0 for row in rows] == new_cases + new_deaths
    assert [row.new_cases_t1 for row in rows] == [
        0,
        *new_cases[:-1],
        0,
        *new_deaths[:-1],
    ]


def test_country_totals_and_days_since_threshold(published):
    confirmed_df = confirmed(published["days_since"])
    assert collect_by_series(confirmed_df, ["country"], "var") == {
        "China": [90, 130, 200, 290],
        "Georgia": [0, 1, 1, 4],
        "Korea, South": [50, 120, 90, 130],
        "US": [31, 75, 167, 233],
    }
    assert collect_by_series(confirmed_df, ["country"], "days_since_100") == {
        "China": [-1, 0, 1, 2],
        "Georgia": [-4, -3, -2, -1],
        "Korea, South": [-2, -1, 0, 1],
        "US": [-2, -1, 0, 1],
    }
    assert_tables_equal(days_since(published["clean_data"]), published["days_since"])


def test_state_table(published):
    states_df = published["states_daily_tests"]
    assert sorted_rows(
        states_df.select("state", day("date"), "positive", *states_df.columns[-6:])
    ) == [
        ("GU", 3, 3, None, None, None, None, None, -1),
        ("NY", 3, 100, None, None, None, None, "New York", 0),
        ("NY", 5, 300, 600, None, 200, None, "New York", 1),
        ("WA", 1, 50, None, None, None, None, "Washington", -2),
        ("WA", 2, 0, 100, None, None, None, "Washington", -1),
        ("WA", 3, 120, 200, 100, None, None, "Washington", 0),
        ("WA", 5, 180, 400, 200, 60, None, "Washington", 1),
    ]


def test_case_sheets(published):
    cases_df = published["clean_data"]
    assert sorted_rows(case_sheets.confirmed_total(cases_df)) == [(LAST_DAY, 233)]
    assert sorted_rows(case_sheets.death_total(cases_df)) == [
        (LAST_DAY, 10, "Washington")
    ]
    assert sorted_rows(case_sheets.recovered_total(cases_df)) == [(LAST_DAY, None)]
    assert [
        delta for _, delta in sorted_rows(case_sheets.confirmed_daily_new(cases_df))
    ] == [0, 44, 92, 66]
    growth_rows = sorted_rows(
        case_sheets.growth_trend(cases_df, start=date(2020, 1, 23))
    )
    assert [row[1:] for row in growth_rows] == [
        (None, None),
        (92 / 44, True),
        (66 / 92, False),
    ]
    assert sorted_rows(case_sheets.build_leaderboard(cases_df, "var")) == [
        (1, "Georgia", 160),
        (2, "Washington", 70),
        (3, "Washington, D.C.", 3),
    ]
    assert sorted_rows(
        case_sheets.build_leaderboard(cases_df, "new_cases_t0", n=2)
    ) == [
        (1, "Georgia", 60),
        (2, "Washington", 5),
    ]
    countries_df = (
        case_sheets.aligned_growth(published["days_since"]).select("country").distinct()
    )
    assert sorted_rows(countries_df) == [("China",), ("Korea, South",), ("US",)]


def test_case_sheets_with_custom_filters(spark, published):
    cases_df = published["clean_data"]
    washington_df = spark.createDataFrame([("Washington",)] * 2, "final_state string")
    assert (
        case_sheets.confirmed_total(cases_df, selection=washington_df).first()["var"]
        == 70
    )
    assert (
        case_sheets.confirmed_total(cases_df, selection=washington_df.limit(0)).first()[
            "var"
        ]
        == 233
    )
    assert case_sheets.confirmed_total(cases_df, country="China").first()["var"] == 290
    assert case_sheets.confirmed_total(cases_df, country=None).first()["var"] == 657
    assert (
        case_sheets.confirmed_total(cases_df, as_of=date(2020, 1, 23)).first()["var"]
        == 75
    )


def test_only_area_map_ignores_later_dates_from_other_metrics(published):
    cases_df = published["clean_data"].filter(
        "var_name = 'death' OR date < '2020-01-25'"
    )
    assert sorted_rows(case_sheets.confirmed_total(cases_df)) == [(LAST_DAY, None)]
    assert sorted_rows(case_sheets.area_map(cases_df).select("final_state", "var")) == [
        ("Georgia", 100),
        ("Washington", 65),
        ("Washington, D.C.", 2),
    ]


def test_state_sheets(spark, published):
    states_df = published["states_daily_tests"]
    assert sorted_rows(state_sheets.get_latest_total(states_df, "positive")) == [
        (date(2020, 3, 5), 480)
    ]
    assert sorted_rows(state_sheets.top_testing(states_df)) == [
        (1, "NY", 600, 0.3),
        (2, "WA", 400, 0.2),
    ]
    centroids_df = area_centroids(published["clean_data"])
    assert sorted_rows(state_sheets.positivity_map(states_df, centroids_df)) == [
        ("NY", "New York", 300, 0.3, 5, None, None),
        ("WA", "Washington", 180, 0.2, 4, 47, -121),
    ]
    guam_df = spark.createDataFrame([(None, "GU")], "full_state string, state string")
    assert sorted_rows(state_sheets.get_latest_total(states_df, "total", guam_df)) == [
        (date(2020, 3, 5), None)
    ]
    assert sorted_rows(state_sheets.positivity_trend(states_df, guam_df)) == [
        (date(2020, 3, 3), 0.15, None)
    ]


def test_case_report_matches_individual_sheets_for_selection(spark, published):
    cases_df = published["clean_data"]
    selections_df = spark.createDataFrame(
        [(7, "Washington")], "selection_id long, final_state string"
    )
    sheets_df = (
        reports.case_report(cases_df, selections_df)["sheets"]
        .filter("selection_id = 7")
        .cache()
    )

    def collect_sheet(name, *columns):
        return sorted_rows(
            sheets_df.filter(col("sheet") == name).select(*columns, "value")
        )

    assert collect_sheet("confirmed_total") == [(70,)]
    assert collect_sheet("death_trend", "date") == sorted_rows(
        case_sheets.trend(cases_df, "death", "US", selections_df)
    )
    leaderboard_df = case_sheets.build_leaderboard(
        cases_df, "new_cases_t0", "US", selections_df
    )
    assert collect_sheet("top_new", "position", "final_state") == sorted_rows(
        leaderboard_df
    )
