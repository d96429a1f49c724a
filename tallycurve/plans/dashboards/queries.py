"""Entry points for the dashboard sheets, for a single ``country`` with no selection applied.

Each query reads only the metrics, country and dates that its sheet needs from the feeds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycurve.model import (
    CONFIRMED,
    DAILY_NEW_START,
    DEATHS,
    GROWTH_START,
    HOME_COUNTRY,
    METRICS,
    RECOVERED,
)
from tallycurve.plans.dashboards import cases, reports, testing, workbook
from tallycurve.plans.published import queries as published
from tallycurve.plans.published import testing as test_table
from tallycurve.plans.published.cases import (
    area_cells,
    clean_data,
    compute_series_centroids,
    series_days_since,
)
from tallycurve.runtime import get_job_folder
from tallycurve.sources.tables import read_feeds, read_table
from tallycurve.sources.wide_feeds import CaseFeeds


def confirmed_total(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return total confirmed cases as of the latest date."""
    feed, latest_date = _read_latest_feed(spark, data_dir, country, CONFIRMED)
    return cases.confirmed_total(feed.cells(), country, as_of=latest_date)


def death_total(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return total deaths as of the latest date, with the area they belong to."""
    feed, latest_date = _read_latest_feed(spark, data_dir, country, DEATHS)
    cases_df = area_cells(feed, read_table(spark, data_dir, "state_codes"))
    return cases.death_total(cases_df, country, as_of=latest_date)


def recovered_total(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return total recoveries as of the latest date."""
    feed, latest_date = _read_latest_feed(spark, data_dir, country, RECOVERED)
    return cases.recovered_total(feed.cells(), country, as_of=latest_date)


def confirmed_trend(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return cumulative confirmed cases per date, plus a 14-day forecast with 99% intervals."""
    feed = _read_country_feeds(spark, data_dir, country, CONFIRMED)
    return cases.trend(feed.cells(), CONFIRMED, country, forecast=True)


def death_trend(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return cumulative deaths per date."""
    return cases.trend(
        _read_country_feeds(spark, data_dir, country, DEATHS).cells(), DEATHS, country
    )


def recovered_trend(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return cumulative recoveries per date."""
    return cases.trend(
        _read_country_feeds(spark, data_dir, country, RECOVERED).cells(),
        RECOVERED,
        country,
    )


def confirmed_daily_new(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return daily new confirmed cases."""
    return cases.confirmed_daily_new(
        _read_country_feeds(spark, data_dir, country, CONFIRMED).cells(), country
    )


def confirmed_daily_new_forecast(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return daily new confirmed cases, excluding the incomplete last day, plus a forecast."""
    feed = _read_country_feeds(spark, data_dir, country, CONFIRMED)
    return cases.confirmed_daily_new(feed.cells(), country, forecast=True)


def growth_trend(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the daily growth factor of new confirmed cases and whether it exceeds 1."""
    feed = _read_country_feeds(spark, data_dir, country, CONFIRMED).since(GROWTH_START)
    return cases.growth_trend(feed.cells(), country)


def area_map(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return map markers with each area's centroid, latest confirmed cases and daily changes."""
    feeds = _read_country_feeds(spark, data_dir, country)
    latest_feed = feeds.only(CONFIRMED).last_dates()
    state_codes = read_table(spark, data_dir, "state_codes")
    cases_df = clean_data(
        latest_feed.series(),
        state_codes,
        centroids=compute_series_centroids(feeds.series()),
    )
    return cases.area_map(cases_df, country, as_of=latest_feed.latest_date())


def top_new(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the top areas by new confirmed cases on the latest date."""
    feed, latest_date = _read_latest_feed(spark, data_dir, country, CONFIRMED)
    cases_df = area_cells(feed, read_table(spark, data_dir, "state_codes"))
    return cases.build_leaderboard(cases_df, "new_cases_t0", country, as_of=latest_date)


def top_overall(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the top areas by cumulative confirmed cases on the latest date."""
    feed, latest_date = _read_latest_feed(spark, data_dir, country, CONFIRMED)
    cases_df = area_cells(feed, read_table(spark, data_dir, "state_codes"))
    return cases.build_leaderboard(cases_df, "var", country, as_of=latest_date)


def all_metrics_daily_new(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the combined daily change in confirmed cases, deaths and recoveries."""
    feeds = _read_country_feeds(spark, data_dir, country).since(DAILY_NEW_START)
    return cases.all_metrics_daily_new(feeds.cells(), country)


def all_metrics_trend(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the combined total of confirmed cases, deaths and recoveries per date."""
    return cases.all_metrics_trend(
        _read_country_feeds(spark, data_dir, country).cells(), country
    )


def all_rows_total(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Sum the counts across all dates and metrics as a control total."""
    return cases.all_rows_total(
        _read_country_feeds(spark, data_dir, country).cells(), country
    )


def aligned_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-scale confirmed totals for the watched countries by days since 100 cases."""
    watched_countries = read_table(spark, data_dir, "watched_countries")
    feed = read_feeds(spark, data_dir, CONFIRMED).in_countries(watched_countries)
    return cases.aligned_growth(
        series_days_since(feed.series(), feed.length), watched_countries
    )


def positivity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positivity rate and new test count per date across all states."""
    return testing.positivity_trend(_load_tests(spark, data_dir))


def top_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top states by new tests on the latest date."""
    latest_date = test_table.get_latest_feed_date(
        read_table(spark, data_dir, "test_feed")
    )
    return testing.top_testing(_load_tests(spark, data_dir), as_of=latest_date)


def positive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total positive tests as of the latest date."""
    tests, latest_date = _load_latest_tests(spark, data_dir)
    return testing.get_latest_total(tests, "positive", as_of=latest_date)


def tested_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tests taken as of the latest date."""
    tests, latest_date = _load_latest_tests(spark, data_dir)
    return testing.get_latest_total(tests, "total", as_of=latest_date)


def positivity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers with each state's centroid, latest positivity rate and bin (1 to 5)."""
    tests, latest_date = _load_latest_tests(spark, data_dir)
    enriched_df = test_table.with_state_names(
        tests, read_table(spark, data_dir, "state_codes")
    )
    return testing.positivity_map(
        enriched_df, _load_state_centroids(spark, data_dir), latest_date
    )


def case_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Write the case dashboard's sheets for the unfiltered view and every saved selection."""
    feeds = read_feeds(spark, data_dir)
    state_codes = read_table(spark, data_dir, "state_codes")
    cases_df = clean_data(feeds.in_country(country).series(), state_codes)
    selections = read_table(spark, data_dir, "area_selections")
    report = reports.case_report(
        cases_df, selections, country, _get_latest_dates(feeds)
    )
    return reports.write_report(
        report, get_job_folder(spark, output_dir, "case_report")
    )


def country_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the case dashboard's sheets, map and forecast for every country."""
    feeds = read_feeds(spark, data_dir)
    cases_df = clean_data(feeds.series(), read_table(spark, data_dir, "state_codes"))
    report = reports.country_reports(cases_df, _get_latest_dates(feeds))
    return reports.write_report(
        report, get_job_folder(spark, output_dir, "country_reports")
    )


def testing_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the testing dashboard's sheets for the unfiltered view and every saved selection."""
    state_codes = read_table(spark, data_dir, "state_codes")
    report = reports.testing_report(
        test_table.with_state_names(_load_tests(spark, data_dir), state_codes),
        read_table(spark, data_dir, "state_selections"),
        _load_state_centroids(spark, data_dir),
    )
    return reports.write_report(
        report, get_job_folder(spark, output_dir, "testing_report")
    )


def publish_workbook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Refresh the tables and write all 20 sheets, merging each map's saved selections into one."""
    job_dir = get_job_folder(spark, output_dir, "workbook")
    summary = published.full_refresh(spark, data_dir, job_dir)
    return workbook.write_sheets(
        spark, job_dir, workbook.Settings.saved(spark, data_dir, country), summary
    )


def _read_country_feeds(
    spark: SparkSession, data_dir: str, country: str, *metrics: str
) -> CaseFeeds:
    return read_feeds(spark, data_dir, *metrics).in_country(country)


def _read_latest_feed(
    spark: SparkSession, data_dir: str, country: str, metric: str
) -> tuple[CaseFeeds, date | None]:
    """Return a country's feed for one metric on the latest date across all feeds, and that date."""
    feeds = read_feeds(spark, data_dir)
    latest_date = feeds.latest_date()
    return feeds.only(metric).in_country(country).since(latest_date), latest_date


def _get_latest_dates(feeds: CaseFeeds) -> dict[str, date]:
    return {
        metric: latest_date
        for metric in METRICS
        if (latest_date := feeds.only(metric).latest_date())
    }


def _load_state_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_series_centroids(
        _read_country_feeds(spark, data_dir, HOME_COUNTRY).series()
    )


def _load_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "test_feed")
    return test_table.with_daily_metrics(test_table.deduplicate_state_days(feed))


def _load_latest_tests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, date | None]:
    """Return state counts, without daily changes, on the test feed's latest date, and that date."""
    feed = read_table(spark, data_dir, "test_feed")
    latest_date = test_table.get_latest_feed_date(feed)
    return (
        test_table.deduplicate_state_days(
            test_table.filter_feed_by_date(feed, latest_date)
        ).fillna(0, "positive"),
        latest_date,
    )
