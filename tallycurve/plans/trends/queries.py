"""Entry points for growth and curve similarity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycurve.model import CONFIRMED, DEATHS, GROWTH_START, HOME_COUNTRY
from tallycurve.plans.published.cases import area_cells, area_totals, series_days_since
from tallycurve.plans.published.testing import (
    deduplicate_state_days,
    with_daily_metrics,
)
from tallycurve.plans.trends import curves, growth, outcomes
from tallycurve.runtime import get_job_folder
from tallycurve.sources.tables import read_feeds, read_table, sink_parquet


def area_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new confirmed cases and growth factors for every reporting area worldwide."""
    feed = read_feeds(spark, data_dir, CONFIRMED).since(GROWTH_START)
    return growth.area_growth(
        area_cells(feed, read_table(spark, data_dir, "state_codes"))
    )


def growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more days in which an area's growth factor stayed above 1."""
    feed = read_feeds(spark, data_dir, CONFIRMED).since(GROWTH_START)
    daily_growth = growth.area_growth(
        area_cells(feed, read_table(spark, data_dir, "state_codes"))
    )
    return growth.growth_streaks(daily_growth, as_of=feed.latest_date())


def daily_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top areas by total and by new cases per date, with their previous-day rank."""
    feed = read_feeds(spark, data_dir, CONFIRMED).in_country(HOME_COUNTRY)
    return growth.daily_leaderboards(
        area_cells(feed, read_table(spark, data_dir, "state_codes"))
    )


def aligned_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting area's cases and deaths, aligned on reaching 100 confirmed cases."""
    feeds = read_feeds(spark, data_dir, CONFIRMED, DEATHS)
    return growth.aligned_areas(
        area_totals(feeds, read_table(spark, data_dir, "state_codes"))
    )


def approx_aligned_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of confirmed cases across places, aligned on reaching 100 cases."""
    return growth.compute_aligned_quantiles(
        read_feeds(spark, data_dir, CONFIRMED).series()
    )


def rolling_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's seven-day mean of new confirmed cases and week-on-week growth."""
    return growth.rolling_new_cases(read_feeds(spark, data_dir, CONFIRMED).cells())


def active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's daily active cases and fatality ratio, from metrics matched by place."""
    state_codes = read_table(spark, data_dir, "state_codes")
    return outcomes.compute_active_cases(
        read_feeds(spark, data_dir).series(), state_codes
    )


def aligned_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's growth in positives and tests, aligned on reaching 100 positives."""
    records = deduplicate_state_days(read_table(spark, data_dir, "test_feed"))
    return growth.compute_aligned_testing(with_daily_metrics(records))


def weekly_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's weekly and cumulative test positivity rates."""
    records = deduplicate_state_days(read_table(spark, data_dir, "test_feed"))
    return growth.weekly_positivity(with_daily_metrics(records))


def doubling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's confirmed-case doubling time in days."""
    return growth.doubling_times(_load_confirmed_totals(spark, data_dir))


def similar_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, return the five countries with the most similar aligned curves."""
    return curves.find_similar_curves(_load_confirmed_totals(spark, data_dir))


def curve_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group countries into five clusters by their first two aligned weeks; write the centroids."""
    assignments, centroids = curves.cluster_curves(
        _load_confirmed_totals(spark, data_dir)
    )
    sink_parquet(centroids, get_job_folder(spark, output_dir, "cluster_centres"))
    return assignments


def _load_confirmed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feeds(spark, data_dir, CONFIRMED)
    return series_days_since(feed.series(), feed.length)
