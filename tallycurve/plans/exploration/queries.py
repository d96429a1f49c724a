"""Entry points for exploring the case table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycurve.model import CONFIRMED, SERIES_KEYS
from tallycurve.operators import packed
from tallycurve.operators.geo import resolve_areas
from tallycurve.plans.exploration import selections, snapshots
from tallycurve.plans.published.cases import (
    area_cells,
    compute_series_centroids,
    series_days_since,
)
from tallycurve.plans.published.testing import deduplicate_state_days
from tallycurve.plans.revisions.case_store import FeedCells
from tallycurve.plans.revisions.updates import get_latest_updates_on_last_date
from tallycurve.sources.tables import read_feeds, read_table
from tallycurve.sources.wide_feeds import CaseFeeds


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean coordinates per area: by state in the home country, by country elsewhere."""
    return compute_series_centroids(read_feeds(spark, data_dir).series())


def place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places in each feed with their reporting area and map coordinates."""
    state_codes = read_table(spark, data_dir, "state_codes")
    return selections.build_place_directory(
        read_feeds(spark, data_dir).series(), state_codes
    )


def measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each area's latest measures into name-value pairs."""
    feeds, latest_date = _read_latest_feeds(spark, data_dir)
    state_codes = read_table(spark, data_dir, "state_codes")
    return snapshots.unpivot_latest_measures(
        area_cells(feeds, state_codes), latest_date
    )


def cross_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case rows that match any saved map selection."""
    area_selections = read_table(spark, data_dir, "area_selections")
    return selections.get_selected_rows(
        _load_area_series(spark, data_dir), area_selections
    )


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values available for each dashboard filter, given the other filters."""
    area_selections = read_table(spark, data_dir, "area_selections")
    return selections.filter_choices(
        _load_area_series(spark, data_dir), area_selections
    )


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows below and at or above 100 per series, showing where a decrease shifts day zero."""
    counts_df = packed.threshold_counts(read_feeds(spark, data_dir).series())
    return counts_df.select(
        *SERIES_KEYS, "rows_below", "rows_reached", "first_reached", "day_zero"
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per date in each of the three published tables."""
    feeds = read_feeds(spark, data_dir)
    return selections.count_records_by_date(
        {
            "clean_data": feeds.cells(),
            "days_since": series_days_since(feeds.series(), feeds.length),
            "states_daily_tests": deduplicate_state_days(
                read_table(spark, data_dir, "test_feed")
            ),
        }
    )


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest totals at the area, country and world levels."""
    feeds, latest_date = _read_latest_feeds(spark, data_dir)
    return snapshots.roll_up_latest_totals(
        area_cells(feeds, read_table(spark, data_dir, "state_codes")), latest_date
    )


def latest_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each country and metric on its own latest date, after applying updates."""
    # Each group's latest date is its last date in either the feed or the update log.
    feeds = read_feeds(spark, data_dir).last_dates()
    update_log = read_table(spark, data_dir, "case_updates")
    updates = get_latest_updates_on_last_date(update_log, snapshots.CONTEXT_KEYS)
    merged_df = FeedCells(feeds.series(), feeds.latest_date()).overlaid(updates)
    return snapshots.get_latest_per_context(merged_df)


def place_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all places globally by their latest count, per metric."""
    feeds, latest_date = _read_latest_feeds(spark, data_dir)
    return snapshots.place_positions(feeds.cells(), latest_date)


def top_places_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top places by daily change on the latest date, per country and metric."""
    feeds, latest_date = _read_latest_feeds(spark, data_dir)
    return snapshots.top_places_per_country(feeds.cells(), latest_date)


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case dashboard's headline metrics for every country."""
    feeds = read_feeds(spark, data_dir)
    latest_date = feeds.latest_date()
    confirmed_feed = feeds.only(CONFIRMED)
    days_since_df = series_days_since(confirmed_feed.series(), confirmed_feed.length)
    return snapshots.build_country_scorecard(
        feeds.since(latest_date).cells(), days_since_df, latest_date
    )


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest confirmed cases into map grid cells at three zoom levels."""
    feed, latest_date = _read_latest_feeds(spark, data_dir, CONFIRMED)
    return snapshots.build_map_grid(feed.cells(), latest_date)


def outbreak_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with rising counts into zones, regardless of borders."""
    feed, latest_date = _read_latest_feeds(spark, data_dir, CONFIRMED)
    return snapshots.find_outbreak_zones(feed.cells(), latest_date)


def _read_latest_feeds(
    spark: SparkSession, data_dir: str, *metrics: str
) -> tuple[CaseFeeds, date | None]:
    """Return the feeds filtered to their latest date, and that date."""
    feeds = read_feeds(spark, data_dir, *metrics)
    latest_date = feeds.latest_date()
    return feeds.since(latest_date), latest_date


def _load_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    state_codes = read_table(spark, data_dir, "state_codes")
    return resolve_areas(read_feeds(spark, data_dir).series(), state_codes)
