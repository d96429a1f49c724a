"""Entry points for the data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycurve.model import CONFIRMED, HOME_COUNTRY, PLACE_KEYS
from tallycurve.plans.published.cases import area_cells
from tallycurve.plans.published.testing import (
    deduplicate_state_days,
    states_daily_tests,
)
from tallycurve.plans.quality import cases, codes_in_use, testing
from tallycurve.sources.tables import read_feeds, read_table


def feed_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that are missing from a feed or report more deaths and recoveries than cases."""
    return cases.check_feed_consistency(read_feeds(spark, data_dir).series())


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells where a place's duplicate feed rows conflict, with the count that was kept."""
    return cases.find_feed_conflicts(read_feeds(spark, data_dir).unmerged())


def run_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily country totals affected by switching from cross-series to per-series deltas."""
    return cases.run_on_drift(read_feeds(spark, data_dir).series())


def unresolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find US place labels that resolve to no known state, with their confirmed case counts."""
    feeds = read_feeds(spark, data_dir)
    codes = read_table(spark, data_dir, "state_codes")
    latest_cells = area_cells(feeds.in_country(HOME_COUNTRY).last_dates(), codes)
    return cases.find_unresolved_labels(latest_cells, codes, as_of=feeds.latest_date())


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure double counting where a US state reports at both state and county level."""
    feeds = read_feeds(spark, data_dir).in_country(HOME_COUNTRY)
    return cases.audit_double_counts(
        area_cells(feeds, read_table(spark, data_dir, "state_codes"))
    )


def net_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily US totals net of double counting between states and their counties."""
    feeds = read_feeds(spark, data_dir).in_country(HOME_COUNTRY)
    return cases.net_trend(
        area_cells(feeds, read_table(spark, data_dir, "state_codes"))
    )


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative counts that are lower than an earlier count in the same series."""
    return cases.downward_revisions(read_feeds(spark, data_dir).series())


def monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's confirmed series with its isotonic (non-decreasing) fit."""
    series = read_feeds(spark, data_dir, CONFIRMED).series()
    return cases.monotone_repair(series.select(*PLACE_KEYS, "dates", "counts"))


def test_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw test rows that violate each validation rule, per state."""
    feed = read_table(spark, data_dir, "test_feed")
    return testing.count_rule_violations(
        feed, read_table(spark, data_dir, "state_codes")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's missing dates in the test feed and flag states that stopped reporting."""
    return testing.reporting_gaps(
        deduplicate_state_days(read_table(spark, data_dir, "test_feed"))
    )


def cases_vs_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each US state's confirmed cases with its positive tests by date."""
    codes = read_table(spark, data_dir, "state_codes")
    feed = read_feeds(spark, data_dir, CONFIRMED).in_country(HOME_COUNTRY)
    tests = states_daily_tests(
        deduplicate_state_days(read_table(spark, data_dir, "test_feed")), codes
    )
    return testing.reconcile_cases_with_tests(area_cells(feed, codes), tests)


def state_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state code lookup with usage counts, including unused and unknown codes."""
    return codes_in_use.state_code_lookup(
        read_table(spark, data_dir, "state_codes"),
        read_feeds(spark, data_dir).unmerged(),
        deduplicate_state_days(read_table(spark, data_dir, "test_feed")),
    )
