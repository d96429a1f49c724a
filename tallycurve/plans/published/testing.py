"""The table of diagnostic tests per state and day, ``states_daily_tests``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallycurve.functions.dates import COMPACT_DATE, try_parse_date
from tallycurve.functions.text import strip_text
from tallycurve.model import (
    STATE_DAY_KEYS,
    STATES_DAILY_TESTS_SCHEMA,
    TEST_COUNTS,
    THRESHOLD,
)
from tallycurve.operators.aggregates import max_row_per_key
from tallycurve.operators.filters import filter_mask
from tallycurve.operators.joins import lookup_code
from tallycurve.operators.reshape import move_keys_first, with_columns_evaluated_once
from tallycurve.operators.series import (
    add_days_since_threshold,
    add_previous_deltas,
    add_deltas,
)


def parse_feed_date() -> Column:
    """Parse the feed's ``date``, returning null unless it is a valid eight-digit yyyyMMdd date."""
    return try_parse_date(col("date").cast("string"), [COMPACT_DATE])


def has_state() -> Column:
    """Return whether ``state`` is neither null nor empty."""
    return col("state").isNotNull() & (col("state") != "")


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the raw feed rows with a missing state or invalid date, tagged with a ``reason``."""
    rejected = filter_mask(
        feed, has_state() & parse_feed_date().isNotNull(), keep=False
    )
    return rejected.withColumn(
        "reason", when(has_state(), "bad_date").otherwise("no_state")
    )


def get_latest_feed_date(feed: DataFrame) -> date | None:
    """Return the test table's latest date without building the table."""
    raw_dates = feed.filter(has_state()).select("date").distinct()
    return raw_dates.agg(F.max(parse_feed_date())).first()[0]


def filter_feed_by_date(feed: DataFrame, day: date | None) -> DataFrame:
    """Filter the feed to one date, using a predicate that can be pushed down to the scan."""
    return feed.filter(col("date") == (day and day.strftime("%Y%m%d")))


def deduplicate_state_days(feed: DataFrame) -> DataFrame:
    """Keep the last-checked record per raw state value and date, breaking ties by highest counts.

    Duplicates are removed by an aggregation before any window runs, so even a heavily skewed state
    contributes at most one row per day.
    """
    parsed = with_columns_evaluated_once(
        feed.filter(has_state()), day=parse_feed_date()
    ).dropna(subset="day")
    valid_rows = parsed.withColumn("date", col("day")).drop("day")
    return max_row_per_key(valid_rows, STATE_DAY_KEYS, ["date_checked", *TEST_COUNTS])


def with_daily_metrics(records: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Add the deltas in tests and positives, their lagged values, and days since the threshold.

    A null ``positive`` is filled with 0 only after the deltas are computed, so the adjacent deltas
    are null rather than a spurious drop and spike.
    """
    delta_columns = {"daily_new_tst_rcrd": "total", "daily_new_positive": "positive"}
    df = add_deltas(records, ["state"], delta_columns)
    df = add_previous_deltas(
        df, ["state"], {f"{name}_t1": name for name in delta_columns}
    )
    return add_days_since_threshold(df, ["state"], "positive", threshold).fillna(
        0, ["positive"]
    )


def with_state_names(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``full_state`` by looking up the stripped code in ``state``."""
    return lookup_code(df, strip_text(col("state")), codes, "full_state")


def states_daily_tests(
    records: DataFrame, codes: DataFrame, threshold: int = THRESHOLD
) -> DataFrame:
    """Build the test table from :func:`deduplicate_state_days` output, keeping extra columns."""
    enriched = with_state_names(with_daily_metrics(records, threshold), codes)
    return move_keys_first(enriched, STATES_DAILY_TESTS_SCHEMA.names)
