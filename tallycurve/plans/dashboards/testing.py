"""Testing dashboard sheets, each computed from the test table.

``selection`` is a table of (``full_state``, ``state``) pairs selected on the map. The latest date
comes from the unfiltered table, or ``as_of``; states missing that date are not forward-filled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tallycurve.functions.measures import positivity
from tallycurve.functions.numbers import equal_width_bin
from tallycurve.model import HOME_COUNTRY, POSITIVITY_RANGE, TOP_STATES
from tallycurve.operators.aggregates import sum_by
from tallycurve.operators.filters import cross_filter, latest_date, latest_snapshot
from tallycurve.operators.joins import null_safe_join
from tallycurve.operators.ranking import order_by_measure, top_n

SELECTION_KEYS = ("full_state", "state")


def aggregate_test_metrics(tests: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the new test count and positivity rate by ``group_cols``."""
    return tests.groupBy(*group_cols).agg(
        F.sum("daily_new_tst_rcrd").alias("daily_new_tst_rcrd"),
        positivity().alias("positivity"),
    )


def positivity_trend(tests: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Return the cumulative positivity rate and new test count per date."""
    daily_df = aggregate_test_metrics(
        cross_filter(tests, selection, SELECTION_KEYS), ["date"]
    )
    return daily_df.select("date", "positivity", "daily_new_tst_rcrd")


def top_testing(
    tests: DataFrame,
    selection: DataFrame | None = None,
    as_of: date | None = None,
    n: int = TOP_STATES,
) -> DataFrame:
    """Return the top ``n`` states by new tests on the latest date, with their positivity rates."""
    state_metrics = aggregate_test_metrics(
        cross_filter(latest_snapshot(tests, as_of), selection, SELECTION_KEYS),
        ["state"],
    )
    return top_n(state_metrics, order_by_measure("daily_new_tst_rcrd", "state"), n)


def get_latest_total(
    tests: DataFrame,
    column: str,
    selection: DataFrame | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row with the latest date and the sum of ``column`` on that date."""
    total_df = sum_by(
        cross_filter(latest_snapshot(tests, as_of), selection, SELECTION_KEYS),
        [],
        [column],
    )
    return total_df.select(latest_date(tests, as_of).alias("date"), column)


def positivity_map(
    tests: DataFrame,
    centroids: DataFrame,
    as_of: date | None = None,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return each state's latest positivity rate, its bin (1 to 5) and the state's centroid."""
    positivity_rate = try_divide("positive", "total")
    state_metrics = latest_snapshot(tests, as_of).select(
        "state",
        "full_state",
        "positive",
        positivity_rate.alias("positivity"),
        equal_width_bin(positivity_rate, *POSITIVITY_RANGE).alias("positivity_class"),
    )
    state_centroids = centroids.filter(col("country_join") == home_country).select(
        col("final_state").alias("full_state"), "state_lat", "state_long"
    )
    return null_safe_join(state_metrics, state_centroids, ["full_state"], "left")
