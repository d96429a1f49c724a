"""Growth over time for every place, area, state and country."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    date_add,
    lit,
    log10,
    log2,
    max_by,
    struct,
    try_divide,
    when,
)

from tallycurve.functions.dates import week_start
from tallycurve.functions.measures import growth_rate, sum_where
from tallycurve.model import (
    AREA_KEYS,
    CONFIRMED,
    DEATHS,
    GROWTH_START,
    PLACE_KEYS,
    THRESHOLD,
    TOP_AREAS,
)
from tallycurve.operators import filters, packed, series
from tallycurve.operators.aggregates import percentiles
from tallycurve.operators.joins import broadcast_if_small, null_safe_join, shuffled
from tallycurve.operators.ranking import order_by_measure, top_n
from tallycurve.runtime import materialize

WEEK = 7


def area_growth(cases: DataFrame, start_date: date = GROWTH_START) -> DataFrame:
    """Compute new confirmed cases and their growth factor per area and date."""
    confirmed = filters.filter_date_from(
        filters.filter_metric(cases, CONFIRMED), start_date
    )
    return confirmed.groupBy(*AREA_KEYS, "date").agg(
        F.sum("new_cases_t0").alias("new_cases_t0"),
        F.sum("new_cases_t1").alias("new_cases_t1"),
        growth_rate().alias("growth_rate"),
        (growth_rate() > 1).alias("above_one"),
    )


def growth_streaks(
    daily_growth: DataFrame, as_of: date | None = None, min_days: int = 3
) -> DataFrame:
    """Find streaks in :func:`area_growth` output where an area's growth factor stayed above 1."""
    new_cases = F.sum("new_cases_t0").alias("new_cases")
    streaks = series.find_streaks(daily_growth, AREA_KEYS, col("above_one"), new_cases)
    is_ongoing = col("end_date") == filters.latest_date(daily_growth, as_of)
    return streaks.filter(col("days") >= min_days).withColumn("ongoing", is_ongoing)


def daily_leaderboards(cases: DataFrame, n: int = TOP_AREAS) -> DataFrame:
    """Rank the top ``n`` areas by total and by new cases per date, with their previous-day rank.

    The previous rank can be far outside the top ``n``. It is computed by counting the areas ranked
    at or above the leader on that day, which avoids sorting all the areas.
    """
    board_keys = ["board", "date"]
    scores = materialize(
        filters.filter_metric(filters.filter_country(cases), CONFIRMED)
        .groupBy("date", "final_state")
        .agg(F.sum("var").alias("top_overall"), F.sum("new_cases_t0").alias("top_new"))
    ).unpivot(["date", "final_state"], ["top_overall", "top_new"], "board", "value")
    leaders = top_n(scores, order_by_measure("value", "final_state"), n, board_keys)

    value, area = col("value"), col("final_state")
    sort_key = struct(value.isNull(), -value, area.isNull(), area).alias("standing")
    previous_day = scores.select(
        "board", date_add("date", 1).alias("date"), area, sort_key
    )

    leader_standings = null_safe_join(
        previous_day,
        broadcast_if_small(leaders),
        [*board_keys, "final_state"],
        "left_semi",
    )
    cutoffs = broadcast_if_small(leader_standings.withColumnRenamed("standing", "mark"))
    area_pairs = previous_day.drop("final_state").join(cutoffs, board_keys)
    previous_ranks = (
        area_pairs.filter(col("standing") <= col("mark"))
        .groupBy(*board_keys, "final_state")
        .agg(count("*").alias("previous_position"))
    )
    ranked = leaders.withColumn("position", col("position").cast("bigint"))
    return null_safe_join(ranked, previous_ranks, [*board_keys, "final_state"], "left")


def aligned_areas(area_totals: DataFrame) -> DataFrame:
    """Align each area's confirmed cases and deaths on the day it reached 100 confirmed cases.

    ``area_totals`` holds one packed series per metric and area.
    """
    deaths = filters.filter_metric(area_totals, DEATHS).select(
        *AREA_KEYS,
        col("dates").alias("death_dates"),
        col("counts").alias("death_counts"),
    )
    areas = null_safe_join(
        filters.filter_metric(area_totals, CONFIRMED),
        shuffled(deaths),
        AREA_KEYS,
        "left",
    )
    return filters.filter_day_window(packed.unpack_aligned(areas)).select(
        *AREA_KEYS,
        "days_since_100",
        "date",
        coalesce("var", lit(0)).alias("confirmed"),
        log10("var").alias("log_confirmed"),
        packed.get_count_on_date(col("date"), "death_dates", "death_counts").alias(
            "deaths"
        ),
    )


def compute_aligned_quantiles(confirmed_series: DataFrame) -> DataFrame:
    """Compute p10, p50 and p90 counts per aligned day, over the packed series that reach 100."""
    eligible_series = confirmed_series.filter(array_max("counts") >= THRESHOLD)
    aligned = filters.filter_day_window(packed.unpack_aligned(eligible_series)).dropna(
        subset="var"
    )
    return percentiles(aligned, ["days_since_100"], "var", (10, 50, 90), "places")


def rolling_new_cases(cases: DataFrame) -> DataFrame:
    """Compute each place's seven-day rolling mean of new confirmed cases and week-on-week growth.

    Weekly totals are differences of running sums, as Spark recomputes a sliding frame for each row.
    """
    windows = (
        series.date_range_window(PLACE_KEYS, None, -weeks * WEEK) for weeks in range(3)
    )
    current, week_ago, two_weeks_ago = (
        coalesce(F.sum("new_cases_t0").over(window), lit(0)) for window in windows
    )
    return filters.filter_metric(cases, CONFIRMED).select(
        *PLACE_KEYS,
        "date",
        ((current - week_ago) / WEEK).alias("mean_7"),
        try_divide(current - week_ago, week_ago - two_weeks_ago).alias("week_growth"),
    )


def doubling_times(days_since: DataFrame) -> DataFrame:
    """Compute each country's confirmed-case doubling time in days from its past week's growth."""
    week_ago = F.max("var").over(
        series.date_range_window(["country", "var_name"], -WEEK, -WEEK)
    )
    current = col("var")
    previous = col("var_week_ago")
    doubling_days = when(
        current > previous, try_divide(lit(WEEK), log2(current / previous))
    )
    return (
        filters.filter_metric(days_since, CONFIRMED)
        .withColumn("var_week_ago", week_ago)
        .filter(previous >= THRESHOLD)
        .select(
            "country",
            "date",
            "days_since_100",
            current,
            previous,
            doubling_days.alias("doubling_days"),
        )
    )


def compute_aligned_testing(tests: DataFrame) -> DataFrame:
    """Compute each state's test counts and growth around the day it reached 100 positives.

    Positives that grow faster than tests point to more spread, not just to more testing.
    """
    return filters.filter_day_window(tests).select(
        "state",
        "days_since_100",
        "date",
        "positive",
        "total",
        try_divide("positive", "total").alias("positivity"),
        try_divide("daily_new_positive", "daily_new_positive_t1").alias(
            "positive_growth"
        ),
        try_divide("daily_new_tst_rcrd", "daily_new_tst_rcrd_t1").alias("test_growth"),
    )


def weekly_positivity(tests: DataFrame) -> DataFrame:
    """Compute each state's weekly and cumulative test positivity rates."""
    has_both_counts = (
        col("daily_new_tst_rcrd").isNotNull() & col("daily_new_positive").isNotNull()
    )
    new_tests = sum_where(has_both_counts, "daily_new_tst_rcrd")
    new_positive = sum_where(has_both_counts, "daily_new_positive")
    return tests.groupBy("state", week_start(col("date")).alias("week_start")).agg(
        new_tests.alias("new_tests"),
        new_positive.alias("new_positive"),
        when(new_tests > 0, new_positive / new_tests).alias("week_positivity"),
        max_by(try_divide("positive", "total"), "date").alias("positivity"),
    )
