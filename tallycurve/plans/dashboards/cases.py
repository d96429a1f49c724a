"""Case dashboard sheets, each computed from the long-format case table.

``country`` is the filter shared by all sheets. ``selection`` is a table of areas (``final_state``)
selected on the map. The latest date always comes from the unfiltered table; pass it as ``as_of`` if
it is known, or to view the dashboard as of another date. Sums include both county and state rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallycurve import model
from tallycurve.functions.measures import growth_rate, log_total, single_value
from tallycurve.model import CONFIRMED, DEATHS, HOME_COUNTRY, RECOVERED
from tallycurve.operators import filters
from tallycurve.operators.aggregates import sum_by
from tallycurve.operators.forecast import extend_with_forecast
from tallycurve.operators.packed import pack_series
from tallycurve.operators.ranking import order_by_measure, top_n

MAP_MARK_COLUMNS = ("var_name", "country", "final_state", "state_lat", "state_long")

# Default countries for the aligned growth chart.
COMPARED_COUNTRIES = (
    "Australia",
    "China",
    "France",
    "Germany",
    "Iran",
    "Italy",
    "Japan",
    "Korea, South",
    "US",
)


def confirmed_total(
    cases: DataFrame,
    country: str | None = HOME_COUNTRY,
    selection: DataFrame | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row with the latest date and its total confirmed cases."""
    as_of_col = filters.latest_date(cases, as_of)
    return _compute_headline_total(
        _filter_cases(cases, CONFIRMED, country, selection), as_of_col
    )


def death_total(
    cases: DataFrame,
    country: str | None = HOME_COUNTRY,
    selection: DataFrame | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row with the latest date, its total deaths and the area (``*`` if multiple)."""
    as_of_col = filters.latest_date(cases, as_of)
    area = single_value("final_state").alias("final_state")
    return _compute_headline_total(
        _filter_cases(cases, DEATHS, country, selection), as_of_col, area
    )


def recovered_total(
    cases: DataFrame,
    country: str | None = HOME_COUNTRY,
    selection: DataFrame | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row with the latest date and its total recoveries."""
    as_of_col = filters.latest_date(cases, as_of)
    return _compute_headline_total(
        _filter_cases(cases, RECOVERED, country, selection), as_of_col
    )


def trend(
    cases: DataFrame,
    metric: str,
    country: str | None = HOME_COUNTRY,
    selection: DataFrame | None = None,
    forecast: bool = False,
) -> DataFrame:
    """Return a metric's cumulative total per date, as Actual and Estimate rows if ``forecast``."""
    daily_df = sum_by(
        _filter_cases(cases, metric, country, selection), ["date"], ["var"]
    )
    return (
        extend_with_forecast(pack_series(daily_df, [], "var"), "var")
        if forecast
        else daily_df
    )


def confirmed_daily_new(
    cases: DataFrame,
    country: str | None = HOME_COUNTRY,
    selection: DataFrame | None = None,
    forecast: bool = False,
) -> DataFrame:
    """Return new confirmed cases per date. ``forecast`` excludes the last day as incomplete."""
    daily_df = sum_by(
        _filter_cases(cases, CONFIRMED, country, selection), ["date"], ["new_cases_t0"]
    )
    if not forecast:
        return daily_df
    return extend_with_forecast(
        pack_series(daily_df, [], "new_cases_t0"), "new_cases_t0", ignore_last=1
    )


def growth_trend(
    cases: DataFrame,
    country: str | None = HOME_COUNTRY,
    selection: DataFrame | None = None,
    start: date = model.GROWTH_START,
) -> DataFrame:
    """Return the growth factor of new confirmed cases per date and whether it exceeds 1."""
    confirmed_df = filters.filter_date_from(
        _filter_cases(cases, CONFIRMED, country, selection), start
    )
    rate = growth_rate()
    return confirmed_df.groupBy("date").agg(
        rate.alias("growth_rate"), (rate > 1).alias("above_one")
    )


def area_map(
    cases: DataFrame, country: str | None = HOME_COUNTRY, as_of: date | None = None
) -> DataFrame:
    """Return one map marker per area and centroid for the latest date with confirmed cases.

    The map is the source of the selection, so it is not filtered by it.
    """
    latest_df = filters.latest_in_context(cases, col("var_name") == CONFIRMED, as_of)
    return sum_by(
        filters.filter_country(latest_df, country),
        MAP_MARK_COLUMNS,
        model.CASE_MEASURES,
    )


def build_leaderboard(
    cases: DataFrame,
    measure: str,
    country: str | None = HOME_COUNTRY,
    selection: DataFrame | None = None,
    as_of: date | None = None,
    n: int = model.TOP_AREAS,
) -> DataFrame:
    """Return the top ``n`` areas by ``measure`` for confirmed cases on the latest date."""
    latest_df = _filter_cases(
        filters.latest_snapshot(cases, as_of), CONFIRMED, country, selection
    )
    return top_n(
        sum_by(latest_df, ["final_state"], [measure]),
        order_by_measure(measure, "final_state"),
        n,
    )


def all_metrics_daily_new(
    cases: DataFrame,
    country: str | None = HOME_COUNTRY,
    start: date = model.DAILY_NEW_START,
) -> DataFrame:
    """Return the combined daily change in confirmed cases, deaths and recoveries."""
    filtered_df = filters.filter_date_from(
        filters.filter_country(cases, country), start
    )
    return sum_by(filtered_df, ["date"], ["new_cases_t0"])


def all_metrics_trend(
    cases: DataFrame, country: str | None = HOME_COUNTRY
) -> DataFrame:
    """Return the combined total of confirmed cases, deaths and recoveries per date."""
    return sum_by(filters.filter_country(cases, country), ["date"], ["var"])


def all_rows_total(cases: DataFrame, country: str | None = HOME_COUNTRY) -> DataFrame:
    """Sum the counts across all dates and metrics into a single-row control total."""
    return sum_by(filters.filter_country(cases, country), [], ["var"])


def aligned_growth(
    days_since: DataFrame, countries: tuple[str, ...] | DataFrame = COMPARED_COUNTRIES
) -> DataFrame:
    """Return confirmed totals and their logarithms by country and days since 100 cases."""
    confirmed_df = filters.filter_metric(days_since, CONFIRMED)
    return (
        filters.filter_day_window(
            filters.filter_members(confirmed_df, "country", countries)
        )
        .groupBy("country", "days_since_100")
        .agg(F.sum("var").alias("var"), log_total("var").alias("log_var"))
    )


def _filter_cases(
    cases: DataFrame, metric: str, country: str | None, selection: DataFrame | None
) -> DataFrame:
    filtered_df = filters.filter_metric(filters.filter_country(cases, country), metric)
    return filters.cross_filter(filtered_df, selection, ["final_state"])


def _compute_headline_total(
    df: DataFrame, as_of_col: Column, *extra_aggs: Column
) -> DataFrame:
    total_df = df.filter(col("date") == as_of_col).agg(
        F.sum("var").alias("var"), *extra_aggs
    )
    return total_df.select(as_of_col.alias("date"), "*")
