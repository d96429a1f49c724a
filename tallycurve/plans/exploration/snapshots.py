"""Global breakdowns of the latest figures. Each function takes the long-format case table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, try_divide

from tallycurve.functions.measures import growth_rate, sum_where
from tallycurve.model import AREA_KEYS, CONFIRMED, DEATHS, RECOVERED, TOP_AREAS
from tallycurve.operators import aggregates, filters, geo, ranking, reshape
from tallycurve.operators.zones import label_connected_zones
from tallycurve.runtime import materialize

CONTEXT_KEYS = ("country", "var_name")
ZOOM_LEVELS = (1, 4, 16)


def unpivot_latest_measures(cases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Unpivot each area's latest count, daily change and growth factor into name-value pairs."""
    measures = {
        "var": F.sum("var"),
        "new_cases_t0": F.sum("new_cases_t0"),
        "new_cases_t1": F.sum("new_cases_t1"),
        "growth_rate": growth_rate(),
    }
    latest = filters.latest_snapshot(cases, as_of)
    return reshape.aggregate_and_unpivot(
        latest, ["var_name", *AREA_KEYS], measures, hide=["new_cases_t1"]
    )


def roll_up_latest_totals(cases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Roll up each metric's latest totals at the global (0), country (1) and area (2) levels."""
    latest = filters.latest_snapshot(cases, as_of)
    return aggregates.drill_down(
        latest, ["var_name"], AREA_KEYS, ["var", "new_cases_t0"], "region"
    )


def place_positions(cases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Rank all places globally by their latest count, per metric."""
    latest = filters.latest_snapshot(cases, as_of).select(
        "var_name", "country", "region", "var"
    )
    order = ranking.order_by_measure("var", "country", "region")
    ranked = ranking.add_group_row_numbers(latest, order, by=["var_name"])
    return reshape.move_keys_first(ranked, ["var_name", "position"])


def top_places_per_country(
    cases: DataFrame, as_of: date | None = None, n: int = TOP_AREAS
) -> DataFrame:
    """Return the top ``n`` places by latest daily change for each country and metric."""
    latest = filters.latest_snapshot(cases, as_of).select(
        *CONTEXT_KEYS, "region", "new_cases_t0", "var"
    )
    return ranking.top_n(
        latest, ranking.order_by_measure("new_cases_t0", "region"), n, by=CONTEXT_KEYS
    )


def build_country_scorecard(
    cases: DataFrame, days_since: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the dashboard's headline figures and ``days_since_100`` for every country."""
    metric = col("var_name")
    is_latest = col("date") == filters.latest_date(cases, as_of)
    new_confirmed = sum_where(metric == CONFIRMED, "new_cases_t0")
    growth = try_divide(new_confirmed, sum_where(metric == CONFIRMED, "new_cases_t1"))
    scorecards = (
        cases.filter(is_latest & col("country").isNotNull())
        .groupBy("country")
        .agg(
            sum_where(metric == CONFIRMED, "var").alias("confirmed"),
            sum_where(metric == DEATHS, "var").alias("deaths"),
            sum_where(metric == RECOVERED, "var").alias("recovered"),
            new_confirmed.alias("new_confirmed"),
            growth.alias("growth_rate"),
        )
    )
    aligned = days_since.filter(is_latest & (metric == CONFIRMED)).select(
        "country", "days_since_100"
    )
    return scorecards.join(aligned, "country", "left")


def get_latest_per_context(cases: DataFrame) -> DataFrame:
    """Return the latest total per country and metric, and its lag from the overall latest date."""
    daily = cases.groupBy(*CONTEXT_KEYS, "date").agg(
        count("*").alias("places"), F.sum("var").alias("var")
    )
    latest = materialize(aggregates.max_row_per_key(daily, CONTEXT_KEYS, ["date"]))
    return latest.withColumn(
        "days_behind", datediff(filters.latest_date(latest), "date")
    )


def build_map_grid(
    cases: DataFrame,
    as_of: date | None = None,
    cell_degrees: tuple[int, ...] = ZOOM_LEVELS,
) -> DataFrame:
    """Sum the latest confirmed cases by grid cell, for maps with too many places to render."""
    latest = filters.latest_in_context(cases, col("var_name") == CONFIRMED, as_of)
    return geo.grid_totals(latest, cell_degrees, ["var", "new_cases_t0"])


def find_outbreak_zones(cases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Group one-degree grid cells with rising counts into zones (connected components)."""
    cell_keys = ["cell_lat", "cell_long"]
    zone_keys = ["zone_lat", "zone_long"]
    rising_cells = build_map_grid(cases, as_of, cell_degrees=(1,)).filter(
        col("new_cases_t0") > 0
    )
    labeled = materialize(
        label_connected_zones(rising_cells.select(*cell_keys, "new_cases_t0"))
    )
    totals = labeled.groupBy(*zone_keys).agg(
        count("*").alias("zone_cells"), F.sum("new_cases_t0").alias("zone_new_cases")
    )
    return reshape.move_keys_first(
        labeled.drop("new_cases_t0").join(totals, zone_keys), cell_keys
    )
