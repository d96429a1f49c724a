"""Underlying data for the dashboard's map and filters, and record counts per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallycurve.functions.dates import date_key
from tallycurve.functions.places import home_or_abroad, label_code
from tallycurve.model import AREA_KEYS, CELL_KEYS, CONFIRMED, HOME_COUNTRY, SERIES_KEYS
from tallycurve.operators import aggregates, geo
from tallycurve.operators.filters import cross_filter
from tallycurve.operators.joins import null_safe_join
from tallycurve.operators.packed import unpack_series
from tallycurve.operators.reshape import union_all
from tallycurve.plans.published.cases import compute_series_centroids


def build_place_directory(series: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return the label code, reporting area and map coordinates of each packed series."""
    enriched_df = geo.attach_centroids(
        geo.resolve_areas(series, state_codes), compute_series_centroids(series)
    )
    return enriched_df.select(
        *SERIES_KEYS,
        "city",
        label_code(col("region")).alias("label_code"),
        "final_state",
        home_or_abroad(col("country")).alias("country_join"),
        "lat",
        "long",
        "state_lat",
        "state_long",
    )


def get_selected_rows(area_series: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the case rows for all selected areas, filtering the series before unpacking them."""
    selected_df = cross_filter(area_series, selections, ["final_state"])
    return unpack_series(selected_df).select(
        *CELL_KEYS, "final_state", "var", "new_cases_t0"
    )


def filter_choices(
    cases: DataFrame,
    selections: DataFrame,
    country: str = HOME_COUNTRY,
    metric: str = CONFIRMED,
) -> DataFrame:
    """Return the values available for each filter (country, metric, area), given the other two."""
    selected_areas = selections.select(
        "final_state", lit(True).alias("picked")
    ).distinct()
    dimension_values = aggregates.distinct_members(cases, ["var_name", *AREA_KEYS])
    conditions = {
        "country": col("country") == country,
        "var_name": col("var_name") == metric,
        "final_state": lit(True) if selections.isEmpty() else col("picked"),
    }
    return aggregates.filter_choices(
        null_safe_join(dimension_values, selected_areas, ["final_state"], "left"),
        conditions,
    )


def count_records_by_date(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per date in each of the named tables."""
    return union_all(
        aggregates.record_count(table, ["date"]).select(
            lit(name).alias("table_name"),
            date_key(col("date")).alias("date_key"),
            "record_count",
        )
        for name, table in tables.items()
    )
