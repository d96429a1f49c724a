"""Reports for both dashboards, covering the unfiltered view and all saved selections at once.

Selections are applied with a join rather than a loop. Each dashboard's table is reduced to the
grain of the selection keys, materialized so that all sheets read the same snapshot, and joined to
the selections. ``selection_id`` then acts as a grouping key, with null for the unfiltered view.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    struct,
    try_divide,
    when,
)

from tallycurve import model
from tallycurve.model import (
    AREA_KEYS,
    CASE_MEASURES,
    CONFIRMED,
    DATE,
    DEATHS,
    DOUBLE,
    INT,
    LONG,
    RECOVERED,
    TEXT,
    schema,
)
from tallycurve.operators import filters
from tallycurve.operators.aggregates import sum_by
from tallycurve.operators.forecast import forecast_series
from tallycurve.operators.joins import FanOutJoin
from tallycurve.operators.packed import pack_series
from tallycurve.operators.ranking import order_by_measure, top_n
from tallycurve.operators.reshape import conform_to_schema, union_all
from tallycurve.plans.dashboards import testing as testing_sheets
from tallycurve.runtime import run_concurrently, materialize
from tallycurve.sources import files
from tallycurve.sources.tables import sink_parquet

SHEETS_DIR = "sheets"

# Report schemas, excluding the leading view key column.
_SHEET_ROW = schema(sheet=TEXT, date=DATE, position=INT)
_CASE_SHEET = schema(_SHEET_ROW, final_state=TEXT, value=DOUBLE)
_TESTING_SHEET = schema(_SHEET_ROW, state=TEXT, amount=LONG, positivity=DOUBLE)

_SHEET_PREFIXES = {CONFIRMED: "confirmed", DEATHS: "death", RECOVERED: "recovered"}


def case_report(
    cases: DataFrame,
    selections: DataFrame,
    country: str = model.HOME_COUNTRY,
    latest: Mapping[str, date] | None = None,
) -> dict[str, DataFrame]:
    """Build the case dashboard's long-format ``sheets`` table, map and forecasts.

    ``latest`` maps each metric to its latest date in the unfiltered case table. Pass it if it is
    known. It is required if ``cases`` has already been filtered by country.
    """
    latest = _get_latest_dates(cases) if latest is None else latest
    area_totals, area_map = _build_area_totals_and_map(
        filters.filter_country(cases, country), latest
    )
    expand_to_views = partial(
        per_selection, picks=deduplicate_selections(selections, ["final_state"])
    )
    return _build_case_sheets(
        area_totals, latest, _list_views(selections), expand_to_views
    ) | {"area_map": area_map}


def country_reports(
    cases: DataFrame, latest: Mapping[str, date] | None = None
) -> dict[str, DataFrame]:
    """Build :func:`case_report` for all countries at once, with no selection applied."""
    latest = _get_latest_dates(cases) if latest is None else latest
    area_totals, area_map = _build_area_totals_and_map(
        cases.dropna(subset="country"), latest
    )
    return _build_case_sheets(
        area_totals, latest, area_totals.select("country").distinct()
    ) | {"area_map": area_map}


def testing_report(
    tests: DataFrame, selections: DataFrame, centroids: DataFrame
) -> dict[str, DataFrame]:
    """Build the testing dashboard's long-format ``sheets`` table and map."""
    tests = materialize(
        tests.select(
            *testing_sheets.SELECTION_KEYS,
            "date",
            "positive",
            "total",
            "daily_new_tst_rcrd",
        )
    )
    views = _list_views(selections)
    selection_join = deduplicate_selections(selections, testing_sheets.SELECTION_KEYS)
    history_df = per_selection(tests, selection_join)
    latest_df = per_selection(filters.latest_snapshot(tests), selection_join)

    total_sheets = {"positive_total": "positive", "tested_total": "total"}
    totals = latest_df.select(
        "selection_id",
        *(col(column).alias(sheet) for sheet, column in total_sheets.items()),
    ).unpivot("selection_id", list(total_sheets), "sheet", "amount")
    trend = testing_sheets.aggregate_test_metrics(history_df, ["selection_id", "date"])
    leaderboard = top_n(
        latest_df.withColumn("positivity", try_divide("positive", "total")).drop(
            "date"
        ),
        order_by_measure("daily_new_tst_rcrd", "state"),
        model.TOP_STATES,
        by=["selection_id"],
    )
    new_tests = col("daily_new_tst_rcrd")
    sheets = [
        _sum_per_view(totals, views, list(total_sheets), "amount"),
        trend.withColumns({"sheet": lit("positivity_trend"), "amount": new_tests}),
        leaderboard.withColumns({"sheet": lit("top_testing"), "amount": new_tests}),
    ]
    return {
        SHEETS_DIR: union_all(
            conform_to_schema(sheet, schema(views.schema, _TESTING_SHEET))
            for sheet in sheets
        ),
        "positivity_map": testing_sheets.positivity_map(tests, centroids),
    }


def write_report(report: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each report table to Parquet, partitioning ``sheets`` by sheet; return ``sheets``."""

    def write_table(name: str) -> DataFrame:
        partition_by = ["sheet"] if name == SHEETS_DIR else []
        return sink_parquet(report[name], files.join(output_dir, name), partition_by)

    written_dfs = run_concurrently(
        report[SHEETS_DIR].sparkSession,
        *(partial(write_table, name) for name in report),
    )
    return dict(zip(report, written_dfs))[SHEETS_DIR]


def deduplicate_selections(
    selections: DataFrame, join_keys: Sequence[str]
) -> FanOutJoin:
    """Deduplicate each selection's keys and build a fan-out join, as selections can share keys."""
    return FanOutJoin.of(
        selections.select("selection_id", *join_keys).distinct(), join_keys
    )


def per_selection(rows: DataFrame, picks: FanOutJoin) -> DataFrame:
    """Return each row once for the unfiltered view and once per matching selection."""
    return union_all([picks.join(rows), rows])


def _get_latest_dates(cases: DataFrame) -> dict[str, date]:
    known_metrics_df = filters.filter_members(cases, "var_name", model.METRICS)
    return dict(known_metrics_df.groupBy("var_name").agg(F.max("date")).collect())


def _build_area_totals_and_map(
    cases: DataFrame, latest: Mapping[str, date]
) -> tuple[DataFrame, DataFrame]:
    """Materialize daily area totals and map markers in a single pass over the case table.

    An area without a centroid has one marker per place. Separating the markers keeps the totals at
    one row per area, metric and date, which bounds the rows each selection key can join to.
    """
    is_map_row = (col("var_name") == CONFIRMED) & (
        col("date") == lit(latest.get(CONFIRMED))
    )
    marker = struct("state_lat", "state_long")
    null_marker = lit(None)
    exploded_df = cases.withColumn(
        "mark", explode_outer(when(is_map_row, array(null_marker, marker)))
    )
    totals = materialize(
        sum_by(exploded_df, ["var_name", *AREA_KEYS, "mark", "date"], CASE_MEASURES)
    )
    markers = totals.dropna(subset="mark").select(
        "var_name", *AREA_KEYS, "mark.*", *CASE_MEASURES
    )
    return totals.filter(col("mark").isNull()).drop("mark"), markers


def _build_case_sheets(
    area_totals: DataFrame,
    latest: Mapping[str, date],
    views: DataFrame,
    expand_to_views: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> dict[str, DataFrame]:
    """Build the sheets and forecasts for each view in ``views``, a one-column table of view keys.

    ``expand_to_views`` returns each area row once per view that includes it, with the view key.
    """
    view_keys = views.columns
    is_latest_date = col("date") == lit(max(latest.values(), default=None))
    daily_df = materialize(
        sum_by(
            expand_to_views(area_totals),
            [*view_keys, "var_name", "date"],
            CASE_MEASURES,
        )
    )
    confirmed_df = filters.filter_metric(daily_df, CONFIRMED)

    totals = daily_df.filter(is_latest_date).select(
        *view_keys, _sheet_name("total"), col("var").alias("value")
    )
    total_sheets = [f"{prefix}_total" for prefix in _SHEET_PREFIXES.values()]
    trends = daily_df.select(
        *view_keys, _sheet_name("trend"), "date", col("var").alias("value")
    )
    growth = filters.filter_date_from(confirmed_df, model.GROWTH_START).withColumns(
        {
            "sheet": lit("growth_trend"),
            "value": try_divide("new_cases_t0", "new_cases_t1"),
        }
    )
    ranking_values = (
        filters.filter_metric(area_totals.filter(is_latest_date), CONFIRMED)
        .withColumnsRenamed({"new_cases_t0": "top_new", "var": "top_overall"})
        .unpivot(list(AREA_KEYS), ["top_new", "top_overall"], "sheet", "value")
    )
    sort_order = order_by_measure("value", "final_state")
    leaderboards = top_n(
        expand_to_views(ranking_values),
        sort_order,
        model.TOP_AREAS,
        by=[*view_keys, "sheet"],
    )
    sheets = [
        _sum_per_view(totals, views, total_sheets, "value"),
        trends,
        growth,
        leaderboards,
    ]
    return {
        SHEETS_DIR: union_all(
            conform_to_schema(sheet, schema(views.schema, _CASE_SHEET))
            for sheet in sheets
        ),
        "confirmed_trend_estimates": forecast_series(
            pack_series(confirmed_df, view_keys, "var")
        ),
    }


def _sheet_name(suffix: str) -> Column:
    name_exprs = (
        when(col("var_name") == metric, f"{prefix}_{suffix}")
        for metric, prefix in _SHEET_PREFIXES.items()
    )
    return coalesce(*name_exprs).alias("sheet")


def _list_views(selections: DataFrame) -> DataFrame:
    unfiltered_view = selections.sparkSession.range(1, numPartitions=1).select()
    return union_all([selections.select("selection_id"), unfiltered_view])


def _sum_per_view(
    totals: DataFrame, views: DataFrame, sheet_names: Sequence[str], column: str
) -> DataFrame:
    """Sum ``totals`` by view and sheet, returning a row even for views with no data."""
    placeholder_df = views.withColumn("sheet", explode(lit(list(sheet_names))))
    return sum_by(
        union_all([totals, placeholder_df]), [*views.columns, "sheet"], [column]
    )
