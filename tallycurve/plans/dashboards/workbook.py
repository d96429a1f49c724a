"""Build all 20 sheets with shared settings from a single snapshot of the published tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallycurve import model
from tallycurve.functions.measures import MANY_VALUES
from tallycurve.model import (
    CONFIRMED,
    DEATHS,
    DOUBLE,
    HOME_COUNTRY,
    LONG,
    RECOVERED,
    TEXT,
    schema,
)
from tallycurve.operators import filters
from tallycurve.operators.aggregates import sum_by
from tallycurve.operators.geo import area_centroids
from tallycurve.operators.reshape import conform_to_schema, empty_table, union_all
from tallycurve.plans.dashboards import cases, testing
from tallycurve.plans.published import refresh
from tallycurve.runtime import run_concurrently, materialize, scratch_folder
from tallycurve.sources import files
from tallycurve.sources.tables import read_table, sink_parquet

CONTENTS_SCHEMA = schema(sheet=TEXT, row_count=LONG, value_sum=DOUBLE)

# Maps each sheet to the column that is summed for the table of contents.
SHEETS = {
    "confirmed_total": "var",
    "death_total": "var",
    "recovered_total": "var",
    "confirmed_trend": "var",
    "death_trend": "var",
    "recovered_trend": "var",
    "confirmed_daily_new": "new_cases_t0",
    "growth_trend": "growth_rate",
    "area_map": "var",
    "top_new": "new_cases_t0",
    "top_overall": "var",
    "all_metrics_daily_new": "new_cases_t0",
    "all_metrics_trend": "var",
    "all_rows_total": "var",
    "aligned_growth": "var",
    "positivity_trend": "daily_new_tst_rcrd",
    "top_testing": "daily_new_tst_rcrd",
    "positive_total": "positive",
    "tested_total": "total",
    "positivity_map": "positive",
}

# Sheets that ignore map selections, split by whether they need row-level data or only totals.
_ROW_LEVEL_SHEETS = ("area_map", "aligned_growth", "positivity_map")
_COUNTRY_TOTAL_SHEETS = ("all_metrics_daily_new", "all_metrics_trend", "all_rows_total")

_TEST_MEASURES = ("positive", "total", "daily_new_tst_rcrd")


@dataclass(frozen=True)
class Settings:
    """Dashboard filters: the country, the countries to compare, and the selections on both maps.

    ``areas`` has the column final_state, and ``states`` has full_state and state. A missing or
    empty selection applies no filter.
    """

    country: str = HOME_COUNTRY
    compared: tuple[str, ...] | DataFrame = cases.COMPARED_COUNTRIES
    areas: DataFrame | None = None
    states: DataFrame | None = None

    @classmethod
    def saved(
        cls, spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
    ) -> Settings:
        """Load the watched countries and all saved map selections from ``data_dir``."""
        table_names = ("watched_countries", "area_selections", "state_selections")
        return cls(
            country, *(read_table(spark, data_dir, name) for name in table_names)
        )


def sheet(
    name: str,
    tables: Mapping[str, DataFrame],
    settings: Settings = Settings(),
    latest: Mapping[str, date | None] | None = None,
) -> DataFrame:
    """Build one of the ``SHEETS`` from the three published tables.

    If ``tables`` holds subsets, pass each full table's ``latest`` date, keyed by table name.
    """
    cases_df = tables["clean_data"]
    tests_df = tables["states_daily_tests"]
    selected_states = settings.states
    case_date, test_date = map((latest or {}).get, ("clean_data", "states_daily_tests"))
    case_filters = {"country": settings.country, "selection": settings.areas}
    builders: dict[str, Callable[[], DataFrame]] = {
        "confirmed_total": lambda: cases.confirmed_total(
            cases_df, **case_filters, as_of=case_date
        ),
        "death_total": lambda: cases.death_total(
            cases_df, **case_filters, as_of=case_date
        ),
        "recovered_total": lambda: cases.recovered_total(
            cases_df, **case_filters, as_of=case_date
        ),
        "confirmed_trend": lambda: cases.trend(
            cases_df, CONFIRMED, **case_filters, forecast=True
        ),
        "death_trend": lambda: cases.trend(cases_df, DEATHS, **case_filters),
        "recovered_trend": lambda: cases.trend(cases_df, RECOVERED, **case_filters),
        "confirmed_daily_new": lambda: cases.confirmed_daily_new(
            cases_df, **case_filters
        ),
        "growth_trend": lambda: cases.growth_trend(cases_df, **case_filters),
        "area_map": lambda: cases.area_map(cases_df, settings.country),
        "top_new": lambda: cases.build_leaderboard(
            cases_df, "new_cases_t0", **case_filters, as_of=case_date
        ),
        "top_overall": lambda: cases.build_leaderboard(
            cases_df, "var", **case_filters, as_of=case_date
        ),
        "all_metrics_daily_new": lambda: cases.all_metrics_daily_new(
            cases_df, settings.country
        ),
        "all_metrics_trend": lambda: cases.all_metrics_trend(
            cases_df, settings.country
        ),
        "all_rows_total": lambda: cases.all_rows_total(cases_df, settings.country),
        "aligned_growth": lambda: cases.aligned_growth(
            tables["days_since"], settings.compared
        ),
        "positivity_trend": lambda: testing.positivity_trend(tests_df, selected_states),
        "top_testing": lambda: testing.top_testing(
            tests_df, selected_states, test_date
        ),
        "positive_total": lambda: testing.get_latest_total(
            tests_df, "positive", selected_states, test_date
        ),
        "tested_total": lambda: testing.get_latest_total(
            tests_df, "total", selected_states, test_date
        ),
        "positivity_map": lambda: testing.positivity_map(
            tests_df, area_centroids(cases_df), test_date
        ),
    }
    return builders[name]()


def publish_workbook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    codes: DataFrame | None = None,
) -> DataFrame:
    """Refresh the published tables from the landed feeds, then run :func:`write_sheets`."""
    summary = refresh.full_refresh(spark, input_dir, output_dir, codes)
    return write_sheets(spark, output_dir, settings, summary)


def write_sheets(
    spark: SparkSession,
    published_dir: str,
    settings: Settings,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``sheets/<name>`` for every sheet, and return the table of contents.

    The contents table is truncated first and written last, so it lists the sheets only once all are
    from the same run. The required data is staged in a copy to isolate it from concurrent
    refreshes. Pass the ``summary`` of the refresh that wrote it to avoid a scan for latest dates.
    """
    contents_path = files.join(published_dir, "sheet_contents")
    sink_parquet(empty_table(spark, CONTENTS_SCHEMA), contents_path)
    published_tables = refresh.read_all_published(spark, published_dir)
    summary = refresh.summarize(published_tables) if summary is None else summary
    latest = dict(summary.select("table_name", "last_date").collect())
    filtered_tables = _needed(published_tables, settings.country)
    staging_tasks = [
        partial(sink_parquet, df, scratch_folder(spark, name), codec="zstd")
        for name, df in filtered_tables.items()
    ]
    tables = dict(zip(filtered_tables, run_concurrently(spark, *staging_tasks)))
    inputs = _build_sheet_inputs(spark, tables, settings, latest)
    base_settings = replace(settings, areas=None, states=None)

    def write_sheet(name: str) -> DataFrame:
        sheet_path = files.join(published_dir, "sheets", name)
        return sink_parquet(
            sheet(name, inputs[name], base_settings, latest), sheet_path
        ).agg(
            lit(name).alias("sheet"),
            count("*").alias("row_count"),
            F.sum(SHEETS[name]).alias("value_sum"),
        )

    sheet_stats = run_concurrently(
        spark, *(partial(write_sheet, name) for name in SHEETS)
    )
    return sink_parquet(
        union_all(conform_to_schema(df, CONTENTS_SCHEMA) for df in sheet_stats),
        contents_path,
    )


def _needed(
    tables: Mapping[str, DataFrame], country: str | None
) -> dict[str, DataFrame]:
    """Prune each published table to the rows and columns that the sheets need.

    Home country cases are kept because the testing map needs their centroids. The case map can
    derive its date from the remaining rows, since every place in a feed has all of its dates.
    """
    cases_df = tables["clean_data"]
    if country is not None:
        cases_df = filters.filter_members(cases_df, "country", [country, HOME_COUNTRY])
    days_since_df = filters.filter_day_window(
        filters.filter_metric(tables["days_since"], CONFIRMED)
    )
    tests_df = tables["states_daily_tests"].select(
        "date", *testing.SELECTION_KEYS, *_TEST_MEASURES
    )
    return {
        "clean_data": cases_df,
        "days_since": days_since_df,
        "states_daily_tests": tests_df,
    }


def _build_sheet_inputs(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    settings: Settings,
    latest: Mapping[str, date | None],
) -> dict[str, Mapping[str, DataFrame]]:
    """Return the input tables for each sheet, with the map selections already applied.

    Most sheets only sum rows, so they share pre-aggregated totals that are computed once.
    """
    cases_df = filters.filter_country(tables["clean_data"], settings.country)
    group_cols = ("country", "var_name")

    def aggregate_country_cases() -> DataFrame:
        return materialize(sum_by(cases_df, [*group_cols, "date"], model.CASE_MEASURES))

    def aggregate_selected_cases() -> DataFrame:
        selected_df = filters.cross_filter(cases_df, settings.areas, ["final_state"])
        return _materialize_totals(
            selected_df,
            group_cols,
            "final_state",
            latest["clean_data"],
            model.CASE_MEASURES,
        )

    def aggregate_selected_tests() -> DataFrame:
        selected_df = filters.cross_filter(
            tables["states_daily_tests"], settings.states, testing.SELECTION_KEYS
        )
        return _materialize_totals(
            selected_df, (), "state", latest["states_daily_tests"], _TEST_MEASURES
        )

    country_totals, area_totals, state_totals = run_concurrently(
        spark,
        aggregate_country_cases,
        aggregate_selected_cases,
        aggregate_selected_tests,
    )
    return (
        dict.fromkeys(
            SHEETS,
            {**tables, "clean_data": area_totals, "states_daily_tests": state_totals},
        )
        | dict.fromkeys(_COUNTRY_TOTAL_SHEETS, {**tables, "clean_data": country_totals})
        | dict.fromkeys(_ROW_LEVEL_SHEETS, tables)
    )


def _materialize_totals(
    rows: DataFrame,
    keys: Sequence[str],
    place: str,
    day: date | None,
    measures: Sequence[str],
) -> DataFrame:
    """Materialize sums by ``keys`` and date, broken down by ``place`` only on ``day``."""
    place_label = when(col("date") == lit(day), col(place)).otherwise(MANY_VALUES)
    return materialize(
        sum_by(rows.withColumn(place, place_label), [*keys, "date", place], measures)
    )
