"""The command line: refresh the published tables, write the dashboards, or run any query."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallycurve import catalog
from tallycurve.model import HOME_COUNTRY, TEXT, InputError, schema
from tallycurve.operators.geo import area_centroids
from tallycurve.operators.reshape import empty_table, literal_table
from tallycurve.plans.dashboards import cases, reports, workbook
from tallycurve.plans.published import refresh
from tallycurve.plans.published.testing import with_state_names
from tallycurve.runtime import build_session
from tallycurve.sources import files
from tallycurve.sources.csv_tables import scan_typed_csv
from tallycurve.sources.state_codes import build_code_table, invert_mapping
from tallycurve.sources.tables import SCHEMAS, sink_parquet


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallycurve").setLevel(logging.INFO)
    try:
        options.command(options)
    except (InputError, FileExistsError) as error:
        print(f"tallycurve: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallycurve", description=__doc__)
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser("list", help="list the queries")
    command.set_defaults(command=_list_queries)

    command = commands.add_parser(
        "refresh", help="turn the landed feeds into the published tables"
    )
    command.add_argument(
        "input_dir", help="holds conf.csv, death.csv, recovered.csv, tests.json"
    )
    command.add_argument("output_dir")
    command.add_argument(
        "--state-codes", metavar="CSV", help="columns code, name; default: the US"
    )
    command.add_argument(
        "--deltas", choices=["per_series", "run_on"], default="per_series"
    )
    command.set_defaults(command=_run_refresh)

    command = commands.add_parser(
        "report", help="write both dashboards from the published tables"
    )
    command.add_argument("published_dir")
    command.add_argument("output_dir")
    _add_country_args(command)
    command.add_argument(
        "--all-countries", action="store_true", help="also report on each country"
    )
    command.add_argument(
        "--area-selections", metavar="CSV", help="selection_id, final_state"
    )
    command.add_argument(
        "--state-selections", metavar="CSV", help="selection_id, full_state, state"
    )
    command.set_defaults(command=_run_report)

    command = commands.add_parser(
        "workbook", help="refresh the tables and write all 20 sheets"
    )
    command.add_argument("input_dir")
    command.add_argument("output_dir")
    _add_settings_args(command)
    command.set_defaults(command=_run_workbook)

    command = commands.add_parser(
        "sheet", help="show one sheet from the published tables"
    )
    command.add_argument("name", choices=workbook.SHEETS, metavar="name")
    command.add_argument("published_dir")
    command.add_argument("--output-dir", help="keeps the sheet as Parquet")
    command.add_argument("--show", type=int, default=20, metavar="ROWS")
    _add_settings_args(command)
    command.set_defaults(command=_run_sheet)

    command = commands.add_parser(
        "run", help="run one query on a folder of Parquet tables"
    )
    command.add_argument("query", choices=catalog.queries(), metavar="query")
    command.add_argument("data_dir")
    command.add_argument(
        "--output-dir", help="keeps the result and the tables that a job stores"
    )
    command.add_argument(
        "--country", help="for the case dashboard's queries; default: US"
    )
    command.add_argument(
        "--every", metavar="INTERVAL", help='keeps a stream running: "1 minute"'
    )
    command.add_argument("--show", type=int, default=20, metavar="ROWS")
    command.set_defaults(command=_run_query)
    return parser


def _add_country_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("--country", default=HOME_COUNTRY)
    command.add_argument(
        "--compare", nargs="+", default=cases.COMPARED_COUNTRIES, metavar="COUNTRY"
    )


def _add_settings_args(command: argparse.ArgumentParser) -> None:
    _add_country_args(command)
    command.add_argument("--areas", nargs="+", default=[], help="picks on the case map")
    command.add_argument(
        "--states", nargs="+", default=[], help="codes picked on the test map"
    )
    command.add_argument(
        "--state-codes", metavar="CSV", help="columns code, name; default: the US"
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog.queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _run_refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    summary_df = refresh.full_refresh(
        spark,
        options.input_dir,
        options.output_dir,
        _load_state_codes(spark, options),
        options.deltas,
    )
    summary_df.show(truncate=False)


def _run_report(options: argparse.Namespace) -> None:
    spark = build_session()
    tables = refresh.read_all_published(spark, options.published_dir)
    areas_df = _read_optional_csv(spark, options.area_selections, "area_selections")
    states_df = _read_optional_csv(spark, options.state_selections, "state_selections")

    case_report = reports.case_report(tables["clean_data"], areas_df, options.country)
    case_report["aligned_growth"] = cases.aligned_growth(
        tables["days_since"], options.compare
    )
    reports.write_report(case_report, files.join(options.output_dir, "case_report"))
    if options.all_countries:
        by_country = reports.country_reports(tables["clean_data"])
        reports.write_report(
            by_country, files.join(options.output_dir, "country_reports")
        )

    centroids_df = area_centroids(tables["clean_data"])
    testing_report = reports.testing_report(
        tables["states_daily_tests"], states_df, centroids_df
    )
    reports.write_report(
        testing_report, files.join(options.output_dir, "testing_report")
    )


def _run_workbook(options: argparse.Namespace) -> None:
    spark = build_session()
    dirs = (options.input_dir, options.output_dir)
    settings = _load_settings(spark, options)
    contents_df = workbook.publish_workbook(
        spark, *dirs, settings, _load_state_codes(spark, options)
    )
    contents_df.show(len(workbook.SHEETS), truncate=False)


def _run_sheet(options: argparse.Namespace) -> None:
    spark = build_session()
    tables = refresh.read_all_published(spark, options.published_dir)
    result_df = workbook.sheet(options.name, tables, _load_settings(spark, options))
    if options.output_dir:
        result_df = sink_parquet(
            result_df, files.join(options.output_dir, options.name)
        )
    result_df.show(options.show, truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    query = catalog.queries()[options.query]
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name in ("country", "every")
        if (value := getattr(options, name))
    }
    if unsupported := kwargs.keys() - query_params:
        raise InputError(f"{options.query} does not take --{min(unsupported)}")
    if options.every and not options.output_dir:
        raise InputError("A stream that keeps running needs --output-dir")
    if "output_dir" in query_params:
        kwargs["output_dir"] = options.output_dir
    result_df = query(build_session(), options.data_dir, **kwargs)
    if options.output_dir:
        result_df = sink_parquet(
            result_df, files.join(options.output_dir, "results", options.query)
        )
    result_df.show(options.show, truncate=False)


def _load_state_codes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.state_codes:
        return build_code_table(spark)
    return invert_mapping(
        scan_typed_csv(spark, options.state_codes, SCHEMAS["state_codes"])
    )


def _load_settings(
    spark: SparkSession, options: argparse.Namespace
) -> workbook.Settings:
    areas_df = literal_table(spark, zip(options.areas), schema(final_state=TEXT))
    states_df = literal_table(spark, zip(options.states), schema(state=TEXT))
    named_states_df = with_state_names(states_df, _load_state_codes(spark, options))
    return workbook.Settings(
        options.country, tuple(options.compare), areas_df, named_states_df
    )


def _read_optional_csv(
    spark: SparkSession, path: str | None, table_name: str
) -> DataFrame:
    schema = SCHEMAS[table_name]
    return scan_typed_csv(spark, path, schema) if path else empty_table(spark, schema)
