"""Entry points that publish CSV tables from feeds stored as Parquet tables.

Each writes under ``output_dir``, which defaults to a scratch folder that lasts for the lifetime of
the application. For feeds that land as CSV and JSON files, see :func:`refresh.full_refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycurve.operators.packed import cell_count
from tallycurve.plans.published import cases, refresh
from tallycurve.runtime import get_job_folder, materialize, scratch_folder
from tallycurve.sources import csv_tables
from tallycurve.sources.tables import read_feeds, read_table


def clean_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the long-format case table, with reporting areas, centroids and daily deltas."""
    series = materialize(read_feeds(spark, data_dir).series())
    codes = read_table(spark, data_dir, "state_codes")
    return refresh.publish_clean_data(
        series, codes, _resolve_output_dir(spark, output_dir)
    )


def clean_data_run_on(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the case table with deltas that cross series boundaries, to match legacy output."""
    series = materialize(read_feeds(spark, data_dir).series())
    table = cases.clean_data(
        series, read_table(spark, data_dir, "state_codes"), deltas="run_on"
    )
    folder = get_job_folder(spark, output_dir, "clean_data_run_on")
    csv_tables.sink_csv(
        table, folder, compress=csv_tables.should_compress(cell_count(series))
    )
    return table


def days_since(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the country totals, with confirmed cases aligned on the day they reach 100."""
    feeds = read_feeds(spark, data_dir)
    return refresh.publish_days_since(
        feeds.series(), _resolve_output_dir(spark, output_dir), feeds.length
    )


def states_daily_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the test table, with daily deltas, state names and the aligned day index."""
    feed = read_table(spark, data_dir, "test_feed")
    codes = read_table(spark, data_dir, "state_codes")
    return refresh.publish_states_daily_tests(
        feed, codes, _resolve_output_dir(spark, output_dir)
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all three tables in one restartable run and summarize what was published."""
    return refresh.write_summary(spark, _publish_all(spark, data_dir, output_dir))


def reload_processed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three tables, read them back as a dashboard would, and profile each column."""
    tables = refresh.read_all_published(
        spark, _publish_all(spark, data_dir, output_dir)
    )
    return refresh.profile_columns(tables)


def sorted_series_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cells to CSV files, globally sorted by series when read in filename order."""
    table = cases.unpack_in_series_order(
        read_feeds(spark, data_dir).series(), csv_tables.ROWS_PER_FILE
    )
    folder = get_job_folder(spark, output_dir, "sorted_series")
    csv_tables.sink_csv(
        table, folder, ordered=True, compress=csv_tables.should_compress(table.count())
    )
    return table


def _publish_all(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    folder = _resolve_output_dir(spark, output_dir)
    refresh.publish_all(
        materialize(read_feeds(spark, data_dir).series()),
        read_table(spark, data_dir, "test_feed"),
        read_table(spark, data_dir, "state_codes"),
        folder,
    )
    return folder


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark, "published")
