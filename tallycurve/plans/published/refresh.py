"""Refresh the three published CSV tables from the four raw feeds.

The input folder contains ``conf.csv``, ``death.csv``, ``recovered.csv`` and ``tests.json``, each a
file or a folder of files. Every feed is fully read and validated before anything is published, so
invalid input leaves the existing tables unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, lit, struct
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tallycurve.model import (
    DATE,
    LONG,
    METRICS,
    PUBLISHED_TABLES,
    TEXT,
    InputError,
    schema,
)
from tallycurve.operators.joins import fits_broadcast
from tallycurve.operators.packed import cell_count
from tallycurve.operators.reshape import empty_table, union_all
from tallycurve.plans.published import cases, testing
from tallycurve.runtime import run_concurrently, materialize, repartition_across_cores
from tallycurve.sources import files
from tallycurve.sources.csv_tables import should_compress, scan_typed_csv, sink_csv
from tallycurve.sources.json_records import scan_json_records
from tallycurve.sources.state_codes import build_code_table
from tallycurve.sources.tables import sink_parquet
from tallycurve.sources.wide_feeds import scan_tagged_feeds

QUARANTINE = "quarantine"
SUMMARY = "summary"
SUMMARY_SCHEMA = schema(
    table_name=TEXT,
    row_count=LONG,
    first_date=DATE,
    last_date=DATE,
    count_sum=LONG,
    derived_sum=LONG,
)

# The (reported, derived) columns of each table that are summed as control totals in the summary.
_CONTROL_COLUMNS = {
    "clean_data": ("var", "new_cases_t0"),
    "days_since": ("var", "days_since_100"),
    "states_daily_tests": ("total", "daily_new_tst_rcrd"),
}


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    codes: DataFrame | None = None,
    deltas: cases.DeltaMode = "per_series",
    further: StructType = StructType(),
) -> DataFrame:
    """Publish the three tables and return a summary computed from the published files.

    Extra test feed fields declared in ``further`` pass through to the test table. If the refresh is
    interrupted at any point, rerun it.
    """
    codes = build_code_table(spark) if codes is None else codes
    series, feed = run_concurrently(
        spark,
        partial(load_case_feeds, spark, input_dir),
        partial(load_test_feed, spark, input_dir, further),
    )
    publish_all(series, feed, codes, output_dir, deltas)
    return write_summary(spark, output_dir)


def case_feed_path(input_dir: str, metric: str) -> str:
    """Return the input path of a metric's wide CSV feed."""
    return files.join(input_dir, f"{metric}.csv")


def testing_feed_path(input_dir: str) -> str:
    """Return the input path of the JSON test feed."""
    return files.join(input_dir, "tests.json")


def load_case_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the three raw case feeds into packed series, materialized to avoid reparsing."""
    paths = {metric: case_feed_path(input_dir, metric) for metric in METRICS}
    return materialize(scan_tagged_feeds(spark, paths).series())


def load_test_feed(
    spark: SparkSession, input_dir: str, further: StructType = StructType()
) -> DataFrame:
    """Parse the raw test feed and materialize it to avoid reparsing."""
    return materialize(scan_json_records(spark, testing_feed_path(input_dir), further))


def publish_all(
    series: DataFrame,
    feed: DataFrame,
    codes: DataFrame,
    output_dir: str,
    deltas: cases.DeltaMode = "per_series",
) -> None:
    """Truncate any previous run's summary, then overwrite the three tables concurrently.

    All three tables are compressed if the case table is large enough to need it.
    """
    spark = series.sparkSession
    summary_path = files.join(output_dir, SUMMARY)
    if files.exists(spark, summary_path):
        sink_parquet(empty_table(spark, SUMMARY_SCHEMA), summary_path)
    compress = should_compress(cell_count(series))
    run_concurrently(
        spark,
        partial(
            publish_days_since, series, output_dir, compress=compress, read_back=False
        ),
        partial(
            publish_states_daily_tests,
            feed,
            codes,
            output_dir,
            compress,
            read_back=False,
        ),
        partial(publish_clean_data, series, codes, output_dir, deltas, compress),
    )


def publish_clean_data(
    series: DataFrame,
    codes: DataFrame,
    output_dir: str,
    deltas: cases.DeltaMode = "per_series",
    compress: bool | None = None,
) -> DataFrame:
    """Overwrite ``clean_data`` from materialized packed ``series``, and return its rows.

    If ``compress`` is None, the rows are counted to decide whether to compress the table.
    """
    compress = should_compress(cell_count(series)) if compress is None else compress
    centroids = materialize(cases.compute_series_centroids(series))
    # If a lookup is too large to broadcast, its shuffle join already repartitions the series.
    partitioned = (
        repartition_across_cores(series)
        if fits_broadcast(codes) and fits_broadcast(centroids)
        else series
    )
    table = cases.clean_data(partitioned, codes, deltas, centroids)
    sink_csv(table, files.join(output_dir, "clean_data"), compress=compress)
    return table


def publish_days_since(
    series: DataFrame,
    output_dir: str,
    length: int | None = None,
    compress: bool = False,
    read_back: bool = True,
) -> DataFrame | None:
    """Overwrite ``days_since`` from packed ``series``, and return it if ``read_back`` is set."""
    table = cases.series_days_since(series, length)
    sink_csv(table, files.join(output_dir, "days_since"), compress=compress)
    return (
        read_published(series.sparkSession, output_dir, "days_since")
        if read_back
        else None
    )


def publish_states_daily_tests(
    feed: DataFrame,
    codes: DataFrame,
    output_dir: str,
    compress: bool = False,
    read_back: bool = True,
) -> DataFrame | None:
    """Overwrite ``states_daily_tests`` and the quarantine folder.

    If ``read_back`` is set, read and return the published table.
    """
    spark = feed.sparkSession
    name = "states_daily_tests"
    table = testing.states_daily_tests(testing.deduplicate_state_days(feed), codes)
    run_concurrently(
        spark,
        partial(sink_csv, table, files.join(output_dir, name), compress=compress),
        partial(
            sink_csv,
            testing.get_rejected_rows(feed),
            files.join(output_dir, QUARANTINE),
        ),
    )
    return read_published(spark, output_dir, name) if read_back else None


def write_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute and write summary statistics for the published tables.

    This is a run's last step, so the summary has rows only once all three tables are from that run.
    """
    summary = summarize(read_all_published(spark, output_dir))
    return sink_parquet(summary, files.join(output_dir, SUMMARY))


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published table with its declared schema. Raise if it is missing or incomplete."""
    folder = files.join(output_dir, name)
    if not files.is_complete(spark, folder):
        raise InputError(f"{folder} is missing or was not written to its end")
    return scan_typed_csv(spark, folder, PUBLISHED_TABLES[name], regular=True)


def read_all_published(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the three published tables into a dict keyed by table name."""
    reads = (
        partial(read_published, spark, output_dir, name) for name in PUBLISHED_TABLES
    )
    return dict(zip(PUBLISHED_TABLES, run_concurrently(spark, *reads)))


def summarize(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, date range and two control totals for each published table."""
    return union_all(
        tables[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum(reported_col).alias("count_sum"),
            F.sum(derived_col).alias("derived_sum"),
        )
        for name, (reported_col, derived_col) in _CONTROL_COLUMNS.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count and control total, in one pass per table.

    The control total sums an integer column's values or a string column's lengths.
    """
    return union_all(
        df.agg(array(*map(_column_stats, df.schema)).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, df in tables.items()
    )


def _column_stats(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        control_sum = coalesce(F.sum(field.name), lit(0))
    elif isinstance(field.dataType, StringType):
        control_sum = coalesce(F.sum(F.length(field.name)), lit(0))
    else:
        control_sum = lit(None).cast(LONG)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(field.name)).alias("null_count"),
        control_sum.alias("control_sum"),
    )
