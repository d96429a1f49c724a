"""Parquet table I/O. Each input is a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallycurve.model import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    METRICS,
    TEST_FEED_SCHEMA,
    TEXT,
    schema,
)
from tallycurve.runtime import run_concurrently, step
from tallycurve.sources import files
from tallycurve.sources.wide_feeds import CaseFeeds

SCHEMAS = {
    "case_updates": schema(
        update_id=LONG,
        state=TEXT,
        country=TEXT,
        lat=DOUBLE,
        long=DOUBLE,
        var_name=TEXT,
        date=DATE,
        var=LONG,
        published_at=TIMESTAMP,
    ),
    "case_files": schema(
        file_id=LONG,
        publisher=TEXT,
        var_name=TEXT,
        fetched_at=TIMESTAMP,
        status=INT,
        body=TEXT,
    ),
    "test_feed": TEST_FEED_SCHEMA,
    "test_responses": schema(
        response_id=LONG, fetched_at=TIMESTAMP, status=INT, body=TEXT
    ),
    "state_codes": schema(code=TEXT, name=TEXT),
    "area_selections": schema(selection_id=LONG, final_state=TEXT),
    "state_selections": schema(selection_id=LONG, full_state=TEXT, state=TEXT),
    "watched_countries": schema(country=TEXT),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_wide_table(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    """Read a metric's raw wide feed. The schema is inferred because it gains a column every day."""
    return spark.read.parquet(table_path(data_dir, f"{metric}_feed"))


def read_feeds(spark: SparkSession, data_dir: str, *metrics: str) -> CaseFeeds:
    """Read the wide feeds for the given metrics (all three by default)."""
    metrics = metrics or METRICS
    tables = run_concurrently(
        spark, *(partial(read_wide_table, spark, data_dir, m) for m in metrics)
    )
    return CaseFeeds.of(dict(zip(metrics, tables)))


def sink_parquet(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and return the rows as stored.

    ``codec`` defaults to the session's Parquet compression setting.
    """
    spark = df.sparkSession
    files.require_replaceable(spark, folder)
    writer = df.write.options(
        **files.SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    )
    with step(spark, f"Writing {folder}"):
        writer.parquet(
            folder, "overwrite", list(partition_by) or None, compression=codec
        )
    stored_df = spark.read.schema(df.schema).parquet(folder)
    return stored_df.select(*df.columns) if partition_by else stored_df
