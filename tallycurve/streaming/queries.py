"""Entry points that run a streaming job over all available input and return its result table.

Tables and checkpoints are stored under ``output_dir``, which defaults to a temporary folder deleted
on application exit. Rerunning with the same folder processes only new files. Given a trigger
interval such as ``every="1 minute"``, a job polls for new files until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycurve.runtime import scratch_folder
from tallycurve.sources.tables import read_table
from tallycurve.streaming import downloads, updates
from tallycurve.streaming.runner import read_stream


def stream_latest_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest count for each place from the update stream."""
    case_updates = read_stream(spark, data_dir, "case_updates")
    return updates.latest_counts(
        case_updates, _resolve_output_dir(spark, output_dir)
    ).run(every)


def stream_daily_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute daily changes from streamed cumulative counts, and recompute them after revisions."""
    case_updates = read_stream(spark, data_dir, "case_updates")
    return updates.daily_changes(
        case_updates, _resolve_output_dir(spark, output_dir)
    ).run(every)


def stream_area_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Map streamed places to reporting areas and maintain daily totals per area."""
    case_updates = read_stream(spark, data_dir, "case_updates")
    state_codes = read_table(spark, data_dir, "state_codes")
    return updates.area_totals(
        case_updates, state_codes, _resolve_output_dir(spark, output_dir)
    ).run(every)


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one alert per place, for its first streamed report of 100 or more confirmed cases."""
    case_updates = read_stream(spark, data_dir, "case_updates")
    return updates.build_threshold_alerts_job(
        case_updates, _resolve_output_dir(spark, output_dir)
    ).run(every)


def stream_update_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the hourly volume of updates, backdated counts and retractions per country."""
    case_updates = read_stream(spark, data_dir, "case_updates")
    return updates.update_volume(
        case_updates, _resolve_output_dir(spark, output_dir)
    ).run(every)


def stream_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process CSV downloads as they arrive; a publisher's latest valid file replaces its totals."""
    case_files = read_stream(spark, data_dir, "case_files")
    return downloads.feed_totals(
        case_files, _resolve_output_dir(spark, output_dir)
    ).run(every)


def stream_state_positivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each state's latest positivity rate and new test count from streamed JSON responses."""
    responses = read_stream(spark, data_dir, "test_responses")
    state_codes = read_table(spark, data_dir, "state_codes")
    return downloads.state_positivity(
        responses, state_codes, _resolve_output_dir(spark, output_dir)
    ).run(every)


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark, "stream")
