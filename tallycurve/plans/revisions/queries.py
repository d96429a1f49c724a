"""Entry points for processing late-arriving and revised counts.

Queries that store a table write it under ``output_dir``, or by default to a temporary folder that
lasts for the application's lifetime. Rerunning with the same folder resumes from the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycurve.model import CASE_MEASURES, CELL_KEYS, STATES_DAILY_TESTS_SCHEMA
from tallycurve.plans.published.testing import deduplicate_state_days
from tallycurve.plans.revisions import history, merged, stores
from tallycurve.runtime import get_job_folder, materialize, repartition_across_cores
from tallycurve.sources import testing_answers
from tallycurve.sources.tables import read_feeds, read_table, sink_parquet


def merge_case_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the feed cells and upsert the update log into them, batched by publication time."""
    log = read_table(spark, data_dir, "case_updates")
    return stores.merge_case_updates(
        read_feeds(spark, data_dir).series(),
        stores.split_into_time_batches(log, "published_at", batches),
        get_job_folder(spark, output_dir, "merged_cells"),
    )


def refresh_clean_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the areas and deltas in the stored case table and return the changed rows."""
    _, changed_rows = stores.refresh_clean_data(
        read_feeds(spark, data_dir).series(),
        read_table(spark, data_dir, "case_updates"),
        read_table(spark, data_dir, "state_codes"),
        get_job_folder(spark, output_dir, "revised_cases"),
    )
    return changed_rows.select(*CELL_KEYS, "final_state", *CASE_MEASURES, "action")


def refresh_days_since(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored country totals and report changes in their days-since-100 alignment."""
    _, comparison = stores.refresh_days_since(
        materialize(read_feeds(spark, data_dir).series()),
        read_table(spark, data_dir, "case_updates"),
        get_job_folder(spark, output_dir, "revised_totals"),
    )
    return comparison


def upsert_test_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the JSON responses into the stored test table, batched by fetch time."""
    validated = testing_answers.judge_records(
        repartition_across_cores(read_table(spark, data_dir, "test_responses"))
    )
    records = materialize(testing_answers.answer_records(validated))
    table = stores.upsert_test_records(
        deduplicate_state_days(read_table(spark, data_dir, "test_feed")),
        stores.split_into_time_batches(records, "fetched_at", batches),
        read_table(spark, data_dir, "state_codes"),
        get_job_folder(spark, output_dir, "revised_tests"),
    )
    return table.read().select(*STATES_DAILY_TESTS_SCHEMA.names, "response_id")


def republish_wide_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all updates into the feeds and rewrite them as wide CSV for the next refresh."""
    folder = get_job_folder(spark, output_dir, "wide_feeds")
    return merged.republish_wide_feeds(_load_merged_series(spark, data_dir), folder)


def last_known_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily country totals, forward-filling the counts of places that did not report."""
    return merged.last_known_totals(_load_merged_series(spark, data_dir))


def totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's total per date as of every publication day in the update log."""
    return history.totals_as_known(read_table(spark, data_dir, "case_updates"))


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every published version of each count with its validity interval."""
    versions = history.revision_history(read_table(spark, data_dir, "case_updates"))
    return sink_parquet(versions, get_job_folder(spark, output_dir, "revision_history"))


def approx_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many places and countries have reported, per metric and date and overall."""
    return history.estimate_reporting_places(
        read_table(spark, data_dir, "case_updates")
    )


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-country percentiles of the delay until a cell is first reported."""
    return history.compute_reporting_delay(read_table(spark, data_dir, "case_updates"))


def _load_merged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "case_updates")
    return merged.merge_updates_into_series(read_feeds(spark, data_dir).series(), log)
