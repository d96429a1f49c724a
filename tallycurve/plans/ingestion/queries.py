"""Entry points for ingesting raw downloads.

Tables are written under ``output_dir``, which defaults to a scratch folder that lasts for the
lifetime of the application. Rerunning a load with the same folder ingests only new downloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycurve.plans.ingestion import consolidation, further_fields, loads, pulls
from tallycurve.runtime import get_job_folder
from tallycurve.sources.tables import read_table


def ingest_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the wide CSV downloads as typed cells, and quarantine invalid files and lines."""
    folder = get_job_folder(spark, output_dir, "case_cells")
    downloads = read_table(spark, data_dir, "case_files")
    return loads.ingest_case_files(downloads, folder).accepted


def ingest_test_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the testing API's JSON responses as typed records, and quarantine invalid ones."""
    folder = get_job_folder(spark, output_dir, "test_records")
    responses = read_table(spark, data_dir, "test_responses")
    return loads.ingest_test_responses(responses, folder).accepted


def case_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV download's status, date range, and valid and rejected line counts."""
    return pulls.audit_case_files(read_table(spark, data_dir, "case_files"))


def diff_case_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells added, changed or removed between consecutive downloads of each feed."""
    return pulls.diff_case_pulls(read_table(spark, data_dir, "case_files"))


def consolidate_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one case table from all publishers' latest valid files, with file lineage per cell."""
    return consolidation.consolidate_case_files(
        read_table(spark, data_dir, "case_files"),
        read_table(spark, data_dir, "state_codes"),
        get_job_folder(spark, output_dir, "consolidated"),
    )


def pass_through_test_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the test table with all extra fields from the responses, and return those fields."""
    return further_fields.pass_through_test_fields(
        read_table(spark, data_dir, "test_responses"),
        read_table(spark, data_dir, "state_codes"),
        get_job_folder(spark, output_dir, "tests_with_further_fields"),
    )
