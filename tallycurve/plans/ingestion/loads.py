"""Incrementally load raw downloads into typed tables, ingesting each download at most once.

Each load writes a numbered folder containing its accepted rows, quarantined rows and a ledger of
processed downloads. The ledger is written last, and the load is committed only once that write
completes. Loads are disjoint, so each table is a plain union of its load folders.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallycurve.operators.joins import broadcast_if_small
from tallycurve.runtime import run_concurrently, materialize, repartition_across_cores
from tallycurve.sources import case_downloads, files, testing_answers
from tallycurve.sources.tables import sink_parquet

Step = Callable[[DataFrame], DataFrame]

_LEDGER = "ledger"


class LoadResult(NamedTuple):
    """Accepted typed rows and quarantined rows with rejection reasons, across all loads."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_case_files(downloads: DataFrame, folder: str) -> LoadResult:
    """Load wide CSV downloads as one typed row per line and date column."""

    def validate(df: DataFrame) -> DataFrame:
        return case_downloads.validate_lines(case_downloads.validate_files(df))

    outputs = {
        "accepted": case_downloads.file_cells,
        "quarantine": case_downloads.rejects,
    }
    return _load_incremental(downloads, "file_id", validate, outputs, folder)


def ingest_test_responses(responses: DataFrame, folder: str) -> LoadResult:
    """Load JSON responses as one typed row per record."""
    outputs = {
        "accepted": testing_answers.answer_records,
        "quarantine": testing_answers.rejects,
    }
    return _load_incremental(
        responses, "response_id", testing_answers.judge_records, outputs, folder
    )


def _load_incremental(
    downloads: DataFrame,
    key: str,
    validate: Step,
    outputs: dict[str, Step],
    folder: str,
) -> LoadResult:
    """Validate downloads not yet in a ledger once, then write each of the ``outputs``."""
    spark = downloads.sparkSession
    started_ids = [name for name in files.list_folder(spark, folder) if name.isdigit()]
    load_ids = [
        name
        for name in started_ids
        if files.is_complete(spark, files.join(folder, name, _LEDGER))
    ]

    def read_committed(table: str, template: DataFrame) -> DataFrame:
        paths = (files.join(folder, load_id, table) for load_id in load_ids)
        return spark.read.schema(template.schema).parquet(*paths)

    pending = downloads
    if load_ids:
        loaded_keys = read_committed(_LEDGER, downloads.select(key))
        pending = materialize(
            downloads.join(
                broadcast_if_small(loaded_keys, bounded_by=loaded_keys),
                key,
                "left_anti",
            )
        )
    if not load_ids or not pending.isEmpty():
        load_ids.append(f"{max(map(int, started_ids), default=0) + 1:012d}")
        validated = materialize(validate(repartition_across_cores(pending)))
        get_path = partial(files.join, folder, load_ids[-1])
        writes = (
            partial(sink_parquet, transform(validated), get_path(table))
            for table, transform in outputs.items()
        )
        run_concurrently(spark, *writes)
        sink_parquet(pending.select(key), get_path(_LEDGER))
    return LoadResult(
        **{
            table: read_committed(table, transform(validate(downloads)))
            for table, transform in outputs.items()
        }
    )
