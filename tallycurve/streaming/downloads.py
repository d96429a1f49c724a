"""Streaming jobs over raw downloads. Malformed input is quarantined and does not fail the stream.

Raising on a 64-bit overflow would block a stream permanently. The value becomes null instead, and
its row is also written to a side table named after the job's table, with the suffix ``_overflows``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    try_subtract,
    try_sum,
)
from pyspark.sql.types import ArrayType

from tallycurve.model import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STATE_DAY_KEYS,
    TEXT,
    schema,
)
from tallycurve.operators.aggregates import max_row_per_key
from tallycurve.operators.joins import broadcast_if_small
from tallycurve.operators.packed import unpack_series
from tallycurve.operators.reshape import union_all
from tallycurve.plans.ingestion.pulls import FEED_KEYS
from tallycurve.plans.published.testing import with_state_names
from tallycurve.runtime import run_concurrently, materialize, repartition_across_cores
from tallycurve.sources import case_downloads, files, testing_answers
from tallycurve.sources.case_downloads import FILE_REJECTS
from tallycurve.sources.keyed_table import KeyedTable
from tallycurve.sources.testing_answers import RESPONSE_REJECTS
from tallycurve.streaming.runner import StreamJob

_FILE_SCHEMA = schema(publisher=TEXT, var_name=TEXT, fetched_at=TIMESTAMP, file_id=LONG)
_FEED_TOTALS_SCHEMA = schema(_FILE_SCHEMA, country=TEXT, date=DATE, var=LONG)

_DAY_SCHEMA = schema(
    date=DATE,
    fetched_at=TIMESTAMP,
    response_id=LONG,
    record_no=INT,
    positive=LONG,
    total=LONG,
)
_POSITIVITY_SCHEMA = schema(
    state=TEXT,
    full_state=TEXT,
    date=DATE,
    positive=LONG,
    total=LONG,
    positivity=DOUBLE,
    daily_new_tst_rcrd=LONG,
    last_two_days=ArrayType(_DAY_SCHEMA),
)


def feed_totals(downloads: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains country totals from the latest valid file per publisher and metric.

    A newer file replaces all of its feed's totals. Each feed also has a marker row with a null
    country that identifies its file, so even a file with no valid lines replaces the totals.
    """
    spark = downloads.sparkSession
    totals_table = KeyedTable(
        spark, files.join(output_dir, "feed_totals"), _FEED_TOTALS_SCHEMA, FEED_KEYS
    )
    quarantine = KeyedTable(
        spark, files.join(output_dir, "file_quarantine"), FILE_REJECTS, ["file_id"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        validated_df = materialize(
            case_downloads.validate_files(repartition_across_cores(batch_df))
        )
        incoming_df = validated_df.filter(
            col("verdict") == case_downloads.ACCEPTED
        ).select(*_FILE_SCHEMA.names)
        existing_df = totals_table.read(matching=incoming_df.select(*FEED_KEYS)).filter(
            col("country").isNull()
        )
        combined_df = union_all(
            [
                incoming_df,
                existing_df.select(*_FILE_SCHEMA.names, lit(True).alias("held")),
            ]
        )
        latest_files = max_row_per_key(
            combined_df, FEED_KEYS, ["fetched_at", "file_id"]
        )
        new_files = materialize(latest_files.filter(col("held").isNull()).drop("held"))
        new_file_ids = broadcast_if_small(
            new_files.select("file_id"), bounded_by=new_files
        )
        country_totals = _sum_by_country(
            validated_df.join(new_file_ids, "file_id", "left_semi")
        )
        run_concurrently(
            spark,
            partial(totals_table.upsert, union_all([country_totals, new_files])),
            partial(
                quarantine.upsert,
                case_downloads.rejects(case_downloads.validate_lines(validated_df)),
            ),
        )
        is_overflow = col("country").isNotNull() & col("var").isNull()
        _record_overflows(totals_table, incoming_df, is_overflow, ["file_id"])

    def select_output(df: DataFrame) -> DataFrame:
        return df.dropna(subset="country").select(
            *FEED_KEYS, "country", "date", "var", "file_id"
        )

    return StreamJob(downloads, totals_table, process_batch, select_output)


def state_positivity(
    responses: DataFrame, state_codes: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that maintains each state's latest positivity rate and new test count.

    Each state's row stores the deduplicated records for its two most recent days. Older days can
    never affect the result, so the table does not grow over time.
    """
    spark = responses.sparkSession
    positivity_table = KeyedTable(
        spark, files.join(output_dir, "state_positivity"), _POSITIVITY_SCHEMA, ["state"]
    )
    quarantine = KeyedTable(
        spark,
        files.join(output_dir, "answer_quarantine"),
        RESPONSE_REJECTS,
        ["response_id"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        validated_df = materialize(
            testing_answers.judge_records(repartition_across_cores(batch_df))
        )
        incoming_df = testing_answers.answer_records(validated_df).select(
            "state", *_DAY_SCHEMA.names
        )
        existing_df = positivity_table.read(matching=incoming_df.select("state"))
        combined_df = incoming_df.unionByName(
            existing_df.select("state", inline("last_two_days"))
        )
        daily_records = max_row_per_key(
            combined_df, STATE_DAY_KEYS, testing_answers.RECORD_ORDER
        )
        run_concurrently(
            spark,
            partial(
                positivity_table.upsert,
                with_state_names(_compute_latest_metrics(daily_records), state_codes),
            ),
            partial(quarantine.upsert, testing_answers.rejects(validated_df)),
        )
        has_both_totals = size(array_compact(col("last_two_days.total"))) == 2
        is_overflow = has_both_totals & col("daily_new_tst_rcrd").isNull()
        _record_overflows(positivity_table, incoming_df, is_overflow, STATE_DAY_KEYS)

    return StreamJob(
        responses,
        positivity_table,
        process_batch,
        present=lambda df: df.drop("last_two_days"),
    )


def _record_overflows(
    table: KeyedTable, batch_df: DataFrame, is_overflow: Column, keys: Sequence[str]
) -> None:
    """Upsert overflowed rows into the side table, reading from ``table`` so replays are idempotent."""
    overflow_df = table.read(matching=batch_df.select(*table.keys)).filter(is_overflow)
    if not overflow_df.isEmpty():
        KeyedTable(table.spark, f"{table.path}_overflows", table.schema, keys).upsert(
            overflow_df
        )


def _sum_by_country(accepted_files: DataFrame) -> DataFrame:
    lines = case_downloads.validate_lines(accepted_files)
    long_df = unpack_series(
        case_downloads.pack_file_places(lines, *FEED_KEYS, "fetched_at").dropna(
            subset="country"
        )
    )
    total = try_sum(coalesce("var", lit(0)))
    return long_df.groupBy(*_FILE_SCHEMA.names, "country", "date").agg(
        total.alias("var")
    )


def _compute_latest_metrics(daily_records: DataFrame) -> DataFrame:
    newest_first = sort_array(collect_list(struct(*_DAY_SCHEMA.names)), asc=False)
    latest = get("last_two_days", 0)
    previous = get("last_two_days", 1)
    positive = coalesce(latest["positive"], lit(0))
    per_state_df = daily_records.groupBy("state").agg(
        F.slice(newest_first, 1, 2).alias("last_two_days")
    )
    return per_state_df.withColumns(
        {
            "date": latest["date"],
            "positive": positive,
            "total": latest["total"],
            "positivity": try_divide(positive, latest["total"]),
            "daily_new_tst_rcrd": try_subtract(latest["total"], previous["total"]),
        }
    )
