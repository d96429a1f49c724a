"""Tests for streaming jobs across multiple micro-batches, including failure recovery."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from tallycurve.sources.tables import SCHEMAS
from tallycurve.streaming import queries, updates
from tallycurve.streaming.runner import read_stream
from tests import datasets
from tests.helpers import (
    assert_tables_equal,
    run_reference_sql,
    sorted_rows,
    stop_at_write,
)

# Job name -> (source table, output table).
JOBS = {
    "stream_latest_counts": ("case_updates", "latest_counts"),
    "stream_daily_changes": ("case_updates", "daily_changes"),
    "stream_area_totals": ("case_updates", "area_totals"),
    "stream_threshold_alerts": ("case_updates", "alerts"),
    "stream_update_volume": ("case_updates", "update_volume"),
    "stream_case_files": ("case_files", "feed_totals"),
    "stream_state_positivity": ("test_responses", "state_positivity"),
}


def write_micro_batches(data_dir, source, num_batches):
    """Write the source rows in random order, one file per batch, yielding after each file."""
    tables = datasets.awkward(seed=2)
    source_table = tables.pop(source)
    datasets.write(tables, data_dir)
    shuffled_indices = random.Random(0).sample(
        range(len(source_table)), len(source_table)
    )
    source_dir = data_dir / f"{source}.parquet"
    source_dir.mkdir()
    for i in range(num_batches):
        pq.write_table(
            source_table.take(shuffled_indices[i::num_batches]),
            source_dir / f"{i}.parquet",
        )
        yield i


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_reference_after_each_batch_and_restart(spark, tmp_path, name):
    source, table = JOBS[name]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    job = getattr(queries, name)
    for batch_index in write_micro_batches(data_dir, source, 3):
        if batch_index > 0:
            with stop_at_write(table, completed=batch_index == 1):
                job(spark, str(data_dir), output_dir)
        assert_tables_equal(
            job(spark, str(data_dir), output_dir),
            run_reference_sql(str(data_dir), name),
        )

    paths_before_rerun = sorted((tmp_path / "output" / table).iterdir())
    job(spark, str(data_dir), output_dir)
    assert sorted((tmp_path / "output" / table).iterdir()) == paths_before_rerun


def test_running_query_processes_new_files(spark, tmp_path):
    batches = write_micro_batches(tmp_path, "case_updates", 3)
    next(batches)
    updates_df = read_stream(spark, str(tmp_path), "case_updates", files_per_batch=1)
    job = updates.latest_counts(updates_df, str(tmp_path / "output"))
    query = job.start(every="100 milliseconds")
    try:
        list(batches)
        query.processAllAvailable()
        assert query.lastProgress["batchId"] >= 2
    finally:
        query.stop()
    assert_tables_equal(
        job.result(), run_reference_sql(str(tmp_path), "stream_latest_counts")
    )


@pytest.mark.parametrize(
    ("name", "folder", "reasons"),
    [
        ("stream_case_files", "file_quarantine", {"failed", "bad_header", "bad_count"}),
        (
            "stream_state_positivity",
            "answer_quarantine",
            {"failed", "empty", "bad_date"},
        ),
    ],
)
def test_rejected_records_are_quarantined(
    spark, awkward_dir, tmp_path, name, folder, reasons
):
    getattr(queries, name)(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / folder / "*"))
    assert reasons <= {row.reason for row in rejected_df.collect()}


def test_int64_overflow_becomes_null_and_is_recorded(spark, tmp_path):
    # Synthetic counts chosen so that both their sum and their difference overflow.
    max_long = 2**63 - 1
    fetched_at = datetime(2020, 4, 2)
    case_csv = f"state,country,lat,long,3/1/20,3/2/20\na,US,0,0,1,{max_long}\nb,US,0,0,1,{max_long}"
    records = [
        {"state": "WA", "date": 20200331 - n, "total": (max_long, -max_long)[n]}
        for n in (0, 1)
    ]
    tables = {
        "case_files": {
            "file_id": 1,
            "publisher": "p",
            "var_name": "conf",
            "body": case_csv,
        },
        "test_responses": {"response_id": 1, "body": json.dumps(records)},
        "state_codes": {"code": "WA", "name": "Washington"},
    }
    for name, row in tables.items():
        df = spark.createDataFrame(
            [row | {"fetched_at": fetched_at, "status": 200}], SCHEMAS[name]
        )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    for name, column, day in [
        ("stream_case_files", "var", date(2020, 3, 2)),
        ("stream_state_positivity", "daily_new_tst_rcrd", date(2020, 3, 31)),
    ]:
        job = partial(getattr(queries, name), spark, *[str(tmp_path)] * 2)
        table = JOBS[name][1]
        with stop_at_write(table, completed=True):
            job()
        assert (day, None) in sorted_rows(job().select("date", column))
        overflows_df = spark.read.parquet(str(tmp_path / f"{table}_overflows" / "*"))
        assert sorted_rows(overflows_df.select("date", column)) == [(day, None)]
