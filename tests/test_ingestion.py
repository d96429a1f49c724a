"""Tests for parsing and loading raw downloads. All payloads, valid or malformed, are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from tallycurve.plans.ingestion import loads
from tallycurve.plans.ingestion.further_fields import pass_through_test_fields
from tallycurve.sources import case_downloads, testing_answers
from tallycurve.sources.state_codes import build_code_table
from tallycurve.sources.tables import SCHEMAS, read_table, sink_parquet
from tests.helpers import (
    assert_tables_equal,
    run_reference_sql,
    with_task_failure,
    sorted_rows,
)

NOW = datetime(2020, 4, 1, tzinfo=UTC)
HEADER = "state,country,lat,long,3/2/20,3/1/20"


def validate_case_lines(spark, *bodies):
    rows = [(n, "office", "conf", NOW, 200, body) for n, body in enumerate(bodies)]
    downloads = spark.createDataFrame(rows, SCHEMAS["case_files"])
    return case_downloads.validate_lines(case_downloads.validate_files(downloads))


def validate_testing_records(spark, *bodies):
    rows = [(n, NOW, 200, body) for n, body in enumerate(bodies)]
    return testing_answers.judge_records(
        spark.createDataFrame(rows, SCHEMAS["test_responses"])
    )


def test_rejected_lines_keep_line_number_text_and_reason(spark):
    reasons = {
        '"open,US,1,2,3,4': "broken_quoting",
        'a "b",US,1,2,3,4': "broken_quoting",
        "a,US,1,2,3": "field_count",
        '"a,b",1,2,3,4': "field_count",
        "a,US,1,2,3,4,": "field_count",
        " ": "field_count",
        "a,US,12.3N,2,3,4": "bad_coordinate",
        'a,US,1,2,"1,204",4': "bad_count",
        "a,US,1,2,3,12.5": "bad_count",
        f"a,US,1,2,3,{2**63}": "bad_count",
    }
    lines = validate_case_lines(
        spark, "\r\n".join([HEADER, "", *reasons]), "<html>\nbusy"
    )
    assert sorted_rows(case_downloads.rejects(lines)) == [
        *(
            (0, n, reason, text)
            for n, (text, reason) in enumerate(reasons.items(), start=3)
        ),
        (1, None, "bad_header", "<html>\nbusy"),
    ]
    assert case_downloads.file_cells(lines).isEmpty()


def test_fields_are_unquoted_but_never_trimmed(spark):
    long_label = '""' * 50_000
    body = f'\ufeff{HEADER}\n" a ""b"", c",,"-1.5",,"5.0",{2**63 - 1}\n"{long_label}",\\,,,"",-1'
    cells = case_downloads.file_cells(validate_case_lines(spark, body)).drop(
        "file_id", "var_name", "long"
    )
    assert sorted_rows(cells) == [
        (2, ' a "b", c', None, -1.5, date(2020, 3, 1), 2**63 - 1),
        (2, ' a "b", c', None, -1.5, date(2020, 3, 2), 5),
        (3, '"' * 50_000, "\\", None, date(2020, 3, 1), -1),
        (3, '"' * 50_000, "\\", None, date(2020, 3, 2), None),
    ]


def test_json_counts_are_validated_as_raw_text(spark):
    counts = {"5": 5, '"-5"': -5, "5.0": 5, "9007199254740993.0": 2**53 + 1}
    counts |= dict.fromkeys(
        ["5.00", "5e0", "0.5E1", "12.5", str(2**63), '"n/a"', "true", "{}"]
    )
    notes = '\\"1.5 ' * 50_000
    records = (
        f'{{"notes":"{notes}","state":"1.5","date":20200401,"total":{n}}}'
        for n in counts
    )
    validated = validate_testing_records(spark, f"[{','.join(records)}]")
    rows = testing_answers.answer_records(validated).orderBy("record_no").collect()
    assert [(row.state, row.total) for row in rows] == [
        ("1.5", n) for n in counts.values()
    ]


def test_response_must_be_single_valid_json_array_of_objects(spark):
    bodies = [
        "{}",
        "[{}",
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
        "[{},1]",
        "[null]",
        "null",
        " ",
    ]
    bodies += ['[{"a":NaN}]', '[{"a":01.5}]', '[{"a":1.}]', "[{1.5:2}]", "[{'a':1}]"]
    rejected = testing_answers.rejects(
        validate_testing_records(spark, *bodies, "[]", " [ ]\n")
    )
    assert sorted_rows(rejected) == [
        (n, None, "not_an_array_of_objects", body) for n, body in enumerate(bodies)
    ]


def test_invalid_records_are_rejected_without_renumbering(spark):
    body = '[{"date":20200401},{"state":"WA","date":20200431},{"state":"WA","date":"20200401"}]'
    validated = validate_testing_records(spark, body)
    assert sorted_rows(
        testing_answers.answer_records(validated).select("record_no")
    ) == [(3,)]
    rejected = testing_answers.rejects(validated).select("record_no", "reason")
    assert sorted_rows(rejected) == [(1, "no_state"), (2, "bad_date")]


@pytest.mark.parametrize(
    ("job", "source"),
    [("ingest_case_files", "case_files"), ("ingest_test_responses", "test_responses")],
)
def test_ingestion_is_idempotent_across_overlapping_failed_and_repeated_loads(
    spark, awkward_dir, tmp_path, job, source
):
    load = getattr(loads, job)
    downloads = read_table(spark, awkward_dir, source)
    output_dir = str(tmp_path / "in_steps")
    load(downloads.filter(downloads[0] < 40), output_dir)
    load(downloads.filter(downloads[0] < 60), output_dir)

    def fail_on_ledger_write(df, path):
        return sink_parquet(
            with_task_failure(df) if path.endswith("ledger") else df, path
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(loads, "sink_parquet", fail_on_ledger_write)
        load(downloads, output_dir)
    load(downloads, output_dir)
    loaded = load(downloads, output_dir)
    assert len(list((tmp_path / "in_steps").iterdir())) == 4
    assert_tables_equal(loaded.accepted, run_reference_sql(awkward_dir, job))
    assert (
        "Exchange"
        not in loaded.accepted._jdf.queryExecution().executedPlan().toString()
    )
    full_load_quarantine = load(downloads, str(tmp_path / "at_once")).quarantine
    assert {"failed", "empty"} < {row.reason for row in full_load_quarantine.collect()}
    assert_tables_equal(loaded.quarantine, full_load_quarantine)


def test_extra_fields_of_latest_records_pass_through_as_columns(spark, tmp_path):
    common_fields = '"date":20200401,"total":9'
    bodies = [
        f'[{{"state":"WA",{common_fields},"old":1}},{{"state":"NY",{common_fields},"a.b":" x ","none":null}}]',
        f'[{{"state":"WA",{common_fields},"Total":1,"Total":[2.5],"full_state":""}}]',
        f'[{{"state":"WA",{common_fields},"cut":1}}',
    ]
    rows = [(n, NOW, 200, body) for n, body in enumerate(bodies)]
    responses = spark.createDataFrame(rows, SCHEMAS["test_responses"])
    extra_fields = pass_through_test_fields(
        responses, build_code_table(spark), str(tmp_path)
    )
    assert sorted_rows(extra_fields.drop("date")) == [
        ("NY", "a.b", " x ", 0),
        ("NY", "none", None, 0),
        ("WA", "Total", "[2.5]", 1),
        ("WA", "full_state", None, 1),
    ]
    written = spark.read.csv(str(tmp_path), header=True)
    assert written.columns[8:13] == [
        "date_checked",
        "Total_",
        "a.b",
        "full_state_",
        "none",
    ]
    assert sorted_rows(written.select("full_state", "total", "Total_")) == [
        ("New York", "9", None),
        ("Washington", "9", "[2.5]"),
    ]
