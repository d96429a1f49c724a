"""Test file readers and writers. The malformed files in these tests are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallycurve.model import DATE, INT, LONG, TEXT, InputError, schema
from tallycurve.sources.csv_tables import scan_typed_csv, sink_csv
from tallycurve.sources.json_records import scan_json_records
from tallycurve.sources.state_codes import build_code_table
from tallycurve.sources.wide_feeds import parse_header_date, scan_tagged_feeds
from tests.helpers import sorted_rows, settings

JOB_FAILURE = (PySparkException, Py4JJavaError)
COUNTS_SCHEMA = schema(name=TEXT, date=DATE, var=LONG)


@pytest.fixture
def file(tmp_path):
    def write(text, name="data"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


def read_unpivoted_rows(spark, path):
    cells = scan_tagged_feeds(spark, {"conf": path}).cells()
    return sorted_rows(cells.select("region", "country", "lat", "long", "date", "var"))


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng, alphabet = (
        random.Random(0),
        ',"\\\n\r\t #\x00\ufeff\u00a0\u2028a\u00e9\U0001f600',
    )
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5_000)]
    rows = [
        (text, n, text) for n, text in enumerate([*texts, None, "null", "x" * 100_000])
    ]
    csv_schema = schema(first=TEXT, n=INT, last=TEXT)
    df = spark.createDataFrame(rows, csv_schema)
    sink_csv(df, str(tmp_path / "out"))
    assert sorted_rows(
        scan_typed_csv(spark, str(tmp_path / "out"), csv_schema)
    ) == sorted_rows(df)


@pytest.mark.parametrize(("label", "splits"), [('a ""b"", c', True), ("a\nb", False)])
def test_large_csv_is_split_unless_it_has_multiline_fields(spark, file, label, splits):
    path = file(
        "name,date,var\r\n" + "".join(f'"{label}",,{n}\r\n' for n in range(2_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        table = scan_typed_csv(spark, path, COUNTS_SCHEMA)
        assert (table.rdd.getNumPartitions() > 1) == splits
        assert sorted_rows(table) == [
            (label.replace('""', '"'), None, n) for n in range(2_000)
        ]


@pytest.mark.parametrize("split_size", ["2k", "128m"])
def test_mixed_csv_files_parse_consistently_across_split_sizes(
    spark, file, tmp_path, split_size
):
    line_endings = ["\r\n", "\n", "\n\n", "\r\n  \r\n"]
    file(
        "var,date,name\n"
        + "".join(f"{n},,plain{line_endings[n % 4]}" for n in range(1_000)),
        "mixed",
    )
    file('var,date,name\r\n0,,"two\nlines"\r\n\r\n1,,"a\r\nb"\r\n', "spanning [1] 100%")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        table = scan_typed_csv(spark, str(tmp_path), COUNTS_SCHEMA).select(
            "name", "var"
        )
        assert (table.rdd.getNumPartitions() > 4) == (split_size == "2k")
        single_line_rows = [("plain", n) for n in range(1_000)]
        assert sorted_rows(table) == [("a\nb", 1), *single_line_rows, ("two\nlines", 0)]


def test_typed_csv_resolves_columns_by_name_and_parses_float_counts(spark, file):
    path = file(
        'var,extra,date,name\n5.0,x,2020-03-01,a\n,,20200302,""\n9007199254740993.0,,,b\n'
    )
    assert sorted_rows(scan_typed_csv(spark, path, COUNTS_SCHEMA)) == [
        ("a", date(2020, 3, 1), 5),
        ("b", None, 2**53 + 1),
        (None, date(2020, 3, 2), None),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "a,2020-03-01,5.5",
        "a,2020-03-01,many",
        f"a,,{2**63}",
        "a,2020-03,5",
        "a,2020-03-01",
    ],
)
def test_typed_csv_fails_on_malformed_record(spark, file, line):
    with pytest.raises(JOB_FAILURE):
        scan_typed_csv(spark, file(f"name,date,var\n{line}\n"), COUNTS_SCHEMA).collect()


def test_typed_csv_fails_on_missing_column(spark, file):
    with pytest.raises(InputError, match="var"):
        scan_typed_csv(spark, file("name,date\na,2020-03-01\n"), COUNTS_SCHEMA)


def test_sink_csv_does_not_overwrite_folder_with_unrelated_files(spark, file, tmp_path):
    file("keep me", "notes.txt")
    with pytest.raises(FileExistsError):
        sink_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "header", ["3/1/20", "03/01/2020", "2020-03-01", "20200301", "d3_1_20"]
)
def test_parse_header_date_accepts_supported_formats(header):
    assert parse_header_date(header) == date(2020, 3, 1)


@pytest.mark.parametrize(
    "ids", ['\ufeff"Area, local",Nation,Y,X', "a.b,`c`,x,x", ",,,"]
)
def test_wide_csv_resolves_ids_by_position_and_dates_by_header(spark, file, ids):
    lines = [
        f"{ids},3/2/20,2020-03-01",
        '"A, ""B""",US,NaN,2,7.0,',
        '"A, ""B""",US,1,,6,NaN',
        "",
    ]
    path = file("\r\n".join(lines))
    assert read_unpivoted_rows(spark, path) == [
        ('A, "B"', "US", 1, 2, date(2020, 3, 1), None),
        ('A, "B"', "US", 1, 2, date(2020, 3, 2), 7),
    ]


def test_wide_csv_handles_zero_or_many_date_columns(spark, file):
    assert read_unpivoted_rows(spark, file("a,b,c,d\nx,US,1,2\n", "none")) == []
    days = [date(2020, 1, 22) + timedelta(n) for n in range(1_200)]
    text = f"a,b,c,d,{','.join(map(str, days))}\nx,US,1,2,{','.join(map(str, range(1_200)))}\n"
    assert [row[-2:] for row in read_unpivoted_rows(spark, file(text))] == list(
        zip(days, range(1_200))
    )


def test_wide_csv_fails_on_mismatched_headers_within_feed(spark, file, tmp_path):
    file("a,b,c,d,3/1/20\nx,US,1,2,3\n", "one.csv")
    file("a,b,c,d,3/2/20\ny,US,1,2,4\n", "two.csv")
    with pytest.raises(JOB_FAILURE):
        read_unpivoted_rows(spark, str(tmp_path))


@pytest.mark.parametrize("layout", ["lines", "array", "indented array"])
def test_json_reader_supports_json_lines_and_arrays(spark, file, layout):
    records = [
        {
            "total": 12345678.0,
            "positive": "4",
            "state": " WA",
            "date": 20200301,
            "grade": {"a": 1},
        },
        {"state": "NY", "date": "soon", "dateChecked": "2020-03-01T20:15:00Z"},
    ]
    text = {
        "lines": "\n".join(map(json.dumps, records)),
        "array": json.dumps(records),
        "indented array": "\n" + json.dumps(records, indent=2),
    }[layout]
    feed = scan_json_records(spark, file(text))
    assert sorted_rows(
        feed.select("state", "date", "positive", "total", "date_checked")
    ) == [
        (" WA", "20200301", 4, 12345678, None),
        ("NY", "soon", None, None, datetime(2020, 3, 1, 20, 15)),
    ]


def make_testing_records(start, stop):
    return [
        {"state": "WA", "date": 1, "positive": 1, "total": n}
        for n in range(start, stop)
    ]


def test_json_files_with_mixed_layouts_yield_all_records(spark, file, tmp_path):
    file("\ufeff" + json.dumps(make_testing_records(0, 3), indent=1), "a")
    file("\r\n\n".join(map(json.dumps, make_testing_records(3, 9))), "b")
    file(
        "\n".join(json.dumps(make_testing_records(n, n + 2)) for n in (9, 11, 13)), "c"
    )
    file(json.dumps(make_testing_records(15, 16)[0] | {"grade": "A"}, indent=1), "d")
    file("[]\n \n", "e")
    feed = scan_json_records(spark, str(tmp_path), schema(grade=TEXT))
    assert sorted_rows(feed.select("total", "grade")) == [
        *((n, None) for n in range(15)),
        (15, "A"),
    ]


@pytest.mark.parametrize("indent", [None, 1])
@pytest.mark.parametrize(
    "rest", [" done", "]", ",[]", json.dumps(make_testing_records(2, 4))]
)
def test_json_reader_fails_on_trailing_content_after_array(spark, file, indent, rest):
    with pytest.raises(JOB_FAILURE):
        scan_json_records(
            spark, file(json.dumps(make_testing_records(0, 2), indent=indent) + rest)
        ).collect()


def test_required_json_field_may_be_null_but_not_missing(spark, file):
    record = {"state": "WA", "date": 20200301, "positive": 1}
    assert (
        scan_json_records(spark, file(json.dumps(record | {"total": None}))).count()
        == 1
    )
    with pytest.raises(InputError, match="total"):
        scan_json_records(spark, file(json.dumps(record), "short"))


def test_default_code_table_has_one_name_per_code(spark):
    codes = dict(build_code_table(spark).collect())
    assert (len(codes), codes["WA"], codes["DC"]) == (
        56,
        "Washington",
        "Washington, D.C.",
    )
