"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallycurve.functions import dates, measures, numbers, places, text
from tallycurve.model import POSITIVITY_RANGE


def assert_function_results(spark, column_fn, cases, data_type="string"):
    df = spark.createDataFrame(enumerate(cases), f"n int, x {data_type}").coalesce(1)
    results = df.select("n", column_fn(col("x"))).orderBy("n").collect()
    assert dict(zip(cases, (row[1] for row in results))) == cases


def test_strip_text_trims_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {
        "\t a b\u00a0\n": "a b",
        "\u2003\u0085": "",
        "\u200ba": "\u200ba",
        None: None,
    }
    assert_function_results(spark, text.strip_text, cases)


def test_label_code_extracts_second_comma_separated_field(spark):
    cases = {
        "King, WA": "WA",
        "A, Ward, GA": "Ward",
        "A,": "",
        "Ohio": None,
        None: None,
    }
    assert_function_results(spark, places.label_code, cases)
    assert_function_results(
        spark, places.city_flag, {"King, WA": 1, ",": 1, "Ohio": 0, None: 0}
    )


def test_try_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = ["2/29/20", "02/29/2020", "2020-02-29", "20200229"]
    invalid = [
        "2/30/20",
        "2/29/21",
        "2020-2-29",
        " 20200229",
        "20200229\n",
        "200229",
        "00000101",
        "",
    ]
    cases = dict.fromkeys(valid, date(2020, 2, 29)) | {"1/1/99": date(2099, 1, 1)}
    assert_function_results(
        spark, dates.try_parse_date, cases | dict.fromkeys([*invalid, None])
    )


def test_parse_date_raises_on_invalid_input_but_allows_null(spark):
    assert_function_results(spark, dates.parse_date, {None: None})
    with pytest.raises(PySparkException, match="Not a date: Notes"):
        assert_function_results(spark, dates.parse_date, {"Notes": None})


def test_week_start_and_date_key(spark):
    monday = date(2020, 3, 2)
    sunday = date(2020, 3, 8)
    assert_function_results(
        spark, dates.week_start, {monday: monday, sunday: monday}, "date"
    )
    assert_function_results(
        spark, dates.date_key, {monday: "20200302", None: None}, "date"
    )


def test_whole_number_accepts_only_64_bit_integers(spark):
    valid = {
        "5": 5,
        "-5.0": -5,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
    }
    invalid = ["5.00", "5.", "+5", " 5", "5\n", "1e3", "", "-", str(2**63), None]
    assert_function_results(spark, numbers.whole_number, valid | dict.fromkeys(invalid))


def test_cast_double_converts_nan_to_null(spark):
    assert_function_results(
        spark, numbers.cast_double, {"NaN": None, "1": 1.0, "-Infinity": -math.inf}
    )


def test_equal_width_bin_assigns_edge_values_to_upper_bin(spark):
    on_edges = {21 / 388: 2, 10 / 97: 3, 59 / 388: 4, 39 / 194: 5}
    below_edges = {
        edge - 1e-12: bin_number - 1 for edge, bin_number in on_edges.items()
    }
    out_of_range = {-1.0: 1, 0.0: 1, 0.25: 5, 7.0: 5, None: None}
    cases = on_edges | below_edges | out_of_range
    assert_function_results(
        spark,
        lambda value: numbers.equal_width_bin(value, *POSITIVITY_RANGE),
        cases,
        "double",
    )


def test_single_value_treats_null_as_distinct_value(spark):
    groups = {1: ["a", "a"], 2: ["a", "b"], 3: ["a", None], 4: [None, None]}
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "k int, v string"
    )
    actual = dict(df.groupBy("k").agg(measures.single_value("v")).collect())
    assert actual == {1: "a", 2: "*", 3: "*", 4: None}


def test_weighted_mean_is_exact_and_handles_extreme_values(spark):
    rows = [
        (1, 0.1, 3),
        (1, 0.1, 70),
        (1, None, 5),
        (2, 1e300, 1),
        (2, 0.0, 3),
        (3, None, 1),
    ]
    grouped = spark.createDataFrame(rows, "k int, v double, w int").groupBy("k")
    means = dict(grouped.agg(measures.weighted_mean("v", col("w"))).collect())
    assert means == {1: 0.1, 2: 2.5e299, 3: None}
