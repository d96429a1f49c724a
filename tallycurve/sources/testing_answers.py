"""Parse raw JSON responses from the test service. Each row holds one array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    sha1,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallycurve.functions.dates import COMPACT_DATE, try_parse_date, try_parse_timestamp
from tallycurve.functions.numbers import whole_number
from tallycurve.functions.text import empty_to_null
from tallycurve.model import (
    TIMESTAMP,
    INT,
    LONG,
    TEST_COUNTS,
    TEST_RECORDS_SCHEMA,
    TEXT,
    schema,
)
from tallycurve.operators.reshape import with_columns_evaluated_once
from tallycurve.sources.case_downloads import HTTP_OK
from tallycurve.sources.json_records import RECORD

RESPONSE_RECORDS = schema(
    schema(response_id=LONG, record_no=INT, fetched_at=TIMESTAMP), TEST_RECORDS_SCHEMA
)
RESPONSE_REJECTS = schema(response_id=LONG, record_no=INT, reason=TEXT, text=TEXT)

# Deduplication order: for each state and day, keep the record that sorts last by these columns.
RECORD_ORDER = ("fetched_at", "response_id", "record_no")

# Read every field as a string so that one invalid value does not affect the others.
_RAW_RECORD_SCHEMA = schema(**dict.fromkeys(RECORD.names, TEXT))
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches up to and including the next unquoted number with a fraction or exponent, skipping strings.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)


def judge_records(answers: DataFrame) -> DataFrame:
    """Explode responses into records and validate them, setting ``reason`` on rejected rows.

    A response that is not a complete JSON array of objects yields one row with a null ``record_no``.
    """
    record = col("record")
    response_error = col("fault")
    exploded_df = _validate_responses(answers).select(
        "response_id",
        "fetched_at",
        response_error,
        when(response_error.isNotNull(), col("body")).alias("body"),
        posexplode_outer(when(response_error.isNull(), col("objects"))).alias(
            "index", "record"
        ),
    )
    reject_reason = (
        when(response_error.isNotNull(), response_error)
        .when(empty_to_null(record["state"]).isNull(), "no_state")
        .when(col("date").isNull(), "bad_date")
    )
    non_empty_df = exploded_df.filter(response_error.isNotNull() | record.isNotNull())
    return (
        with_columns_evaluated_once(
            non_empty_df, date=try_parse_date(record["date"], [COMPACT_DATE])
        )
        .withColumns({"record_no": col("index") + 1, "reason": reject_reason})
        .drop("index", "fault")
    )


def answer_records(judged: DataFrame) -> DataFrame:
    """Return one typed row per valid record, keeping duplicates. Non-integer counts become null."""
    record = col("record")
    typed_cols = {name: whole_number(record[name]) for name in TEST_COUNTS}
    typed_cols |= {
        "state": record["state"],
        "date_checked": try_parse_timestamp(record["dateChecked"]),
    }
    return (
        judged.filter(col("reason").isNull())
        .withColumns(typed_cols)
        .select(*RESPONSE_RECORDS.names)
    )


def rejects(judged: DataFrame) -> DataFrame:
    """Return rejected responses with their full body, and rejected records serialized as JSON."""
    rejected_df = judged.filter(col("reason").isNotNull())
    payload = coalesce(to_json("record"), "body")
    return rejected_df.withColumn("text", payload).select(*RESPONSE_REJECTS.names)


def _validate_responses(answers: DataFrame) -> DataFrame:
    """Parse each response into ``objects``, and set ``fault`` to an error code if it is invalid."""
    body, objects = col("body"), col("objects")

    # Quote floats to preserve their text: Spark would rewrite 12345678.0 as 1.2345678E7, 5e0 as 5.0.
    quoted_body = regexp_replace(body, _NEXT_FLOAT_PATTERN, '$1"$2"')

    # Spark also ignores anything after the first JSON value. Append a sentinel that the body cannot
    # contain: if it is parsed as the second element, the body was exactly one array.
    sentinel = sha1(body)
    wrapped = concat(lit("["), quoted_body, lit(',[{"state":"'), sentinel, lit('"}]]'))
    arrays = from_json(wrapped, ArrayType(ArrayType(_RAW_RECORD_SCHEMA)), _STRICT_JSON)
    is_single_array = get(get("arrays", 1), 0)["state"] == sentinel
    is_valid = is_single_array & forall(objects, lambda element: element.isNotNull())
    response_error = (
        when(~col("status").eqNullSafe(HTTP_OK), "failed")
        .when(empty_to_null(body).isNull(), "empty")
        .when(~is_valid.eqNullSafe(True), "not_an_array_of_objects")
    )
    parsed_df = with_columns_evaluated_once(answers, arrays=arrays).withColumn(
        "objects", get("arrays", 0)
    )
    return with_columns_evaluated_once(parsed_df, fault=response_error).drop("arrays")
