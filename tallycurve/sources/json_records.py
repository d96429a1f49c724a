"""Reader for the test feed, stored as JSON files of flat records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    left,
    lit,
    raise_error,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DecimalType, StructType

from tallycurve.model import TIMESTAMP, LONG, TEST_COUNTS, TEXT, InputError, schema
from tallycurve.operators.reshape import with_columns_evaluated_once, union_all
from tallycurve.sources import files

# Counts are read as decimals, so that 5, "5" and 5.0 all become the same integer.
RECORD = schema(
    state=TEXT,
    date=TEXT,
    **dict.fromkeys(TEST_COUNTS, DecimalType(38, 19)),
    dateChecked=TIMESTAMP,
)
REQUIRED_FIELDS = ("state", "date", "positive", "total")

# A multiline JSON value always has at least one line that does not match this pattern.
_WHOLE_LINE = r"(?s)\A\s*+(?:\{.*\}|\[.*\])?\s*+\z"


def scan_json_records(
    spark: SparkSession, path: str, extra_fields: StructType = StructType()
) -> DataFrame:
    """Read the test feed, failing the job rather than dropping any record.

    A file is either line-delimited (a record or array of records per line, splittable across tasks)
    or a single multiline value. The layout is detected per file from its full contents.

    Fields are resolved by name; additional fields are kept only if declared in ``extra_fields``.
    ``date`` stays a string so that records with an invalid date can be quarantined. Malformed JSON
    or a non-numeric count fails the job at execution time. A required field that is missing from
    every record raises ``InputError`` immediately.
    """
    if not files.exists(spark, path):
        raise InputError(f"{path} does not exist")
    layouts = files.group_files_by_layout(spark, path, ~col("value").rlike(_WHOLE_LINE))
    raw_df = union_all(
        spark.read.text(paths, wholetext=multiline)
        for multiline, paths in layouts.items()
    )
    records = _parse_records(
        raw_df.filter(col("value").rlike(r"\S")), schema(RECORD, extra_fields)
    )

    # One complete record proves the required fields exist, so infer the schema only if none is found.
    if records.dropna(subset=REQUIRED_FIELDS).isEmpty() and not records.isEmpty():
        inferred_dfs = (
            spark.read.json(paths, multiLine=multiline)
            for multiline, paths in layouts.items()
        )
        inferred_fields = {name for df in inferred_dfs for name in df.columns}
        missing = [name for name in REQUIRED_FIELDS if name not in inferred_fields]
        if missing:
            raise InputError(f"{path} lacks the fields {missing}")

    date_checked = col("dateChecked").alias("date_checked")
    return records.select(
        "state", "date", *map(_whole, TEST_COUNTS), date_checked, *extra_fields.names
    )


def _parse_records(raw_df: DataFrame, record_schema: StructType) -> DataFrame:
    """Parse records from strings that must each be exactly one JSON object or array of objects.

    Spark ignores anything after the first JSON value. To detect trailing content, append a sentinel
    that the input cannot contain (its own hash) and check that it is parsed as the second element.
    """
    text = regexp_replace("value", r"\A\uFEFF?\s*+", "")
    json_array = when(text.startswith("["), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    sentinel = xxhash64("value").cast(TEXT)
    wrapped = concat(lit("["), json_array, lit(',[{"state":"'), sentinel, lit('"}]]'))
    options = {"mode": "FAILFAST", "timeZone": "UTC"}
    parsed_df = with_columns_evaluated_once(
        raw_df, arrays=from_json(wrapped, ArrayType(ArrayType(record_schema)), options)
    )
    objects = get("arrays", 0)
    is_valid = (get(get("arrays", 1), 0)["state"] == sentinel) & forall(
        objects, isnotnull
    )
    error = raise_error(concat(lit("Not one JSON value: "), left("value", lit(80))))
    return parsed_df.select(inline(when(is_valid, objects).otherwise(error)))


def _whole(name: str) -> Column:
    count = col(name).try_cast(LONG)
    error = raise_error(f"{name} is not a whole number")
    return when(count.eqNullSafe(col(name)), count).otherwise(error).alias(name)
