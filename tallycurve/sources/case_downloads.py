"""Validate and parse raw downloads of wide CSV files, one per row, each with its own date columns.

Spark's CSV reader needs one header for all files and silently repairs broken quoting. This module
instead matches lines against strict patterns, so each is either accepted in full or rejected with
a reason. Parsing uses only built-in expressions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    call_function,
    col,
    collect_list,
    concat,
    exists,
    first,
    get,
    greatest,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from tallycurve.functions.dates import try_parse_date
from tallycurve.functions.numbers import WHOLE_NUMBER_PATTERN
from tallycurve.functions.text import empty_to_null
from tallycurve.model import DATE, DOUBLE, INT, LONG, PLACE_KEYS, TEXT, schema
from tallycurve.operators.reshape import with_columns_evaluated_once

HTTP_OK = 200
ACCEPTED = "accepted"

FILE_CELLS = schema(
    file_id=LONG,
    line_no=INT,
    var_name=TEXT,
    region=TEXT,
    country=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
    date=DATE,
    var=LONG,
)
FILE_REJECTS = schema(file_id=LONG, line_no=INT, reason=TEXT, text=TEXT)

# Every quantifier is possessive, so no input can make the regex engine backtrack or recurse.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?>{_QUOTED}|[^",]*+)'
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?+"
_COORDINATE = rf'(?>{_DECIMAL}|"(?:{_DECIMAL})?+"|)'
_COUNT = rf'(?>{WHOLE_NUMBER_PATTERN}|"(?:{WHOLE_NUMBER_PATTERN})?+"|)'

_FIRST_LINE = r"\A\uFEFF?((?:[^\r\n]++|\r(?!\n))*+)"
_VALID_HEADER = rf'\A{_FIELD}(?:,{_FIELD}){{3}}(?:,(?>[0-9/-]++|"[0-9/-]++"))++\z'
_ID_FIELDS = rf"\A({_FIELD}),({_FIELD}),({_FIELD}),({_FIELD}),"
_VALID_ID_FIELDS = rf"\A{_FIELD},{_FIELD},{_COORDINATE},{_COORDINATE}"
_VALID_LINE = rf"{_VALID_ID_FIELDS}(?:,{_COUNT})++\z"
_VALID_QUOTING = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Fast path that covers nearly every line: unquoted counts that are too short to overflow.
_PLAIN_COUNTS = r"\A(?:,(?:[0-9]{1,18}+(?:\.0)?+)?+)++\z"


def validate_files(downloads: DataFrame) -> DataFrame:
    """Add each download's ``verdict`` and, if it is accepted, the ``dates`` from its header.

    The verdicts are ``failed``, ``empty``, ``bad_header`` and ``accepted``. A header needs four id
    fields followed by distinct, valid dates.
    """
    header, dates = col("__header"), col("dates")
    parsed_dates = transform(
        _fields_after_ids(header), lambda text: try_parse_date(text)
    )
    has_valid_dates = dates.isNotNull() & (
        size(array_distinct(array_compact(dates))) == size(dates)
    )
    verdict = (
        when(~col("status").eqNullSafe(HTTP_OK), "failed")
        .when(empty_to_null(col("body")).isNull(), "empty")
        .when(has_valid_dates, ACCEPTED)
        .otherwise("bad_header")
    )
    with_header = downloads.withColumn(
        "__header", regexp_extract("body", _FIRST_LINE, 1)
    )
    with_dates = with_columns_evaluated_once(
        with_header, dates=when(header.rlike(_VALID_HEADER), parsed_dates)
    ).drop("__header")
    validated_files = with_columns_evaluated_once(with_dates, verdict=verdict)
    return validated_files.withColumn("dates", when(col("verdict") == ACCEPTED, dates))


def validate_lines(validated_files: DataFrame) -> DataFrame:
    """Split validated files into non-empty lines, adding a ``reason`` to each rejected line.

    Every file keeps a row with ``line_no`` 1. A rejected file has only that row, with the whole
    body as its ``text`` and the verdict as its reason.
    """
    is_accepted = col("verdict") == ACCEPTED
    normalized_body = replace("body", lit("\r\n"), lit("\n"))
    line_array = when(is_accepted, split(normalized_body, "\n")).otherwise(
        array("body")
    )
    metadata_cols = [name for name in validated_files.columns if name != "body"]
    lines = validated_files.select(
        *metadata_cols, posexplode(line_array).alias("__index", "text")
    )
    is_header = col("__index") == 0
    text = col("text")
    reason = when(~is_header, _line_reject_reason(text)).when(
        ~is_accepted, col("verdict")
    )
    numbered_lines = lines.filter(is_header | (text != "")).withColumn(
        "line_no", col("__index") + 1
    )
    return with_columns_evaluated_once(numbered_lines, reason=reason).drop("__index")


def good_lines(lines: DataFrame) -> DataFrame:
    """Parse the valid data lines into packed series, with ``dates`` in file order."""
    text = col("text")
    region, country, lat, long = (
        _unquote(regexp_extract(text, _ID_FIELDS, group_index))
        for group_index in range(1, 5)
    )
    fields = {
        "region": region,
        "country": country,
        "lat": lat.cast(DOUBLE),
        "long": long.cast(DOUBLE),
        "counts": _extract_count_fields(text).try_cast("array<bigint>"),
    }
    valid_lines = lines.filter((col("line_no") > 1) & col("reason").isNull())
    return with_columns_evaluated_once(valid_lines, **fields).drop(
        "text", "reason", "verdict"
    )


def file_cells(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid line and date column, without deduplicating lines."""
    cells = good_lines(lines).select("*", posexplode("dates").alias("__day", "date"))
    return cells.withColumn("var", get("counts", col("__day"))).select(
        *FILE_CELLS.names
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Return the rejected files (null ``line_no``) and rejected lines, each with its raw text."""
    line_no = when(col("line_no") > 1, col("line_no")).alias("line_no")
    return lines.filter(col("reason").isNotNull()).select(
        "file_id", line_no, "reason", "text"
    )


def pack_file_places(
    lines: DataFrame, *file_cols: str, coordinates: bool = False
) -> DataFrame:
    """Deduplicate to one packed row per file and place, keeping the maximum count for each date.

    Group size is bounded by the source file, which already fit in a single value.
    """
    count_arrays = collect_list("counts")
    max_counts = aggregate(
        F.slice(count_arrays, 2, size(count_arrays)),
        count_arrays[0],
        lambda acc, counts: zip_with(acc, counts, lambda a, b: greatest(a, b)),
    )
    grouped = good_lines(lines).groupBy("file_id", *file_cols, *PLACE_KEYS)
    coord_aggs = [F.max(name).alias(name) for name in ("lat", "long") if coordinates]
    return grouped.agg(
        *coord_aggs, first("dates").alias("dates"), max_counts.alias("counts")
    )


def _line_reject_reason(line: Column) -> Column:
    num_dates = size("dates")
    counts_text = concat(
        lit(","), call_function("substring_index", line, lit(","), -num_dates)
    )
    ids_text = left(line, length(line) - length(counts_text))
    matches_fast_path = counts_text.rlike(_PLAIN_COUNTS) & ids_text.rlike(
        rf"{_VALID_ID_FIELDS}\z"
    )

    num_fields = regexp_count(regexp_replace(line, _QUOTED, ""), lit(",")) + 1
    has_overflow = exists(
        _extract_count_fields(line),
        lambda count: (count != "") & count.try_cast(LONG).isNull(),
    )
    return (
        when(matches_fast_path, None)
        .when(~line.rlike(_VALID_QUOTING), "broken_quoting")
        .when(num_fields != num_dates + 4, "field_count")
        .when(~line.rlike(_VALID_ID_FIELDS + ","), "bad_coordinate")
        .when(~line.rlike(_VALID_LINE) | has_overflow, "bad_count")
    )


def _fields_after_ids(line: Column, *tokens_to_remove: str) -> Column:
    """Return the fields after the fourth, assuming none of them contains a comma or a quote."""
    remainder = regexp_replace(line, _ID_FIELDS, "")
    for token in ('"', *tokens_to_remove):
        remainder = replace(remainder, lit(token))
    return split(remainder, ",")


def _extract_count_fields(line: Column) -> Column:
    return _fields_after_ids(line, ".0")


def _unquote(field: Column) -> Column:
    return empty_to_null(regexp_replace(field, r'\A"|"("?)', "$1"))
