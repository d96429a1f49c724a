"""Pass extra fields from the API responses through to the test table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    map_from_entries,
    max_by,
    posexplode,
    struct,
)

from tallycurve.functions.text import empty_to_null
from tallycurve.model import (
    STATE_DAY_KEYS,
    STATES_DAILY_TESTS_SCHEMA,
    TEST_RECORDS_SCHEMA,
    InputError,
)
from tallycurve.operators.aggregates import max_row_per_key
from tallycurve.operators.joins import shuffled
from tallycurve.plans.published.testing import states_daily_tests
from tallycurve.runtime import materialize, repartition_across_cores
from tallycurve.sources.csv_tables import sink_csv
from tallycurve.sources.json_records import RECORD
from tallycurve.sources.testing_answers import (
    RECORD_ORDER,
    answer_records,
    judge_records,
)

# Each extra field becomes a column. Exceeding this limit indicates a broken feed and fails the job.
MAX_FIELDS = 10_000

_RECORD_KEYS = ["response_id", "record_no"]


def pass_through_test_fields(
    responses: DataFrame, codes: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the CSV table in ``folder``, and return its extra fields in long format.

    All values for a state and day come from its latest record. If a field name collides with
    another column (case-insensitively), underscores are appended to its header.
    """
    responses = repartition_across_cores(responses)
    records = answer_records(judge_records(responses))
    latest_records = materialize(max_row_per_key(records, STATE_DAY_KEYS, RECORD_ORDER))
    fields = materialize(
        _extract_extra_fields(responses)
        .join(
            shuffled(latest_records.select(*_RECORD_KEYS, *STATE_DAY_KEYS)),
            _RECORD_KEYS,
        )
        .groupBy(*_RECORD_KEYS, *STATE_DAY_KEYS, "field")
        .agg(empty_to_null(max_by("value", "position")).alias("value"))
    )
    names = sorted(
        row.field for row in fields.select("field").distinct().take(MAX_FIELDS + 1)
    )
    if len(names) > MAX_FIELDS:
        raise InputError(f"The answers have more than {MAX_FIELDS} different fields")

    field_map = map_from_entries(collect_list(struct("field", "value")))
    fields_by_day = shuffled(
        fields.groupBy(*STATE_DAY_KEYS).agg(field_map.alias("further"))
    )
    table = states_daily_tests(
        latest_records.join(fields_by_day, list(STATE_DAY_KEYS), "left"), codes
    )
    extra_cols = [
        col("further")[name].alias(header)
        for name, header in _build_headers(names).items()
    ]
    derived_cols = STATES_DAILY_TESTS_SCHEMA.names[len(TEST_RECORDS_SCHEMA) :]
    sink_csv(
        table.select(*TEST_RECORDS_SCHEMA.names, *extra_cols, *derived_cols), folder
    )
    return fields.select(*STATE_DAY_KEYS, "field", "value", "response_id")


def _extract_extra_fields(responses: DataFrame) -> DataFrame:
    """Extract each object's unknown fields with their positions. Non-strings stay as JSON text."""
    objects = posexplode(from_json("body", "array<map<string, string>>"))
    return (
        responses.select("response_id", objects.alias("index", "object"))
        .select(
            "response_id",
            (col("index") + 1).alias("record_no"),
            posexplode("object").alias("position", "field", "value"),
        )
        .filter(~col("field").isin(RECORD.names))
    )


def _build_headers(names: Sequence[str]) -> dict[str, str]:
    used_names = {"", *STATES_DAILY_TESTS_SCHEMA.names}
    headers = {}
    for name in names:
        headers[name] = name
        while headers[name].lower() in used_names:
            headers[name] += "_"
        used_names.add(headers[name].lower())
    return headers
