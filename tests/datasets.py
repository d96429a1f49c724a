"""Small input tables that cover edge cases.

All data is synthetic, including the deliberately corrupted files and API responses.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallycurve.sources.tables import SCHEMAS

CODES = [
    ("WA", "Washington"),
    ("GA", "Georgia"),
    ("DC", "Washington, D.C."),
    ("NV", "Nevada"),
]
CODES += [(f"S{letter}", f"State {letter}") for letter in "ABCDEFGHIJKLMNOPQR"]

HOME_LABELS = [
    *(name for code, name in CODES if code != "NV"),
    None,
    "",
    " ",
    "*",
    ",",
    "King County, WA",
    "Padded,\tWA\xa0",
    "Lower, wa",
    "Second, WA, GA",
    "Third, Ward, GA",
    "Trailing,",
    "Unknown, ZZ",
    "Washoe, NV",
    "Clark, NV",
    "Washington ",
    '"Quoted" \\ ship',
    "Two\nlines\r\nmore",
    "#hash",
    "\ufffd",
    "\U0001f600",
]
PLACES = [(label, "US") for label in HOME_LABELS] + [
    (label, country)
    for country in (
        "Georgia",
        "Korea, South",
        "R\u00e9al",
        "Re\u0301al",
        "us",
        "US ",
        "",
        None,
    )
    for label in (None, "North", "Town, WA", "Georgia")
]

# The feeds have different end dates, date gaps, and out-of-order date columns.
_DAYS = [date(2020, 2, 6) + timedelta(days) for days in range(40)]
CALENDARS = {
    "conf": _DAYS[20:] + _DAYS[:16] + _DAYS[18:20],
    "death": _DAYS,
    "recovered": _DAYS[3:25] + _DAYS[26:-2],
}


def awkward(
    seed: int = 0, calendars: Mapping[str, Sequence[date]] = CALENDARS
) -> dict[str, pa.Table]:
    """Generate edge-case data for every input table, keyed by table name."""
    rng = random.Random(seed)
    states = [code for code, _ in CODES] + [
        "wa",
        " WA",
        "GA\u2003",
        "ZZ",
        " ",
        "",
        None,
    ]
    area_names = [*HOME_LABELS, "washington", "Nevada", "Korea, South"]
    state_pairs = [(name, code) for code, name in CODES]
    state_pairs += [
        (None, "ZZ"),
        (None, "WA"),
        ("Washington", " WA"),
        ("Georgia", "WA"),
        (None, None),
    ]
    rows_by_table = {
        "case_updates": _generate_updates(rng),
        "case_files": _generate_downloads(rng),
        "test_feed": _generate_test_rows(rng, states),
        "test_responses": _generate_responses(rng, states[-12:]),
        "state_codes": CODES,
        "area_selections": [(9, "Nowhere"), *((8, name) for name in area_names)]
        + [(rng.randrange(6), rng.choice(area_names)) for _ in range(30)],
        "state_selections": [
            (9, "Nowhere", "WA"),
            *((8, *pair) for pair in state_pairs),
        ]
        + [(rng.randrange(6), *rng.choice(state_pairs)) for _ in range(30)],
        "watched_countries": [("US",), ("Korea, South",), ("Atlantis",)],
    }
    feeds = {f"{metric}_feed": _feed(rng, days) for metric, days in calendars.items()}
    return feeds | {name: table(name, rows) for name, rows in rows_by_table.items()}


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema for ``table_name``."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_wide_table(days: Sequence[date], rows: Iterable[tuple]) -> pa.Table:
    """Build a wide-format feed from (label, country, lat, long, counts...) tuples."""
    id_fields = {
        "state": pa.string(),
        "country": pa.string(),
        "lat": pa.float64(),
        "long": pa.float64(),
    }
    schema = pa.schema(
        id_fields | {f"d{day.month}_{day.day}_{day:%y}": pa.int64() for day in days}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(tables: Mapping[str, pa.Table], data_dir: Path) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _feed(rng: random.Random, days: Sequence[date]) -> pa.Table:
    def random_coordinate(limit: int) -> float | None:
        edge_cases = [None, math.nan, 0.0, -0.0, float(limit), -limit - 0.5, -1.0]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.3
            else round(rng.uniform(-3, 3), 4)
        )

    rows = []
    for place in PLACES:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            counts = dict(zip(sorted(days), _counts(rng, len(days))))
            rows.append(
                (
                    *place,
                    random_coordinate(90),
                    random_coordinate(180),
                    *map(counts.get, days),
                )
            )
    rng.shuffle(rows)
    return make_wide_table(days, rows)


def _counts(rng: random.Random, length: int) -> list[int | None]:
    max_increment = rng.choice([0, 1, 10, 10, 40])
    null_rate = rng.choice([0, 0, 0.1, 0.1, 0.9, 1])
    total, counts = 0, []
    for _ in range(length):
        total += rng.randint(-max_increment // 4, max_increment)
        count = rng.choice([0, -1, 100]) if rng.random() < 0.02 else total
        counts.append(None if rng.random() < null_rate else count)
    return counts


def _random_timestamp(rng: random.Random) -> datetime:
    day = datetime(2020, 3, rng.choice([15, 16, 17, 20]), tzinfo=UTC)
    return day + timedelta(
        seconds=rng.choice([0, 3599.999999, 3600, 43_200.5, 86_399.999999])
    )


def _generate_updates(rng: random.Random) -> list[tuple]:
    places = rng.sample(PLACES, 14)
    places += [(None, "US"), ("", "US"), ("New, WA", "US"), (None, "Newland")]
    days = [_DAYS[0] - timedelta(1), *_DAYS[:2], *_DAYS[15:19], *_DAYS[-2:]]
    days += [_DAYS[-1] + timedelta(offset) for offset in (1, 2, 4)]
    rows = [
        (
            update_id,
            *rng.choice(places),
            None,
            None,
            rng.choice(list(CALENDARS)),
            rng.choice(days),
            rng.choice([None, None, 0, -1, 99, 100, 100, 250]),
            _random_timestamp(rng),
        )
        for update_id in rng.sample(range(-100, 2_000), 700)
    ]
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _generate_test_rows(
    rng: random.Random, states: Sequence[str | None]
) -> list[tuple]:
    days = [*range(20200225, 20200230), *range(20200301, 20200317)]
    days += [None, 0, 200315, 20200230, 20201301, -20200301, 120200301]

    def random_count() -> int | None:
        return rng.choice([None, 0, -1, 10, 21, 97, 99, 100, 388, 500])

    rows = [
        (
            rng.choice(states),
            rng.choice(days),
            *(random_count() for _ in range(6)),
            rng.choice([None, _random_timestamp(rng)]),
        )
        for _ in range(1_100)
    ]
    return rows + rng.choices(rows, k=50)


def _generate_downloads(rng: random.Random) -> list[tuple]:
    labels = [
        "A",
        '"A"',
        "",
        '""',
        '"B, WA"',
        '"say ""hi"""',
        '""""',
        " pad ",
        "back\\",
        "a\rb",
    ]
    invalid_labels = ['"open', 'in"side', '"a"b', ' "a"']
    numbers = ["0", "5", "5.0", '"7"', "", '""', "-1", "007", "-0.0"]
    invalid_numbers = ["5.", ".5", "+5", " 5", "1e3", "n/a", '"1,204"', "\u0665", "5\r"]
    invalid_dates = [
        "2/30/20",
        "Notes",
        "",
        "3/1/20 ",
        "2020-3-1",
        "3/1/020",
        "00000101",
        "2020-03-01",
    ]
    date_formats = [
        "{0.month}/{0.day}/{0:%y}",
        "{0:%m/%d/%Y}",
        "{0:%Y-%m-%d}",
        '"{0:%Y%m%d}"',
    ]

    def sample_value(valid: Sequence[str], invalid: Sequence[str]) -> str:
        return rng.choice(invalid if rng.random() < 0.04 else valid)

    def generate_csv_line(num_date_cols: int) -> str:
        id_fields = [
            sample_value(labels, invalid_labels),
            rng.choice(["US", '"Korea, South"', ""]),
        ]
        id_fields += [
            sample_value([*numbers, "-12.50"], invalid_numbers) for _ in range(2)
        ]
        num_counts = num_date_cols + rng.choice([0] * 20 + [-1, 1])
        counts = [
            sample_value(numbers, [*invalid_numbers, "12.5", "5.00", str(2**63)])
            for _ in range(num_counts)
        ]
        return sample_value([",".join(id_fields + counts)], ["", " ", ","])

    def generate_csv_body() -> str:
        days = rng.sample(
            [date(2020, 3, day) for day in range(1, 6)], rng.randint(1, 4)
        )
        header = [rng.choice(["state", '"Area, local"', ""]), "country", "lat", "long"]
        header += [
            sample_value([rng.choice(date_formats).format(day)], invalid_dates)
            for day in days
        ]
        lines = [
            ",".join(header),
            *(generate_csv_line(len(days)) for _ in range(rng.choice([0, 3, 12, 12]))),
        ]
        newline = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", "", "\ufeff"])
            + newline.join(lines)
            + rng.choice(["", newline])
        )

    malformed_bodies = [
        None,
        "",
        "\ufeff",
        "\n",
        "<html>busy</html>",
        "a,b,c,d",
        "\na,b,c,d,3/1/20",
    ]
    return [
        (
            file_id,
            rng.choice(["north", "south", "east", "west"]),
            rng.choice(list(CALENDARS)),
            _random_timestamp(rng),
            rng.choice([200] * 10 + [None, 206]),
            body,
        )
        for file_id, body in enumerate(
            [*malformed_bodies, *(generate_csv_body() for _ in range(90))]
        )
    ]


def _generate_responses(
    rng: random.Random, states: Sequence[str | None]
) -> list[tuple]:
    counts = [
        None,
        0,
        5,
        120,
        400,
        -3,
        "77",
        "8.0",
        5.0,
        12345678.0,
        12.5,
        "n/a",
        " 5",
        True,
        [1],
    ]
    timestamps = [
        "2020-03-17T20:15:00Z",
        "2020-02-30T00:00:00Z",
        "2020-03-17T24:00:00Z",
        "late",
    ]
    field_values = {
        "state": [*states, "WA", 'say "1.5" \\'],
        "date": [
            20200315,
            20200316,
            "20200317",
            20200319,
            20200226,
            20200230,
            "2020-03-17",
            None,
        ],
        "dateChecked": timestamps,
        "Total": [1],
        "notes": [{"total": 2.5, "more": [None]}, "1.5e3"],
    }
    field_values |= dict.fromkeys(["positive", "total"], counts)
    field_values |= dict.fromkeys(
        ["negative", "pending", "hospitalized", "death"], [*counts, 2**63]
    )

    def generate_json_body() -> str:
        records = [
            {
                field: rng.choice(values)
                for field, values in field_values.items()
                if rng.random() < 0.95
            }
            for _ in range(rng.randrange(8))
        ]
        return json.dumps(records, indent=rng.choice([None, 1]))

    record = '{"state": "WA", "date": 20200331, "total": 1}'
    malformed_bodies = [
        None,
        "",
        "null",
        record,
        f"[{record}",
        f"[{record}] x",
        f"[{record}]]",
        f"[{record}],[{record}]",
    ]
    malformed_bodies += [
        f"[{record}, 1]",
        f"[{record}, null]",
        f"[[{record}]]",
        f"[{record}]".replace('"', "'"),
    ]
    responses = [(200, body) for body in malformed_bodies]
    responses += [
        (rng.choice([200] * 9 + [None, 503]), generate_json_body()) for _ in range(80)
    ]
    return [
        (response_id, _random_timestamp(rng), *response)
        for response_id, response in enumerate(responses)
    ]
