"""Definitions shared by all jobs: metrics, keys, dashboard defaults and table schemas."""

from __future__ import annotations

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CONFIRMED = "conf"
DEATHS = "death"
RECOVERED = "recovered"
METRICS = (CONFIRMED, DEATHS, RECOVERED)

# The only country whose places are grouped by state; all others are reported at country level.
HOME_COUNTRY = "US"

# Curves are aligned on the day they reach this count.
THRESHOLD = 100

# Dashboard defaults: leaderboard sizes, start dates, the aligned-day window, and the range
# that the positivity map divides into bins.
TOP_AREAS = 19
TOP_STATES = 15
GROWTH_START = date(2020, 2, 19)
DAILY_NEW_START = date(2020, 2, 10)
FIRST_ALIGNED_DAY = -4
LAST_ALIGNED_DAY = 40
POSITIVITY_RANGE = (0.0051546391752577319, 0.25)

# Key columns. region, country and final_state are nullable and use null-safe equality.
PLACE_KEYS = ("region", "country")
AREA_KEYS = ("country", "final_state")
SERIES_KEYS = ("var_name", *PLACE_KEYS)
CELL_KEYS = (*SERIES_KEYS, "date")
STATE_DAY_KEYS = ("state", "date")

# The cumulative count, the current row's delta and the previous row's delta.
CASE_MEASURES = ("var", "new_cases_t0", "new_cases_t1")
TEST_COUNTS = ("positive", "negative", "pending", "hospitalized", "death", "total")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable columns."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_TEST_MEASURES_SCHEMA = schema(
    **dict.fromkeys(TEST_COUNTS, LONG), date_checked=TIMESTAMP
)

CASE_CELLS_SCHEMA = schema(
    var_name=TEXT, region=TEXT, country=TEXT, date=DATE, var=LONG
)
TEST_FEED_SCHEMA = schema(schema(state=TEXT, date=INT), _TEST_MEASURES_SCHEMA)
TEST_RECORDS_SCHEMA = schema(schema(state=TEXT, date=DATE), _TEST_MEASURES_SCHEMA)

CLEAN_DATA_SCHEMA = schema(
    date=DATE,
    country=TEXT,
    final_state=TEXT,
    var_name=TEXT,
    region=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
    var=LONG,
    new_cases_t0=LONG,
    new_cases_t1=LONG,
    city=INT,
    state_lat=DOUBLE,
    state_long=DOUBLE,
)
DAYS_SINCE_SCHEMA = schema(
    country=TEXT, date=DATE, var_name=TEXT, var=LONG, days_since_100=LONG
)
STATES_DAILY_TESTS_SCHEMA = schema(
    TEST_RECORDS_SCHEMA,
    daily_new_tst_rcrd=LONG,
    daily_new_tst_rcrd_t1=LONG,
    daily_new_positive=LONG,
    daily_new_positive_t1=LONG,
    full_state=TEXT,
    days_since_100=LONG,
)

PUBLISHED_TABLES = {
    "clean_data": CLEAN_DATA_SCHEMA,
    "days_since": DAYS_SINCE_SCHEMA,
    "states_daily_tests": STATES_DAILY_TESTS_SCHEMA,
}


class InputError(ValueError):
    """Raised when a job's input is missing or does not have the expected structure."""
