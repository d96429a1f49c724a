"""Wide case feeds: one row per place, with four ID columns and a cumulative count per date.

A feed's dates come from its header, so they are known before any row is read. Date and country
filters can therefore be pushed down to the scan, and duplicate rows are merged before unpivoting.
No job has to shuffle the feeds in long format.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
    when,
)

from tallycurve.functions.numbers import cast_double
from tallycurve.functions.text import empty_to_null
from tallycurve.model import DOUBLE, LONG, PLACE_KEYS, SERIES_KEYS, InputError
from tallycurve.operators.filters import filter_members, filter_country
from tallycurve.operators.packed import (
    BLOCK_SIZE,
    aggregate_in_blocks,
    build_per_date_aggregates,
    unpack_series,
)
from tallycurve.operators.reshape import with_columns_evaluated_once, union_all
from tallycurve.runtime import run_concurrently
from tallycurve.sources.csv_tables import read_header, scan_text_csv, cast_strict

COORDINATES = ("lat", "long")
ID_COLUMNS = (*PLACE_KEYS, *COORDINATES)

# Lookback: the number of preceding counts needed for a row's first and second differences.
LEAD_IN = 2

# Date headers: 1/22/20, 1/22/2020, 2020-01-22, 20200122, and the identifier-safe d1_22_20.
_HEADER_DATE_PATTERNS = (
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{2}|\d{4})",
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    r"(?P<year>\d{4})(?P<month>\d\d)(?P<day>\d\d)",
    r"d(?P<month>\d\d?)_(?P<day>\d\d?)_(?P<year>\d{2}|\d{4})",
)


def parse_header_date(header: str) -> date:
    """Parse a column header as a date. Two-digit years are interpreted as 20yy."""
    for pattern in _HEADER_DATE_PATTERNS:
        if match := re.fullmatch(pattern, header, re.ASCII):
            century = 2000 if len(match["year"]) == 2 else 0
            try:
                return date(
                    century + int(match["year"]), int(match["month"]), int(match["day"])
                )
            except ValueError:
                break
    raise InputError(f"The header {header!r} is no date")


@dataclass(frozen=True)
class WideFeed:
    """One metric's feed. ``calendar`` is sorted ascending; dates from index ``start`` are selected."""

    metric: str
    rows: DataFrame
    calendar: tuple[date, ...]
    start: int = 0

    @classmethod
    def bind(cls, metric: str, df: DataFrame) -> WideFeed:
        """Build a feed, resolving ID columns by position and date columns (in any order) by name."""
        header = df.columns
        if len(header) < len(ID_COLUMNS):
            raise InputError(
                f"The {metric} feed needs a label, a country and two coordinates"
            )
        dates = [parse_header_date(name) for name in header[len(ID_COLUMNS) :]]
        if len(set(dates)) < len(dates):
            raise InputError(f"The {metric} feed has two columns for one date")
        for name in header[: len(ID_COLUMNS)]:
            if any(re.fullmatch(pattern, name) for pattern in _HEADER_DATE_PATTERNS):
                raise InputError(
                    f"The {metric} feed has the date {name} in place of an id column"
                )
        return cls(
            metric,
            df.toDF(*ID_COLUMNS, *map(_date_column_name, dates)),
            tuple(sorted(dates)),
        )

    @property
    def dates(self) -> tuple[date, ...]:
        """The selected dates."""
        return self.calendar[self.start :]

    @property
    def dates_read(self) -> tuple[date, ...]:
        """The selected dates, preceded by up to ``LEAD_IN`` lookback dates."""
        return self.calendar[max(self.start - LEAD_IN, 0) :]

    def since(self, day: date) -> WideFeed:
        """Return a copy with the selected dates restricted to ``day`` or later."""
        return replace(self, start=bisect_left(self.calendar, day, self.start))

    def packed(self) -> DataFrame:
        """Pack the ``dates_read`` columns into a ``counts`` array and add the metric name."""
        cast_exprs = ", ".join(
            f"CAST({_date_column_name(day)} AS BIGINT)" for day in self.dates_read
        )
        counts_expr = f"CAST(array({cast_exprs}) AS ARRAY<BIGINT>) AS counts"
        packed_df = (self.rows if self.dates else self.rows.limit(0)).selectExpr(
            *ID_COLUMNS, counts_expr
        )
        return packed_df.withColumn("var_name", lit(self.metric))


@dataclass(frozen=True)
class CaseFeeds:
    """A collection of feeds, one per metric. They may cover different dates and places."""

    feeds: tuple[WideFeed, ...]

    @classmethod
    def of(cls, dfs_by_metric: Mapping[str, DataFrame]) -> CaseFeeds:
        """Build feeds from wide DataFrames with numeric counts, keyed by metric."""
        return cls(
            tuple(WideFeed.bind(metric, df) for metric, df in dfs_by_metric.items())
        )

    @property
    def length(self) -> int:
        """The maximum length of a packed row's ``counts`` array."""
        return max(len(feed.dates_read) for feed in self.feeds)

    def only(self, *metrics: str) -> CaseFeeds:
        """Select the feeds for ``metrics``. The other feeds are not read."""
        return CaseFeeds(tuple(feed for feed in self.feeds if feed.metric in metrics))

    def in_country(self, country: str) -> CaseFeeds:
        """Filter every feed to a single country."""
        return CaseFeeds(
            tuple(replace(f, rows=filter_country(f.rows, country)) for f in self.feeds)
        )

    def in_countries(self, countries: Sequence[str] | DataFrame) -> CaseFeeds:
        """Filter every feed to ``countries`` (a list or a DataFrame) before deduplication."""
        filtered = (
            replace(f, rows=filter_members(f.rows, "country", countries))
            for f in self.feeds
        )
        return CaseFeeds(tuple(filtered))

    def since(self, day: date | None) -> CaseFeeds:
        """Select the dates from ``day`` onward. Daily changes still match the full history."""
        return CaseFeeds(tuple(feed.since(day or date.min) for feed in self.feeds))

    def last_dates(self) -> CaseFeeds:
        """Restrict each feed to its own latest date."""
        return CaseFeeds(
            tuple(f.since(max(f.calendar, default=date.min)) for f in self.feeds)
        )

    def latest_date(self) -> date | None:
        """Return the latest date across the non-empty feeds, reading only a single row."""
        newest_first = sorted(
            (f for f in self.feeds if f.dates), key=lambda f: f.dates[-1], reverse=True
        )
        return next(
            (feed.dates[-1] for feed in newest_first if not feed.rows.isEmpty()), None
        )

    def series(self) -> DataFrame:
        """Return one packed row per metric and place, merging duplicates by column-wise maximum."""
        if self.length > BLOCK_SIZE:
            return self._dated(
                aggregate_in_blocks(self._packed(), SERIES_KEYS, "max", COORDINATES)
            )
        coordinate_aggs = (F.max(name).alias(name) for name in COORDINATES)
        max_aggs = [
            *coordinate_aggs,
            build_per_date_aggregates("max", "count_{}", self.length).alias("counts"),
        ]
        if len(self.feeds) > 1:
            return self._dated(self._stacked().groupBy(*SERIES_KEYS).agg(*max_aggs))

        # A constant grouping key would stop later steps keyed by place from reusing this shuffle.
        deduped_df = self._stacked().groupBy(*PLACE_KEYS).agg(*max_aggs)
        return self._dated(deduped_df.withColumn("var_name", lit(self.feeds[0].metric)))

    def unmerged(self) -> DataFrame:
        """Return one packed row per input row, without deduplicating."""
        return self._dated(self._packed())

    def cells(self) -> DataFrame:
        """Unpivot to long format: one row per metric, place and date, including null counts."""
        return unpack_series(self.series())

    def _stacked(self) -> DataFrame:
        """Union all feeds and expand their counts into numbered columns.

        A scan that outputs a column per date generates a single method that takes the JVM minutes
        to optimize, so the scan outputs an array instead. The slice stops the optimizer from
        eliminating that array, and the lambda keeps the expansion out of whole-stage codegen.
        """
        packed_df = self._packed().withColumn(
            "counts", F.slice("counts", 1, self.length)
        )
        count_exprs = [f"get(counts, {i})" for i in range(self.length)]
        count_exprs[:1] = [
            f"transform(array({expr}), same -> same)[0]" for expr in count_exprs[:1]
        ]
        aliased_exprs = (f"{expr} AS count_{i}" for i, expr in enumerate(count_exprs))
        return packed_df.selectExpr("var_name", *ID_COLUMNS, *aliased_exprs)

    def _packed(self) -> DataFrame:
        return _clean_rows(union_all(feed.packed() for feed in self.feeds))

    def _dated(self, df: DataFrame) -> DataFrame:
        """Add each feed's ``dates`` to its rows and trim the padding from ``counts``."""
        feed_conditions = [
            (feed, col("var_name") == feed.metric) for feed in self.feeds
        ]
        dates = (
            when(condition, _calendar_literal(feed.dates))
            for feed, condition in feed_conditions
        )
        lengths = (
            when(condition, len(feed.dates_read)) for feed, condition in feed_conditions
        )
        has_padding = any(len(feed.dates_read) < self.length for feed in self.feeds)
        counts = (
            F.slice("counts", 1, coalesce(*lengths)) if has_padding else col("counts")
        )
        return df.select(
            "var_name",
            *ID_COLUMNS,
            coalesce(*dates).alias("dates"),
            counts.alias("counts"),
        )


def scan_tagged_feeds(
    spark: SparkSession, paths_by_metric: Mapping[str, str]
) -> CaseFeeds:
    """Read one wide CSV file or folder per metric."""
    scans = (
        partial(scan_wide_csv, spark, metric, path)
        for metric, path in paths_by_metric.items()
    )
    return CaseFeeds(tuple(run_concurrently(spark, *scans)))


def scan_wide_csv(spark: SparkSession, metric: str, path: str) -> WideFeed:
    """Read a wide CSV feed with any number of date columns.

    The header is validated eagerly, before any rows are processed. A non-numeric count or
    coordinate fails the job that reads it.
    """
    feed = WideFeed.bind(metric, scan_text_csv(spark, path, read_header(spark, path)))
    date_cols = [_date_column_name(day) for day in feed.calendar]

    # A cast per column would generate a method too large for the JVM to compile; a loop does not.
    raw_counts = _sql_array(date_cols, "STRING")
    counts = transform(
        raw_counts, lambda x: when(x != "NaN", cast_strict(x, LONG, "count"))
    )
    typed_df = with_columns_evaluated_once(feed.rows, counts=counts).withColumns(
        {name: cast_strict(col(name), DOUBLE, name) for name in COORDINATES}
    )
    count_exprs = (
        f"get(counts, {index}) AS {name}" for index, name in enumerate(date_cols)
    )
    return replace(feed, rows=typed_df.selectExpr(*ID_COLUMNS, *count_exprs))


def _clean_rows(df: DataFrame) -> DataFrame:
    cleaned_keys = {key: empty_to_null(col(key)) for key in PLACE_KEYS}
    return df.withColumns(
        cleaned_keys | {name: cast_double(col(name)) for name in COORDINATES}
    )


def _calendar_literal(dates: Sequence[date]) -> Column:
    """Build a date array from one literal; an expression per date would slow down plan analysis."""
    date_strings = split(lit(" ".join(map(str, dates))), " ")
    return array_remove(date_strings, "").cast("array<date>")


def _date_column_name(day: date) -> str:
    return "on_" + day.isoformat().replace("-", "_")


def _sql_array(exprs: Iterable[str], element_type: str) -> Column:
    """Build an array from SQL expressions, parsed in one call instead of column by column."""
    return F.expr(f"CAST(array({', '.join(exprs)}) AS ARRAY<{element_type}>)")
