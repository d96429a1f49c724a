"""Dashboard filters.

Order matters: deltas and aligned days depend on the full history, and the latest date on the
unfiltered table, so views must compute them before filtering.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallycurve.model import FIRST_ALIGNED_DAY, HOME_COUNTRY, LAST_ALIGNED_DAY
from tallycurve.operators.joins import join_lookup
from tallycurve.runtime import materialize


def filter_mask(df: DataFrame, mask: Column, keep: bool = True) -> DataFrame:
    """Keep rows where ``mask`` is true or, with ``keep=False``, where it is false or null."""
    return df.filter(mask if keep else ~mask.eqNullSafe(True))


def filter_members(
    df: DataFrame, column: str, members: Sequence[object] | DataFrame
) -> DataFrame:
    """Keep rows whose ``column`` is in ``members``, a list or a DataFrame with that column."""
    if isinstance(members, DataFrame):
        return _semi_join(df, members.dropna(subset=column), [column])
    return df.filter(col(column).isin(list(members)))


def filter_metric(df: DataFrame, metric: str) -> DataFrame:
    """Keep rows for the given metric."""
    return df.filter(col("var_name") == metric)


def filter_country(df: DataFrame, country: str | None = HOME_COUNTRY) -> DataFrame:
    """Apply the country filter shared by all case dashboard sheets; ``None`` keeps all rows."""
    return df if country is None else df.filter(col("country") == country)


def filter_date_from(df: DataFrame, start: date) -> DataFrame:
    """Keep rows dated on or after ``start``."""
    return df.filter(col("date") >= lit(start))


def filter_range(df: DataFrame, column: str, low: object, high: object) -> DataFrame:
    """Keep rows whose ``column`` is between ``low`` and ``high``, inclusive."""
    return df.filter(col(column).between(low, high))


def filter_day_window(
    df: DataFrame, after: int = FIRST_ALIGNED_DAY - 1, through: int = LAST_ALIGNED_DAY
) -> DataFrame:
    """Keep rows whose aligned day is greater than ``after`` and at most ``through``."""
    return filter_range(df, "days_since_100", after + 1, through)


def latest_date(df: DataFrame, as_of: date | None = None) -> Column:
    """Return the maximum date in ``df``. If it is known, pass it as ``as_of`` to avoid a scan."""
    return df.agg(F.max("date")).scalar() if as_of is None else lit(as_of)


def latest_snapshot(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Keep rows on the table's latest date; series with no row on that date are dropped."""
    return df.filter(col("date") == latest_date(df, as_of))


def latest_in_context(
    df: DataFrame, context: Column, as_of: date | None = None
) -> DataFrame:
    """Filter by ``context``, then keep the rows on the latest remaining date."""
    return latest_snapshot(df.filter(context), as_of)


def cross_filter(
    df: DataFrame, selection_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Semi-join to ``selection_df`` on ``keys``. A missing or empty selection keeps all rows."""
    if selection_df is None or selection_df.isEmpty():
        return df
    return _semi_join(df, selection_df, keys)


def _semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return join_lookup(
        df, materialize(lookup_df.select(*keys).distinct()), keys, "left_semi"
    )
