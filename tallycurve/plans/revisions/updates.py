"""Apply a log of single-cell updates to the case table.

Updates can be late, out of order or duplicated. A cell's latest update is the one published last,
with ties broken by the highest id, so results do not depend on how the log is batched or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, max_by, struct, when

from tallycurve.functions.text import empty_to_null
from tallycurve.model import (
    CASE_CELLS_SCHEMA,
    CASE_MEASURES,
    CELL_KEYS,
    TIMESTAMP,
    LONG,
    SERIES_KEYS,
    schema,
)
from tallycurve.operators.aggregates import max_row_per_key, group_for_sort_aggregate
from tallycurve.operators.joins import broadcast_if_small, null_safe_join
from tallycurve.operators.reshape import union_all
from tallycurve.operators.series import add_previous_deltas, add_deltas

UPDATE_ORDER = ("published_at", "update_id")

# A stored cell records the update that set it; both columns are null for a cell from the feeds.
TIMESTAMPED_CELLS = schema(CASE_CELLS_SCHEMA, published_at=TIMESTAMP, update_id=LONG)
CHANGE_CELLS = schema(TIMESTAMPED_CELLS, new_cases_t0=LONG, new_cases_t1=LONG)


def cell_updates(update_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Normalize the place columns of a batch or streaming update log to match the case table."""
    place_cols = {
        "region": empty_to_null(col("state")),
        "country": empty_to_null(col("country")),
    }
    return update_log.withColumns(place_cols).select(
        *TIMESTAMPED_CELLS.names, *extra_cols
    )


def get_latest_updates(update_log: DataFrame) -> DataFrame:
    """Return the latest update for each cell in ``update_log``."""
    return max_row_per_key(cell_updates(update_log), CELL_KEYS, UPDATE_ORDER)


def get_latest_updates_on_last_date(
    update_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest update per cell, for only the last date in each ``keys`` group."""
    cells = cell_updates(update_log)
    last_dates = broadcast_if_small(
        cells.groupBy(*keys).agg(F.max("date").alias("date"))
    )
    return max_row_per_key(
        null_safe_join(cells, last_dates, [*keys, "date"], "left_semi"),
        CELL_KEYS,
        UPDATE_ORDER,
    )


def get_earliest_update_dates(update_log: DataFrame) -> DataFrame:
    """Return each series in ``update_log`` with its earliest updated date as ``start``."""
    return (
        cell_updates(update_log).groupBy(*SERIES_KEYS).agg(F.min("date").alias("start"))
    )


def compute_revised_rows(history: DataFrame, update_log: DataFrame) -> DataFrame:
    """Return the rows affected by ``update_log``, with their new counts and deltas.

    ``history`` is the table's rows joined with :func:`get_earliest_update_dates`. Updating a cell
    also affects the deltas of the next two rows in its series. ``action`` is ``inserted``,
    ``updated``, or ``confirmed`` when a newer update leaves every measure unchanged.
    """
    is_newer = col("newer")
    is_anchor = col("date").isNull()
    old_version = struct(*(_old_column(name).alias(name) for name in UPDATE_ORDER))
    latest_cols = {
        c: when(is_newer, col(c)).otherwise(_old_column(c))
        for c in ("var", *UPDATE_ORDER)
    }
    df = (
        _combine_history_and_updates(history, update_log)
        .withColumn("newer", struct(*UPDATE_ORDER) > old_version)
        .withColumns(latest_cols)
    )

    delta = coalesce(
        when(is_anchor, _old_column("new_cases_t0")), "new_cases_t0", lit(0)
    )
    df = add_deltas(df, SERIES_KEYS, {"new_cases_t0": "var"}).withColumn(
        "new_cases_t0", delta
    )
    df = add_previous_deltas(df, SERIES_KEYS, {"new_cases_t1": "new_cases_t0"}).fillna(
        0, "new_cases_t1"
    )

    is_unchanged = least(
        *(col(name).eqNullSafe(_old_column(name)) for name in CASE_MEASURES)
    )
    action = (
        when(_old_column("date").isNull(), "inserted")
        .when(~is_unchanged, "updated")
        .when(is_newer, "confirmed")
    )
    with_action = df.filter(~is_anchor).select(
        *CHANGE_CELLS.names, action.alias("action")
    )
    return with_action.dropna(subset="action")


def _combine_history_and_updates(
    history: DataFrame, update_log: DataFrame
) -> DataFrame:
    """Return the updated series' cells with their stored values (``old_*``) and latest update.

    Rows before a series' earliest update cannot change. They are aggregated into one anchor row
    with a null date before the shuffle, so the cost of a new day is independent of history length.
    """
    date_key = when(col("date") >= col("start"), col("date"))
    history_cols = ("date", *CASE_MEASURES, *UPDATE_ORDER)
    stored = history.groupBy(*SERIES_KEYS, date_key.alias("date")).agg(
        *(max_by(name, "date").alias(f"old_{name}") for name in history_cols)
    )
    latest_update = F.max(struct(*UPDATE_ORDER, "var"))
    return group_for_sort_aggregate(
        union_all([stored, cell_updates(update_log)]), CELL_KEYS
    ).agg(
        *(latest_update[name].alias(name) for name in (*UPDATE_ORDER, "var")),
        *(F.max(_old_column(name)).alias(f"old_{name}") for name in history_cols),
    )


def _old_column(name: str) -> Column:
    return col(f"old_{name}")
