"""Stored tables that are updated incrementally with revisions.

Every job here writes only the changed rows, in a single atomic commit. Jobs are idempotent, so
rerunning one with the same input or after a failure is always safe. Each table records a
fingerprint of the feeds it was initialized from, and reloads them when they change.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tallycurve import model
from tallycurve.model import (
    CELL_KEYS,
    CONFIRMED,
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    STATE_DAY_KEYS,
    TEXT,
    schema,
)
from tallycurve.operators.aggregates import max_row_per_key
from tallycurve.operators.filters import filter_members
from tallycurve.operators.geo import resolve_areas
from tallycurve.operators.joins import fits_broadcast, shuffled
from tallycurve.operators.packed import index_of, threshold_counts
from tallycurve.operators.reshape import conform_to_schema, union_all
from tallycurve.plans.published import cases
from tallycurve.plans.published.testing import states_daily_tests
from tallycurve.plans.revisions import updates
from tallycurve.plans.revisions.case_store import CaseStore, FeedCells
from tallycurve.runtime import materialize
from tallycurve.sources.keyed_table import KeyedTable, fingerprint
from tallycurve.sources.testing_answers import RESPONSE_RECORDS, RECORD_ORDER

REVISED_CASES = schema(updates.CHANGE_CELLS, final_state=TEXT, action=TEXT)

# The published columns, each row's source response, and positive before nulls are filled with 0.
STORED_TESTS = schema(
    model.STATES_DAILY_TESTS_SCHEMA,
    response_id=LONG,
    record_no=INT,
    fetched_at=TIMESTAMP,
    reported_positive=LONG,
)


def split_into_time_batches(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches covering equal intervals of ``timestamp_col``."""
    ts = col(timestamp_col)
    min_ts, max_ts = df.agg(unix_micros(F.min(ts)), unix_micros(F.max(ts))).first()
    if min_ts is None:
        return []
    span = max_ts + 1 - min_ts
    bounds = [
        timestamp_micros(lit(min_ts + span * i // num_batches))
        for i in range(num_batches + 1)
    ]
    return [
        df.filter((ts >= start) & (ts < end)) for start, end in zip(bounds, bounds[1:])
    ]


def merge_case_updates(
    series: DataFrame, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Store the packed feeds and upsert each batch of updates, preserving earlier updates.

    Returns the stored table's cells. ``action`` is ``kept`` for a cell unchanged from the feeds,
    ``updated`` for one that has changed, or ``inserted`` for one added by an update.
    """
    store = CaseStore.open(series, path, updates.TIMESTAMPED_CELLS)
    for batch in batches:
        store.revisions.upsert(_filter_newer_updates(batch, store.revisions))
    return store.read_actions()


def _filter_newer_updates(batch: DataFrame, table: KeyedTable) -> DataFrame:
    """Return each cell's latest update in ``batch``, unless ``table`` has it or a newer one.

    A small batch looks up its cells by key. For a large batch that lookup would shuffle the stored
    rows anyway, so all stored versions go into the aggregation, which drops the superseded ones.
    """
    if not table.exists():
        return updates.get_latest_updates(batch)
    incoming = updates.cell_updates(batch)
    keys_df = incoming.select(*CELL_KEYS)
    stored = (
        table.read(matching=keys_df)
        if fits_broadcast(keys_df)
        else table.versions("stored")
    )

    # Break ties in favour of the stored row, so replaying a batch writes nothing.
    candidates = union_all([incoming, stored.withColumn("stored", lit(True))])
    latest = max_row_per_key(candidates, CELL_KEYS, [*updates.UPDATE_ORDER, "stored"])
    return latest.filter(col("stored").isNull())


def refresh_clean_data(
    series: DataFrame, update_log: DataFrame, state_codes: DataFrame, path: str
) -> tuple[CaseStore, DataFrame]:
    """Store the case table and overlay the rows changed by ``update_log``.

    Returns the table and the changed rows, each with its ``action``. Changes are relative to the
    feeds, not the last run, so ``update_log`` must be the full log, and a retry reports them again.
    """
    store = CaseStore.open(resolve_areas(series, state_codes), path, REVISED_CASES)
    history = store.feeds.history(updates.get_earliest_update_dates(update_log))
    revised = updates.compute_revised_rows(
        conform_to_schema(history, schema(updates.CHANGE_CELLS, start=DATE)), update_log
    )
    changed = materialize(
        resolve_areas(revised.filter(col("action") != "confirmed"), state_codes)
    )
    store.revisions.start_from(changed, fingerprint(changed))
    return store, store.revisions.read()


def refresh_days_since(
    series: DataFrame, update_log: DataFrame, path: str
) -> tuple[KeyedTable, DataFrame]:
    """Store the country totals and recompute them for the countries in ``update_log``.

    Returns the table, and its rows joined with their original values from the packed feeds. A new
    total is the feed total, minus the replaced cells, plus the latest updates. A revision crossing
    the 100-case threshold shifts all of a country's aligned days, so all its rows are replaced.
    """
    table = KeyedTable(series.sparkSession, path, model.DAYS_SINCE_SCHEMA, ["country"])
    totals = materialize(cases.sum_by_country(series))
    source_fingerprint = fingerprint(totals.withColumn("dates", xxhash64("dates")))
    table.start_from(cases.align_totals(totals), source_fingerprint)

    replaced = FeedCells.of(series).among(updates.cell_updates(update_log))
    delta_dfs = [
        replaced.withColumn("var", -col("var")),
        updates.get_latest_updates(update_log),
    ]
    deltas = union_all(
        df.select(*cases.COUNTRY_SERIES_KEYS, "date", "var") for df in delta_dfs
    )
    affected_totals = filter_members(
        totals, "country", update_log.select("country").distinct()
    )
    table.upsert(cases.days_since(deltas, base=affected_totals))
    return table, _join_old_totals(table.read(), totals)


def _join_old_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each row's count and aligned day from ``totals``, which stays packed for the join."""
    join_keys = list(cases.COUNTRY_SERIES_KEYS)
    old_totals = threshold_counts(totals).select(
        *join_keys, "dates", "counts", "rows_below"
    )
    index = index_of(col("date"), "dates")
    aligned_day = when(
        (col("var_name") == CONFIRMED) & (index >= 0), index - col("rows_below")
    )
    return df.join(shuffled(old_totals), join_keys, "left").select(
        *df.columns,
        get("counts", index).alias("old_var"),
        aligned_day.alias("old_days_since_100"),
    )


def upsert_test_records(
    feed_records: DataFrame,
    batches: Iterable[DataFrame],
    state_codes: DataFrame,
    path: str,
) -> KeyedTable:
    """Store the test table and upsert each batch of response records, preserving earlier ones.

    A record replaces the whole row for its state and day. This can shift the state's daily deltas
    and all its aligned days, so each state in a batch is recomputed and replaced in full.
    """

    def merge_and_recompute(stored: DataFrame, records: DataFrame) -> DataFrame:
        reported = stored.withColumn("positive", col("reported_positive"))
        candidates = union_all([conform_to_schema(reported, RESPONSE_RECORDS), records])
        latest = max_row_per_key(candidates, STATE_DAY_KEYS, RECORD_ORDER)
        return states_daily_tests(
            latest.withColumn("reported_positive", col("positive")), state_codes
        )

    table = KeyedTable(state_codes.sparkSession, path, STORED_TESTS, ["state"])
    feed_records = materialize(feed_records)
    response_rows = table.read().dropna(subset="response_id")
    table.start_from(
        merge_and_recompute(response_rows, feed_records),
        fingerprint(feed_records, state_codes),
    )
    for batch in batches:
        table.upsert(
            merge_and_recompute(table.read(matching=batch.select("state")), batch)
        )
    return table
