"""Streaming jobs for cell updates. Each writes its tables and checkpoint under ``output_dir``.

Per-series state is held in Spark's state store, so state size scales with the number of places.
History grows daily and is stored in the Parquet tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, struct, when

from tallycurve.functions.dates import day_trunc, hour_trunc
from tallycurve.model import (
    BOOLEAN,
    CASE_MEASURES,
    CELL_KEYS,
    CONFIRMED,
    DATE,
    TIMESTAMP,
    LONG,
    PLACE_KEYS,
    SERIES_KEYS,
    TEXT,
    THRESHOLD,
    schema,
)
from tallycurve.operators.aggregates import max_row_per_key
from tallycurve.operators.filters import filter_metric
from tallycurve.operators.geo import resolve_areas
from tallycurve.operators.joins import broadcast_if_small, null_safe_join
from tallycurve.plans.revisions import updates
from tallycurve.plans.revisions.updates import UPDATE_ORDER
from tallycurve.sources import files
from tallycurve.sources.keyed_table import KeyedTable
from tallycurve.streaming.runner import StreamJob

_COUNTRY_DAY_KEYS = ("var_name", "country", "date")
_AREA_DAY_SCHEMA = schema(var_name=TEXT, country=TEXT, final_state=TEXT, date=DATE)
_AREA_CELLS_SCHEMA = schema(updates.TIMESTAMPED_CELLS, final_state=TEXT)
_AREA_TOTALS_SCHEMA = schema(_AREA_DAY_SCHEMA, places=LONG, var=LONG)

_COUNTRY_HOUR_SCHEMA = schema(country=TEXT, hour_start=TIMESTAMP)
_MESSAGES_SCHEMA = schema(
    _COUNTRY_HOUR_SCHEMA, update_id=LONG, back_dated=BOOLEAN, withdrawn=BOOLEAN
)
_VOLUME_SCHEMA = schema(
    _COUNTRY_HOUR_SCHEMA, updates=LONG, back_dated=LONG, withdrawn=LONG
)


def latest_counts(updates_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the latest count per series. Late revisions to earlier dates do not overwrite it."""
    latest_df = max_row_per_key(
        updates.cell_updates(updates_df), SERIES_KEYS, ["date", *UPDATE_ORDER]
    )
    table = KeyedTable(
        updates_df.sparkSession,
        files.join(output_dir, "latest_counts"),
        latest_df.schema,
        SERIES_KEYS,
    )
    return StreamJob(latest_df, table, table.upsert)


def build_threshold_alerts_job(
    updates_df: DataFrame, output_dir: str, threshold: int = THRESHOLD
) -> StreamJob:
    """Maintain one alert per place for its first report of at least ``threshold`` confirmed cases.

    Reports are ordered by publication time. If the latest count is corrected to below the
    threshold, the alert is retained and ``still_reached`` is set to false.
    """
    first_crossing = F.min(
        when(col("var") >= threshold, struct(*UPDATE_ORDER, "date", "var"))
    )
    latest_report = F.max(struct("date", *UPDATE_ORDER, "var"))
    alerts_df = (
        filter_metric(updates.cell_updates(updates_df), CONFIRMED)
        .groupBy(*PLACE_KEYS)
        .agg(
            *(
                first_crossing[name].alias(name)
                for name in ("update_id", "published_at", "date", "var")
            ),
            (latest_report["var"] >= threshold).eqNullSafe(True).alias("still_reached"),
        )
        .dropna(subset="update_id")
    )
    table = KeyedTable(
        updates_df.sparkSession,
        files.join(output_dir, "alerts"),
        alerts_df.schema,
        PLACE_KEYS,
    )
    return StreamJob(alerts_df, table, table.upsert)


def daily_changes(updates_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each cell's count and deltas. A late update also recomputes the next two rows."""
    path = files.join(output_dir, "daily_changes")
    table = KeyedTable(
        updates_df.sparkSession,
        path,
        updates.CHANGE_CELLS,
        CELL_KEYS,
        cluster_by=SERIES_KEYS,
    )

    def process_batch(batch_df: DataFrame) -> None:
        start_dates_df = updates.get_earliest_update_dates(batch_df)
        if table.exists():
            start_dates_df = broadcast_if_small(start_dates_df)
        history_df = null_safe_join(
            table.read(matching=start_dates_df.select(*SERIES_KEYS)),
            start_dates_df,
            SERIES_KEYS,
        )
        table.upsert(updates.compute_revised_rows(history_df, batch_df))

    return StreamJob(
        updates_df,
        table,
        process_batch,
        present=lambda df: df.select(*CELL_KEYS, *CASE_MEASURES),
    )


def area_totals(
    updates_df: DataFrame, state_codes_df: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain daily totals per area. A correction replaces the cell's previous contribution.

    Affected totals are recomputed from the stored cells rather than incremented, so replaying a
    micro-batch cannot double-count.
    """
    spark = updates_df.sparkSession
    area_day_keys = _AREA_DAY_SCHEMA.names
    cells_table = KeyedTable(
        spark,
        files.join(output_dir, "area_cells"),
        _AREA_CELLS_SCHEMA,
        CELL_KEYS,
        _COUNTRY_DAY_KEYS,
    )
    totals_table = KeyedTable(
        spark, files.join(output_dir, "area_totals"), _AREA_TOTALS_SCHEMA, area_day_keys
    )

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = cells_table.read(matching=batch_df.select(*CELL_KEYS)).drop(
            "final_state"
        )
        latest_df = max_row_per_key(
            batch_df.unionByName(stored_df), CELL_KEYS, UPDATE_ORDER
        )
        area_groups = cells_table.upsert_into_groups(
            resolve_areas(latest_df, state_codes_df), area_day_keys
        ).groupBy(*area_day_keys)
        totals_table.upsert(
            area_groups.agg(count("*").alias("places"), F.sum("var").alias("var"))
        )

    return StreamJob(updates.cell_updates(updates_df), totals_table, process_batch)


def update_volume(updates_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain hourly counts of updates, backdated updates and withdrawals per country.

    Messages are deduplicated by ID, so a redelivered message counts once however late it arrives.
    """
    spark = updates_df.sparkSession
    hour_keys = _COUNTRY_HOUR_SCHEMA.names
    messages_table = KeyedTable(
        spark,
        files.join(output_dir, "messages"),
        _MESSAGES_SCHEMA,
        ["update_id"],
        hour_keys,
    )
    volume_table = KeyedTable(
        spark, files.join(output_dir, "update_volume"), _VOLUME_SCHEMA, hour_keys
    )
    published_at = col("published_at")
    messages_df = updates.cell_updates(updates_df).select(
        "country",
        hour_trunc(published_at).alias("hour_start"),
        "update_id",
        (datediff(day_trunc(published_at), "date") > 1).alias("back_dated"),
        col("var").isNull().alias("withdrawn"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        hourly_groups = messages_table.upsert_into_groups(
            batch_df.distinct(), hour_keys
        ).groupBy(*hour_keys)
        flag_counts = (
            count_if(flag).alias(flag) for flag in ("back_dated", "withdrawn")
        )
        volume_table.upsert(
            hourly_groups.agg(count("*").alias("updates"), *flag_counts)
        )

    return StreamJob(messages_df, volume_table, process_batch)
