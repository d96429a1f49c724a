"""Point-in-time views of the update log: version history, as-of totals and reporting delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tallycurve.functions.dates import day_trunc, seconds_since_midnight
from tallycurve.model import (
    CASE_CELLS_SCHEMA,
    CELL_KEYS,
    TIMESTAMP,
    INT,
    LONG,
    PLACE_KEYS,
    schema,
)
from tallycurve.operators import ranking
from tallycurve.operators.aggregates import max_row_per_key, percentiles, sum_by
from tallycurve.operators.joins import broadcast_if_small, null_safe_join
from tallycurve.operators.reshape import conform_to_schema, union_all
from tallycurve.plans.revisions.updates import UPDATE_ORDER, cell_updates
from tallycurve.runtime import materialize

VERSIONS_SCHEMA = schema(
    CASE_CELLS_SCHEMA[: len(CELL_KEYS)],
    version=INT,
    update_id=LONG,
    var=LONG,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)

# A cell with about this many updates is too large for one window partition.
HOT_KEY_THRESHOLD = 20_000
_SAMPLES_PER_HOT_KEY = 50

# A distinct count is exact up to 2**14 values and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def revision_history(
    log: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return every version of each cell's count with its validity interval (SCD Type 2).

    An update that repeats the previous count does not create a version. Most keys use one shuffle
    and a window, while hot keys use a range sort that distributes them across the cluster. Both
    paths are exact, so the sample used to detect hot keys affects only performance.
    """
    updates = cell_updates(log)
    sample_fraction = min(_SAMPLES_PER_HOT_KEY / hot_key_threshold, 1.0)
    sampled_counts = (
        updates.select(*CELL_KEYS)
        .sample(sample_fraction, seed=0)
        .groupBy(*CELL_KEYS)
        .count()
    )
    hot_keys = materialize(
        sampled_counts.filter(
            col("count") >= hot_key_threshold * sample_fraction
        ).select(*CELL_KEYS)
    )
    if hot_keys.isEmpty():
        return _build_versions_by_window(updates)
    hinted_hot_keys = broadcast_if_small(hot_keys, bounded_by=hot_keys)
    return union_all(
        [
            _build_versions_by_window(
                null_safe_join(updates, hinted_hot_keys, CELL_KEYS, "left_anti")
            ),
            _build_versions_by_sort(
                null_safe_join(updates, hinted_hot_keys, CELL_KEYS, "left_semi")
            ),
        ]
    )


def totals_as_known(log: DataFrame) -> DataFrame:
    """Compute each country's total per date as of the end of every publication day.

    To avoid replicating cells for every later day, each contributes only its day-to-day deltas.
    These are summed per country, accumulated, and then forward-filled over days without updates.
    """
    group_keys = ["country", "var_name", "date"]
    updates = cell_updates(log).withColumn("day", day_trunc(col("published_at")))
    latest_per_day = max_row_per_key(updates, [*CELL_KEYS, "day"], UPDATE_ORDER)

    measures = {
        "places": lit(1),
        "counted": col("var").isNotNull().cast("int"),
        "var": coalesce("var", lit(0)),
    }
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("day")
    deltas = latest_per_day.withColumns(
        {
            name: measure - lag(measure, 1, 0).over(cell_window)
            for name, measure in measures.items()
        }
    )
    group_window = Window.partitionBy(*group_keys).orderBy("day")
    running_totals = sum_by(deltas, [*group_keys, "day"], list(measures)).select(
        *group_keys,
        "day",
        lead("day").over(group_window).alias("until"),
        *(F.sum(name).over(group_window).alias(name) for name in measures),
    )

    def is_valid_on(day: Column) -> Column:
        return (day >= col("day")) & (col("until").isNull() | (day < col("until")))

    publication_days = updates.agg(collect_set("day")).scalar()
    return running_totals.withColumn("days", publication_days).select(
        explode(F.filter("days", is_valid_on)).alias("as_of"),
        *group_keys,
        "places",
        when(col("counted") > 0, col("var")).alias("var"),
    )


def estimate_reporting_places(log: DataFrame) -> DataFrame:
    """Estimate the distinct places and countries with a count, per metric and date and overall.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect an estimate.
    The overall rows, with a null date, merge the daily sketches instead of rescanning the log.
    """
    # Hashing skips nulls, so a label-only key could collide with a country-only key.
    place_hash = xxhash64(*(coalesce(name, lit("")) for name in PLACE_KEYS))
    sketch_keys = {"places": place_hash, "countries": col("country")}
    sketches = (
        theta_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in sketch_keys.items()
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in sketch_keys
    )
    group_keys = ["var_name", "date"]
    daily_sketches = (
        cell_updates(log).dropna(subset="var").groupBy(*group_keys).agg(*sketches)
    )
    return daily_sketches.groupingSets([group_keys, ["var_name"]], *group_keys).agg(
        *estimates
    )


def compute_reporting_delay(log: DataFrame) -> DataFrame:
    """Compute per-country percentiles of seconds from a cell's start of day to its first report.

    Cells dated before the start of the log are revisions of the feeds and are excluded.
    """
    log_start_date = log.agg(day_trunc(F.min("published_at"))).scalar()
    first_reports = (
        cell_updates(log)
        .filter(col("date") >= log_start_date)
        .groupBy(*CELL_KEYS)
        .agg(seconds_since_midnight(col("date"), F.min("published_at")).alias("delay"))
    )
    return percentiles(first_reports, ["country"], "delay", (50, 90, 99), "cells")


def _build_versions_by_window(updates: DataFrame) -> DataFrame:
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy(*UPDATE_ORDER)
    changes = updates.withColumn("before", lag(struct("var")).over(cell_window)).filter(
        _starts_new_version()
    )
    version_columns = {
        "version": row_number().over(cell_window),
        "valid_from": col("published_at"),
        "valid_to": lead("published_at").over(cell_window),
    }
    return conform_to_schema(changes.withColumns(version_columns), VERSIONS_SCHEMA)


def _build_versions_by_sort(updates: DataFrame) -> DataFrame:
    ordered = ranking.add_group_row_numbers(
        updates.distinct(), ranking.ascending(*CELL_KEYS, *UPDATE_ORDER)
    )
    with_previous = ranking.join_at_offset(
        ordered, ordered, CELL_KEYS, -1, {"before": struct("var")}
    )
    changes = with_previous.filter(_starts_new_version()).select(*updates.columns)
    numbered = ranking.add_group_row_numbers(
        changes, ranking.ascending(*UPDATE_ORDER), CELL_KEYS
    )
    intervals = ranking.join_at_offset(
        numbered, numbered, CELL_KEYS, 1, {"valid_to": col("published_at")}
    )
    versions = intervals.withColumnsRenamed(
        {"position": "version", "published_at": "valid_from"}
    )
    return conform_to_schema(versions, VERSIONS_SCHEMA)


def _starts_new_version() -> Column:
    """Check if an update starts a version; ``before`` is null only on a cell's first update."""
    return ~col("before").eqNullSafe(struct("var"))
