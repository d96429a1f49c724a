"""The feeds merged with all updates, as one packed row per series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallycurve.functions.numbers import cast_double
from tallycurve.model import CELL_KEYS, DATE, DOUBLE, METRICS, SERIES_KEYS
from tallycurve.operators.aggregates import max_row_per_key
from tallycurve.operators.joins import null_safe_join, shuffled
from tallycurve.operators.packed import (
    get_count_on_date,
    repartition_series,
    unpack_series,
    drop_null_counts,
)
from tallycurve.operators.reshape import with_columns_evaluated_once, union_all
from tallycurve.plans.published.refresh import case_feed_path
from tallycurve.plans.revisions.updates import UPDATE_ORDER, cell_updates
from tallycurve.runtime import run_concurrently, materialize
from tallycurve.sources.csv_tables import scan_text_csv, sink_csv
from tallycurve.sources.wide_feeds import COORDINATES


def merge_updates_into_series(series: DataFrame, log: DataFrame) -> DataFrame:
    """Upsert each cell's latest update into the packed ``series`` and materialize the result.

    A series that appears only in the log takes the coordinates of its latest update.
    """
    latest_updates = max_row_per_key(
        cell_updates(log, *COORDINATES), CELL_KEYS, UPDATE_ORDER
    )
    revisions = latest_updates.groupBy(*SERIES_KEYS).agg(
        map_from_entries(collect_list(struct("date", "var"))).alias("revised"),
        F.max(struct(*UPDATE_ORDER, *COORDINATES)).alias("newest"),
    )
    revised_counts = col("revised")
    is_from_feed = col("dates").isNotNull()

    def get_merged_count(day: Column) -> Column:
        revised_count = when(map_contains_key(revised_counts, day), revised_counts[day])
        return revised_count.otherwise(get_count_on_date(day, "dates", "counts"))

    all_dates = coalesce(
        array_union("dates", map_keys(revised_counts)),
        "dates",
        map_keys(revised_counts),
    )
    joined = with_columns_evaluated_once(
        null_safe_join(series, shuffled(revisions), SERIES_KEYS, "full"),
        days=sort_array(all_dates),
    )
    coordinates = [
        when(is_from_feed, col(c)).otherwise(col("newest")[c]) for c in COORDINATES
    ]
    counts = when(revised_counts.isNull(), col("counts")).otherwise(
        transform("days", get_merged_count)
    )
    merged = joined.select(*SERIES_KEYS, *map(cast_double, coordinates), "days", counts)
    return materialize(merged.toDF(*SERIES_KEYS, *COORDINATES, "dates", "counts"))


def last_known_totals(series: DataFrame) -> DataFrame:
    """Compute totals per metric, country and calendar day, forward-filling each place's last count.

    No per-place rows are filled in. Deltas are summed per country and day, and the totals are their
    running sums. ``carried_places`` and ``carried_var`` are the forward-filled portion.
    """
    group_keys = ["var_name", "country"]
    day = col("date")
    is_first_report = col("position") == 0
    daily_delta = F.sum(
        when(is_first_report, col("var")).otherwise(col("new_cases_t0"))
    )
    group_window = Window.partitionBy(*group_keys).orderBy(day)
    last_day = series.agg(F.max(array_max("dates"))).scalar()
    running_totals = (
        unpack_series(
            drop_null_counts(repartition_series(series, group_keys)),
            position="position",
        )
        .groupBy(*group_keys, day)
        .agg(
            F.sum(count_if(is_first_report)).over(group_window).alias("places"),
            F.sum(daily_delta).over(group_window).alias("total"),
            count("*").alias("fresh_places"),
            F.sum("var").alias("fresh_total"),
            date_sub(lead(day).over(group_window), 1).alias("through"),
        )
        .withColumn("through", coalesce("through", last_day))
    )
    carried_places, carried_total = (
        col(name) - when(col("age") == 0, col(f"fresh_{name}")).otherwise(0)
        for name in ("places", "total")
    )
    daily_totals = running_totals.select(
        "*", posexplode(sequence(day, "through")).alias("age", "day")
    )
    return daily_totals.select(
        *group_keys, "day", "places", "total", carried_places, carried_total
    ).toDF(*group_keys, "date", "places", "var", "carried_places", "carried_var")


def republish_wide_feeds(series: DataFrame, folder: str) -> DataFrame:
    """Overwrite one wide CSV feed per metric in the refresh's input format, and read them back."""
    metric_dates = (
        series.select("var_name", explode("dates").alias("date")).distinct().collect()
    )
    days_by_metric: dict[str, list[date]] = {metric: [] for metric in METRICS}
    for metric, day in sorted(metric_dates):
        days_by_metric.setdefault(metric, []).append(day)
    publish_jobs = (
        partial(_republish_feed, series, metric, days_by_metric[metric], folder)
        for metric in days_by_metric
    )
    return union_all(run_concurrently(series.sparkSession, *publish_jobs))


def _republish_feed(
    series: DataFrame, metric: str, days: Sequence[date], folder: str
) -> DataFrame:
    path = case_feed_path(folder, quote(metric, safe=""))
    headers = [str(day) for day in days]
    date_array = lit(headers).cast("array<date>")
    counts = transform(
        date_array, lambda day: get_count_on_date(day, "dates", "counts")
    )
    date_columns = (
        f"cells[{index}] AS `{header}`" for index, header in enumerate(headers)
    )
    wide = with_columns_evaluated_once(
        series.filter(col("var_name") == metric), cells=counts
    )
    wide = wide.selectExpr("region AS state", "country", *COORDINATES, *date_columns)
    sink_csv(wide, path)
    return scan_text_csv(series.sparkSession, path, wide.columns).select(
        lit(metric).alias("var_name"),
        col("state").alias("region"),
        "country",
        *(col(name).cast(DOUBLE) for name in COORDINATES),
        lit(len(days)).alias("date_columns"),
        lit(min(days, default=None)).cast(DATE).alias("first_date"),
        lit(max(days, default=None)).cast(DATE).alias("last_date"),
        array_join(array(*headers).cast("array<string>"), ",", "").alias("counts"),
    )
