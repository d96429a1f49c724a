"""Measures derived from each place's confirmed, death and recovery counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    first,
    flatten,
    get,
    posexplode,
    struct,
    transform,
    when,
)

from tallycurve.functions.measures import sum_where
from tallycurve.model import (
    AREA_KEYS,
    CONFIRMED,
    DEATHS,
    METRICS,
    RECOVERED,
    SERIES_KEYS,
)
from tallycurve.operators.geo import resolve_areas
from tallycurve.operators.packed import get_count_on_date, repartition_series
from tallycurve.operators.reshape import with_columns_evaluated_once
from tallycurve.runtime import materialize


def compute_active_cases(series: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute the three metric totals, active cases and case fatality ratio per area and date.

    A place contributes to a measure only if it has all the required counts, so nulls are never
    treated as 0. Metrics are matched within the area's partition, before each place is exploded.
    """
    packed = struct("dates", "counts")
    with_areas = resolve_areas(
        series.select(*SERIES_KEYS, "dates", "counts"), state_codes
    )
    places = (
        repartition_series(materialize(with_areas), AREA_KEYS)
        .groupBy("region", *AREA_KEYS, "__slice")
        .agg(
            *(first(when(col("var_name") == m, packed), True).alias(m) for m in METRICS)
        )
    )
    date_arrays = array_compact(array(*(f"{metric}.dates" for metric in METRICS)))
    with_days = with_columns_evaluated_once(
        places, days=array_distinct(flatten(date_arrays))
    )
    counts = {metric: get(f"{metric}_counts", col("day")) for metric in METRICS}
    confirmed, deaths, recovered = map(col, (CONFIRMED, DEATHS, RECOVERED))
    active = confirmed - deaths - recovered
    has_both_counts = confirmed.isNotNull() & deaths.isNotNull()
    denominator = sum_where(has_both_counts, CONFIRMED)
    return (
        with_columns_evaluated_once(
            with_days,
            **{f"{metric}_counts": _counts_on_days(metric) for metric in METRICS},
        )
        .select("*", posexplode("days").alias("day", "date"))
        .withColumns(counts)
        .groupBy(*AREA_KEYS, "date")
        .agg(
            F.sum(confirmed).alias("confirmed"),
            F.sum(deaths).alias("deaths"),
            F.sum(recovered).alias("recovered"),
            count(active).alias("complete_places"),
            F.sum(active).alias("active"),
            when(
                denominator > 0, sum_where(has_both_counts, DEATHS) / denominator
            ).alias("fatality_ratio"),
        )
    )


def _counts_on_days(metric: str) -> Column:
    """Return a place's ``metric`` counts aligned with its ``days`` array."""
    dates = col(f"{metric}.dates")
    counts = col(f"{metric}.counts")
    reindexed_counts = transform(
        "days", lambda day: get_count_on_date(day, dates, counts)
    )
    return when(dates != col("days"), reindexed_counts).otherwise(counts)
