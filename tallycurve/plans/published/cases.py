"""Build the long-format case table ``clean_data`` and the country totals ``days_since``."""

from __future__ import annotations

import math
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    size,
    transform,
    try_element_at,
)

from tallycurve import model
from tallycurve.functions.measures import total_or_zero
from tallycurve.model import (
    AREA_KEYS,
    CONFIRMED,
    METRICS,
    PLACE_KEYS,
    SERIES_KEYS,
    THRESHOLD,
)
from tallycurve.operators import geo, ranking
from tallycurve.operators.aggregates import country_rollup
from tallycurve.operators.packed import (
    add_series,
    pack_series,
    sum_series,
    unpack_series,
    unpack_aligned,
)
from tallycurve.operators.reshape import assign_where
from tallycurve.runtime import materialize
from tallycurve.sources.wide_feeds import CaseFeeds

DeltaMode = Literal["per_series", "run_on"]

COUNTRY_SERIES_KEYS = ("country", "var_name")


def clean_data(
    series: DataFrame,
    codes: DataFrame,
    deltas: DeltaMode = "per_series",
    centroids: DataFrame | None = None,
) -> DataFrame:
    """Build one row per metric, place and date, with its area, area centroid and two daily deltas.

    ``series`` holds the packed feeds. Both joins run before unpacking, while each series is still a
    single row. Pass the ``centroids`` of the full feeds if ``series`` is only a subset.
    """
    if deltas not in ("per_series", "run_on"):
        raise ValueError(f"Unknown deltas {deltas!r}")
    if centroids is None:
        centroids = compute_series_centroids(series)
    if deltas == "run_on":
        series = add_cross_series_deltas(series)
    return unpack_series(geo.geocode(series, codes, centroids)).select(
        *model.CLEAN_DATA_SCHEMA.names
    )


def area_cells(feeds: CaseFeeds, codes: DataFrame) -> DataFrame:
    """Build the case table without centroids, for jobs that do not produce maps."""
    return unpack_series(geo.resolve_areas(feeds.series(), codes))


def compute_series_centroids(series: DataFrame) -> DataFrame:
    """Compute area centroids from packed series, weighting each place by its number of dates."""
    return geo.area_centroids(series, weight=size("dates"))


def add_cross_series_deltas(series: DataFrame) -> DataFrame:
    """Make deltas carry across series boundaries, to match legacy output.

    Legacy output sorted a metric's rows by label, country and date and differenced them as one
    sequence, so a place's first two deltas depend on the previous place. Prepending the two
    preceding counts to each series is equivalent and avoids a window partition per metric.
    """
    last, second_last = (try_element_at("counts", lit(-offset)) for offset in (1, 2))
    places = ranking.add_group_row_numbers(series, ranking.ascending(*SERIES_KEYS))
    one_day_places = places.filter(size("counts") == 1)
    joined = ranking.join_at_offset(
        places, places, ["var_name"], -1, {"before": last, "before_that": second_last}
    )
    joined = ranking.join_at_offset(
        joined, one_day_places, ["var_name"], -2, {"two_back": last}
    )
    prior_counts = array(coalesce("before_that", "two_back"), "before")
    return joined.withColumn("counts", concat(prior_counts, "counts")).select(
        *series.columns
    )


def days_since(
    cases: DataFrame, threshold: int = THRESHOLD, base: DataFrame | None = None
) -> DataFrame:
    """Compute totals per country, date and metric, with ``days_since_100`` for confirmed cases.

    County and state rows are both summed, so a feed that reports both is double-counted.
    If ``base`` holds packed totals from :func:`sum_by_country`, the cases are added to them.
    """
    totals = pack_series(country_rollup(cases), COUNTRY_SERIES_KEYS, "var")
    if base is not None:
        totals = add_series(base, totals, COUNTRY_SERIES_KEYS)
    return align_totals(totals, threshold)


def sum_by_country(series: DataFrame, length: int | None = None) -> DataFrame:
    """Sum packed series by country and metric. Dates with only null counts sum to 0."""
    totals = sum_series(series.dropna(subset="country"), COUNTRY_SERIES_KEYS, length)
    return totals.withColumn(
        "counts", transform("counts", lambda n: coalesce(n, lit(0)))
    )


def area_totals(feeds: CaseFeeds, codes: DataFrame) -> DataFrame:
    """Sum the feeds into one packed series per metric and area."""
    return sum_series(
        geo.resolve_areas(feeds.series(), codes), ["var_name", *AREA_KEYS], feeds.length
    )


def series_days_since(
    series: DataFrame, length: int | None = None, threshold: int = THRESHOLD
) -> DataFrame:
    """Compute :func:`days_since` from packed series, avoiding a shuffle of long-format rows."""
    return align_totals(sum_by_country(series, length), threshold)


def align_totals(totals: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Convert packed totals from :func:`sum_by_country` into :func:`days_since` rows."""
    return _mask_unconfirmed_alignment(unpack_aligned(totals, threshold))


def unpack_in_series_order(series: DataFrame, cells_per_partition: int) -> DataFrame:
    """Return all cells sorted by metric, label, country and date, with 1-based row numbers.

    Only the packed series are sorted. Unpacking preserves the order within and across partitions.
    """
    order = [
        *ranking.order_by_members("var_name", METRICS),
        *ranking.ascending(*PLACE_KEYS),
    ]
    series = materialize(series.select(*SERIES_KEYS, "dates", "counts"))
    n_cells = series.agg(total_or_zero(size("dates"))).first()[0]
    ordered = ranking.sort_series(
        series, order, math.ceil(n_cells / cells_per_partition)
    )
    return ranking.add_row_numbers(unpack_series(ordered)).select(
        "position", *SERIES_KEYS, "date", "var"
    )


def _mask_unconfirmed_alignment(totals: DataFrame) -> DataFrame:
    is_other_metric = col("var_name") != CONFIRMED
    return assign_where(totals, is_other_metric, ["days_since_100"], None).select(
        *model.DAYS_SINCE_SCHEMA.names
    )
