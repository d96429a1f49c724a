"""Data quality checks and repairs for the case feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    struct,
    try_element_at,
    when,
)

from tallycurve.functions.measures import sum_where
from tallycurve.functions.places import label_code
from tallycurve.kernels.isotonic import repair_all
from tallycurve.model import (
    CASE_MEASURES,
    CELL_KEYS,
    CONFIRMED,
    DEATHS,
    METRICS,
    PLACE_KEYS,
    RECOVERED,
    SERIES_KEYS,
)
from tallycurve.operators import filters, packed
from tallycurve.operators.aggregates import record_count, sum_by
from tallycurve.operators.joins import null_safe_join
from tallycurve.operators.reshape import union_all
from tallycurve.operators.series import date_window
from tallycurve.plans.published.cases import add_cross_series_deltas


def check_feed_consistency(series: DataFrame) -> DataFrame:
    """Find places that are missing from a feed or report more deaths and recoveries than cases.

    Each place's three packed series are collected into one row to avoid shuffling individual cells.
    """
    entries = collect_list(struct("var_name", struct("dates", "counts")))
    places = series.groupBy(*PLACE_KEYS).agg(map_from_entries(entries).alias("feeds"))

    def get_count_or_zero(metric: str) -> Column:
        count = packed.get_count_on_date(
            col("date"), f"{metric}.dates", f"{metric}.counts"
        )
        return coalesce(count, lit(0))

    presence_flags = {f"in_{metric}": col(metric).isNotNull() for metric in METRICS}
    daily_rows = (
        places.select(
            *PLACE_KEYS, *(try_element_at("feeds", lit(m)).alias(m) for m in METRICS)
        )
        .withColumns(presence_flags)
        .select("*", posexplode_outer(f"{CONFIRMED}.dates").alias("day", "date"))
    )
    confirmed = get(f"{CONFIRMED}.counts", col("day"))
    is_inconsistent = confirmed < get_count_or_zero(DEATHS) + get_count_or_zero(
        RECOVERED
    )
    return (
        daily_rows.withColumn("impossible", when(is_inconsistent, col("date")))
        .filter(col("impossible").isNotNull() | ~least(*presence_flags))
        .groupBy(*PLACE_KEYS, *presence_flags)
        .agg(
            F.count("impossible").alias("impossible_days"),
            F.min("impossible").alias("first_impossible"),
        )
    )


def find_feed_conflicts(unmerged: DataFrame) -> DataFrame:
    """Find cells where a place's duplicate feed rows conflict, which the case table does not show.

    ``unmerged`` has one packed row per feed row. Only series with duplicate keys are unpacked.
    """
    duplicate_keys = record_count(unmerged, SERIES_KEYS).filter(col("record_count") > 1)
    return (
        packed.unpack_series(
            null_safe_join(unmerged, duplicate_keys, SERIES_KEYS, "left_semi")
        )
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("var").alias("reports"),
            F.min("var").alias("least_var"),
            F.max("var").alias("kept_var"),
        )
        .filter(col("least_var") < col("kept_var"))
    )


def run_on_drift(series: DataFrame) -> DataFrame:
    """Find country totals that differ between per-series and cross-series (``run_on_*``) deltas.

    The two can differ only on a series' first two dates, so only those are unpacked.
    """
    delta_columns = CASE_MEASURES[1:]

    def unpack_first_two_dates(df: DataFrame) -> DataFrame:
        return packed.unpack_series(
            packed.drop_last_dates(df, greatest(size("dates") - 2, lit(0)))
        )

    cross_series_names = {name: f"run_on_{name}" for name in delta_columns}
    variants = [
        unpack_first_two_dates(series),
        unpack_first_two_dates(add_cross_series_deltas(series)).withColumnsRenamed(
            cross_series_names
        ),
    ]
    totals = sum_by(
        union_all(variants),
        ["country", "var_name", "date"],
        [*delta_columns, *cross_series_names.values()],
    )
    return totals.filter(array(*delta_columns) != array(*cross_series_names.values()))


def find_unresolved_labels(
    cases: DataFrame, codes: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find home-country labels that match no known state, with the reason and confirmed count."""
    is_latest_date = col("date") == filters.latest_date(cases, as_of)
    label = col("region")
    labels = (
        filters.filter_country(cases)
        .withColumn(
            "confirmed",
            when(is_latest_date & (col("var_name") == CONFIRMED), col("var")),
        )
        .groupBy(label, "final_state")
        .agg(F.max("confirmed").alias("confirmed"))
    )
    reason = (
        when(label.isNull(), "no_label")
        .when(label.contains(","), "unknown_code")
        .otherwise("no_comma")
    )
    known_states = codes.select(col("name").alias("final_state"))
    return labels.join(known_states, "final_state", "left_anti").select(
        label, reason.alias("reason"), label_code(label).alias("token"), "confirmed"
    )


def audit_double_counts(cases: DataFrame) -> DataFrame:
    """Measure double counting where a state reports at both state and county level."""
    state_total = col("state_var")
    county_total = col("county_var")
    return (
        _compare_state_and_county_totals(cases)
        .dropna(subset=["state_var", "county_var"])
        .withColumn("counted_twice", least(state_total, county_total))
        .withColumn("unassigned", state_total - county_total)
    )


def net_trend(cases: DataFrame) -> DataFrame:
    """Return the home country's daily totals, both as on the dashboard and net of double counting.

    A state-level row includes its counties, so the net total uses the greater of the two figures.
    """
    gross_total = coalesce(
        col("state_var") + col("county_var"), "state_var", "county_var"
    )
    return (
        _compare_state_and_county_totals(cases)
        .groupBy("var_name", "date")
        .agg(
            F.sum(gross_total).alias("var"),
            F.sum(greatest("state_var", "county_var")).alias("net_var"),
        )
    )


def downward_revisions(series: DataFrame) -> DataFrame:
    """Find counts below their series' running maximum, with that peak and its most recent date.

    Only the few packed series that contain a decrease are unpacked and sorted.
    """
    running_window = date_window(SERIES_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count, peak = col("var"), col("peak_var")
    return (
        packed.unpack_series(series.filter(packed.has_decrease()))
        .select(*CELL_KEYS, count, F.max(count).over(running_window).alias("peak_var"))
        .withColumn(
            "peak_date", F.max(when(count == peak, col("date"))).over(running_window)
        )
        .filter(count < peak)
        .withColumn("shortfall", peak - count)
    )


def monotone_repair(series: DataFrame) -> DataFrame:
    """Return each non-null count with its isotonic fit, from the closest non-decreasing series.

    Only series with a decrease are sent to the Python UDF; the others are already monotonic.
    """
    counts_to_repair = when(packed.has_decrease(), col("counts"))
    fit = arrow_udf(repair_all, "array<double>")(counts_to_repair)
    unpacked = packed.unpack_series(
        packed.drop_null_counts(series).withColumn("fit", fit), position="row"
    )
    repaired = coalesce(get("fit", col("row")), col("var").cast("double"))
    return unpacked.select(
        *packed.key_columns(series), "date", "var", repaired.alias("repaired")
    )


def _compare_state_and_county_totals(cases: DataFrame) -> DataFrame:
    is_county = col("city") == 1
    return (
        filters.filter_country(cases)
        .dropna(subset="var")
        .groupBy("var_name", "final_state", "date")
        .agg(
            sum_where(~is_county, "var").alias("state_var"),
            sum_where(is_county, "var").alias("county_var"),
            count_if(is_county).alias("counties"),
        )
    )
