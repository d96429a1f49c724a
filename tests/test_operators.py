"""Test the reusable operators against brute-force results and their invariants."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallycurve.kernels.isotonic import fit_isotonic
from tallycurve.model import CELL_KEYS, SERIES_KEYS
from tallycurve.operators import aggregates, filters, packed, ranking, reshape, series
from tallycurve.operators.geo import resolve_areas
from tallycurve.operators.joins import null_safe_join
from tallycurve.operators.zones import label_connected_zones
from tallycurve.plans.published.cases import clean_data
from tallycurve.sources.state_codes import build_code_table
from tallycurve.sources.tables import read_feeds, read_table
from tests import datasets
from tests.helpers import assert_tables_equal, run_reference_sql, sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module")
def feeds(spark, awkward_dir):
    return read_feeds(spark, awkward_dir)


def test_unpack_series_returns_one_row_per_feed_row_and_date(feeds, awkward_dir):
    expected = run_reference_sql(awkward_dir, "feed_rows")
    assert_tables_equal(
        packed.unpack_series(feeds.unmerged()).select(*expected.column_names), expected
    )


def test_packed_and_windowed_operators_agree(feeds):
    df = series.add_deltas(
        feeds.cells().select(*CELL_KEYS, "var"), SERIES_KEYS, {"new_cases_t0": "var"}
    )
    df = series.add_previous_deltas(df, SERIES_KEYS, {"new_cases_t1": "new_cases_t0"})
    df = series.add_days_since_threshold(df, SERIES_KEYS, "var").fillna(
        0, df.columns[-2:]
    )
    assert_tables_equal(
        packed.unpack_aligned(packed.pack_series(df, SERIES_KEYS, "var")), df
    )


@pytest.mark.parametrize(
    "day", [date(2020, 1, 1), date(2020, 2, 7), date(2020, 2, 23), date.max]
)
def test_date_pruning_matches_row_filter(feeds, day):
    assert_tables_equal(
        feeds.since(day).cells(), filters.filter_date_from(feeds.cells(), day)
    )


@pytest.mark.parametrize("column", ["var", "new_cases_t0"])
def test_packed_sums_match_long_format_sums(feeds, column):
    pruned = feeds.since(date(2020, 2, 20))
    keys = ["var_name", "country"]
    sums = packed.sum_series(pruned.series(), keys, changes=column != "var")
    actual = packed.unpack_series(sums).select(*keys, "date", col("var").alias(column))
    assert_tables_equal(
        actual, aggregates.sum_by(pruned.cells(), [*keys, "date"], [column])
    )


def test_run_on_deltas_cross_series_with_one_or_two_dates(spark, tmp_path):
    days = [date(2020, 3, 1) + timedelta(n) for n in range(3)]
    dates_by_feed = {"conf": days[:1], "death": days[:2], "recovered": days}
    data_dir = datasets.write(datasets.awkward(1, dates_by_feed), tmp_path)
    codes = read_table(spark, data_dir, "state_codes")
    with settings(spark, NO_COALESCE_CONF):
        table = clean_data(read_feeds(spark, data_dir).series(), codes, "run_on")
        assert_tables_equal(table, run_reference_sql(data_dir, "clean_data_run_on"))


def test_resolve_areas_with_custom_home_country_and_code_table(spark):
    places = [("Halifax, NS", "Canada"), ("Yukon", "Canada"), ("King County, WA", "US")]
    df = spark.createDataFrame(places, "region string, country string")
    areas = resolve_areas(
        df, build_code_table(spark, {"Nova Scotia": "NS"}), home="Canada"
    )
    assert sorted_rows(areas.select("final_state")) == [
        ("Nova Scotia",),
        ("US",),
        ("Yukon",),
    ]


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    left = spark.createDataFrame([(None, 1), ("", 2)], "k string, a int")
    right = spark.createDataFrame([(None, 3), ("x", 4)], "k string, b int")
    joined = null_safe_join(left, right, ["k"], "full")
    assert sorted_rows(joined) == [("", 2, None), ("x", None, 4), (None, 1, 3)]


def test_mask_and_complement_cover_all_rows(spark):
    df = spark.createDataFrame([("US",), ("Italy",), (None,)], "country string")
    is_us = col("country") == "US"
    assert sorted_rows(filters.filter_mask(df, is_us)) == [("US",)]
    assert sorted_rows(filters.filter_mask(df, is_us, keep=False)) == [
        ("Italy",),
        (None,),
    ]
    assigned = reshape.assign_where(df, ~is_us, ["country"], "other")
    assert sorted_rows(assigned) == [("US",), ("other",), (None,)]


def test_day_window_is_half_open(spark):
    days = spark.range(-10, 50).toDF("days_since_100")
    assert sorted_rows(filters.filter_day_window(days)) == [
        (day,) for day in range(-4, 41)
    ]


def test_order_by_members_sorts_unlisted_values_last(spark):
    df = spark.createDataFrame(
        [(v,) for v in ("b", None, "Actual", "a", "Estimate")], "v string"
    )
    ordered = df.orderBy(*ranking.order_by_members("v", ["Estimate", "Actual"]))
    assert [row.v for row in ordered.collect()] == [
        "Estimate",
        "Actual",
        "a",
        "b",
        None,
    ]


def test_top_n_breaks_ties_by_name(spark):
    df = spark.createDataFrame(
        [(None, 5), ("b", 5), ("a", 5), ("c", None)], "k string, v int"
    )
    top_rows = ranking.top_n(df, ranking.order_by_measure("v", "k"), 2)
    assert sorted_rows(top_rows) == [(1, "a", 5), (2, "b", 5)]


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_numbers_and_offset_join_across_partitions(spark, by):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), n)
        for n in rng.sample(range(999), 500)
    ]
    with settings(spark, NO_COALESCE_CONF):
        df = spark.createDataFrame(rows, "g string, n int")
        numbered = ranking.add_group_row_numbers(df, ranking.ascending("n"), by)
        lagged = ranking.join_at_offset(
            numbered, numbered, by, -1, {"before": col("n")}
        )
        actual = {row.n: (row.position, row.before) for row in lagged.collect()}

    expected = {}
    for _, group in groupby(
        sorted((str(g) if by else "", n) for g, n in rows), lambda r: r[0]
    ):
        numbers = [n for _, n in group]
        expected |= dict(zip(numbers, enumerate([None, *numbers], start=1)))
    assert actual == expected


def flood_fill(cells):
    zones = {}
    for seed_cell in sorted(cells):
        frontier = [seed_cell]
        while frontier:
            lat, long = cell = frontier.pop()
            if cell in cells and cell not in zones:
                zones[cell] = seed_cell
                frontier += [
                    (lat + a, long + b) for a in (-1, 0, 1) for b in (-1, 0, 1)
                ]
    return sorted((*cell, *zone) for cell, zone in zones.items())


@pytest.mark.parametrize("tile_sides", [(32, 384), (6, 48, 384)])
def test_connected_zones_match_flood_fill_for_winding_path_and_random_cells(
    spark, tile_sides
):
    rng = random.Random(1)
    path_cells = {
        (lat, long) for lat in range(-90, -29, 2) for long in range(-180, 181)
    }
    path_cells |= {(lat, 180 if lat % 4 == 3 else -180) for lat in range(-89, -30, 2)}
    random_cells = {
        (rng.randint(-28, 90), rng.randint(-180, 180)) for _ in range(20_000)
    }
    cells = spark.createDataFrame(
        list(path_cells | random_cells), "cell_lat int, cell_long int"
    )
    assert sorted_rows(label_connected_zones(cells, tile_sides)) == flood_fill(
        path_cells | random_cells
    )


@search(deadline=None)
@given(st.lists(st.integers(-(2**62), 2**62) | st.integers(0, 5), max_size=12))
def test_isotonic_fit_matches_min_max_formula(values):
    def mean(first, last):
        return sum(values[first : last + 1]) / (last + 1 - first)

    assert fit_isotonic(values) == [
        max(
            min(mean(first, last) for last in range(n, len(values)))
            for first in range(n + 1)
        )
        for n in range(len(values))
    ]
