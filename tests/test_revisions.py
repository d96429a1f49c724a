"""Test stored tables with batched, out-of-order and replayed updates, and after an interruption."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallycurve import catalog
from tallycurve.model import CELL_KEYS
from tallycurve.operators.packed import unpack_series
from tallycurve.plans.published.refresh import load_case_feeds
from tallycurve.plans.published.testing import deduplicate_state_days
from tallycurve.plans.revisions import history, queries, stores
from tallycurve.sources.tables import read_feeds, read_table
from tests.helpers import (
    assert_tables_equal,
    run_reference_sql,
    run_sql,
    settings,
    stop_at_write,
)


@pytest.fixture(scope="module")
def log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "case_updates")


@pytest.fixture(scope="module")
def series(spark, awkward_dir):
    return read_feeds(spark, awkward_dir).series()


@pytest.fixture(scope="module")
def codes(spark, awkward_dir):
    return read_table(spark, awkward_dir, "state_codes")


def test_time_batches_are_non_empty_and_preserve_row_count(log):
    batch_sizes = [
        batch.count()
        for batch in stores.split_into_time_batches(log, "published_at", 3)
    ]
    assert sum(batch_sizes) == log.count() and min(batch_sizes) > 0


def test_older_update_never_overwrites_newer_update(
    spark, awkward_dir, tmp_path, log, series
):
    newest_first = stores.split_into_time_batches(log, "published_at", 3)[::-1]
    merged = stores.merge_case_updates(series, [*newest_first, log], str(tmp_path))
    assert_tables_equal(merged, run_reference_sql(awkward_dir, "merge_case_updates"))
    assert len(list((tmp_path / "revisions").iterdir())) == len(newest_first)


def test_interrupted_merge_leaves_consistent_table_and_completes_on_restart(
    spark, awkward_dir, tmp_path, log, series
):
    with stop_at_write("revisions", after=1):
        queries.merge_case_updates(spark, awkward_dir, str(tmp_path))
    first_batch = stores.split_into_time_batches(log, "published_at", 2)[:1]
    assert_tables_equal(
        stores.merge_case_updates(series, [], str(tmp_path / "merged_cells")),
        stores.merge_case_updates(
            series, first_batch, str(tmp_path / "first_batch_only")
        ),
    )
    merged = queries.merge_case_updates(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(merged, run_reference_sql(awkward_dir, "merge_case_updates"))


def test_incremental_case_refresh_matches_full_rebuild(
    awkward_dir, tmp_path, log, series, codes
):
    rebuilt = run_sql(
        awkward_dir,
        f"""
        SELECT var_name, region, country, date, final_state, var, new_cases_t0, new_cases_t1
        FROM (({catalog.get_reference_sql("area_cells")})
              UNION ALL BY NAME ({catalog.get_reference_sql("refresh_clean_data")}))
        QUALIFY row_number() OVER (PARTITION BY var_name, region, country, date ORDER BY action) = 1
        """,
    )
    first_batch = stores.split_into_time_batches(log, "published_at", 3)[0]
    stores.refresh_clean_data(series, first_batch, codes, str(tmp_path))
    for _ in range(2):
        store, changed = stores.refresh_clean_data(series, log, codes, str(tmp_path))
        assert changed.count() == len(
            run_reference_sql(awkward_dir, "refresh_clean_data")
        )
        assert len(list((tmp_path / "revisions").iterdir())) == 2
        assert_tables_equal(store.read().select(*rebuilt.column_names), rebuilt)


def test_totals_are_rewritten_only_for_countries_with_updates(
    spark, tmp_path, log, series
):
    us_updates = log.filter(col("country") == "US")
    table, _ = stores.refresh_days_since(series, us_updates, str(tmp_path))
    rewritten = spark.read.parquet(str(tmp_path / table.live_folders()[-1]))
    assert {row.country for row in rewritten.collect()} == {"US"}


def test_republished_feeds_round_trip_merged_counts(spark, awkward_dir, tmp_path):
    queries.republish_wide_feeds(spark, awkward_dir, str(tmp_path))
    cells = unpack_series(load_case_feeds(spark, str(tmp_path / "wide_feeds"))).dropna(
        subset="var"
    )
    merged_sql = f"FROM ({catalog.get_reference_sql('merge_case_updates')}) WHERE var IS NOT NULL"
    assert_tables_equal(
        cells.select(*CELL_KEYS, "var"),
        run_sql(awkward_dir, merged_sql).select([*CELL_KEYS, "var"]),
    )


@pytest.mark.parametrize("crowded", [1, 4])
def test_revision_history_with_hot_keys_matches_reference(
    spark, awkward_dir, log, crowded
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        versions = history.revision_history(log, crowded)
        assert_tables_equal(
            versions, run_reference_sql(awkward_dir, "revision_history")
        )
