"""Test cluster requirements: query plans, skew handling and externally created sessions."""

from __future__ import annotations

import csv
import math
import pickle
import re
import subprocess
import sys
from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    lit,
    rand,
    repeat,
    spark_partition_id,
)

from tallycurve import catalog, runtime
from tallycurve.kernels import boxes, isotonic, patches, smoothing
from tallycurve.operators import joins, neighbours, packed, ranking
from tallycurve.operators.filters import cross_filter, filter_members
from tallycurve.operators.geo import resolve_areas
from tallycurve.plans.dashboards.reports import deduplicate_selections, per_selection
from tallycurve.plans.published.cases import clean_data, unpack_in_series_order
from tallycurve.sources.csv_tables import sink_csv
from tallycurve.sources.state_codes import build_code_table
from tallycurve.sources.tables import read_feeds
from tallycurve.sources.wide_feeds import CaseFeeds
from tests import datasets
from tests.helpers import (
    assert_tables_equal,
    run_reference_sql,
    get_final_plan,
    settings,
)

QUERIES = catalog.queries()

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}
SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture(scope="module")
def crowded_feeds(spark):
    """Return skewed feeds in which a third of the places are counties of one state."""
    is_us = "id < 20000"
    wide_df = spark.range(60_000, numPartitions=12).selectExpr(
        f"if({is_us}, id || ' County, WA', string(id)) AS state",
        f"if({is_us}, 'US', string(id DIV 10)) AS country",
        "double(id) / 1000 AS lat",
        "0D AS long",
        "id AS d3_1_20",
    )
    return CaseFeeds.of({"conf": wide_df})


def test_confirmed_total_scans_one_feed_with_pushdown_and_column_pruning(
    spark, small_dir
):
    plan = get_final_plan(QUERIES["confirmed_total"](spark, small_dir))
    (scan,) = re.findall(r"FileScan.*", plan)
    assert "EqualTo(country,US)" in scan
    assert set(re.findall(r"d\d+_\d+_20", scan)) <= {"d3_29_20", "d3_30_20", "d3_31_20"}


def test_latest_testing_date_filter_is_pushed_down(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        assert "EqualTo(date,20200331)" in get_final_plan(
            QUERIES["tested_total"](spark, small_dir)
        )


def test_centroids_prune_count_columns(spark, small_dir):
    assert not re.search(
        r"d\d+_\d+_20", get_final_plan(QUERIES["area_centroids"](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name", ["clean_data", "clean_data_run_on", "cross_filter_rows", "aligned_areas"]
)
def test_exploded_rows_are_never_shuffled(spark, small_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(QUERIES[name](spark, small_dir))
    after_explode, explode_node, _ = plan.partition("Generate posexplode")
    assert explode_node and "Exchange" not in after_explode and "Window" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "threshold_counts",
        "rolling_new_cases",
        "downward_revisions",
        "forecast_fixed_trend",
    ],
)
def test_per_series_queries_reuse_merge_shuffle(spark, small_dir, name):
    assert get_final_plan(QUERIES[name](spark, small_dir)).count("Exchange") == 1


def test_top_n_queries_apply_limit_before_shuffle(spark, small_dir):
    plan = get_final_plan(QUERIES["top_places_per_country"](spark, small_dir))
    assert re.search(r"WindowGroupLimit.*19, Partial", plan)
    assert "TakeOrderedAndProject(limit=19" in get_final_plan(
        QUERIES["top_overall"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name", ["forecast_backtest", "forecast_model_report", "monotone_repair"]
)
def test_python_udf_is_evaluated_once_per_series(spark, small_dir, name):
    (udf_node,) = re.findall(
        r"\w+Python.*", get_final_plan(QUERIES[name](spark, small_dir))
    )
    assert len(re.findall(r"(fit|repair)_all\(", udf_node)) == 1


@pytest.mark.parametrize("join", ["codes", "centroids", "members", "selection"])
def test_lookup_joins_salt_hot_keys_without_aqe(
    spark, crowded_feeds, monkeypatch, join
):
    series = crowded_feeds.series()
    codes = build_code_table(spark).union(
        spark.range(1_000).selectExpr("string(id)", "string(-id)")
    )
    countries = series.select("country").filter("country NOT LIKE '%7'")
    build_join = {
        "codes": lambda: resolve_areas(series, codes).drop("dates", "counts"),
        "centroids": lambda: clean_data(series, codes),
        "members": lambda: filter_members(crowded_feeds.cells(), "country", countries),
        "selection": lambda: cross_filter(
            crowded_feeds.cells(), countries, ["country"]
        ),
    }[join]
    broadcast = build_join().toArrow()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "PARTNERS_PER_SLICE", 100)
    with settings(spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": False}):
        salted = build_join().withColumn("task", spark_partition_id()).toArrow()
    assert np.bincount(salted["task"]).max() < len(salted) / 16
    assert_tables_equal(salted.drop_columns("task"), broadcast)


def test_selections_use_aqe_skew_join_for_hot_keys(spark, crowded_feeds, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    selections = spark.createDataFrame([(1, "US")], "selection_id long, country string")
    series, keys = crowded_feeds.series(), ["country"]
    with settings(spark, SKEW_JOIN_CONF):
        filtered = cross_filter(series, selections, keys)
        fanned_out = per_selection(series, deduplicate_selections(selections, keys))
        assert "SortMergeJoin(skew=true)" in get_final_plan(filtered)
        assert "SortMergeJoin(skew=true)" in get_final_plan(fanned_out)


def test_high_fan_out_key_is_salted_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_000)
    monkeypatch.setattr(joins, "PARTNERS_PER_SLICE", 50)
    right = spark.range(30_000).selectExpr("id", "if(id < 10000, NULL, id) AS key")
    left = right.select("key").distinct().withColumn("day", explode(lit([1, 2, 3])))
    with settings(spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": False}):
        joined = joins.FanOutJoin.of(right, ["key"]).join(left)
        sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
        assert joined.distinct().count() == sum(sizes) == 90_000
    assert max(sizes) < sum(sizes) / 16


@pytest.mark.parametrize("name", ["threshold_counts", "doubling_times", "area_growth"])
def test_wide_aggregates_skip_whole_stage_codegen(spark, small_dir, name):
    plan = get_final_plan(QUERIES[name](spark.newSession(), small_dir))
    node_prefixes = re.findall(r"(\S+) HashAggregate.*count_0", plan)
    assert node_prefixes and not any(prefix.startswith("*") for prefix in node_prefixes)


def test_feed_scan_projects_arrays_instead_of_per_date_columns(spark, small_dir):
    plan = get_final_plan(read_feeds(spark.newSession(), small_dir).series())
    codegen_nodes = re.findall(r"\*\(\d+\) (?:Project|Generate).*", plan)
    assert codegen_nodes and not any("count_0" in node for node in codegen_nodes)


def test_query_does_not_modify_session_conf(spark, small_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    QUERIES["threshold_counts"](session, small_dir)
    assert session.conf.getAll == conf_before


def test_multi_year_series_are_merged_and_summed_in_blocks(spark, tmp_path):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(1_100)]
    places = [
        (str(n % 20), "US", 0.0, 0.0, *(n * day for day in range(1_100)))
        for n in range(40)
    ]
    folder = datasets.write(
        {"conf_feed": datasets.make_wide_table(days, places)}, tmp_path
    )
    feeds = read_feeds(spark, folder, "conf")
    totals = packed.sum_series(feeds.series(), ["country"], feeds.length)
    assert totals.collect() == [
        ("US", days, [sum(range(20, 40)) * day for day in range(1_100)])
    ]


def test_export_preserves_order_and_scales_file_count_with_size(
    spark, awkward_dir, tmp_path
):
    table = unpack_in_series_order(
        read_feeds(spark, awkward_dir).series(), cells_per_partition=300
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        sink_csv(table, str(tmp_path), ordered=True)
    parts = sorted(tmp_path.glob("part-*"))
    rows = [
        row
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines(True))
    ]
    assert [int(row["position"]) for row in rows] == list(range(1, table.count() + 1))
    assert len(parts) == math.ceil(len(rows) / 300)


def test_nearest_neighbours_collects_small_sample_and_bounds_box_size(
    spark, monkeypatch
):
    points = spark.range(20_000, numPartitions=40).select(
        "id", array(rand(1), rand(2) ** 9).alias("vector")
    )
    collected_rows = []
    original_collect = type(points).collect

    def spy_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(points), "collect", spy_collect)
    neighbours.nearest_neighbours(points, "id", "vector", 5)
    assert len(collected_rows) < 1_500
    partitioned, levels = neighbours._partition_points(points, np.eye(2), box_size=8)
    assert (
        len(levels) > 1
        and partitioned.groupBy("box").count().agg(F.max("count")).first()[0] <= 16
    )


def test_broadcast_if_small_respects_row_threshold(spark):
    def get_join_plan(row_count):
        keys = joins.broadcast_if_small(spark.range(row_count))
        return get_final_plan(spark.range(5).join(keys, "id"))

    assert "BuildRight" in get_join_plan(joins.BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(joins.BROADCAST_ROWS + 1)


def test_fits_broadcast_respects_byte_threshold_for_strings_and_arrays(spark):
    size = joins.BROADCAST_BYTES // 100
    for value in (repeat(lit("x"), size), array_repeat(col("id"), size // 8)):
        assert joins.fits_broadcast(spark.range(99).withColumn("value", value))
        assert not joins.fits_broadcast(spark.range(101).withColumn("value", value))


@pytest.mark.parametrize(
    "name", ["place_positions", "sorted_series_export", "diff_case_pulls"]
)
def test_row_numbers_are_stable_after_executor_loss(
    spark, awkward_dir, name, monkeypatch
):
    def simulate_executor_loss():
        for rdd in spark._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def materialize_with_executor_loss(df):
        materialized = runtime.materialize(df)
        simulate_executor_loss()
        return materialized

    monkeypatch.setattr(ranking, "materialize", materialize_with_executor_loss)
    result = QUERIES[name](spark, awkward_dir)
    for _ in range(2):
        simulate_executor_loss()
        assert_tables_equal(result, run_reference_sql(awkward_dir, name))


def test_full_ranking_spreads_skewed_group_across_partitions(spark, crowded_feeds):
    cells = crowded_feeds.cells()
    with settings(spark, SKEW_JOIN_CONF):
        ranked = ranking.add_group_row_numbers(
            cells, ranking.ascending("var"), ["country"]
        )
        sizes = [
            size for _, size in ranked.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(sizes) < sum(sizes) / 8


def test_kernels_unpickle_without_package_installed(tmp_path):
    kernels = [
        smoothing.fit_all,
        isotonic.repair_all,
        patches.merge_labels,
        boxes.nearest_in_box,
    ]
    script = "import pickle, sys; sys.modules['tallycurve'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(kernels, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )


def session_without_shared_folder(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session_without_shared_folder(master, []))


def test_local_session_uses_default_checkpoint_dir_unless_configured():
    checkpoint_dirs = []
    session = session_without_shared_folder("local[2]", checkpoint_dirs)
    assert [runtime.get_shared_folder(session)] == checkpoint_dirs
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert runtime.get_shared_folder(session) == checkpoint_dirs[-1] == "hdfs:///shared"
