"""Performance tests for records read, shuffle volume and result size, from Spark's event log."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    rand,
    sequence,
    spark_partition_id,
)

from tallycurve.model import LONG, schema
from tallycurve.operators import joins, packed
from tallycurve.operators.neighbours import nearest_neighbours
from tallycurve.plans.dashboards import workbook
from tallycurve.plans.ingestion.consolidation import consolidate_case_files
from tallycurve.plans.published.refresh import (
    profile_columns,
    full_refresh,
    load_case_feeds,
    load_test_feed,
    publish_all,
    publish_clean_data,
    read_all_published,
    read_published,
    write_summary,
)
from tallycurve.plans.revisions import merged, stores
from tallycurve.plans.trends.outcomes import compute_active_cases
from tallycurve.runtime import materialize
from tallycurve.sources import csv_tables
from tallycurve.sources.keyed_table import KeyedTable
from tallycurve.sources.state_codes import build_code_table
from tallycurve.sources.tables import SCHEMAS
from tallycurve.streaming import queries
from tests import example
from tests.helpers import settings

STORED_ROW_COUNT = 400_000
PLACES, DAYS = 600, 50


@pytest.fixture
def costs(spark, tmp_path_factory):
    """Return a context manager that sums the task metrics of its block on exit."""

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        totals = Counter()
        jvm, context = spark._jvm, spark._jsc.sc()
        log_conf = context.getConf().set("spark.eventLog.compress", "false")
        log_conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "log").read_text().splitlines():
            if task := json.loads(line).get("Task Metrics"):
                totals["read"] += task["Input Metrics"]["Records Read"]
                totals["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["shuffled_bytes"] += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["result_bytes"] += task["Result Size"]

    return capture_metrics


@pytest.mark.parametrize(
    "job",
    [
        queries.stream_daily_changes,
        queries.stream_area_totals,
        queries.stream_update_volume,
    ],
)
def test_single_update_avoids_full_table_scan_and_shuffle(spark, tmp_path, costs, job):
    def append_updates(ids):
        ids.selectExpr(
            "id AS update_id",
            "string(id % 20000) AS state",
            "string(id % 200) AS country",
            "0D AS lat",
            "0D AS long",
            "'conf' AS var_name",
            "date_add(DATE '2020-03-01', int(id DIV 20000 % 20)) AS date",
            "id AS var",
            "timestamp_seconds(1585699200 + id) AS published_at",
        ).write.parquet(str(tmp_path / "case_updates.parquet"), mode="append")

    job_dirs = str(tmp_path), str(tmp_path / "state")
    build_code_table(spark).write.parquet(str(tmp_path / "state_codes.parquet"))
    append_updates(spark.range(STORED_ROW_COUNT))
    before = job(spark, *job_dirs)
    append_updates(spark.range(STORED_ROW_COUNT, STORED_ROW_COUNT + 1, numPartitions=1))
    with costs() as metrics:
        after = job(spark, *job_dirs)
    assert 1 <= after.exceptAll(before).count() <= 3
    assert 0 < metrics["read"] < STORED_ROW_COUNT / 10 and metrics["shuffled"] < 1_000


def test_key_lookup_after_compaction_reads_one_file(spark, tmp_path, costs):
    table = KeyedTable(spark, str(tmp_path), schema(id=LONG), ["id"], fold_after=1)
    many_files_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, many_files_conf):
        table.upsert(spark.range(50_000))
        table.upsert(spark.range(40_000, 100_000))
    (compacted_dir,) = table.live_folders()
    assert len(list((tmp_path / compacted_dir).glob("part-*"))) == 32
    with costs() as metrics:
        assert table.read(matching=spark.range(7, 8)).collect() == [(7,)]
    assert 0 < metrics["read"] < 2_100


def test_neighbour_search_collects_fraction_of_table_to_driver(spark, costs):
    components = [rand(seed) / 10**seed for seed in range(14)]
    points = spark.range(300_000, numPartitions=40).select(
        "id", array(*components).alias("vector")
    )
    with costs() as metrics:
        nearest_neighbours(points, "id", "vector", 5)
    assert 0 < metrics["result_bytes"] < 300_000 * len(components) * 8 / 8


@pytest.fixture
def series(spark, monkeypatch):
    """Return series for 30 countries, each spread over all partitions, with broadcasts disabled."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    return spark.range(PLACES, numPartitions=20).selectExpr(
        "'conf' AS var_name",
        "string(id) AS region",
        "string(id % 30) AS country",
        f"sequence(DATE '2020-01-01', DATE '2020-01-01' + {DAYS - 1}) AS dates",
        f"sequence(1L, {DAYS}L) AS counts",
    )


def make_case_updates(series, num_days):
    """Build ``num_days`` daily updates with a count of 1,000, starting on each series' last date."""
    return series.withColumn(
        "n", explode(sequence(lit(0), lit(num_days - 1)))
    ).selectExpr(
        f"bigint(region) * {num_days} + n AS update_id",
        "region AS state",
        "country",
        "var_name",
        "array_max(dates) + n AS date",
        "1000L AS var",
        "timestamp_seconds(n) AS published_at",
    )


def test_merge_shuffles_each_update_once_per_batch(tmp_path, costs, series):
    batches = stores.split_into_time_batches(
        make_case_updates(series, 20), "published_at", 2
    )
    with costs() as metrics:
        rows = stores.merge_case_updates(series, batches, str(tmp_path)).collect()
    expected_actions = {
        "kept": (DAYS - 1) * PLACES,
        "updated": PLACES,
        "inserted": 19 * PLACES,
    }
    assert Counter(row.action for row in rows) == expected_actions
    assert metrics["shuffled"] < 2 * 20 * PLACES


def test_days_since_refresh_keeps_totals_packed_until_write(tmp_path, costs, series):
    series = series.withColumn("country", col("region"))
    with costs() as metrics:
        rows = stores.refresh_days_since(
            series, make_case_updates(series, 2), str(tmp_path)
        )[1].collect()
    last_days = sorted(row for row in rows if row.country == "7")[-2:]
    assert [row[3:] for row in last_days] == [
        (1000, 0, DAYS, -1),
        (1000, 1, None, None),
    ]
    assert metrics["shuffled"] < 2.5 * len(rows)


def test_last_known_totals_aggregate_each_country_in_one_partition(costs, series):
    with costs() as metrics:
        rows = merged.last_known_totals(series).collect()
    assert len(rows) == 30 * DAYS and {row.places for row in rows} == {PLACES // 30}
    assert metrics["shuffled"] < PLACES * DAYS / 4


def test_repartition_series_scales_with_cell_count_and_splits_skewed_key(
    series, monkeypatch
):
    monkeypatch.setattr(packed, "CELLS_PER_TASK", PLACES * DAYS // 12)
    monkeypatch.setattr(joins, "PARTNERS_PER_SLICE", 10)
    repartitioned = packed.repartition_series(series, ["var_name"])
    sizes = [
        size
        for _, size in repartitioned.groupBy(spark_partition_id()).count().collect()
    ]
    assert repartitioned.rdd.getNumPartitions() == 12
    assert sum(sizes) == PLACES and max(sizes) < PLACES / 4


def test_active_cases_aggregate_each_area_in_one_partition(spark, costs, series):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, no_coalesce_conf), costs() as metrics:
        rows = compute_active_cases(series, build_code_table(spark).limit(0)).collect()
    assert sum(row.confirmed for row in rows) == PLACES * sum(range(DAYS + 1))
    assert metrics["shuffled"] < len(rows) + 4 * PLACES


def test_consolidation_does_not_shuffle_unpivoted_rows(
    spark, tmp_path, costs, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    header = "a,b,c,d" + "".join(
        f",{date(2020, 1, 1) + timedelta(n)}" for n in range(DAYS)
    )

    # Synthetic files from two publishers that conflict on every count.
    def make_download(n):
        lines = (f"{place},US,1,2" + f",{n}" * DAYS for place in range(PLACES))
        return n, str(n), "conf", datetime(2020, 4, n), 200, "\n".join([header, *lines])

    downloads = spark.createDataFrame(
        [make_download(1), make_download(2)], SCHEMAS["case_files"]
    )
    with costs() as metrics:
        rows = consolidate_case_files(
            downloads, build_code_table(spark), str(tmp_path)
        ).collect()
    assert Counter((r.var, r.publishers, r.disputed) for r in rows) == {
        (2, 2, True): PLACES * DAYS
    }
    assert metrics["shuffled"] < len(rows) / 2


@pytest.mark.parametrize("known_codes, areas", [(5, 5), (5, 30), (30, 5), (30, 30)])
def test_publish_shuffles_counts_once_regardless_of_lookup_size(
    spark, tmp_path, costs, monkeypatch, known_codes, areas
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    num_days = 200
    places = spark.range(PLACES, numPartitions=1).selectExpr(
        "'conf' AS var_name",
        "string(id) AS region",
        f"string(id % {areas}) AS country",
        "1D AS lat",
        "2D AS long",
        f"sequence(DATE '2020-01-01', DATE '2020-01-01' + {num_days - 1}) AS dates",
        f"transform(sequence(1, {num_days}), day -> xxhash64(id, day) DIV 4) AS counts",
    )
    series = materialize(places)
    with costs() as single_shuffle_metrics:
        materialize(series.repartition(8))
    with costs() as publish_metrics:
        publish_clean_data(
            series, build_code_table(spark).limit(known_codes), str(tmp_path)
        )
    assert (
        read_published(spark, str(tmp_path), "clean_data").count() == PLACES * num_days
    )
    assert (
        publish_metrics["shuffled_bytes"]
        < 1.25 * single_shuffle_metrics["shuffled_bytes"]
    )


@pytest.fixture
def landing(tmp_path):
    """Write synthetic feeds where every tenth place is in the US and the rest are countries."""
    header = "a,b,c,d" + "".join(
        f",{date(2020, 1, 1) + timedelta(n)}" for n in range(DAYS)
    )
    lines = (f"{n},{n if n % 10 else 'US'},1,2" + ",7" * DAYS for n in range(PLACES))
    return example.write_example_feeds(
        tmp_path / "landing", conf="\n".join([header, *lines])
    )


def test_workbook_sheets_share_case_table_scans(spark, tmp_path, costs, landing):
    config = workbook.Settings(
        areas=spark.createDataFrame([("10",), ("20",)], ["final_state"])
    )
    with costs() as refresh_metrics:
        full_refresh(spark, landing, str(tmp_path / "tables"))
    with costs() as workbook_metrics:
        contents = workbook.publish_workbook(
            spark, landing, str(tmp_path / "workbook"), config
        )
    assert contents.filter("sheet = 'confirmed_total'").first().value_sum == 2 * 7
    assert workbook_metrics["read"] - refresh_metrics["read"] < 5 * PLACES * DAYS


def test_publish_does_not_read_its_output_tables(spark, tmp_path, costs, landing):
    series = load_case_feeds(spark, landing)
    feed = load_test_feed(spark, landing)
    codes = materialize(build_code_table(spark))
    output_dir = str(tmp_path / "tables")
    with costs() as metrics:
        publish_all(series, feed, codes, output_dir)
    row_counts = dict(
        write_summary(spark, output_dir).select("table_name", "row_count").collect()
    )
    assert (row_counts["clean_data"], row_counts["states_daily_tests"]) == (
        PLACES * DAYS + 4,
        7,
    )
    assert metrics["read"] == 0


def test_reload_scans_compressed_tables_once(
    spark, tmp_path, costs, landing, monkeypatch
):
    monkeypatch.setattr(csv_tables, "PLAIN_ROWS", 10)
    output_dir = str(tmp_path / "tables")
    total_rows = sum(
        table.row_count for table in full_refresh(spark, landing, output_dir).collect()
    )
    with costs() as metrics:
        column_stats = profile_columns(read_all_published(spark, output_dir)).collect()
    assert (
        sum({row.table_name: row.row_count for row in column_stats}.values())
        == total_rows
    )
    assert total_rows <= metrics["read"] < 1.01 * total_rows
