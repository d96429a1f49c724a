"""Test approximate counts and percentiles against exact results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallycurve import catalog
from tallycurve.plans.revisions import history
from tests.helpers import sorted_rows, run_sql

QUERIES = catalog.queries()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, source, statement):
    return sorted_rows(
        run_sql(
            data_dir, f"WITH rows AS ({catalog.get_reference_sql(source)}) {statement}"
        )
    )


def assert_percentiles(estimated, groups, quantiles):
    assert (
        [row[:2] for row in estimated]
        == [(key, len(values)) for key, values in groups]
        != []
    )
    for (_, _, *estimates), (_, values) in zip(estimated, groups):
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)


def test_approx_aligned_quantiles_are_within_tolerance(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        "feed_cells",
        """
        SELECT day, list(var) FROM (
            SELECT var, row_number() OVER (place ORDER BY date) - 1
                        - count(*) FILTER (coalesce(var, 0) < 100) OVER place AS day
            FROM rows WHERE var_name = 'conf'
            WINDOW place AS (PARTITION BY region, country)
            QUALIFY max(var) OVER place >= 100
        ) WHERE day BETWEEN -4 AND 40 AND var IS NOT NULL GROUP BY day
        """,
    )
    estimated = sorted_rows(QUERIES["approx_aligned_quantiles"](spark, data_dir))
    assert_percentiles(estimated, groups, (0.1, 0.5, 0.9))


def test_approx_reporting_delay_is_within_tolerance(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        "cell_updates",
        """
        SELECT country, list(delay) FROM (
            SELECT country, floor(epoch(min(published_at) - date::TIMESTAMP))::BIGINT AS delay
            FROM rows WHERE date >= (SELECT min(published_at)::DATE FROM rows)
            GROUP BY var_name, region, country, date
        ) GROUP BY country
        """,
    )
    estimated = sorted_rows(QUERIES["approx_reporting_delay"](spark, data_dir))
    assert_percentiles(estimated, groups, (0.5, 0.9, 0.99))


def test_low_cardinality_place_counts_are_exact(spark, data_dir):
    assert sorted_rows(
        QUERIES["approx_reporting_places"](spark, data_dir)
    ) == run_exact_query(
        data_dir,
        "cell_updates",
        "SELECT var_name, date, count(DISTINCT [region, country]), count(DISTINCT country) "
        "FROM rows WHERE var IS NOT NULL GROUP BY var_name, ROLLUP (date)",
    )


def test_high_cardinality_place_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    log = spark.range(300_000).selectExpr(
        "id AS update_id",
        "string(id) AS state",
        "string(id DIV 3) AS country",
        "'conf' AS var_name",
        "DATE'2020-04-01' AS date",
        "1L AS var",
        "TIMESTAMP'2020-04-01' AS published_at",
    )
    estimates = sorted_rows(history.estimate_reporting_places(log))
    assert estimates[0][2:] == pytest.approx((300_000, 100_000), rel=0.03)
    with_duplicates = log.union(log.filter(col("update_id") > 200_000)).repartition(3)
    assert sorted_rows(history.estimate_reporting_places(with_duplicates)) == estimates
