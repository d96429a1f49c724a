"""Compare countries' case curves over the first two weeks after reaching 100 cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    log10,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallycurve.model import CONFIRMED
from tallycurve.operators import filters
from tallycurve.operators.clusters import cluster_vectors
from tallycurve.operators.neighbours import nearest_neighbours

CURVE_DAYS = 14


def country_curves(days_since: DataFrame, num_days: int = CURVE_DAYS) -> DataFrame:
    """Return log10 of each country's first ``num_days`` aligned totals, if all are positive."""
    confirmed = filters.filter_metric(days_since, CONFIRMED).filter(col("var") > 0)
    points = sort_array(
        collect_list(struct("days_since_100", log10("var").alias("log")))
    )
    return (
        filters.filter_range(confirmed, "days_since_100", 0, num_days - 1)
        .groupBy("country", "var_name")
        .agg(points["log"].alias("curve"))
        .filter(size("curve") == num_days)
        .drop("var_name")
    )


def find_similar_curves(days_since: DataFrame, k: int = 5) -> DataFrame:
    """Find each country's ``k`` nearest neighbours by curve distance."""
    return nearest_neighbours(country_curves(days_since), "country", "curve", k)


def cluster_curves(days_since: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Return country assignments and centroids for ``k`` clusters, numbered slowest to fastest."""
    assignments, centroids = cluster_vectors(
        country_curves(days_since), "curve", CURVE_DAYS, k
    )
    centroids_by_day = centroids.select(
        "cluster", posexplode("centre").alias("days_since_100", "log_var")
    )
    return assignments.drop("curve"), centroids_by_day
