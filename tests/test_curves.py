"""Tests for nearest-neighbour search and clustering, checked against brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from tallycurve.operators.clusters import cluster_vectors
from tallycurve.operators.neighbours import nearest_neighbours
from tallycurve.plans.trends import queries
from tests.helpers import run_reference_sql, sorted_rows

RNG = np.random.default_rng(0)
CLOUD = RNG.normal(size=(900, 6)) * [5, 2, 1, 0.3, 0.3, 0.3]
POINT_SETS = {
    "cloud": CLOUD,
    "a third copies": np.vstack([CLOUD[:400], np.repeat(CLOUD[:1], 200, axis=0)]),
    "lattice full of ties": RNG.integers(0, 3, size=(600, 6)).astype(float),
    "outliers beside copies": np.vstack(
        [np.zeros((500, 6)), np.diag([1, 1e-3, 5, 9, 0, 0])]
    ),
    "three distinct": np.tile(CLOUD[:3], (4, 1)),
    "two": CLOUD[:2],
    "one": CLOUD[:1],
}


def make_curves_df(spark, points):
    rows = [(f"{n:04}", point.tolist()) for n, point in enumerate(points)]
    return spark.createDataFrame(rows, "name string, curve array<double>")


@pytest.mark.parametrize("points", POINT_SETS.values(), ids=POINT_SETS)
def test_nearest_neighbours_match_brute_force(spark, points):
    actual = sorted_rows(
        nearest_neighbours(
            make_curves_df(spark, points), "name", "curve", 5, box_size=16
        )
    )
    expected = []
    for n, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [
            other for other in np.argsort(distances, kind="stable") if other != n
        ][:5]
        expected += [
            (f"{n:04}", rank, f"{other:04}", pytest.approx(distances[other]))
            for rank, other in enumerate(nearest, start=1)
        ]
    assert actual == expected


def assert_valid_clusters(points, labels, distances, centroids):
    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(1, num_clusters + 1))
    means = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, num_clusters + 1)]
    )
    assert centroids == pytest.approx(means)
    assert all(np.diff(means[:, -1]) >= 0)
    distance_matrix = np.sqrt(((points[:, None] - means) ** 2).sum(axis=2))
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(points)), labels - 1], abs=1e-9
    )
    assert np.mean(distances <= distance_matrix.min(axis=1) + 1e-9) >= 0.95


@pytest.mark.parametrize("points", POINT_SETS.values(), ids=POINT_SETS)
def test_clusters_are_non_empty_and_centroids_equal_means(spark, points):
    assignments, centroids = cluster_vectors(
        make_curves_df(spark, points), "curve", 6, 5
    )
    _, labels, distances = map(np.array, zip(*sorted_rows(assignments.drop("curve"))))
    assert_valid_clusters(
        points, labels, distances, np.array([c for _, c in sorted_rows(centroids)])
    )


def test_curve_clusters_explain_most_variance(spark, sample_dir, tmp_path):
    countries, curves = map(
        np.array, zip(*sorted_rows(run_reference_sql(sample_dir, "country_curves")))
    )
    assignments = sorted_rows(queries.curve_clusters(spark, sample_dir, str(tmp_path)))
    names, labels, distances = map(np.array, zip(*assignments))
    centroid_rows = sorted_rows(spark.read.parquet(str(tmp_path / "cluster_centres")))
    assert list(names) == list(countries)
    assert_valid_clusters(
        curves, labels, distances, np.array(centroid_rows)[:, 2].reshape(5, 14)
    )
    assert (distances**2).sum() <= ((curves - curves.mean(axis=0)) ** 2).sum() / 3
