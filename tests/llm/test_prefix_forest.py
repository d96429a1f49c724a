"""Test PrefixForest against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallycurve.llm import prefix_forest
from tallycurve.llm.prefix_forest import PrefixForest
from tests.llm.corpus import table, with_conflicting_columns


def make_vectors(spark, matrix: np.ndarray):
    return table(
        spark, enumerate(matrix.tolist()), "vec_id long, embedding array<float>"
    )


def brute_force_neighbours(
    matrix: np.ndarray, query_ids: range
) -> dict[tuple[int, int], float]:
    unit = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    return {
        (q, i): unit[q] @ unit[i]
        for q in query_ids
        for i in np.argsort(-unit @ unit[q])[1:6]
    }


def test_calibrated_effort_maintains_recall_on_held_out_queries(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "SHARD_COMPONENTS", 40_000)
    monkeypatch.setattr(prefix_forest, "BLOCK_COMPONENTS", 5_000)
    matrix = np.random.default_rng(0).normal(size=(4000, 24)).astype(np.float32)
    vectors = make_vectors(spark, matrix)
    forest = PrefixForest.build(vectors)
    effort = forest.effort_for(vectors.filter("vec_id >= 300"), k=5)
    assert forest.shards.count() == 3 and effort < 0.5

    expected = brute_force_neighbours(matrix, range(300))
    rows = forest.search(vectors.filter("vec_id < 300"), 5, effort).collect()
    hits = [row for row in rows if (row.query_id, row.vec_id) in expected]
    assert len(rows) == len(expected) > len(hits) >= 0.93 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row[0], row[2]], abs=1e-12) for row in hits
    )

    exact_rows = forest.search(vectors.filter("vec_id < 300"), 5, math.inf).collect()
    assert {(row.query_id, row.vec_id) for row in exact_rows} == expected.keys()


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "SHARD_COMPONENTS", 3_000)
    matrix = np.random.default_rng(0).normal(size=(900, 13)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = make_vectors(spark, matrix)
    rows = sorted(
        PrefixForest.build(vectors).search(vectors.filter("vec_id = 6"), 5, 0).collect()
    )
    assert [(row.rank, row.vec_id) for row in rows] == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
        (5, 15),
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        table(spark, rows, "vec_id int, embedding array<double>")
    )
    actual = sorted(PrefixForest.build(vectors).search(vectors, 5).collect())
    assert [row[:3] for row in actual[:2]] == [(0, 1, 1), (0, 2, 2)] and len(
        actual
    ) == 6
    assert [row.score for row in actual[:2]] == pytest.approx([0.5**0.5, -1])
