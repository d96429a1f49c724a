"""Balanced k-d tree partitioning of vectors into boxes, and k-NN search within a box."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

# A box's splits form a small k-d tree with an axis and a threshold per node. Node n has children 2n
# and 2n + 1; nodes from this index on are the child boxes. An infinite threshold means no split.
MAX_CHILD_BOXES = 64

_MAX_DIFFERENCES_PER_BATCH = 1 << 20


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Return the rotation that aligns the axes with the principal components of ``sample``."""
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1]


def split_box(sample: pa.Table, rotation: np.ndarray, box_size: int) -> pa.Table:
    """Compute a box's splits by repeatedly bisecting a sample on its highest-variance axis."""
    n_leaves = min(
        1 << math.ceil(math.log2(sample["members"][0].as_py() / box_size)),
        MAX_CHILD_BOXES,
    )
    axes = np.zeros(MAX_CHILD_BOXES, dtype=np.int32)
    thresholds = np.full(MAX_CHILD_BOXES, np.inf)
    node_points = {
        1: np.unique(_to_matrix(sample["vector"].combine_chunks()), axis=0) @ rotation
    }
    for node in range(1, n_leaves):
        points = node_points.pop(node)
        if len(points) > 1:
            axes[node] = points.var(axis=0).argmax()
            thresholds[node] = np.median(np.unique(points[:, axes[node]]))
        is_upper = points[:, axes[node]] > thresholds[node]
        node_points[2 * node], node_points[2 * node + 1] = (
            points[~is_upper],
            points[is_upper],
        )
    box_columns = {name: sample[name][:1] for name in ("box", "members")}
    return pa.table(box_columns | {"axes": [axes], "borders": [thresholds]})


def find_child_boxes_within(
    rotation: np.ndarray, vectors: pa.Array, radius: pa.Array, *box_columns: pa.Array
) -> pa.Array:
    """Return each vector's nearest child box and all others closer than ``radius``.

    ``box_columns`` holds the squared per-axis distances to the box, its split axes and its split
    thresholds. Each child box is returned with the squared per-axis distances to it (``gaps``).
    """
    gaps, axes, thresholds = map(_to_matrix, box_columns)
    points = _to_matrix(vectors) @ rotation
    sq_radius = radius.to_numpy() ** 2
    row = np.arange(len(points))
    node = np.ones(len(points), dtype=np.int64)
    while node[0] < MAX_CHILD_BOXES:
        axis = axes[row, node]
        offset = points[row, axis] - thresholds[row, node]
        near_child = 2 * node + (offset > 0)
        far_gaps = gaps.copy()
        far_gaps[np.arange(len(row)), axis] = offset**2
        visit_far = far_gaps.sum(axis=1) < sq_radius[row]
        row = np.append(row, row[visit_far])
        node = np.append(near_child, near_child[visit_far] ^ 1)
        gaps = np.vstack([gaps, far_gaps[visit_far]])
    order = np.argsort(row, kind="stable")
    gaps = pa.ListArray.from_arrays(
        np.arange(len(row) + 1) * gaps.shape[1], gaps[order].ravel()
    )
    children = pa.StructArray.from_arrays(
        [node[order] - MAX_CHILD_BOXES, gaps], ["part", "gaps"]
    )
    return pa.ListArray.from_arrays(np.append(0, np.bincount(row).cumsum()), children)


def nearest_in_box(seekers: pa.Table, residents: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest neighbours in ``residents`` for each query vector in ``seekers``.

    Returns (id, found, distance) rows. Ties are broken by the smallest id.
    """
    residents = residents.sort_by("id")
    k = min(k, len(residents))
    indices = np.empty((len(seekers), k), dtype=int)
    distances = np.empty((len(seekers), k))
    if k and len(seekers):
        queries, candidates = (
            _to_matrix(table["vector"].combine_chunks())
            for table in (seekers, residents)
        )
        batch_size = max(1, _MAX_DIFFERENCES_PER_BATCH // candidates.size)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            diffs = queries[batch, None] - candidates
            distance_matrix = np.sqrt(np.einsum("sij,sij->si", diffs, diffs))
            indices[batch] = _smallest_k_indices(distance_matrix, k)
            distances[batch] = np.take_along_axis(
                distance_matrix, indices[batch], axis=1
            )
    return pa.table(
        {
            "id": seekers["id"].take(np.arange(len(seekers)).repeat(k)),
            "found": residents["id"].take(indices.ravel()),
            "distance": distances.ravel(),
        }
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values without sorting; ties go leftmost."""
    kth_value = np.partition(values, k - 1, axis=1)[:, k - 1 : k]
    below = values < kth_value
    tied = values == kth_value
    selected = below | (
        tied & (tied.cumsum(axis=1) <= k - below.sum(axis=1, keepdims=True))
    )
    return np.nonzero(selected)[1].reshape(-1, k)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
