"""Connected-component labelling of grid cells within one tile, using union-find."""

from __future__ import annotations

import pyarrow as pa

# Adjacency is symmetric, so checking four of a cell's eight neighbours covers every pair.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def merge_labels(tile: pa.Table) -> pa.Table:
    """Given (y, x, label) cells, map each label to the smallest in its connected component."""
    ys, xs, labels = (tile[name].to_pylist() for name in ("y", "x", "label"))
    label_at = dict(zip(zip(ys, xs), labels))
    parent = {label: label for label in labels}

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for (y, x), label in label_at.items():
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS:
            if (y + dy, x + dx) in label_at:
                min_root, max_root = sorted(
                    (find_root(label), find_root(label_at[y + dy, x + dx]))
                )
                parent[max_root] = min_root
    return pa.table(
        {"label": list(parent), "merged": [find_root(label) for label in parent]}
    )
