"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tallycurve.operators.joins import join_groups
from tallycurve.runtime import materialize

_LINKS_AT_ONCE = 1 << 18


def local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (id, root), map each node ``id`` to ``root``, the smallest node in its component.

    Root nodes are omitted from the output. Two steps alternate until every component is a star,
    following Kiveris et al. (2014), "Connected components in MapReduce and beyond": each task
    contracts its local edges, then pointer jumping moves every node to its grandparent. Edges are
    partitioned by their larger endpoint, so the centre of a large star does not cause skew. Once
    the unresolved edges fit in a single contraction, it replaces the remaining iterations.
    """
    endpoints = greatest("id", "root").alias("id"), least("id", "root").alias("root")
    edges = edges.filter(col("id") != col("root")).select(*endpoints)
    while True:
        partitioned = edges.repartition("id").sortWithinPartitions("id")
        edges = materialize(
            partitioned.mapInArrow(_contract_edges, "id long, root long")
        )
        unresolved = materialize(_find_unresolved_nodes(edges))
        pending_edges = unresolved.select(
            col("root").alias("id"), explode("parents").alias("root")
        )
        if (num_pending := pending_edges.count()) < _LINKS_AT_ONCE:
            return _finalize_components(edges, pending_edges) if num_pending else edges
        joined = join_groups(edges, unresolved.filter("members > 0"), "root", "left")
        edges = joined.select(
            "id", coalesce(array_min("parents"), "root").alias("root")
        )


def _finalize_components(edges: DataFrame, pending_edges: DataFrame) -> DataFrame:
    """Contract the pending edges (fewer than ``_LINKS_AT_ONCE``) and propagate the final roots."""
    resolved = materialize(
        pending_edges.coalesce(1).mapInArrow(_contract_edges, edges.schema)
    )
    joined = edges.join(broadcast(resolved.toDF("root", "final")), "root", "left")
    return resolved.union(joined.select("id", coalesce("final", "root"))).distinct()


def _find_unresolved_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple ``parents``, or with both a parent and children (``members``)."""
    as_child = struct(col("id").alias("root"), col("root").alias("parent"))
    as_parent = struct("root", lit(None).cast("long").alias("parent"))
    child_count = count_if(col("parent").isNull())
    return (
        edges.select(inline(array(as_child, as_parent)))
        .groupBy("root")
        .agg(collect_list("parent").alias("parents"), child_count.alias("members"))
        .filter("size(parents) + least(members, 1) > 1")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract sorted edges into stars in bounded chunks, keeping each node's edges together."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.stack([batch["id"], batch["root"]]))
        if sum(chunk.shape[1] for chunk in buffer) >= _LINKS_AT_ONCE:
            edges = np.hstack(buffer)
            split_idx = np.searchsorted(edges[0], edges[0, -1]) or edges.shape[1]
            buffer = [edges[:, split_idx:]]
            yield _to_star_edges(edges[:, :split_idx])
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[local_roots(*endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"id": nodes[nodes != roots], "root": roots[nodes != roots]})
