"""Exact similarity linking within groups of any size, without materializing all pairs.

Each group is split into task-sized slices, and the group's pivot is replicated to every slice. A
task compares its slice exactly and emits one link per member. In a group of duplicates every member
connects to the pivot, which resolves the group at linear cost. Only the unmatched members are then
replicated, in blocks, to the group's other slices, so no link between two components is lost.

That pass costs the group size times the number of blocks. A group with many blocks, such as pages
that share a template and little else, is better split up first with :func:`prefix_filter_links`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallycurve.llm.components import local_roots
from tallycurve.operators.joins import join_groups
from tallycurve.operators.reshape import union_all
from tallycurve.runtime import materialize

# Converts member payloads to sets, each a non-empty array of distinct integers.
SetReader = Callable[[list], Sequence[np.ndarray]]

# Approximate slice capacity in members or elements, whichever limit is reached first.
SLICE_MEMBERS = 1024
SLICE_ELEMENTS = 1 << 19
# Groups with more blocks of unmatched members than this use the fallback linker, if one is given.
TANGLED_BLOCKS = 4

_CELL_KEYS = ("group", "slice", "block")
_COLUMNS_AT_ONCE = 2048
# Subtracted from a bound so floating-point error never drops a pair exactly at the threshold.
_EPSILON = 1e-9


def slice_load(element_count: Column) -> Column:
    """Return the fraction of a slice's capacity used by a member of the given size."""
    return least(
        greatest(element_count / SLICE_ELEMENTS, lit(1 / SLICE_MEMBERS)), lit(0.5)
    )


def link_within_groups(
    members: DataFrame,
    read_sets: SetReader,
    threshold: float,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Link the members of each group whose sets have Jaccard similarity of at least ``threshold``.

    ``members`` has the columns group, id, payload and load (see :func:`slice_load`), plus the
    group's ``pivot`` id and its total load as ``slices``. Every member is returned at least once,
    with a ``root``. The id-to-root links give the same connected components as all similar pairs.

    ``fallback_linker`` receives all members of the groups that exceed ``TANGLED_BLOCKS`` and
    returns the links among them.
    """
    hash_slice = array(pmod(xxhash64("id"), "slices"))
    slice_ids = when(col("id") == col("pivot"), _index_range("slices")).otherwise(
        hash_slice
    )
    assigned = members.withColumns(
        {"slice": explode(slice_ids), "block": lit(0).cast("long")}
    )
    first_pass = _solve(assigned, read_sets, threshold)

    multi_slice = first_pass.where("slices > 1")
    block_count = ceil(F.sum(when(col("stray"), col("load")))).alias("blocks")
    unresolved = multi_slice.groupBy("group").agg(
        block_count, count("*").alias("members")
    )
    unresolved = materialize(unresolved.where("blocks > 0"))
    use_fallback = (col("blocks") > TANGLED_BLOCKS) & lit(fallback_linker is not None)
    regular_count, fallback_count = unresolved.agg(
        count_if(~use_fallback), count_if(use_fallback)
    ).first()

    links = [first_pass]
    if regular_count:
        replicated = _replicate_unmatched_blocks(
            join_groups(multi_slice, unresolved.where(~use_fallback), "group")
        )
        links.append(
            _solve(
                replicated.select(*assigned.columns), read_sets, threshold, last=True
            )
        )
    if fallback_count:
        unique_members = multi_slice.where("id != pivot OR slice = 0")
        links.append(
            fallback_linker(
                join_groups(unique_members, unresolved.where(use_fallback), "group")
            )
        )
    return union_all(links).drop("payload")


def prefix_filter_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate links (id, size, root) that connect all similar ``sets`` (id, elements).

    Uses the prefix and positional filters of Xiao et al. (2008), "Efficient similarity joins for
    near duplicate detection", which admit few false positives. With elements ordered by descending
    frequency, the overlap of two sets is at most the position of their rarest shared element. For
    each element that passes this bound, a set is linked to the smallest qualifying set containing
    it, so no pairs are enumerated and the cost is linear. Each link also emits a row for its root.
    """
    sets = materialize(sets.withColumn("size", F.size("elements").cast("long")))
    postings = sets.select("id", "size", explode("elements").alias("element"))
    frequency = count("*").alias("members")
    shared_elements = materialize(
        postings.groupBy("element").agg(frequency).where("members > 1")
    )

    size, position, threshold = col("size"), col("position"), threshold - _EPSILON
    frequency_window = Window.partitionBy("id").orderBy(desc("members"), "element")
    rare_postings = materialize(
        join_groups(postings, shared_elements, "element")
        .select(
            "id",
            "size",
            "element",
            row_number().over(frequency_window).alias("position"),
        )
        .where(position >= threshold * size)
    )

    def passes_position_filter(other_size: Column) -> Column:
        return position * (1 + threshold) >= threshold * (size + other_size)

    smallest = F.min(when(passes_position_filter(size), struct("size", "id"))).alias(
        "smallest"
    )
    element_roots = rare_postings.groupBy("element").agg(smallest, frequency)
    element_roots = materialize(
        element_roots.where("smallest IS NOT NULL AND members > 1")
    )
    return (
        join_groups(rare_postings, element_roots, "element")
        .where(passes_position_filter(col("smallest.size")))
        .select(struct("size", "id").alias("own"), "smallest")
        .distinct()
        .select(inline(array("own", "smallest")), col("smallest.id").alias("root"))
    )


def similar_components(
    sets: Sequence[np.ndarray], pivot: int, threshold: float
) -> np.ndarray:
    """Return the lowest index in each set's connected component at similarity ``threshold``.

    Sets similar to the pivot are not compared with each other. Sets that share too few elements
    with all other sets combined are excluded from pairwise comparison.
    """
    sizes = np.array([len(elements) for elements in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, columns, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )

    def mask_elements_in(set_mask: np.ndarray) -> np.ndarray:
        return np.bincount(columns[set_mask[set_ids]], minlength=len(frequencies)) > 0

    def count_overlaps(element_mask: np.ndarray) -> np.ndarray:
        return np.bincount(set_ids[element_mask[columns]], minlength=len(sets))

    overlaps = count_overlaps(mask_elements_in(np.arange(len(sets)) == pivot))
    matches_pivot = overlaps / (sizes + sizes[pivot] - overlaps) >= threshold
    left = np.flatnonzero(matches_pivot)
    right = np.full(matches_pivot.sum(), pivot)
    eligible = count_overlaps(frequencies > 1) / sizes >= threshold
    if (unresolved := eligible & ~matches_pivot).any():
        column_mask = mask_elements_in(unresolved) & (frequencies > 1)
        entry_mask = column_mask[columns] & eligible[set_ids]
        rows = (np.cumsum(eligible) - 1)[set_ids[entry_mask]]
        overlaps = _intersection_sizes(
            rows,
            (np.cumsum(column_mask) - 1)[columns[entry_mask]],
            unresolved[eligible],
        )
        a, b = np.nonzero(
            overlaps / (sizes[unresolved, None] + sizes[eligible] - overlaps)
            >= threshold
        )
        left = np.concatenate([left, np.flatnonzero(unresolved)[a]])
        right = np.concatenate([right, np.flatnonzero(eligible)[b]])
    return local_roots(left, right, len(sets))


def _intersection_sizes(
    rows: np.ndarray, columns: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Count the columns each selected row of a sparse binary matrix shares with every row."""
    order = np.argsort(columns)
    overlaps = np.zeros((row_mask.sum(), len(row_mask)))
    chunk_starts = np.searchsorted(
        columns[order], np.arange(0, columns.max() + 1, _COLUMNS_AT_ONCE)
    )
    for chunk in np.split(order, chunk_starts[1:]):
        offsets = columns[chunk] % _COLUMNS_AT_ONCE
        dense = np.zeros((len(row_mask), offsets[-1] + 1), np.float32)
        dense[rows[chunk], offsets] = 1
        overlaps += dense[row_mask] @ dense.T
    return overlaps


def _index_range(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _replicate_unmatched_blocks(multi_slice: DataFrame) -> DataFrame:
    """Replicate rows to pair each block of a group's unmatched members with each of its slices."""
    slice_rows = multi_slice.withColumn("block", explode(_index_range("blocks")))
    unmatched_rows = (
        multi_slice.where("stray")
        .withColumn(
            "slice", explode(array_remove(_index_range("slices"), col("slice")))
        )
        .withColumn("block", pmod(xxhash64("id", "group"), "blocks"))
    )
    return slice_rows.union(unmatched_rows)


def _solve(
    seated: DataFrame, read_sets: SetReader, threshold: float, last: bool = False
) -> DataFrame:
    """Add each member's component ``root`` within its (group, slice, block) cell.

    The added ``stray`` column flags members that are not connected to the pivot.
    """
    schema = seated.withColumns({"root": col("id"), "stray": lit(False)}).schema
    link_partition = partial(_link_cells, read_sets, threshold, to_arrow_schema(schema))
    linked = (
        seated.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "id")
        .mapInArrow(link_partition, schema)
    )
    keep_payload = (col("slices") > 1) & lit(not last)
    return materialize(linked.withColumn("payload", when(keep_payload, col("payload"))))


def _link_cells(
    read_sets: SetReader,
    threshold: float,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_linked_rows() -> Iterator[dict]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for _, cell in groupby(rows, itemgetter(*_CELL_KEYS)):
            members = list(cell)
            ids = [member["id"] for member in members]
            pivot = ids.index(members[0]["pivot"])
            sets = read_sets([member["payload"] for member in members])
            roots = similar_components(sets, pivot, threshold).tolist()
            for member, root in zip(members, roots):
                yield member | {"root": ids[root], "stray": root != roots[pivot]}

    results = iter_linked_rows()
    while rows := list(islice(results, 256)):
        yield pa.RecordBatch.from_pylist(rows, schema)
