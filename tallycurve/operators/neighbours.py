"""Exact k-nearest-neighbour search without an all-pairs comparison.

The vector space is partitioned into boxes of a few hundred distinct vectors. The first pass finds
each vector's nearest neighbours within its own box, giving an upper bound on the distance to its
true neighbours. The second pass searches only the boxes within that radius. Vectors are
deduplicated first, so duplicates add no search work even if they make up a third of all rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallycurve.kernels.boxes import (
    MAX_CHILD_BOXES,
    split_box,
    nearest_in_box,
    find_child_boxes_within,
    principal_axes,
)
from tallycurve.operators.joins import join_groups, null_safe_join, shuffled
from tallycurve.operators.ranking import ascending, top_n
from tallycurve.runtime import materialize

BOX_SIZE = 256

# Approximate sample size for choosing split boundaries, as in range partitioning. Only the sample
# for the rotation is collected to the driver; each box is sampled and split on the executors.
_SAMPLE_SIZE = 1024

# Maximum tree depth that fits in a 64-bit box ID, allowing for 10^18 boxes.
_MAX_DEPTH = 10

# Added to each search radius so that floating-point error in the rotation cannot exclude a box.
_EPSILON = 1e-9


def nearest_neighbours(
    df: DataFrame, name_col: str, vector_col: str, k: int, box_size: int = BOX_SIZE
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as position, neighbour and distance.

    Values in ``name_col`` must be unique. Distance is Euclidean, and ties are broken by name.
    """
    rows = materialize(
        df.select(col(name_col).alias("name"), col(vector_col).alias("vector"))
    )
    by_vector = top_n(rows, ascending("name"), k + 1, by=["vector"]).groupBy("vector")
    points = materialize(
        by_vector.agg(F.min("name").alias("id"), collect_list("name").alias("names"))
    )
    point_names = points.select(
        col("id").alias("found"), explode("names").alias("neighbour")
    )
    vectors = points.select("id", "vector")
    candidates = _nearest_points(vectors, k + 1, box_size).join(
        shuffled(point_names), "found"
    )
    top_candidates = (
        top_n(candidates, ascending("distance", "neighbour"), k + 1, by=["id"])
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("distance", "neighbour"))).alias("shortlist")
        )
        .join(shuffled(vectors), "id")
    )
    neighbours = F.filter("shortlist", lambda entry: entry["neighbour"] != col("name"))
    return (
        null_safe_join(rows, shuffled(top_candidates), ["vector"])
        .select("name", posexplode(F.slice(neighbours, 1, k)).alias("index", "entry"))
        .select(
            col("name").alias(name_col),
            (col("index") + 1).alias("position"),
            "entry.neighbour",
            "entry.distance",
        )
    )


def _nearest_points(points: DataFrame, k: int, box_size: int) -> DataFrame:
    """Return candidate pairs as (id, found, distance) rows.

    The result is a superset of each point's ``k`` nearest points, including the point itself.
    """
    id_type = points.schema["id"].dataType.simpleString()
    sample = points.filter(
        pmod(xxhash64("vector"), max(points.count(), 1)) < _SAMPLE_SIZE
    ).collect()
    rotation = principal_axes(np.array(sorted(row.vector for row in sample) or [[0.0]]))
    partitioned, levels = _partition_points(points, rotation, box_size)

    def search_boxes(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        return (
            queries.select(*(col(name).alias(name) for name in candidates.columns))
            .groupBy("box")
            .cogroup(candidates.groupBy("box"))
            .applyInArrow(
                lambda left, right: nearest_in_box(left, right, k),
                f"id {id_type}, found {id_type}, distance double",
            )
        )

    radius = when(count("*") >= k, F.max("distance") + _EPSILON).otherwise(math.inf)
    radii = (
        search_boxes(partitioned, partitioned).groupBy("id").agg(radius.alias("reach"))
    )
    queries = points.join(shuffled(radii), "id").withColumns(
        _root_box_columns() | _zero_gap_columns()
    )
    for splits in levels:
        queries = _descend(queries, splits, rotation)
    return search_boxes(queries, partitioned)


def _partition_points(
    points: DataFrame, rotation: np.ndarray, box_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Repeatedly split oversized boxes; return the points with box IDs and each level's splits."""
    partitioned = points.withColumns(_root_box_columns())
    levels = []
    while len(levels) < _MAX_DEPTH:
        sizes = partitioned.groupBy("box").agg(count("*").alias("members"))
        oversized = materialize(sizes.filter(col("members") > 2 * box_size))
        if oversized.isEmpty():
            break
        is_sampled = pmod(xxhash64("vector", "box"), "members") < _SAMPLE_SIZE
        box_samples = (
            join_groups(partitioned, oversized, "box").filter(is_sampled).groupBy("box")
        )
        splits = box_samples.applyInArrow(
            lambda sample: split_box(sample, rotation, box_size),
            "box long, members long, axes array<int>, borders array<double>",
        )
        levels.append(materialize(splits))
        zero_radius = partitioned.withColumns({"reach": lit(0.0)} | _zero_gap_columns())
        partitioned = materialize(
            _descend(zero_radius, levels[-1], rotation).select(*partitioned.columns)
        )
    return partitioned, levels


def _descend(points: DataFrame, splits: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Assign each point to every child of its current box that is within its search radius."""

    @arrow_udf("array<struct<part: long, gaps: array<double>>>")
    def find_children(*columns: pa.Array) -> pa.Array:
        return find_child_boxes_within(rotation, *columns)

    defaults = {"axes": 0, "borders": math.inf}
    split_cols = [
        coalesce(name, array_repeat(lit(value), MAX_CHILD_BOXES))
        for name, value in defaults.items()
    ]
    children = inline(find_children("vector", "reach", "gaps", *split_cols))
    assigned = join_groups(points, splits, "box", "left").select(
        "id", "vector", "reach", "box", children
    )
    return assigned.withColumn("box", col("box") * MAX_CHILD_BOXES + col("part")).drop(
        "part"
    )


def _root_box_columns() -> dict[str, Column]:
    return {"box": lit(0).cast("long")}


def _zero_gap_columns() -> dict[str, Column]:
    return {"gaps": array_repeat(lit(0.0), size("vector"))}
