"""Connected-component labelling of one-degree grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor

from tallycurve.kernels.patches import merge_labels
from tallycurve.operators.geo import MAX_LAT, MAX_LONG
from tallycurve.runtime import materialize

_GRID_COLUMNS = 2 * MAX_LONG + 1


def label_connected_zones(
    cells: DataFrame, tile_sizes: Sequence[int] = (32, 384)
) -> DataFrame:
    """Add ``zone_lat`` and ``zone_long``, the minimum cell of each cell's connected component.

    Labels are first merged within small tiles, in parallel. Each later tile size must be a multiple
    of the previous one, and its pass reads only the boundary cells of the smaller tiles. The number
    of passes is fixed regardless of component size, and the input per task is bounded by the grid
    size rather than the data volume: under 8,000 cells with the default tile sizes.
    """
    if tile_sizes[-1] < _GRID_COLUMNS:
        raise ValueError("The largest tile must cover the whole map")
    y = col("y")
    x = col("x")
    label = col("label")
    labelled = cells.withColumns(
        {"y": col("cell_lat") + MAX_LAT, "x": col("cell_long") + MAX_LONG}
    ).withColumn("label", (y * _GRID_COLUMNS + x).cast("bigint"))
    for prev_size, size in zip((1, *tile_sizes), tile_sizes):
        labelled = materialize(labelled)
        boundary_cells = labelled.filter(
            (y % prev_size).isin(0, prev_size - 1)
            | (x % prev_size).isin(0, prev_size - 1)
        )
        tile_id = floor(y / size) * _GRID_COLUMNS + floor(x / size)
        label_mapping = (
            boundary_cells.select(tile_id.alias("tile"), y, x, label)
            .groupBy("tile")
            .applyInArrow(merge_labels, "label bigint, merged bigint")
        )
        labelled = (
            labelled.join(label_mapping, "label", "left")
            .withColumn("label", coalesce("merged", label))
            .drop("merged")
        )
    return labelled.select(
        *cells.columns,
        (floor(label / _GRID_COLUMNS) - MAX_LAT).cast("int").alias("zone_lat"),
        (label % _GRID_COLUMNS - MAX_LONG).cast("int").alias("zone_long"),
    )
