"""Merge downloads from multiple publishers, whose places may overlap, into one case table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, struct

from tallycurve.model import CELL_KEYS, CLEAN_DATA_SCHEMA, PLACE_KEYS, SERIES_KEYS
from tallycurve.operators import geo
from tallycurve.operators.aggregates import max_row_per_key, group_for_sort_aggregate
from tallycurve.operators.joins import broadcast_if_small
from tallycurve.operators.packed import pack_series, task_count, unpack_series
from tallycurve.plans.ingestion.pulls import FEED_KEYS
from tallycurve.runtime import materialize, repartition_across_cores
from tallycurve.sources import case_downloads, files
from tallycurve.sources.tables import sink_parquet

_FILE_ORDER = ("fetched_at", "file_id")

# Columns that can vary by date within a series merged from multiple publishers.
_CELL_ATTRIBUTES = ("lat", "long", "file_id", "publishers", "disputed")


def consolidate_case_files(
    downloads: DataFrame, codes: DataFrame, folder: str
) -> DataFrame:
    """Overwrite ``cases`` and ``quarantine`` in ``folder``, and return the cases.

    Only each feed's latest accepted file is used. Overlapping cells are deduplicated by preferring
    a non-null count, then the newer file. Each row records its source ``file_id``, how many
    ``publishers`` report the cell, and whether their counts conflict (``disputed``).

    Only packed series are shuffled: a single task deduplicates a series' cells and repacks them.
    """
    validated = case_downloads.validate_files(repartition_across_cores(downloads))
    is_accepted = col("verdict") == case_downloads.ACCEPTED
    latest_files = max_row_per_key(
        validated.filter(is_accepted).select(*FEED_KEYS, *_FILE_ORDER),
        FEED_KEYS,
        _FILE_ORDER,
    )
    latest_ids = broadcast_if_small(
        latest_files.select("file_id", lit(True).alias("counting"))
    )
    latest_or_rejected = validated.join(latest_ids, "file_id", "left").filter(
        col("counting") | ~is_accepted
    )
    lines = materialize(case_downloads.validate_lines(latest_or_rejected))
    sink_parquet(case_downloads.rejects(lines), files.join(folder, "quarantine"))

    places = case_downloads.pack_file_places(
        lines, "var_name", "fetched_at", coordinates=True
    )
    places = materialize(places)
    cells = _resolve_conflicts(
        unpack_series(places.repartition(task_count(places), *SERIES_KEYS))
    )
    series = materialize(
        pack_series(cells, [*PLACE_KEYS, "var_name"], "var", *_CELL_ATTRIBUTES)
    )
    geocoded = _unpack_with_locations(series, codes)
    table = geocoded.select(
        *CLEAN_DATA_SCHEMA.names, "file_id", "publishers", "disputed"
    )
    return sink_parquet(table, files.join(folder, "cases"))


def _unpack_with_locations(series: DataFrame, codes: DataFrame) -> DataFrame:
    """Enrich deduplicated series with areas and centroids, then unpack them."""

    def unpack_cells(packed: DataFrame) -> DataFrame:
        attributes = {name: get(name, col("day")) for name in _CELL_ATTRIBUTES}
        return unpack_series(packed, position="day").withColumns(attributes)

    centroids = geo.area_centroids(unpack_cells(series))
    geocoded = geo.look_up_centroids(geo.resolve_areas(series, codes), centroids)
    return geo.fill_centroids(unpack_cells(geocoded))


def _resolve_conflicts(cells: DataFrame) -> DataFrame:
    preferred_record = F.max(
        struct(col("var").isNotNull(), *_FILE_ORDER, "var", "lat", "long")
    )
    return (
        group_for_sort_aggregate(cells, CELL_KEYS)
        .agg(
            preferred_record.alias("winner"),
            count("*").alias("publishers"),
            (~F.min("var").eqNullSafe(F.max("var"))).alias("disputed"),
        )
        .select(*CELL_KEYS, "winner.*", "publishers", "disputed")
    )
