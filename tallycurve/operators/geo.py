"""Map places to reporting areas, centroids and grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, when

from tallycurve.functions.measures import weighted_mean
from tallycurve.functions.places import (
    city_flag,
    home_or_abroad,
    label_code,
    resolve_area,
)
from tallycurve.model import HOME_COUNTRY, PLACE_KEYS
from tallycurve.operators.joins import (
    fits_broadcast,
    null_safe_join,
    join_lookup,
    lookup_code,
    shuffled,
)
from tallycurve.runtime import materialize

MAX_LAT = 90
MAX_LONG = 180


def resolve_areas(
    places: DataFrame, codes: DataFrame, home: str = HOME_COUNTRY
) -> DataFrame:
    """Add the ``city`` flag and the reporting area ``final_state`` to each place.

    In the home country, a county maps to the state identified by its code, and a label without a
    known code is its own area. Foreign places map to their country.
    """
    label, country = col("region"), col("country")
    code = when(country == home, label_code(label))
    return (
        lookup_code(places, code, codes, "__state")
        .withColumns(
            {
                "city": city_flag(label),
                "final_state": resolve_area(label, country, col("__state"), home),
            }
        )
        .drop("__state")
    )


def area_centroids(
    places: DataFrame, weight: Column | None = None, home: str = HOME_COUNTRY
) -> DataFrame:
    """Compute the mean coordinates of each area, excluding counties and cities.

    The remaining labels have no comma and therefore no code, so no lookup table is needed. Use
    ``weight`` to give the row count when one row represents several, as in a packed series.
    """
    label, country = col("region"), col("country")
    area = resolve_area(label, country, lit(None), home)
    weight = lit(1) if weight is None else weight
    return (
        places.filter((city_flag(label) == 0) & area.isNotNull())
        .withColumn("__weight", weight)
        .groupBy(
            area.alias("final_state"),
            home_or_abroad(country, home).alias("country_join"),
        )
        .agg(
            weighted_mean("lat", col("__weight")).alias("state_lat"),
            weighted_mean("long", col("__weight")).alias("state_long"),
        )
    )


def attach_centroids(
    places: DataFrame, centroids: DataFrame, home: str = HOME_COUNTRY
) -> DataFrame:
    """Add the area's ``state_lat`` and ``state_long``, falling back to the row's coordinates."""
    return fill_centroids(look_up_centroids(places, centroids, home))


def look_up_centroids(
    places: DataFrame, centroids: DataFrame, home: str = HOME_COUNTRY
) -> DataFrame:
    """Add the area's ``state_lat`` and ``state_long``, or null if it has no centroid."""
    keyed = places.withColumn("country_join", home_or_abroad(col("country"), home))
    joined = join_lookup(
        keyed, materialize(centroids), ["final_state", "country_join"], "left"
    )
    return joined.drop("country_join")


def fill_centroids(places: DataFrame) -> DataFrame:
    """Fill null centroid coordinates with the row's own coordinates."""
    return places.withColumns(
        {f"state_{c}": coalesce(f"state_{c}", c) for c in ("lat", "long")}
    )


def geocode(
    df: DataFrame, codes: DataFrame, centroids: DataFrame, home: str = HOME_COUNTRY
) -> DataFrame:
    """Apply :func:`resolve_areas`, then :func:`attach_centroids`, shuffling ``df`` at most once.

    If ``codes`` is too large to broadcast, each lookup could shuffle and sort ``df``, which is
    expensive for packed series. In that case both lookups run on the distinct place keys, and the
    result is joined back to ``df``.
    """
    if fits_broadcast(codes):
        return attach_centroids(resolve_areas(df, codes, home), centroids, home)
    places = materialize(df.select(*PLACE_KEYS).distinct())
    areas = materialize(resolve_areas(places, codes, home))
    geocoded = look_up_centroids(areas, centroids, home)
    df = df.drop(*(name for name in geocoded.columns if name not in PLACE_KEYS))
    return fill_centroids(null_safe_join(df, shuffled(geocoded), PLACE_KEYS, "left"))


def grid_totals(
    places: DataFrame, cell_degrees: Sequence[int], measures: Sequence[str]
) -> DataFrame:
    """Count rows and sum ``measures`` per square grid cell, for each size in ``cell_degrees``.

    Rows with invalid coordinates are excluded, as are rows at (0, 0), which publishers use for
    "unknown". The input is aggregated once into one-degree cells, then rolled up to every size.
    """
    lat, long = col("lat"), col("long")
    is_valid = (
        (F.abs(lat) <= MAX_LAT) & (F.abs(long) <= MAX_LONG) & ((lat != 0) | (long != 0))
    )
    sums = [F.sum(name).alias(name) for name in ("places", *measures)]
    base_cells = (
        places.filter(is_valid)
        .withColumn("places", lit(1))
        .groupBy(floor(lat).alias("lat"), floor(long).alias("long"))
        .agg(*sums)
    )
    cell_size = col("cell_degrees")
    return (
        base_cells.withColumn("cell_degrees", explode(lit(list(cell_degrees))))
        .groupBy(
            cell_size,
            floor(lat / cell_size).cast("int").alias("cell_lat"),
            floor(long / cell_size).cast("int").alias("cell_long"),
        )
        .agg(*sums)
    )
