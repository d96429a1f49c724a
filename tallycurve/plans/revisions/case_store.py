"""The stored case table: base cells from the feeds, overlaid with later updates and inserts.

Revisions are few, but spread across all dates and places. Joining them to a table with one row per
cell would shuffle the whole table for every batch. The feed cells are therefore stored packed by
series, joined on the series keys, and unpacked afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallycurve.model import CELL_KEYS, PLACE_KEYS, SERIES_KEYS
from tallycurve.operators.aggregates import group_for_sort_aggregate
from tallycurve.operators.filters import filter_mask
from tallycurve.operators.joins import broadcast_if_small, null_safe_join, shuffled
from tallycurve.operators.packed import unpack_series
from tallycurve.operators.reshape import conform_to_schema
from tallycurve.runtime import materialize
from tallycurve.sources import files
from tallycurve.sources.keyed_table import KeyedTable, fingerprint

# A sort-merge join compares keys in this order, and the label alone decides nearly all comparisons.
_LABEL_FIRST_KEYS = (*PLACE_KEYS, "var_name")


@dataclass(frozen=True)
class FeedCells:
    """A cell-level view of packed series. No series has a date after ``last_date``."""

    series: DataFrame
    last_date: date | None

    @classmethod
    def of(cls, series: DataFrame) -> FeedCells:
        """Wrap stored or materialized series and compute their latest date."""
        return cls(series, series.agg(F.max(array_max("dates"))).first()[0])

    def among(self, cells: DataFrame) -> DataFrame:
        """Return the feed cells whose key appears in ``cells`` (a semi join)."""
        return self._marked(cells, "inner").filter("marked").drop("marked")

    def overlaid(self, cells: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Return the feed cells with ``cells`` upserted. ``cells`` must have one row per key.

        Pass ``keys`` if the keys of ``cells`` are available from a cheaper source.
        """
        flagged = self._marked(cells if keys is None else keys, "left")
        unmatched = filter_mask(flagged, col("marked"), keep=False)
        return conform_to_schema(unmatched, cells.schema).unionByName(cells)

    def history(self, start_dates: DataFrame) -> DataFrame:
        """Return the cells of the series in ``start_dates``, each with its series' ``start``.

        Of the cells before that date, only the last is unpacked.
        """
        num_prior_dates = size(F.filter("dates", lambda day: day < col("start")))
        recent_dates = F.slice(
            "dates", greatest(num_prior_dates, lit(1)), size("dates")
        )
        series = null_safe_join(
            self.series, broadcast_if_small(start_dates), SERIES_KEYS
        )
        return unpack_series(series.withColumn("dates", recent_dates))

    def _marked(self, cells: DataFrame, how: str) -> DataFrame:
        # Most updates are for new dates and cannot match, so filter them out before the join.
        revisions = cells.filter(col("date") <= lit(self.last_date))
        revised_dates = revisions.groupBy(*SERIES_KEYS).agg(
            collect_set("date").alias("revised")
        )
        unpacked = unpack_series(
            null_safe_join(
                self.series, broadcast_if_small(revised_dates), _LABEL_FIRST_KEYS, how
            )
        )
        return unpacked.withColumn(
            "marked", array_contains("revised", col("date"))
        ).drop("revised")


@dataclass(frozen=True)
class CaseStore:
    """A merge-on-read case table with one row per cell and the schema of ``revisions``."""

    feeds: FeedCells
    revisions: KeyedTable

    @classmethod
    def open(cls, series: DataFrame, path: str, schema: StructType) -> CaseStore:
        """Open the table at ``path``, first storing the packed ``series`` if they have changed."""
        spark = series.sparkSession
        shared_columns = (name for name in series.columns if name in schema.names)
        seed = materialize(series.select(*shared_columns, "dates", "counts"))
        feeds = KeyedTable(spark, files.join(path, "feeds"), seed.schema, SERIES_KEYS)
        feeds.start_from(seed, fingerprint(seed.withColumn("dates", xxhash64("dates"))))
        revisions = KeyedTable(
            spark, files.join(path, "revisions"), schema, CELL_KEYS, SERIES_KEYS
        )
        return cls(FeedCells.of(feeds.read()), revisions)

    def read(self) -> DataFrame:
        """Return the current version of every cell."""
        return self.feeds.overlaid(self.revisions.read(), self.revisions.written_keys())

    def read_actions(self) -> DataFrame:
        """Return each cell's current count, the ``update_id`` that set it, and its ``action``.

        The stored revisions, at most one per date and folder, are also packed by series. A single
        series-level join then determines the current revisions and the feed cells they replace.
        """
        entry = struct("date", "version", "var", "update_id")
        revisions = (
            group_for_sort_aggregate(self.revisions.versions("version"), SERIES_KEYS)
            .agg(sort_array(collect_list(entry)).alias("entries"))
            .select(*SERIES_KEYS, "entries.date", "entries.var", "entries.update_id")
            .toDF(*SERIES_KEYS, "revised", "revised_counts", "update_ids")
        )
        series = null_safe_join(
            self.feeds.series, shuffled(revisions), _LABEL_FIRST_KEYS, "full"
        )
        all_dates = coalesce(concat("dates", "revised"), "dates", "revised")
        exploded = series.select("*", posexplode(all_dates).alias("index", "date"))

        # Revisions have offsets from 0; the preceding feed cells have negative offsets up to -1.
        offset = col("index") - coalesce(array_size("dates"), lit(0))
        day = col("date")
        is_from_feed = offset < 0
        has_newer_revision = (offset + 1 < size("revised")) & get(
            "revised", offset + 1
        ).eqNullSafe(day)
        is_superseded = when(is_from_feed, array_contains("revised", day)).otherwise(
            has_newer_revision
        )
        count = when(is_from_feed, get("counts", size("counts") + offset))
        action = when(is_from_feed, "kept").when(
            array_contains("dates", day), "updated"
        )
        return filter_mask(exploded, is_superseded, keep=False).select(
            *CELL_KEYS,
            count.otherwise(get("revised_counts", offset)).alias("var"),
            get("update_ids", offset).alias("update_id"),
            action.otherwise("inserted").alias("action"),
        )
