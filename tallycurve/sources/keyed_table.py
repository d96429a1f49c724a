"""Upserts on plain Parquet folders."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallycurve.model import DATE, TIMESTAMP, INT, LONG, schema
from tallycurve.operators.joins import broadcast_if_small, null_safe_join
from tallycurve.operators.reshape import conform_to_schema, empty_table
from tallycurve.runtime import materialize, step
from tallycurve.sources import files

_VERSION = "table_version"
_FOLDER = re.compile(
    r"(?P<version>\d{12})-(?:changes|merged-(?P<first>\d{12})|snapshot-?(?P<origin>\w*))"
)

# Files are sorted by hash bucket and use small Parquet pages to enable page skipping. Above
# _MAX_LISTED_PARTS buckets a lookup reads nearly every page, so an IN filter only adds overhead.
_PART = "table_part"
_PARTS = 1 << 16
_MAX_LISTED_PARTS = 1_000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


def fingerprint(*dfs: DataFrame) -> str:
    """Return a short hash of the DataFrames' contents, independent of row order."""
    row_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"})).cast("decimal(28)")
    checksums = [tuple(df.agg(count("*"), F.sum(row_hash)).first()) for df in dfs]
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each write replaces all earlier rows with the same keys.

    Each write adds a versioned folder containing only its own rows. Lookups on the ``cluster_by``
    columns (the keys by default) skip Parquet pages that cannot match. A folder becomes visible
    only once committed, so readers always see a consistent table and an interrupted write can be
    retried. When there are more than ``fold_after`` live folders, the newest are compacted into
    range-partitioned files; a large older folder is included only once they approach its size.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    cluster_by: Sequence[str] = ()
    fold_after: int = 16

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.live_folders())

    def live_folders(self) -> list[str]:
        """Return the folders that make up the table, oldest first. All others can be expired."""
        live_folders, min_covered_version = [], math.inf
        for name in reversed(self._folders()):
            if _last_version(name) < min_covered_version and files.is_complete(
                self.spark, self._at(name)
            ):
                live_folders.insert(0, name)
                min_covered_version = _first_version(name)
        return live_folders

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join with ``matching``.

        The columns of ``matching`` must be keys or be functionally dependent on the keys.
        """
        return self._current(self.live_folders(), matching)

    def written_keys(self) -> DataFrame:
        """Return the table's keys, including duplicates. Unlike :meth:`read`, this needs no join."""
        return self._scan(self.live_folders()).select(*self.keys)

    def versions(self, version_col: str) -> DataFrame:
        """Return the current rows and any superseded rows not yet compacted, without a join.

        For each key, the current rows have the highest value in the added ``version_col`` column.
        """
        return (
            self._scan(self.live_folders())
            .drop(_PART)
            .withColumnRenamed(_VERSION, version_col)
        )

    def start_from(self, df: DataFrame, source_fingerprint: str) -> None:
        """Overwrite the table with ``df``, unless it was already initialized from the same source.

        ``source_fingerprint`` is the :func:`fingerprint` of the inputs that ``df`` is derived from.
        """
        live_folders = self.live_folders()
        if (
            not live_folders
            or _FOLDER.fullmatch(live_folders[0])["origin"] != source_fingerprint
        ):
            self._write(df, self._next_version(), f"snapshot-{source_fingerprint}")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which may be derived from this table, and return its rows as stored.

        An empty batch is a no-op once the table exists.
        """
        if self.exists():
            df = materialize(conform_to_schema(df, self.schema))
            if df.isEmpty():
                return df
        new_folder = self._write(df, self._next_version(), "changes")
        if len(live_folders := self.live_folders()) > self.fold_after:
            self._merge_newest(live_folders)
        return self._current([new_folder])

    def upsert_into_groups(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Upsert ``df`` and return all current rows of the affected ``group_cols`` groups."""
        table_existed = self.exists()
        upserted_df = self.upsert(df)
        if not table_existed:
            return upserted_df

        # Rows arrive roughly in time order, so a lower bound lets the scan skip most older data.
        affected_df = self.read(matching=upserted_df.select(*group_cols))
        for name in group_cols:
            if self.schema[name].dataType in (DATE, TIMESTAMP):
                lower_bound = upserted_df.agg(F.min(name)).scalar()
                affected_df = affected_df.filter(
                    col(name).isNull() | (col(name) >= lower_bound)
                )
        return affected_df

    def _current(
        self, folders: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        scan = (
            self._scan if matching is None or not folders else self._scan_for(matching)
        )
        current_df = scan(folders[-1:])
        if newer_folders := folders[1:]:
            max_versions = (
                scan(newer_folders)
                .groupBy(*self.keys)
                .agg(F.max(_VERSION).alias("__newest"))
            )
            size_bound = (
                scan(newer_folders).select(*self.keys) if matching is None else None
            )
            version_lookup = broadcast_if_small(max_versions, size_bound)
            is_stale = col(_VERSION) < col("__newest")
            unchanged_df = null_safe_join(
                scan(folders[:-1]),
                version_lookup,
                self.keys,
                "left_anti",
                also=is_stale,
            )
            current_df = current_df.unionByName(unchanged_df)
        return current_df.drop(_VERSION, _PART)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        storage_schema = schema(self.schema, **{_VERSION: LONG, _PART: INT})
        if not folders:
            return empty_table(self.spark, storage_schema)
        return self.spark.read.schema(storage_schema).parquet(*map(self._at, folders))

    def _scan_for(self, matching: DataFrame) -> Callable[[Sequence[str]], DataFrame]:
        """Build a scan function that semi joins with ``matching``, skipping pages where possible."""
        join_keys = matching.columns
        lookup_df = conform_to_schema(
            matching, StructType([self.schema[name] for name in join_keys])
        )
        lookup_df, bucket_filter = materialize(lookup_df.distinct()), lit(True)
        if set(self.cluster_by or self.keys) <= set(join_keys):
            buckets = lookup_df.agg(collect_set(self._part())).first()[0]
            if len(buckets) <= _MAX_LISTED_PARTS:
                bucket_filter = col(_PART).isin(buckets) | col(_PART).isNull()
        lookup_df = broadcast_if_small(lookup_df, bounded_by=lookup_df)
        return lambda folders: null_safe_join(
            self._scan(folders).filter(bucket_filter), lookup_df, join_keys, "semi"
        )

    def _part(self) -> Column:
        return pmod(F.hash(*(self.cluster_by or self.keys)), _PARTS)

    def _merge_newest(self, live_folders: list[str]) -> None:
        sizes = [
            files.get_folder_size(self.spark, self._at(name)) for name in live_folders
        ]
        start = len(live_folders) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        source_fingerprint = _FOLDER.fullmatch(live_folders[0])["origin"] or ""
        suffix = (
            f"merged-{_first_version(live_folders[start]):012d}"
            if start
            else f"snapshot-{source_fingerprint}"
        )
        compacted_df = self._current(live_folders[start:]).repartitionByRange(
            self._part(), *self.keys
        )
        self._write(compacted_df, _last_version(live_folders[-1]), suffix)

    def _write(self, df: DataFrame, version: int, suffix: str) -> str:
        name = f"{version:012d}-{suffix}"
        metadata_cols = {_VERSION: lit(version).cast(LONG), _PART: self._part()}
        output_df = (
            conform_to_schema(df, self.schema)
            .withColumns(metadata_cols)
            .sortWithinPartitions(_PART)
        )
        writer = output_df.write.options(
            **files.SUCCESS_MARKER_OPTIONS, **_SMALL_PAGE_OPTIONS
        )
        with step(self.spark, f"Writing {self._at(name)}"):
            writer.parquet(self._at(name))
        return name

    def _folders(self) -> list[str]:
        return [
            name
            for name in files.list_folder(self.spark, self.path)
            if _FOLDER.fullmatch(name)
        ]

    def _next_version(self) -> int:
        return max(map(_last_version, self._folders()), default=-1) + 1

    def _at(self, name: str) -> str:
        return files.join(self.path, name)


def _first_version(name: str) -> int:
    match = _FOLDER.fullmatch(name)
    return int(match["first"] or match["version"]) if match["origin"] is None else 0


def _last_version(name: str) -> int:
    return int(_FOLDER.fullmatch(name)["version"])
