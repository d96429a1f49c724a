"""Joins on nullable or skewed keys.

Every table grows with the input, so a join side is only broadcast after a size check. Otherwise
both sides are shuffled, and adaptive query execution (AQE) splits skewed partitions.

Spark's auto-broadcast threshold is unreliable for this check: it counts an array as one element and
uses the compressed size of Parquet, so it could broadcast hundreds of megabytes. Joins should check
their smaller side with :func:`broadcast_if_small` or prevent a broadcast with :func:`shuffled`.

When one key can dominate a table, as the home country does, the join salts that key explicitly and
does not depend on session config. Use :func:`join_lookup` for lookup tables and filters,
:func:`join_groups` for groups of known size, and :class:`FanOutJoin` for one-to-many joins.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tallycurve.functions.measures import total_or_zero
from tallycurve.operators.reshape import drop_matching_columns
from tallycurve.runtime import materialize

_RIGHT_PREFIX = "__right_"

# Broadcast limits: the row count, and the total bytes in string and array columns.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20

# A key with more rows than this is split into salt buckets of roughly this size.
PARTNERS_PER_SLICE = 10_000

# Only the most frequent keys are salted. Any other key has under 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 50_000

# Salts are hashed from columns of these types, whose values are deterministic across task retries.
_EXACT_TYPES = ("string", "int", "bigint", "date", "timestamp")


def shuffled(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast."""
    return df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Assumes its columns are numbers, strings, or arrays of numbers or dates.
    """
    string_bytes = [
        octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    array_bytes = [
        8 * array_size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    num_rows, *sizes = df.agg(
        count("*"), *map(total_or_zero, string_bytes + array_bytes)
    ).first()
    return num_rows <= BROADCAST_ROWS and sum(sizes) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast of the narrow join side ``df`` if it is small, else a sort-merge join.

    ``df`` is materialized and measured, unless ``bounded_by`` supplies an already materialized
    DataFrame to measure as an upper bound on its size.
    """
    if bounded_by is None:
        df = bounded_by = materialize(df)
    return broadcast(df) if fits_broadcast(bounded_by) else shuffled(df)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping one copy of each key column.

    ``also`` is an additional join condition. A null-safe key triggers its own shuffle even after an
    aggregation on the same columns, which allows Spark to split skewed partitions.
    """
    right = right.withColumnsRenamed({key: _RIGHT_PREFIX + key for key in keys})
    conds = [col(key).eqNullSafe(col(_RIGHT_PREFIX + key)) for key in keys]
    joined = left.join(
        right, reduce(operator.and_, conds if also is None else [*conds, also]), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, _RIGHT_PREFIX + key) for key in keys}
        )
    return drop_matching_columns(joined, _RIGHT_PREFIX)


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to their materialized group aggregates, handling skewed groups.

    ``groups`` has one row per ``key``, with the group's row count in ``members``. It is broadcast
    if small. Otherwise large groups are salted and their aggregates replicated to each salt bucket.
    """
    if fits_broadcast(groups):
        return rows.join(broadcast(groups), key, how)
    num_salts = ceil(col("members") / PARTNERS_PER_SLICE)
    hot_keys = _top_hot_keys(groups.select(key, num_salts.alias("__slices")), [key])
    salt = coalesce(pmod(xxhash64(*rows.columns), "__slices"), lit(0))
    salted = (
        rows.join(hot_keys, key, "left").withColumn("__slice", salt).drop("__slices")
    )
    replicated = groups.withColumn("__slice", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(shuffled(replicated), [key, "__slice"], how).drop("__slice")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` table, handling skewed keys.

    The join is null-safe, and ``how`` must be inner or any left join type. A small lookup table is
    broadcast. Otherwise hot keys are salted and their lookup rows replicated to each salt bucket.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup), keys, how)
    hot_keys = _find_hot_keys(rows, keys)
    replicated = shuffled(_replicate_across_salts(lookup, hot_keys, keys))
    salted = _assign_salt(rows, hot_keys, keys)
    return null_safe_join(salted, replicated, [*keys, "__slice"], how).drop("__slice")


def lookup_code(df: DataFrame, code: Column, codes: DataFrame, name: str) -> DataFrame:
    """Look up ``code`` in the ``codes`` table (code, name) and add the result as column ``name``.

    The lookup is case-sensitive. An unknown or null code yields null.
    """
    lookup = codes.select("code", "name").dropna(subset="code").toDF("__code", name)
    return join_lookup(df.withColumn("__code", code), lookup, ["__code"], "left").drop(
        "__code"
    )


@dataclass(frozen=True)
class FanOutJoin:
    """A one-to-many join whose "many" side, ``partners``, is measured once and reused.

    ``partners`` is broadcast if small. Otherwise ``crowded`` holds the number of salt buckets per
    hot key: each row of ``partners`` goes to one bucket, and the other side is replicated to all.
    """

    partners: DataFrame
    keys: Sequence[str]
    crowded: DataFrame | None = None

    @classmethod
    def of(cls, partners: DataFrame, keys: Sequence[str]) -> FanOutJoin:
        """Materialize and measure ``partners``, which must be narrow and deduplicated."""
        partners = materialize(partners)
        if fits_broadcast(partners):
            return cls(broadcast(partners), keys)
        return cls(partners, keys, _find_hot_keys(partners, keys))

    def join(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` to ``partners``, returning one row per match."""
        if self.crowded is None:
            return null_safe_join(rows, self.partners, self.keys)
        replicated = _replicate_across_salts(rows, self.crowded, self.keys)
        salted = shuffled(_assign_salt(self.partners, self.crowded, self.keys))
        return null_safe_join(replicated, salted, [*self.keys, "__slice"]).drop(
            "__slice"
        )


def salt_hot_keys(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Add the salt ``__slice`` to materialized ``rows``: hashed from ``by`` if hot, otherwise 0."""
    return _with_salt(
        rows, _find_hot_keys(rows, keys), keys, pmod(xxhash64(*by), "__slices")
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    num_salts = ceil(count("*") / PARTNERS_PER_SLICE).alias("__slices")
    return _top_hot_keys(rows.groupBy(*keys).agg(num_salts), keys)


def _top_hot_keys(salt_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with the most salt buckets (``__slices``), capped to allow a broadcast."""
    hot_keys = salt_counts.filter(col("__slices") > 1)
    return broadcast_if_small(
        hot_keys.orderBy(desc("__slices"), *keys).limit(_MAX_HOT_KEYS)
    )


def _assign_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    hash_cols = [f"`{name}`" for name, dtype in rows.dtypes if dtype in _EXACT_TYPES]
    return _with_salt(
        rows, hot_keys, keys, pmod(xxhash64(*keys, *hash_cols), "__slices")
    )


def _replicate_across_salts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _with_salt(
        rows, hot_keys, keys, explode(sequence(lit(0), col("__slices") - 1))
    )


def _with_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    with_salt_counts = null_safe_join(rows, hot_keys, keys, "left").fillna(
        1, "__slices"
    )
    return with_salt_counts.withColumn("__slice", salt).drop("__slices")
