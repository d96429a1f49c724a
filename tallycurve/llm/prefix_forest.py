"""Approximate nearest neighbour search by cosine similarity using an LSH forest.

Based on Bawa et al. (2005), "LSH forest: self-tuning indexes for similarity search". Each tree hashes
a vector to a 64-bit string of random projection signs and stores these hashes as a sorted array. A
search descends to the query's longest matching prefix, ascends all trees synchronously until it has
enough candidates, and ranks them by exact cosine similarity.

Rows are hash-partitioned by id into shards of bounded size, each with its own forest, so duplicate
vectors do not cause skew. Queries run against the shards in blocks, and only each shard's top k
results are shuffled. The required search effort is data-dependent and calibrated against brute force.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    exists,
    forall,
    lit,
    pmod,
    xxhash64,
)

from tallycurve.llm.arrays import enumerate_runs
from tallycurve.llm.batches import collect_in_blocks
from tallycurve.llm.sampling import stratified_sample
from tallycurve.operators.joins import broadcast_if_small
from tallycurve.operators.ranking import order_by_measure, top_n
from tallycurve.runtime import materialize

_log = logging.getLogger(__name__)

# Approximate number of vector components per shard and per query block.
SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 22

_HASH_BITS = 64
_QUERIES_PER_BATCH = 1024
_SHARD_SCHEMA = "dimension int, ids binary, vectors binary, strings binary, rows binary"
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "effort": pa.float64(),
    }
)


class _Shard:
    """A deserialized index row: vectors in id order, and each tree's sorted hashes and row indices."""

    def __init__(self, record: dict) -> None:
        self.ids = np.frombuffer(record["ids"], np.int64)
        size = len(self.ids)
        dimension = record["dimension"]
        dtype = f"f{len(record['vectors']) // (size * dimension)}"
        self.vectors = _rescale(
            np.frombuffer(record["vectors"], dtype).reshape(size, dimension)
        )
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.strings = np.frombuffer(record["strings"], np.uint64).reshape(-1, size)
        self.rows = np.frombuffer(record["rows"], np.min_scalar_type(size)).reshape(
            -1, size
        )
        self.planes = _generate_hyperplanes(len(self.strings), dimension)

    def search(
        self, k: int, effort: float, ids: np.ndarray, queries: np.ndarray
    ) -> Iterator:
        """Yield each query's top ``k`` matches among the candidates found at the given effort."""
        strings = _hash_strings(queries, self.planes)
        min_candidates = max(effort * len(self.ids), len(self.strings) * (k + 1))
        depths = self._descend(strings)
        lows, highs = self._ranges(strings, depths)
        while len(
            pending := np.flatnonzero(
                ((highs - lows).sum(axis=0) < min_candidates) & (depths > 0)
            )
        ):
            depths[pending] = self._next_depth(
                strings[:, pending], lows[:, pending], highs[:, pending]
            )
            lows[:, pending], highs[:, pending] = self._ranges(
                strings[:, pending], depths[pending]
            )
        for query_id, query, low, high in zip(ids.tolist(), queries, lows.T, highs.T):
            trees, offsets = enumerate_runs(high - low)
            candidate_mask = np.zeros(len(self.ids), bool)
            candidate_mask[self.rows[trees, low[trees] + offsets]] = True
            for row, score in self._best(k, query_id, query, candidate_mask):
                yield query_id, int(self.ids[row]), score, None

    def audit(self, k: int, ids: np.ndarray, queries: np.ndarray) -> Iterator:
        """Yield each query's exact top ``k`` by brute force, with the effort needed to find each."""
        strings = _hash_strings(queries, self.planes)
        for query_id, query, query_hashes in zip(
            ids.tolist(), queries, strings.T[:, :, None]
        ):
            top_k = dict(self._best(k, query_id, query, np.ones(len(self.ids), bool)))
            neighbour_hashes = _hash_strings(self.vectors[list(top_k)], self.planes)
            mismatch_depths = (
                _common_prefix_length(query_hashes, neighbour_hashes).max(axis=0) + 1
            )
            lows, highs = self._ranges(
                np.repeat(query_hashes, len(top_k), 1),
                np.minimum(mismatch_depths, _HASH_BITS),
            )
            efforts = (
                ((highs - lows).sum(axis=0) + 0.5)
                * (mismatch_depths <= _HASH_BITS)
                / len(self.ids)
            )
            for (row, score), effort in zip(top_k.items(), efforts.tolist()):
                yield query_id, int(self.ids[row]), score, effort

    def _descend(self, strings: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix each query shares with any row in any tree."""
        positions = np.array(
            [tree.searchsorted(hashes) for tree, hashes in zip(self.strings, strings)]
        )
        return self._next_depth(strings, positions, positions)

    def _next_depth(
        self, strings: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Return the greatest depth at which any tree matches a row outside the given ranges."""
        adjacent_idx = np.stack([lows - 1, highs])
        adjacent_hashes = self.strings[
            np.arange(len(strings))[:, None], adjacent_idx % len(self.ids)
        ]
        in_bounds = (adjacent_idx >= 0) & (adjacent_idx < len(self.ids))
        return (_common_prefix_length(strings, adjacent_hashes) * in_bounds).max(
            axis=(0, 1)
        )

    def _ranges(
        self, strings: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per (tree, query), the bounds of the hashes matching the query up to its depth."""
        suffix_mask = np.array(
            [(1 << bits) - 1 for bits in range(_HASH_BITS, -1, -1)], np.uint64
        )[depths]
        trees = list(zip(self.strings, strings))
        lows = [tree.searchsorted(hashes & ~suffix_mask) for tree, hashes in trees]
        highs = [
            tree.searchsorted(hashes | suffix_mask, "right") for tree, hashes in trees
        ]
        return np.array(lows), np.array(highs)

    def _best(
        self, k: int, query_id: int, query: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple]:
        """Return (row index, cosine score) for the top ``k`` candidates.

        Dot products are summed row by row so that identical vectors tie exactly.
        """
        rows = np.flatnonzero(candidate_mask & (self.ids != query_id))
        dot_products = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        scores = dot_products / (self.norms[rows] * np.sqrt((query * query).sum()))
        cutoff = np.partition(scores, -k)[-k] if len(rows) > k else -np.inf
        shortlist = np.flatnonzero(scores >= cutoff)
        top_k = shortlist[np.argsort(-scores[shortlist], kind="stable")[:k]]
        return zip(rows[top_k].tolist(), scores[top_k].tolist())


@dataclass(frozen=True)
class PrefixForest:
    """An index of vectors (vec_id, embedding). ``shards`` can be written and read like any table.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component,
    are excluded from both the index and the queries. Duplicate ids keep the lexicographically
    smallest vector. Vectors are only compared with others of the same dimension.
    """

    shards: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, num_trees: int = 32) -> PrefixForest:
        """Build a sharded index over all valid vectors."""
        rows = _clean_vectors(vectors)
        shard_count = ceil(F.sum("dimension") / SHARD_COMPONENTS).alias("shards")
        sharded = rows.join(
            broadcast_if_small(rows.groupBy("dimension").agg(shard_count)), "dimension"
        )
        sharded = sharded.withColumn("shard", pmod(xxhash64("vec_id"), "shards"))
        shards = sharded.groupBy("dimension", "shard")
        return cls(
            materialize(
                shards.applyInArrow(
                    lambda shard: _build_shard(shard, num_trees), _SHARD_SCHEMA
                )
            )
        )

    def effort_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_queries: int = 200
    ) -> float:
        """Estimate the minimum effort needed to reach the target ``recall`` at ``k``.

        Ground truth is computed by brute force against all rows, for up to ``max_queries`` queries.
        """
        sample = stratified_sample(
            _clean_vectors(queries).withColumn("label", lit(0)), max_queries
        )
        ground_truth = self._ranked(
            sample, k, lambda shard, *block: shard.audit(k, *block)
        )
        required_efforts = sorted(
            row.effort for row in ground_truth.select("effort").collect()
        )
        effort = (
            required_efforts[math.ceil(recall * len(required_efforts)) - 1]
            if required_efforts
            else 0.0
        )
        found_count = sum(required <= effort for required in required_efforts)
        _log.info(
            "An effort of %.3g finds %d of %d true neighbours",
            effort,
            found_count,
            len(required_efforts),
        )
        return effort

    def search(
        self, queries: DataFrame, k: int, effort: float | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k``: query_id, 1-based rank, vec_id and exact score.

        The search widens until the trees together yield ``effort`` candidate entries per indexed
        row. Infinity is equivalent to brute force, and the default comes from :meth:`effort_for`.
        A query never matches its own id and returns all rows if there are fewer than ``k``. Ties
        are broken by ascending id.
        """
        effort = self.effort_for(queries, k) if effort is None else effort
        matches = self._ranked(
            _clean_vectors(queries),
            k,
            lambda shard, *block: shard.search(k, effort, *block),
        )
        return matches.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def _ranked(
        self, queries: DataFrame, k: int, visit: Callable[..., Iterator]
    ) -> DataFrame:
        queries = queries.select("vec_id", "embedding", "dimension")
        results = []
        for block in collect_in_blocks(queries, col("dimension"), BLOCK_COMPONENTS):
            schema = "query_id long, vec_id long, score double, effort double"
            matches = self.shards.mapInArrow(
                partial(_search_shards, visit, block), schema
            )
            top_k = top_n(matches, order_by_measure("score", "vec_id"), k, ["query_id"])
            results.append(materialize(top_k))
        return reduce(DataFrame.union, results)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_rows = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    min_embedding = F.min("embedding")
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        min_embedding.alias("embedding"), array_size(min_embedding).alias("dimension")
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten()
    values = values if values.type == pa.float32() else values.cast(pa.float64())
    return values.to_numpy().reshape(len(rows), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two in float64, which is exact and avoids overflow in squares."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _generate_hyperplanes(num_trees: int, dimension: int) -> np.ndarray:
    """Generate hyperplane normals. ``RandomState`` is version-stable, so stored indexes stay valid."""
    return np.random.RandomState(0).standard_normal((num_trees, dimension, _HASH_BITS))


def _hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return a hash per (tree, vector), with one projection sign bit for each hyperplane."""
    hashes = [
        np.packbits(vectors @ normals > 0, axis=1).view(">u8")[:, 0]
        for normals in planes
    ]
    return np.array(hashes, np.uint64)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _HASH_BITS - np.searchsorted(
        1 << np.arange(_HASH_BITS, dtype=np.uint64), a ^ b, "right"
    )


def _build_shard(rows: pa.Table, num_trees: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows)
    strings = _hash_strings(
        _rescale(vectors), _generate_hyperplanes(num_trees, vectors.shape[1])
    )
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "vectors": vectors,
        "strings": np.sort(strings),
        "rows": np.argsort(strings).astype(np.min_scalar_type(len(rows))),
    }
    serialized = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        {"dimension": pa.array([vectors.shape[1]], pa.int32()), **serialized}
    )


def _search_shards(
    visit: Callable[..., Iterator], queries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        shard = _Shard(record)
        shard_queries = queries.filter(
            queries["dimension"].to_numpy() == record["dimension"]
        )
        for start in range(0, len(shard_queries), _QUERIES_PER_BATCH):
            chunk = shard_queries.slice(start, _QUERIES_PER_BATCH)
            matches = visit(
                shard, chunk["vec_id"].to_numpy(), _rescale(_to_matrix(chunk))
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches, pa.struct(_RESULT_SCHEMA))
            )
