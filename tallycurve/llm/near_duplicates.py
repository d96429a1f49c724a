"""Near-duplicate detection using BagMinHash, LSH banding and exact multiset overlap.

Each text is represented as a bag of word shingles. Two texts are linked if the weighted Jaccard
similarity of their bags meets the threshold. Each stage processes less data than the previous one:

1. Compute signatures in the task that reads each text, then deduplicate identical bags.
2. Group texts that share a signature band and agree in enough slots into candidate clusters.
3. Shuffle only the texts in candidate clusters, once each, and link them by exact overlap.
4. For large clusters that mostly share a template, split by rare shingles before linking.

False negatives come only from the signatures: about one link in ten thousand at a similarity of
exactly 0.8, and far fewer above it. Bucket and cluster sizes are not capped.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    max_by,
    struct,
    substring,
    xxhash64,
)

from tallycurve.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    sizes_to_offsets,
    chunk_slices,
    enumerate_runs,
    mix64,
)
from tallycurve.llm.bag_minhash import bag_minhash
from tallycurve.llm.batches import (
    BATCH_BYTES,
    add_kernel_columns,
    apply_text_kernel,
    sanitize_text,
)
from tallycurve.llm.components import connected_components
from tallycurve.llm.linking import link_within_groups, slice_load, prefix_filter_links
from tallycurve.llm.words import Words, between_spaces
from tallycurve.operators.joins import broadcast_if_small, join_groups
from tallycurve.runtime import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    Text is lowercased and split on whitespace. A text shorter than ``shingle_words`` forms a single
    shingle. For a lower ``threshold``, use more ``bands`` with fewer ``rows``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    def plausible(self) -> float:
        """Return the minimum Jaccard similarity of a candidate pair's (slot, value) sets.

        The cutoff is 4.5 standard deviations below the slot agreement expected at the threshold.
        """
        stddev = math.sqrt(self.threshold * (1 - self.threshold) / self.slots)
        agreement = max(self.threshold - 4.5 * stddev, 1 / self.slots)
        return agreement / (2 - agreement)

    def sign(self, texts: list[str]) -> list[tuple[int, bytes, bytes]]:
        """Return each text's shingle count, bag digest and signature (two bytes per slot)."""
        shingles, bounds, run_starts, counts = self._bags(texts)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(run_starts, bounds))
        )
        minima = bag_minhash(
            shingles[run_starts], counts, text_indices, len(texts), self.slots
        )
        signatures = mix64(minima.view(np.uint64)).astype("<u2")
        return [
            (len(bag), hashlib.sha256(bag).digest()[:16], signature.tobytes())
            for bag, signature in zip(np.split(shingles, bounds[1:-1]), signatures)
        ]

    def occurrences(self, texts: list[str]) -> list[np.ndarray]:
        """Encode each text's bag as a set with a distinct element per shingle occurrence."""
        sets = []
        for chunk in chunk_slices(np.array([len(text) for text in texts]), BATCH_BYTES):
            shingles, bounds, _, counts = self._bags(texts[chunk])
            occurrence_indices = enumerate_runs(counts)[1].view(np.uint64)
            sets += np.split(shingles + occurrence_indices * GOLDEN_GAMMA, bounds[1:-1])
        return sets

    def slot_values(self, signatures: list[bytes]) -> np.ndarray:
        """Encode each signature as a set of (slot, value) pairs packed into integers."""
        values = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.slots)
        return values + (np.arange(self.slots, dtype=np.int32) << 16)

    def _bags(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Build the shingle bag of each text.

        Returns the shingle hashes sorted per text, the text offsets, and the first index and count
        of each text's distinct shingles.
        """
        words = Words.of(texts, between_spaces)
        shingle_lengths = np.minimum(words.counts(), self.shingle_words)
        bag_sizes = words.counts() - shingle_lengths + (shingle_lengths > 0)
        text_indices, positions = enumerate_runs(bag_sizes)
        starts = words.bounds[text_indices] + positions
        bounds = sizes_to_offsets(bag_sizes)
        shingles = SpanHasher(words.hashes()).between(
            starts, starts + shingle_lengths[text_indices]
        )
        for start, end in zip(bounds, bounds[1:]):
            shingles[start:end].sort()
        run_starts = np.flatnonzero(
            (positions == 0) | (shingles != np.roll(shingles, 1))
        )
        return shingles, bounds, run_starts, np.diff(run_starts, append=len(shingles))


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per doc_id with its cluster (``class_id``) and input row count (``rows``).

    A cluster is a connected component of links, identified by its smallest doc_id. The threshold is
    inclusive. A text without words forms its own cluster. Rows with the same doc_id are treated as
    duplicates, and rows with a null doc_id are excluded.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    signatures = add_kernel_columns(
        texts, similarity.sign, "size long, digest binary, signature binary"
    )
    signatures = materialize(signatures.drop("text"))
    bags = materialize(
        signatures.filter("size > 0")
        .groupBy("digest", "size", "signature")
        .agg(F.min("doc_id").alias("id"), count("*").alias("members"))
    )
    verified = _verify_candidates(
        _build_candidate_clusters(_find_candidate_links(bags, similarity), texts),
        similarity,
    )

    clusters = materialize(
        bags.join(connected_components(verified), "id", "left")
        .filter("root IS NOT NULL OR members > 1")
        .select("digest", "members", coalesce("root", "id").alias("root"))
    )
    return (
        join_groups(signatures.select("doc_id", "digest"), clusters, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.min(coalesce("root", "doc_id")).alias("class_id"),
            count("*").alias("rows"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest doc_id, preserving all columns.

    Rows with a null doc_id and texts without words are retained.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    is_canonical = col("class_id") == col("doc_id")
    duplicates = materialize(clusters.filter(~is_canonical | (col("rows") > 1)))

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        ids = ids.select(col("doc_id").alias("id"))
        return docs.join(
            broadcast_if_small(ids, bounded_by=ids), docs["doc_id"] == ids["id"], how
        )

    unique_docs = filter_docs(duplicates, "left_anti")
    repeated_ids = duplicates.filter(is_canonical)
    if not repeated_ids.count():
        return unique_docs
    return unique_docs.union(
        filter_docs(repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def _find_candidate_links(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find candidate links by comparing signatures within each LSH bucket.

    If a bucket has too many unmatched members, all of its members become candidates.
    """

    def link_all_to_pivot(members: DataFrame) -> DataFrame:
        return members.select("id", "size", col("pivot").alias("root"))

    buckets = _build_lsh_buckets(bags, similarity)
    return link_within_groups(
        buckets, similarity.slot_values, similarity.plausible(), link_all_to_pivot
    )


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the links confirmed by exact bag overlap within each candidate cluster."""

    def to_shingle_sets(texts: list[str]) -> list[np.ndarray]:
        return [bag.view(np.int64) for bag in similarity.occurrences(texts)]

    def link_by_rare_shingles(members: DataFrame) -> DataFrame:
        texts = members.selectExpr("id AS doc_id", "payload AS text")
        sets = texts.select(
            "doc_id", apply_text_kernel(to_shingle_sets, "array<long>")
        ).toDF("id", "elements")
        subclusters = _build_candidate_clusters(
            materialize(prefix_filter_links(sets, similarity.threshold)), texts
        )
        return link_within_groups(
            subclusters, similarity.occurrences, similarity.threshold
        )

    return link_within_groups(
        candidates, similarity.occurrences, similarity.threshold, link_by_rare_shingles
    )


def _build_lsh_buckets(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group bags by signature band for linking, deduplicating buckets with identical members."""
    band_bytes = 2 * similarity.rows
    load = slice_load(lit(similarity.slots))
    band_keys = [
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(similarity.bands)
    ]
    entries = bags.select("id", explode(array(*band_keys)).alias("group"))
    buckets = (
        entries.groupBy("group")
        .agg(
            F.min("id").alias("pivot"),
            count("*").alias("members"),
            bit_xor(xxhash64("id")).alias("roster"),
        )
        .filter("members > 1")
        .groupBy("pivot", "members", "roster")
        .agg(F.min("group").alias("group"))
        .select(
            "group", "pivot", "members", ceil(col("members") * load).alias("slices")
        )
    )
    payloads = bags.select(
        "id", "size", col("signature").alias("payload"), load.alias("load")
    )
    return (
        join_groups(entries, materialize(buckets), "group")
        .drop("members")
        .join(payloads, "id")
    )


def _build_candidate_clusters(
    candidate_links: DataFrame, texts: DataFrame
) -> DataFrame:
    """Group candidates by connected component and attach their texts for linking.

    The pivot is the member in the most shared buckets, which tends to be the original document.
    """
    nodes = candidate_links.groupBy("id").agg(
        count("*").alias("buckets"), slice_load(F.max("size")).alias("load")
    )
    nodes = nodes.join(connected_components(candidate_links), "id", "left")
    nodes = materialize(nodes.withColumn("group", coalesce("root", "id")))
    clusters = nodes.groupBy("group").agg(
        max_by("id", struct("buckets", "id")).alias("pivot"),
        ceil(F.sum("load")).alias("slices"),
        count("*").alias("members"),
    )
    members = join_groups(nodes, materialize(clusters.filter("members > 1")), "group")
    members = members.select("group", "id", "pivot", "slices", "load")
    return (
        texts.join(broadcast_if_small(members), col("doc_id") == col("id"))
        .groupBy(*members.columns)
        .agg(max_by(sanitize_text(), struct(length("text"), "text")).alias("payload"))
    )
