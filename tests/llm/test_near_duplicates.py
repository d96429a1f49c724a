"""Test BagMinHash against its definition, and clustering against an all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycurve.llm import linking
from tallycurve.llm.arrays import mix64
from tallycurve.llm.bag_minhash import bag_minhash
from tallycurve.llm.components import local_roots
from tallycurve.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallycurve.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force_clusters(bags: list[Counter], threshold: float = 0.8) -> list[int]:
    cluster_ids = list(range(len(bags)))
    for (i, a), (j, b) in itertools.combinations(enumerate(bags), 2):
        overlap = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
        if overlap and overlap / (a.total() + b.total() - overlap) >= threshold:
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [low if c == high else c for c in cluster_ids]
    return cluster_ids


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def make_signatures(weights: list[int], trials: int) -> np.ndarray:
    """Return one signature per trial, using disjoint bags with the given weights."""
    elements = mix64(np.arange(1, trials * len(weights) + 1, dtype=np.uint64))
    tiled = np.tile(weights, trials)
    bag_ids = np.repeat(np.arange(trials), len(weights))
    return bag_minhash(
        elements[tiled > 0], tiled[tiled > 0], bag_ids[tiled > 0], trials, 64
    )


@pytest.mark.parametrize(
    "a, b",
    [
        ([1], [3]),
        ([7, 0, 2], [5, 1, 2]),
        ([99_999, 3], [70_001, 900]),
        ([1] * 90, [1, 1, 0] * 30),
    ],
)
def test_signature_slots_match_independently_with_weighted_jaccard_probability(a, b):
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    estimates = (make_signatures(a, 600) == make_signatures(b, 600)).mean(axis=1)
    variance = similarity * (1 - similarity) / 64
    assert estimates.mean() == pytest.approx(
        similarity, abs=4 * (variance / 600) ** 0.5
    )
    assert estimates.var() == pytest.approx(variance, rel=0.25)


def test_signature_is_independent_of_batch():
    assert (
        make_signatures([5, 1, 300], 200)[:3] == make_signatures([5, 1, 300], 3)
    ).all()


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1),
    st.sampled_from([0.5, 0.8]),
)
def test_similar_components_match_brute_force(sets, threshold):
    roots = linking.similar_components(
        [np.array(list(s)) for s in sets], len(sets) // 2, threshold
    )
    assert roots.tolist() == brute_force_clusters([Counter(s) for s in sets], threshold)


def make_near_duplicate_corpus() -> list[str | None]:
    original = generate_text(200, 1)
    passage = generate_text(150, 2)
    chain = [generate_text(200, 3)]
    for step in range(12):
        chain.append(replace_words(chain[-1], 3, step))
    borderline_words = generate_text(14, 4).split()
    texts = [
        *[original] * 30,
        *(replace_words(original, 1 + seed % 7, seed) for seed in range(70)),
        *(f"{passage} {generate_text(5 + 2 * seed, 100 + seed)}" for seed in range(30)),
        *chain,
        *(" ".join(borderline_words[:n]) for n in (14, 12, 10)),
        *("spam " * n for n in (100, 110, 500)),
        *("Two words", "two  WORDS", "two"),
        generate_text(5000, 5),
        replace_words(generate_text(5000, 5), 60, 0),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "tangled_blocks", [None, 0, 1_000], ids=["roomy", "tangled", "crowded"]
)
def test_clusters_match_brute_force(spark, monkeypatch, tangled_blocks):
    if tangled_blocks is not None:
        monkeypatch.setattr(linking, "TANGLED_BLOCKS", tangled_blocks)
        monkeypatch.setattr(linking, "SLICE_MEMBERS", 6)
        monkeypatch.setattr(linking, "_COLUMNS_AT_ONCE", 50)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
        monkeypatch.setattr(joins, "PARTNERS_PER_SLICE", 10)
    texts = make_near_duplicate_corpus()
    actual = collect_by_id(cluster_near_duplicates(documents(spark, texts)), "class_id")
    assert actual == dict(
        enumerate(brute_force_clusters([count_shingles(text) for text in texts]))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_prefix_filter_links_all_similar_sets(spark, threshold):
    rng = random.Random(0)
    pools = [range(start, start + 10) for start in range(0, 1350, 9)]
    sets = [rng.sample(pool, rng.randint(1, 10)) for pool in pools for _ in range(4)]
    sets_df = table(spark, enumerate(sets), "id long, elements array<long>")
    links = (
        linking.prefix_filter_links(sets_df, threshold).select("id", "root").collect()
    )
    roots = local_roots(*np.array(links).T, len(sets))
    cluster_ids = brute_force_clusters([Counter(s) for s in sets], threshold)
    assert (roots == roots[cluster_ids]).all() and len(set(cluster_ids)) < len(sets)


def test_avoids_all_pairs_comparison_for_templated_documents(spark, monkeypatch):
    template = generate_text(200, 1)
    texts = [
        f"{template} {generate_text(15 + seed % 70, 100 + seed)}" for seed in range(300)
    ]
    texts += [replace_words(text, 1, 0) for text in texts[::10]]
    replication_factors = []
    original_solve = linking._solve

    def spy_solve(*args, **kwargs):
        result = original_solve(*args, **kwargs)
        replication_factors.append(
            result.count() / result.select("group", "id").distinct().count()
        )
        return result

    monkeypatch.setattr(linking, "SLICE_MEMBERS", 8)
    monkeypatch.setattr(linking, "_solve", spy_solve)
    actual = collect_by_id(cluster_near_duplicates(documents(spark, texts)), "class_id")
    assert actual == dict(
        enumerate(brute_force_clusters([count_shingles(text) for text in texts]))
    )
    assert max(replication_factors) <= 2 * linking.TANGLED_BLOCKS + 1


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(100, 1)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, 1, 0)),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id int, text string"))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == {
        5: 1,
        None: 1,
        8: 1,
        9: 1,
    }
