"""Tests for tokenization, hashing, sampling and connected components."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallycurve.llm import components
from tallycurve.llm.arrays import SpanHasher, chunk_slices
from tallycurve.llm.sampling import collect_examples, stratified_sample
from tallycurve.llm.words import Words, as_written
from tallycurve.operators import joins
from tests.helpers import settings
from tests.llm.corpus import table


@given(st.lists(st.text("ab É,\n\xa0🙂"), min_size=1))
def test_tokenization_matches_str_split(texts):
    words = Words.of(texts, as_written)
    tokens = [
        texts[t][slice(*words.span(t, i, i + 1))] for i, t in enumerate(words.owners())
    ]
    assert tokens == [word for text in texts for word in text.split()]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_tokenization_ignores_case_and_punctuation_and_splits_han_characters():
    words = Words.of(["Ünï, CODE! 漢字x", "ünï code 漢 字 x"])
    assert words.counts().tolist() == [5, 5]
    assert (words.hashes()[:5] == words.hashes()[5:]).all()


def test_ngram_hash_is_independent_of_context():
    symbols = np.arange(50, dtype=np.uint64)
    assert SpanHasher(symbols).grams(7)[20] == SpanHasher(symbols[20:27]).grams(7)[0]
    assert not len(SpanHasher(symbols[:3]).grams(7))


def test_chunks_respect_size_limit_except_for_oversized_items():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in chunk_slices(np.array([2, 2, 9, 1, 0, 3, 1]), 4)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = (
        [("big", f"text {i:04}") for i in range(2000)]
        + [("small", "one")] * 3
        + [(None, "x")]
    )
    labelled_df = table(spark, rows, "label string, text string")
    majority, minority = collect_examples(stratified_sample(labelled_df, 40), 10_000)
    assert (len(majority.texts), majority.population, minority.texts) == (
        20,
        2000,
        ["one"],
    )
    truncated, _ = collect_examples(
        stratified_sample(labelled_df.repartition(7), 40), 100
    )
    assert truncated.texts == majority.texts[:5]


def test_connected_components_merges_chain_and_star_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 40)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "PARTNERS_PER_SLICE", 20)
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (900, 900),
    ]
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
    }
    with settings(spark, spark_conf):
        actual = components.connected_components(
            table(spark, edges, "id long, root long")
        ).collect()
    assert sorted(actual) == [(i, 0) for i in range(1, 60)] + [
        (i, 300) for i in range(301, 700)
    ]
