"""Tests for the toxicity and quality classifiers on held-out texts. All examples are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycurve.llm.quality import fit_quality_model, score_quality
from tallycurve.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["grobnik", "snurf", "blaggo", "vexmo"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(80, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


def junk(seed: int) -> str:
    words = generate_text(60, seed).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]}{words[1]} " * 60,
    )
    return variants[seed % 3]


def make_labelled_data(spark, negatives: list[str], positives: list[str]):
    """Build document and label DataFrames with edge cases and null, unknown or duplicate labels."""
    labels = [
        *enumerate([0] * len(negatives) + [1] * len(positives) + [0, None, 7]),
        (0, 0),
        (None, 1),
    ]
    return with_conflicting_columns(
        documents(spark, negatives + positives + EDGE_CASE_TEXTS)
    ), table(spark, labels, LABELS_SCHEMA)


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [
        (a, b) for b in range(len(scores) + 1) for a in range(b) if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best_segment = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *brute_force_segments(scores[:a], offset),
        best_segment,
        *brute_force_segments(scores[b:], offset + b),
    ]


@pytest.fixture(scope="module")
def toxicity(spark):
    base_text = insulting(0) + " bystander"
    toxic_texts = [
        *map(insulting, range(60)),
        *(replace_words(base_text, 1, seed) for seed in range(40)),
    ]
    return fit_toxicity_model(
        *make_labelled_data(
            spark, [generate_text(80, -n) for n in range(100, 500)], toxic_texts
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    assert maximal_segments(np.array(scores, np.int64)) == brute_force_segments(scores)


def test_toxicity_model_classifies_held_out_texts(spark, toxicity):
    clean_texts = [
        *(generate_text(80, n) for n in range(1000, 1100)),
        generate_text(50_000, 1),
        "a bystander",
    ]
    texts = [*map(insulting, range(2000, 2050)), *clean_texts, *EDGE_CASE_TEXTS]
    scores = collect_by_id(
        score_toxicity(with_conflicting_columns(documents(spark, texts)), toxicity),
        "score",
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(50)
    )
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_finds_all_toxic_passages_in_long_text(toxicity):
    toxic_phrases = ["Grobnik ther snurf, blaggo vexmo", "vexmo VEXMO on snurf snurf"]
    text = " ".join(
        [
            generate_text(5000, 1),
            toxic_phrases[0],
            generate_text(5000, 2),
            toxic_phrases[1],
            "🙂",
        ]
    )
    ((score, passages),) = toxicity.judge([text], significance=0.01)
    assert (
        score > 0.9
        and [text[start:end] for start, end, _, _ in passages] == toxic_phrases
    )
    ((_, (isolated_passage,)),) = toxicity.judge([toxic_phrases[0]], significance=0.01)
    assert (
        isolated_passage[2] == passages[0][2]
        and isolated_passage[3] < passages[0][3] / 1000
    )


def test_background_rate_counts_all_segments_in_long_clean_text(spark):
    long_text = " ".join(f"{generate_text(500, n)} {INSULTS[0]}" for n in range(200))
    clean_texts = [long_text, *(generate_text(80, n) for n in range(500, 900))]
    model = fit_toxicity_model(
        *make_labelled_data(spark, clean_texts, [*map(insulting, range(60))])
    )
    word_counts, segments_per_text = zip(
        *model.lexicon.scan(clean_texts, model.lexicon.log_odds(without=0))
    )
    scores = np.array(
        [score for segments in segments_per_text for *_, score in segments]
    )
    threshold = np.median(scores)
    assert len(segments_per_text[0]) >= 200
    expected_count = math.exp(-model.chance.surprise(threshold, sum(word_counts)))
    assert expected_count == pytest.approx((scores >= threshold).sum() + 1)


def test_quality_model_classifies_held_out_texts(spark):
    training_data = make_labelled_data(
        spark, [*map(junk, range(90))], [generate_text(60, n) for n in range(300)]
    )
    model = fit_quality_model(*training_data)
    high_quality = [generate_text(60, n) for n in range(1000, 1050)]
    low_quality = [
        *map(junk, range(2000, 2050)),
        generate_text(200, 1) + " " + junk(0) * 100,
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, high_quality + low_quality + EDGE_CASE_TEXTS + high_quality[:1]
        )
    )
    scores = [
        score
        for _, score in sorted(
            collect_by_id(score_quality(docs_df, model), "score").items()
        )
    ]
    assert min(scores[:50]) > 0.7 and max(scores[50:101]) < 0.3
    assert scores[101] == scores[102] == pytest.approx(0.77, abs=0.01)
    assert scores[-1] == scores[0] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize(
    "fit, apply",
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_single_class_model_predicts_that_class_with_constant_score(
    spark, fit, apply, label
):
    docs_df = documents(spark, [generate_text(20, 1), insulting(2), None])
    model = fit(docs_df, table(spark, [(i, label) for i in range(3)], LABELS_SCHEMA))
    (score,) = set(collect_by_id(apply(docs_df, model), "score").values())
    assert round(score) == label
