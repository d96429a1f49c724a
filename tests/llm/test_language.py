"""Tests for GRU gradients and language identification accuracy on held-out texts."""

from __future__ import annotations

import numpy as np
import pytest

from tallycurve.llm.gru import PAD, ByteGru
from tallycurve.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
    language_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(40, seed, lang))
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [("aa", None), ("bb", ""), (None, generate_text(40, 0))]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA), steps=120)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(5 * w.astype(float) for w in ByteGru.initial(3, 2, rng).weights())
    )
    windows = np.array([[PAD, 1], [1, 2], [2, 2], [0, PAD], [1, PAD]])
    labels = rng.integers(2, size=windows.shape)
    loss, gradients = network.gradients(windows, labels)
    target_probs = np.take_along_axis(
        network.probabilities(windows), labels[:, None], axis=1
    )[:, 0]
    assert loss == pytest.approx(-np.log(target_probs[windows != PAD]).mean())
    for weight, gradient in zip(network.weights(), gradients):
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            weight[index] += 1e-7
            numerical_gradient = (network.gradients(windows, labels)[0] - loss) / 1e-7
            weight[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_identifies_language_of_held_out_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(40)]
    texts = [generate_text(8, 1000 + seed, lang) for seed, lang in enumerate(expected)]
    result_df = identify_language(
        with_conflicting_columns(documents(spark, texts)), model
    )
    assert collect_by_id(result_df, "lang_pred") == dict(enumerate(expected))
    assert all(0.5 < score <= 1 for score in collect_by_id(result_df, "score").values())


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = generate_text(2000, 1, "aa") + generate_text(20_000, 2, "bb")
    short_text = generate_text(70, 3, "cc")
    (lang, score), batched_prediction = model.predict([mixed_text, short_text])
    assert lang == "bb" and 0.85 < score < 0.96
    assert model.predict([short_text]) == [batched_prediction]


def test_texts_without_letters_are_undetermined(model):
    predictions = model.predict([text or "" for text in EDGE_CASE_TEXTS])
    assert predictions[:5] == [("und", 0.0)] * 5
    assert all(lang in SYLLABLES for lang, _ in predictions[5:])


def test_spans_cover_text_and_split_at_language_boundaries(spark, model):
    first = generate_text(100, 1, "cc")
    second = generate_text(100, 2, "aa")
    spans = language_spans(documents(spark, [first + second, None]), model).collect()
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    expected = ["cc"] * len(first) + ["aa"] * len(second)
    assert np.mean(np.array(labels) == np.array(expected)) > 0.97


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [generate_text(30, 1, "aa"), generate_text(30, 1, "cc"), None, "42"]
        )
    )
    assert collect_by_id(filter_by_language(docs_df, model), "score") == {
        0: "clutter",
        1: "clutter",
    }
    filtered_df = filter_by_language(docs_df.union(docs_df), model, ["cc"])
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1]


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0.0)), ([("aa", "ther")], ("aa", 1.0))]
)
def test_fit_handles_empty_or_single_language_training_data(spark, rows, answer):
    assert fit_language_model(table(spark, rows, LABELLED_SCHEMA)).predict(
        ["words"]
    ) == [answer]
