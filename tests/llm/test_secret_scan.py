"""Test secret patterns against reference regexes, and inferred formats on held-out keys.

All credentials in this module are fake test data.
"""

from __future__ import annotations

import itertools
import math
import random
import re
import string

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycurve.llm.automata import Automaton
from tallycurve.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    label_tokens,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

FORMATS = {
    "access": ("AKIA", string.ascii_uppercase + string.digits, 16),
    "hex": ("", "0123456789abcdef", 40),
    "custom": ("madeup_", string.ascii_letters + string.digits, 24),
}
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def key(kind: str, seed: int) -> str:
    prefix, alphabet, length = FORMATS[kind]
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def make_long_word(seed: int) -> str:
    return generate_text(9, seed).replace(" ", "")[:22]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{make_long_word(i)} {key('access', i)} token = '{key('hex', i)}'"
        for i in range(300)
    ]
    keys = [("custom", key("custom", i)) for i in range(300)]
    custom_keys_df = table(spark, keys, "label string, text string")
    return fit_secret_model(
        label_tokens(documents(spark, texts + EDGE_CASE_TEXTS)).union(custom_keys_df)
    )


def test_state_merging_recovers_small_grammar():
    rng = random.Random(0)
    examples = ["x" + "ab" * int(rng.expovariate(0.5)) for _ in range(2000)]
    automaton = Automaton.infer(examples, "abx")
    assert len(automaton.states) == 3
    assert automaton.log_likelihood("x" + "ab" * 8) > automaton.log_likelihood("xba")
    strings = (
        "".join(s) for n in range(10) for s in itertools.product("abx", repeat=n)
    )
    assert 0.88 < sum(math.exp(automaton.log_likelihood(s)) for s in strings) <= 1


@pytest.mark.parametrize("kind", FORMATS)
def test_held_out_keys_match_learned_format(model, kind):
    detected = [
        model.log_ratio(key(kind, seed)) >= model.min_log_ratio
        for seed in range(1000, 1200)
    ]
    assert sum(detected) >= 195


def test_ignores_words_numbers_and_unrelated_random_strings(model):
    rng = random.Random(0)
    tokens = [
        transform(make_long_word(seed))
        for seed in range(1000, 1100)
        for transform in (str, str.upper)
    ]
    for alphabet in (string.digits, string.ascii_letters + string.digits):
        tokens += ["".join(rng.choices(alphabet, k=20)) for _ in range(100)]
    assert model.spans(" ".join(tokens)) == []


def filled(layout: str, seed: int) -> str:
    rng = random.Random(seed)
    return re.sub("#", lambda _: rng.choice(string.digits), layout)


@pytest.mark.parametrize("layout", ["zq_######", "Kx.####.####.####", "Kx=########=="])
def test_redacts_short_and_dotted_keys_outside_assignments(spark, layout):
    texts = [
        f"{generate_text(20, i)}. password={filled(layout, i)} {generate_text(5, -i)}."
        for i in range(300)
    ]
    model = fit_secret_model(label_tokens(documents(spark, texts)))
    held_out_texts = [f"use {filled(layout, seed)}. Then" for seed in range(1000, 1100)]
    assert {model.redact(text, "#") for text in held_out_texts} == {"use #. Then"}
    assert (
        model.spans(
            f"{generate_text(2000, 5000)}. See notes.txt, 10.20.30.40 or size=123456"
        )
        == []
    )


def test_redacts_plain_key_next_to_punctuation_after_training_on_dotted_keys(spark):
    keys = [("custom", key("custom", i)) for i in range(300)]
    keys += [("dotted", filled("Kx.###.###", i)) for i in range(300)]
    docs = documents(spark, [generate_text(20, i) for i in range(300)])
    model = fit_secret_model(
        label_tokens(docs, table(spark, keys, "label string, text string"))
    )
    text = f"name={key('custom', 999)}. {filled('Kx.###.###', 999)}. {generate_text(500, 999)}"
    assert model.redact(text, "#") == f"name=#. #. {generate_text(500, 999)}"


PARTS = [
    "Token",
    "API_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
    "🙂",
]


@given(st.lists(st.sampled_from(PARTS), max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(model, text):
    expected = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        expected += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    actual = [span[:3] for span in model.spans(text) if span[0] != "format"]
    assert actual == sorted(expected, key=lambda span: span[1])


def test_finds_and_redacts_both_pattern_and_learned_format_matches(spark, model):
    text = f"🙂 {key('custom', 999)} and passwd: \"{key('hex', 999)}\" end"
    docs = with_conflicting_columns(documents(spark, [text, *EDGE_CASE_TEXTS]))
    spans = collect_by_id(find_secrets(docs, model), "spans")
    actual = [span[:3] for span in spans.pop(0)]
    assert actual == [
        ("format", 2, 33),
        ("assign", 38, 87),
        ("hex", 47, 87),
        ("format", 47, 87),
    ]
    assert not any(spans.values())

    redacted = redact_secrets(docs, model, "#")
    assert redacted.columns == docs.columns
    assert collect_by_id(redacted, "text") == dict(
        enumerate(['🙂 # and #" end', *EDGE_CASE_TEXTS])
    )
