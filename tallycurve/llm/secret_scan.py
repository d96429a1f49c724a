"""Credential detection using fixed regex patterns and formats inferred from labelled examples.

A probabilistic automaton is fitted for each kind of labelled credential, and one for the corpus's
ordinary tokens. The credentials also determine the minimum token length and whether tokens may
contain ``.`` or ``=``. Every such token is a candidate, and is reported if it is much more likely
under some credential format than as ordinary text or random characters. This detects keys even
without contextual clues. The scan is map-only and needs no shuffle.

A model contains statistics of real credentials; treat it as being as sensitive as the corpus.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    struct,
    when,
)

from tallycurve.llm.automata import Automaton
from tallycurve.llm.batches import add_kernel_columns, apply_text_kernel
from tallycurve.llm.sampling import collect_examples, stratified_sample
from tallycurve.runtime import materialize

# A value of six or more characters assigned to a secret keyword, a cloud access key, and a long
# hex string.
PATTERN_KINDS = ("assign", "access", "hex")
_SECRET_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGNMENT_PATTERN = re.compile(
    rf"""({"|".join(_SECRET_KEYWORDS)})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""".encode()
)
_MIN_ASSIGNED_LENGTH = 6
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# The span kind for automaton matches, and the label for non-credential tokens.
LEARNED_KIND = "format"
ORDINARY_LABEL = "ordinary"

_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_IN_ALPHABET = bytes(chr(byte) in _ALPHABET for byte in range(256))
# Runs of alphabet characters this long are candidates regardless of the labelled credentials.
_LONG_TOKEN_LENGTH = 16
# Punctuation joins the parts of some credentials, but elsewhere it ends a sentence or a name.
_PUNCTUATION = ".="
_ALPHABET_RANGES = "0-9a-zA-Z+/_-"
_CREDENTIAL_PATTERN = re.compile(
    f"[{_ALPHABET_RANGES}](?:[{_PUNCTUATION}{_ALPHABET_RANGES}]*[{_ALPHABET_RANGES}])?=*"
)
_MAX_EXAMPLE_LENGTH = 256

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, log_ratio: double>>"
)


@dataclass(frozen=True)
class CandidateExtractor:
    """Extracts tokens to score: runs of alphabet characters, and matches of the ``layouts``.

    A layout specifies the punctuation allowed inside a token and whether it may end in ``=``
    padding.
    """

    min_length: int = _LONG_TOKEN_LENGTH
    layouts: tuple[tuple[str, bool], ...] = ()

    @classmethod
    def like(cls, examples: DataFrame) -> CandidateExtractor:
        """Build an extractor that matches every credential in ``examples`` (label, text)."""
        matches = explode(
            regexp_extract_all("text", lit(_CREDENTIAL_PATTERN.pattern), 0)
        )
        tokens = examples.filter(col("label") != ORDINARY_LABEL).select(
            matches.alias("token")
        )
        token = col("token")
        inner_punctuation = (
            when(rtrim(token, lit("=")).contains(char), char) for char in _PUNCTUATION
        )
        layout = struct(concat_ws("", *inner_punctuation), token.endswith("="))
        min_length, layouts = tokens.agg(
            F.min(length(token)), collect_set(layout)
        ).first()
        punctuated_layouts = sorted(tuple(row) for row in layouts if any(row))
        return cls(
            min(min_length or _LONG_TOKEN_LENGTH, _LONG_TOKEN_LENGTH),
            tuple(punctuated_layouts),
        )

    def find(self, text: str) -> list[tuple[int, str]]:
        """Return sorted (offset, token) pairs. Tokens from different layouts may overlap."""
        tokens = set(_find_tokens(text, self.min_length))
        for punctuation, allow_padding in self.layouts:
            pattern = (
                f"[{_ALPHABET_RANGES}](?:[{punctuation}{_ALPHABET_RANGES}]*[{_ALPHABET_RANGES}])?"
                + "=*" * allow_padding
            )
            matches = re.finditer(pattern, text)
            tokens.update(
                (m.start(), m[0]) for m in matches if len(m[0]) >= self.min_length
            )
        return sorted(tokens)


@dataclass(frozen=True)
class SecretModel:
    """An automaton per credential kind, one for ordinary tokens, and the detection threshold."""

    formats: Mapping[str, Automaton]
    ordinary: Automaton
    min_log_ratio: float
    candidates: CandidateExtractor = CandidateExtractor()

    def log_ratio(self, token: str) -> float:
        """Return the log-likelihood ratio, in nats, of the best format against the baseline.

        The baseline is whichever is more likely: ordinary text or random characters.
        """
        best_score = max(
            (f.log_likelihood(token) for f in self.formats.values()), default=-math.inf
        )
        chars = set(token)
        alphabet_size = sum(
            len(char_class)
            for char_class in _CHARACTER_CLASSES
            if not chars.isdisjoint(char_class)
        )
        alphabet_size += len(chars.intersection(_PUNCTUATION))
        random_score = -len(token) * math.log(alphabet_size) - math.log(
            math.e * len(token)
        )
        return best_score - max(random_score, self.ordinary.log_likelihood(token))

    def spans(self, text: str) -> list[tuple]:
        """Return all findings as (kind, start, end, log ratio), sorted by start then kind order."""
        pattern_spans = [
            (kind, start, end, None)
            for kind, start, _, end in _find_pattern_matches(text)
        ]
        learned_spans = []
        for start, token in self.candidates.find(text):
            if (ratio := self.log_ratio(token)) >= self.min_log_ratio:
                end = start + len(token)
                if learned_spans and start < learned_spans[-1][2]:
                    _, start, prev_end, prev_ratio = learned_spans.pop()
                    end, ratio = max(end, prev_end), max(ratio, prev_ratio)
                learned_spans.append((LEARNED_KIND, start, end, ratio))
        return sorted(pattern_spans + learned_spans, key=lambda span: span[1])

    def redact(self, text: str, mask: str) -> str:
        """Replace each group of overlapping findings in ``text`` with a single ``mask``."""
        parts, cursor = [], 0
        for _, start, end, _ in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def label_tokens(
    docs: DataFrame, custom_examples: DataFrame | None = None
) -> DataFrame:
    """Return a corpus's distinct candidate tokens as (label, text), labelled by the fixed patterns.

    Tokens inside a pattern match get that pattern's kind, and all others get ``ORDINARY_LABEL``.
    Pass your own credentials as ``custom_examples`` (label, text), with one label per format. If
    any credential is short or contains punctuation, the corpus is scanned a second time to collect
    ordinary tokens of the same shape.
    """

    def extract_examples(extractor: CandidateExtractor) -> DataFrame:
        def label_batch(texts: list[str]) -> list[list[tuple[str, str]]]:
            return [list(set(_label_text_tokens(text, extractor))) for text in texts]

        tokens = docs.select(
            inline(
                apply_text_kernel(
                    label_batch, "array<struct<label: string, text: string>>"
                )
            )
        )
        tokens = (
            tokens
            if custom_examples is None
            else tokens.union(custom_examples.select("label", "text"))
        )
        return materialize(tokens.distinct())

    examples = extract_examples(CandidateExtractor())
    fitted_extractor = CandidateExtractor.like(examples)
    return (
        examples
        if fitted_extractor == CandidateExtractor()
        else extract_examples(fitted_extractor)
    )


def fit_secret_model(
    examples: DataFrame, max_rows: int = 8_000, min_log_ratio: float = 8.0
) -> SecretModel:
    """Infer a format per label from at most ``max_rows`` of the ``examples`` (label, text).

    Training uses tokens of up to 256 letters, digits and ``+/_-.=``. If none of them is a
    credential, the model reports only fixed pattern matches.
    """
    valid_examples = examples.select("label", "text").filter(
        length("text") <= _MAX_EXAMPLE_LENGTH
    )
    extractor = CandidateExtractor.like(examples)
    automata = {}
    alphabet = _ALPHABET + _PUNCTUATION * bool(extractor.layouts)
    for sample in collect_examples(
        stratified_sample(valid_examples, max_rows), max_rows * _MAX_EXAMPLE_LENGTH
    ):
        tokenize = (
            extractor.find
            if sample.label == ORDINARY_LABEL
            else _extract_credential_tokens
        )
        if tokens := {token for text in sample.texts for _, token in tokenize(text)}:
            automata[sample.label] = Automaton.infer(tokens, alphabet)
    ordinary = automata.pop(ORDINARY_LABEL, None) or Automaton.infer([], alphabet)
    return SecretModel(automata, ordinary, min_log_ratio, extractor)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``spans``: each finding's kind, start and end, plus ``log_ratio`` for learned formats.

    Each pattern's matches are leftmost and non-overlapping, but spans of different kinds may
    overlap. An assignment's span starts at its keyword. Spans are ordered by start, with ties
    broken by kind: assign, access, hex, format. Empty texts have no spans. Duplicate rows are
    preserved.
    """
    return add_kernel_columns(
        docs, lambda texts: [(model.spans(text),) for text in texts], _SPANS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace everything :func:`find_secrets` detects in ``text`` with ``mask``.

    Texts with no findings, including nulls, are left unchanged.
    """

    def redact_batch(texts: list[str]) -> list[str | None]:
        return [
            redacted if (redacted := model.redact(text, mask)) != text else None
            for text in texts
        ]

    return docs.withColumn(
        "text", coalesce(apply_text_kernel(redact_batch, "string"), "text")
    )


def _find_tokens(
    text: str, min_length: int = _LONG_TOKEN_LENGTH
) -> Iterator[tuple[int, str]]:
    """Yield (offset, token) for each run of at least ``min_length`` alphabet characters."""
    alphabet_mask = text.encode("ascii", "replace").translate(_IN_ALPHABET) + b"\0"
    end = 0
    while (start := alphabet_mask.find(b"\1" * min_length, end)) >= 0:
        end = alphabet_mask.index(b"\0", start)
        yield start, text[start:end]


def _extract_credential_tokens(secret: str) -> Iterator[tuple[int, str]]:
    """Yield training tokens: the full secret and its long parts, which can also appear alone."""
    yield from (
        (match.start(), match[0]) for match in _CREDENTIAL_PATTERN.finditer(secret)
    )
    yield from _find_tokens(secret)


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield pattern matches as (kind, match start, secret start, end), grouped by kind."""
    lowercased = text.encode("ascii", "replace").lower()
    if (b"=" in lowercased or b":" in lowercased) and any(
        keyword.encode() in lowercased for keyword in _SECRET_KEYWORDS
    ):
        for match in _ASSIGNMENT_PATTERN.finditer(lowercased):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield "assign", match.start(), *match.span(2)
    tokens = list(_find_tokens(text))
    for kind, pattern in _TOKEN_PATTERNS.items():
        for offset, token in tokens:
            for match in pattern.finditer(token):
                yield kind, offset + match.start(), offset + match.start(), offset + match.end()


def _label_text_tokens(
    text: str, extractor: CandidateExtractor
) -> Iterator[tuple[str, str]]:
    is_secret = np.zeros(len(text), bool)
    for kind, _, start, end in _find_pattern_matches(text):
        is_secret[start:end] = True
        yield from (
            (kind, token) for _, token in _extract_credential_tokens(text[start:end])
        )
    for start, token in extractor.find(text):
        if (
            len(token) <= _MAX_EXAMPLE_LENGTH
            and not is_secret[start : start + len(token)].any()
        ):
            yield ORDINARY_LABEL, token
