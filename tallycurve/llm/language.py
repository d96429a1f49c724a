"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample, then classifies every byte of every text on the
executors, without a shuffle. A text's probabilities are the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tallycurve.llm.arrays import sizes_to_offsets
from tallycurve.llm.batches import add_kernel_columns, apply_text_kernel, sanitize_text
from tallycurve.llm.gru import PAD, ByteGru
from tallycurve.llm.sampling import ClassSample, collect_examples, stratified_sample

UNDETERMINED = "und"

# Inference window size and context on each side, in bytes. Windowing lets a long text be
# processed as a batch of short sequences.
_WINDOW, _CONTEXT = 256, 16
_LANES = 512
_BATCH_BYTES = 1 << 21

_TRAINING_WINDOW = 2 * _CONTEXT
_TRAINING_LANES = 96
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: Sequence[str]
    network: ByteGru

    @classmethod
    def fit(
        cls, samples: Sequence[ClassSample], units: int, steps: int
    ) -> LanguageModel:
        """Train on windows at random offsets in the texts, sampling languages uniformly.

        Half of the windows switch to another text partway through. This teaches the network to
        detect language changes instead of persisting with its initial prediction.
        """
        rng = np.random.default_rng(0)
        network = ByteGru.initial(units, len(samples), rng)
        tokens, sizes, offsets = _encode_and_pad(
            [text for sample in samples for text in sample.texts]
        )
        class_offsets = sizes_to_offsets(
            np.array([len(sample.texts) for sample in samples])
        )
        positions = np.arange(_TRAINING_WINDOW)[:, None]
        batch_indices = np.arange(_TRAINING_LANES)

        def next_batch() -> tuple[np.ndarray, np.ndarray]:
            labels = rng.integers(len(samples), size=_TRAINING_LANES)
            text_indices = rng.integers(
                class_offsets[labels], class_offsets[labels + 1]
            )
            starts = offsets[text_indices] + rng.integers(sizes[text_indices])
            source = batch_indices - (
                positions > rng.integers(2 * _TRAINING_WINDOW, size=len(batch_indices))
            )
            return tokens[starts[source] + positions], labels[source]

        network.train(next_batch, steps if len(samples) > 1 else 0, _LEARNING_RATE)
        return cls([sample.label for sample in samples], network)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return each text's most likely language and its mean-pooled probability."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        tokens, sizes, offsets = _encode_and_pad(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) // _WINDOW)
        pooled = np.zeros((len(texts), len(self.languages)))
        for batch_slice, probabilities in self._label(tokens):
            np.add.at(pooled, text_indices[batch_slice], probabilities.sum(axis=0).T)
        scores = np.minimum(pooled.max(axis=1) / np.maximum(sizes, 1), 1).round(4)
        return [
            (
                (self.languages[label], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, label, score in zip(texts, pooled.argmax(axis=1), scores.tolist())
        ]

    def segment(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """Split each text into language spans, classifying each character by its first byte."""
        if not self.languages:
            return [[] for _ in texts]
        tokens, sizes, offsets = _encode_and_pad(texts)
        predictions = np.zeros((offsets[-1] // _WINDOW, _WINDOW), np.int16)
        for batch_slice, probabilities in self._label(tokens):
            predictions[batch_slice] = probabilities.argmax(axis=1).T
        is_lead_byte = tokens[_CONTEXT:] & 0xC0 != 0x80
        spans = []
        for offset, size in zip(offsets, sizes):
            labels = predictions.ravel()[offset : offset + size][
                is_lead_byte[offset : offset + size]
            ]
            bounds = [
                *np.flatnonzero(np.diff(labels, prepend=-1)).tolist(),
                len(labels),
            ]
            spans.append(
                [(a, b, self.languages[labels[a]]) for a, b in zip(bounds, bounds[1:])]
            )
        return spans

    def _label(self, tokens: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and (byte, language, window) probabilities, zero for padding."""
        for start in range(0, len(tokens) // _WINDOW, _LANES):
            batch_slice = slice(start, start + _LANES)
            windows = sliding_window_view(tokens, _WINDOW + 2 * _CONTEXT)[::_WINDOW][
                batch_slice
            ]
            windows = np.ascontiguousarray(windows.T)
            probabilities = self.network.probabilities(windows)
            probabilities *= (windows != PAD)[:, None]
            yield batch_slice, probabilities[_CONTEXT:-_CONTEXT]


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_chars: int = 8_000_000,
    units: int = 8,
    steps: int = 600,
) -> LanguageModel:
    """Train on the ``lang`` labels, using at most ``max_rows`` texts and ``max_chars`` in total.

    Rows with no language or no text are ignored. The defaults suit a handful of languages; for
    dozens, increase the sample size, the hidden ``units`` per direction and the training ``steps``.
    """
    examples = docs.select(
        col("lang").cast("string").alias("label"), sanitize_text().alias("text")
    )
    sample = stratified_sample(examples, max_rows).filter(col("text") != "")
    return LanguageModel.fit(collect_examples(sample, max_chars), units, steps)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's predicted language as ``lang_pred`` and its probability as ``score``.

    Texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Duplicate rows are kept and get the same prediction.
    """
    return add_kernel_columns(
        docs, model.predict, "lang_pred string, score double", _BATCH_BYTES
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Split each text at language boundaries, returning doc_id, start, end and lang.

    The spans cover each text without gaps. Empty texts produce no rows.
    """
    schema = "array<struct<start: long, end: long, lang: string>>"
    return docs.select(
        "doc_id", inline(apply_text_kernel(model.segment, schema, _BATCH_BYTES))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Predictions match :func:`identify_language`. By default, all of the model's languages are
    accepted. No columns are added or changed.
    """
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}

    def should_keep(texts: list[str]) -> list[bool]:
        return [
            lang in allowed and score >= min_score
            for lang, score in model.predict(texts)
        ]

    return docs.filter(apply_text_kernel(should_keep, "boolean", _BATCH_BYTES))


def _encode_and_pad(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as bytes padded to whole windows, returning tokens, sizes and start offsets.

    A window's context never overlaps another text. Offsets exclude the leading context padding.
    """
    encoded = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    sizes = np.array([len(data) for data in encoded], np.int64)
    offsets = sizes_to_offsets(-(-(sizes + _CONTEXT) // _WINDOW) * _WINDOW)
    tokens = np.full(offsets[-1] + 2 * _CONTEXT, PAD, np.int16)
    for offset, data in zip(offsets + _CONTEXT, encoded):
        tokens[offset : offset + len(data)] = data
    return tokens, sizes, offsets
