"""Text quality classifier based on averaged subword embeddings.

Follows Joulin et al. (2016), "Bag of tricks for efficient text classification". Words, word bigrams
and character n-grams are hashed into a learned embedding table. A text is classified by a softmax
over the mean of its embeddings. Scoring is map-only and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallycurve.llm.arrays import GOLDEN_GAMMA, SpanHasher, enumerate_runs, mix64
from tallycurve.llm.batches import add_kernel_columns
from tallycurve.llm.sampling import ClassSample, collect_examples, labelled_sample
from tallycurve.llm.words import Words, as_written

# Character n-grams stay within one word, but may include its leading and trailing separator.
_NGRAM_LENGTHS = (2, 3, 4)
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class QualityModel:
    """Feature embeddings, plus the softmax weights and log priors for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    priors: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: Sequence[ClassSample],
        hash_bits: int,
        dimensions: int,
        epochs: int,
    ) -> QualityModel:
        """Train with stochastic gradient descent, one text per step, alternating the labels."""
        rng = np.random.default_rng(0)
        embeddings = np.zeros((1 << hash_bits, dimensions), np.float32)
        output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
        class_counts = np.ones(2)
        for sample in samples:
            class_counts[sample.label] += sample.population

        bags = [
            [_bag_of_features(text, len(embeddings)) for text in sample.texts]
            for sample in samples
        ]
        num_steps = epochs * sum(map(len, bags)) if len(bags) == 2 else 0
        for step in range(num_steps):
            label = step % 2
            feature_ids, weights = bags[label][rng.integers(len(bags[label]))]
            vectors = embeddings.take(feature_ids, axis=0)
            mean = weights @ vectors
            error = _softmax(mean @ output)
            error[label] -= 1
            error *= _LEARNING_RATE * (1 - step / num_steps)
            # Scale the update so that the change in the mean is independent of text length.
            embeddings[feature_ids] = vectors - np.outer(
                weights / (weights @ weights), output @ error
            )
            output -= np.outer(mean, error)
        return cls(embeddings, output, np.log(class_counts))

    def scorer(self) -> _Scorer:
        """Return an equivalent scorer with the embeddings premultiplied by the softmax weights."""
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return _Scorer(margins, self.priors[1] - self.priors[0])


@dataclass(frozen=True)
class _Scorer:
    margins: np.ndarray
    prior: float

    def __call__(self, texts: list[str]) -> list[tuple[float]]:
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for feature_ids, offsets in _extract_features(texts, len(self.margins)):
            non_empty = np.flatnonzero(np.diff(offsets))
            sums[non_empty] += np.add.reduceat(
                self.margins[feature_ids], offsets[non_empty], dtype=np.float64
            )
            counts += np.diff(offsets)
        logits = sums / np.maximum(counts, 1) + self.prior
        return list(zip((0.5 + 0.5 * np.tanh(logits / 2)).tolist()))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3_000,
    max_chars: int = 8_000_000,
    hash_bits: int = 18,
    dimensions: int = 8,
    epochs: int = 4,
) -> QualityModel:
    """Train a quality classifier on ``labels`` (doc_id, label).

    Uses at most ``max_rows`` texts and ``max_chars`` characters in total. Labels other than 0 and 1
    are ignored. If either class is missing, every text scores the smoothed proportion of label 1.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    samples = collect_examples(labelled_sample(docs, valid_labels, max_rows), max_chars)
    return QualityModel.fit(samples, hash_bits, dimensions, epochs)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text has label 1.

    A text with no words gets the proportion of label 1 among the labelled rows. Duplicate rows are
    preserved, and identical texts get identical scores.
    """
    return add_kernel_columns(docs, model.scorer(), "score double")


def _extract_features(
    texts: Sequence[str], num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hashed ID of every occurrence and the per-text offsets."""

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (num_buckets - 1)

    words = Words.of(texts, as_written)
    char_hasher = SpanHasher(_mask_repeated_words(words))
    hashes = mix64(char_hasher.between(words.starts, words.ends))
    yield to_feature_ids(hashes), words.bounds
    yield to_feature_ids(
        mix64(hashes * GOLDEN_GAMMA + _previous_word_hashes(hashes, words))
    ), words.bounds

    in_word = words.symbols != 0
    for n in _NGRAM_LENGTHS:
        ngrams = char_hasher.grams(n)
        valid = in_word[: len(ngrams)] | in_word[1 : len(ngrams) + 1]
        for offset in range(1, n - 1):
            valid &= in_word[offset : offset + len(ngrams)]
        positions = np.flatnonzero(valid)
        feature_ids = to_feature_ids(ngrams[positions] + np.uint64(n))
        yield feature_ids, np.searchsorted(positions, words.origins - 1)


def _mask_repeated_words(words: Words) -> np.ndarray:
    """Return the symbols with consecutive duplicate words masked by ditto marks.

    Mean pooling cannot otherwise detect repetition. Masking lets the model learn it once for all
    words.
    """
    symbols = words.symbols.copy()
    hashes = words.hashes()
    repeats = np.flatnonzero(hashes == _previous_word_hashes(hashes, words))
    word_indices, char_offsets = enumerate_runs(
        words.ends[repeats] - words.starts[repeats]
    )
    symbols[words.starts[repeats][word_indices] + char_offsets] = ord("\N{DITTO MARK}")
    return symbols


def _previous_word_hashes(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Return the hash of each word's predecessor, or 0 for the first word of a text."""
    previous = np.roll(hashes, 1)
    previous[words.bounds[:-1][words.counts() > 0]] = 0
    return previous


def _bag_of_features(text: str, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature IDs and their relative frequencies."""
    occurrences = np.concatenate(
        [ids for ids, _ in _extract_features([text], num_buckets)]
    )
    feature_ids, counts = np.unique(occurrences.astype(np.int32), return_counts=True)
    return feature_ids, (counts / max(len(occurrences), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
