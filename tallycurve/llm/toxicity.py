"""Detect toxic passages as the maximal-scoring segments of a text's per-word log-odds.

Each word is scored by its toxic-versus-clean log-odds under a Dirichlet prior. The Ruzzo and Tompa
(1999) algorithm finds all maximal segments in linear time. By Karlin and Altschul (1990), a clean
text of ``n`` words contains about ``K n exp(-lambda S)`` segments scoring at least ``S``, so its
top score follows an extreme value distribution. ``K`` and ``lambda`` are fitted on clean texts.
This gives a significance test for segments and corrects for text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, log, when

from tallycurve.functions.measures import total_or_zero
from tallycurve.llm.arrays import SpanHasher, sizes_to_offsets, chunk_slices
from tallycurve.llm.batches import BATCH_BYTES, add_kernel_columns, apply_text_kernel
from tallycurve.llm.sampling import labelled_sample
from tallycurve.llm.words import Words
from tallycurve.runtime import materialize

# Scores are fixed-point integers in thousandths of a nat, so their sums are exact.
_SCORE_SCALE = 1000
# Words with lower odds of being informative are pooled with the background words.
_MIN_PROBABILITY = 0.05

_RESULT_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p: double>>"


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return all maximal-scoring segments of integer ``scores`` in order, as (start, end, score).

    Only positive scores are visited. Each candidate points to the nearest earlier one that starts
    at a lower prefix sum, which keeps the backward search linear.
    """
    prefix_sums = sizes_to_offsets(scores)
    positive = np.flatnonzero(scores > 0)
    candidates: list[tuple[int, int, int, int, int]] = []
    for start, low, high in np.stack(
        [positive, prefix_sums[positive], prefix_sums[positive + 1]]
    ).T.tolist():
        end, prev_index = start + 1, len(candidates) - 1
        while prev_index >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = candidates[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_index:]
            prev_index = back_pointer
        candidates.append((start, end, low, high, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in candidates]


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the informative words, with their clean and toxic document frequencies.

    The last row of ``counts`` pools all other (background) words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    prior: float
    telling_share: float

    def log_odds(self, without: int | None = None) -> np.ndarray:
        """Return each row's score, optionally leaving out one text with the label ``without``.

        In a large vocabulary, some words correlate with a label by chance. Each word's log-odds
        is therefore shrunk toward the pooled value, more so the less likely it is informative.
        """
        totals = self.counts.sum(axis=0) + 1
        counts = np.maximum(self.counts - (np.arange(2) == without), 0)
        rates = counts / totals + self.prior / totals.sum()
        raw_log_odds = np.log(rates[:, 1] / rates[:, 0])
        log_likelihood_ratio = (
            counts * np.log(rates / (rates @ totals / totals.sum())[:, None])
        ).sum(axis=1)
        posterior = _sigmoid(log_likelihood_ratio + math.log(self.telling_share))
        # Background words must score below zero for segments to stay local.
        pooled = raw_log_odds[-1] = min(raw_log_odds[-1], -0.01)
        return np.round(
            _SCORE_SCALE * (pooled + posterior * (raw_log_odds - pooled))
        ).astype(np.int64)

    def scan(
        self, texts: list[str], log_odds: np.ndarray
    ) -> Iterator[tuple[int, list[tuple]]]:
        """Yield each text's word count and its maximal segments as (start, end, score in nats)."""
        words = Words.of(texts)
        row_indices = pc.index_in(words.hashes(), pa.array(self.hashes)).fill_null(
            len(self.hashes)
        )
        scores = log_odds[row_indices.to_numpy()]
        for text_index, (start_word, end_word) in enumerate(
            zip(words.bounds, words.bounds[1:])
        ):
            segments = [
                (
                    *words.span(text_index, start_word + start, start_word + end),
                    score / _SCORE_SCALE,
                )
                for start, end, score in maximal_segments(scores[start_word:end_word])
            ]
            yield int(end_word - start_word), segments


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of clean-text scores: ``K`` is ``exp(log_rate)``, lambda is ``decay``."""

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, clean_df: DataFrame) -> ExtremeValueDistribution:
        """Fit to the upper half of the segment scores in ``clean_df`` (words, scores).

        One pseudo-observation, a nat above the median, acts as a prior for the theoretical
        lambda of 1.
        """
        word_count = clean_df.agg(total_or_zero("words")).first()[0]
        segments_df = clean_df.select(explode("scores").alias("score"))
        score = col("score")
        median = segments_df.agg(F.median(score)).first()[0] or 0.0
        scaled_sum = total_or_zero(F.round(score * _SCORE_SCALE).cast("long"))
        count, total = (
            segments_df.filter(score >= median).agg(F.count("*"), scaled_sum).first()
        )
        decay = min(1.0, (count + 1) / (total / _SCORE_SCALE - count * median + 1))
        return cls(math.log((count + 1) / max(word_count, 1)) + decay * median, decay)

    def surprise(self, score: float, word_count: int) -> float:
        """Return the negative log E-value of ``score`` for a clean text of this length."""
        return self.decay * score - self.log_rate - math.log(max(word_count, 1))

    def evidence(self, scores: Iterable[float], word_count: int) -> float:
        """Aggregate a text's segment scores as ``log1p(sum(softplus(-log E-value)))``."""
        return math.log1p(
            sum(np.logaddexp(0, self.surprise(score, word_count)) for score in scores)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and a logistic calibration."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(
        self, texts: list[str], significance: float
    ) -> list[tuple[float, list[tuple]]]:
        """Return each text's toxicity probability and its segments with ``p <= significance``."""
        predictions = []
        for word_count, segments in self.lexicon.scan(texts, self.lexicon.log_odds()):
            scores = [score for _, _, score in segments]
            logit = self.intercept + self.slope * self.chance.evidence(
                scores, word_count
            )
            p_values = [
                -math.expm1(-math.exp(-self.chance.surprise(s, word_count)))
                for s in scores
            ]
            passages = [
                (*segment, p)
                for segment, p in zip(segments, p_values)
                if p <= significance
            ]
            predictions.append((float(_sigmoid(logit)), passages))
        return predictions


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_words: int = 100_000,
    prior: float = 1.0,
    telling_share: float = 1e-4,
) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, label) on the full text of at most ``max_rows`` rows.

    ``prior`` is the Dirichlet pseudocount, in texts per word. ``telling_share`` is the expected
    fraction of words that are informative, i.e. depend on the label. The ``max_words`` most likely
    to be informative are kept. Exact duplicates and most near duplicates count once. Labels other
    than 0 and 1 are ignored, and if only one class is present every text gets the same score.
    """
    valid_labels_df = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    sample_df = materialize(
        labelled_sample(docs, valid_labels_df, max_rows)
        .withColumn("family", apply_text_kernel(_near_duplicate_keys, "long"))
        .groupBy("label", "population", "family")
        .agg(F.min("text").alias("text"))
    )
    lexicon = _fit_lexicon(sample_df, max_words, prior, telling_share)
    schema = "label int, population long, words long, scores array<double>"
    scores_df = sample_df.mapInArrow(partial(_scan_leave_one_out, lexicon), schema)
    return _calibrate(lexicon, materialize(scores_df))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and its significant ``passages``.

    Each passage has offsets, its ``log_odds`` and a p-value ``p``: the probability that a clean
    text of the same length contains a segment scoring at least as high. Texts with no informative
    words, including empty ones, get the minimum score and no passages. Ties between nested
    segments go to the shortest. Duplicate rows are preserved.
    """
    return add_kernel_columns(
        docs, partial(model.judge, significance=significance), _RESULT_SCHEMA
    )


def _near_duplicate_keys(texts: list[str]) -> list[int]:
    """Return a MinHash-style key per text: the sum of its two smallest word 5-gram hashes."""
    words = Words.of(texts)
    hashes = words.hashes()
    ngram_hashes = SpanHasher(hashes).grams(5)
    return [
        int(
            (np.sort(ngram_hashes[a : b - 4])[:2] if b - a > 4 else hashes[a:b]).sum()
            >> 1
        )
        for a, b in zip(words.bounds, words.bounds[1:])
    ]


def _fit_lexicon(
    sample_df: DataFrame, max_words: int, prior: float, telling_share: float
) -> Lexicon:
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "word long, clean long, toxic long"
    )
    sums = [total_or_zero(name).alias(name) for name in ("clean", "toxic")]
    counts_df = materialize(partial_counts_df.groupBy("word").agg(*sums))
    totals = counts_df.agg(*sums).first()

    def log_likelihood_term(name: str) -> Column:
        expected = (col("clean") + col("toxic")) * (totals[name] / max(sum(totals), 1))
        return when(col(name) > 0, col(name) * log(col(name) / expected)).otherwise(0)

    log_likelihood_ratio = log_likelihood_term("clean") + log_likelihood_term("toxic")
    is_informative = log_likelihood_ratio + math.log(telling_share) >= math.log(
        _MIN_PROBABILITY
    )
    informative_df = counts_df.filter(is_informative).orderBy(
        log_likelihood_ratio.desc(), "word"
    )
    top_words = np.array(informative_df.take(max_words), np.int64).reshape(-1, 3)
    top_words = top_words[np.argsort(top_words[:, 0].view(np.uint64))]
    counts = np.vstack(
        [top_words[:, 1:], np.array(totals) - top_words[:, 1:].sum(axis=0)]
    )
    return Lexicon(top_words[:, 0].astype(np.uint64), counts, prior, telling_share)


def _batch_by_label(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for label in (0, 1):
        rows = batch.filter(pc.equal(batch["label"], label))
        for chunk in chunk_slices(
            pc.binary_length(rows["text"]).to_numpy(), BATCH_BYTES
        ):
            yield label, rows[chunk]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean and toxic document frequencies per batch."""
    for batch in filter(len, batches):
        word_hashes, labels = [], []
        for label, rows in _batch_by_label(batch):
            words = Words.of(rows["text"].to_pylist())
            pairs = pa.table(
                {"text": words.owners(), "word": words.hashes().view(np.int64)}
            )
            word_hashes.append(
                pairs.group_by(["text", "word"], use_threads=False).aggregate([])[
                    "word"
                ]
            )
            labels.append(np.full(len(word_hashes[-1]), label))
        unique_hashes, rows = np.unique(
            np.concatenate(word_hashes), return_inverse=True
        )
        counts = np.bincount(
            2 * rows + np.concatenate(labels), minlength=2 * len(unique_hashes)
        )
        yield pa.record_batch(
            {"word": unique_hashes, "clean": counts[::2], "toxic": counts[1::2]}
        )


def _scan_leave_one_out(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each sampled text with its own words excluded from the counts, as if it were unseen."""
    for batch in batches:
        for label, rows in _batch_by_label(batch):
            word_counts, segment_lists = zip(
                *lexicon.scan(rows["text"].to_pylist(), lexicon.log_odds(label))
            )
            scores = [[score for *_, score in segments] for segments in segment_lists]
            yield (
                rows.select(["label", "population"])
                .append_column("words", pa.array(word_counts, pa.int64()))
                .append_column("scores", pa.array(scores, pa.list_(pa.float64())))
            )


def _calibrate(lexicon: Lexicon, scores_df: DataFrame) -> ToxicityModel:
    """Calibrate on all sampled segments, collecting only one aggregate per text to the driver."""
    null_distribution = ExtremeValueDistribution.fit(scores_df.filter("label = 0"))

    def compute_evidence(scores: pa.Array, word_counts: pa.Array) -> pa.Array:
        score_lists = (text_scores.as_py() for text_scores in scores)
        return pa.array(
            map(null_distribution.evidence, score_lists, word_counts.to_pylist()),
            pa.float64(),
        )

    evidence_df = scores_df.select(
        "label", "population", arrow_udf(compute_evidence, "double")("scores", "words")
    )
    rows = sorted(evidence_df.collect())
    labels, populations, evidence = np.array(rows).reshape(-1, 3).T
    # Reweight each class from its share of the sample to its share of all labelled rows.
    weights = (
        populations / np.bincount(labels.astype(int), minlength=2)[labels.astype(int)]
    )
    weights *= len(weights) / max(weights.sum(), 1)
    return ToxicityModel(
        lexicon, null_distribution, *_fit_logistic(evidence, labels, weights)
    )


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the intercept and slope of a logistic regression by Newton's method.

    Weak L2 regularization keeps them finite on separable data.
    """
    design = np.column_stack([np.ones(len(values)), values])
    coefs = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        predicted = _sigmoid(design @ coefs)
        gradient = design.T @ (weights * (predicted - labels)) + ridge * coefs
        hessian = (
            design.T * weights * predicted * (1 - predicted)
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return [float(coefs[0]), max(float(coefs[1]), 0.0)]
