"""Fuzzy search for benchmark items in a corpus, allowing substituted, deleted or inserted words.

An item that allows ``k`` word errors is split into ``k + 1`` pieces. By the pigeonhole principle,
any span within that edit distance contains at least one piece unchanged. Texts are therefore
searched for exact piece matches, and only the window around each hit is verified, using the
bit-parallel edit distance of Myers (1999). There are no false negatives. Case, punctuation and
whitespace never count as errors.

A piece shared by many items, such as "which of the following is", would trigger verification of all
of them at every occurrence. For such pieces, only items whose rarest words also occur nearby are
verified.

The corpus is not shuffled: each task searches its texts for a bounded block of the benchmark.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, xxhash64

from tallycurve.llm.arrays import SpanHasher, enumerate_runs
from tallycurve.llm.batches import collect_in_blocks, apply_text_kernel, sanitize_text
from tallycurve.llm.words import Words
from tallycurve.operators.joins import broadcast_if_small
from tallycurve.runtime import materialize

ERROR_RATE = 0.2
BLOCK_CHARS = 8_000_000

# A piece is considered common if it occurs more than this many times in a benchmark block.
_COMMON_THRESHOLD = 8
# A match with up to ``k`` errors has at least this many of the item's ``k + _SPARED`` rarest words.
_SPARED = 3

_PREFILTER_BITS = 22
_MATCHES_SCHEMA = "array<struct<item_id: long, start: long, end: long, distance: int, item_words: int>>"


def edit_distances(pattern: Sequence[int], text: Sequence[int]) -> Iterator[int]:
    """Yield the minimum edit distance from ``pattern`` to a span ending at each ``text`` position.

    The bit vectors use one bit per pattern symbol to encode the positive and negative vertical
    deltas in the current column of the dynamic programming matrix.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    distance = len(pattern)
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | (full_mask & ~(diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        v_pos = full_mask & ((h_neg << 1) | ~(diag_zero | (h_pos << 1)))
        v_neg = full_mask & diag_zero & (h_pos << 1)
        yield distance


class RareWordIndex:
    """Inverted index of each item's rarest words, with more words per item than allowed errors."""

    def __init__(self, items: Sequence[np.ndarray], max_errors: Sequence[int]) -> None:
        words = np.concatenate(items)
        sizes = [*map(len, items)]
        max_errors = np.array(max_errors)
        item_indices, positions = enumerate_runs(np.array(sizes))
        _, word_ids, counts = np.unique(words, return_inverse=True, return_counts=True)
        num_indexed = np.minimum(max_errors + _SPARED, sizes)
        rarest = np.lexsort((counts[word_ids], item_indices))[
            positions < num_indexed[item_indices]
        ]
        rarest = rarest[np.argsort(words[rarest])]
        self._words = words[rarest]
        self._owners = item_indices[rarest]
        self._needed = num_indexed - max_errors

    def possible_in(self, window: np.ndarray) -> list[int]:
        """Return the items with enough rare words in ``window``. No other item can match there."""
        unique_words = np.unique(window)
        starts, ends = (
            self._words.searchsorted(unique_words, side) for side in ("left", "right")
        )
        run_ids, offsets = enumerate_runs(ends - starts)
        items, counts = np.unique(
            self._owners[starts[run_ids] + offsets], return_counts=True
        )
        return items[counts >= self._needed[items]].tolist()


class PieceIndex:
    """Hash index of benchmark item pieces, with a bitmap prefilter that rejects most n-grams."""

    def __init__(
        self, item_ids: Sequence[int], texts: Sequence[str], error_rate: float
    ) -> None:
        self._items: list[tuple[int, np.ndarray, int]] = []
        self._pieces: dict[int, list[tuple[int, int]]] = {}
        self._lengths: set[int] = set()
        for item_id, text in zip(item_ids, texts):
            if len(words := Words.of([text]).hashes()):
                max_errors = int(len(words) * error_rate + 1e-9)
                bounds = np.arange(max_errors + 2) * len(words) // (max_errors + 1)
                hashes = SpanHasher(words).between(bounds[:-1], bounds[1:])
                for piece, offset in zip(hashes.tolist(), bounds.tolist()):
                    self._pieces.setdefault(piece, []).append(
                        (len(self._items), offset)
                    )
                self._lengths.update(np.diff(bounds).tolist())
                self._items.append((item_id, words, max_errors))
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[[piece >> (64 - _PREFILTER_BITS) for piece in self._pieces]] = True
        self._sieve = np.packbits(prefilter, bitorder="little")
        max_match_lengths = [
            len(words) + max_errors for _, words, max_errors in self._items
        ]
        self._reaches = {
            piece: max(max_match_lengths[item_idx] for item_idx, _ in postings)
            for piece, postings in self._pieces.items()
            if len(postings) > _COMMON_THRESHOLD
        }
        self._rare = (
            RareWordIndex(*list(zip(*self._items))[1:]) if self._reaches else None
        )

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return, for each text, the best match of every benchmark item it contains."""
        words = Words.of(texts)
        hashes = words.hashes()
        matches: list[list[tuple]] = [[] for _ in texts]
        for (text_idx, item_idx), anchors in self._hits(words, hashes).items():
            item_id, pattern, max_errors = self._items[item_idx]
            pattern, (low, high) = (
                pattern.tolist(),
                words.bounds[text_idx : text_idx + 2].tolist(),
            )
            distance, end = min(
                (distance, position)
                for start, stop in _windows(
                    anchors, max_errors, len(pattern) + max_errors, low, high
                )
                for position, distance in enumerate(
                    edit_distances(pattern, hashes[start:stop].tolist()), start + 1
                )
            )
            if distance <= max_errors:
                reversed_window = hashes[
                    max(low, end - len(pattern) - max_errors) : end
                ][::-1].tolist()
                start = (
                    end
                    - 1
                    - list(edit_distances(pattern[::-1], reversed_window)).index(
                        distance
                    )
                )
                span = words.span(text_idx, start, end)
                matches[text_idx].append((item_id, *span, distance, len(pattern)))
        return matches

    def _hits(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map (text, item) to the candidate start positions implied by exact piece matches."""
        hasher = SpanHasher(hashes)
        anchors = defaultdict(set)
        for length in self._lengths:
            ngrams = hasher.grams(length)
            bits = (ngrams >> (64 - _PREFILTER_BITS)).view(np.int64)
            hits = np.flatnonzero((self._sieve[bits >> 3] >> (bits & 7)) & 1)
            text_indices = np.searchsorted(words.bounds, hits, "right") - 1
            for word_idx, text_idx, ngram in zip(
                hits.tolist(), text_indices.tolist(), ngrams[hits].tolist()
            ):
                for item_idx, offset in self._places(ngram, hashes, word_idx):
                    anchors[text_idx, item_idx].add(word_idx - offset)
        return anchors

    def _places(
        self, piece: int, hashes: np.ndarray, word: int
    ) -> list[tuple[int, int]]:
        """Return the (item, offset) postings to verify for ``piece`` found at position ``word``."""
        postings = self._pieces.get(piece, [])
        if not (radius := self._reaches.get(piece)):
            return postings
        return [
            posting
            for item_idx in self._rare.possible_in(
                hashes[max(word - radius, 0) : word + radius]
            )
            for posting in postings[
                bisect_left(postings, (item_idx,)) : bisect_left(
                    postings, (item_idx + 1,)
                )
            ]
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Find the best match of each ``benchmark`` item (item_id, text) in each document.

    Returns doc_id, item_id, start, end, the word-level edit ``distance``, and ``item_words``. The
    maximum distance is ``error_rate`` times the item's word count, rounded down. Ties are broken by
    earliest end, then shortest span. Items and texts without words never match. Duplicate items
    count once, while duplicate documents produce duplicate rows.

    The corpus is scanned once for every ``block_chars`` characters of the benchmark.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    match_dfs = []
    for block in collect_in_blocks(items, F.length("text") + 64, block_chars):
        index = PieceIndex(*block.to_pydict().values(), error_rate)
        match_dfs.append(
            materialize(
                docs.select(
                    "doc_id", inline(apply_text_kernel(index.search, _MATCHES_SCHEMA))
                )
            )
        )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, preserving all columns.

    The join key is a hash of doc_id and text, so rows with null or duplicate ids are also handled.
    """
    join_key = xxhash64(docs["doc_id"], docs["text"])
    matches = find_contamination(
        docs.select(join_key.alias("doc_id"), "text"), benchmark, error_rate
    )
    contaminated = broadcast_if_small(
        matches.select(col("doc_id").alias("key")).distinct()
    )
    return docs.join(contaminated, join_key == contaminated["key"], "left_anti")


def _windows(
    anchors: set[int], before: int, after: int, low: int, high: int
) -> list[list[int]]:
    """Return windows around the anchors, merging overlaps and clipping to ``[low, high)``."""
    windows: list[list[int]] = []
    for anchor in sorted(anchors):
        if not windows or anchor - before > windows[-1][1]:
            windows.append([max(low, anchor - before), 0])
        windows[-1][1] = min(high, anchor + after)
    return windows
