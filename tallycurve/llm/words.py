"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tallycurve.llm.arrays import SpanHasher, sizes_to_offsets

# Kana and Han characters. They are written without spaces, so each counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


def letters_and_digits(character: str) -> str | None:
    """Lowercase letters, marks and digits; treat any other character as a separator."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else None


def between_spaces(character: str) -> str | None:
    """Treat whitespace as a separator and lowercase everything else, keeping punctuation."""
    return None if character.isspace() else character.lower()[0]


def as_written(character: str) -> str | None:
    """Treat whitespace as a separator, preserving case and punctuation."""
    return None if character.isspace() else character


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a shared array.

    ``symbols`` holds the code points of all texts, with 0 for separators and around each text.
    Word ``i`` is ``symbols[starts[i]:ends[i]]``. Text ``t`` starts at ``origins[t]`` and contains
    the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[str],
        normalize: Callable[[str], str | None] = letters_and_digits,
    ) -> Words:
        """Split ``texts``. ``normalize`` returns a normalized character, or None for separators."""
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        code_points = np.frombuffer(joined, "<u4").astype(np.intp)
        unique_points = np.flatnonzero(np.bincount(code_points))
        lookup = np.zeros(unique_points[-1] + 1, np.uint32)
        lookup[unique_points] = [
            ord(normalize(chr(point)) or "\0") for point in unique_points
        ]
        symbols = lookup[code_points]

        is_word_char = symbols != 0
        same_word = is_word_char[:-1] & is_word_char[1:]
        if unique_points[-1] >= _CJK_CODE_POINTS.start:
            is_cjk = (symbols >= _CJK_CODE_POINTS.start) & (
                symbols < _CJK_CODE_POINTS.stop
            )
            same_word &= ~(is_cjk[:-1] | is_cjk[1:])
        starts = np.flatnonzero(is_word_char[1:] ^ same_word) + 1
        ends = np.flatnonzero(is_word_char[:-1] ^ same_word) + 1
        text_offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        return cls(
            symbols, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return SpanHasher(self.symbols).between(self.starts, self.ends)

    def span(self, text_index: int, start_word: int, end_word: int) -> tuple[int, int]:
        """Return the character offsets of words ``[start_word, end_word)`` within their text."""
        offset = self.origins[text_index]
        return int(self.starts[start_word] - offset), int(
            self.ends[end_word - 1] - offset
        )
