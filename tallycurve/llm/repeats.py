"""Corpus-wide deduplication of lines, paragraphs and passages.

Each unit is normalised to lower-case words and hashed. Units are grouped by digest across the
corpus; the top-ranked occurrence is kept and the others are removed from their texts.

Line-level matching misses passages pasted into the middle of a line, so word windows are also used
as units. They are selected by content (winnowing: Schleimer et al., 2003), so all copies of a
passage yield the same windows regardless of line breaks. A passage's boundary windows are then
extended word by word while the text matches the context of their first occurrence.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lag,
    lead,
    lit,
    nanvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallycurve.llm.arrays import SpanHasher, sizes_to_offsets, chunk_slices
from tallycurve.llm.batches import BATCH_BYTES, sanitize_text
from tallycurve.llm.words import Words
from tallycurve.operators.joins import PARTNERS_PER_SLICE, join_groups, shuffled
from tallycurve.operators.reshape import union_all
from tallycurve.runtime import materialize

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"

_DOCUMENT_KEYS = ["doc_id", "version"]
_UNITS_SCHEMA = (
    "digest long, letters int, salt long, rank double, doc_id long, version int, "
    "start int, end int, whole boolean, short boolean, copied boolean"
)
_CONTEXT_SCHEMA = (
    "array<struct<digest: long, members: long, before: array<int>, after: array<int>>>"
)
_REMOVAL_SCHEMA = (
    "text string, removed array<struct<start: long, end: long, kind: string>>"
)


@dataclass(frozen=True)
class UnitConfig:
    """Configures the deduplication units: segments split on ``separator``, and word windows.

    Every segment with at least one word is compared. Segments shorter than ``min_words`` words can
    repeat by chance, so they are removed only if they appear in at least ``min_documents``
    documents. Set it to 1 to remove every duplicate.

    A duplicate of ``2 * window - 1`` words is always detected and removed in full. The exception is
    when an even earlier text contains only part of it, in which case up to ``window - 1`` words may
    remain at either end. Set ``window`` to None to compare whole segments only.
    """

    separator: str = LINE_SEPARATOR
    min_words: int = 5
    window: int | None = 24
    min_documents: int = 10

    def hash_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hashed units of all documents.

        Only a digest's first-ranked occurrence in a batch can rank first in the corpus. The others
        each get a unique ``salt`` so that very common lines do not cause partition skew, and the
        first is flagged as ``copied``.
        """
        sort_keys = ["digest", "letters", "rank", "doc_id", "version", "start"]
        for batch in filter(len, batches):
            chunks = chunk_slices(
                pc.binary_length(batch["text"]).to_numpy() + 64, BATCH_BYTES
            )
            units = pa.concat_batches([self._hash(batch[chunk]) for chunk in chunks])
            units = units.sort_by([(name, "ascending") for name in sort_keys])
            digest, letters, _, *location_columns = (
                units[name].to_numpy() for name in sort_keys
            )
            indices = np.arange(len(units))
            is_group_start = (digest != np.roll(digest, 1)) | (
                letters != np.roll(letters, 1)
            )
            group_starts = np.maximum.accumulate(indices * is_group_start)
            is_duplicate = np.any(
                [column != column[group_starts] for column in location_columns], axis=0
            )
            units = units.add_column(2, "salt", pa.array(indices * is_duplicate))
            has_duplicates = (
                np.bincount(group_starts[is_duplicate], minlength=len(indices)) > 0
            )
            yield units.append_column("copied", pa.array(has_duplicates)).filter(
                is_duplicate | (indices == group_starts)
            )

    def flanks(self, texts: pa.Array, windows: pa.Array) -> pa.Array:
        """For each text's windows, return the context word hashes a match could extend into."""

        def get_window_context(context: _WindowContext, window: dict) -> tuple:
            sides = zip(context.flanks(window), (window["opens"], window["closes"]))
            context_hashes = (
                hashes[: self.window - 1] if is_needed else None
                for hashes, is_needed in sides
            )
            return window["digest"], window["members"], *context_hashes

        def get_text_contexts(
            text: str | None, text_windows: list[dict] | None
        ) -> list[tuple] | None:
            return text_windows and list(
                map(partial(get_window_context, _WindowContext(text)), text_windows)
            )

        long_type = pa.int64()
        hashes_type = pa.list_(pa.int32())
        context_type = pa.struct(
            {
                "digest": long_type,
                "members": long_type,
                "before": hashes_type,
                "after": hashes_type,
            }
        )
        return _apply_per_row(get_text_contexts, pa.list_(context_type), texts, windows)

    def _hash(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        texts = docs["text"].to_pylist()
        words = Words.of(texts)
        hasher = SpanHasher(words.hashes())
        letter_offsets = sizes_to_offsets(words.ends - words.starts)
        segments = self._parts(texts, words)
        windows = self._windows(words, hasher)
        starts, ends, start_words, end_words = np.hstack([segments, windows])
        doc_indices = np.searchsorted(words.origins, starts, "right") - 1
        is_segment = np.arange(len(starts)) < segments.shape[1]
        return pa.record_batch(
            {
                "digest": hasher.between(start_words, end_words).view(np.int64),
                "letters": (
                    letter_offsets[end_words] - letter_offsets[start_words]
                ).astype(np.int32),
                **{
                    name: docs[name].take(doc_indices)
                    for name in ("rank", "doc_id", "version")
                },
                "start": (starts - words.origins[doc_indices]).astype(np.int32),
                "end": (ends - words.origins[doc_indices]).astype(np.int32),
                "whole": is_segment,
                "short": is_segment & (end_words - start_words < self.min_words),
            }
        )

    def _parts(self, texts: list[str], words: Words) -> np.ndarray:
        """Return segment bounds as four rows: start, end, start word and end word (exclusive).

        Each segment includes its trailing separator.
        """
        separator, spans = re.compile(self.separator), []
        for text, text_offset in zip(texts, words.origins.tolist()):
            boundaries = [
                text_offset + match.end() for match in separator.finditer(text)
            ]
            spans += zip(
                [text_offset, *boundaries], [*boundaries, text_offset + len(text)]
            )
        spans = np.array(spans).T
        start_words, end_words = np.searchsorted(words.starts, spans)
        return np.vstack([spans, start_words, end_words])[:, end_words > start_words]

    def _windows(self, words: Words, hasher: SpanHasher) -> np.ndarray:
        """Return the bounds of the winnowed windows, in the same format as ``_parts``.

        A window is selected if it has the lowest hash of ``window`` consecutive windows in a text.
        """
        if not self.window or len(words.starts) < 2 * self.window - 1:
            return np.zeros((4, 0), np.int64)
        min_hash_offsets = sliding_window_view(
            hasher.grams(self.window), self.window
        ).argmin(axis=1)
        doc_indices = words.owners()
        valid_starts = np.flatnonzero(
            doc_indices[: len(min_hash_offsets)] == doc_indices[2 * self.window - 2 :]
        )
        start_words = valid_starts + min_hash_offsets[valid_starts]
        start_words = start_words[np.diff(start_words, prepend=-1) > 0]
        end_words = start_words + self.window
        return np.vstack(
            [
                words.starts[start_words],
                words.ends[end_words - 1],
                start_words,
                end_words,
            ]
        )


def remove_repeats(
    docs: DataFrame, config: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove all but the first occurrence of each unit from ``text``, and list the removed spans.

    Occurrences are ordered by numeric ``rank`` (nulls last), then doc_id, then offset, so
    duplicates within a text are also removed. ``removed`` holds disjoint spans as offsets into the
    original text. A span's kind is ``passage`` if it includes a window, and ``unit`` otherwise.

    All rows are preserved, even if their text becomes empty. Rows with a null text or doc_id are
    unchanged. Rows with the same doc_id and text count as one document and get the same removals.
    """
    rank = lit(0.0) if rank is None else nanvl(rank.cast("double"), lit(None))
    ranked_docs = docs.filter(col("doc_id").isNotNull()).select(
        coalesce(rank, lit(float("inf"))).alias("rank"),
        col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        sanitize_text().alias("text"),
    )
    repeated_units = _find_repeated_units(ranked_docs, config)
    duplicate_segments = [
        repeated_units.filter("later AND whole AND NOT short"),
        _find_boilerplate(repeated_units, config),
    ]
    duplicates = union_all(
        [*duplicate_segments, _find_repeated_passages(repeated_units, docs, config)]
    )
    docs_with_spans, cuts = _join_spans(
        docs, duplicates, "start", "end", "whole", "before", "after"
    )
    text = when(col("text").isNotNull(), sanitize_text())
    result_columns = inline(
        array(arrow_udf(_remove_spans_batch, _REMOVAL_SCHEMA)(text, cuts))
    )
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("text", "removed")
    ]
    return docs_with_spans.select(
        *(f"`{name}`" for name in passthrough_columns), result_columns
    )


def _find_repeated_units(ranked_docs: DataFrame, config: UnitConfig) -> DataFrame:
    """Find all duplicate occurrences of units and flag them as ``later``.

    The result also includes the first occurrence of each repeated window and short segment.
    """
    digest_window = Window.partitionBy("digest", "letters", "salt").orderBy(
        "rank", *_DOCUMENT_KEYS, "start"
    )
    flags = {
        "later": (F.rank().over(digest_window) > 1) | (col("salt") != 0),
        "copied": col("copied") | lead("start").over(digest_window).isNotNull(),
    }
    flagged_units = ranked_docs.mapInArrow(config.hash_all, _UNITS_SCHEMA).withColumns(
        flags
    )
    repeated_units = flagged_units.filter("later OR (copied AND (short OR NOT whole))")
    columns = ["digest", "start", "end", "whole", "short", "later"]
    return materialize(repeated_units.select(*_DOCUMENT_KEYS, *columns))


def _find_boilerplate(repeated_units: DataFrame, config: UnitConfig) -> DataFrame:
    """Return duplicates of short segments that appear in at least ``min_documents`` documents."""
    short_segments = repeated_units.filter("short")
    counts = short_segments.groupBy("digest").agg(
        count("*").alias("members"), count_distinct(*_DOCUMENT_KEYS).alias("documents")
    )
    frequent_digests = counts.filter(col("documents") >= config.min_documents).drop(
        "documents"
    )
    return join_groups(
        short_segments.filter("later"), materialize(frequent_digests), "digest"
    ).drop("members")


def _find_repeated_passages(
    repeated_units: DataFrame, docs: DataFrame, config: UnitConfig
) -> DataFrame:
    """Return runs of duplicate windows, with the words ``before`` and ``after`` first occurrences.

    Each first occurrence is looked up once, then replicated to every salt bucket (``slice``) of the
    documents that repeat it.
    """
    boundaries = materialize(_find_boundary_windows(repeated_units))
    stat_columns = ["members", "opens", "closes"]
    digest_stats = boundaries.groupBy("digest").agg(
        count("*"), bool_or("opens"), bool_or("closes")
    )
    digest_stats = materialize(digest_stats.toDF("digest", *stat_columns))
    first_occurrences = repeated_units.filter("NOT later AND NOT whole").join(
        shuffled(digest_stats), "digest"
    )
    docs_with_windows, windows = _join_spans(
        docs, first_occurrences, "digest", "start", "end", *stat_columns
    )
    context_udf = arrow_udf(config.flanks, _CONTEXT_SCHEMA)
    contexts = inline(context_udf(when(windows.isNotNull(), sanitize_text()), windows))

    num_salts = ceil(col("members") / PARTNERS_PER_SLICE)
    join_keys = ["digest", "slice"]
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_contexts = (
        docs_with_windows.select(contexts)
        .withColumn("slice", all_salts)
        .dropDuplicates(join_keys)
    )
    with_counts = join_groups(
        boundaries, digest_stats.select("digest", "members"), "digest"
    )
    salted_boundaries = with_counts.withColumn(
        "slice", pmod(xxhash64("doc_id", "start"), num_salts)
    )
    return salted_boundaries.join(
        shuffled(replicated_contexts.drop("members")), join_keys
    ).withColumns(
        {
            "before": when(col("opens"), col("before")),
            "after": when(col("closes"), col("after")),
        }
    )


def _find_boundary_windows(repeated_units: DataFrame) -> DataFrame:
    """Return the first (``opens``) and last (``closes``) window of each run of duplicate windows.

    The first window is extended to cover the whole run, so interior windows can be dropped.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    boundary_flags = {
        "opens": lag("end", default=-1).over(doc_window) < col("start"),
        "closes": coalesce(lead("start").over(doc_window) > col("end"), lit(True)),
    }
    boundaries = (
        repeated_units.filter("later AND NOT whole")
        .withColumns(boundary_flags)
        .filter("opens OR closes")
    )
    run_end = lead("end").over(doc_window.orderBy("start", "closes"))
    return boundaries.withColumn(
        "end", when(col("closes"), col("end")).otherwise(run_end)
    )


def _join_spans(
    docs: DataFrame, spans: DataFrame, *fields: str
) -> tuple[DataFrame, Column]:
    """Left-join spans to documents, returning the result and an array column of span ``fields``.

    The column is null for documents without spans. Every call partitions the documents the same
    way, so Spark reuses a single shuffle when their only columns are doc_id and text.
    """
    unique_prefix = "_" * max(map(len, docs.columns))
    doc_id_col, version_col, spans_col = (
        unique_prefix + name for name in (*_DOCUMENT_KEYS, "spans")
    )
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEYS).agg(collect_set(struct(*fields)))
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        F.hash("text") == col(version_col)
    )
    return docs.join(
        shuffled(spans_by_doc.toDF(doc_id_col, version_col, spans_col)),
        join_condition,
        "left",
    ), col(spans_col)


class _WindowContext:
    """Looks up the words surrounding any window in a single text."""

    def __init__(self, text: str) -> None:
        self._words = Words.of([text])
        self._hashes = self._words.hashes().astype(np.int32)

    def flanks(self, window: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the words before and after the window, nearest first."""
        start_word, end_word = self._words_of(window)
        return self._hashes[:start_word][::-1], self._hashes[end_word:]

    def widened(self, span: dict) -> tuple[int, int]:
        """Return a window's offsets, extended over adjacent words that match the given context."""
        (start_word, end_word), (before, after) = self._words_of(span), self.flanks(
            span
        )
        start_word = start_word - _common_prefix_length(span["before"], before)
        end_word = end_word + _common_prefix_length(span["after"], after)
        return self._words.span(0, start_word, end_word)

    def _words_of(self, window: dict) -> np.ndarray:
        offsets = self._words.origins[0] + np.array([window["start"], window["end"]])
        return self._words.starts.searchsorted(offsets)


def _common_prefix_length(
    reference_hashes: list[int] | None, hashes: np.ndarray
) -> int:
    return sum(takewhile(bool, map(operator.eq, reference_hashes or (), hashes)))


def _apply_per_row(
    kernel: Callable, return_type: pa.DataType, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    results = [
        pa.array(
            map(kernel, texts[chunk].to_pylist(), spans[chunk].to_pylist()), return_type
        )
        for chunk in chunk_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), 8 * BATCH_BYTES
        )
    ]
    return pa.chunked_array(results, return_type).combine_chunks()


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
    return _apply_per_row(
        _remove_spans,
        pa.struct({"text": texts.type, "removed": pa.list_(span_type)}),
        texts,
        cuts,
    )


def _remove_spans(
    text: str | None, cuts: list[dict] | None
) -> tuple[str | None, list[dict]]:
    """Extend ``cuts`` and merge overlaps, then return the remaining text and the removed spans."""
    if not cuts:
        return text, []
    spans = [(cut["start"], cut["end"], cut["whole"]) for cut in cuts]
    if boundary_cuts := [cut for cut in cuts if cut["before"] or cut["after"]]:
        context = _WindowContext(text)
        spans += [(*context.widened(cut), False) for cut in boundary_cuts]
    fragments, removed, cursor = [], [], 0
    for start, end, is_segment in sorted(spans):
        if start >= cursor:
            fragments.append(text[cursor:start])
            removed.append({"start": start, "kind": "unit"})
        cursor = removed[-1]["end"] = max(cursor, end)
        if not is_segment:
            removed[-1]["kind"] = "passage"
    return "".join([*fragments, text[cursor:]]), removed
