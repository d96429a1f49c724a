"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue, and windows are filled by deficit round-robin. On its turn, a queue is
credited its share of the remaining capacity, emits as many whole tokens as its credit allows, and
carries the remainder to the next window. An exhausted queue's capacity goes to the other queues.

The number of tokens a queue has emitted before any window has a closed form. Each task can therefore
compute its exact starting deficits without waiting for earlier partitions, and the result matches a
single sequential pass over the corpus. Every window except the last is full.

Sources too small for a turn in every window go through a second round-robin, whose output forms one
shared queue in the first. Each such source tracks its own deficit and emits a quantum of tokens when
it has enough credit. These turns are ordered by a sort, so the number of sources is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    floor,
    lit,
    rpad,
    struct,
    try_element_at,
    when,
)

from tallycurve.functions.measures import total_or_zero
from tallycurve.llm.arrays import sizes_to_offsets, chunk_slices, enumerate_runs
from tallycurve.llm.sampling import uniform_draw
from tallycurve.llm.token_ids import as_binary, tokenize
from tallycurve.operators.joins import broadcast_if_small, null_safe_join, join_lookup
from tallycurve.runtime import materialize, scratch_folder

# Approximate tokens per queue segment (the "stretch" column). Each segment is packed by one task.
STRETCH_TOKENS = 1 << 20
# Untargeted sources allocated fewer tokens per window accumulate credit for turns of this size.
_MIN_QUANTUM = 32

_SHARE_BITS = 30
_PARTS_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "draw double, place long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class RoundRobin:
    """A schedule of queue names, sizes and shares of the remaining capacity, in turn order."""

    names: Sequence[str | None]
    sizes: Sequence[int]
    shares: Sequence[int]
    window: int

    @classmethod
    def of(
        cls, queues: Mapping[str | None, tuple[int, float]], window: int
    ) -> RoundRobin:
        """Build a schedule from a mapping of queue name to (token count, weight).

        Queues that are exhausted first are scheduled first, so their unused capacity always goes
        to a queue with tokens left. A zero-weight queue waits until the others are exhausted.
        """
        active = [
            (name, size, Fraction(weight))
            for name, (size, weight) in queues.items()
            if size
        ]
        active.sort(
            key=lambda q: (q[1] / q[2] if q[2] else math.inf, -q[1], repr(q[0]))
        )
        remaining_weight = sum(weight for _, _, weight in active)
        shares = []
        for _, _, weight in active:
            shares.append(
                math.ceil(
                    (weight / remaining_weight if remaining_weight else 1)
                    * (1 << _SHARE_BITS)
                )
            )
            remaining_weight -= weight
        return cls([q[0] for q in active], [q[1] for q in active], shares, window)

    def given(self, queue: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens emitted before each window by ``queue`` and by all preceding queues."""
        remaining = filled = np.minimum(windows * self.window, sum(self.sizes))
        for size, share in zip(self.sizes[: queue + 1], self.shares):
            high, low = np.divmod(remaining, 1 << _SHARE_BITS)
            emitted = np.minimum(high * share + (low * share >> _SHARE_BITS), size)
            remaining = remaining - emitted
        return emitted, filled - remaining - emitted

    def turns(self, queue: int, first: int, after: int) -> tuple[np.ndarray, ...]:
        """Find the turns that emit a queue's tokens in the range ``[first, after)``.

        Returns each turn's window, first token position and offset in the window. Uses bisection,
        so a small queue skips the windows in which it emits nothing.
        """
        windows = np.zeros(1, np.int64)
        span = 2 << (sum(self.sizes) // self.window).bit_length()
        while span := span // 2:
            edges = windows[:, None] + [0, span, 2 * span]
            emitted = np.clip(self.given(queue, edges)[0], first, after)
            windows = edges[:, :2][np.diff(emitted) > 0]
        turn_starts, preceding_tokens = self.given(queue, windows)
        return (
            windows,
            turn_starts,
            self.given(queue, windows + 1)[1] - preceding_tokens,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    targets: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split documents (doc_id, source, text) into token pieces and assign each to a sequence.

    A piece has doc_id, source, ``doc_tokens``, its ``start`` in the document, its ``length``, its
    ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers.
    Every token is in exactly one piece. Each source's documents are randomly ordered using ``seed``.

    ``targets`` sets a source's share of every window until it is exhausted. The other sources
    split the remainder in proportion to their size, so by default each window matches the corpus
    mixture. An untargeted source allocated fewer than 32 tokens per window meets its share over
    several windows, in turns of 32 tokens. Null is treated as a source. Duplicate rows are packed
    too, and an empty text produces only ``end_id``.
    """
    targets = dict(targets or {})
    if min(targets.values(), default=0) < 0 or sum(targets.values()) > 1 + 1e-9:
        raise ValueError("Targets must be shares that add up to 1 at most")
    rows = docs.select(col("doc_id").cast("long"), col("source").cast("string"), "text")
    rows = rows.withColumn("draw", uniform_draw(lit(seed), "doc_id", "text"))
    tokens = _materialize_tokens(tokenize(rows, tokenizer_file, end_id).drop("text"))
    source_sizes = materialize(
        tokens.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    )
    total = source_sizes.agg(total_or_zero("size")).first()[0]
    plan = RoundRobin.of(_plan_queues(source_sizes, total, targets, window), window)
    parts = _parts(tokens, source_sizes, plan, seed)
    return _assign_queue_positions(parts, plan).mapInArrow(
        partial(_split_into_pieces, plan), _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per sequence: sequence_id, unpadded ``length``, piece ``offsets`` and ``ids``.

    The ids are padded to ``window`` unless the length is already a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    token_ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    length = F.sum("length")
    padded_length = when(bit_count(length) == 1, length).otherwise(window).cast("int")
    return pieces.groupBy("sequence_id").agg(
        length.alias("length"),
        sorted_pieces["offset"].alias("offsets"),
        rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def _materialize_tokens(tokens: DataFrame) -> DataFrame:
    """Stage tokens as Parquet in the shared scratch folder, so counts can skip the ids column."""
    folder = scratch_folder(tokens.sparkSession, "tokens")
    tokens.write.parquet(folder, mode="append", compression="zstd")
    return tokens.sparkSession.read.schema(tokens.schema).parquet(folder)


def _plan_queues(
    source_sizes: DataFrame, total: int, targets: Mapping[str, float], window: int
) -> dict:
    """Return (token count, weight) for each queue.

    Small untargeted sources and the null source share the queue keyed by ``None``.
    """
    is_large = col("size") / max(total, 1) >= _MIN_QUANTUM / window
    has_own_queue = col("source").isNotNull() & (
        is_large | col("source").isin(list(targets))
    )
    sizes = dict(source_sizes.filter(has_own_queue).collect())
    sizes[None] = total - sum(sizes.values())
    untargeted_tokens = sum(size for name, size in sizes.items() if name not in targets)
    weight_per_token = Fraction(round(1 - sum(targets.values()), 9)) / max(
        untargeted_tokens, 1
    )
    return {
        name: (size, targets.get(name, size * weight_per_token))
        for name, size in sizes.items()
    }


def _parts(
    tokens: DataFrame, source_sizes: DataFrame, plan: RoundRobin, seed: int
) -> DataFrame:
    """Build queue entries: whole documents, or per-turn parts for sources that share a queue."""
    zero = lit(0).cast("long")
    whole_docs = tokens.withColumns(
        {"start": zero, "length": col("doc_tokens"), "place": zero}
    )
    queue_names = [name for name in plan.names if name is not None]
    has_own_queue = col("source").isNotNull() & col("source").isin(queue_names)
    if None not in plan.names or source_sizes.filter(~has_own_queue).count() < 2:
        return whole_docs
    shared_docs = join_lookup(
        whole_docs.filter(~has_own_queue),
        source_sizes.filter(~has_own_queue),
        ["source"],
        "inner",
    )
    positioned = _with_position(
        shared_docs, "source", ceil(col("size") / STRETCH_TOKENS)
    )
    with_phase = positioned.withColumn("phase", uniform_draw(lit(seed), "source"))
    return whole_docs.filter(has_own_queue).unionByName(
        _materialize_tokens(with_phase.mapInArrow(_split_by_quantum, _PARTS_SCHEMA))
    )


def _split_by_quantum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split documents at quantum boundaries and set ``draw`` to each part's scheduled time.

    A source accrues credit for all its tokens between time 0 and 1. Its ``phase`` is the fraction
    of a quantum it must accrue before emitting, which staggers sources of equal size.
    """
    for batch in batches:
        for docs in (
            batch[chunk] for chunk in chunk_slices(batch["length"].to_numpy(), 1 << 21)
        ):
            doc_starts, lengths, sizes, phases = (
                docs[name].to_numpy()
                for name in ("position", "length", "size", "phase")
            )
            doc_ends = doc_starts + lengths
            first_turns = doc_starts // _MIN_QUANTUM
            doc_idx, part_idx = enumerate_runs(
                (doc_ends - 1) // _MIN_QUANTUM - first_turns + 1
            )
            turn_starts = (first_turns[doc_idx] + part_idx) * _MIN_QUANTUM
            part_starts = np.maximum(turn_starts, doc_starts[doc_idx])
            bounds = sizes_to_offsets(
                np.minimum(turn_starts + _MIN_QUANTUM, doc_ends[doc_idx]) - part_starts
            )
            credit = turn_starts + phases[doc_idx] * np.minimum(
                sizes[doc_idx] - turn_starts, _MIN_QUANTUM
            )
            yield pa.record_batch(
                {
                    **{
                        name: docs[name].take(doc_idx)
                        for name in ("doc_id", "source", "doc_tokens")
                    },
                    "start": part_starts - doc_starts[doc_idx],
                    "length": np.diff(bounds),
                    "draw": credit / sizes[doc_idx],
                    "place": part_starts,
                    "ids": as_binary(_concat_token_ids(docs, bounds[-1]), bounds),
                }
            )


def _assign_queue_positions(parts: DataFrame, plan: RoundRobin) -> DataFrame:
    """Add each part's ``queue`` and the ``position`` of its first token in that queue."""

    def lookup_by_queue(values: Sequence[int]) -> Column:
        values_by_name = {name: value for name, value in zip(plan.names, values)}
        shared_value = lit(values_by_name.pop(None, 0))
        entries = [lit(item) for entry in values_by_name.items() for item in entry]
        source_value = (
            try_element_at(create_map(*entries), "source") if entries else shared_value
        )
        return coalesce(source_value, shared_value)

    segment_count = lookup_by_queue(
        [math.ceil(size / STRETCH_TOKENS) for size in plan.sizes]
    )
    queued = parts.withColumn("queue", lookup_by_queue(range(len(plan.names))))
    return _with_position(queued, "queue", segment_count)


def _with_position(
    parts: DataFrame, partition_col: str, segment_count: Column
) -> DataFrame:
    """Add the ``position`` of each part's first token within its ``partition_col`` group.

    Uses a two-level cumulative sum to avoid skew when one source holds most of the corpus.
    """
    parts = parts.withColumn("stretch", floor(col("draw") * segment_count))
    size = F.sum("length")
    keys = [partition_col, "stretch"]
    segment_offset = (
        F.sum(size).over(Window.partitionBy(partition_col).orderBy("stretch")) - size
    )
    segment_starts = broadcast_if_small(
        parts.groupBy(*keys).agg(segment_offset.alias("earlier"))
    )
    segment_window = Window.partitionBy(*keys).orderBy(
        "draw", "place", "doc_id", "source"
    )
    running_total = size.over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = col("earlier") + running_total - col("length")
    return null_safe_join(parts, segment_starts, keys).withColumn("position", position)


def _split_into_pieces(
    plan: RoundRobin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each contiguous run of parts in a queue into sequence pieces."""
    for batch in batches:
        sizes, position_deltas = batch["length"].to_numpy(), np.diff(batch["position"])
        breaks = (
            np.flatnonzero(
                (np.diff(batch["queue"]) != 0) | (position_deltas != sizes[:-1])
            )
            + 1
        )
        bounds = sorted(
            {
                0,
                *breaks.tolist(),
                *(chunk.stop for chunk in chunk_slices(sizes, 1 << 21)),
            }
        )
        for start, end in zip(bounds, bounds[1:]):
            yield _split_run(plan, batch[start:end])


def _split_run(plan: RoundRobin, docs: pa.RecordBatch) -> pa.RecordBatch:
    positions = docs["position"].to_numpy()
    start = positions[0]
    end = positions[-1] + docs["length"][-1].as_py()
    windows, turn_starts, offsets = plan.turns(docs["queue"][0].as_py(), start, end)
    piece_starts = np.union1d(positions, turn_starts[1:])
    doc_idx, turn_idx = (
        starts.searchsorted(piece_starts, "right") - 1
        for starts in (positions, turn_starts)
    )
    ids = _concat_token_ids(docs, end - start).astype("<u4")
    bounds = np.append(piece_starts, end) - start
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_idx)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": docs["start"].to_numpy()[doc_idx]
            + piece_starts
            - positions[doc_idx],
            "length": np.diff(bounds),
            "sequence_id": windows[turn_idx],
            "offset": offsets[turn_idx] + piece_starts - turn_starts[turn_idx],
            "ids": as_binary(ids, bounds),
        }
    )


def _concat_token_ids(parts: pa.RecordBatch, token_count: int) -> np.ndarray:
    id_bytes = b"".join(parts["ids"].to_pylist())
    return np.frombuffer(id_bytes, f"<u{len(id_bytes) // token_count}")
