"""Test that packing matches a sequential deficit round-robin and round-trips exactly."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallycurve.llm import packing, token_ids
from tallycurve.llm.packing import RoundRobin, assemble_sequences, pack_documents
from tallycurve.llm.queries import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, source string, text string"


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@given(
    st.lists(st.tuples(st.integers(1, 300), st.integers(0, 9)), min_size=1, max_size=6)
)
def test_closed_form_matches_sequential_deficit_round_robin(queues):
    plan = RoundRobin.of({str(i): queue for i, queue in enumerate(queues)}, window=16)
    remaining = list(plan.sizes)
    deficits = [0] * len(queues)
    turns = defaultdict(list)
    for window in range(-(-sum(plan.sizes) // 16)):
        available = capacity = min(16, sum(remaining))
        for queue, share in enumerate(plan.shares):
            deficits[queue] += available * share
            if allocated := min(deficits[queue] >> 30, remaining[queue]):
                turns[queue].append(
                    (window, plan.sizes[queue] - remaining[queue], capacity - available)
                )
            deficits[queue] -= allocated << 30
            remaining[queue] -= allocated
            available -= allocated
        assert available == 0
    assert not any(remaining)
    for queue, size in enumerate(plan.sizes):
        assert list(zip(*plan.turns(queue, 0, size))) == turns[queue]


def test_computes_last_turn_directly_for_trillions_of_tokens():
    plan = RoundRobin.of({"a": (3 << 44, 3), "b": (1 << 44, 1)}, window=4096)
    turns = plan.turns(1, (1 << 44) - 1, 1 << 44)
    assert list(zip(*turns)) == [((1 << 34) - 1, (1 << 44) - 1024, 3072)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = token_ids.Encoder(tokenizer.to_str(), end_id=2)
    edge_cases = [
        "",
        " ",
        "It 's ΟΔΟΣ e\u0301 \u0301a",
        "a\xa0b\x1cc\x0bd\x85",
        "x<|endoftext|>y 12",
    ]
    assert encoder.by_word == name.startswith("word")
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("asSÉßÿ×µ'.!-7 \n", k=20)) for _ in range(500)]
    for texts in (
        [generate_text(2000, 1, "bb"), *edge_cases, *random_texts],
        [""],
        ["..."],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packing_round_trips_documents_and_fills_sequences(spark, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(20_000, 0),
        *(generate_text(5 * n, n) for n in range(80)),
    ]
    sources = ["hot", "hot", "other", None]
    rows = [
        (i, sources[i % 4] if i % 9 else f"rare{i}", text)
        for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    baseline_pieces = sorted(
        pack_documents(docs, tokenizer_file(), 2, window=512).collect(), key=repr
    )
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 2000)
    packed = pack_documents(docs.repartition(3), tokenizer_file(), 2, window=512)
    pieces = sorted(packed.collect(), key=lambda piece: piece.start)
    assert sorted(pieces, key=repr) == baseline_pieces

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 0, 512).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        packed_ids = decode_token_ids(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ]
        assert piece.start == len(
            tokens_by_doc[piece.doc_id]
        ) and packed_ids == decode_token_ids(piece.ids)
        tokens_by_doc[piece.doc_id] += packed_ids
    encode = Tokenizer.from_file(tokenizer_file()).encode
    assert tokens_by_doc == {
        i: [*encode(text or "").ids, 2] for i, text in enumerate(texts)
    }
    assert [sequences[i].length for i in range(len(sequences) - 1)] == [512] * (
        len(sequences) - 1
    )
    assert {len(row.ids) for row in sequences.values()} == {4 * 512}


def test_windows_meet_target_shares_until_source_is_exhausted(spark):
    rows = [(i, "abc"[i % 3], generate_text(200, i)) for i in range(60)]
    targets = {"a": 0.6, "b": 0.1}
    pieces = pack_documents(
        table(spark, rows, DOCS_SCHEMA), tokenizer_file(), 2, 256, targets
    ).collect()
    running_counts = Counter()
    for window in range(
        max(piece.sequence_id for piece in pieces if piece.source == "a")
    ):
        for piece in pieces:
            running_counts[piece.source] += piece.length * (piece.sequence_id == window)
        for source, share in (targets | {"c": 0.3}).items():
            assert abs(running_counts[source] - share * 256 * (window + 1)) < 1.5
    assert window > 30


@pytest.mark.parametrize("hot_words", [0, 30_000])
def test_preserves_token_shares_across_many_small_sources(
    spark, monkeypatch, hot_words
):
    sources = [None, *(f"site{n}" for n in range(149))]
    rows = [
        (i, sources[i % 150], generate_text(50 + i % 7 * 20, i)) for i in range(300)
    ]
    rows.append((300, "hot", generate_text(hot_words, 300)))
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 300)
    pieces = pack_documents(
        table(spark, rows, DOCS_SCHEMA), tokenizer_file(), 2
    ).collect()
    sizes = Counter()
    running_counts = Counter()
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        sizes[piece.source] += piece.length
    shares = {source: size / sizes.total() for source, size in sizes.items()}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(running_counts.total(), 4096)
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
        running_counts[piece.source] += piece.length
        if (total := running_counts.total()) % 4096 == 0:
            assert (
                max(
                    abs(running_counts[name] - share * total)
                    for name, share in shares.items()
                )
                < 36
            )
    encode = Tokenizer.from_file(tokenizer_file()).encode
    assert tokens_by_doc == {i: [*encode(text).ids, 2] for i, _, text in rows}


def test_packs_duplicate_and_null_ids_without_padding_power_of_two_length(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, None, "a b"), (None, None, None)]
    pieces = pack_documents(table(spark, rows, DOCS_SCHEMA), tokenizer_file(), 2)
    (sequence,) = assemble_sequences(pieces, 0).collect()
    assert (
        sequence.length,
        len(sequence.offsets),
        len(decode_token_ids(sequence.ids)),
    ) == (8, 4, 8)
