"""Test the query entry points and the pipeline on a synthetic corpus and on empty tables."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallycurve.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEM = generate_text(25, 900)
LANGUAGES = ("aa", "cc")
CLEAN_TEXTS = [generate_text(120, seed, LANGUAGES[seed % 2]) for seed in range(40)]
# This is a fake password used only for testing.
TEXT_WITH_SECRET = (
    f"{generate_text(60, 901)} password=notarealone {generate_text(60, 902)}"
)
REJECTED_TEXTS = [
    CLEAN_TEXTS[2],
    replace_words(CLEAN_TEXTS[4], 1, 0),
    f"{generate_text(99, 903)} {ITEM}",
    *EDGE_CASE_TEXTS[:5],
]
TEXTS = [*CLEAN_TEXTS, TEXT_WITH_SECRET, *REJECTED_TEXTS]

PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.benchmark_contamination: "doc_id bigint, item_id bigint, start bigint, end bigint",
    queries.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.secret_scan: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint",
    queries.near_duplicates: "doc_id bigint, class_id bigint, keep boolean",
    queries.repeated_text: "doc_id bigint, text string",
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint",
    queries.license_scan: "doc_id bigint, license string, dice double",
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.quality_scores: PREDICTION_SCHEMA,
}


def write_tables(spark, data_dir: Path, texts: list) -> str:
    docs = [
        (
            i,
            text,
            LANGUAGES[i % 2] if i < len(CLEAN_TEXTS) else None,
            f"source{i % 3}",
            len(text or ""),
        )
        for i, text in enumerate(texts)
    ]
    tables = {
        "documents": (
            docs,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "benchmark": ([(0, ITEM)][: len(texts)], "item_id long, text string"),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "embeddings": ([], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        with_conflicting_columns(table(spark, rows, schema)).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("planted"), TEXTS)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("nothing"), [])


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema(spark, nothing, query):
    result = query(spark, nothing)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(EXPECTED_SCHEMAS[query])
    assert result.collect() == []


def test_pipeline_handles_empty_tables(spark, nothing):
    assert corpus_pipeline.run(spark, nothing).collect() == []


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, planted, tmp_path
):
    pieces = corpus_pipeline.run(spark, planted, str(tmp_path)).collect()
    stages = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.dtypes == queries.read_corpus_table(spark, planted).dtypes
        for stage in stages
    )
    stage_texts = [collect_by_id(stage, "text") for stage in stages]
    assert [texts.keys() - range(40) for texts in stage_texts[:3]] == [
        {40, 41, 42, 43},
        {40, 43},
        {40},
    ]
    redacted = TEXT_WITH_SECRET.replace("password=notarealone", "[REDACTED]")
    assert stage_texts[3] == dict(enumerate([*CLEAN_TEXTS, redacted]))
    assert collect_by_id(stages[3], "n_chars")[40] == len(redacted)

    encode = Tokenizer.from_file(queries.tokenizer_file()).encode
    ids = {
        i: np.array([*encode(text).ids, 2], "<u4") for i, text in stage_texts[3].items()
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )


def test_secret_scan_returns_spans_and_digest(spark, planted):
    rows = {row.doc_id: row for row in queries.secret_scan(spark, planted).collect()}
    start = TEXT_WITH_SECRET.index("password")
    assign_span = f"assign:{start}:{start + 20}"
    format_span = f"format:{start + 9}:{start + 20}"
    for doc_id, pattern_spans, spans in (
        (40, assign_span, f"{assign_span},{format_span}"),
        (44, "", ""),
    ):
        digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert rows[doc_id][1:6] == (int(bool(spans)), 0, 0, digest, spans)


@pytest.mark.parametrize(
    "query, source, label, answer, fold, folds",
    [
        (queries.language_id, "documents", "lang", "lang_pred", 0, 5),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0, 5),
        (queries.quality_scores, "labels", "quality", "predicted", 2, 4),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, query, source, label, answer, fold, folds
):
    labels = collect_by_id(queries.read_corpus_table(spark, sample_dir, source), label)
    rows = query(spark, sample_dir).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows
    )
    is_correct = [
        r[answer] == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.92
