"""Test repeated text removal against sequential, set-based deduplication."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallycurve.llm import repeats
from tallycurve.llm.repeats import PARAGRAPH_SEPARATOR, UnitConfig, remove_repeats
from tallycurve.operators import joins
from tests.helpers import get_final_plan, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def drop_spans(text: str, spans: list) -> str:
    offsets = [
        0,
        *(offset for span in spans for offset in (span.start, span.end)),
        len(text),
    ]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def test_line_deduplication_matches_sequential_pass_across_batches(spark):
    rng = random.Random(0)
    lines = [
        generate_text(rng.randint(1, 9), seed, "bb").replace("ß", "é")
        for seed in range(60)
    ]
    transforms = (
        str,
        str.upper,
        lambda line: f"  {line}!\r",
        lambda line: "🙂 " + line,
    )
    texts = [
        "\n".join(rng.choice(transforms)(x) for x in rng.choices(lines, k=6))
        for _ in range(80)
    ]
    doc_counts = Counter(
        w for text in texts for w in {tuple(split_words(x)) for x in text.split("\n")}
    )
    seen = set()
    expected = dict.fromkeys(range(len(texts)), "")
    for doc_id, text in enumerate(texts):
        for line in text.splitlines(keepends=True):
            words = tuple(split_words(line))
            is_short_and_rare = len(words) < 5 and doc_counts[words] < 10
            expected[doc_id] += line if is_short_and_rare or words not in seen else ""
            seen.add(words)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        rows = remove_repeats(
            documents(spark, texts).repartition(3), UnitConfig(window=None)
        ).collect()
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(drop_spans(texts[row.doc_id], row.removed) == row.text for row in rows)


@pytest.mark.parametrize("broadcast_rows, batch_rows", [(100_000, 10_000), (0, 1)])
def test_deduplicates_short_lines_shared_by_many_documents(
    spark, monkeypatch, broadcast_rows, batch_rows
):
    bodies = [f"page {i}\n---\n" + "Yes.\nYes.\n" * (i < 9) for i in range(10)]
    footer = "Share\nAll rights reserved."
    docs = documents(spark, [body + footer for body in bodies])
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "PARTNERS_PER_SLICE", 5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = collect_by_id(remove_repeats(docs.union(docs).repartition(3)), "text")
    assert actual == dict(enumerate([bodies[0] + footer, *bodies[1:]]))


def test_deduplicates_all_short_lines_when_min_documents_is_one(spark):
    result = remove_repeats(
        documents(spark, ["a\nb\na\n", "b\nc"]), UnitConfig(min_documents=1)
    )
    assert collect_by_id(result, "text") == {0: "a\nb\n", 1: "c"}


def test_keeps_only_first_occurrence_of_inline_passage(spark):
    passages = [generate_text(47 + 3 * seed, seed) for seed in range(20)]
    texts = [
        f"{generate_text(40 + i, 100 + i)} {passages[i % 20].replace(' ', chr(10), i % 3)} {generate_text(9, -i)}"
        for i in range(60)
    ]
    for row in remove_repeats(documents(spark, texts)).collect():
        num_removed = len(split_words(texts[row.doc_id])) - len(split_words(row.text))
        passage_len = len(split_words(passages[row.doc_id % 20]))
        assert (
            num_removed == 0
            if row.doc_id < 20
            else passage_len <= num_removed <= passage_len + 2
        )
        assert drop_spans(texts[row.doc_id], row.removed) == row.text


@pytest.mark.parametrize("broadcast_rows, batch_rows", [(100_000, 10_000), (0, 3)])
def test_removed_spans_match_passage_boundaries(
    spark, monkeypatch, broadcast_rows, batch_rows
):
    def make_unique_text(doc_id: int, prefix: str, num_words: int) -> str:
        return "".join(f" {prefix}{doc_id}é{n} " for n in range(num_words))

    passages = [
        " ".join(split_words(generate_text(size, size))) for size in (47, 51, 64, 300)
    ]
    parts = [
        (
            make_unique_text(i, "l", i % 31),
            passages[i % 4],
            make_unique_text(i, "r", i % 7 * 5),
        )
        for i in range(90)
    ]
    texts = ["".join(doc_parts) for doc_parts in parts]
    repeated = make_unique_text(90, "x", 60).strip()
    texts.append(f"{repeated} between {repeated} end")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    for module in (joins, repeats):
        monkeypatch.setattr(module, "PARTNERS_PER_SLICE", 5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        removed = collect_by_id(
            remove_repeats(documents(spark, texts).repartition(3)), "removed"
        )
    assert removed.pop(90) == [(len(repeated) + 9, 2 * len(repeated) + 9, "passage")]
    assert removed == {
        i: [(len(left), len(left + passage), "passage")] * (i >= 4)
        for i, (left, passage, _) in enumerate(parts)
    }


def test_duplicate_rows_get_same_removals_and_reuse_text_shuffle(spark, tmp_path):
    passage = generate_text(60, 0)
    docs = documents(spark, [f"first {passage} one", f"second {passage} two"]).coalesce(
        1
    )
    docs.union(docs).union(docs).write.parquet(str(tmp_path / "docs"))
    result = remove_repeats(spark.read.parquet(str(tmp_path / "docs")))
    expected = [f"first {passage} one"] * 3 + ["second  two"] * 3
    assert sorted(row.text for row in result.collect()) == expected
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", get_final_plan(result))


def test_keeps_duplicate_paragraph_in_top_ranked_document(spark):
    shared = "one two three\nfour five six"
    rows = [
        (1, f"{shared}\n\nleft", None),
        (2, f"right\n \n{shared}", 2),
        (3, shared.title(), 1),
    ]
    docs = table(spark, rows, "doc_id long, text string, trust int")
    result = remove_repeats(docs, UnitConfig(PARAGRAPH_SEPARATOR), rank=col("trust"))
    assert collect_by_id(result, "text") == {
        1: "left",
        2: "right\n \n",
        3: shared.title(),
    }


def test_preserves_edge_case_and_duplicate_rows(spark):
    line = generate_text(8, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, line),
        (20, line),
        (21, line),
        (None, line),
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    result = remove_repeats(docs)
    assert set(result.columns) == {*docs.columns, "removed"}
    expected = [(doc_id, "" if doc_id == 21 else text) for doc_id, text in rows]
    actual = [(row.doc_id, row.text) for row in result.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
