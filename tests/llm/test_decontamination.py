"""Tests that compare pigeonhole matching with a dynamic programming edit-distance reference."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycurve.llm import decontamination
from tallycurve.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    edit_distances,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def edit_distance_last_row(pattern, text, anywhere=True):
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 2))
)
def test_bit_parallel_edit_distances_match_reference(pattern, text):
    assert (
        list(edit_distances(pattern, text)) == edit_distance_last_row(pattern, text)[1:]
    )


@given(
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=4),
    st.lists(st.text("abc", max_size=40), min_size=1, max_size=4),
    st.sampled_from([0, 0.2, 0.5]),
)
def test_index_finds_all_matches(items, texts, max_edit_rate):
    assert_all_matches_found(items, texts, max_edit_rate)


@given(
    st.text("abcdefgh", min_size=5, max_size=8),
    st.lists(st.text("abcdefgh", min_size=6, max_size=7), min_size=20, max_size=24),
    st.lists(
        st.tuples(st.integers(0, 14), st.integers(0, 2), st.text("axy", max_size=2))
    ),
    st.sampled_from([0.2, 0.5]),
)
def test_index_finds_all_matches_when_items_share_prefix(
    prefix, suffixes, edits, max_edit_rate
):
    items = [prefix + suffix for suffix in suffixes]
    texts = [
        item[:pos] + inserted + item[pos + num_deleted :]
        for item, (pos, num_deleted, inserted) in zip(items, edits[:4])
    ]
    assert_all_matches_found(items, [prefix, *texts], max_edit_rate)


def test_prunes_candidates_that_only_share_common_phrase(monkeypatch):
    phrase = "which of the following is"
    checked_patterns = []
    items = [f"{phrase} {generate_text(19, seed)}" for seed in range(2_000)]
    index = PieceIndex(range(len(items)), items, 0.2)

    def spy_edit_distances(pattern, text):
        checked_patterns.append(pattern)
        return edit_distances(pattern, text)

    monkeypatch.setattr(decontamination, "edit_distances", spy_edit_distances)
    edited_words = items[7].split()
    edited_words[6::5] = [
        "wrong"
    ] * 4  # Leave the common phrase as the only intact piece.
    texts = [
        f"{generate_text(99, n)} {phrase} {generate_text(99, 2 * n)}"
        for n in range(5_000, 5_010)
    ]
    *clean_text_matches, (match,) = index.search([*texts, " ".join(edited_words)])
    assert (match[0], match[3]) == (7, 4) and not any(clean_text_matches)
    assert len(checked_patterns) < 20


def assert_all_matches_found(items, texts, max_edit_rate):
    index = PieceIndex(
        range(len(items)), [" ".join(item) for item in items], max_edit_rate
    )
    for text, matches in zip(texts, index.search([" ".join(text) for text in texts])):
        min_distances = {
            i: min(edit_distance_last_row(item, text)) for i, item in enumerate(items)
        }
        expected = {
            i: d
            for i, d in min_distances.items()
            if d <= len(items[i]) * max_edit_rate + 1e-9
        }
        assert {item_id: distance for item_id, _, _, distance, _ in matches} == expected
        for item_id, start, end, distance, _ in matches:
            matched_words = " ".join(text)[start:end].split()
            assert (
                edit_distance_last_row(items[item_id], matched_words, anywhere=False)[
                    -1
                ]
                == distance
            )


@pytest.mark.parametrize("block_chars", [1_000_000, 500])
def test_finds_contamination_regardless_of_block_size(spark, block_chars):
    short_item = generate_text(20, 1)
    long_item = generate_text(100, 2)
    benchmark_df = table(
        spark,
        [(1, short_item), (1, short_item), (2, long_item), (3, None), (4, "?!")],
        ITEMS_SCHEMA,
    )
    texts = [
        f"{generate_text(30_000, 3)} {short_item} and more",
        short_item.upper().replace(" ", ",\n"),
        replace_words(long_item, 20, 4),
        replace_words(long_item, 21, 5),
        *EDGE_CASE_TEXTS,
    ]
    matches_df = find_contamination(
        documents(spark, texts), benchmark_df, block_chars=block_chars
    )
    rows = sorted(matches_df.collect())
    assert [(r.doc_id, r.item_id, r.distance) for r in rows] == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 2, 20),
    ]
    assert texts[0][rows[0].start : rows[0].end] == short_item


def test_drop_contaminated_filters_rows_independently_and_preserves_columns(spark):
    item = generate_text(20, 1)
    rows = [
        (1, item),
        (1, "clean"),
        (None, item),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    clean_df = drop_contaminated(docs_df, table(spark, [(None, item)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.text or "" for row in clean_df.collect()) == [
        "",
        "clean",
        "twice",
        "twice",
    ]
    assert drop_contaminated(docs_df, table(spark, [], ITEMS_SCHEMA)).count() == len(
        rows
    )
