"""Test license matching against a brute-force comparison of every passage with every template."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pytest

from tallycurve.llm.license_templates import standard_templates
from tallycurve.llm.licenses import find_licenses, summarize_licenses
from tests.helpers import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def dice(left: str, right: str) -> float:
    a, b = (
        Counter(zip(split_words(text), split_words(text)[1:])) for text in (left, right)
    )
    return 2 * (a & b).total() / (a.total() + b.total())


def get_license_text(name: str) -> str:
    return max((text for key, text in standard_templates() if key == name), key=len)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    templates = [
        (f"t{n:02}", " ".join(rng.choices("abc", k=n))) for n in range(2, 30, 3)
    ]
    texts = [" ".join(rng.choices("aabbccx", k=rng.randint(1, 50))) for _ in range(400)]
    best_matches = [
        min((-dice(text, template), name) for name, template in templates)
        for text in texts
    ]
    expected = {
        (i, name, -score)
        for i, (score, name) in enumerate(best_matches)
        if -score >= threshold
    }
    findings = find_licenses(documents(spark, texts), templates, threshold).collect()
    assert (
        {(row.doc_id, row.license, row.dice) for row in findings} == expected != set()
    )


def test_detects_notices_headers_and_full_licenses_without_python_udfs(spark):
    notice = "LICENCED UNDER cc by-nc 4.0!"
    header = textwrap.indent(get_license_text("Apache-2.0"), "# ", lambda _: True)
    texts = [
        f"🙂 {generate_text(20_000, 1)}\n{notice}\n{generate_text(50, 2)}\n{notice}",
        f"# Copyright 2020 Someone\n#\n{header}\n\n{generate_text(500, 3)}",
        "Copyright (c) 2021 Someone Else\n\n"
        + replace_words(get_license_text("MIT"), 5, 0),
        f"Copyright © 2019 A Firm. All rights reserved.\n\n{get_license_text('BSD-3-Clause')}",
        "This work is licensed under the Moon License",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    findings = find_licenses(docs.union(docs), threshold=0.8)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(findings)
    )
    assert [texts[0][r.start : r.end] for r in findings.collect() if r.doc_id == 0] == [
        notice
    ]

    rows = sorted(summarize_licenses(docs, findings).collect())
    expected = ["CC-BY-NC-4.0", "Apache-2.0", "MIT", "BSD-3-Clause"]
    assert [row.license for row in rows[:4]] == expected
    assert (
        0.9 < rows[2].dice < 1 and "LicenseRef-All-Rights-Reserved" in rows[3].licenses
    )
    assert [row[1:] for row in rows[4:]] == [(None, 0.0, [])] * (len(texts) - 4)


def test_detects_license_embedded_in_line_or_document(spark):
    before = generate_text(80, 1)
    after = generate_text(80, 2)
    cases = {
        "MIT": ("{}. {} {}", "Released under the MIT License."),
        "CC-BY-SA-4.0": ("{} | {} | {}", "Licensed under CC BY-SA 4.0"),
        "ISC": ("{}! {} {}", " ".join(get_license_text("ISC").split())),
        "BSD-3-Clause": ("{}\n{}\n{}", get_license_text("BSD-3-Clause")),
    }
    texts = [
        layout.format(before, license_text, after)
        for layout, license_text in cases.values()
    ]
    unlicensed_text = f"{before}. Of the. This is the use of it. The rights of all are reserved. {after}"
    findings = find_licenses(documents(spark, [*texts, unlicensed_text])).collect()
    assert {row.doc_id for row in findings} == set(range(len(texts)))
    exact_matches = {
        (r.license, texts[r.doc_id][r.start : r.end]) for r in findings if r.dice == 1
    }
    assert exact_matches >= {
        (name, license_text) for name, (_, license_text) in cases.items()
    }


def test_empty_template_list_returns_no_findings(spark):
    assert (
        find_licenses(documents(spark, ["All rights reserved.", None]), []).collect()
        == []
    )
