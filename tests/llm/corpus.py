"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ung keit zu ver ü ß ach lich ei".split(),
    "cc": "ка ло ми ну ре сто жи вы да пе".split(),
}

# Null, empty and blank texts, texts without letters, CJK, control characters, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "123 456",
    "🙂 ... 🙂",
    "漢字とかな",
    "a\0b\r\nİß",
    "x" * 300_000,
]


def generate_text(num_words: int, seed: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    column_names = "id key score label start end rank size digest version cuts draw spans group ids a.b"
    return docs_df.selectExpr(
        "*", *(f"'clutter' AS `{name}`" for name in column_names.split())
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())
