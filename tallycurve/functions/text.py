"""String expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import get, regexp_replace, split, when


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null; whitespace-only strings are preserved."""
    return when(text != "", text)


def strip_text(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and no-break spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def split_token(text: Column, separator: str = ",", index: int = 1) -> Column:
    """Split ``text`` and return the token at the zero-based ``index``, or null if out of range."""
    return get(split(text, re.escape(separator)), index)
