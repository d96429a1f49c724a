"""Helpers that pass rows to NumPy in size-bounded batches, on executors and on the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallycurve.functions.measures import total_or_zero
from tallycurve.llm.arrays import chunk_slices
from tallycurve.runtime import materialize

# A kernel returns one value per input text.
Kernel = Callable[[list[str]], Sequence]

# A kernel needs tens of bytes per character. At this batch size its arrays fit in the CPU cache.
BATCH_BYTES = 1 << 17


def sanitize_text(column: str = "text") -> Column:
    """Clean kernel input: null becomes empty and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_text_kernel(
    kernel: Kernel, return_type: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Apply ``kernel`` to the ``text`` column as an Arrow UDF with the SQL type ``return_type``.

    Each kernel call receives at most ``batch_bytes`` of text, or a single oversized text.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = chunk_slices(pc.binary_length(texts).to_numpy() + 64, batch_bytes)
        values = [
            pa.array(kernel(texts[batch].to_pylist()), arrow_type) for batch in batches
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    return arrow_udf(process_texts, spark_type)(sanitize_text())


def add_kernel_columns(
    docs: DataFrame, kernel: Kernel, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add the kernel's output tuple as the columns in ``schema``, e.g. ``"size long, score double"``.

    The ``inline`` generator keeps filters on these columns from running the kernel a second time.
    """
    fields = inline(array(apply_text_kernel(kernel, schema, batch_bytes)))
    return docs.drop(*DataType.fromDDL(schema).names).select("*", fields)


def collect_in_blocks(
    df: DataFrame, row_size: Column, block_size: int
) -> Iterator[pa.Table]:
    """Collect distinct rows to the driver in blocks with a total ``row_size`` near ``block_size``.

    Always yields at least one block, which may be empty.
    """
    df = df.distinct()
    n_blocks = max(
        1, math.ceil(df.agg(total_or_zero(row_size)).first()[0] / block_size)
    )
    source_df = materialize(df) if n_blocks > 1 else df
    for block_id in range(n_blocks):
        yield source_df.where(
            pmod(xxhash64(*df.columns), n_blocks) == block_id
        ).toArrow()
