"""Read and write folders of UTF-8 CSV files with headers, so that text round-trips exactly."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallycurve.functions.dates import COMPACT_DATE, parse_date
from tallycurve.model import TEXT, InputError
from tallycurve.operators.reshape import union_all
from tallycurve.runtime import step
from tallycurve.sources import files

TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Quotes are doubled and no other character is special. By default Spark escapes with backslashes,
# trims whitespace on write, and drops NUL characters from quoted fields.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A file with multiline fields is not splittable. This limit keeps the task that reads it small.
ROWS_PER_FILE = 2_000_000

# Tables small enough to open in a spreadsheet stay uncompressed. Larger ones are compressed.
PLAIN_ROWS = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def should_compress(rows: int) -> bool:
    """Return whether a table with this row count should be written compressed."""
    return rows > PLAIN_ROWS


def sink_csv(
    df: DataFrame, folder: str, ordered: bool = False, compress: bool = False
) -> None:
    """Overwrite ``folder`` with CSV files that have headers; nulls are written as empty fields.

    If ``ordered``, each partition becomes exactly one file, so that file names sort in row order.
    With ``compress`` the files are ``.csv.gz``, which every reader here handles transparently.
    """
    files.require_replaceable(df.sparkSession, folder)
    writer = df.write.options(
        **_DIALECT, **TIMESTAMP_OPTIONS, **files.SUCCESS_MARKER_OPTIONS
    )
    writer = writer.option("maxRecordsPerFile", 0 if ordered else ROWS_PER_FILE)
    if compress:
        writer = writer.options(**_GZIP)
    with step(df.sparkSession, f"Writing {folder}"):
        writer.csv(folder, mode="overwrite")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the raw header of a CSV file or folder; Spark's CSV reader would rename duplicates."""
    if not files.exists(spark, path):
        raise InputError(f"{path} does not exist")
    line = spark.read.text(path).first()
    if line is None:
        raise InputError(f"{path} has no header")
    return next(csv.reader([line.value.removeprefix("\ufeff")]), [])


def scan_text_csv(
    spark: SparkSession, path: str, header: Sequence[str], regular: bool = False
) -> DataFrame:
    """Read all fields as strings. A mismatched header or a wrong field count fails the job.

    Files are read line by line and, if uncompressed, split across tasks; they may mix line endings,
    and blank lines are skipped. A file with multiline quoted fields is instead read by one task
    and must use consistent line endings, which are normalized to line feeds within fields.

    Detecting multiline files takes an extra scan. Compressed files skip it if they are declared
    ``regular``, which holds for :func:`sink_csv` output with two or more columns.
    """
    names = [
        name if name and name.lower() not in map(str.lower, header[:i]) else f"_c{i}"
        for i, name in enumerate(header)
    ]
    # Spark compares each file's header with the column names, so it cannot check a renamed one.
    has_renamed_cols = names != list(header)
    if has_renamed_cols and not files.is_file(spark, path):
        raise InputError(
            f"The files in {path} need a header without blank or repeated names"
        )
    schema = StructType([StructField(name, TEXT) for name in names])
    options = {
        "enforceSchema": has_renamed_cols,
        "mode": "FAILFAST",
        "maxColumns": 2 * len(header),
    }
    num_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return union_all(
        spark.read.options(**_DIALECT, **options).csv(
            paths, schema, multiLine=is_multiline
        )
        for is_multiline, paths in files.group_files_by_layout(
            spark, path, num_quotes % 2 == 1, regular
        ).items()
    )


def scan_typed_csv(
    spark: SparkSession, path: str, schema: StructType, regular: bool = False
) -> DataFrame:
    """Read the columns of ``schema`` by header name, regardless of their order in the files.

    For ``regular``, see :func:`scan_text_csv`.
    """
    header = read_header(spark, path)
    missing_cols = [name for name in schema.names if name not in header]
    if missing_cols:
        raise InputError(f"{path} lacks the columns {missing_cols}")
    raw_df = scan_text_csv(spark, path, header, regular)
    return raw_df.select(
        *(cast_strict(col(f.name), f.dataType, f.name).alias(f.name) for f in schema)
    )


def cast_strict(text: Column, kind: DataType, field_name: str) -> Column:
    """Cast ``text`` to ``kind`` or fail, naming ``field_name``. ``5.0`` is a valid integer."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        iso_date = when(octet_length(text) == len("yyyy-MM-dd"), text.try_cast(kind))
        return coalesce(iso_date, parse_date(text, [COMPACT_DATE]))
    normalized = text
    if isinstance(kind, IntegralType):
        normalized = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(
            text
        )
    cast_error = raise_error(concat(lit(f"Not a valid {field_name}: "), text))
    return when(text.isNotNull(), coalesce(normalized.try_cast(kind), cast_error))
