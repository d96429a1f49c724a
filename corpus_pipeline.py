"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the input tables, and processes the
previous stage's output. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallycurve.llm.decontamination import drop_contaminated
from tallycurve.llm.language import fit_language_model, filter_by_language
from tallycurve.llm.near_duplicates import drop_near_duplicates
from tallycurve.llm.packing import pack_documents
from tallycurve.llm.queries import END_ID, read_corpus_table, tokenizer_file
from tallycurve.llm.secret_scan import fit_secret_model, label_tokens, redact_secrets
from tallycurve.runtime import get_job_folder, repartition_across_cores
from tallycurve.sources.tables import sink_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose main language is not among the training labels in ``lang``."""
    return filter_by_language(
        repartition_across_cores(docs, per_core=1), fit_language_model(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document and recompute ``n_chars`` if present."""
    redacted_df = redact_secrets(docs, fit_secret_model(label_tokens(docs)))
    updates = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return redacted_df.withColumns(updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into evenly mixed sequences and return the segments with their token ids."""
    return pack_documents(docs, tokenizer_file(), END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage writes Parquet for the next stage to read. Output goes to a directory named after
    the stage, under ``output_dir`` if given and otherwise under the cluster's shared directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = sink_parquet(
            stage(spark, docs, sf_dir), get_job_folder(spark, output_dir, name)
        )
    return docs
