"""Queries that run each operator with production settings on the full tables of a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet. The
classifiers train on all but one fold of the documents and flag that fold as ``held_out``, so their
accuracy can be computed from the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    transform,
)

from tallycurve.llm.decontamination import find_contamination
from tallycurve.llm.language import fit_language_model, identify_language
from tallycurve.llm.licenses import find_licenses, summarize_licenses
from tallycurve.llm.near_duplicates import cluster_near_duplicates
from tallycurve.llm.packing import pack_documents
from tallycurve.llm.prefix_forest import PrefixForest
from tallycurve.llm.quality import fit_quality_model, score_quality
from tallycurve.llm.repeats import remove_repeats
from tallycurve.llm.sampling import in_fold
from tallycurve.llm.secret_scan import (
    LEARNED_KIND,
    PATTERN_KINDS,
    find_secrets,
    fit_secret_model,
    label_tokens,
)
from tallycurve.llm.toxicity import fit_toxicity_model, score_toxicity
from tallycurve.runtime import repartition_across_cores
from tallycurve.sources.tables import table_path

TOKENIZER, END_ID = "word_bpe_49k.json", 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the data directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in the documents, allowing up to 20% of an item's words to differ."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a digest of the regex matches."""
    docs = _read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(docs, fit_secret_model(label_tokens(docs))).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_size(filter_spans(LEARNED_KIND)).cast("long").alias(f"n_{LEARNED_KIND}"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.select(
        "doc_id", "class_id", (clusters.doc_id == clusters.class_id).alias("keep")
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed spans."""

    def count_chars(spans: Column) -> Column:
        return aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )

    passages = F.filter("removed", lambda span: span.kind == "passage")
    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).withColumns(
        {
            "removed_chars": count_chars(col("removed")),
            "passage_chars": count_chars(passages),
        }
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest by cosine to each vec_id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PrefixForest.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing layout for 4096-token sequences that each match the corpus source mix."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), tokenizer_file(tokenizer_dir), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and its best-matching licence template."""
    docs = read_corpus_table(spark, data_dir)
    return summarize_licenses(docs, find_licenses(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, 0.5), "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality; scores >= 0.7 predict label 1."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(docs, model).select(*_prediction_columns(held_out, 0.7))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read_corpus_table(spark, data_dir), per_core=1)


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", col(column).alias("label"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
