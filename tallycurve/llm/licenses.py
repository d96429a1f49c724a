"""Licence detection by Dice coefficient over word bigrams, using only Spark SQL functions.

Candidate passages are every sentence, line and paragraph, the whole text, and each run of sentences
that use the template vocabulary. This also detects licences embedded in a line or page. Each
passage is normalised to lower-case words, with copyright statements removed, and compared with the
templates as a bag of bigrams.

Bags of sizes ``a`` and ``b`` can reach a coefficient ``t`` only if each contains at least
``t / (2 - t)`` times as many bigrams as the other, and shares that many with it. This bound allows
two lossless pruning steps: most passages share too few words or bigrams with the templates and are
filtered out during the scan; the rest are joined only to templates of a compatible size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_size,
    array_sort,
    array_union,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    instr,
    length,
    lit,
    log2,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallycurve.llm.batches import sanitize_text
from tallycurve.llm.license_templates import standard_templates

# Templates are embedded in the query plan and broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 4_000_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Matches "Copyright (c) 2020 Some Holder.", up to the end of the sentence or line.
_COPYRIGHT_PATTERN = (
    r"(?:copyright|©)[ (c)©]{0,8}\d{4}[^.\n]{0,100}?(?=\.|\n|all rights|$)"
)
# Lines without a letter or digit, such as blank comment lines, separate paragraphs.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
# Matches a sentence and trailing whitespace. A newline or "|" (as in page footers) also ends it.
_SENTENCE_PATTERN = r"(?:[^.!?|\n]++|[.!?](?!\s))*+[.!?|]?+\s*+"
_SENTENCE_TRIM_CHARS = " \t\r\n|"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Find passages similar to a (licence, text) template.

    Returns doc_id, start, end, license and dice. Each passage is assigned its best template if the
    score reaches ``threshold``; ties go to the licence that sorts first. A passage repeated within
    a text is reported once, at its first occurrence. Texts with fewer than two words produce no
    rows, and duplicate rows count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_ratio = threshold / (2 - threshold) - 1e-9
    templates = standard_templates() if templates is None else templates
    template_df = _build_template_table(docs.sparkSession, templates)
    vocab_aggs = (
        array_distinct(flatten(collect_list(name))) for name in ("words", "bigrams")
    )
    words, bigrams = template_df.agg(*vocab_aggs).first()

    template_size = array_size("bigrams")
    passage_size = array_size("own")
    buckets = sequence(
        _size_bucket(template_size * min_ratio), _size_bucket(template_size / min_ratio)
    )
    bucketed_templates = broadcast(
        template_df.select("license", "bigrams", explode(buckets).alias("band"))
    )
    size_matches = (_size_bucket(passage_size) == col("band")) & passage_size.between(
        template_size * min_ratio, template_size / min_ratio
    )
    dice = (
        2
        * array_size(array_intersect("own", "bigrams"))
        / (passage_size + template_size)
    )
    best_match = F.min(struct((-dice).alias("worse"), "license"))
    return (
        _find_candidate_passages(docs, words, bigrams, min_ratio)
        .join(bucketed_templates, size_matches & (dice >= threshold))
        .groupBy("doc_id", "start", "end")
        .agg(
            best_match["license"].alias("license"), (-best_match["worse"]).alias("dice")
        )
    )


def summarize_licenses(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return doc_id, the best ``license``, its ``dice`` and all ``licenses`` for each ``docs`` row.

    Rows with no findings or a null doc_id get null, 0 and an empty array, respectively. Ties are
    broken by licence name.
    """
    best_license = min_by("license", struct(-col("dice"), "license"))
    summary = findings.groupBy("doc_id").agg(
        best_license.alias("license"),
        F.max("dice").alias("dice"),
        array_sort(collect_set("license")).alias("licenses"),
    )
    defaults = {"dice": lit(0.0), "licenses": array().cast("array<string>")}
    joined = docs.select("doc_id").join(summary, "doc_id", "left")
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates hold more than {MAX_TEMPLATE_CHARS} characters"
        )
    names, texts = (
        lit([pair[i] for pair in templates]).cast("array<string>") for i in (0, 1)
    )
    df = spark.range(1, numPartitions=1).select(inline(arrays_zip(names, texts)))
    df = df.toDF("license", "text").select(
        "license", _words(col("text")).alias("words")
    )
    return df.filter(array_size("words") > 1).withColumn(
        "bigrams", _bigrams(col("words"))
    )


def _find_candidate_passages(
    docs: DataFrame, words: list[str], bigrams: list[str], min_ratio: float
) -> DataFrame:
    """Return passages with enough template ``bigrams``; column ``own`` holds their own bigrams."""
    text = col("text")

    def make_overlap_filter(vocab: list[str]) -> Callable[[Column], Column]:
        return lambda terms: F.size(
            F.filter(terms, lambda x: x.isin(vocab))
        ) >= min_ratio * F.size(terms)

    def has_word_overlap(passage: Column) -> Column:
        return _let(_words(passage), make_overlap_filter(words))

    def with_bigrams(passage: Column) -> Column:
        return struct(
            passage.alias("passage"), _let(_words(passage), _bigrams).alias("own")
        )

    def has_bigram_overlap(candidate: Column) -> Column:
        return (F.size(candidate["own"]) > 0) & make_overlap_filter(bigrams)(
            candidate["own"]
        )

    def with_offsets(candidate: Column) -> Column:
        start = instr(text, candidate["passage"]).cast("long") - 1
        end = start + length(candidate["passage"])
        return struct(
            start.alias("start"), end.alias("end"), candidate["own"].alias("own")
        )

    blocks = concat(
        split(text, "\n"), split(text, _PARAGRAPH_BREAK_PATTERN), array(text)
    )
    passages = array_union(
        F.filter(array_distinct(blocks), has_word_overlap),
        _sentence_spans(text, has_word_overlap),
    )
    candidates = F.filter(transform(passages, with_bigrams), has_bigram_overlap)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.select("doc_id", inline(transform(candidates, with_offsets)))


def _sentence_spans(text: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the sentences matching ``predicate``, both individually and as consecutive runs."""
    sentences = regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)

    def add_consecutive_runs(masked: Column) -> Column:
        return array_union(
            array_compact(masked), split(array_join(masked, "", "\0"), "\0")
        )

    runs = _let(
        transform(sentences, lambda x: when(predicate(x), x)), add_consecutive_runs
    )
    return transform(runs, lambda run: btrim(run, lit(_SENTENCE_TRIM_CHARS)))


def _words(text: Column) -> Column:
    lower = F.lower(text)
    has_copyright = (
        text.contains("opyright") | text.contains("OPYRIGHT") | text.contains("©")
    )
    cleaned = when(
        has_copyright, regexp_replace(lower, _COPYRIGHT_PATTERN, " ")
    ).otherwise(lower)
    return regexp_extract_all(
        replace(cleaned, lit("licenc"), lit("licens")), lit(_WORD_PATTERN), 0
    )


def _bigrams(words: Column) -> Column:
    """Encode the bag of bigrams as a set by appending an occurrence index to each bigram."""

    def add_occurrence_index(pairs: Column) -> Column:
        return transform(
            pairs,
            lambda pair, i: concat_ws(" ", pair, i + 1 - array_position(pairs, pair)),
        )

    num_bigrams = greatest(array_size(words) - 1, lit(0))
    left_words, right_words = (F.slice(words, start, num_bigrams) for start in (1, 2))
    pairs = zip_with(
        left_words, right_words, lambda left, right: concat_ws(" ", left, right)
    )
    return _let(sort_array(pairs), add_occurrence_index)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _size_bucket(size: Column) -> Column:
    return floor(2 * log2(size))
