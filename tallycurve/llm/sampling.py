"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    length,
    lit,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from tallycurve.llm.batches import sanitize_text
from tallycurve.operators.ranking import order_by_measure

MAX_CLASSES = 256


@dataclass(frozen=True)
class ClassSample:
    """The sampled ``texts`` of one class, and the number of labelled rows they were drawn from."""

    label: object
    texts: list[str]
    population: int


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def uniform_draw(*columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing ``columns``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def stratified_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, with an equal quota for each ``label``.

    Adds ``draw`` (the row's pseudo-random value), ``population`` (its class size) and ``classes``
    (the number of classes). Only the ``MAX_CLASSES`` most frequent non-null labels are included.
    Each class is downsampled before the shuffle, so the shuffle cost is independent of class size.
    """
    label_counts = df.filter(col("label").isNotNull()).groupBy("label").count()
    class_sizes = label_counts.orderBy(*order_by_measure("count", "label")).take(
        MAX_CLASSES
    )
    num_classes = max(1, len(class_sizes))
    quota = max_rows // num_classes
    size_by_label = create_map(*(lit(value) for row in class_sizes for value in row))
    population = try_element_at(size_by_label, "label") if class_sizes else lit(None)
    with_draws = df.withColumns(
        {
            "draw": uniform_draw(*df.columns),
            "population": population.cast("long"),
            "classes": lit(num_classes),
        }
    )
    downsampled = with_draws.filter(
        col("draw") * col("population") < 1.1 * quota + 20
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return downsampled.withColumn("n", row_number).filter(col("n") <= quota).drop("n")


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Join a :func:`stratified_sample` of ``labels`` (doc_id, label) to the documents' ``text``."""
    sampled_labels = stratified_sample(labels.select("doc_id", "label"), max_rows)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id").distinct()


def collect_examples(sample: DataFrame, max_chars: int) -> list[ClassSample]:
    """Collect a sample's untruncated texts by label, up to ``max_chars`` characters in total.

    Each class gets an equal share of the character budget and fills it in ``draw`` order.
    """
    class_budget = max_chars / col("classes")
    text_length = length("text")
    label_window = Window.partitionBy("label").orderBy("draw", "text")
    running_total = F.sum(text_length).over(
        label_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    within_budget = (
        sample.filter(text_length <= class_budget)
        .withColumn("fits", running_total <= class_budget)
        .filter("fits")
    )
    table = within_budget.select("label", "draw", "text", "population").toArrow()
    samples_by_label: dict[object, ClassSample] = {}
    for label, _, text, population in sorted(zip(*table.to_pydict().values())):
        samples_by_label.setdefault(
            label, ClassSample(label, [], population)
        ).texts.append(text)
    return list(samples_by_label.values())
