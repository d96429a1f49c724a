"""Coverage of the feeds' state codes by the lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallycurve.functions.places import label_code
from tallycurve.functions.text import strip_text
from tallycurve.operators.filters import filter_country
from tallycurve.operators.reshape import union_all
from tallycurve.sources.state_codes import invert_mapping


def state_code_lookup(
    codes: DataFrame, places: DataFrame, tests: DataFrame
) -> DataFrame:
    """Return every known or referenced code with its name and its label and test row counts."""
    labels = filter_country(places).select("region").distinct()
    references = union_all(
        [
            labels.select(
                label_code(col("region")).alias("code"), lit(True).alias("label")
            ),
            tests.select(
                strip_text(col("state")).alias("code"), lit(True).alias("test_row")
            ),
        ]
    )
    count_exprs = (
        count(source).alias(f"{source}s") for source in ("label", "test_row")
    )
    usage_counts = (
        references.filter(col("code") != "").groupBy("code").agg(*count_exprs)
    )
    return invert_mapping(codes).join(usage_counts, "code", "full").fillna(0)
