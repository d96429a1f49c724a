"""Data quality checks for the test feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    when,
)

from tallycurve.functions.dates import day_trunc
from tallycurve.model import CONFIRMED, STATE_DAY_KEYS
from tallycurve.operators import filters
from tallycurve.operators.reshape import union_all
from tallycurve.operators.series import date_window
from tallycurve.plans.published.testing import (
    parse_feed_date,
    has_state,
    with_state_names,
)


def count_rule_violations(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the failing raw rows per state and violated rule. A row may violate several rules."""
    outcome_columns = ("positive", "negative", "pending")
    outcome_sum = sum(
        coalesce(name, lit(0)).cast("decimal(20)") for name in outcome_columns
    )
    total, row_count = col("total"), F.count("*")
    row_rules = {
        "missing_count": count_if(col("positive").isNull() | total.isNull()),
        "total_mismatch": count_if(total != outcome_sum),
        "checked_late": count_if(day_trunc(col("date_checked")) > parse_feed_date()),
        "bad_date": when(parse_feed_date().isNull(), row_count),
        "repeated_key": when(row_count > 1, row_count),
        "state_rows": row_count,
    }
    daily_counts = feed.groupBy(*STATE_DAY_KEYS).agg(
        *(count.alias(rule) for rule, count in row_rules.items())
    )
    state_counts = daily_counts.groupBy("state").agg(
        *(F.sum(rule).alias(rule) for rule in row_rules)
    )
    state_rules = {
        "no_state": when(~has_state(), col("state_rows")),
        "unknown_code": when(
            has_state() & col("full_state").isNull(), col("state_rows")
        ),
    }
    return (
        with_state_names(state_counts, codes)
        .withColumns(state_rules)
        .drop("full_state")
        .unpivot(["state", "state_rows"], None, "rule", "failing_rows")
        .filter(col("failing_rows") > 0)
        .select("state", "rule", "failing_rows", "state_rows")
    )


def reporting_gaps(tests: DataFrame) -> DataFrame:
    """Find each state's missing date ranges between its first row and the table's latest date."""
    gap_end = coalesce(date_sub(lead("date").over(date_window(["state"])), 1), "latest")
    return (
        tests.withColumn("latest", filters.latest_date(tests))
        .withColumn("gap_end", gap_end)
        .filter(col("gap_end") > col("date"))
        .select(
            "state",
            date_add("date", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "date").alias("missing_days"),
            col("total").alias("last_total"),
            (col("gap_end") == col("latest")).alias("dropped_out"),
        )
    )


def reconcile_cases_with_tests(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """Compare each state's confirmed cases with its positive tests on every date in either input.

    A union followed by one aggregation replaces two aggregations and a full outer join.
    """
    case_rows = filters.filter_metric(filters.filter_country(cases), CONFIRMED).select(
        "final_state", "date", col("var").alias("confirmed"), lit(True).alias("is_case")
    )
    test_rows = tests.withColumnRenamed("full_state", "final_state").select(
        "final_state", "date", "positive", "total", lit(False).alias("is_case")
    )
    found_in = (
        when(bool_and("is_case"), "cases")
        .when(bool_or("is_case"), "both")
        .otherwise("tests")
    )
    return (
        union_all([case_rows, test_rows])
        .filter(col("final_state").isNotNull())
        .groupBy("final_state", "date")
        .agg(
            *(F.sum(name).alias(name) for name in ("confirmed", "positive", "total")),
            (F.sum("confirmed") - F.sum("positive")).alias("difference"),
            found_in.alias("found_in"),
        )
    )
