"""Audit downloads of wide CSV feeds and diff each one against the previous download."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    size,
    when,
)

from tallycurve.model import PLACE_KEYS
from tallycurve.operators import ranking
from tallycurve.operators.joins import broadcast_if_small, null_safe_join
from tallycurve.operators.reshape import with_columns_evaluated_once
from tallycurve.runtime import materialize, repartition_across_cores
from tallycurve.sources.case_downloads import (
    ACCEPTED,
    pack_file_places,
    validate_files,
    validate_lines,
)

FEED_KEYS = ("publisher", "var_name")


def audit_case_files(downloads: DataFrame) -> DataFrame:
    """Report each download's validation status and, if accepted, its date range and line counts."""
    is_accepted = col("verdict") == ACCEPTED
    reason = col("reason")
    header_stats = {
        "date_columns": when(is_accepted, size("dates")),
        "first_date": array_min("dates"),
        "last_date": array_max("dates"),
    }
    is_valid_line = (col("line_no") > 1) & reason.isNull()
    return (
        validate_lines(
            validate_files(repartition_across_cores(downloads)).withColumns(
                header_stats
            )
        )
        .groupBy("file_id", "verdict", *header_stats)
        .agg(
            when(is_accepted, count_if(is_valid_line)).alias("good_lines"),
            when(is_accepted, count(reason)).alias("rejected_lines"),
        )
    )


def diff_case_pulls(downloads: DataFrame) -> DataFrame:
    """Return the cells added, changed or removed between consecutive accepted files of each feed.

    Files are paired by row number, so a publisher with many files does not cause skew, and are
    compared line by line. Cells are unpacked only after the last shuffle.
    """
    files = materialize(
        validate_files(repartition_across_cores(downloads)).filter(
            col("verdict") == ACCEPTED
        )
    )
    order = [*FEED_KEYS, "fetched_at", "file_id"]
    numbered = ranking.add_group_row_numbers(
        files.select(*order), ranking.ascending(*order)
    )
    file_pairs = broadcast_if_small(
        ranking.join_at_offset(
            numbered, numbered, FEED_KEYS, -1, {"previous_file_id": col("file_id")}
        )
        .filter(col("previous_file_id").isNotNull())
        .select("file_id", "previous_file_id")
    )
    places = pack_file_places(validate_lines(files))

    def build_join_side(side: str, file_column: str) -> DataFrame:
        renames = {
            "file_id": file_column,
            "dates": f"{side}_dates",
            "counts": f"{side}_counts",
        }
        return places.withColumnsRenamed(renames).join(file_pairs, file_column)

    def get_date_position(side: str) -> Column:
        return coalesce(
            array_position(f"{side}_dates", col("date")).cast("int"), lit(0)
        )

    join_keys = ["file_id", "previous_file_id", *PLACE_KEYS]
    lines = null_safe_join(
        build_join_side("new", "file_id"),
        build_join_side("old", "previous_file_id"),
        join_keys,
        "full",
    )
    cells = lines.withColumn("date", explode(_dates_to_compare()))
    old_count, new_count = (
        get(f"{side}_counts", col(side) - 1) for side in ("old", "new")
    )
    change_type = (
        when(col("old") == 0, "added")
        .when(col("new") == 0, "removed")
        .when(~old_count.eqNullSafe(new_count), "changed")
    )
    return (
        with_columns_evaluated_once(
            cells, old=get_date_position("old"), new=get_date_position("new")
        )
        .select(
            *join_keys,
            "date",
            change_type.alias("change"),
            old_count.alias("old_var"),
            new_count.alias("new_var"),
        )
        .filter(col("change").isNotNull())
    )


def _dates_to_compare() -> Column:
    """Return the dates on which a place's old and new lines may differ.

    Most updates are append-only, in which case the shared history does not need to be unpacked.
    """
    old_size = array_size("old_dates")
    same_dates, same_counts = (
        F.slice(f"new_{suffix}", 1, old_size) == col(f"old_{suffix}")
        for suffix in ("dates", "counts")
    )
    appended_dates = F.slice("new_dates", old_size + 1, array_size("new_dates"))
    all_dates = coalesce(
        array_union("new_dates", "old_dates"), "new_dates", "old_dates"
    )
    return when(same_dates & same_counts, appended_dates).otherwise(all_dates)
