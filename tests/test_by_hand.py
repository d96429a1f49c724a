"""Test queries on a small synthetic dataset against hand-computed results, independent of SQL."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from tallycurve import catalog
from tests import datasets
from tests.helpers import sorted_rows


def march(day: int) -> date:
    return date(2020, 3, day)


def noon(day: int) -> datetime:
    return datetime(2020, 3, day, 12, tzinfo=UTC)


CONFIRMED = [
    ("Georgia", "US", 0.0, 0.0, 5, 6, 8, 12, 20),
    ("King, WA", "US", 0.0, 0.0, 1, 3, 3, 3, 3),
    ("Washington", "US", 0.0, 0.0, 2, 7, 7, 7, 8),
]
# March 8 is a Sunday.
TESTS = [("WA", 6, 10, 100), ("WA", 8, 20, 150), ("WA", 9, 50, 250), ("GA", 6, 1, 10)]
UPDATES = [
    ("Georgia", 30, 6),
    ("Washington", 9, 7),
    ("Georgia", 25, 8),
    ("Washington", None, 8),
]
DOWNLOADS = ["s,c,y,x,3/1/20\nA,US,,,1\nB,US,,,2", "s,c,y,x,3/1/20,3/2/20\nA,US,,,4,5"]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rows_by_table = {
        "state_codes": [("WA", "Washington"), ("GA", "Georgia")],
        "area_selections": [(1, "Georgia")],
        "test_feed": [
            (state, 20200300 + day, positive, *[None] * 4, total)
            for state, day, positive, total in TESTS
        ],
        "case_updates": [
            (n, label, "US", None, None, "conf", march(6), count, noon(day))
            for n, (label, count, day) in enumerate(UPDATES)
        ],
        "case_files": [
            (n, "office", "conf", noon(n), 200, body)
            for n, body in enumerate(DOWNLOADS, 1)
        ],
    }
    tables = {name: datasets.table(name, rows) for name, rows in rows_by_table.items()}
    for metric, feed_rows in (("conf", CONFIRMED), ("death", []), ("recovered", [])):
        tables[f"{metric}_feed"] = datasets.make_wide_table(
            [march(d) for d in range(1, 6)], feed_rows
        )
    data_dir = datasets.write(tables, tmp_path_factory.mktemp("by_hand"))
    return lambda name, condition="true": sorted_rows(
        catalog.queries()[name](spark, data_dir).filter(condition)
    )


def test_daily_leaderboards_track_rank_changes(run):
    assert run(
        "daily_leaderboards", "board = 'top_overall' AND date < '2020-03-03'"
    ) == [
        ("top_overall", march(1), 1, "Georgia", 5, None),
        ("top_overall", march(1), 2, "Washington", 3, None),
        ("top_overall", march(2), 1, "Washington", 10, 2),
        ("top_overall", march(2), 2, "Georgia", 6, 1),
    ]


def test_growth_streaks_detect_three_days_of_accelerating_growth(run):
    assert run("growth_streaks") == [
        ("US", "Georgia", march(3), march(5), 3, 2 + 4 + 8, True)
    ]


def test_totals_as_known_reflect_late_arrivals_corrections_and_retractions(run):
    assert run("totals_as_known") == [
        (march(as_of_day), "US", "conf", march(6), num_locations, total)
        for as_of_day, num_locations, total in [(6, 1, 30), (7, 2, 39), (8, 2, 25)]
    ]


def test_diff_case_pulls_reports_changed_added_and_removed_cells(run):
    assert run("diff_case_pulls") == [
        (2, 1, "A", "US", march(1), "changed", 1, 4),
        (2, 1, "A", "US", march(2), "added", None, 5),
        (2, 1, "B", "US", march(1), "removed", 2, None),
    ]


def test_filter_choices_include_unselected_areas(run):
    assert run("filter_choices") == [
        ("country", "US", True),
        ("final_state", "Georgia", True),
        ("final_state", "Washington", False),
        ("var_name", "conf", True),
    ]


def test_weekly_positivity_uses_weeks_ending_on_sunday(run):
    assert run("weekly_positivity") == [
        ("GA", march(2), None, None, None, 1 / 10),
        ("WA", march(2), 50, 10, 10 / 50, 20 / 150),
        ("WA", march(9), 100, 30, 30 / 100, 50 / 250),
    ]


def test_reporting_gaps_include_closed_and_ongoing_gaps(run):
    assert run("reporting_gaps") == [
        ("GA", march(7), march(9), 3, 10, True),
        ("WA", march(7), march(7), 1, 100, False),
    ]


def test_net_total_excludes_county_rows(run):
    assert run("net_trend", "date = '2020-03-05'") == [
        ("conf", march(5), 20 + 3 + 8, 20 + 8)
    ]


def test_run_on_drift_affects_only_first_two_days(run):
    carried_over = (1 - 20) + (2 - 3)
    assert run("run_on_drift") == [
        ("US", "conf", march(1), 0, 0, carried_over, 20 - 12),
        ("US", "conf", march(2), 8, 0, 8, carried_over),
    ]


def test_last_known_totals_forward_fill_missing_and_retracted_counts(run):
    expected_row = ("conf", "US", march(6), 3, 25 + 3 + 8, 2, 3 + 8)
    assert run("last_known_totals", "date > '2020-03-05'") == [expected_row]


def test_state_code_lookup_counts_code_usage(run):
    assert run("state_code_lookup") == [
        ("GA", "Georgia", 0, 1),
        ("WA", "Washington", 1, 3),
    ]
