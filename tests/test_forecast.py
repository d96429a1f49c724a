"""Tests for forecast invariants and accuracy on holdout data."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tallycurve import catalog
from tallycurve.kernels import smoothing
from tallycurve.model import METRICS
from tallycurve.operators import forecast
from tallycurve.plans.dashboards import queries as dashboards
from tallycurve.plans.forecasting import evaluation, queries
from tests.helpers import sorted_rows, run_sql

START = date(2020, 3, 1)
WEEKDAY_OFFSETS = [0, 40, 90, 20, -30, -70, -50]

# Noise-free curves that must be extrapolated exactly, as (function, observed days) pairs.
CURVES = {
    "constant": (lambda day: 7, range(20)),
    "zero": (lambda day: 0, range(5)),
    "five days": (lambda day: 3 + day, range(5)),
    "falling": (lambda day: 10 - 4 * day, range(30)),
    "huge and slow": (lambda day: 10**12 + day, range(14)),
    "with gaps": (lambda day: 100 + 3 * day, [2, 3, 10, 11, 40]),
    "weekly": (lambda day: 500 + 5 * day + WEEKDAY_OFFSETS[day % 7], range(31)),
}


def packed(spark, series):
    rows = [
        (name, [START + timedelta(day) for day in range(len(counts))], counts)
        for name, counts in series.items()
    ]
    return spark.createDataFrame(
        rows, "name string, dates array<date>, counts array<bigint>"
    )


def make_observed_curves_df(spark):
    series = {
        name: [curve(day) if day in observed_days else None for day in range(45)]
        for name, (curve, observed_days) in CURVES.items()
    }
    return packed(spark, series | {"too short": [1, 2, None, 3, 4], "nothing": []})


def make_noisy_curves(num_curves, num_days):
    rng = random.Random(0)
    return {
        str(n): [
            round((1_000 + n * day) * rng.gauss(1, 0.02)) for day in range(num_days)
        ]
        for n in range(num_curves)
    }


def assert_forecast_invariants(estimates, keys):
    widths_by_series = defaultdict(list)
    for row in estimates.orderBy("date").collect():
        assert math.isfinite(row.lower) and math.isfinite(row.upper)
        assert row.lower <= row.estimate <= row.upper
        widths_by_series[tuple(row[key] for key in keys)].append(row.upper - row.lower)
    assert widths_by_series
    assert all(
        a <= b for widths in widths_by_series.values() for a, b in pairwise(widths)
    )


def test_noise_free_curves_are_extrapolated_exactly(spark):
    rows = forecast.forecast_series(make_observed_curves_df(spark)).collect()
    assert len(rows) == 14 * len(CURVES)
    for row in rows:
        curve, observed_days = CURVES[row.name]
        day = observed_days[-1] + row.step
        assert row.date == START + timedelta(day)
        assert row.estimate == pytest.approx(curve(day), abs=0.001)
        daily_rate = abs(curve(7) - curve(0)) / 7 + 0.25
        noise_stddev = math.sqrt(daily_rate * sum(n * n for n in range(row.step + 1)))
        assert row.upper - row.lower == pytest.approx(
            2 * 2.5758 * noise_stddev, rel=0.001
        )
        assert row.lower >= 0 or row.name == "falling"


def test_model_report_identifies_generating_model(spark):
    report = {
        row.name: row
        for row in evaluation.build_model_report(
            make_observed_curves_df(spark)
        ).collect()
    }
    assert report.keys() == CURVES.keys()
    assert (report["constant"].trend, report["constant"].season) == ("none", "none")
    assert (report["falling"].trend, report["falling"].season) == ("linear", "none")
    assert (report["weekly"].trend, report["weekly"].season) == ("linear", "weekly")
    assert (report["with gaps"].observed_days, report["with gaps"].filled_days) == (
        5,
        34,
    )
    assert {row.quality for row in report.values()} == {"good"}


def test_reported_smoothing_parameters_reproduce_errors_and_forecast(spark):
    curves = make_noisy_curves(30, 13)
    series = packed(spark, curves)
    estimates = {
        row.name: row.estimate for row in forecast.forecast_series(series, 1).collect()
    }
    for model in evaluation.build_model_report(series).collect():
        y = curves[model.name]
        phi = {"none": 0, "linear": 1, "damped": model.phi}[model.trend]
        level, slope, errors = y[1], y[1] - y[0], []
        for value in y[2:]:
            errors.append(value - level - phi * slope)
            level += phi * slope + model.alpha * errors[-1]
            slope = phi * slope + (model.beta or 0) * errors[-1]
        naive_error = sum(abs(b - a) for a, b in pairwise(y[1:]))
        assert model.rmse == pytest.approx(math.hypot(*errors) / math.sqrt(len(errors)))
        assert model.mase == pytest.approx(sum(map(abs, errors)) / naive_error)
        assert estimates[model.name] == pytest.approx(level + phi * slope)


def test_forecast_is_independent_of_partitioning_and_row_order(spark):
    curves = make_noisy_curves(150, 30) | {"short": [1, 5, 4, 9, 12]}
    coalesced = forecast.forecast_series(packed(spark, curves).coalesce(1))
    repartitioned = forecast.forecast_series(
        packed(spark, dict(reversed(curves.items()))).repartition(7)
    )
    assert sorted_rows(coalesced) == sorted_rows(repartitioned)


def test_prediction_intervals_have_nominal_coverage_for_well_specified_model(spark):
    results = evaluation.backtest(packed(spark, make_noisy_curves(300, 70)))
    assert 0.97 <= results.agg(avg(col("covered").cast("int"))).first()[0] < 1


def test_prediction_intervals_match_student_t_quantiles(spark):
    t_quantiles = {3: 5.841, 5: 4.032, 10: 3.169, 30: 2.750, 10_000: 2.576}
    df = spark.createDataFrame([(days,) for days in t_quantiles], "days int")
    _, upper = forecast.forecast_bands(lit(0.0), lit(1.0), col("days"))
    assert dict(df.select("days", upper).collect()) == pytest.approx(
        t_quantiles, rel=0.01
    )


def test_leading_zeros_do_not_narrow_prediction_intervals():
    counts = [0, 0, 0, 1, 1, 3, 4, 4, 9, 11, 12, 19]
    unpadded, padded = (
        np.array([[0.0] * num_zeros + counts]) for num_zeros in (0, 200)
    )
    squared_errors = np.array([40.0])
    assert smoothing.error_scale(unpadded, squared_errors) == smoothing.error_scale(
        padded, squared_errors
    )


def test_holdout_counts_do_not_leak_into_fit(spark):
    curves = make_noisy_curves(5, 30)
    altered = {name: counts[:-7] + [0] * 7 for name, counts in curves.items()}
    columns = ["name", "date", "baseline", "estimate", "lower", "upper"]
    expected, actual = (
        evaluation.backtest(packed(spark, c)).select(columns) for c in (curves, altered)
    )
    assert sorted_rows(expected) == sorted_rows(actual) and expected.count() == 35


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    rows = queries.forecast_backtest(spark, sample_dir).collect()
    error = sum(abs(row.estimate - row.actual) for row in rows)
    assert error <= 0.5 * sum(abs(row.baseline - row.actual) for row in rows)
    assert sum(row.covered for row in rows) >= 0.97 * len(rows)


def test_interval_coverage_holds_for_every_metric_over_full_horizon(spark, sample_dir):
    rows = queries.forecast_accuracy(spark, sample_dir).collect()
    assert len(rows) == 14 * len(METRICS) and min(row.coverage for row in rows) >= 0.95


def test_accuracy_matches_separate_forecasts_of_truncated_series(spark):
    curves = make_noisy_curves(4, 40)
    curves["gaps"] = [
        None if day % 5 == 0 else count for day, count in enumerate(curves["3"])
    ]
    curves |= {
        "stops": curves["1"][:22],
        "starts late": [None] * 30 + curves["2"][:10],
        "none": [],
    }
    outcomes = defaultdict(list)
    for days_back in evaluation.BACKTEST_DAYS_BACK:
        truncated = {name: counts[: 40 - days_back] for name, counts in curves.items()}
        for row in forecast.forecast_series(packed(spark, truncated)).collect():
            actual = dict(enumerate(curves[row.name])).get((row.date - START).days)
            baseline = [count for count in truncated[row.name] if count is not None][-1]
            if actual is not None:
                covered = row.lower <= actual <= row.upper
                outcomes[row.step].append(
                    (covered, abs(row.estimate - actual), abs(baseline - actual))
                )

    report = sorted_rows(evaluation.evaluate_accuracy(packed(spark, curves), []))
    assert [row[:2] for row in report] == [
        (step, len(outcomes[step])) for step in range(1, 15)
    ]
    for step, _, *scores in report:
        coverage, error, baseline_error = np.mean(outcomes[step], axis=0)
        assert scores == pytest.approx(
            [coverage, error, baseline_error, error / baseline_error]
        )


def test_regularize_daily_can_exclude_last_day(spark):
    rows = [
        (START + timedelta(day), count) for day, count in [(0, 10), (2, 20), (3, 0)]
    ]
    daily = forecast.regularize_daily(
        spark.createDataFrame(rows, "date date, n long"), [], "n", 1
    )
    assert [row[1:] for row in sorted_rows(daily)] == [
        (10, False),
        (15, True),
        (20, False),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
class TestForecastQueries:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    @staticmethod
    def select(data_dir, query_name, statement):
        sql = f"WITH rows AS ({catalog.get_reference_sql(query_name)}) {statement}"
        return sorted_rows(run_sql(data_dir, sql))

    def test_forecasts_fourteen_steps_for_areas_with_at_least_five_days(
        self, spark, data_dir
    ):
        keys = ["var_name", "country", "final_state"]
        estimates = queries.forecast_series(spark, data_dir)
        assert_forecast_invariants(estimates, keys)
        last_dates = self.select(
            data_dir,
            "area_cells",
            f"SELECT {', '.join(keys)}, max(date) FROM rows WHERE var IS NOT NULL "
            "GROUP BY ALL HAVING count(DISTINCT date) >= 5",
        )
        assert sorted_rows(estimates.select(*keys, "step", "date")) == [
            (*key, step, last_date + timedelta(step))
            for *key, last_date in last_dates
            for step in range(1, 15)
        ]
        report = queries.forecast_model_report(spark, data_dir)
        assert sorted_rows(report.select(*keys, "last_date")) == last_dates

    def test_confirmed_trend_contains_actuals_and_two_week_forecast(
        self, spark, data_dir
    ):
        trend = dashboards.confirmed_trend(spark, data_dir)
        actuals = self.select(
            data_dir,
            "feed_cells",
            "SELECT date, sum(var)::BIGINT FROM rows "
            "WHERE country = 'US' AND var_name = 'conf' GROUP BY ALL",
        )
        self.assert_extends(trend, [], actuals)

    def test_daily_new_forecasts_exclude_last_day(self, spark, data_dir):
        actuals = self.select(
            data_dir,
            "feed_cells",
            "SELECT country, date, sum(new_cases_t0)::BIGINT FROM rows "
            "WHERE country IS NOT NULL AND var_name = 'conf' "
            "GROUP BY country, date QUALIFY date < max(date) OVER ()",
        )
        self.assert_extends(
            queries.forecast_daily_new(spark, data_dir), ["country"], actuals
        )
        us_actuals = [row[1:] for row in actuals if row[0] == "US"]
        self.assert_extends(
            dashboards.confirmed_daily_new_forecast(spark, data_dir), [], us_actuals
        )

    def test_backtest_covers_last_week_per_country(self, spark, data_dir):
        results = queries.forecast_backtest(spark, data_dir)
        assert_forecast_invariants(results, ["country"])
        assert results.filter("covered != (actual BETWEEN lower AND upper)").isEmpty()
        assert sorted_rows(
            results.select("country", "date", "actual", "baseline")
        ) == self.select(
            data_dir,
            "days_since",
            "SELECT country, date, var, "
            "arg_max(var, date) FILTER (NOT held_out) OVER (PARTITION BY country) "
            "FROM (SELECT *, date > max(date) OVER () - 7 AS held_out "
            "FROM rows WHERE var_name = 'conf') QUALIFY held_out",
        )

    def test_accuracy_covers_every_metric_and_step(self, spark, data_dir):
        report = queries.forecast_accuracy(spark, data_dir).filter(
            "coverage BETWEEN 0 AND 1"
        )
        assert sorted_rows(report.select("var_name", "step")) == list(
            product(METRICS, range(1, 15))
        )

    @staticmethod
    def assert_extends(series, keys, actuals):
        observed = series.filter("indicator = 'Actual'").drop("indicator")
        assert sorted_rows(observed) == [(*row, None, None, None) for row in actuals]
        estimates = series.filter("indicator = 'Estimate'").drop("indicator")
        assert_forecast_invariants(estimates, keys)
        last_dates = {
            tuple(key): day for *key, day, count in actuals if count is not None
        }
        assert [row[:-3] for row in sorted_rows(estimates)] == [
            (*key, last_date + timedelta(step), None)
            for key, last_date in last_dates.items()
            for step in range(1, 15)
        ]
