"""Entry points for forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycurve.model import CONFIRMED, PLACE_KEYS
from tallycurve.operators import forecast
from tallycurve.operators.packed import sum_series
from tallycurve.plans.forecasting import evaluation
from tallycurve.plans.published.cases import area_totals, sum_by_country
from tallycurve.plans.published.testing import deduplicate_state_days
from tallycurve.runtime import get_job_folder
from tallycurve.sources.tables import read_feeds, read_table, sink_parquet


def regularize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each state's test totals to the gap-free daily series that forecasting requires."""
    tests = deduplicate_state_days(read_table(spark, data_dir, "test_feed"))
    return forecast.regularize_daily(tests, ["state"], "total")


def forecast_fixed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days of confirmed cases per place, with fixed parameters for reproducibility."""
    series = read_feeds(spark, data_dir, CONFIRMED).series()
    return forecast.forecast_fixed_trend(series.select(*PLACE_KEYS, "dates", "counts"))


def forecast_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 14-day forecast with 99% prediction intervals for every area and metric."""
    folder = get_job_folder(spark, output_dir, "forecast")
    return sink_parquet(
        forecast.forecast_series(_load_area_totals(spark, data_dir)), folder
    )


def forecast_daily_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a forecast to each country's new confirmed cases, ignoring the incomplete last day."""
    feed = read_feeds(spark, data_dir, CONFIRMED)
    new_cases = sum_series(
        feed.series().dropna(subset="country"), ["country"], feed.length, changes=True
    )
    return forecast.extend_with_forecast(new_cases, "new_cases_t0", ignore_last=1)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the automatic forecast on each country's last week against a naive baseline."""
    feed = read_feeds(spark, data_dir, CONFIRMED)
    totals = sum_by_country(feed.series(), feed.length).drop("var_name")
    return evaluation.backtest(totals, as_of=feed.latest_date())


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest error and interval coverage of area forecasts, per metric and step."""
    feeds = read_feeds(spark, data_dir)
    totals = area_totals(feeds, read_table(spark, data_dir, "state_codes"))
    return evaluation.evaluate_accuracy(totals, ["var_name"], as_of=feeds.latest_date())


def forecast_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selected model's components, parameters, horizon and fit per area and metric."""
    return evaluation.build_model_report(_load_area_totals(spark, data_dir))


def _load_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_totals(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "state_codes")
    )
