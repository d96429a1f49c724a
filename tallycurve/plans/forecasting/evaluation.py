"""Backtesting, accuracy metrics and model selection reports for the automatic forecast."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lit,
    map_from_arrays,
    size,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from tallycurve.operators import filters, forecast
from tallycurve.operators.packed import key_columns, drop_null_counts
from tallycurve.operators.reshape import with_columns_evaluated_once

# Maximum MAE for a "good" or "ok" fit, as a multiple of the naive (previous-day) forecast's MAE.
GOOD_FIT_THRESHOLD = 0.4
OK_FIT_THRESHOLD = 0.8

# Cutoffs for the two most recent weekly forecasts whose full horizon has elapsed.
BACKTEST_DAYS_BACK = (forecast.HORIZON, forecast.HORIZON + forecast.DAYS_PER_WEEK)


def backtest(
    series: DataFrame, as_of: date | None = None, holdout_days: int = 7
) -> DataFrame:
    """Forecast each packed series' holdout period, alongside actuals and the last training count.

    The holdout period ends on the latest date across all series and is excluded from the fit.
    """
    return _forecast_from_cutoffs(series, as_of, [holdout_days], holdout_days).drop(
        "step"
    )


def evaluate_accuracy(
    series: DataFrame,
    by: Sequence[str],
    as_of: date | None = None,
    days_back: Sequence[int] = BACKTEST_DAYS_BACK,
) -> DataFrame:
    """Compute forecast accuracy for each ``by`` group and horizon ``step``.

    Every packed series is forecast from cutoffs ``days_back`` days before the latest date.
    ``coverage`` is the fraction of actuals within the prediction interval. ``relative_error`` is
    the MAE divided by that of the last-known-count baseline, so values below 1 beat the baseline.
    """
    error, baseline_error = (
        avg(F.abs(col(name).cast("double") - col("actual")))
        for name in ("estimate", "baseline")
    )
    return (
        _forecast_from_cutoffs(series, as_of, days_back, forecast.HORIZON)
        .filter(col("step") <= forecast.HORIZON)
        .groupBy(*by, "step")
        .agg(
            count("*").alias("forecasts"),
            avg(col("covered").cast("int")).alias("coverage"),
            error.alias("mean_error"),
            baseline_error.alias("baseline_error"),
            try_divide(error, baseline_error).alias("relative_error"),
        )
    )


def build_model_report(series: DataFrame, horizon: int = forecast.HORIZON) -> DataFrame:
    """Report the training data, selected model and fit quality of each forecastable packed series.

    ``alpha``, ``beta`` and ``gamma`` smooth the level, trend and seasonality, and ``phi`` damps the
    trend; each is null if the model lacks that component. ``mase`` is the one-day-ahead MAE divided
    by that of the naive (previous-day) forecast, so values below 1 beat the naive forecast.
    """
    daily, phi, gamma, mae = map(col, ("daily", "phi", "gamma", "mae"))
    n_errors = size(daily) - 2
    diffs = zip_with(
        F.slice(daily, 3, n_errors), F.slice(daily, 2, n_errors), lambda a, b: a - b
    )
    naive_error = (
        aggregate(diffs, lit(0.0), lambda acc, diff: acc + F.abs(diff)) / n_errors
    )
    quality = (
        when(mae <= GOOD_FIT_THRESHOLD * col("naive_error"), "good")
        .when(mae <= OK_FIT_THRESHOLD * col("naive_error"), "ok")
        .otherwise("poor")
    )
    fitted = forecast.fit_models(series).withColumn("naive_error", naive_error)
    return fitted.select(
        *key_columns(series),
        "first_date",
        "last_date",
        size("observed").alias("observed_days"),
        (size(daily) - size("observed")).alias("filled_days"),
        when(phi == 0, "none")
        .when(phi == 1, "linear")
        .otherwise("damped")
        .alias("trend"),
        when(gamma > 0, "weekly").otherwise("none").alias("season"),
        "alpha",
        when(phi > 0, col("beta")).alias("beta"),
        when(gamma > 0, gamma).alias("gamma"),
        when((phi > 0) & (phi < 1), phi).alias("phi"),
        lit(horizon).alias("horizon"),
        date_add("last_date", horizon).alias("forecast_until"),
        "rmse",
        mae,
        try_divide(mae, "naive_error").alias("mase"),
        "aicc",
        quality.alias("quality"),
    )


def _forecast_from_cutoffs(
    series: DataFrame, as_of: date | None, days_back: Sequence[int], test_size: int
) -> DataFrame:
    """Split each series ``days_back`` days before the latest date and forecast its next counts."""
    latest_date = filters.latest_date(
        series.select(array_max("dates").alias("date")), as_of
    )
    keys = key_columns(series)
    train_size = col("known")
    with_cutoffs = (
        drop_null_counts(series)
        .withColumn("days_back", explode(lit(list(days_back))))
        .withColumn("cutoff", date_sub(latest_date, "days_back"))
    )
    split = with_columns_evaluated_once(
        with_cutoffs, known=size(F.filter("dates", lambda day: day <= col("cutoff")))
    )
    test_dates, test_counts = (
        F.slice(name, train_size + 1, test_size) for name in ("dates", "counts")
    )
    training = split.filter(train_size < size("dates")).select(
        *keys,
        map_from_arrays(test_dates, test_counts).alias("outcomes"),
        array_max(test_dates).alias("until"),
        get("counts", train_size - 1).alias("baseline"),
        *(F.slice(name, 1, train_size).alias(name) for name in ("dates", "counts")),
    )
    actual = try_element_at("outcomes", col("date"))
    return (
        forecast.forecast_series(training, horizon=datediff("until", "last_date"))
        .filter(actual.isNotNull())
        .select(
            *keys,
            "step",
            "date",
            actual.alias("actual"),
            "baseline",
            "estimate",
            "lower",
            "upper",
            actual.between(col("lower"), col("upper")).alias("covered"),
        )
    )
