"""Forecasting for any number of packed series.

Each series is fitted independently within its current partition, so the work is evenly distributed
and no result depends on other series. Interpolation, projection and prediction intervals are Spark
expressions; only the search for the best smoothing parameters runs in NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_min,
    arrow_udf,
    coalesce,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    hypot,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tallycurve.kernels import smoothing
from tallycurve.kernels.smoothing import FIT_FIELDS, DAYS_PER_WEEK
from tallycurve.operators.packed import (
    key_columns,
    pack_series,
    unpack_series,
    drop_last_dates,
    drop_null_counts,
)
from tallycurve.operators.reshape import with_columns_evaluated_once, union_all
from tallycurve.runtime import materialize

HORIZON = 14
CONFIDENCE = 0.99
MIN_OBSERVED_DAYS = 5

# Baseline rate of new cases per day, so that even a constant series has nonzero variance.
_QUIET_RATE = 0.25

ACTUAL = "Actual"
ESTIMATE = "Estimate"


def regularize(series_df: DataFrame, min_observed: int = 1) -> DataFrame:
    """Replace ``dates`` and ``counts`` with ``daily`` values from ``first_date`` to ``last_date``.

    The range spans the ``observed`` dates, those with a non-null count. Missing days in between
    are linearly interpolated. Series with fewer than ``min_observed`` counts are dropped.
    """
    observed_df = drop_null_counts(series_df).filter(size("dates") >= min_observed)
    dates, counts = col("dates"), col("counts")
    first_date = element_at(dates, 1)
    last_date = element_at(dates, -1)

    def interpolate_gap(count: Column, index: Column) -> Column:
        gap = coalesce(datediff(dates[index], get(dates, index - 1)), lit(1))
        delta = count - coalesce(get(counts, index - 1), count)
        return transform(
            sequence(gap - 1, lit(0)), lambda lag: count - delta * lag / gap
        )

    is_complete = datediff(last_date, first_date) + 1 == size(dates)
    interpolated = flatten(transform(counts, interpolate_gap))
    daily = when(is_complete, counts.cast("array<double>")).otherwise(interpolated)
    return with_columns_evaluated_once(observed_df, daily=daily).select(
        *key_columns(series_df),
        dates.alias("observed"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        "daily",
    )


def regularize_daily(
    df: DataFrame, keys: Sequence[str], column: str, ignore_last: int = 0
) -> DataFrame:
    """Resample ``column``, given one row per key and date, to daily frequency.

    Missing days are interpolated and flagged as ``filled``.
    """
    series_df = regularize(drop_last_dates(pack_series(df, keys, column), ignore_last))
    daily_df = series_df.select("*", posexplode("daily").alias("__day", column))
    day = date_add("first_date", "__day")
    return daily_df.select(
        *keys,
        day.alias("date"),
        column,
        (~array_contains("observed", day)).alias("filled"),
    )


def fit_models(series_df: DataFrame) -> DataFrame:
    """Return fitted parameters, final state and errors for each series with enough observations."""
    fitted_df = regularize(series_df, MIN_OBSERVED_DAYS).withColumn(
        "__fit", arrow_udf(smoothing.fit_all, "array<double>")("daily")
    )
    fit_columns = {name: col("__fit")[index] for index, name in enumerate(FIT_FIELDS)}
    fit_columns["season"] = F.slice("__fit", len(FIT_FIELDS) + 1, DAYS_PER_WEEK)
    return fitted_df.withColumns(fit_columns).drop("__fit")


def forecast_series(
    series_df: DataFrame,
    horizon: int | Column = HORIZON,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Forecast an ``estimate`` and bounds for each ``step`` after a series' last observed day.

    The variance grows with the step as in Hyndman, Koehler, Ord and Snyder (2005), "Prediction
    intervals for exponential smoothing using two new classes of state space models". Errors grow
    with the counts, so they are measured relative to the series' peak and scaled with the
    forecast; intervals based on the unscaled mean error would be far too narrow.

    Small counts also fluctuate randomly, and each new case can cause more, so the variance of a
    critical branching process is added. For a non-negative series, an interval that would extend
    below zero is shifted up, because its errors are right-skewed.
    """
    alpha, beta, phi, gamma = map(col, ("alpha", "beta", "phi", "gamma"))
    level, step = col("level"), col("step")

    def sum_damping_factors(days: Column) -> Column:
        return when(phi == 1, days).otherwise(phi * (1 - F.pow(phi, days)) / (1 - phi))

    def add_variance_term(acc: Column, lag: Column) -> Column:
        weight = (
            alpha
            + beta * sum_damping_factors(lag)
            + when(lag % DAYS_PER_WEEK == 0, gamma).otherwise(0.0)
        )
        return acc + when(lag == 0, 1.0).otherwise(weight * weight)

    trend = level + sum_damping_factors(step) * col("slope")
    estimate = trend + col("season")[(step - 1) % DAYS_PER_WEEK]
    error = col("relative_error") * greatest("peak", F.abs(level), F.abs(trend))
    variance = aggregate(sequence(lit(0), step - 1), lit(0.0), add_variance_term)
    steps_df = fit_models(series_df).withColumn(
        "step", explode(sequence(lit(1), lit(horizon)))
    )
    branching_variance = (
        (F.abs("slope") + _QUIET_RATE) * step * (step + 1) * (2 * step + 1) / 6
    )
    floor = when(array_min("daily") >= 0, least(estimate, lit(0.0)))
    interval_inputs = estimate, col("standard_error"), col("effective_days")
    return steps_df.withColumn("standard_error", error * sqrt(variance)).select(
        *key_columns(series_df),
        step,
        date_add("last_date", step).alias("date"),
        estimate.alias("estimate"),
        *forecast_bands(*interval_inputs, confidence, branching_variance, floor),
    )


def forecast_bands(
    estimate: Column,
    standard_error: Column,
    degrees_of_freedom: Column,
    confidence: float = CONFIDENCE,
    known_variance: Column | float = 0.0,
    floor: Column | None = None,
) -> tuple[Column, Column]:
    """Return the ``lower`` and ``upper`` bounds of the prediction interval.

    ``degrees_of_freedom`` is the number of days used to estimate the standard error; fewer days
    make it less certain and widen the interval. An interval that would extend below ``floor`` is
    shifted up to start there, preserving its width.
    """
    known_margin = _z_score(confidence) * sqrt(lit(known_variance))
    margin = hypot(
        _t_score(confidence, degrees_of_freedom) * standard_error, known_margin
    )
    lower = greatest(estimate - margin, lit(floor))
    return lower.alias("lower"), (lower + 2 * margin).alias("upper")


def forecast_indicator(actual_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Union actuals and forecasts, with an ``indicator`` column that distinguishes them."""
    dfs_by_label = {ACTUAL: actual_df, ESTIMATE: forecast_df}
    return union_all(
        df.withColumn("indicator", lit(label)) for label, df in dfs_by_label.items()
    )


def extend_with_forecast(
    series_df: DataFrame, column: str, ignore_last: int = 0
) -> DataFrame:
    """Return each series' counts, in ``column``, as Actual rows and its forecast as Estimate rows.

    The last ``ignore_last`` dates of each series are excluded from both the actuals and the fit.
    """
    keys = key_columns(series_df)
    series_df = materialize(drop_last_dates(series_df, ignore_last))
    actual_df = unpack_series(series_df).select(*keys, "date", col("var").alias(column))
    return forecast_indicator(actual_df, forecast_series(series_df)).select(
        *keys, "indicator", "date", column, "estimate", "lower", "upper"
    )


def forecast_fixed_trend(
    series_df: DataFrame,
    alpha: float = 0.5,
    beta: float = 0.2,
    horizon: int = HORIZON,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Forecast an ``estimate`` and interval ``margin`` per step with Holt's linear trend method.

    The smoothing parameters are fixed, so results are easy to reproduce and the job runs entirely
    in the JVM.
    """
    daily = col("daily")

    def make_state(level: Column, slope: Column, sse: Column) -> Column:
        return struct(level.alias("level"), slope.alias("slope"), sse.alias("squared"))

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"] - state["slope"]
        level = state["level"] + state["slope"] + alpha * error
        return make_state(
            level, state["slope"] + beta * error, state["squared"] + error * error
        )

    initial_state = make_state(daily[1], daily[1] - daily[0], lit(0.0))
    fitted_df = regularize(series_df, MIN_OBSERVED_DAYS).select(
        *key_columns(series_df),
        "last_date",
        (size(daily) - 2).alias("errors"),
        aggregate(F.slice(daily, 3, size(daily)), initial_state, update_state).alias(
            "fit"
        ),
    )
    variances = accumulate(
        ((alpha + beta * lag) ** 2 for lag in range(1, horizon)), initial=1.0
    )
    steps_df = fitted_df.select(
        "*", posexplode(lit(list(variances))).alias("lag", "variance")
    )
    step = col("lag") + 1
    estimate = col("fit.level") + step * col("fit.slope")
    rmse = sqrt(col("fit.squared") / col("errors"))
    return steps_df.select(
        *key_columns(series_df),
        step.alias("step"),
        date_add("last_date", step).alias("date"),
        _snap_to_zero(estimate).alias("estimate"),
        _snap_to_zero(_z_score(confidence) * rmse * sqrt("variance")).alias("margin"),
    )


def _z_score(confidence: float) -> float:
    return NormalDist().inv_cdf((1 + confidence) / 2)


def _t_score(confidence: float, degrees_of_freedom: Column) -> Column:
    """Approximate Student's t quantile using series 26.7.5 from Abramowitz and Stegun."""
    z = _z_score(confidence)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    return reduce(lambda acc, term: term + acc / degrees_of_freedom, reversed(terms))


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < 1e-6, 0.0).otherwise(value)
