"""Exponential smoothing with automatic selection of trend and weekly seasonality.

The models and AICc selection follow Hyndman, Koehler, Snyder and Grose (2002), "A state space
framework for automatic forecasting using exponential smoothing methods".
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa

DAYS_PER_WEEK = 7

# A fit result holds these fields, followed by the seasonal offsets for the next seven days.
FIT_FIELDS = (
    "alpha",
    "beta",
    "phi",
    "gamma",
    "level",
    "slope",
    "rmse",
    "mae",
    "aicc",
    "peak",
    "relative_error",
    "effective_days",
)

# Candidate parameters (alpha, beta, phi, gamma) for level, trend, damping and seasonality. A phi of
# 0 means no trend and 1 an undamped trend; a gamma of 0 means no seasonality.
_PARAM_GRID = np.array(
    [
        (alpha, round(alpha * beta_ratio, 6), phi, gamma)
        for gamma, (beta_ratio, phi), alpha in product(
            (0.0, 0.1, 0.3),
            ((0.0, 0.0), *product((0.1, 0.3, 0.6, 1.0), (1.0, 0.9))),
            (0.1, 0.2, 0.4, 0.6, 0.8, 1.0),
        )
        if alpha + gamma <= 1
    ]
)
_SERIES_PER_BATCH = 64
_NOISE_FLOOR = 1e-9


def fit_all(series: pa.Array) -> pa.Array:
    """Fit a batch of gap-free daily series, vectorizing across series of equal length."""
    values = series.values.to_numpy()
    offsets = series.offsets.to_numpy()
    lengths = np.diff(offsets)
    fits = np.empty((len(series), len(FIT_FIELDS) + DAYS_PER_WEEK))
    for length in np.unique(lengths):
        same_length_rows = np.flatnonzero(lengths == length)
        for start in range(0, len(same_length_rows), _SERIES_PER_BATCH):
            rows = same_length_rows[start : start + _SERIES_PER_BATCH]
            fits[rows] = fit(values[offsets[rows, None] + np.arange(length)])
    return pa.ListArray.from_arrays(
        np.arange(len(fits) + 1) * fits.shape[1], fits.ravel()
    )


def fit(y: np.ndarray) -> np.ndarray:
    """Run a grid search for each row of ``y`` and return the fit with the lowest AICc."""
    n_series, n_days = y.shape
    alpha, beta, phi, gamma = _PARAM_GRID[
        (_PARAM_GRID[:, 3] == 0) | (n_days >= 2 * DAYS_PER_WEEK)
    ].T
    season = _initial_seasonality(y).T[:, :, None] * (gamma > 0)
    level = y[:, 1:2] - season[1]
    slope = (level - (y[:, :1] - season[0])) * (phi > 0)
    sum_sq_error = np.zeros_like(level)
    sum_abs_error = np.zeros_like(level)
    for day in range(2, n_days):
        slope *= phi
        error = y[:, day : day + 1] - level - slope - season[day % DAYS_PER_WEEK]
        level += slope + alpha * error
        slope += beta * error
        season[day % DAYS_PER_WEEK] += gamma * error
        sum_sq_error += error * error
        sum_abs_error += np.abs(error)

    rmse = np.sqrt(sum_sq_error / (n_days - 2))
    mae = sum_abs_error / (n_days - 2)
    n_params = 2 + (phi > 0) + ((phi > 0) & (phi < 1)) + DAYS_PER_WEEK * (gamma > 0)
    dof = n_days - n_params - 1
    penalty = np.where(dof > 0, 2 * n_params * n_days / np.maximum(dof, 1), np.inf)
    aicc = 2 * n_days * np.log(np.maximum(rmse, _NOISE_FLOOR)) + penalty
    rows = np.arange(n_series)
    best = aicc.argmin(axis=1)
    return np.column_stack(
        [
            *(param[best] for param in (alpha, beta, phi, gamma)),
            *(stat[rows, best] for stat in (level, slope, rmse, mae, aicc)),
            *error_scale(y, sum_sq_error[rows, best]),
            np.roll(season[:, rows, best], -n_days, axis=0).T,
        ]
    )


def error_scale(y: np.ndarray, sum_sq_error: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's peak, error relative to the running peak, and effective number of days.

    Days are weighted by their squared running peak, so days before the first case have no weight
    and the last few dominate a fast-growing series. The effective number follows Satterthwaite
    (1946), "An approximate distribution of estimates of variance components".
    """
    peaks = np.maximum.accumulate(np.abs(y), axis=1)[:, 2:]
    # Unlike sum, cumsum adds in a fixed order for any batch, which keeps reruns deterministic.
    sum_weight, sum_sq_weight = (
        np.maximum(np.cumsum(peaks**power, axis=1)[:, -1], 1.0) for power in (2, 4)
    )
    rel_error = np.sqrt(sum_sq_error / sum_weight)
    return (
        peaks[:, -1],
        np.where(rel_error < _NOISE_FLOOR, 0.0, rel_error),
        sum_weight**2 / sum_sq_weight,
    )


def _initial_seasonality(y: np.ndarray) -> np.ndarray:
    """Estimate each weekday's offset from the linear trend through the first two weekly means."""
    if y.shape[1] < 2 * DAYS_PER_WEEK:
        return np.zeros((len(y), DAYS_PER_WEEK))
    first_week = y[:, :DAYS_PER_WEEK]
    second_week = y[:, DAYS_PER_WEEK : 2 * DAYS_PER_WEEK]
    slope = (second_week - first_week).mean(axis=1, keepdims=True) / DAYS_PER_WEEK
    offsets = (first_week + second_week) / 2 - slope * np.arange(DAYS_PER_WEEK)
    return offsets - offsets.mean(axis=1, keepdims=True)
