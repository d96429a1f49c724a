"""Isotonic (non-decreasing) regression using the pool adjacent violators algorithm."""

from __future__ import annotations

import pyarrow as pa


def fit_isotonic(values: list[int]) -> list[float]:
    """Compute the least-squares fit in linear time, comparing pools with exact integer math."""
    pools: list[tuple[int, int]] = []
    for total in values:
        size = 1
        while pools and pools[-1][0] * size > total * pools[-1][1]:
            prev_total, prev_size = pools.pop()
            total, size = total + prev_total, size + prev_size
        pools.append((total, size))
    return [total / size for total, size in pools for _ in range(size)]


def repair_all(series: pa.Array) -> pa.Array:
    """Apply isotonic regression to each series in a batch; a null series stays null."""
    fits = [
        None if values is None else fit_isotonic(values)
        for values in series.to_pylist()
    ]
    return pa.array(fits, pa.list_(pa.float64()))
