"""BagMinHash: signatures whose per-slot collision probability is the weighted Jaccard similarity.

Based on Ertl (2018), "BagMinHash - minwise hashing algorithm for weighted sets". Weights are
integer levels. Each (element, level) pair has its own Poisson process whose points are assigned to
random slots. A slot keeps the earliest point among the levels covered by the bag's weights.

Levels are never enumerated. One process represents a range of levels, and is split in half only if
its first point is early enough to affect the signature. The cost per bag is therefore about its
number of distinct elements plus ``n_slots * log(n_slots)``, regardless of the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from tallycurve.llm.arrays import GOLDEN_GAMMA, enumerate_runs, mix64

# Times are integer ticks, so sums of wait times do not depend on batching.
_TIME_SCALE = float(1 << 36)
EMPTY_SLOT = np.iinfo(np.int64).max


def bag_minhash(
    elements: np.ndarray,
    weights: np.ndarray,
    bag_ids: np.ndarray,
    n_bags: int,
    n_slots: int,
) -> np.ndarray:
    """Compute signatures, indexed by (bag, slot), from 64-bit elements, weights and bag ids.

    Points are generated up to a time horizon by which a bag has most likely filled every slot. Bags
    with empty slots are retried with twice the horizon, so the horizon never affects the result.
    """
    total_weights = np.maximum(np.bincount(bag_ids, weights, n_bags), 1)
    horizons = np.ceil(
        _TIME_SCALE * n_slots * (math.log(n_slots) + 3) / total_weights
    ).astype(np.int64)
    signatures = np.full((n_bags, n_slots), EMPTY_SLOT)
    while len(elements):
        element_idx, seeds, times = _find_active_levels(
            elements, weights, horizons[bag_ids]
        )
        for bag, draws, arrivals in _generate_points(
            bag_ids[element_idx], seeds, times, horizons
        ):
            slot = ((draws & 0xFFFFFF).view(np.int64) * n_slots) >> 24
            np.minimum.at(signatures.reshape(-1), bag * n_slots + slot, arrivals)
        unfilled = (signatures == EMPTY_SLOT).any(axis=1)[bag_ids]
        elements = elements[unfilled]
        weights = weights[unfilled]
        bag_ids = bag_ids[unfilled]
        horizons *= 2
    return signatures


def _find_active_levels(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (element index, seed, first arrival time) for levels with a point within the horizon.

    The hierarchy starts from the ranges 1, 2, 3-4, 5-8 and so on. When a range is split, a random
    bit selects the half that inherits its first point, and the other half adds a new wait time.
    """
    element_idx, exponent = enumerate_runs(np.frexp(weights - 1)[1] + 1)
    low = (1 << exponent) >> 1
    width = np.maximum(low, 1)
    times = np.zeros(len(element_idx), np.int64)
    needs_wait = True
    active_levels = []
    while len(element_idx):
        seeds = mix64(
            elements[element_idx] + (2 * low + width).view(np.uint64) * GOLDEN_GAMMA
        )
        times += needs_wait * _exponential_wait_times(seeds, width)
        is_active = (times <= horizons[element_idx]) & (low < weights[element_idx])
        leaves = np.flatnonzero(is_active & (width == 1))
        active_levels.append((element_idx[leaves], seeds[leaves], times[leaves]))

        parents = np.repeat(np.flatnonzero(is_active & (width > 1)), 2)
        upper = np.arange(len(parents)) % 2
        needs_wait = (seeds[parents] & 1).view(np.int64) != upper
        width = width[parents] // 2
        element_idx = element_idx[parents]
        low = low[parents] + upper * width
        times = times[parents]
    return tuple(map(np.concatenate, zip(*active_levels)))


def _generate_points(
    bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (bag id, random bits, arrival time) arrays of each level's points up to the horizon."""
    while len(bag_ids):
        n_draws = ((horizons[bag_ids] - times) / _TIME_SCALE).astype(np.int64) + 1
        level, step = enumerate_runs(n_draws)
        draws = mix64(seeds[level] + step.view(np.uint64) * GOLDEN_GAMMA)
        elapsed = np.concatenate([[0], np.cumsum(_exponential_wait_times(draws, 1))])
        ends = np.cumsum(n_draws)
        base_times = times - elapsed[ends - n_draws]
        arrivals = base_times[level] + elapsed[:-1]
        point_bag_ids = bag_ids[level]
        within_horizon = arrivals <= horizons[point_bag_ids]
        yield point_bag_ids[within_horizon], draws[within_horizon], arrivals[
            within_horizon
        ]

        seeds = seeds + n_draws.view(np.uint64) * GOLDEN_GAMMA
        times = base_times + elapsed[ends]
        active = np.flatnonzero(times <= horizons[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = times[active]


def _exponential_wait_times(draws: np.ndarray, rate: np.ndarray | int) -> np.ndarray:
    """Convert the upper 40 bits of each draw to an exponentially distributed wait time."""
    uniform = ((draws >> 24).view(np.int64) + 0.5) / (1 << 40)
    return (np.log(uniform) * (-_TIME_SCALE / rate)).astype(np.int64)
