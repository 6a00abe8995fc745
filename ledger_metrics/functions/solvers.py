"""Numerical solvers for two lottery quantities with no closed form, using numpy on Arrow batches."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    pandas_udf,
    sort_array,
    struct,
    when,
)

# A stake share is small if its win probability is at most SMALL_WIN_PROBABILITY in every solution. For such
# shares, SERIES_TERMS terms of the Taylor series of -ln(1 - x) are accurate to double precision.
SMALL_WIN_PROBABILITY = 0.05
SERIES_TERMS = 12

# Number of binomial tail terms to sum between convergence checks. Converged rows are then skipped.
TERMS_PER_CHECK = 16


def _log_factorial(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value + 1) for value in unique_values])[
        inverse_indices
    ]


def _lower_tail(limit: pd.Series, trials: pd.Series, chance: pd.Series) -> pd.Series:
    tail = np.zeros(len(limit))
    active_rows = np.flatnonzero((limit > 0) & (chance < 1))
    k, n, p = (
        column.to_numpy(float)[active_rows] for column in (limit - 1, trials, chance)
    )
    log_binom_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    term = np.exp(log_binom_coeff + k * np.log(p) + (n - k) * np.log1p(-p))
    odds = (1 - p) / p
    while active_rows.size:
        partial_sum = np.zeros(active_rows.size)
        for _ in range(TERMS_PER_CHECK):
            partial_sum += term
            term *= odds * k / (n - k + 1)
            k -= 1
        tail[active_rows] += partial_sum
        not_converged = term > tail[active_rows] * 1e-17
        active_rows, k, n, odds, term = (
            values[not_converged] for values in (active_rows, k, n, odds, term)
        )
    return pd.Series(tail)


def binomial_lower_tail(limit: Column, trials: Column, chance: Column) -> Column:
    """Return the exact probability of fewer than ``limit`` successes. The limit must not exceed the mean.

    Terms are summed from the limit downwards. They decrease monotonically, so summation stops once
    they no longer change the result.
    """
    return pandas_udf(_lower_tail, "double")(limit, trials, chance)


def stake_profile(share: Column, targets: Sequence[float]) -> Column:
    """Aggregate an epoch's stake shares into a bounded-size summary for ``slot_probability_for``.

    Shares sum to 1, so only a few dozen can be large. Those are collected into an array, and the rest
    are reduced to a fixed number of power sums.
    """
    cutoff = SMALL_WIN_PROBABILITY / -math.log1p(-max(targets))
    small_share = when(share <= cutoff, share).otherwise(0.0)
    return struct(
        sort_array(collect_list(when(share > cutoff, share))).alias("large"),
        array(
            *(F.sum(F.pow(small_share, k)) for k in range(1, SERIES_TERMS + 1))
        ).alias("power_sums"),
    )


def _solve_newton(
    shares: np.ndarray, power_sums: np.ndarray, target: float
) -> np.ndarray:
    """Solve ``sum(-ln(1 - b * share)) = -ln(1 - target)`` for each row using Newton's method.

    The left side is convex and increasing, so the iteration converges monotonically from any upper bound.
    """
    rhs = -math.log1p(-target)
    derivative_coeffs = power_sums.T[::-1]
    lhs_coeffs = (power_sums / np.arange(1, SERIES_TERMS + 1)).T[::-1]
    step = b = target / shares.max(axis=1).clip(min=target / rhs)
    while (step > b * 1e-13).any():
        win_probs = b[:, None] * shares
        lhs = b * np.polyval(lhs_coeffs, b) - np.log1p(-win_probs).sum(axis=1)
        derivative = np.polyval(derivative_coeffs, b) + (shares / (1 - win_probs)).sum(
            axis=1
        )
        step = ((lhs - rhs) / derivative).clip(min=0)
        b = b - step
    return b.clip(max=rhs)


def slot_probability_for(profile: Column, targets: Sequence[float]) -> Column:
    """Return the minimum ``b`` for each target probability that a slot has a winner; null if there is no stake."""

    def solve(large_shares: pd.Series, power_sums: pd.Series) -> pd.Series:
        lengths = large_shares.map(len).to_numpy()
        shares = np.zeros((len(large_shares), max(lengths.max(), 1)))
        shares[np.arange(shares.shape[1]) < lengths[:, None]] = np.concatenate(
            large_shares.to_numpy()
        )
        sums = np.stack(power_sums.to_numpy())
        staked_rows = np.flatnonzero(lengths + sums[:, 0] > 0)
        roots = np.stack(
            [
                _solve_newton(shares[staked_rows], sums[staked_rows], target)
                for target in targets
            ],
            axis=1,
        )
        roots_by_row = dict(zip(staked_rows, roots))
        return pd.Series([roots_by_row.get(row) for row in range(len(large_shares))])

    return pandas_udf(solve, "array<double>")(profile["large"], profile["power_sums"])
