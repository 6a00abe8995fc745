"""DartMinHash (Christiani, 2020): signatures whose collision probability is the weighted Jaccard similarity.

Each element has a weight-rank plane with random points ("darts") at a density of one per unit area. Dart positions
depend only on hashes, so they are the same for all sets. A dart hits a set if it lies below the set's weight for
that element. Each dart maps to one signature coordinate, which keeps the dart with the lowest rank. Only darts up
to a small rank limit need to be generated, so the cost is the set's size plus about ``k log k``.
"""

from __future__ import annotations

import math

import numpy as np

from ledger_metrics.llm.arrays import mix64, segment_ids, concat_ranges

# Poisson(1) CDF scaled to the 64-bit hash range, used to map a unit-area cell's hash to its dart count.
_POISSON_CDF = (
    np.cumsum([1 / math.e / math.factorial(count) for count in range(15)]) * 2.0**64
).astype(np.uint64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and hash of every dart below its element's weight and rank limit.

    The plane is divided into strips that double in width, and each strip into cells of unit area.
    """
    hits = []
    for strip in range(math.ceil(math.log2(1 + weights.max()))):
        width = 1 << strip
        active_rows = np.flatnonzero(weights > width - 1)
        n_cells = np.ceil(rank_limits[active_rows] * width).astype(np.int64)
        rows = np.repeat(active_rows, n_cells)
        rank_indices = concat_ranges(0, n_cells)
        cell_hashes = mix64(
            elements[rows] + (rank_indices + (strip << 40)).view(np.uint64)
        )

        n_darts = np.searchsorted(_POISSON_CDF, cell_hashes)
        cell_ids = np.repeat(np.arange(len(cell_hashes)), n_darts)
        darts = mix64(cell_hashes[cell_ids] + concat_ranges(0, n_darts).view(np.uint64))
        rows = rows[cell_ids]
        weight_fractions, rank_fractions = (
            darts.astype("<u8", copy=False).view("<u4").reshape(-1, 2).T / 2.0**32
        )
        ranks = (rank_indices[cell_ids] + rank_fractions) / width
        is_hit = ((weight_fractions + 1) * width - 1 < weights[rows]) & (
            ranks < rank_limits[rows]
        )
        hits.append((rows[is_hit], ranks[is_hit], mix64(darts[is_hit])))
    return tuple(map(np.concatenate, zip(*hits)))


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of ``size`` dart hashes per set. Elements are 64-bit hashes and weights must be positive.

    Sets with an unfilled coordinate are retried with twice the rank limit. Empty sets get an all-zero
    signature.
    """
    set_ids = segment_ids(offsets)
    n_sets = len(offsets) - 1
    rank_limits = size * (math.log(size) + 2) / np.bincount(set_ids, weights)[set_ids]
    min_ranks = np.full(n_sets * size, np.inf)
    signatures = np.zeros(n_sets * size, np.uint64)
    while len(set_ids):
        rows, ranks, darts = _generate_darts(elements, weights, rank_limits)
        coordinates = set_ids[rows] * size + (darts % np.uint64(size)).view(np.int64)
        np.minimum.at(min_ranks, coordinates, ranks)
        is_min = ranks == min_ranks[coordinates]
        signatures[coordinates[is_min]] = darts[is_min]
        retry = np.isinf(min_ranks.reshape(n_sets, size)).any(axis=1)[set_ids]
        set_ids = set_ids[retry]
        elements = elements[retry]
        weights = weights[retry]
        rank_limits = 2 * rank_limits[retry]
    return signatures.reshape(n_sets, size)
