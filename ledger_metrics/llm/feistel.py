"""A keyed permutation of ``0 .. size - 1`` that needs no lookup table (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib

import numpy as np

from ledger_metrics.llm.arrays import mix64

_ROUNDS = 8


def permute(
    values: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply the keyed permutation to each value, or its inverse if ``inverse`` is set.

    A balanced Feistel network permutes the smallest power-of-four domain that holds ``size`` values. Out-of-range
    results are permuted again (cycle-walking), which takes at most four passes on average.
    """
    if len(values) and not 0 <= values.min() <= values.max() < size:
        raise ValueError(f"values must lie from 0 to {size - 1}")
    half_bits = np.uint64(max((size - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
    )

    permuted = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        permuted[pending] = (right << half_bits) | left
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
