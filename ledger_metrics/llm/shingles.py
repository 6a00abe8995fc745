"""Weighted word shingle sets, and exact pairwise weighted Jaccard similarity for small groups of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledger_metrics.llm.arrays import (
    lengths_to_offsets,
    factorize,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from ledger_metrics.llm.texts import window_hashes, word_hashes

_DENSE_COLUMNS = 4096


def weight(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled shingle weights, so that a frequently repeated phrase cannot dominate a text."""
    return (counts > 0) + np.log(np.maximum(counts, 1))


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of each text, with their occurrence counts."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Shingle lowercased, whitespace-delimited words. A text of fewer than ``width`` words yields one shingle."""
        words, offsets = word_hashes(texts, lambda char: not char.isspace())
        padded_offsets = lengths_to_offsets(np.maximum(np.diff(offsets), width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = words
        hashes, _, offsets = window_hashes(padded, padded_offsets, width)
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_first)
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            np.searchsorted(run_starts, offsets),
        )

    def between(self, start: int, end: int) -> Shingles:
        """Return the shingles of the texts in the index range ``[start, end)``."""
        rows = slice(self.bounds[start], self.bounds[end])
        return Shingles(
            self.hashes[rows],
            self.counts[rows],
            self.bounds[start : end + 1] - rows.start,
        )

    def digests(self) -> np.ndarray:
        return segment_sums(
            mix64(self.hashes + self.counts.view(np.uint64)), self.bounds, np.uint64
        )

    def similarities(self) -> np.ndarray:
        """Return the pairwise weighted Jaccard matrix: the sum of minimum weights over the sum of maximum weights.

        The nth occurrence of a shingle adds a fixed increment to its weight. With one column per (shingle,
        occurrence) pair, the sums of minimum weights are a matrix product over shingles found in multiple texts.
        """
        total_weights = segment_sums(weight(self.counts), self.bounds, np.float64)
        shingle_ids, _ = factorize(self.hashes)
        shared_counts = self.counts * (np.bincount(shingle_ids)[shingle_ids] > 1)
        text_ids = np.repeat(segment_ids(self.bounds), shared_counts)
        occurrences = concat_ranges(1, shared_counts)
        columns, features = factorize(
            occurrences * len(shingle_ids) + np.repeat(shingle_ids, shared_counts)
        )
        sqrt_increments = np.sqrt(weight(occurrences) - weight(occurrences - 1))

        intersection = np.zeros((len(total_weights), len(total_weights)))
        for block_start in range(0, len(features), _DENSE_COLUMNS):
            in_block = (columns >= block_start) & (
                columns < block_start + _DENSE_COLUMNS
            )
            block = np.zeros(
                (len(total_weights), min(_DENSE_COLUMNS, len(features) - block_start))
            )
            block[text_ids[in_block], columns[in_block] - block_start] = (
                sqrt_increments[in_block]
            )
            intersection += block @ block.T
        np.fill_diagonal(intersection, total_weights)
        return intersection / (total_weights[:, None] + total_weights - intersection)
