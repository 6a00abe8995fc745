"""Partition-local operations on the de Bruijn graph of a corpus.

Each word ``k``-gram is an *edge* from the *node* of its first ``k - 1`` words to the node of its last ``k - 1``.
A text is therefore a walk through the graph. A node is a *junction* unless all walks share the same incoming edge
and the same outgoing edge there; the start or end of a walk counts as a distinct edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledger_metrics.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    list_array,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from ledger_metrics.llm.bloom import BloomFilter
from ledger_metrics.llm.texts import split_words, text_slices, window_hashes


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each segment of ``words`` into a space-separated string."""
    return pc.binary_join(list_array(words, offsets), pa.scalar(" ", words.type))


def covered(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that fall within any of their text's ``spans`` (``start`` and ``length``)."""
    flat_spans = spans.flatten()
    starts = (
        offsets[pc.list_parent_indices(spans).to_numpy()]
        + flat_spans.field("start").to_numpy()
    )
    ends = starts + flat_spans.field("length").to_numpy()
    size = offsets[-1] + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        > 0
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class _NodeVisits(NamedTuple):
    """Per node visit: the node, a hash of its incoming and outgoing edges, and the outgoing edge."""

    nodes: np.ndarray
    turns: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Graph:
    """``mapInArrow`` transforms for rows with a ``text`` column. Nodes and edges are hashes seeded by ``seed``."""

    k: int
    seed: int = 0

    def word_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash the raw bytes of each word. Return the hashes and the per-text offsets."""
        words, offsets = split_words(texts)
        word_bytes, byte_offsets = get_byte_buffers(words)
        lengths = np.diff(byte_offsets)
        factors = mix64(
            np.arange(lengths.max(initial=0), dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        terms = factors[concat_ranges(0, lengths)] * (word_bytes + np.uint16(1))
        return mix64(segment_sums(terms, byte_offsets, np.uint64)), offsets

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield runs of edges that share a minimizer (``anchor``), the lowest hash of an edge's half-length n-grams.

        Identical edges have the same minimizer, and a minimizer spans about ``k / 4`` edges (Roberts et al., 2004).
        """
        ngram_size = (self.k + 1) // 2
        for batch in text_slices(batches):
            words, offsets = self.word_hashes(batch["text"])
            ngram_hashes = mix64(window_hashes(words, offsets[[0, -1]], ngram_size)[0])
            n_edges = np.maximum(np.diff(offsets) - self.k + 1, 0)
            minimizers = _sliding_minimum(ngram_hashes, self.k - ngram_size + 1)[
                concat_ranges(offsets[:-1], n_edges)
            ]
            positions = concat_ranges(0, n_edges)
            run_starts = np.flatnonzero(
                (minimizers != np.roll(minimizers, 1)) | (positions == 0)
            )
            runs = {
                "anchor": minimizers[run_starts].view(np.int64),
                "start": positions[run_starts].astype(np.int32),
                "length": np.diff(run_starts, append=len(minimizers)).astype(np.int32),
            }
            yield _take_with_columns(
                batch.drop_columns("text"),
                segment_ids(lengths_to_offsets(n_edges))[run_starts],
                runs,
            )

    def walks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each text's edge ``runs`` into contiguous spans and yield each span's ``start`` and ``text``."""
        for batch in text_slices(batches):
            words, offsets = split_words(batch["text"])
            boundaries = np.flatnonzero(
                np.diff(covered(batch["runs"], offsets), prepend=False, append=False)
            )
            starts = boundaries[::2]
            lengths = boundaries[1::2] - boundaries[::2] + self.k - 1
            rows = np.searchsorted(offsets, starts, side="right") - 1
            spans = {
                "start": (starts - offsets[rows]).astype(np.int32),
                "text": join_words(
                    words.take(concat_ranges(starts, lengths)),
                    lengths_to_offsets(lengths),
                ),
            }
            yield _take_with_columns(batch.drop_columns(["text", "runs"]), rows, spans)

    def turns(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each visited ``node`` with a hash of its incoming and outgoing edges (``turn``)."""
        for batch in text_slices(batches):
            visits = self._visits(batch["text"])
            yield pa.record_batch(
                {
                    "node": visits.nodes.view(np.int64),
                    "turn": visits.turns.view(np.int64),
                }
            )

    def stops(
        self, junctions: BloomFilter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each walk's endpoints and candidate junctions, with their position in the walk (``step``).

        ``trail`` is a prefix XOR of the edge hashes, so XORing two rows' values gives a hash of the path between them.
        """
        for batch in text_slices(batches):
            nodes, _, edges, offsets = self._visits(batch["text"])
            is_end = np.zeros(len(nodes), bool)
            is_end[offsets[:-1]] = is_end[offsets[1:] - 1] = True
            indices = np.flatnonzero(is_end | junctions.may_hold(nodes))
            rows = np.searchsorted(offsets, indices, side="right") - 1
            columns = {
                "step": (indices - offsets[rows]).astype(np.int32),
                "node": nodes[indices].view(np.int64),
                "trail": (np.bitwise_xor.accumulate(edges) ^ edges)[indices].view(
                    np.int64
                ),
                "is_end": is_end[indices],
            }
            yield _take_with_columns(batch.drop_columns("text"), rows, columns)

    def _visits(self, texts: pa.Array) -> _NodeVisits:
        words, word_offsets = self.word_hashes(texts)
        nodes, _, offsets = window_hashes(words, word_offsets, self.k - 1)
        # Hash edges independently of nodes, so that a path's first node and its edges give 128 independent bits.
        edges = np.zeros(len(nodes), np.uint64)
        edges[concat_ranges(offsets[:-1], np.diff(offsets) - 1)] = mix64(
            window_hashes(mix64(words), word_offsets, self.k)[0]
        )
        return _NodeVisits(nodes, mix64(np.roll(edges, 1)) ^ edges, edges, offsets)


def _take_with_columns(
    batch: pa.RecordBatch, rows: np.ndarray, columns: dict
) -> pa.RecordBatch:
    selected = batch.take(rows)
    return pa.record_batch(
        {**dict(zip(selected.column_names, selected.columns)), **columns}
    )
