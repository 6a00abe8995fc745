"""Text helpers for use within a task: batching by byte size, character mapping, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from ledger_metrics.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    mix64,
    concat_ranges,
    segment_sums,
)

# Working memory is a small multiple of this or of the longest text, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BASE = 0x9E3779B97F4A7C15


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already configured.

    This does not affect results. By default a batch of texts takes tens of megabytes, and the JVM and the Python
    worker each keep several off-heap copies of it.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 8_000_000)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _release_memory() -> None:
    """Release unused Arrow memory, or a reused worker would retain the task's peak allocation indefinitely."""
    pa.default_memory_pool().release_unused()


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for rows in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[rows]
    _release_memory()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply an Arrow function to the ``text`` column, ``max_bytes`` bytes at a time.

    The UDF is marked non-deterministic only to stop the optimizer from re-evaluating it in a filter.
    """

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
                yield func(texts[rows])
        _release_memory()

    return apply.asNondeterministic()(text_or_empty())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def map_characters(
    texts: pa.Array, encode_char: Callable[[str], int], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return every character's code and the per-text offsets, calling ``encode_char`` once per distinct character."""
    code_points = np.frombuffer(
        str(get_byte_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), dtype)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table[code_points], lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def encode_words(
    texts: pa.Array, encode_char: Callable[[str], int], dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words at characters that encode to 0. Return character codes, word offsets and text offsets."""
    codes, text_offsets = map_characters(texts, encode_char, dtype)
    is_word_char = codes != 0
    follows_boundary = np.concatenate([[True], ~is_word_char])
    follows_boundary[text_offsets] = True
    is_word_start = is_word_char & follows_boundary[:-1]
    char_codes = codes[is_word_char]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_char]), len(char_codes)
    )
    return (
        char_codes,
        word_offsets,
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def word_hashes(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 64-bit hash of each run of ``is_word_char`` characters, and the per-text offsets."""
    char_codes, word_offsets, text_offsets = encode_words(
        texts, lambda char: is_word_char(char) * (ord(char.lower()[0]) + 1), np.uint32
    )
    lengths = np.diff(word_offsets)
    factors = mix64(np.arange(lengths.max(initial=0), dtype=np.uint64))
    return (
        mix64(
            segment_sums(
                factors[concat_ranges(0, lengths)] * char_codes, word_offsets, np.uint64
            )
        ),
        text_offsets,
    )


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` words within a text. Return hashes, start indices and per-text offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    rolling_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for step in range(width):
        rolling_hashes *= np.uint64(_BASE)
        rolling_hashes += hashes[step : step + len(rolling_hashes)]
    starts = concat_ranges(offsets[:-1], counts)
    return rolling_hashes[starts], starts, lengths_to_offsets(counts)
