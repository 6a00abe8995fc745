"""Count tokens in batches balanced by byte size. The Arrow UDF returns only counts, not token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from ledger_metrics.llm.arrays import get_byte_buffers, segment_sums
from ledger_metrics.llm.texts import slices_by_size, apply_text_udf, text_or_empty
from ledger_metrics.llm.tokenizer import (
    LIBRARY_BYTES,
    Encoder,
    find_safe_split_points,
    distribute_encoder,
)


def _find_split_offsets(
    data: np.ndarray, text_offsets: np.ndarray, part_bytes: int
) -> np.ndarray:
    """Find the first safe split point after each multiple of ``part_bytes`` in a long text, excluding its last byte."""
    split_offsets = [np.empty(0, np.int64)]
    for row in np.flatnonzero(np.diff(text_offsets) > part_bytes):
        candidates = find_safe_split_points(
            data[text_offsets[row] : text_offsets[row + 1] - 1]
        )
        split_offsets.append(
            text_offsets[row]
            + candidates[np.diff(candidates // part_bytes, prepend=0) > 0]
        )
    return np.concatenate(split_offsets)


def token_lengths(
    encoder: Encoder, texts: pa.Array, part_bytes: int, batch_bytes: int
) -> np.ndarray:
    """Return the token count of each text."""
    data, text_offsets = get_byte_buffers(texts)
    split_offsets = (
        _find_split_offsets(data, text_offsets, part_bytes)
        if encoder.splits_at_spaces
        else text_offsets[:0]
    )
    part_offsets = np.union1d(text_offsets, split_offsets)
    starts = part_offsets[:-1] + encoder.restores_space * np.isin(
        part_offsets[:-1], split_offsets
    )
    ends = part_offsets[1:]
    token_counts = np.zeros(len(starts), np.int64)
    for batch in slices_by_size(ends - starts, batch_bytes):
        parts = [
            str(data[start:end], "utf-8")
            for start, end in zip(starts[batch], ends[batch])
        ]
        token_counts[batch] = [len(ids) for ids in encoder.id_lists(parts)]
    return segment_sums(token_counts, np.searchsorted(part_offsets, text_offsets))


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    part_bytes: int = 1024,
    batch_bytes: int = LIBRARY_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, in one pass without a shuffle.

    Counts match the tokenizer library's result for the full text, without special tokens added.
    Texts longer than ``part_bytes`` are split only where the count cannot change: at a space after a word,
    provided no vocabulary token spans such a boundary. Texts with no safe split point are encoded whole.

    Null and empty texts have 0 tokens. Duplicate rows and rows with a null id are counted like any other, and
    empty input produces an empty result. Extra columns are ignored, regardless of their names.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer)
    n_tokens = apply_text_udf(
        lambda texts: pa.array(
            token_lengths(get_encoder(), texts, part_bytes, batch_bytes)
        ),
        "long",
    )
    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
