"""Pack documents into training sequences with little padding and no unnecessary splits.

Spark builds a histogram of chunk lengths, whose size is bounded by the sequence length. A linear program over the
histogram chooses which combinations of lengths to use and how often. Spark then ranks the chunks of each length,
and a chunk's rank determines its sequence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    from_json,
    inline,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ledger_metrics.llm.cutting_stock import build_size_classes, solve_integer_patterns
from ledger_metrics.llm.expressions import bind
from ledger_metrics.llm.tokenizer import encode_documents
from ledger_metrics.operators.ordered import (
    BUCKET_BITS,
    RunningSum,
    with_running_aggregates,
)
from ledger_metrics.sources.files import materialize

ID_BYTES = 4
MAX_SIZES = 256

_SLOT_COLUMNS = (
    "seat_class",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
)


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and its
    token ``ids`` as little-endian unsigned 32-bit integers.
    """

    def split_into_chunks(ids: Column) -> Column:
        n_tokens = (octet_length(ids) / ID_BYTES).cast("long")
        return transform(
            sequence(lit(0).cast("long"), n_tokens - 1, lit(capacity)),
            lambda start: struct(
                start.alias("start"),
                least(n_tokens - start, lit(capacity)).alias("length"),
                n_tokens.alias("doc_tokens"),
                substring(
                    ids, (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
                ).alias("ids"),
            ),
        )

    return encode_documents(docs, tokenizer, end_id, ID_BYTES).select(
        "doc_id", inline(bind(col("ids"), split_into_chunks))
    )


@dataclass(frozen=True)
class _PackingPlan:
    """Size classes, the ``demand`` for each, and the packing patterns that meet it, with their repeat counts."""

    capacity: int
    sizes: np.ndarray
    demand: np.ndarray
    patterns: list[tuple[np.ndarray, int]]

    @classmethod
    def of(cls, histogram: np.ndarray, max_sizes: int = MAX_SIZES) -> _PackingPlan:
        capacity = len(histogram) - 1
        lengths = np.flatnonzero(histogram)
        sizes, demand = build_size_classes(lengths, histogram[lengths], max_sizes)
        return cls(
            capacity, sizes, demand, solve_integer_patterns(sizes, demand, capacity)
        )

    def sequences(self) -> int:
        return sum(count for _, count in self.patterns)

    def seats(self) -> pa.Table:
        """Map the rank ranges of each size class to sequences, with at most one row per class and pattern."""
        rows, first_ranks, first_sequence = [], np.zeros_like(self.demand), 0
        for pattern, count in self.patterns:
            end_ranks = first_ranks + count * pattern
            rows += [
                (
                    size_class,
                    first_ranks[size_class],
                    end_ranks[size_class],
                    pattern[size_class],
                    first_sequence,
                )
                for size_class in np.flatnonzero(pattern)
            ]
            first_ranks, first_sequence = end_ranks, first_sequence + count
        return pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
            names=_SLOT_COLUMNS,
        )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    """Count the chunks of each length from 0 to ``capacity``."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy("length").count().limit(capacity + 1).collect():
        if not 1 <= length <= capacity:
            raise ValueError(f"every piece must have 1 to {capacity} tokens")
        histogram[length] = count
    return histogram


def _histogram_after_split(histogram: np.ndarray, max_length: int) -> np.ndarray:
    """Return the length histogram after splitting each chunk at every multiple of ``max_length``."""
    full_chunks, remainders = np.divmod(np.arange(len(histogram)), max_length)
    split_histogram = np.zeros_like(histogram)
    np.add.at(split_histogram, remainders[remainders > 0], histogram[remainders > 0])
    split_histogram[max_length] = full_chunks @ histogram
    return split_histogram


def pack_pieces(
    chunks: DataFrame, capacity: int = 2048, max_sizes: int = MAX_SIZES
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (dense from 0) and an ``offset`` (contiguous from 0), keeping other columns.

    Chunks must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. For the linear program, lengths are
    rounded up to at most ``max_sizes`` size classes. Chunks in a class are ranked in buckets by a hash of id and
    start, so the result is independent of partitioning and no task has to process a whole class.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    return _assign_slots(
        chunks, _PackingPlan.of(_length_histogram(chunks, capacity), max_sizes)
    )


def _assign_slots(chunks: DataFrame, plan: _PackingPlan) -> DataFrame:
    size_classes = np.searchsorted(plan.sizes, np.arange(plan.capacity + 1))
    class_by_length = from_json(lit(str(size_classes.tolist())), "array<long>")
    classified = chunks.select(
        struct("*").alias("piece"),
        class_by_length[col("length")].alias("size_class"),
        xxhash64("doc_id", "start").alias("lot"),
    )
    prefix_bits = max(int(plan.demand.max(initial=0)).bit_length() - 8, 1)
    levels = (64 - prefix_bits, BUCKET_BITS)
    ranked = with_running_aggregates(
        classified, ["size_class"], ["lot"], levels, rank=RunningSum(lit(1))
    )

    rank = col("rank") - 1
    slots = broadcast(chunks.sparkSession.createDataFrame(plan.seats()))
    join_condition = (
        (col("size_class") == col("seat_class"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    sequence_id = col("first_sequence") + expr(
        "(rank - 1 - first_rank) div per_sequence"
    )
    running_window = Window.partitionBy("sequence_id").orderBy(
        desc("size_class"), "rank"
    )
    offset = F.sum("piece.length").over(running_window) - col("piece.length")
    assigned = ranked.join(slots, join_condition).withColumn("sequence_id", sequence_id)
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
    checksums: bool = False,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign the chunks to sequences as in ``pack_pieces``.

    Normally only documents longer than ``capacity`` tokens are split. If padding would then exceed ``max_padding`` as
    a fraction of all tokens, the chunk size is reduced to the largest divisor of the capacity that meets the limit.
    This tokenizes the texts a second time. With ``checksums``, each chunk's ``ids`` are replaced by their CRC-32.

    A null or empty text produces a one-token chunk. Duplicate rows and rows with a null id are packed normally, other
    columns are ignored regardless of name, and empty input produces an empty result.
    """

    def build_chunks(max_length: int) -> DataFrame:
        chunks = chunk_documents(docs, tokenizer, end_id, max_length)
        with_checksums = chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
        return materialize(with_checksums if checksums else chunks)

    chunks = build_chunks(capacity)
    histogram = _length_histogram(chunks, capacity)
    max_sequences = math.ceil(
        histogram @ np.arange(capacity + 1) / capacity / (1 - max_padding)
    )
    for max_length in (
        divisor for divisor in range(capacity, 0, -1) if capacity % divisor == 0
    ):
        if (
            plan := _PackingPlan.of(_histogram_after_split(histogram, max_length))
        ).sequences() <= max_sequences:
            break
    return _assign_slots(
        chunks if max_length == capacity else build_chunks(max_length), plan
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and chunk ``offsets`` for attention masks.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "ids")))
    n_tokens = F.sum("length")
    ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    padded = rpad(
        ids, padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return packed.groupBy("sequence_id").agg(
        padded.alias("ids"),
        chunks["offset"].alias("offsets"),
        n_tokens.alias("n_tokens"),
    )
