"""Transform decoded blocks into block-time rows."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledger_metrics import schemas
from ledger_metrics.functions import payloads, utc
from ledger_metrics.operators.keyed import latest_per_key
from ledger_metrics.operators.ordered import (
    BUCKET_BITS,
    lag,
    with_running_aggregates,
    with_trailing_window,
)
from ledger_metrics.settings import Settings, check_integer_at_least

BLOCK_KEY = ("chain", "block_number")
DELTA = "delta_since_parent_ms"


def filter_chain(df: DataFrame, chain: str) -> DataFrame:
    return df.filter(col("chain") == chain)


def filter_block_range(
    df: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Filter to block heights from ``start`` to ``end``, inclusive. ``None`` means unbounded."""
    check_integer_at_least(start=start, end=end)
    if start is not None:
        df = df.filter(col("block_number") >= start)
    if end is not None:
        df = df.filter(col("block_number") <= end)
    return df


def deduplicate_block_times(block_times: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each chain and block height."""
    return latest_per_key(block_times, BLOCK_KEY, "ingestion_ts_ms")


def enrichment_columns(settings: Settings) -> list[Column]:
    """Return the chain-specific columns: segment flag and bundle count (consensus), consensus link (domain)."""
    is_consensus = col("chain") == settings.consensus_chain
    is_domain = col("chain") == settings.domain_chain
    has_segment = payloads.segment_header_flag(settings.segment_event)
    return [
        when(is_consensus, has_segment).alias("contained_store_segment_headers"),
        when(is_consensus, payloads.bundle_count()).alias("bundle_count"),
        when(is_domain, payloads.consensus_link()).alias("consensus_block_hash"),
    ]


def block_facts(
    raw_blocks: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Select each decoded block's header, timestamp and enrichment columns, so arrays are never shuffled."""
    timestamp = payloads.block_timestamp().alias("timestamp_ms")
    return raw_blocks.select(
        *schemas.HEADER.names, timestamp, *enrichment_columns(settings), *extra_cols
    )


def block_deltas(
    blocks: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    tasks: int | None = None,
    **parent_cols: str,
) -> DataFrame:
    """Add the time since the parent block, or a ``skip_reason`` if it cannot be computed.

    ``blocks`` must have one row per chain and height. A block without a timestamp (``no_time``) is treated
    as missing, and a block whose predecessor is missing is a ``gap``. A block whose parent hash differs from
    its predecessor's hash is a ``parent_mismatch``, but is still a valid predecessor for the next block.
    ``parent_cols`` maps additional output columns to the predecessor columns to copy.
    For ``tasks``, see ``with_trailing_window``.
    """

    def compare_with_previous(window: WindowSpec) -> dict[str, Column]:
        def previous(name: str) -> Column:
            return F.lag(name).over(window)

        has_previous = previous("timestamp_ms").isNotNull() & (
            previous("block_number") == col("block_number") - 1
        )
        reason = (
            when(col("timestamp_ms").isNull(), "no_time")
            .when(~has_previous, "gap")
            .when(previous("hash") != col("parent_hash"), "parent_mismatch")
        )
        lagged_cols = {name: previous(source) for name, source in parent_cols.items()}
        return {
            "skip_reason": reason,
            DELTA: col("timestamp_ms") - previous("timestamp_ms"),
            **lagged_cols,
        }

    deltas = with_trailing_window(
        blocks, ["chain"], "block_number", 1, compare_with_previous, bucket_bits, tasks
    )
    return deltas.withColumn(DELTA, when(col("skip_reason").isNull(), col(DELTA)))


def with_time_columns(df: DataFrame, ingestion_ts_ms: int | None = None) -> DataFrame:
    """Add ``timestamp_utc`` and ``date`` from the event time, and the run timestamp as ``ingestion_ts_ms``."""
    run_ts_ms = (
        time.time_ns() // 1_000_000 if ingestion_ts_ms is None else ingestion_ts_ms
    )
    return df.withColumns(
        {
            "timestamp_utc": utc.format_iso_timestamp(),
            "date": utc.day(),
            "ingestion_ts_ms": lit(run_ts_ms).cast("long"),
        }
    )


def block_time_rows(deltas: DataFrame, *extra_cols: str) -> DataFrame:
    """Return blocks with a non-null delta, projected to the block-times schema plus ``extra_cols``."""
    return with_time_columns(deltas.dropna(subset=DELTA)).select(
        *schemas.BLOCK_TIMES.names, *extra_cols
    )


def reorg_edges(raw_blocks: DataFrame) -> DataFrame:
    """Return blocks with a ``gap`` or ``parent_mismatch`` relative to the previous block of their chain."""
    headers = with_running_aggregates(
        raw_blocks.select(schemas.HEADER.names).distinct(),
        ["chain"],
        ["block_number"],
        previous_number=lag("block_number"),
        previous_hash=lag("hash"),
    )
    reason = when(col("previous_number") != col("block_number") - 1, "gap")
    reason = reason.when(col("previous_hash") != col("parent_hash"), "parent_mismatch")
    return headers.withColumn("reason", reason).dropna(subset="reason").drop("hash")
