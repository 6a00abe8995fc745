"""Streaming jobs on the head announcement feed. Heads are processed in micro-batch order, then by ``arrival_id``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    shiftright,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledger_metrics import schemas
from ledger_metrics.functions import payloads, utc
from ledger_metrics.operators import blocks, heads
from ledger_metrics.operators.keyed import latest_per_key
from ledger_metrics.schemas import LONG, TEXT
from ledger_metrics.session import cached, run_concurrently
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources import files
from ledger_metrics.sources.store import Store
from ledger_metrics.streaming import progress, runner
from ledger_metrics.streaming.log import RangePartitionedLog

STATE_NAME = "last_heads"

ALERTS_FOLDER = "reorg_alerts"
ALERTS_SCHEMA = schemas.struct(
    arrival_id=LONG,
    chain=TEXT,
    block_number=LONG,
    hash=TEXT,
    previous_hash=TEXT,
    step=LONG,
    kind=TEXT,
)

# Each partition of the announcement log covers 2^36 microseconds (about 19 hours).
ANNOUNCEMENTS_FOLDER = "announcements"
PARTITION_BITS = 36

LATENCIES_FOLDER = "cross_chain_latencies"
LATENCIES_SCHEMA = schemas.struct(
    domain_arrival_id=LONG,
    consensus_arrival_id=LONG,
    domain_block=LONG,
    consensus_block=LONG,
    latency_ms=LONG,
    arrival_lag_us=LONG,
)


def _with_last_heads(
    batch: runner.MicroBatch, new_heads_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new heads unioned with each chain's previous head, and the latest head per chain."""
    previous_heads_df = (
        batch.state_before(STATE_NAME)
        .read(new_heads_df.schema)
        .withColumn("arrival_id", lit(runner.MIN_LONG))
    )
    heads_df = new_heads_df.unionByName(previous_heads_df)
    return heads_df, latest_per_key(heads_df, ["chain"], "arrival_id")


def stream_block_times(
    head_feed: DataFrame, store: Store, drain: bool = False, accounted: bool = False
) -> StreamingQuery:
    """Append a block-time row, with its ``arrival_id``, for each head that extends the previous head.

    Heads without a timestamp are ignored, and rows are never retracted. Files roll over according to the
    ``rows_per_file`` and ``trigger_ms`` settings. With ``accounted``, each batch logs its heads (see ``progress``).
    """
    enriched_df = head_feed.select(
        "arrival_id",
        "received_at",
        *schemas.HEADER.names,
        "timestamp_ms",
        *blocks.enrichment_columns(store.settings),
    )

    def process_batch(batch: runner.MicroBatch) -> None:
        heads_df, latest_heads_df = _with_last_heads(
            batch, batch.rows.dropna(subset="timestamp_ms").drop("received_at")
        )
        with cached(
            blocks.block_time_rows(heads.head_deltas(heads_df), "arrival_id")
        ) as block_times_df:
            writes = [
                partial(
                    store.write_block_times,
                    block_times_df,
                    skip_stored=batch.may_be_replay,
                ),
                partial(batch.state_after(STATE_NAME).replace, latest_heads_df),
            ]
            if accounted:
                writes.append(
                    partial(
                        progress.account_for_heads,
                        store,
                        batch,
                        block_times_df,
                        latest_heads_df,
                    )
                )
            run_concurrently(batch.rows.sparkSession, writes)

    writer = runner.for_each_batch(
        progress.observe_event_time(enriched_df), store, "block_times", process_batch
    )
    return runner.start(writer, store, "block_times", drain)


def read_reorg_alerts(store: Store) -> DataFrame:
    return files.read_parquet_or_empty(
        store.spark, store.path(ALERTS_FOLDER), ALERTS_SCHEMA
    )


def stream_reorg_edges(
    head_feed: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Append an alert to ``reorg_alerts`` for each head that does not extend the previous head."""

    def process_batch(batch: runner.MicroBatch) -> None:
        heads_df, latest_heads_df = _with_last_heads(batch, batch.rows)
        alerts_df = heads.reorg_alerts(heads_df)
        folder = store.path(ALERTS_FOLDER)
        if batch.may_be_replay:
            alerts_df = alerts_df.join(
                read_reorg_alerts(store), "arrival_id", "left_anti"
            )
        write_alerts = partial(
            files.append_rows,
            alerts_df,
            folder,
            [],
            "arrival_id",
            store.settings.rows_per_file,
        )
        run_concurrently(
            batch.rows.sparkSession,
            [
                write_alerts,
                partial(batch.state_after(STATE_NAME).replace, latest_heads_df),
            ],
        )

    headers_df = head_feed.select("arrival_id", *schemas.HEADER.names)
    return runner.start(
        runner.for_each_batch(headers_df, store, ALERTS_FOLDER, process_batch),
        store,
        ALERTS_FOLDER,
        drain,
    )


def read_latencies(store: Store) -> DataFrame:
    return files.read_parquet_or_empty(
        store.spark, store.path(LATENCIES_FOLDER), LATENCIES_SCHEMA
    )


def _match_head_pairs(
    heads_df: DataFrame, batch_id: int, max_wait_us: int
) -> DataFrame:
    """Return the pairs of domain and consensus heads completed by this batch.

    The join key includes a time bucket to reduce skew from frequently repeated links.
    """
    received_us = col("received_us")
    bucket_bits = max_wait_us.bit_length() + 2
    time_bucket = shiftright(received_us, bucket_bits)
    candidate_buckets = sequence(
        shiftright(received_us - max_wait_us, bucket_bits),
        shiftright(received_us + max_wait_us, bucket_bits),
    )
    domain_df = (
        heads_df.filter("is_domain")
        .withColumn("period", explode(candidate_buckets))
        .alias("domain")
    )
    consensus_df = (
        heads_df.filter("NOT is_domain")
        .withColumn("period", time_bucket)
        .alias("consensus")
    )
    lag_us = col("domain.received_us") - col("consensus.received_us")
    is_new = greatest("domain.batch_id", "consensus.batch_id") == batch_id
    return (
        domain_df.join(consensus_df, ["link", "period"])
        .filter(is_new & (F.abs(lag_us) <= max_wait_us))
        .select(
            col("domain.arrival_id").alias("domain_arrival_id"),
            col("consensus.arrival_id").alias("consensus_arrival_id"),
            col("domain.block_number").alias("domain_block"),
            col("consensus.block_number").alias("consensus_block"),
            (col("domain.timestamp_ms") - col("consensus.timestamp_ms")).alias(
                "latency_ms"
            ),
            lag_us.alias("arrival_lag_us"),
        )
    )


def stream_cross_chain_latency(
    head_feed: DataFrame,
    store: Store,
    drain: bool = False,
    max_wait_ms: int = 10 * utc.MINUTE_MS,
) -> StreamingQuery:
    """Join each domain head to its consensus head and append the pair to ``cross_chain_latencies``.

    The two may arrive in either order but must be received within ``max_wait_ms`` of each other. The listener's
    clock may jump back by any amount, so a watermark cannot safely evict state. Instead, heads are logged to
    ``announcements`` and each batch is joined with the logged heads received around the same time.
    """
    check_integer_at_least(max_wait_ms=max_wait_ms)
    announcement_log, may_be_replay = (
        RangePartitionedLog(store, ANNOUNCEMENTS_FOLDER, "received_us", PARTITION_BITS),
        True,
    )
    is_domain = col("chain") == store.settings.domain_chain
    announcements_df = head_feed.filter(
        col("chain").isin(*store.settings.chains)
    ).select(
        is_domain.alias("is_domain"),
        when(is_domain, payloads.consensus_link()).otherwise(col("hash")).alias("link"),
        unix_micros("received_at").alias("received_us"),
        "arrival_id",
        "block_number",
        "timestamp_ms",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        with cached(
            batch_df.dropna(subset="link").withColumn(
                "batch_id", lit(batch_id).cast(LONG)
            )
        ) as new_heads_df:
            # Deduplicate because a replayed batch appears in the log twice.
            previous_heads_df = (
                announcement_log.around(new_heads_df, 1000 * max_wait_ms)
                .filter(col("batch_id") < batch_id)
                .distinct()
            )
            pairs_df = _match_head_pairs(
                new_heads_df.unionByName(previous_heads_df),
                batch_id,
                1000 * max_wait_ms,
            )
            if may_be_replay:
                pairs_df = pairs_df.join(
                    read_latencies(store), LATENCIES_SCHEMA.names[:2], "left_anti"
                )
            files.append_rows(
                pairs_df,
                store.path(LATENCIES_FOLDER),
                [],
                "domain_block",
                store.settings.rows_per_file,
            )
            announcement_log.append(new_heads_df)
        may_be_replay = False

    return runner.start(
        announcements_df.writeStream.foreachBatch(process_batch),
        store,
        LATENCIES_FOLDER,
        drain,
    )
