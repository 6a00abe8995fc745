"""Streaming jobs on out-of-order feeds. They use no watermark, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    stddev_samp,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery

from ledger_metrics.operators import epochs
from ledger_metrics.operators.block_stats import OUTLIER_MS
from ledger_metrics.operators.blocks import DELTA, filter_chain
from ledger_metrics.operators.bundles import BUNDLE_KEY, equivocations
from ledger_metrics.operators.distribution import approximate_percentiles
from ledger_metrics.operators.offline import EVENT_IDENTITY
from ledger_metrics.session import cached
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.versioned import VersionedTable
from ledger_metrics.streaming import runner
from ledger_metrics.streaming.log import RangePartitionedLog

CLAIMS_FOLDER = "slot_claims"

# Each log partition covers 2^18 slots (about three days).
PARTITION_BITS = 18


def window_metrics_table(store: Store) -> VersionedTable:
    return store.table("window_metrics", ["chain", "window_start"])


def operator_totals_table(store: Store) -> VersionedTable:
    return store.table("operator_totals", ["operator_id"])


def equivocations_table(store: Store) -> VersionedTable:
    return store.table("equivocations", ["operator_id", "slot"])


def stream_offline_events(
    raw_blocks: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Append the offline events from incoming consensus blocks to the store's dataset.

    Events are deduplicated against the dataset itself, so the query is stateless. Redelivered blocks,
    replayed batches and already backfilled ranges add no rows.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            epochs.offline_event_rows(epochs.epoch_facts(batch_df))
        ) as events_df:
            store.write_offline_events(events_df)

    consensus_df = filter_chain(raw_blocks, store.settings.consensus_chain)
    return runner.start(
        consensus_df.writeStream.foreachBatch(process_batch),
        store,
        "offline_events",
        drain,
    )


def stream_window_metrics(
    block_times: DataFrame,
    store: Store,
    drain: bool = False,
    duration: str = "1 hour",
    slide: str | None = None,
) -> StreamingQuery:
    """Upsert block-time statistics per chain and tumbling or sliding window into ``window_metrics``."""
    window = F.window(timestamp_millis("timestamp_ms"), duration, slide)
    metrics_df = block_times.groupBy(
        "chain", window["start"].alias("window_start")
    ).agg(
        count("*").alias("row_count"),
        avg(DELTA).alias("mean_ms"),
        stddev_samp(DELTA).alias("jitter_ms"),
        *approximate_percentiles(DELTA),
        F.max(DELTA).alias("max_ms"),
        count_if(col(DELTA) > OUTLIER_MS).alias("outliers"),
    )
    return runner.start_upserts(metrics_df, store, window_metrics_table(store), drain)


def stream_operator_totals(
    offline_events: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Upsert per-operator offline totals into ``operator_totals``, dropping duplicate events caused by reruns."""
    totals_df = (
        offline_events.select(EVENT_IDENTITY)
        .dropDuplicates()
        .groupBy("operator_id")
        .agg(
            count("*").alias("times_flagged"),
            count_if(col("submitted_bundles") == 0).alias("silent_epochs"),
            F.sum("shortfall").alias("total_shortfall"),
            F.max("shortfall").alias("worst_shortfall"),
            F.min("timestamp_ms").alias("first_flagged_ms"),
            F.max("timestamp_ms").alias("last_flagged_ms"),
        )
    )
    return runner.start_upserts(totals_df, store, operator_totals_table(store), drain)


def stream_equivocations(
    bundles: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Upsert the slots that an operator used for more than one bundle into ``equivocations``.

    Every bundle must be retained indefinitely, which is far cheaper in a columnar log than in a state store.
    Each batch is appended to ``slot_claims``. Only the batch's slot range is read back, and only its
    (operator, slot) keys are checked and upserted. Duplicates count once, so replaying a batch is idempotent.
    """
    claims_log = RangePartitionedLog(store, CLAIMS_FOLDER, "slot", PARTITION_BITS)
    claims_df = bundles.select(*BUNDLE_KEY, "operator_id", "slot")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        claims_log.append(batch_df)
        with cached(
            equivocations(
                claims_log.around(batch_df).join(
                    batch_df, ["operator_id", "slot"], "left_semi"
                )
            )
        ) as equivocations_df:
            if equivocations_df.count() or not equivocations_table(store).exists():
                equivocations_table(store).upsert(equivocations_df)

    return runner.start(
        claims_df.writeStream.foreachBatch(process_batch), store, "equivocations", drain
    )
