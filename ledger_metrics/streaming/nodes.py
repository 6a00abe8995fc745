"""Stream blocks directly from chain nodes and append their block times and offline events.

The stream follows the node with the highest tip. A height missing from that node may still arrive from a lagging
one, so the state holds each chain's last head plus every gap (see ``operators.holes``) that some node has yet to pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, create_map, isnull, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from ledger_metrics.operators import blocks, epochs, holes
from ledger_metrics.session import cached, run_concurrently
from ledger_metrics.sources.node import UNANSWERED, NodePool, fetch_ranges
from ledger_metrics.sources.node_stream import (
    TIP_COLUMNS,
    Subscription,
    read_node_stream,
)
from ledger_metrics.sources.store import Store
from ledger_metrics.streaming import progress, runner

JOB_NAME = "node_block_times"
STATE_NAME = "holes"

_EPOCH_FACTS = "epoch_facts"


def _catch_up_ranges(
    previous_tips: Sequence[int], current_tips: Sequence[int]
) -> list[tuple[int, int]]:
    """Return non-overlapping ranges of heights that the stream already passed and a lagging node has just reached."""
    ranges, covered_height = [], min(previous_tips)
    for previous_tip, current_tip in sorted(zip(previous_tips, current_tips)):
        start = max(previous_tip, covered_height) + 1
        end = min(current_tip, max(previous_tips))
        if start <= end:
            ranges.append((start, end))
            covered_height = end
    return ranges


def _fetch_late_blocks(
    gaps_df: DataFrame, tip_report: Row, pool: NodePool
) -> DataFrame | None:
    """Fetch the decoded blocks in gaps that a lagging node has just reached, or return None if there is no such gap."""
    bounds = [
        (tip_report.chain, *height_range)
        for height_range in _catch_up_ranges(tip_report.tips_before, tip_report.tips)
    ]
    missing_ranges_df = holes.clip_ranges(holes.gaps_to_ranges(gaps_df), bounds)
    if not bounds or missing_ranges_df.isEmpty():
        return None
    responses_df = fetch_ranges(
        missing_ranges_df, pool, tip_report.chain, tip_report.tips[: len(pool.nodes)]
    )
    no_response_error = raise_error(
        f"a node that may hold missing heights of {tip_report.chain} fell silent"
    )
    return responses_df.filter(
        when(col("reason") == UNANSWERED, no_response_error).otherwise(isnull("reason"))
    ).select("block.*")


def read_pending_heights(store: Store) -> DataFrame:
    """Return the height ranges with no timestamped block that a node may still fill. Each chain's last is unbounded."""
    return holes.gaps_to_ranges(
        runner.state_after(
            store, JOB_NAME, STATE_NAME, runner.last_committed_batch_id(store, JOB_NAME)
        ).read()
    )


def stream_from_nodes(
    subscription: Subscription,
    store: Store,
    drain: bool = False,
    offline_events: bool = False,
) -> StreamingQuery:
    """Append a block-time row for each block whose parent is the nearest lower block available on any node.

    Blocks without a timestamp are treated as missing. When a lagging node fills a gap, rows are emitted for the late
    block and its successor. Rows are never retracted, so they are provisional at a confirmation depth of 0.

    With ``offline_events``, the same requests also populate that dataset, so blocks are not fetched twice. A block's
    events are written regardless of its parent. Heights streamed without this option need a backfill of their events.

    With ``drain``, wait until the nodes' tips are reached and return the stopped query.
    """
    settings = store.settings
    chains = list(subscription.pools)
    stream_df = read_node_stream(
        store.spark, subscription, runner.read_planned_offset(store, JOB_NAME)
    )

    def extract_block_facts(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        should_extract_events = lit(offline_events) & (
            col("chain") == settings.consensus_chain
        )
        enriched_df = raw_df.withColumn(
            _EPOCH_FACTS, when(should_extract_events, epochs.epoch_facts_struct())
        )
        return blocks.block_facts(enriched_df, settings, _EPOCH_FACTS, *extra_columns)

    def process_batch(batch: runner.MicroBatch) -> None:
        tip_reports = (
            batch.rows.dropna(subset="tips").select("chain", *TIP_COLUMNS).collect()
        )
        new_blocks_df = batch.rows.drop(*TIP_COLUMNS)
        initial_gaps_df = holes.initial_gaps(
            new_blocks_df.drop(_EPOCH_FACTS), chains, subscription.start
        )
        gaps_df = batch.state_before(STATE_NAME).read(initial_gaps_df.schema)
        if batch.may_be_replay:
            gaps_df = gaps_df.unionByName(
                initial_gaps_df.join(gaps_df, "chain", "left_anti")
            )

        late_dfs = (
            _fetch_late_blocks(gaps_df, report, subscription.pools[report.chain])
            for report in tip_reports
        )
        late_dfs = [
            extract_block_facts(raw_df) for raw_df in late_dfs if raw_df is not None
        ]
        min_tip_by_chain = {
            report.chain: min(
                report.tips[: len(subscription.pools[report.chain].nodes)]
            )
            for report in tip_reports
        }
        min_tip = create_map(
            *(lit(value) for entry in min_tip_by_chain.items() for value in entry)
        )[col("chain")]
        with (
            cached(reduce(DataFrame.unionByName, late_dfs, new_blocks_df)) as blocks_df,
            cached(
                holes.adjacent_block_pairs(
                    gaps_df, blocks_df.drop(_EPOCH_FACTS).dropna(subset="timestamp_ms")
                )
            ) as pairs_df,
        ):
            delta = (col("above.timestamp_ms") - col("below.timestamp_ms")).alias(
                blocks.DELTA
            )
            deltas_df = pairs_df.filter(
                "is_new AND above.parent_hash = below.hash"
            ).select("chain", "above.*", delta)
            pending_gaps_df = holes.find_gaps(pairs_df).filter(
                col("above.block_number") - 1 > min_tip
            )
            may_be_stored = batch.may_be_replay or bool(late_dfs)
            writes = [
                partial(
                    store.write_block_times,
                    blocks.block_time_rows(deltas_df),
                    skip_stored=may_be_stored,
                )
            ]
            if offline_events:
                events_df = epochs.offline_event_rows(
                    blocks_df.dropna(subset=_EPOCH_FACTS).select(f"{_EPOCH_FACTS}.*")
                )
                writes.append(partial(store.write_offline_events, events_df))
            run_concurrently(
                store.spark,
                [
                    *writes,
                    partial(batch.state_after(STATE_NAME).replace, pending_gaps_df),
                ],
            )

    facts_df = progress.observe_event_time(extract_block_facts(stream_df, *TIP_COLUMNS))
    return runner.start_polling(
        runner.for_each_batch(facts_df, store, JOB_NAME, process_batch),
        store,
        JOB_NAME,
        drain,
    )
