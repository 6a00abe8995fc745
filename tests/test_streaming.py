"""Tests for the streaming jobs with restarts, replayed batches and late or duplicate input."""

import itertools
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledger_metrics import Store, schemas
from ledger_metrics.jobs.backfill import backfill_offline_events
from ledger_metrics.sources import files
from ledger_metrics.sources.versioned import VersionedTable
from ledger_metrics.streaming import heads, monitors
from ledger_metrics.streaming.log import RangePartitionedLog
from ledger_metrics.streaming.runner import STATE_PROVIDER_KEY, read_feed
from tests import builders as build
from tests.builders import (
    block,
    block_time,
    bundle_row,
    epoch_completed_event,
    operator_offline_event,
    make_df,
    head,
    offline_event_row,
)
from tests.compare import record_calls, collect_rows, collect_sorted_values


class FileFeed:
    """File source that feeds a streaming job one file per micro-batch."""

    def __init__(self, store: Store, schema, job) -> None:
        self.store = store
        self.schema = schema
        self.job = job
        self.folder = Path(store.root).parent / "feed"
        self.numbers = itertools.count(1)

    def start(self, *batches: list[dict], drain: bool = True):
        for rows, file_number in zip(batches, self.numbers):
            build.write_parquet_file(
                self.folder / f"{file_number}.parquet", self.schema, rows
            )
            os.utime(self.folder / f"{file_number}.parquet", (file_number, file_number))
        return self.job(
            read_feed(self.store.spark, str(self.folder), self.schema, 1),
            self.store,
            drain,
        )

    def deliver(self, *batches: list[dict]) -> None:
        self.start(*batches).awaitTermination()

    def deliver_and_crash(
        self,
        rows: list[dict],
        method_name: str,
        after: bool,
        target: type = VersionedTable,
    ) -> None:
        """Run a micro-batch and inject a failure just before or after it calls ``method_name`` on ``target``."""
        original = getattr(target, method_name)

        def inject_failure(*args):
            if after:
                original(*args)
            raise RuntimeError("killed")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(target, method_name, inject_failure)
            self.deliver(rows)


@pytest.mark.parametrize("after_saving_heads", [False, True])
def test_block_times_recover_after_crash(store, after_saving_heads):
    feed = FileFeed(store, schemas.HEAD_FEED, heads.stream_block_times)
    feed.deliver([head(2, 11), head(1, 10), head(3, 5, "domain")])
    feed.deliver_and_crash(
        [head(4, 12), head(5, 13, timestamp_ms=None), head(6, 13)],
        "replace",
        after_saving_heads,
    )
    feed.deliver([head(7, 13), head(8, 14)], [], [head(9, 6, "domain")])
    assert collect_sorted_values(
        store.read_block_times(with_arrival_id=True), "arrival_id"
    ) == [2, 4, 6, 8, 9]


@pytest.mark.parametrize("after_saving_heads", [False, True])
def test_reorg_alerts_recover_after_crash(store, after_saving_heads):
    feed = FileFeed(store, schemas.HEAD_FEED, heads.stream_reorg_edges)
    feed.deliver([head(1, 10), head(2, 10)])
    feed.deliver_and_crash(
        [head(3, 9), head(4, 10, parent_hash="rival")], "replace", after_saving_heads
    )
    feed.deliver([head(5, 11)], [head(6, 20)])
    alerts = sorted(collect_rows(heads.read_reorg_alerts(store), "arrival_id", "kind"))
    assert alerts == [(2, "repeat"), (3, "rollback"), (4, "other_parent"), (6, "jump")]


def test_late_batch_is_processed_in_delivery_order(store):
    FileFeed(store, schemas.HEAD_FEED, heads.stream_reorg_edges).deliver(
        [head(5, 10)], [head(1, 7)], [head(6, 8)]
    )
    assert collect_rows(heads.read_reorg_alerts(store), "arrival_id", "kind") == [
        (1, "rollback")
    ]


def test_long_running_stream_rolls_files_by_trigger_and_row_count(spark, store):
    store = Store(
        spark, store.root, replace(store.settings, trigger_ms=100, rows_per_file=2)
    )
    batches = [head(n, 10 + n) for n in range(4)], [head(4, 14)]
    query = FileFeed(store, schemas.HEAD_FEED, heads.stream_block_times).start(
        *batches, drain=False
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert len(build.read_data_files(store.block_times_folder)) == 3
    assert spark.conf.get(STATE_PROVIDER_KEY, None) is None


def domain_head(arrival_id, consensus_height, **overrides):
    return head(
        arrival_id,
        arrival_id,
        "domain",
        digest_logs=[build.link_log(f"C{consensus_height}")],
        **overrides,
    )


def test_latency_join_matches_across_restarts_without_state_store(store):
    feed = FileFeed(store, schemas.HEAD_FEED, heads.stream_cross_chain_latency)
    feed.deliver([head(1, 10), domain_head(2, 11)])
    feed.deliver([head(3, 11), domain_head(601, 10), domain_head(602, 10)])
    query = feed.start(
        [head(9000, 12), domain_head(9001, 12)], [head(9002, 13)], [head(9003, 14)]
    )
    query.awaitTermination()

    pairs = sorted(
        collect_rows(
            heads.read_latencies(store),
            "domain_arrival_id",
            "consensus_arrival_id",
            "arrival_lag_us",
        )
    )
    assert pairs == [(2, 3, -1_000_000), (601, 1, 600_000_000), (9001, 9000, 1_000_000)]
    assert not query.lastProgress["stateOperators"]


@pytest.mark.parametrize("batch_size", [6, 2, 1])
def test_latency_join_is_independent_of_batch_size_with_out_of_order_timestamps(
    store, batch_size
):
    early, late = (
        {"received_at": build.wall_clock(build.T0 + days * build.DAY_MS)}
        for days in (0, 30)
    )
    rows = [head(1, 10, **early), head(2, 11, **late), domain_head(3, 11, **late)]
    rows += [
        head(4, 12, **early),
        domain_head(5, 12, **early),
        domain_head(6, 10, **early),
    ]
    batches = (rows[offset : offset + batch_size] for offset in range(0, 6, batch_size))
    FileFeed(store, schemas.HEAD_FEED, heads.stream_cross_chain_latency).deliver(
        *batches
    )
    assert sorted(
        collect_rows(heads.read_latencies(store), *heads.LATENCIES_SCHEMA.names[:2])
    ) == [(3, 2), (5, 4), (6, 1)]


@pytest.mark.parametrize("after_logging", [False, True])
def test_latency_join_recovers_after_crash(store, after_logging):
    feed = FileFeed(store, schemas.HEAD_FEED, heads.stream_cross_chain_latency)
    feed.deliver([head(1, 10)])
    feed.deliver_and_crash(
        [domain_head(2, 10), head(3, 11)], "append", after_logging, RangePartitionedLog
    )
    feed.deliver([domain_head(4, 11)])
    assert sorted(
        collect_rows(heads.read_latencies(store), *heads.LATENCIES_SCHEMA.names[:2])
    ) == [(2, 1), (4, 3)]


def test_latest_heads_are_read_without_listing_history(store, monkeypatch):
    listing_sizes = record_calls(
        monkeypatch, files, "entries", lambda names, *_: len(names)
    )
    FileFeed(store, schemas.HEAD_FEED, heads.stream_reorg_edges).deliver(
        *([head(n, n)] for n in range(4))
    )
    assert max(listing_sizes) == 1


def test_backfilled_and_redelivered_offline_events_are_deduplicated(spark, store):
    blocks = [
        block(
            height,
            events=[
                epoch_completed_event(0, height),
                *[operator_offline_event(1, 0, 0, 9, 5)] * 2,
            ],
        )
        for height in (1, 2, 3)
    ]
    backfill_offline_events(make_df(spark, schemas.RAW_BLOCKS, blocks[:1]), store)
    feed = FileFeed(store, schemas.RAW_BLOCKS, monitors.stream_offline_events)
    feed.deliver([blocks[2], blocks[2]], blocks)
    feed.deliver(blocks)
    assert collect_sorted_values(store.read_offline_events(), "block_number") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_window_metrics_include_arbitrarily_late_rows(store):
    feed = FileFeed(store, schemas.BLOCK_TIMES, monitors.stream_window_metrics)
    feed.deliver([block_time(1, 0), block_time(2, 400 * build.DAY_MS)])
    feed.deliver_and_crash([block_time(3, 1, delta=20_000)], "upsert", after=True)
    feed.deliver()
    windows_df = monitors.window_metrics_table(store).read().orderBy("window_start")
    assert collect_rows(windows_df, "row_count", "mean_ms", "outliers") == [
        (2, 13_000, 1),
        (1, 6000, 0),
    ]


def test_row_is_counted_in_each_overlapping_sliding_window(store):
    def stream_sliding_metrics(stream_df, store, drain):
        return monitors.stream_window_metrics(
            stream_df, store, drain, "1 hour", "20 minutes"
        )

    FileFeed(store, schemas.BLOCK_TIMES, stream_sliding_metrics).deliver(
        [block_time(1)]
    )
    assert collect_sorted_values(
        monitors.window_metrics_table(store).read(), "row_count"
    ) == [1, 1, 1]


def test_operator_totals_ignore_reruns_and_replays(store):
    feed = FileFeed(store, schemas.OFFLINE_EVENTS, monitors.stream_operator_totals)
    feed.deliver([offline_event_row(), offline_event_row(operator_id=2)])
    feed.deliver_and_crash(
        [offline_event_row(ingestion_ts_ms=2), offline_event_row(60, at=-build.DAY_MS)],
        "upsert",
        after=True,
    )
    feed.deliver()
    totals = collect_rows(
        monitors.operator_totals_table(store).read(),
        "operator_id",
        "times_flagged",
        "total_shortfall",
    )
    assert sorted(totals) == [(1, 2, 78), (2, 1, 69)]


def test_equivocations_are_detected_across_batches(store):
    feed = FileFeed(store, schemas.BUNDLES, monitors.stream_equivocations)
    feed.deliver(
        [bundle_row(5, 0, 7, 100), bundle_row(5, 1, 8, 100)],
        [bundle_row(5, 1, 8, 100), bundle_row(1, 0, 7, 100)],
    )
    assert collect_rows(monitors.equivocations_table(store).read()) == [
        (7, 100, 2, 1, 5, False)
    ]
    feed.deliver_and_crash(
        [bundle_row(9, 0, 7, 100), bundle_row(5, 2, 7, 100)], "upsert", after=False
    )
    feed.deliver()
    assert collect_rows(monitors.equivocations_table(store).read()) == [
        (7, 100, 4, 1, 9, True)
    ]


def test_unrelated_batch_does_not_upsert_equivocations(store):
    feed = FileFeed(store, schemas.BUNDLES, monitors.stream_equivocations)
    feed.deliver([bundle_row(5, 0, 7, 100), bundle_row(6, 0, 7, 100)])
    files_before = build.read_data_files(monitors.equivocations_table(store).folder)
    feed.deliver(
        [bundle_row(7, 0, 7, 99), bundle_row(7, 1, 8, 100), bundle_row(7, 2, 7, 101)]
    )
    assert (
        build.read_data_files(monitors.equivocations_table(store).folder)
        == files_before
    )
