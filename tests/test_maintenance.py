"""Tests for the jobs that clean and repair stored data. Each job must be idempotent."""

from datetime import date

import pytest

from ledger_metrics import Store, schemas
from ledger_metrics.jobs import maintenance, reports, settle
from ledger_metrics.operators import block_stats, heads
from tests.builders import (
    BUNDLE_EVENT,
    DAY_MS,
    T0,
    block,
    block_time,
    read_data_files,
    make_df,
    head,
    offline_event_row,
    wall_clock,
)
from tests.compare import (
    assert_same_rows,
    record_calls,
    collect_rows,
    collect_sorted_values,
)

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def other_store(spark, store, tmp_path):
    return Store(spark, str(tmp_path / "other"), store.settings)


def test_block_time_compaction_is_restartable_and_idempotent(spark, store, other_store):
    rows = [
        block_time(1),
        block_time(1),
        block_time(9),
        block_time(9, hash="new", ingestion_ts_ms=2, date=NEW_YEAR),
    ]
    stored_df = make_df(spark, schemas.BLOCK_TIMES, rows)
    maintenance.compact_block_times(stored_df.filter("block_number = 9"), store)
    compacted_df = maintenance.compact_block_times(stored_df, store)

    assert sorted(collect_rows(compacted_df, "hash", "copies", "refiled")) == [
        ("c1", 2, False),
        ("new", 2, True),
    ]
    assert sorted(collect_rows(store.read_block_times(), "hash", "date")) == [
        ("c1", NEW_YEAR),
        ("new", date(2024, 1, 2)),
    ]
    rerun_df = maintenance.compact_block_times(store.read_block_times(), other_store)
    assert collect_rows(rerun_df, "copies", "refiled") == [(1, False)] * 2


def test_event_compaction_is_restartable_and_idempotent(spark, store, other_store):
    rows = [
        offline_event_row(),
        offline_event_row(ingestion_ts_ms=5, date=date(2023, 12, 31)),
        offline_event_row(submitted=1),
    ]
    stored_df = make_df(spark, schemas.OFFLINE_EVENTS, rows)
    maintenance.compact_offline_events(stored_df.filter("submitted_bundles = 1"), store)

    assert collect_rows(maintenance.compact_offline_events(stored_df, store)) == [
        (NEW_YEAR, 3, 2, 1, 206, 137)
    ]
    assert collect_sorted_values(store.read_offline_events(), "ingestion_ts_ms") == [
        1,
        5,
    ]
    rerun_df = maintenance.compact_offline_events(
        store.read_offline_events(), other_store
    )
    assert collect_rows(rerun_df) == [(NEW_YEAR, 2, 2, 0, 137, 137)]


def test_repair_fills_only_gaps_and_is_idempotent(spark, store):
    store.write_block_times(
        make_df(spark, schemas.BLOCK_TIMES, map(block_time, (2, 5, 7)))
    )
    files_before = read_data_files(store.root)
    refetched = [
        block(height, events=[BUNDLE_EVENT]) for height in (1, 2, 3, 3, 4, 8)
    ] + [block(6, parent_hash="rival")]
    raw_df = make_df(spark, schemas.RAW_BLOCKS, refetched)

    inserted_df = maintenance.repair_missing_heights(raw_df, store)
    assert sorted(collect_rows(inserted_df, "block_number", "parent_source")) == [
        (3, "stored"),
        (4, "raw"),
    ]
    assert maintenance.repair_missing_heights(raw_df, store).isEmpty()
    stored_rows = collect_rows(store.read_block_times(), "block_number", "bundle_count")
    assert sorted(stored_rows) == [(2, 0), (3, 1), (4, 1), (5, 0), (7, 0)]
    assert files_before.items() <= read_data_files(store.root).items()


def test_reconcile_links_is_idempotent(spark, store):
    links = {1: "Kept", 2: "", 3: None}
    domain_df = make_df(
        spark,
        schemas.BLOCK_TIMES,
        [block_time(h, chain="domain", consensus_block_hash=links[h]) for h in links],
    )
    now = wall_clock(T0)
    updates = [
        (1, 1, "x", now),
        (2, 2, "A", now),
        (3, 2, "B", now),
        (4, 2, "", now),
        (5, 3, None, now),
        (6, 9, "y", now),
    ]
    updates = make_df(spark, schemas.LINK_UPDATES, updates)

    merged_df = maintenance.reconcile_links(domain_df, updates, store)
    expected = [
        (1, "Kept", "kept", None),
        (2, "b", "filled", 3),
        (3, None, "unresolved", None),
    ]
    assert_same_rows(
        collect_rows(
            merged_df, "block_number", "consensus_block_hash", "status", "update_id"
        ),
        expected,
    )
    unchanged_columns = [
        name for name in domain_df.columns if name != "consensus_block_hash"
    ]
    assert_same_rows(
        collect_rows(merged_df, *unchanged_columns),
        collect_rows(domain_df, *unchanged_columns),
    )

    rerun_df = maintenance.reconcile_links(merged_df, updates, store)
    assert_same_rows(
        collect_rows(rerun_df, *domain_df.columns),
        collect_rows(merged_df, *domain_df.columns),
    )
    assert collect_sorted_values(
        store.table(maintenance.UNRESOLVED_TABLE).read(), "block_number"
    ) == [3]


def test_settle_heads_is_idempotent(spark, store):
    feed = [head(1, 1), head(2, 2), head(3, 2, hash="rival"), head(4, 3)]
    maintenance.record_heads(make_df(spark, schemas.HEAD_FEED, feed), store)
    raw_df = make_df(spark, schemas.RAW_BLOCKS, map(block, (0, 1, 2, 2)))
    for _ in range(2):
        settled_rows = collect_rows(
            maintenance.settle_heads(raw_df, store), "hash", "rivals", "status"
        )
        assert sorted(settled_rows) == [
            ("c1", 0, "confirmed"),
            ("c2", 1, "replaced"),
            ("c3", 0, "provisional"),
        ]


def test_streamed_block_times_settle_as_blocks_are_confirmed(spark, store, other_store):
    """Height 3 was streamed twice along with a fork block, 4 only on an orphaned fork, and 5 not at all."""
    arrivals = [
        (2, "c2", 1),
        (3, "c3", 2),
        (3, "c3", 3),
        (3, "rival", 4),
        (4, "rival", 5),
        (6, "c6", 6),
    ]
    rows = [
        block_time(height, delta=arrival_id, hash=block_hash, arrival_id=arrival_id)
        for height, block_hash, arrival_id in arrivals
    ]
    store.write_block_times(
        make_df(
            spark, schemas.struct(*schemas.BLOCK_TIMES, arrival_id=schemas.LONG), rows
        )
    )
    files_before = read_data_files(store.root)

    def run_settlement(tip: int) -> tuple[list[tuple], list[int]]:
        raw_df = make_df(spark, schemas.RAW_BLOCKS, map(block, range(tip + 1)))
        settled_df = settle.settle_block_times(raw_df, store, other_store)
        unsettled_heights = collect_sorted_values(
            other_store.table(settle.UNSETTLED_TABLE).read(), "block_number"
        )
        return (
            sorted(
                collect_rows(
                    settled_df,
                    "hash",
                    "delta_since_parent_ms",
                    "status",
                    "dropped_rows",
                )
            ),
            unsettled_heights,
        )

    first_run_rows = [
        ("c2", 1, "confirmed", 0),
        ("c3", 3, "confirmed", 2),
        ("c4", 6000, "replaced", 1),
    ]
    assert run_settlement(tip=4) == (first_run_rows, [6])
    assert (
        run_settlement(tip=9)
        == run_settlement(tip=9)
        == ([*first_run_rows, ("c5", 6000, "added", 0), ("c6", 6, "confirmed", 0)], [])
    )
    assert read_data_files(store.root) == files_before


def test_incremental_run_settles_only_new_heights_and_gaps(
    spark, store, other_store, monkeypatch
):
    """Height 50 was not streamed, and its raw block arrives late."""
    rows = [
        block_time(height, arrival_id=height)
        for height in range(2, 300)
        if height != 50
    ]
    store.write_block_times(
        make_df(
            spark, schemas.struct(*schemas.BLOCK_TIMES, arrival_id=schemas.LONG), rows
        )
    )
    raw_df = make_df(spark, schemas.RAW_BLOCKS, map(block, range(299)))
    settle.settle_block_times(
        raw_df.filter("block_number < 297 AND block_number != 50"), store, other_store
    )

    input_heights = record_calls(
        monkeypatch,
        heads,
        "settled_block_times",
        lambda _, *dfs: [collect_sorted_values(df, "block_number") for df in dfs],
    )
    settled_df = settle.settle_block_times(raw_df, store, other_store)
    assert input_heights == [[[297, 298], [50, 297, 298]]]
    assert collect_sorted_values(settled_df, "block_number") == list(range(2, 299))
    assert (
        other_store.table(settle.HOLES_TABLE)
        .read()
        .filter("chain = 'consensus'")
        .count()
        == 2
    )


def test_late_rows_refresh_only_affected_daily_summaries(spark, store):
    on_time_rows = [block_time(day, day * DAY_MS) for day in range(3)]
    late_rows = [
        block_time(9, 0, delta=9000),
        block_time(9, 2 * DAY_MS, chain="domain"),
    ]
    maintenance.refresh_daily_summaries(
        make_df(spark, schemas.BLOCK_TIMES, on_time_rows), store
    )

    # The input omits the second day, so that day's summary can only come from the previous run.
    block_times_df = make_df(
        spark,
        schemas.BLOCK_TIMES,
        [on_time_rows[0], on_time_rows[2], on_time_rows[2], *late_rows],
    )
    summaries_df = maintenance.refresh_daily_summaries(
        block_times_df, store, make_df(spark, schemas.BLOCK_TIMES, late_rows)
    )
    rollup_df = block_stats.percentile_rollup(summaries_df).filter(
        "chain = 'consensus'"
    )
    assert sorted(collect_rows(rollup_df, "period", "row_count", "max_ms")) == [
        ("2024-01", 4, 9000),
        ("2024-01-01", 2, 9000),
        ("2024-01-02", 1, 6000),
        ("2024-01-03", 1, 6000),
        ("all", 4, 9000),
    ]


def test_rerun_overwrites_reports(spark, store):
    for operators in ([1, 2], [3]):
        events_df = make_df(
            spark,
            schemas.OFFLINE_EVENTS,
            [offline_event_row(operator_id=operator) for operator in operators],
        )
        reports.write_reports(events_df, store, reports.SUMMARY_REPORTS)

    assert collect_sorted_values(
        store.table("operator_leaderboard").read(), "operator_id"
    ) == [3]
    assert {"first_event", "last_event"} <= set(
        store.table("quick_summary").read().columns
    )
    assert "timestamp_utc" in store.table("recent_brief").read().columns
