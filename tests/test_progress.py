"""Tests for the progress tables across restarts and their reconciliation with the dataset."""

from functools import partial

import pytest

from ledger_metrics import Store, schemas
from ledger_metrics.streaming import heads, monitors, progress
from tests.builders import T0, block_time, make_df, head, offline_event_row, wall_clock
from tests.compare import collect_rows
from tests.test_streaming import FileFeed


@pytest.mark.parametrize("after_accounting", [False, True])
def test_batches_are_logged_exactly_once_after_crash(store, after_accounting):
    feed = FileFeed(
        store, schemas.HEAD_FEED, partial(heads.stream_block_times, accounted=True)
    )
    with progress.monitoring(store):
        feed.deliver([head(1, 0), head(7, 1)])
        second_batch = [
            head(8, 1),
            head(9, 2, timestamp_ms=None),
            head(15, 2),
            head(16, 1, "other"),
        ]
        feed.deliver_and_crash(
            second_batch, "account_for_heads", after_accounting, progress
        )
        feed.deliver([])

    assert sorted(collect_rows(progress.summarize_heads(store))) == [
        ("consensus", 5, 1, 2, 2, 15, 1750.0, 3000, 2, 2),
        ("domain", 0, 0, 0, 0, None, None, None, 0, 2),
    ]
    assert set(
        collect_rows(progress.read_head_metrics(store), "batch_id", "state_rows")
    ) == {(0, 1), (1, 2), (2, 2)}
    assert progress.audit_written_rows(store) == {}

    batches = sorted(
        collect_rows(
            progress.read_batches(store),
            "job",
            "batch_id",
            "input_rows",
            "lag_ms",
            "started_at",
        )
    )
    assert [batch[:3] for batch in batches] == [
        ("block_times", 0, 2),
        ("block_times", 1, 4),
        ("block_times", 2, 0),
    ]
    assert (
        wall_clock(T0 + 6000 + batches[0][3]) == batches[0][4] and batches[2][3] is None
    )


def test_audit_reports_rows_missing_from_progress_log(spark, store, caplog):
    rows = [block_time(1, arrival_id=1), block_time(2)]
    store.write_block_times(
        make_df(
            spark, schemas.struct(*schemas.BLOCK_TIMES, arrival_id=schemas.LONG), rows
        )
    )
    assert progress.audit_written_rows(store) == {"consensus": 1}
    assert "differs from the progress log by +1 rows" in caplog.text


def test_listener_logs_state_metrics_only_for_its_own_store(spark, store, tmp_path):
    other_store = Store(spark, f"{store.root}-other")
    with progress.monitoring(store), progress.monitoring(other_store):
        events = [
            offline_event_row(operator_id=operator_id) for operator_id in range(3)
        ]
        FileFeed(
            store, schemas.OFFLINE_EVENTS, monitors.stream_operator_totals
        ).deliver(events)
    [(job, state_rows, state_bytes)] = collect_rows(
        progress.read_batches(store), "job", "store_rows", "store_bytes"
    )
    assert (job, state_rows) == ("operator_totals", 6) and state_bytes > 0
    assert progress.read_batches(other_store).isEmpty()
