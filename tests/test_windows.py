"""Tests for hourly window finalization, late-arriving rows and window corrections."""

import statistics
from dataclasses import replace

import pytest

from ledger_metrics import Store, schemas
from ledger_metrics.streaming import runner, windows
from ledger_metrics.streaming.log import RangePartitionedLog
from tests.builders import block_time, read_data_files
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.test_streaming import FileFeed

# Offset in milliseconds from the builders' base timestamp to midnight.
MIDNIGHT = 20_000


def row(
    ingestion_ts_ms: int,
    event_minute: float,
    delta_ms: int = 6000,
    chain: str = "consensus",
) -> dict:
    return block_time(
        ingestion_ts_ms,
        MIDNIGHT + round(event_minute * 60_000),
        delta_ms,
        chain,
        ingestion_ts_ms=ingestion_ts_ms,
    )


def make_feed(store: Store) -> FileFeed:
    return FileFeed(store, schemas.BLOCK_TIMES, windows.stream_closed_windows)


def hours(df, *columns: str) -> list[tuple]:
    rows = collect_rows(df, "chain", "window_start", *columns)
    return sorted((chain, start.hour, *rest) for chain, start, *rest in rows)


@pytest.mark.parametrize("cuts", [[], [2, 5, 7]])
def test_late_row_detection_is_independent_of_batch_boundaries(store, cuts):
    rows = [
        row(1, 5, 1000),
        row(2, 69.99),
        row(3, 59, 2000),
        row(4, 70),  # advances the watermark and closes the first window
        row(
            4, 30, 3000
        ),  # on time: same ingestion timestamp as the row that closes the window
        row(5, 10, 10_000),
        row(5, 10, 10_000),
        row(6, -30, 500),  # the only row in a window well behind the watermark
        row(7, 1, chain="domain"),  # each chain has its own watermark
    ]
    make_feed(store).deliver(
        *(rows[start:end] for start, end in zip([0, *cuts], [*cuts, None]))
    )

    assert hours(
        windows.read_published_windows(store), "row_count", "mean_ms", "p50_ms"
    ) == [("consensus", 0, 3, 2000, 2000)]
    assert collect_sorted_values(windows.read_late_rows(store), "hash") == [
        "c5",
        "c5",
        "c6",
    ]
    assert windows.correct_windows(store) == 2
    assert_same_rows(
        hours(
            windows.read_windows(store),
            "closed",
            "late_rows",
            "on_time_mean_ms",
            "row_count",
            "jitter_ms",
        ),
        [
            ("consensus", 23, True, 1, None, 1, None),
            (
                "consensus",
                0,
                True,
                2,
                2000.0,
                5,
                statistics.stdev([1000, 2000, 3000, 10_000, 10_000]),
            ),
            ("consensus", 1, False, 0, 6000.0, 2, 0.0),
            ("domain", 0, False, 0, 6000.0, 1, None),
        ],
    )


def test_state_stays_bounded_with_configured_lateness(spark, store):
    store = Store(spark, store.root, replace(store.settings, lateness_ms=2 * 3_600_000))
    make_feed(store).deliver(
        *(
            [row(hour, 60 * hour) for hour in range(start_hour, start_hour + 700)]
            for start_hour in (0, 700, 1400)
        )
    )
    state_row_counts = [
        runner.state_after(store, windows.JOB_NAME, windows.STATE_NAME, batch_id)
        .read()
        .count()
        for batch_id in range(3)
    ]
    assert (
        state_row_counts == [3, 3, 3]
        and windows.read_published_windows(store).count() == 2097
    )


@pytest.mark.parametrize("after_appending", [False, True])
def test_batch_replay_is_idempotent_and_preserves_duplicate_late_rows(
    store, after_appending
):
    feed = make_feed(store)
    feed.deliver_and_crash(
        [row(1, 0), row(2, 200), row(3, 1), row(3, 1)],
        "append",
        after_appending,
        RangePartitionedLog,
    )
    feed.deliver()
    assert hours(windows.read_published_windows(store), "row_count") == [
        ("consensus", 0, 1)
    ]
    assert collect_sorted_values(windows.read_late_rows(store), "block_number") == [
        3,
        3,
    ]


def test_correction_rewrites_only_windows_with_new_late_rows(store):
    feed = make_feed(store)
    table = windows.corrections_table(store)
    feed.deliver([row(1, 0), row(2, 60), row(3, 300), row(4, 1), row(5, 61)])
    assert windows.correct_windows(store) == 2
    files_before = read_data_files(table.folder)
    assert (
        windows.correct_windows(store) == 0
        and read_data_files(table.folder) == files_before
    )

    feed.deliver([row(6, 2, 12_000)])
    assert windows.correct_windows(store) == 1
    corrected = hours(windows.read_windows(store), "late_rows", "mean_ms")
    assert corrected == [
        ("consensus", 0, 2, 8000),
        ("consensus", 1, 1, 6000),
        ("consensus", 5, 0, 6000),
    ]
