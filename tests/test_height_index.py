"""Tests for the height index: partition pruning, and complete results when the index is missing or stale."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledger_metrics import schemas
from ledger_metrics.jobs import backfill
from ledger_metrics.sources.height_index import HeightIndex
from tests.builders import (
    DAY_MS,
    block,
    block_time,
    epoch_completed_event,
    read_data_files,
    operator_offline_event,
    make_df,
    offline_event_row,
    write_parquet_file,
)
from tests.compare import (
    record_calls,
    collect_rows,
    session_conf,
    collect_sorted_values,
)
from tests.test_plans import get_physical_plan


def make_dated_row(height: int, **columns) -> dict:
    """Build a block-time row dated at ten heights per day, starting on January 1."""
    return block_time(height, height // 10 * DAY_MS, **columns)


@pytest.fixture
def dataset(spark, store):
    """Return a store with five date partitions, with height 45 misplaced in the second."""
    rows = [make_dated_row(height) for height in range(50) if height != 45] + [
        make_dated_row(45, date=date(2024, 1, 2))
    ]
    store.write_block_times(
        make_df(spark, schemas.BLOCK_TIMES, rows), skip_stored=False
    )
    return store


def scanned_days(df) -> list[int]:
    return sorted(
        {int(Path(file_path).parent.name[-2:]) for file_path in df.inputFiles()}
    )


@pytest.mark.parametrize("is_indexed", [False, True])
def test_range_read_prunes_partitions_and_finds_misplaced_rows(dataset, is_indexed):
    if is_indexed:
        dataset.height_index("consensus").refresh()
    for start, end, days in [
        (44, 46, [2, 5]),
        (None, 9, [1]),
        (46, None, [5]),
        (60, 70, []),
    ]:
        df = dataset.read_height_range("consensus", start, end)
        assert scanned_days(df) == days and df.columns == schemas.BLOCK_TIMES.names
        assert (
            collect_sorted_values(df, "block_number")
            == list(range(50))[start : end and end + 1]
        )
    assert dataset.read_height_range("never stored").isEmpty()


def test_resume_point_reads_only_parquet_footers(spark, dataset):
    for path, content in read_data_files(dataset.root).items():
        # Deliberately zero out every data page so that only the footer is readable.
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()

    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        resume_points_df = dataset.resume_points()
        assert "PushedAggregation: [COUNT(*), MAX(block_number)]" in get_physical_plan(
            resume_points_df
        )
    assert collect_rows(resume_points_df) == [("consensus", 50)]
    raw_df = make_df(spark, schemas.RAW_BLOCKS, [block(60)])
    assert (
        backfill.plan_block_times(
            raw_df, dataset, "consensus", backfill.RangeRequest()
        ).start
        == 49
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_write_reindexes_only_affected_partitions(spark, dataset, monkeypatch):
    index = dataset.height_index("consensus")
    index.refresh()
    reindexed_dates = record_calls(
        monkeypatch,
        HeightIndex,
        "_measured",
        lambda _, index, session, dates: sorted(dates),
    )
    dataset.write_block_times(
        make_df(spark, schemas.BLOCK_TIMES, [make_dated_row(49), make_dated_row(50)]),
        skip_stored=False,
    )

    entries = sorted(
        collect_rows(
            index.table.read(), "date", "row_count", "first_block", "last_block"
        )
    )
    assert entries[3:] == [
        ("2024-01-04", 10, 30, 39),
        ("2024-01-05", 10, 40, 49),
        ("2024-01-06", 1, 50, 50),
    ]
    files_before = read_data_files(index.table.folder)
    index.refresh()
    assert (
        index.extent() == (0, 50)
        and read_data_files(index.table.folder) == files_before
    )
    assert reindexed_dates == [["2024-01-05", "2024-01-06"]]


@contextmanager
def unreadable(folder: str, *days: int) -> Iterator[None]:
    """Temporarily zero out the given days' files, footers included. Size and mtime are preserved so listings don't change."""
    originals = {
        path: data
        for day in days
        for path, data in read_data_files(f"{folder}/date=2024-01-{day:02d}").items()
    }
    assert len(originals) >= len(days)

    def write_preserving_mtime(path: Path, data: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(data)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    for path, data in originals.items():
        write_preserving_mtime(path, bytes(len(data)))
    yield
    for path, data in originals.items():
        write_preserving_mtime(path, data)


def test_block_writes_prune_partitions_when_checking_for_existing_rows(spark, dataset):
    """The domain row's low height must not widen the scan of the consensus chain."""
    index = dataset.height_index("consensus")
    index.refresh()
    raw_df = make_df(
        spark,
        schemas.RAW_BLOCKS,
        [block(height, height // 10 * DAY_MS) for height in range(44, 53)],
    )
    with unreadable(index.folder, 1, 3, 4):
        backfill.backfill_block_times(
            raw_df, dataset, "consensus", backfill.RangeRequest(start=44, end=50)
        )
        backfill.backfill_block_times(raw_df, dataset, "consensus")
        dataset.write_block_times(
            make_df(
                spark,
                schemas.BLOCK_TIMES,
                [
                    make_dated_row(45),
                    make_dated_row(53),
                    make_dated_row(1, chain="domain"),
                ],
            )
        )
    assert collect_sorted_values(
        dataset.read_block_times("consensus"), "block_number"
    ) == list(range(54))
    assert collect_sorted_values(
        dataset.read_block_times("domain"), "block_number"
    ) == [1]


def test_event_writes_prune_partitions_when_checking_for_existing_rows(spark, store):
    def make_events_df(*days: int):
        return make_df(
            spark,
            schemas.OFFLINE_EVENTS,
            [offline_event_row(at=n * DAY_MS, block_number=n + 1) for n in days],
        )

    store.write_offline_events(make_events_df(0, 1, 2))
    store.offline_height_index().refresh()
    transition_events = [
        epoch_completed_event(0, 7),
        operator_offline_event(1, 0, 0, 100, 69),
    ]
    raw_df = make_df(
        spark,
        schemas.RAW_BLOCKS,
        [block(n + 1, n * DAY_MS, events=transition_events) for n in (2, 3)],
    )
    with unreadable(store.offline_events_folder, 1, 2):
        backfill.backfill_offline_events(raw_df, store, backfill.RangeRequest(start=3))
        store.write_offline_events(make_events_df(3, 4))
    assert collect_sorted_values(store.read_offline_events(), "block_number") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_stale_index_does_not_hide_rows_from_external_writer(dataset):
    """The external writer's first column is also an integer, but it is not the height."""
    index = dataset.height_index("consensus")
    index.refresh()
    schema = schemas.struct(timestamp_ms=schemas.LONG, block_number=schemas.LONG)
    write_parquet_file(
        Path(index.folder) / "date=2024-01-01" / "part-1.parquet",
        schema,
        [make_dated_row(77)],
    )
    write_parquet_file(
        Path(index.folder) / "date=2024-02-01" / "part-2.parquet", schema, []
    )
    for _ in range(2):
        assert collect_sorted_values(
            dataset.read_height_range("consensus", 70), "block_number"
        ) == [77]
        assert collect_rows(dataset.resume_points()) == [("consensus", 78)]
        index.refresh()


def test_unpartitioned_dataset_raises_instead_of_reading_as_empty(store):
    write_parquet_file(
        Path(store.height_index("domain").folder) / "part-1.parquet",
        schemas.BLOCK_TIMES,
        [make_dated_row(1)],
    )
    with pytest.raises(ValueError, match="not in folders by date"):
        store.resume_points()
