"""Tests for scheduled dataset maintenance, including idempotency and recovery from an interrupted run."""

from datetime import date

import pytest

from ledger_metrics import Store, schemas
from ledger_metrics.jobs import maintenance, upkeep
from ledger_metrics.sources.generations import Generations
from tests.builders import (
    BUNDLE_EVENT,
    T0,
    block,
    block_time,
    read_data_files,
    make_df,
    wall_clock,
)
from tests.compare import collect_rows, collect_sorted_values
from tests.tasks import make_long_chain, watch_appends

# Height 2 is duplicated and 5 is in the wrong date partition.
# Of the missing heights, 3 can be refetched and 4 cannot; 6 and 7 are new.
STORED_ROWS = [
    block_time(1),
    block_time(2, hash="old"),
    block_time(2, ingestion_ts_ms=2),
    block_time(5, date=date(2024, 1, 1)),
    *(block_time(height, chain="domain") for height in (1, 2)),
]


@pytest.fixture
def maintain(spark, store):
    store.write_block_times(
        make_df(spark, schemas.BLOCK_TIMES, STORED_ROWS), skip_stored=False
    )
    raw_df = make_df(
        spark,
        schemas.RAW_BLOCKS,
        [block(height, events=[BUNDLE_EVENT]) for height in (3, 5, 6, 7)],
    )
    updates_df = make_df(spark, schemas.LINK_UPDATES, [(1, 2, "C2", wall_clock(T0))])
    return lambda: upkeep.maintain_block_times(raw_df, updates_df, store)


def test_maintenance_stages_are_cumulative_and_idempotent(spark, store, maintain):
    files_before = read_data_files(store.root)
    index = store.height_index("consensus")
    index.refresh()
    health_df = maintain()

    assert sorted(
        collect_rows(
            health_df.filter("chain = 'consensus'").drop("chain", "unresolved_links")
        )
    ) == [
        ("compacted", 3, 2, 0, 0, 0, 5, 18_000, 0),
        ("reconciled", 6, 1, 0, 0, 0, 7, 36_000, 3),
        ("repaired", 6, 1, 0, 0, 0, 7, 36_000, 3),
        ("resumed", 5, 2, 0, 0, 0, 7, 30_000, 2),
        ("stored", 4, 2, 1, 0, 1, 5, 24_000, 0),
    ]
    links = collect_rows(
        Store(spark, store.root).read_block_times("domain"),
        "block_number",
        "consensus_block_hash",
    )
    assert sorted(links) == [(1, None), (2, "c2")]
    assert collect_rows(
        store.table(upkeep.MISSING_TABLE).read(), "first_missing", "last_missing"
    ) == [(4, 4)]
    assert collect_sorted_values(
        store.table(maintenance.UNRESOLVED_TABLE).read(), "block_number"
    ) == [1]
    assert collect_sorted_values(index.table.read(), "last_block") == [3, 7]
    assert files_before.items() <= read_data_files(store.root).items()

    files_after_first_run = read_data_files(store.block_times_folder)
    assert maintain().drop("stage").distinct().count() == 2
    assert read_data_files(store.block_times_folder) == files_after_first_run


def test_interrupted_compaction_is_invisible_to_readers_and_next_run_recovers(
    store, maintain, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Generations, "publish", lambda *_: 1 / 0)
        maintain()
    assert collect_sorted_values(
        store.read_block_times("consensus"), "block_number"
    ) == [1, 2, 2, 5]
    maintain()
    assert collect_sorted_values(
        store.read_block_times("consensus"), "block_number"
    ) == [1, 2, 3, 5, 6, 7]
    assert store.generations.superseded() == [store.path("generations/000000001")]


def test_large_backfill_is_distributed_across_tasks(spark, store, monkeypatch):
    store.write_block_times(make_df(spark, schemas.BLOCK_TIMES, [block_time(1)]))
    get_max_rows_per_task = watch_appends(monkeypatch, store)
    raw_df = make_long_chain(spark, 65_000, 8_000_000)
    empty_updates_df = make_df(spark, schemas.LINK_UPDATES, [])
    health_df = upkeep.maintain_block_times(raw_df, empty_updates_df, store)

    assert collect_rows(
        health_df.filter("stage = 'reconciled'"), "row_count", "missing_heights"
    ) == [(65_000, 0)]
    assert get_max_rows_per_task() < 65_000 * 0.6
