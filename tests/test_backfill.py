"""Tests for the backfill jobs: output, range planning, idempotency and crash recovery."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, raise_error, when

from ledger_metrics import Settings, Store, schemas
from ledger_metrics.jobs import backfill
from ledger_metrics.jobs.backfill import (
    FULL_HISTORY,
    BlockTimesRun,
    OfflineRun,
    RangeRequest,
)
from ledger_metrics.jobs.journal import Journal
from ledger_metrics.operators import block_stats, cross_chain
from ledger_metrics.operators.blocks import DELTA
from ledger_metrics.operators.ranges import HeightRange
from ledger_metrics.sources import files
from tests.builders import (
    BUNDLE_EVENT,
    SEGMENT_EVENT,
    T0,
    block,
    block_time,
    epoch_completed_event,
    read_data_files,
    event,
    operator_offline_event,
    make_df,
    link_log,
)
from tests.compare import (
    assert_same_rows,
    fail_after_first_call,
    record_calls,
    collect_rows,
    collect_sorted_values,
)
from tests.tasks import make_long_chain, watch_appends

CONSENSUS_BLOCKS = [
    block(100, 0, events=[BUNDLE_EVENT]),
    block(101, 6000, events=[BUNDLE_EVENT, BUNDLE_EVENT]),
    block(102, 10_000, events=[]),
    block(
        103,
        extrinsics=None,
        state_timestamp_ms=T0 + 18_000,
        events=[SEGMENT_EVENT, BUNDLE_EVENT],
    ),
    block(104, 24_000, parent_hash="ffff", events=[BUNDLE_EVENT]),
    block(105, 24_000),
    block(106, 54_000, events=[BUNDLE_EVENT]),
    block(107, 60_000, events=[event("other.BundleStored")]),
    block(108, extrinsics=[]),
    block(109, 70_000),
]

DOMAIN_BLOCKS = [
    block(1, 500, "domain", digest_logs=[link_log("c100")]),
    block(
        2,
        6500,
        "domain",
        digest_logs=[link_log("x", engine_id="0x00"), link_log("C101")],
    ),
    block(3, 18_500, "domain", digest_logs=[link_log("c103"), link_log("c999")]),
    block(4, 24_500, "domain", digest_logs=[link_log("c104")]),
    block(5, 40_500, "domain", digest_logs=[link_log("c105", kind="Seal")]),
    block(6, 54_500, "domain", digest_logs=[link_log("c106")]),
]

EPOCH_BLOCKS = [
    block(
        200,
        events=[epoch_completed_event(0, 7), operator_offline_event(1, 0, 0, 300, 247)],
    ),
    block(201, events=[operator_offline_event(2, 0, 68, 100, 69)]),
    block(
        202,
        events=[epoch_completed_event(0, 8), operator_offline_event(3, 1, 13, 32, 14)],
    ),
    block(
        203,
        events=[
            epoch_completed_event(0, 9),
            epoch_completed_event(0, 10),
            operator_offline_event(1, 0, 0, 0, 0),
            operator_offline_event(1, 0, 0, 0, 0),
        ],
    ),
    block(
        204,
        events=[
            epoch_completed_event(0, 11),
            operator_offline_event("n/a", 0, 0, 9, 9),
        ],
    ),
    block(
        205,
        events=[
            operator_offline_event(4, 0, 3805, 4000, 3808),
            epoch_completed_event(0, 12),
        ],
    ),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, schemas.RAW_BLOCKS, CONSENSUS_BLOCKS * 2 + DOMAIN_BLOCKS)


@pytest.fixture(scope="module")
def line(spark):
    return make_df(spark, schemas.RAW_BLOCKS, map(block, range(1, 41)))


@pytest.fixture(scope="module")
def epoch_blocks(spark):
    return make_df(spark, schemas.RAW_BLOCKS, EPOCH_BLOCKS * 2)


def heights(store) -> list[int]:
    return collect_sorted_values(store.read_block_times(), "block_number")


def test_consensus_backfill_writes_rows_and_reports_issues(raw, store):
    run = backfill.backfill_block_times(
        raw, store, "consensus", RangeRequest(start=100)
    )

    jan_1, jan_2 = date(2024, 1, 1), date(2024, 1, 2)
    assert_same_rows(
        collect_rows(
            store.read_block_times(),
            "block_number",
            DELTA,
            "contained_store_segment_headers",
            "bundle_count",
            "date",
        ),
        [
            (101, 6000, False, 2, jan_1),
            (102, 4000, False, 0, jan_1),
            (103, 8000, True, 1, jan_1),
            (105, 0, False, 0, jan_2),
            (106, 30_000, False, 1, jan_2),
            (107, 6000, False, 0, jan_2),
        ],
    )
    assert run == BlockTimesRun(
        HeightRange(100, 109), rows=6, no_time=1, gap=1, parent_mismatch=1
    )
    issues = collect_rows(
        store.table("backfill_issues/consensus").read(), "block_number", "issue"
    )
    assert sorted(issues) == [(104, "parent_mismatch"), (108, "no_time"), (109, "gap")]
    [summary] = collect_rows(
        block_stats.block_time_summary(store.read_block_times(), exact=True)
    )
    assert summary[1:] == pytest.approx(
        (6, 6000, 19_000, 28_900, 9000, 10_639.5489, 30_000)
    )


def test_backfilled_domain_links_feed_gap_analysis(raw, store):
    runs = backfill.backfill_chains(raw, store, FULL_HISTORY)

    assert runs["domain"].unresolved_link == 1
    assert collect_rows(
        store.table("backfill_issues/domain").read(), "block_number", "issue"
    ) == [(5, "unresolved_link")]
    gap_df = cross_chain.domain_gap(
        store.read_block_times("consensus"), store.read_block_times("domain")
    )
    assert_same_rows(
        collect_rows(gap_df), [(101, 106, 5, 9600.0, 2000.0, 0.8, 12_000.0, 9500.0)]
    )


def test_chain_and_event_names_are_configurable(spark, store):
    custom_store = Store(
        spark,
        store.root,
        replace(store.settings, consensus_chain="core", segment_event="vault.Sealed"),
    )
    blocks = [
        block(height, chain="core", events=[event("vault.Sealed")]) for height in (1, 2)
    ]
    backfill.backfill_chains(make_df(spark, schemas.RAW_BLOCKS, blocks), custom_store)
    assert collect_rows(
        custom_store.read_block_times(), "chain", "contained_store_segment_headers"
    ) == [("core", True)]


@pytest.mark.parametrize(
    ("settings", "asked", "highest_stored", "expected"),
    [
        ({}, {}, None, (4936, 9936)),
        ({}, {}, 9000, (9000, 9936)),
        ({}, {"start": 9990, "end": 10_000}, 9000, (9990, 10_000)),
        ({}, {"start": 0}, 9000, (0, 9936)),
        ({"start": 5, "end": 50}, {}, 9000, (5, 50)),
        ({"start": 5, "end": 50}, {"start": 7, "end": 70}, None, (7, 70)),
        (
            {"consensus_depth": 10, "domain_depth": 99, "lookback": 20_000},
            {},
            None,
            (1, 9990),
        ),
        ({"consensus_depth": 10}, {"depth": 0, "start": 1}, None, (1, 10_000)),
        ({}, {"start_time_ms": T0 + 50, "count": 10}, None, (20, 29)),
        ({}, {"start_time_ms": -1}, None, (10, 9936)),
        ({}, {"start": 9930, "count": 100}, None, (9930, 9936)),
        ({}, {"start_time_ms": 2 * T0}, None, (10_001, 9936)),
    ],
)
def test_range_precedence_is_arguments_then_settings_then_defaults(
    spark, store, settings, asked, highest_stored, expected
):
    store = Store(spark, store.root, Settings(**settings))
    raw_df = make_df(
        spark,
        schemas.RAW_BLOCKS,
        [block(10, 0), block(20, 900), block(30, 50), block(10_000)],
    )
    if highest_stored:
        store.write_block_times(
            make_df(spark, schemas.BLOCK_TIMES, [block_time(highest_stored)])
        )
    assert backfill.plan_block_times(
        raw_df, store, "consensus", RangeRequest(**asked)
    ) == HeightRange(*expected)


@pytest.mark.parametrize(
    "asked",
    [
        {"start": -1},
        {"end": 1.5},
        {"depth": "3"},
        {"count": 0},
        {"start": 1, "start_time_ms": 1},
        {"end": 1, "count": 1},
    ],
)
def test_invalid_ranges_are_rejected(asked):
    with pytest.raises(ValueError):
        RangeRequest(**asked)


def test_unknown_chain_is_rejected(line, store):
    with pytest.raises(ValueError, match="chain must be one of"):
        backfill.backfill_block_times(line, store, "elsewhere")


def test_empty_range_writes_nothing(line, store):
    backfill.backfill_chains(line, store, RangeRequest(start=30, end=20))
    backfill.backfill_offline_events(line, store, RangeRequest(start=30, end=20))
    assert not Path(store.root).exists()


def test_incremental_runs_match_single_run(line, store):
    backfill.backfill_block_times(line.filter("block_number <= 20"), store, "consensus")
    files_before = read_data_files(store.block_times_folder)
    backfill.backfill_block_times(line, store, "consensus")

    assert heights(store) == list(range(2, 41))
    assert files_before.items() <= read_data_files(store.block_times_folder).items()


def test_rerun_writes_no_new_files(line, store):
    backfill.backfill_block_times(line, store, "consensus", FULL_HISTORY)
    files_before = read_data_files(store.block_times_folder)
    backfill.backfill_block_times(line, store, "consensus", FULL_HISTORY)
    backfill.backfill_block_times(line, store, "consensus")
    assert read_data_files(store.block_times_folder) == files_before


def simulate_interrupted_commit(source_dir: Path, target_dir: Path) -> None:
    """Copy completed output to simulate a write killed mid-commit: some files committed, the rest still staged."""
    staging_dir = target_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    for index, path in enumerate(sorted(source_dir.rglob("*.parquet"))):
        target = (staging_dir if index % 2 == 0 else target_dir) / path.relative_to(
            source_dir
        )
        target.parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(path, target)
    # Simulate a partial write with a deliberately truncated Parquet file.
    (staging_dir / "date=2024-01-01").mkdir(exist_ok=True)
    (staging_dir / "date=2024-01-01" / "part-torn.parquet").write_bytes(b"PAR1")


def test_restart_completes_interrupted_block_time_write(spark, line, store, tmp_path):
    clean_store = Store(
        spark, str(tmp_path / "clean"), replace(store.settings, rows_per_file=5)
    )
    backfill.backfill_block_times(line, clean_store, "consensus", FULL_HISTORY)
    simulate_interrupted_commit(
        *(Path(s.block_times_folder) / "chain=consensus" for s in (clean_store, store))
    )
    assert 0 < len(heights(store)) < 39

    backfill.backfill_block_times(line, store, "consensus", FULL_HISTORY)
    assert heights(store) == list(range(2, 41))


def test_resumes_from_start_of_interrupted_run(line, store, monkeypatch):
    backfill.backfill_block_times(line, store, "consensus", RangeRequest(end=10))
    original_append = store.append_chain

    def append_highest_blocks_then_fail(df, chain, **options):
        original_append(df.filter("block_number > 30"), chain, **options)
        raise RuntimeError("killed")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(store, "append_chain", append_highest_blocks_then_fail)
        backfill.backfill_block_times(line, store, "consensus")

    assert backfill.backfill_block_times(
        line, store, "consensus"
    ).heights == HeightRange(10, 40)
    assert heights(store) == list(range(2, 41))
    assert backfill.plan_block_times(
        line, store, "consensus", RangeRequest()
    ) == HeightRange(40, 40)


def test_range_stays_pending_until_later_run_covers_it(store):
    journal = Journal(store, "job")
    with journal.covering(HeightRange(0, 99)):
        assert journal.resume_from(None) == 0
    with pytest.raises(RuntimeError), journal.covering(HeightRange(20, 50)):
        raise RuntimeError("killed")
    with journal.covering(HeightRange(30, 60)):
        pass
    assert [journal.resume_from(stored_height) for stored_height in (None, 5, 61)] == [
        20,
        5,
        20,
    ]


def test_journal_rollover_lists_only_latest_volume_and_keeps_pending_ranges(
    store, monkeypatch
):
    monkeypatch.setattr("ledger_metrics.jobs.journal.VOLUME_ENTRIES", 10)
    journal = Journal(store, "job")
    listing_sizes = record_calls(
        monkeypatch, files, "entries", lambda names, *_: len(names)
    )

    def mark_completed(heights: range) -> None:
        for height in heights:
            with journal.covering(HeightRange(height, height)):
                pass

    mark_completed(range(19))
    assert (
        max(listing_sizes) == 10 + 1
    ), "a full first volume, and the folder of the later ones"
    with pytest.raises(RuntimeError), journal.covering(HeightRange(20, 50)):
        raise RuntimeError("killed")
    mark_completed(range(60, 66))
    assert Journal(store, "job").resume_from(99) == 20


def test_failed_run_commits_nothing(line, store):
    failing_hash_col = when(col("block_number") == 30, raise_error("lost")).otherwise(
        col("hash")
    )
    with pytest.raises(Exception, match="lost"):
        backfill.backfill_block_times(
            line.repartition(2).withColumn("hash", failing_hash_col), store, "consensus"
        )
    assert heights(store) == []


def test_resume_fails_on_unreadable_dataset(line, store):
    # Write a deliberately corrupt Parquet file.
    partition_dir = (
        Path(store.block_times_folder) / "chain=consensus" / "date=2024-01-01"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backfill.backfill_block_times(line, store, "consensus")


def test_offline_backfill_writes_rows_and_reports_counts(epoch_blocks, store):
    run = backfill.backfill_offline_events(epoch_blocks, store)

    assert_same_rows(
        collect_rows(
            store.read_offline_events(),
            "block_number",
            "operator_id",
            "epoch_index",
            "shortfall",
            "shortfall_pct",
        ),
        [
            (200, 1, 7, 247, 82.33),
            (202, 3, 0, 1, 3.13),
            (203, 1, 9, 0, 0.0),
            (203, 1, 9, 0, 0.0),
            (205, 4, 12, 3, 0.07),
        ],
    )
    assert run == OfflineRun(
        HeightRange(1, 205), epoch_completions=6, offline_events=5, unreadable_events=1
    )


def test_run_metrics_need_no_extra_action_and_are_stable_on_rerun(
    raw, epoch_blocks, store, monkeypatch
):
    collected_columns = record_calls(
        monkeypatch, type(raw), "collect", lambda _, df: df.columns
    )
    runs = [
        (
            backfill.backfill_block_times(raw, store, "consensus", FULL_HISTORY).rows,
            backfill.backfill_offline_events(
                epoch_blocks, store, FULL_HISTORY
            ).offline_events,
        )
        for _ in range(2)
    ]
    assert runs == [(6, 5)] * 2 and collected_columns == [["max(block_number)"]] * 4
    assert backfill.backfill_offline_events(raw, store, FULL_HISTORY) == OfflineRun(
        HeightRange(1, 109)
    )


def test_task_retry_does_not_double_count_rows(epoch_blocks, store, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def flaky_append(df, **options):
        Store.append_offline_events(
            store, df.mapInArrow(fail_first_attempt, df.schema), **options
        )

    monkeypatch.setattr(store, "append_offline_events", flaky_append)
    assert backfill.backfill_offline_events(epoch_blocks, store) == OfflineRun(
        HeightRange(1, 205), 6, 5, 1
    )


def test_offline_resume_and_rerun_write_each_event_once(epoch_blocks, store):
    backfill.backfill_offline_events(epoch_blocks, store, RangeRequest(end=202))
    assert backfill.backfill_offline_events(epoch_blocks, store).heights == HeightRange(
        203, 205
    )
    backfill.backfill_offline_events(epoch_blocks, store, FULL_HISTORY)
    assert collect_sorted_values(store.read_offline_events(), "block_number") == [
        200,
        202,
        203,
        203,
        205,
    ]


def test_restart_completes_block_with_partially_written_events(
    spark, epoch_blocks, store, tmp_path
):
    clean_store = Store(
        spark, str(tmp_path / "clean"), replace(store.settings, rows_per_file=1)
    )
    backfill.backfill_offline_events(epoch_blocks, clean_store)
    simulate_interrupted_commit(
        Path(clean_store.offline_events_folder), Path(store.offline_events_folder)
    )
    assert collect_sorted_values(store.read_offline_events(), "block_number") == [
        202,
        203,
    ]

    backfill.backfill_offline_events(epoch_blocks, store, FULL_HISTORY)
    assert collect_sorted_values(store.read_offline_events(), "block_number") == [
        200,
        202,
        203,
        203,
        205,
    ]


def test_long_range_is_chunked_and_resume_skips_completed_chunks(
    spark, store, monkeypatch
):
    chunk_size = spark.sparkContext.defaultParallelism
    raw_df = make_df(
        spark, schemas.RAW_BLOCKS, map(block, range(1, 3 * chunk_size + 2))
    )
    monkeypatch.setattr(backfill, "LEG_HEIGHTS_PER_CORE", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_first_call(patch, store, "append_chain")
        backfill.backfill_block_times(raw_df, store, "consensus", FULL_HISTORY)

    assert backfill.backfill_block_times(
        raw_df, store, "consensus"
    ).heights == HeightRange(chunk_size + 1, 3 * chunk_size + 1)
    assert collect_sorted_values(store.read_block_times(), "block_number") == list(
        range(2, 3 * chunk_size + 2)
    )


def test_issue_report_tasks_do_not_read_valid_blocks(spark, store, monkeypatch):
    raw_df = make_df(spark, schemas.RAW_BLOCKS, map(block, [*range(1, 1001), 2000]))
    input_observation = Observation()
    observe = type(raw_df).observe
    monkeypatch.setattr(
        type(raw_df),
        "observe",
        lambda df, *args: observe(observe(df, input_observation, count("*")), *args),
    )
    run = backfill.backfill_block_times(raw_df, store, "consensus", FULL_HISTORY)

    assert run == BlockTimesRun(HeightRange(1, 2000), rows=999, gap=1)
    assert collect_rows(backfill.read_issues(store, "consensus")) == [
        ("consensus", 2000, "c2000", "gap")
    ]
    assert list(input_observation.get.values()) == [
        2
    ], "the gap, and one tally of all other blocks"


def test_skewed_height_range_is_distributed_across_tasks(spark, store, monkeypatch):
    get_max_task_rows = watch_appends(monkeypatch, store)
    run = backfill.backfill_block_times(
        make_long_chain(spark, 130_000, 8_000_000), store, "consensus", FULL_HISTORY
    )

    assert run == BlockTimesRun(HeightRange(1, 8_000_000), rows=129_999, gap=1)
    assert heights(store) == list(range(2, 130_001))
    assert get_max_task_rows() < 130_000 / 2
