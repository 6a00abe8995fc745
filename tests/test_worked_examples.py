"""Test queries against small hand-calculated results, independent of both the implementation and its reference SQL."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledger_metrics.plans.catalog import all_queries
from ledger_metrics.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    DAY_MS,
    T0,
    block,
    block_time,
    bundle_row,
    epoch_completed_event,
    event,
    operator_offline_event,
    offline_event_row,
    operator_epoch_row,
    wall_clock,
    write_parquet_file,
)
from tests.compare import assert_same_rows, collect_rows

QUERIES = all_queries()

# Time offsets below are relative to 00:00 on 2 January.
MIDNIGHT, HOUR_MS = 20_000, 3_600_000
JAN_1, JAN_2, JAN_3 = (date(2024, 1, day) for day in (1, 2, 3))


def hour(hour_of_day: int, day: int = 2) -> datetime:
    return datetime(2024, 1, day, hour_of_day)


def consensus(height: int, delta: int = 6000, at: int = 0, **columns) -> dict:
    return block_time(height, MIDNIGHT + at, delta, **columns)


def domain(
    height: int, consensus_hash: str | None, delta: int = 6000, at: int = 0, **columns
) -> dict:
    return block_time(
        height,
        MIDNIGHT + at,
        delta,
        "domain",
        consensus_block_hash=consensus_hash,
        **columns,
    )


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list
    ) -> None:
        for table, rows in tables.items():
            column_names = TABLE_SCHEMAS[table].names
            rows = [
                row if isinstance(row, dict) else dict(zip(column_names, row))
                for row in rows
            ]
            rows = [{**row, "folder_date": row.get("date")} for row in rows]
            write_parquet_file(
                tmp_path / f"{table}.parquet", TABLE_SCHEMAS[table], rows
            )
        assert_same_rows(
            collect_rows(QUERIES[query_name](spark, str(tmp_path))), expected
        )

    return assert_query_result


def test_validate_block_times(check):
    rows = [
        consensus(1, 0),
        consensus(2, -3000),
        consensus(2, 9000, hash="rerun"),
        consensus(3, 6000, parent_hash="rerun", date=JAN_1),
        *[consensus(4, 6000, parent_hash="C3")] * 2,
        consensus(7, 60_000, parent_hash="unknown"),
    ]
    check(
        "validate_block_times",
        [("consensus", 7, 1, 1, 2.0, 2, 2, 1, 2, 1)],
        stored_block_times=rows,
    )


def test_compare_with_explorer(check):
    ts_ms = T0 + MIDNIGHT
    block_ts = wall_clock(ts_ms)
    later_ts = wall_clock(ts_ms + 1)
    explorer_values = [
        (1, " C1 ", block_ts),
        (1, "c1", later_ts),
        (1, "C1", later_ts),
        (2, "c2", block_ts),
        (3, None, None),
        (9, "x", block_ts),
    ]
    expected = [
        ("consensus", 1, "time", "c1", "c1", ts_ms + 1, ts_ms),
        ("consensus", 2, "hash", "c2", "new", ts_ms, ts_ms),
        ("consensus", 3, "hash_and_time", None, "c3", None, ts_ms),
        ("consensus", 9, "not_stored", "x", None, ts_ms, None),
    ]
    stored_rows = [
        *map(consensus, (1, 2, 3, 4)),
        consensus(2, hash="new", ingestion_ts_ms=2),
    ]
    explorer_rows = [("consensus", *values) for values in explorer_values]
    check(
        "compare_with_explorer",
        expected,
        stored_block_times=stored_rows,
        explorer_blocks=explorer_rows,
    )


def test_missing_height_ranges(check):
    stored_rows = [*map(consensus, (2, 2, 3, 5, 5_000_006)), domain(1, None)]
    refetched_blocks = [
        *map(block, (1, 5, 6, 6, 70_000, 5_000_007)),
        block(4, chain="domain"),
    ]
    expected = [("consensus", 4, 4, 1, 0), ("consensus", 6, 5_000_005, 5_000_000, 2)]
    check(
        "missing_height_ranges",
        expected,
        stored_block_times=stored_rows,
        raw_blocks=refetched_blocks,
    )


def test_reorg_edges(check):
    blocks = [
        block(1),
        *[block(2, parent_hash="C1")] * 2,
        block(3, extrinsics=None),
        block(9, parent_hash="c3"),
    ]
    expected = [
        ("consensus", 2, "C1", 1, "c1", "parent_mismatch"),
        ("consensus", 9, "c3", 3, "c3", "gap"),
    ]
    check("reorg_edges", expected, raw_blocks=blocks)


def test_epoch_transition_log_and_ingest_counts(check):
    offline_event = operator_offline_event(1, 0, 0, 9, 5)
    malformed_event = event("domains.DomainEpochCompleted")
    blocks = [
        *[
            block(
                1, events=[epoch_completed_event(0, 1), malformed_event, offline_event]
            )
        ]
        * 2,
        block(2, events=[offline_event]),
        block(3, events=[epoch_completed_event(0, 2)]),
        block(
            50_000,
            events=[
                offline_event,
                event("domains.OperatorOffline"),
                epoch_completed_event(1, 1),
            ],
        ),
        block(4, chain="domain", events=[epoch_completed_event(0, 3)]),
    ]
    check(
        "epoch_transition_log",
        [(1, 2, 1, 2, 1), (3, 1, 0, 3, 1), (50_000, 1, 2, 4, 3)],
        raw_blocks=blocks,
    )
    check("ingest_counts", [(3, 4, 3)])


def test_offline_event_exceptions(check):
    epoch_event = epoch_completed_event(0, 1)
    same_domain_event = operator_offline_event(7, 0, 0, 9, 5)
    other_domain_event = operator_offline_event(8, 1, 0, 9, 5)
    blocks = [
        *[
            block(
                1,
                events=[
                    epoch_event,
                    same_domain_event,
                    other_domain_event,
                    operator_offline_event("x", 0, 0, 9, 5),
                    operator_offline_event(9, 0, -1, 9, 5),
                ],
            )
        ]
        * 2,
        block(
            2,
            events=[epoch_completed_event("zero", 1), same_domain_event],
            extrinsics=None,
        ),
        block(3, events=[other_domain_event, epoch_event], extrinsics=None),
    ]
    expected = [
        (1, 2, 8, "other_domain"),
        (1, 3, None, "unreadable"),
        (1, 4, 9, "unreadable"),
    ]
    check(
        "offline_event_exceptions",
        [*expected, (2, 1, 7, "no_epoch"), (3, 0, 8, "no_time")],
        raw_blocks=blocks,
    )


def test_hourly_percentiles(check):
    rows = [
        consensus(1, -1000),
        consensus(2, 0),
        consensus(3, 10_000, HOUR_MS - 1),
        consensus(4, 7, HOUR_MS),
    ]
    expected = [
        ("consensus", hour(0), 3, 0.0, 8000.0, 9800.0, 10_000),
        ("consensus", hour(1), 1, 7.0, 7.0, 7.0, 7),
    ]
    check("hourly_percentiles", expected, stored_block_times=rows)


def test_rolling_jitter(check):
    rows = [
        consensus(1, 2),
        consensus(2, 4),
        consensus(3, 6, 23 * HOUR_MS),
        consensus(4, 8, 24 * HOUR_MS),
    ]
    expected = [
        ("consensus", "hour", hour(0), 2, 3.0, math.sqrt(2), 2, 3.0, math.sqrt(2)),
        ("consensus", "hour", hour(23), 1, 6.0, None, 3, 4.0, 2.0),
        ("consensus", "hour", hour(0, day=3), 1, 8.0, None, 2, 7.0, math.sqrt(2)),
        ("consensus", "day", hour(0), 3, 4.0, 2.0, 3, 4.0, 2.0),
        ("consensus", "day", hour(0, day=3), 1, 8.0, None, 4, 5.0, math.sqrt(20 / 3)),
    ]
    check("rolling_jitter", expected, stored_block_times=rows)


def test_delta_outliers(check):
    rows = [consensus(1, 18_000), consensus(2, -60_000), *[domain(3, None, 21_000)] * 2]
    check(
        "delta_outliers",
        [("domain", 3, "d3", T0 + MIDNIGHT, 21_000, 3.5)] * 2,
        stored_block_times=rows,
    )


def test_segment_distribution(check):
    segment_flag_by_delta = {0: None, 100: False, 200: False, 5: True}
    rows = [
        consensus(
            1, delta, contained_store_segment_headers=segment_flag_by_delta[delta]
        )
        for delta in segment_flag_by_delta
    ] + [domain(1, None)]
    expected = [
        (False, 3, 100.0, 180.0, 198.0, 100.0, 100.0, 200),
        (True, 1, 5.0, 5.0, 5.0, 5.0, None, 5),
    ]
    check("segment_distribution", expected, stored_block_times=rows)


def test_delta_histogram(check):
    expected = [
        (-1, 1, 0.2, 0.2, 0.0, 0.0),
        (0, 2, 0.4, 0.6, 0.0, 0.0),
        (2, 2, 0.4, 1.0, 5 / 36, 11 / 36),
    ]
    rows = [consensus(1, delta) for delta in (-501, -500, 499, 1500, 2499)]
    check("delta_histogram", expected, stored_block_times=rows)


def test_cross_chain_links(check):
    rows = [
        consensus(1, 1000, 0),
        consensus(2, 2000, 100),
        consensus(3, 3000, 200),
        consensus(4, 8000, 300),
        consensus(5, 11_000, 400),
        consensus(6, 500, HOUR_MS),
        domain(1, None),
        domain(2, "c2", at=100),
        domain(3, "c2", at=200),
        domain(4, "C3"),
        domain(5, "", at=900),
        domain(5, "c4", at=200, ingestion_ts_ms=2),
    ]
    expected_first_hour = [
        ("connected", hour(0), 5000.0, 5000.0),
        ("not_connected", hour(0), 5000.0, 3000.0),
    ]
    check(
        "hourly_connected",
        [*expected_first_hour, ("not_connected", hour(1), 500.0, 500.0)],
        stored_block_times=rows,
    )
    check(
        "linked_hashes",
        [("c2", 2, 2, 2), ("C3", 1, 4, None), ("", 1, 5, None), ("c4", 1, 5, 4)],
    )
    check(
        "linked_span",
        [(2, 4, "2024-01-02T00:00:00.100Z", "2024-01-02T00:00:00.300Z", 1, 5)],
    )
    check("cross_chain_latency", [(3, 0.0, 80.0, 98.0, 0.0, 100.0, 100)])


def test_daily_implied_domain_time(check):
    rows = [consensus(1, 4000), consensus(2, 8000), consensus(3, 5000, DAY_MS)]
    rows += [
        domain(1, "c2", 9000, DAY_MS),
        domain(2, None, 1, DAY_MS),
        domain(3, None, 1, 2 * DAY_MS),
    ]
    expected = [
        (JAN_2, 2, 6000.0, 0.5, 12_000.0, None),
        (JAN_3, 1, 5000.0, 0.0, None, 9000.0),
    ]
    check("daily_implied_domain_time", expected, stored_block_times=rows)


def test_fit_domain_time_model(check):
    """Fit data where domain block time is 3 * consensus block time squared. The last hour has no linked block."""
    rows = [consensus(4, 7, 4 * HOUR_MS), domain(4, None, 7, 4 * HOUR_MS)]
    for n in (1, 2, 3):
        rows += [
            consensus(n, 10**n, n * HOUR_MS),
            domain(n, f"c{n}", 3 * 100**n, n * HOUR_MS),
        ]
    check(
        "fit_domain_time_model", [(3, math.log(3), 2.0, 1.0)], stored_block_times=rows
    )
    check(
        "fit_domain_time_model", [(2, None, None, None)], stored_block_times=rows[:-2]
    )


def test_domain_skip_distribution(check):
    links = {1: "c1", 2: "c2", 3: "c3", 4: "c3", 5: "c1", 6: None, 7: "c3", 9: "c3"}
    rows = [
        *map(consensus, (1, 2, 3)),
        *(
            domain(height, consensus_hash, 1000 * height)
            for height, consensus_hash in links.items()
        ),
    ]
    expected = [(0, 2, 0.5, 2500.0), (-1, 1, 0.25, 4000.0), (-3, 1, 0.25, 5000.0)]
    check("domain_skip_distribution", expected, stored_block_times=rows)


def test_infer_links_from_bundles_and_reconciled_domain_gap(check):
    rows = [consensus(height, 1000 * (height - 9)) for height in range(10, 15)]
    rows += [
        domain(height, "c10" if height == 2 else None, 100 * height)
        for height in range(1, 7)
    ]
    bundles = [
        bundle_row(10, 0, 1, 0),
        bundle_row(11, 0, 1, 0, domain_id=1),
        bundle_row(14, 0, 1, 0),
    ]
    bundles += [
        bundle_row(12, 3, 1, 0, missed_upgrades=1),
        bundle_row(12, 4, 1, 0, missed_upgrades=9),
    ]
    expected_links = [(1, None, None), (3, 2, 12), (4, 2, 12), (5, 2, 14), (6, 2, None)]
    check(
        "infer_links_from_bundles",
        expected_links,
        stored_block_times=rows,
        bundles=bundles,
    )

    expected_stages = [
        ("stored", 5, 1, 1000.0, None, 1.0, 1000.0, 200.0),
        ("updated", 4, 3, 2000.0, 2000.0, 2 / 3, 3000.0, 300.0),
        ("inferred", 2, 5, 3000.0, 3000.0, 0.6, 5000.0, 350.0),
    ]
    check(
        "reconciled_domain_gap",
        expected_stages,
        link_updates=[(1, 4, "C12", wall_clock(T0))],
    )


def test_offline_streaks(check):
    event_specs = [(0, 0, 0), (1, 60, 10), (1, 64, 5), (2, 68, 20), (4, 0, 40)]
    rows = [
        offline_event_row(submitted, at=offset_ms, epoch_index=epoch)
        for epoch, submitted, offset_ms in event_specs
    ]
    rows.append(offline_event_row(at=30, epoch_index=3, domain_id=1))
    expected = [
        (0, 1, 1, 2, 2, 10, T0 + 5, T0 + 20),
        (0, 1, 4, 4, 1, 69, T0 + 40, T0 + 40),
    ]
    check(
        "offline_streaks",
        [*expected, (1, 1, 3, 3, 1, 69, T0 + 30, T0 + 30)],
        stored_offline_events=rows,
    )


def test_offline_vs_network(check):
    deltas = [(0, 0), (0, 20), (1, 19), (1, 21), (2, 30)]
    rows = [consensus(1, delta, hour_of_day * HOUR_MS) for hour_of_day, delta in deltas]
    events = [
        offline_event_row(at=MIDNIGHT + hour_of_day * HOUR_MS)
        for hour_of_day in (1, 2, 2, 9)
    ]
    expected = [("mean_delta", 3, 3, 1.0), ("jitter", 2, 1, -1.0)]
    check(
        "offline_vs_network",
        expected,
        stored_block_times=rows,
        stored_offline_events=events,
    )


def test_election_probabilities_and_predicted_domain_time(check):
    operator_epochs = [
        *[operator_epoch_row(1, 1, submitted_bundles=5)] * 2,
        operator_epoch_row(2, 3),
        operator_epoch_row(1, 0, epoch=2),
        operator_epoch_row(1, 5, epoch=3, b_num=3, b_den=2),
        operator_epoch_row(1, 5, epoch=4, b_den=0),
    ]
    win_probabilities = [
        (1, 1, 4, 0.25, 0.25, True),
        (1, 2, 4, 0.75, 0.75, True),
        (2, 1, 0, None, None, True),
    ]
    win_probabilities += [(3, 1, 5, 1.0, 1.0, False), (4, 1, 5, 1.0, None, False)]
    expected = [
        (0, epoch, operator, Decimal(total_stake), *rest)
        for epoch, operator, total_stake, *rest in win_probabilities
    ]
    check("win_probability", expected, operator_epochs=operator_epochs)

    equal_stake_limit = 1 - math.exp(-1)
    expected_slot_success = [
        (0, 1, 2, 0.75, 13 / 16, equal_stake_limit),
        (0, 2, 1, None, None, equal_stake_limit),
        (0, 3, 1, 1.0, 1.0, 1 - math.exp(-1.5)),
    ]
    check("slot_success", [*expected_slot_success, (0, 4, 1, 1.0, None, None)])
    expected_times = [
        (0, 1, 26 / 27, 6000 * 27 / 26, 2 / 3, 9000.0),
        (0, 3, 1.0, 6000.0, 0.0, None),
    ]
    check(
        "predicted_domain_time",
        [*expected_times, (0, 2, *[None] * 4), (0, 4, *[None] * 4)],
    )


def test_threshold_sweep(check):
    """Two operators each expect 10 bundles in 20 slots, giving thresholds of 3, 2, 0 and below. A third expects only 9."""
    operator_epochs = [
        operator_epoch_row(1, slots=20),
        operator_epoch_row(2, slots=20, submitted_bundles=2),
        operator_epoch_row(3, epoch=2, slots=9),
    ]
    expected = [
        (10, 2, 2, 2, 2 * (1 + 20 + 190) / 2**20),
        (20, 2, 1, 1, 2 * (1 + 20) / 2**20),
    ]
    check(
        "threshold_sweep",
        expected + [(n, 2, 0, 0, 0.0) for n in (100, 1000, 10_000)],
        operator_epochs=operator_epochs,
    )


def test_flag_rate(check):
    operator_epochs = [
        operator_epoch_row(operator, epoch=epoch)
        for operator in (1, 2)
        for epoch in (1, 2, 3, 5)
    ]
    operator_epochs += [
        operator_epoch_row(1, epoch=4, slots=9),
        operator_epoch_row(3, domain_id=1),
    ]
    events = [offline_event_row(epoch_index=epoch) for epoch in (0, 2, 2, 4)]
    expected = [(1, 2, 1, 0.5, True), (2, 2, 0, 0.0, False)]
    check(
        "flag_rate",
        expected,
        operator_epochs=operator_epochs,
        stored_offline_events=events,
    )


def test_offline_event_audit(check):
    """Each of the four operators expects 100 bundles and must submit at least 69."""
    operator_epochs = [
        operator_epoch_row(
            operator, slots=400, submitted_bundles=69 if operator == 3 else None
        )
        for operator in (1, 2, 3, 4)
    ]
    events = [
        offline_event_row(operator_id=operator) for operator in (1, 3, 4, 5, 5)
    ] + [offline_event_row(1, operator_id=4)]
    findings = [
        (2, "missing_event", 0),
        (3, "unexpected_event", 1),
        (4, "different_counts", 2),
    ]
    expected = [(0, 1, *finding) for finding in (*findings, (5, "unknown_operator", 2))]
    check(
        "offline_event_audit",
        expected,
        operator_epochs=[*operator_epochs, operator_epoch_row(1, epoch=2)],
        stored_offline_events=events,
    )


def test_bundle_rate(check):
    rows = [consensus(1, bundle_count=count) for count in (None, 0, 6, 6)] + [
        domain(1, None)
    ]
    check("bundle_rate", [(JAN_2, 4, 3.0, 0.5, 6, 0.5)], stored_block_times=rows)


def test_epoch_model_vs_observed(check):
    epoch_boundaries = [
        (10, 0, 1),
        (14, 0, 2),
        (15, 0, 2),
        (16, 0, 3),
        (20, 0, 5),
        (30, 1, 1),
        (31, 1, 2),
    ]
    blocks = [
        block(height, events=[epoch_completed_event(domain_id, epoch)])
        for height, domain_id, epoch in epoch_boundaries
    ]
    bundles = [
        bundle_row(height, index, 1, 0)
        for height, index in ((10, 0), (11, 0), (11, 0), (11, 1), (14, 0))
    ]
    expected = [(0, 2, 4, 3, 0.5, 6 / 7), (0, 3, 2, 0, 0.0, None)]
    operator_epochs = [operator_epoch_row(1, epoch=2, b_den=2)]
    check(
        "epoch_model_vs_observed",
        expected,
        raw_blocks=blocks,
        bundles=bundles,
        operator_epochs=operator_epochs,
    )


def test_longevity_tradeoff(check):
    """The four distinct bundles are 0, 2, 3 and 9 blocks old. The last has no block before its slot."""
    bundles = [
        bundle_row(6, 0, 1, 61),
        bundle_row(7, 0, 1, 60),
        bundle_row(7, 0, 1, 60),
        bundle_row(8, 0, 1, 51),
        bundle_row(9, 0, 2, 50),
    ]
    stale_counts_by_longevity = {
        1: (3, 2),
        2: (2, 2),
        3: (1, 1),
        5: (1, 1),
        8: (1, 1),
        13: (0, 0),
    }
    expected = [
        (0, longevity, 4, bundle_count, operator_count, bundle_count / 4)
        for longevity, (
            bundle_count,
            operator_count,
        ) in stale_counts_by_longevity.items()
    ]
    check(
        "longevity_tradeoff",
        expected,
        bundles=bundles,
        block_slots=[(5, 50, None), (6, 60, None)],
    )


def test_bundle_limit_usage(check):
    bundles = [
        bundle_row(1, index, 1, 86_399, size_bytes=size)
        for index, size in ((0, 10), (0, 10), (1, 9), (2, None))
    ]
    bundles.append(bundle_row(1, 3, 1, 86_400, domain_id=1, weight=4))
    expected = [
        (0, date(1970, 1, 1), 3, 10, 20, 9.5, None, 1, 0),
        (1, date(1970, 1, 2), 1, None, None, None, 4.0, None, None),
    ]
    check(
        "bundle_limit_usage",
        expected,
        bundles=bundles,
        domain_configs=[(0, 3, 4, 43, 80)],
    )


def test_domain_heights_with_sparse_indexes(check):
    bundle_specs = [
        (1, 70, 2),
        (1, 63, None),
        (1, 63, None),
        (1, 10**12, 5),
        (40_000, 1, 3),
    ]
    bundles = [
        bundle_row(height, index, 1, 0, missed_upgrades=missed_upgrades)
        for height, index, missed_upgrades in bundle_specs
    ]
    expected = [
        (1, 63, 0, "NewHead", 1),
        (1, 70, 0, "CurrentHead", 1),
        (1, 10**12, 0, "CurrentHead", 1),
    ]
    check("domain_heights", [*expected, (40_000, 1, 0, "NewHead", 5)], bundles=bundles)
