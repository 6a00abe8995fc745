"""Tests for boundary conditions and argument handling in the block-time and offline-operator reports."""

import pytest

from ledger_metrics import schemas, sql
from ledger_metrics.operators import block_stats, offline, quality
from tests.builders import DAY_MS, T0, block_time, make_df, offline_event_row
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values


@pytest.fixture(scope="module")
def block_times(spark):
    return make_df(
        spark,
        schemas.BLOCK_TIMES,
        [block_time(height, delta=height**3) for height in range(1, 101)],
    )


def events(spark, rows):
    return make_df(spark, schemas.OFFLINE_EVENTS, rows)


def test_boundary_values_fall_in_correct_bucket(spark):
    counts = [(245, 300, 247), (64,), (59,), (44,), (25,), (19,), (0, 300, 247)]
    events_df = events(spark, [offline_event_row(*case) for case in counts])

    def collect_bucket_counts(report_fn):
        return [row[:2] for row in collect_rows(report_fn(events_df))]

    assert collect_bucket_counts(offline.shortfall_severity) == list(
        zip(offline.SHORTFALL_BANDS, [2, 1, 2, 1, 1])
    )
    assert collect_bucket_counts(offline.production_buckets) == [
        ("0 bundles (completely offline)", 1),
        ("25-50% of expected", 2),
        ("50-75% of expected", 2),
        ("75%+ of expected (marginal miss)", 1),
        ("< 25% of expected", 1),
    ]
    assert collect_bucket_counts(offline.severity_with_offline) == [
        ("0 bundles (offline)", 1),
        ("10-25% shortfall", 1),
        ("25-50% shortfall", 2),
        ("50%+ shortfall", 1),
        ("< 10% shortfall", 2),
    ]
    assert collect_bucket_counts(offline.miss_categories) == [
        ("marginal (1-2 bundles)", 1),
        ("moderate (3-5 bundles)", 1),
        ("severe (10+ bundles)", 4),
        ("significant (6-10 bundles)", 1),
    ]


def test_rolling_average_skips_days_without_events(spark):
    days = [0, 1, 2, 3, 4, 5, 6, 19]
    rows = [
        offline_event_row(at=day * DAY_MS)
        for count, day in enumerate(days, 1)
        for _ in range(count)
    ]
    report = offline.offline_rolling_7d(events(spark, rows))
    assert collect_sorted_values(report, "rolling_7d_avg") == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
    ]


def test_leaderboard_rounds_half_up(spark):
    rows = [
        offline_event_row(1, shortfall_pct=0.1),
        offline_event_row(2, shortfall_pct=0.6),
    ]
    report = offline.operator_leaderboard(events(spark, rows))
    assert collect_rows(report, "avg_shortfall_pct", "avg_submitted") == [(0.4, 2)]


@pytest.mark.parametrize(
    ("start", "end"), [(None, None), (10, None), (None, 90), (50, 50)]
)
def test_sql_function_matches_dataframe_operator(spark, block_times, start, end):
    sql.register_summary_function(block_times)
    actual = spark.sql(
        "SELECT * FROM block_time_summary(:start, :end)", {"start": start, "end": end}
    )
    expected = block_stats.block_time_summary(
        block_times, start=start, end=end, exact=True
    ).drop("chain")
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_time_window_excludes_start_and_includes_end(block_times):
    report = block_stats.time_window_report(block_times, T0 + 25 * 6000, T0 + 28 * 6000)
    assert collect_rows(report, "row_count", "max_ms", "outliers") == [(3, 28**3, 2)]


def test_invalid_arguments_are_rejected(block_times):
    for call in (
        lambda: block_stats.block_time_summary(block_times, start=-1),
        lambda: block_stats.block_time_summary(block_times, end="9"),
        lambda: block_stats.time_window_report(block_times, 5, 4),
        lambda: block_stats.sliding_percentiles(block_times, 10, 3),
        lambda: block_stats.rolling_jitter(block_times, "week"),
    ):
        with pytest.raises(ValueError):
            call()


def test_sample_depends_on_seed_not_row_order(spark, block_times):
    slots_df = make_df(
        spark,
        schemas.BLOCK_SLOTS,
        [(height, 6 * height, None) for height in range(101)],
    )

    def sample_heights(df, seed):
        return collect_sorted_values(
            quality.spot_check_sample(df, slots_df, seed=seed), "block_number"
        )

    assert (
        sample_heights(block_times, 1)
        == sample_heights(block_times.repartition(5), 1)
        != sample_heights(block_times, 2)
    )
