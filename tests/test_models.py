"""Tests for the stake models, bundle audits and the two ML models, using hand-computed cases and synthetic data."""

import math
import random

import pytest

from ledger_metrics import schemas
from ledger_metrics.jobs.risk import score, train_risk_model
from ledger_metrics.operators import bundles, stakes
from ledger_metrics.operators.regimes import block_time_regimes
from ledger_metrics.operators.risk import FEATURES, risk_examples
from ledger_metrics.sources import files
from tests.brute_force import area_under_curve
from tests.builders import T0, block_time, bundle_row, make_df, operator_epoch_row
from tests.compare import assert_same_rows, record_calls, collect_rows


def make_operator_epochs_df(spark, rows):
    return make_df(spark, schemas.OPERATOR_EPOCHS, rows)


def test_expected_bundles_are_exact_beyond_64_bits(spark):
    rng = random.Random(5)
    rows = []
    for epoch in range(300):
        base_stake = rng.randrange(10**30)
        num_operators = rng.choice([3, 6, 49, 60])
        operator_stakes = [
            base_stake + (epoch % 3 - 1),
            *[base_stake] * (num_operators - 1),
        ]
        rows += [
            operator_epoch_row(operator, stake, epoch, slots=2940, b_den=7)
            for operator, stake in enumerate(operator_stakes)
        ]
    stake_by_epoch = {}
    for row in rows:
        stake_by_epoch[row["epoch_index"]] = (
            stake_by_epoch.get(row["epoch_index"], 0) + row["stake"]
        )
    expected = [
        (
            row["epoch_index"],
            row["operator_id"],
            420 * row["stake"] // stake_by_epoch[row["epoch_index"]],
        )
        for row in rows
    ]
    result_df = stakes.detect_offline(make_operator_epochs_df(spark, rows))
    assert_same_rows(
        collect_rows(result_df, "epoch_index", "operator_id", "expected_bundles"),
        expected,
    )


def test_detect_offline_applies_check_and_flag_thresholds(spark):
    cases = [(9, None), (10, 0), (100, 69), (100, 68), (100, None)]
    rows = [
        operator_epoch_row(1, epoch=epoch, slots=slots, submitted_bundles=submitted)
        for epoch, (slots, submitted) in enumerate(cases)
    ]
    result_df = stakes.detect_offline(
        make_operator_epochs_df(spark, [*rows, operator_epoch_row(1, stake=0, epoch=9)])
    ).orderBy("epoch_index")
    assert collect_rows(result_df, "checked", "min_required_bundles", "flagged") == [
        (False, None, False),
        (True, 0, False),
        (True, 69, False),
        (True, 69, True),
        (True, 69, True),
        (False, None, False),
    ]


def test_slot_probability_sizing_for_small_and_large_operator_sets(spark):
    num_operators = 5000
    stakes_by_epoch = [[1], [1, 1], [5, 3, 2, 0], [1] * num_operators, [0, 0]]
    rows = [
        operator_epoch_row(operator, stake, epoch)
        for epoch, operator_stakes in enumerate(stakes_by_epoch)
        for operator, stake in enumerate(operator_stakes)
    ]
    result_df = stakes.size_slot_probability(
        make_operator_epochs_df(spark, rows), [90]
    ).orderBy("epoch_index")
    expected = [
        0.6,
        0.735089,
        0.770179,
        num_operators * (1 - 0.4 ** (1 / num_operators)),
        None,
    ]
    assert [b for (b,) in collect_rows(result_df, "b_exact")] == pytest.approx(
        expected, abs=1e-6
    )


def test_bundle_audits_on_short_history(spark):
    rows = [
        bundle_row(10, 0, 1, 58),
        bundle_row(10, 1, 1, 58),
        bundle_row(11, 0, 1, 57),
        bundle_row(12, 0, 2, 77, missed_upgrades=1),
        bundle_row(13, 0, 2, 75),
        bundle_row(20, 0, 3, 90),
        bundle_row(20, 1, 4, 91, missed_upgrades=5),
    ]
    bundles_df = make_df(spark, schemas.BUNDLES, rows * 2)
    slots_df = make_df(
        spark,
        schemas.BLOCK_SLOTS,
        [(height, 6 * height, 6 * height + 4) for height in range(1, 21)],
    )

    def collect_column(df, column):
        return [
            value for (value,) in collect_rows(df.orderBy(*bundles.BUNDLE_KEY), column)
        ]

    def get_flagged_indices(df, column):
        return [
            index for index, value in enumerate(collect_column(df, column)) if value
        ]

    assert collect_column(bundles.domain_heights(bundles_df), "domain_height") == [
        1,
        1,
        2,
        4,
        5,
        6,
        6,
    ]
    reuse_df = bundles.bundle_slot_reuse(bundles_df)
    recency_df = bundles.bundle_recency(bundles_df, slots_df, 5)
    assert (
        get_flagged_indices(reuse_df, "repeated_in_block"),
        get_flagged_indices(reuse_df, "not_above_earlier"),
    ) == ([1], [2, 4])
    assert (
        get_flagged_indices(recency_df, "in_future"),
        get_flagged_indices(recency_df, "stale"),
    ) == ([3], [5])
    # Operator 2's future slot is rejected, so it does not invalidate the next bundle.
    assert sorted(
        collect_rows(bundles.bundle_acceptance_by_operator(bundles_df, slots_df, 5))
    ) == [
        (1, 3, 1, 1, 1, 0, 0),
        (2, 2, 1, 0, 0, 1, 0),
        (3, 1, 0, 0, 0, 0, 1),
        (4, 1, 1, 0, 0, 0, 0),
    ]


def test_regimes_detect_only_the_injected_slowdown(spark):
    rng, rows, elapsed_ms = random.Random(6), [], 0
    slow_heights = range(4000, 4600)
    for height in range(9000):
        delta = 1000 * math.ceil(
            math.log(rng.random())
            / math.log(9 / 10 if height in slow_heights else 5 / 6)
        )
        elapsed_ms += delta
        rows.append(block_time(height, elapsed_ms, delta))

    regimes_df = block_time_regimes(
        make_df(spark, schemas.BLOCK_TIMES, rows + rows[:500])
    ).orderBy("started_ms")
    (before, _, _), (during, first, last), (after, _, _) = collect_rows(
        regimes_df, "regime", "first_block", "last_block"
    )
    assert (before, during, after) == ("normal", "slow", "normal")
    assert (first, last) == pytest.approx(
        (slow_heights.start, slow_heights.stop), abs=200
    )
    assert collect_rows(regimes_df.limit(1), "started_ms") == [
        (T0 + rows[0]["delta_since_parent_ms"],)
    ]


@pytest.fixture(scope="module")
def careers():
    """Generate rows for 20 operators over 150 epochs. Five are flaky, and outages tend to persist across epochs."""
    rng, rows = random.Random(7), []
    for operator in range(20):
        is_offline = False
        for epoch in range(150):
            is_offline = rng.random() < (
                0.6 if is_offline else 0.3 if operator < 5 else 0.02
            )
            rows.append(
                operator_epoch_row(
                    operator,
                    epoch=epoch,
                    submitted_bundles=None if is_offline else rng.randrange(22, 38),
                )
            )
    return rows


def test_features_do_not_leak_current_or_future_epochs(spark, careers):
    def compute_features(rows):
        examples_df = risk_examples(
            stakes.detect_offline(make_operator_epochs_df(spark, rows))
        )
        return collect_rows(
            examples_df.filter("epoch_index <= 100"),
            *stakes.OPERATOR_EPOCH_KEY,
            *FEATURES
        )

    altered_rows = [
        {**row, "submitted_bundles": 0} if row["epoch_index"] >= 100 else row
        for row in careers
    ]
    assert_same_rows(compute_features(altered_rows), compute_features(careers))


def test_saved_risk_model_outperforms_previous_epoch_baseline(
    spark, store, careers, monkeypatch
):
    folders = record_calls(monkeypatch, files, "work_folder", lambda folder, _: folder)
    run = train_risk_model(make_operator_epochs_df(spark, careers), store)
    assert folders and not any(files.exists(spark, folder) for folder in folders)

    scored_rows = collect_rows(
        run.scores, "operator_id", "epoch_index", "risk", "flagged"
    )
    offline_keys = {
        (row["operator_id"], row["epoch_index"])
        for row in careers
        if row["submitted_bundles"] is None
    }
    assert run.auc == pytest.approx(
        area_under_curve(row[2:] for row in scored_rows), abs=0.002
    )
    assert run.auc > area_under_curve(
        ((operator, epoch - 1) in offline_keys, label)
        for operator, epoch, _, label in scored_rows
    )
    assert collect_rows(store.table("risk_evaluation").read(), "auc", "examples") == [
        (run.auc, 600)
    ]
    holdout_df = risk_examples(
        stakes.detect_offline(make_operator_epochs_df(spark, careers))
    ).filter("held_out")
    assert_same_rows(
        collect_rows(score(holdout_df, run.model_folder)), collect_rows(run.scores)
    )


def test_expected_bundles_are_exact_up_to_38_digits(spark):
    rng, rows, expected = random.Random(6), [], []
    for epoch in range(100):
        half_stake = rng.randrange(10**36, 5 * 10**37) if epoch else 10**37
        b = rng.randrange(1, 2**62) if epoch else 1
        stake_offset = 1 - epoch % 2
        rows += [
            operator_epoch_row(
                n,
                half_stake + n * 2 * stake_offset - stake_offset,
                epoch,
                slots=20,
                b_num=b,
                b_den=b,
            )
            for n in (0, 1)
        ]
        expected += [
            (epoch, 0, 10 - stake_offset, not stake_offset),
            (epoch, 1, 10, True),
        ]
    result_df = stakes.detect_offline(make_operator_epochs_df(spark, rows))
    assert_same_rows(
        collect_rows(
            result_df, "epoch_index", "operator_id", "expected_bundles", "checked"
        ),
        expected,
    )
