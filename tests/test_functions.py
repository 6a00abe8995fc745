"""Edge-case tests for the column expressions."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import bit_or, col, explode

from ledger_metrics import schemas
from ledger_metrics.functions import bitsets, lottery, numbers, payloads, solvers, utc
from tests import builders as build
from tests.builders import make_df, link_log, timestamp_call
from tests.compare import collect_rows, session_conf


def evaluate(spark, schema, rows, column) -> list:
    return [
        value for (value,) in collect_rows(make_df(spark, schema, rows).select(column))
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_utc_functions_ignore_session_time_zone(spark, zone):
    # Read as local time, the third timestamp falls in a daylight saving gap in Los Angeles.
    timestamps_ms = [0, -1, 1_394_332_200_007, 1_580_515_199_999, 1_580_515_200_000]
    columns = (
        utc.format_iso_timestamp("ms"),
        utc.day("ms"),
        utc.hour_of_day("ms"),
        utc.period_start(utc.HOUR_MS, "ms"),
    )
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        actual = collect_rows(
            make_df(spark, "ms long", zip(timestamps_ms)).select(*columns)
        )
    datetimes = map(build.wall_clock, timestamps_ms)
    assert actual == [
        (
            build.to_iso_timestamp(ms),
            dt.date(),
            dt.hour,
            dt.replace(minute=0, second=0, microsecond=0),
        )
        for ms, dt in zip(timestamps_ms, datetimes)
    ]


def test_parse_unsigned_integer_accepts_only_one_to_fifteen_digits(spark):
    inputs = [
        "0",
        "007",
        "9" * 15,
        "9" * 16,
        "",
        None,
        "-1",
        "+1",
        "1.0",
        " 1",
        "1\n",
        "1e3",
        "0x1",
        "١",
    ]
    assert (
        evaluate(
            spark, "t string", zip(inputs), numbers.parse_unsigned_integer(col("t"))
        )
        == [0, 7, 10**15 - 1] + [None] * 11
    )


def test_round_to_hundredths_uses_exact_binary_value(spark):
    values = [
        numerator / denominator * 100
        for denominator in (8, 32, 160, 999, 4000, 20_000)
        for numerator in range(-300, 300)
    ]
    expected = [
        float(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    ]
    actual = evaluate(
        spark, "x double", zip(values), numbers.round_to_hundredths(col("x"))
    )
    assert actual == expected
    assert actual[values.index(3 / 4000 * 100)] == 0.07


def test_ratios_round_half_away_from_zero(spark):
    ratios = [(1, 4), (-1, 4), (247, 20), (2, 3), (0, 5), (10**17 + 1, 2 * 10**17)]
    column = numbers.round_ratio(col("a"), col("b"), 1)
    assert evaluate(spark, "a long, b long", ratios, column) == [
        0.3,
        -0.3,
        12.4,
        0.7,
        0.0,
        0.5,
    ]


def test_correlation_is_null_for_constant_column(spark):
    df = make_df(
        spark,
        "x double, y double, c double",
        [(1, 2, 0.1), (2, 4, 0.1), (3, 6, 0.1), (None, 0, 5)],
    )
    result_df = df.agg(*(numbers.correlation(col("x"), col(name)) for name in "yc"))
    assert collect_rows(result_df) == [(pytest.approx(1), None)]


def test_bitset_pages_round_trip(spark):
    members = [-65, -64, -1, 0, 5, 63, 64]
    n = col("n")
    pages = make_df(spark, "n long", zip(members)).groupBy(
        bitsets.page_start(n).alias("page")
    )
    decoded_df = pages.agg(bit_or(bitsets.bit_mask(n)).alias("bits")).select(
        explode(bitsets.members(col("bits"), col("page")))
    )
    assert sorted(collect_rows(decoded_df)) == list(zip(members))


def test_block_timestamp_uses_first_timestamp_call_or_falls_back_to_state(spark):
    wrong_case_call = {"section": "Timestamp", "method": "set", "args": ["3"]}
    calls = [
        [timestamp_call(1), timestamp_call(2)],
        [wrong_case_call, None, timestamp_call(4)],
        [timestamp_call("n/a"), timestamp_call(2)],
        [timestamp_call()],
        None,
    ]
    blocks = [
        {"extrinsics": extrinsics, "state_timestamp_ms": 9} for extrinsics in calls
    ] + [{}]
    assert evaluate(spark, schemas.RAW_BLOCKS, blocks, payloads.block_timestamp()) == [
        1,
        4,
        9,
        9,
        9,
        None,
    ]


def test_events_are_matched_by_exact_name(spark):
    non_matching = [
        build.event("other.BundleStored"),
        build.event("domains.bundlestored"),
        {"section": "domains"},
        None,
    ]
    blocks = [
        {"events": events}
        for events in (
            [build.BUNDLE_EVENT, *non_matching, build.BUNDLE_EVENT],
            non_matching,
            [],
            None,
        )
    ]
    assert evaluate(spark, schemas.RAW_BLOCKS, blocks, payloads.bundle_count()) == [
        2,
        0,
        0,
        0,
    ]
    has_bundle = payloads.has_event(payloads.BUNDLE_EVENT)
    assert evaluate(spark, schemas.RAW_BLOCKS, blocks, has_bundle) == [
        True,
        False,
        False,
        False,
    ]


def test_consensus_link_uses_first_matching_digest_log(spark):
    logs = [
        [link_log("x", engine_id="0x00"), link_log("0xAB"), link_log("0xcd")],
        [link_log(""), link_log("0xcd")],
        [link_log("0xcd", kind="Seal")],
        None,
    ]
    blocks = [{"digest_logs": entries} for entries in logs]
    assert evaluate(spark, schemas.RAW_BLOCKS, blocks, payloads.consensus_link()) == [
        "0xab",
        None,
        None,
        None,
    ]


def test_chernoff_thresholds(spark):
    column = lottery.chernoff_threshold(col("mu"))
    assert evaluate(spark, "mu double", zip([10, 12, 50, 100, 300, 600]), column) == [
        0,
        1,
        28,
        69,
        247,
        525,
    ]


def test_slot_and_block_probabilities_are_inverse(spark):
    assert lottery.slot_target(Fraction(60, 100)) == 0.2
    column = lottery.block_probability(col("q"))
    assert evaluate(
        spark, "q double", zip([0, 0.2, 0.632, 1]), column
    ) == pytest.approx([0, 0.6, 0.9115, 1], abs=1e-4)


def test_binomial_tail_matches_exact_arithmetic(spark):
    cases = [
        (-3, 100, 0.5),
        (0, 100, 0.5),
        (1, 100, 0.125),
        (5, 20, 1.0),
        (28, 400, 0.125),
        (1400, 3000, 0.5),
        (3, 12, 0.875),
    ]
    expected = [
        float(
            sum(
                math.comb(n, k) * Fraction(p) ** k * (1 - Fraction(p)) ** (n - k)
                for k in range(limit)
            )
        )
        for limit, n, p in cases
    ]
    column = solvers.binomial_lower_tail(col("r"), col("n"), col("p"))
    assert evaluate(spark, "r long, n long, p double", cases, column) == pytest.approx(
        expected, rel=1e-10, abs=0
    )
