"""Bucketed operators must match a standard window regardless of bucket boundaries."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last

from ledger_metrics.operators import distribution
from ledger_metrics.operators.keyed import lookup, latest_per_key
from ledger_metrics.operators.ordered import (
    GroupSum,
    RunningMax,
    LastNonNull,
    RunningSum,
    asof_max,
    lag,
    with_running_aggregates,
    with_trailing_window,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(0)
    positions = [*range(-20, 20), *range(65_520, 65_550), 2**40, 2**62]
    rows = [
        (key, position, rng.choice([None, rng.randrange(-50, 50)]))
        for key in ("a", "b", None)
        for position in rng.sample(positions, 50)
    ]
    return make_df(spark, "key string, at long, v long", rows)


@pytest.mark.parametrize("levels", [(), (1,), (16,), (2, 3)])
def test_running_aggregates_match_standard_window(series, levels):
    window = Window.partitionBy("key").orderBy("at")
    expected = series.select(
        "*",
        F.sum("v").over(window),
        F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        last("v", ignorenulls=True).over(window),
        F.lag("at").over(window),
        F.sum("v").over(Window.partitionBy("key")),
    )
    aggregates = {
        "a": RunningSum("v"),
        "b": RunningMax("v", inclusive=False),
        "c": LastNonNull("v"),
        "d": lag("at"),
        "e": GroupSum("v"),
    }
    assert_same_rows(
        collect_rows(
            with_running_aggregates(series, ["key"], ["at"], levels, **aggregates)
        ),
        collect_rows(expected),
    )


def test_exclusive_running_max_excludes_tied_rows(spark):
    df = make_df(
        spark, "at long, v long", [(1, 5), (1, 7), (2, 1), (2, 9), (70_000, 0)]
    )
    result = with_running_aggregates(
        df, [], ["at"], before=RunningMax("v", inclusive=False)
    )
    assert_same_rows(
        collect_rows(result, "at", "before"),
        [(1, None), (1, None), (2, 7), (2, 7), (70_000, 9)],
    )


@pytest.mark.parametrize("reach", [1, 7, 200_000])
def test_trailing_window_spans_bucket_boundaries(series, reach):
    def build_columns(window):
        return {"recent": F.sum("v").over(window.rangeBetween(-reach, 0))}

    expected = series.withColumns(
        build_columns(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(
        collect_rows(with_trailing_window(series, ["key"], "at", reach, build_columns)),
        collect_rows(expected),
    )


def test_asof_max_matches_brute_force(spark, series):
    points = [(at, v) for at, v in collect_rows(series, "at", "v") if v is not None]
    query_positions = [*range(-70, 70), *range(65_500, 65_610), 10**6, 10**6, 2**62 + 1]
    result = asof_max(
        make_df(spark, "at long", zip([*query_positions, None])), series, "at", "v"
    )
    expected = [
        (at, max((v for position, v in points if position < at), default=None))
        for at in query_positions
    ]
    assert_same_rows(collect_rows(result), [*expected, (None, None)])


def test_latest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        "k long, version long, v string",
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 0, "only")],
    )
    assert_same_rows(
        collect_rows(latest_per_key(df, ["k"], "version")),
        [(1, 2, None), (2, 0, "only")],
    )


def test_lookup_keeps_unmatched_rows(spark):
    result = lookup(
        make_df(spark, "k long", zip([1, 1, 2, None])),
        make_df(spark, "k long, v string", [(1, "x")]),
        ["k"],
    )
    assert_same_rows(
        collect_rows(result), [(1, "x"), (1, "x"), (2, None), (None, None)]
    )


def test_exact_summary_matches_numpy(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.randrange(-(10**6), 10**7) for _ in range(500)],
        "tied": [6000] * 300 + [10**12, 0],
        "large": [10**12 + offset for offset in range(10)],
        "single": [5],
    }
    df = make_df(
        spark,
        "g string, v long",
        [(name, value) for name, values in groups.items() for value in values],
    )
    expected = [
        (
            name,
            len(values),
            *map(float, np.quantile(values, [0.5, 0.9, 0.99])),
            statistics.fmean(values),
            statistics.stdev(values) if len(values) > 1 else None,
            max(values),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(collect_rows(distribution.exact_summary(df, ["g"], "v")), expected)
    medians = [(name, statistics.median_low(values)) for name, values in groups.items()]
    assert_same_rows(collect_rows(distribution.lower_median(df, ["g"], "v")), medians)


def test_merged_sketches_stay_within_rank_error(spark):
    num_rows = 2_000_000
    sketches = distribution.sketch(
        spark.range(num_rows), [(col("id") % 37).alias("part")], "id"
    )
    [(count, _, *percentiles, _)] = collect_rows(
        distribution.merge_sketches(sketches, [])
    )
    assert count == num_rows
    assert [value / num_rows for value in percentiles] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.002
    )
