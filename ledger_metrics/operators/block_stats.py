"""Block time distribution statistics. Unless noted, every stored row is counted, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    regexp_replace,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    timestamp_millis,
    try_divide,
    var_pop,
    when,
)

from ledger_metrics.functions import utc
from ledger_metrics.functions.lottery import (
    CONSENSUS_SLOT_PROBABILITY,
    EXPECTED_BLOCK_MS,
    SLOT_MS,
)
from ledger_metrics.operators import distribution
from ledger_metrics.operators.blocks import DELTA, filter_block_range, filter_chain
from ledger_metrics.operators.distribution import PERCENTILES, exact_summary
from ledger_metrics.operators.ordered import (
    GroupSum,
    RunningSum,
    with_running_aggregates,
    with_trailing_window,
)
from ledger_metrics.settings import Settings, check_integer, check_integer_at_least

OUTLIER_FACTOR = 3
OUTLIER_MS = OUTLIER_FACTOR * EXPECTED_BLOCK_MS
GRAINS = {"hour": utc.HOUR_MS, "day": utc.DAY_MS}


def block_time_summary(
    block_times: DataFrame,
    chain: str | None = Settings.consensus_chain,
    start: int | None = None,
    end: int | None = None,
    exact: bool = False,
) -> DataFrame:
    """Compute count, percentiles, mean, standard deviation and maximum for a chain, or per chain if ``chain=None``."""
    filtered_df = filter_block_range(
        block_times if chain is None else filter_chain(block_times, chain), start, end
    )
    if exact:
        return exact_summary(filtered_df, ["chain"], DELTA)
    return filtered_df.groupBy("chain").agg(
        count("*").alias("row_count"),
        *distribution.approximate_percentiles(DELTA),
        avg(DELTA).alias("mean_ms"),
        stddev_samp(DELTA).alias("stddev_ms"),
        F.max(DELTA).alias("max_ms"),
    )


def _summary_with_outliers(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    outlier_count = F.sum(when(col("value") > OUTLIER_MS, col("weight")).otherwise(0))
    return exact_summary(df, group_cols, DELTA, outlier_count.alias("outliers"))


def time_window_report(block_times: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Compute exact statistics and outlier counts per chain for timestamps in ``(start_ms, end_ms]``."""
    check_integer(start_ms=start_ms, end_ms=end_ms)
    if end_ms < start_ms:
        raise ValueError(f"the window ends at {end_ms}, before its start at {start_ms}")
    in_window = (col("timestamp_ms") > start_ms) & (col("timestamp_ms") <= end_ms)
    return _summary_with_outliers(block_times.filter(in_window), ["chain"])


def recent_windows_report(
    block_times: DataFrame, hours: Sequence[int] = (1, 24, 168)
) -> DataFrame:
    """Compute ``time_window_report`` in one pass for several ``window_hours``, all ending at the latest timestamp."""
    check_integer_at_least(1, hours=min(hours))
    # Collect the bound as a literal so the filter is pushed down to the scan and older files are skipped.
    latest_ms = block_times.agg(F.max("timestamp_ms")).first()[0] or 0
    windows_df = (
        block_times.filter(col("timestamp_ms") > latest_ms - max(hours) * utc.HOUR_MS)
        .withColumn(
            "window_hours", explode(lit(sorted(set(hours))).cast("array<long>"))
        )
        .filter(col("timestamp_ms") > latest_ms - col("window_hours") * utc.HOUR_MS)
    )
    return _summary_with_outliers(windows_df, ["chain", "window_hours"])


def windowed_percentiles(
    block_times: DataFrame, length_ms: int = utc.HOUR_MS
) -> DataFrame:
    """Compute exact percentiles and the maximum per chain and tumbling time window."""
    check_integer_at_least(1, length_ms=length_ms)
    windows_df = block_times.withColumn("window_start", utc.period_start(length_ms))
    return exact_summary(windows_df, ["chain", "window_start"], DELTA).drop(
        "mean_ms", "stddev_ms"
    )


def sliding_percentiles(
    block_times: DataFrame, length_ms: int = utc.DAY_MS, slide_ms: int = utc.HOUR_MS
) -> DataFrame:
    """Compute approximate percentiles per chain and sliding time window.

    Rows are pre-aggregated into one sketch per chain and slide interval, so only sketches are exploded into windows.
    """
    check_integer_at_least(1, length_ms=length_ms, slide_ms=slide_ms)
    if length_ms % slide_ms:
        raise ValueError("the window length must be a multiple of the slide")
    sketches_df = distribution.sketch(
        block_times, ["chain", utc.period(slide_ms).alias("slide")], DELTA
    )
    first_slides = sequence(col("slide") - (length_ms // slide_ms - 1), col("slide"))
    windows_df = sketches_df.withColumn("first_slide", explode(first_slides))
    windows_df = windows_df.withColumn(
        "window_start", timestamp_millis(col("first_slide") * slide_ms)
    )
    merged_df = distribution.merge_sketches(windows_df, ["chain", "window_start"])
    return merged_df.select(
        "chain", "window_start", "row_count", *PERCENTILES, "max_ms"
    )


def daily_sketches(block_times: DataFrame) -> DataFrame:
    """Build one mergeable sketch per ``chain`` and ``day``."""
    return distribution.sketch(block_times, ["chain", utc.day().alias("day")], DELTA)


def percentile_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_sketches`` into daily, monthly and overall (``all``) statistics per chain."""
    day = col("day").cast("string")
    periods = array(day, regexp_replace(day, r"-\d\d$", ""), lit("all"))
    return distribution.merge_sketches(
        sketches.withColumn("period", explode(periods)), ["chain", "period"]
    )


def rolling_jitter(
    block_times: DataFrame, grain: str = "hour", periods: int = 24
) -> DataFrame:
    """Compute mean and jitter per chain and hour or day, plus rolling values over the last ``periods`` hours or days.

    The window is time-based, not row-based. Per-period counts, means and squared deviations are pooled, which
    weights every row equally and avoids catastrophic cancellation between large sums of squares.
    """
    check_integer_at_least(1, periods=periods)
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")
    moments_df = block_times.groupBy(
        "chain", utc.period(GRAINS[grain]).alias("period")
    ).agg(
        count("*").alias("rows"),
        avg(DELTA).alias("mean"),
        (var_pop(DELTA) * count("*")).alias("squares"),
    )

    def pool_moments(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - periods, 0)
        return {
            "pooled_rows": F.sum("rows").over(frame),
            "pooled_mean": F.sum(col("rows") * col("mean")).over(frame)
            / F.sum("rows").over(frame),
            "parts": collect_list(struct("rows", "mean", "squares")).over(frame),
        }

    pooled_sum_squares = aggregate(
        "parts",
        lit(0.0),
        lambda acc, stats: acc
        + stats["squares"]
        + stats["rows"] * (stats["mean"] - col("pooled_mean")) ** 2,
    )
    return with_trailing_window(
        moments_df, ["chain"], "period", periods - 1, pool_moments
    ).select(
        "chain",
        lit(grain).alias("grain"),
        timestamp_millis(col("period") * GRAINS[grain]).alias("period_start"),
        col("rows").alias("row_count"),
        col("mean").alias("mean_ms"),
        sqrt(try_divide(col("squares"), col("rows") - 1)).alias("jitter_ms"),
        col("pooled_rows").alias("rolling_count"),
        col("pooled_mean").alias("rolling_mean_ms"),
        sqrt(try_divide(pooled_sum_squares, col("pooled_rows") - 1)).alias(
            "rolling_jitter_ms"
        ),
    )


def delta_outliers(
    block_times: DataFrame,
    expected_ms: int = EXPECTED_BLOCK_MS,
    threshold: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Return rows whose block time exceeds ``threshold`` times ``expected_ms``."""
    check_integer_at_least(1, expected_ms=expected_ms)
    outliers_df = block_times.filter(col(DELTA) > int(expected_ms * threshold))
    times_expected = (col(DELTA) / expected_ms).alias("times_expected")
    return outliers_df.select(
        "chain", "block_number", "hash", "timestamp_ms", DELTA, times_expected
    )


def segment_distribution(consensus_df: DataFrame) -> DataFrame:
    """Compute exact block time statistics, grouped by whether the block stored a segment header."""
    flag_col = "contained_store_segment_headers"
    return exact_summary(consensus_df.fillna({flag_col: False}), [flag_col], DELTA)


def delta_histogram(
    consensus_df: DataFrame, slot_probability: Fraction = CONSENSUS_SLOT_PROBABILITY
) -> DataFrame:
    """Build a histogram of block times in whole slots, with the slot lottery's expected geometric distribution."""
    slots = col("slots")
    counts_df = consensus_df.groupBy(
        utc.period(SLOT_MS, col(DELTA) + SLOT_MS // 2).alias("slots")
    ).agg(count("*").alias("row_count"))
    cumulative_df = with_running_aggregates(
        counts_df,
        [],
        ["slots"],
        so_far=RunningSum("row_count"),
        all_rows=GroupSum("row_count"),
    )
    miss_probability = lit(float(1 - slot_probability))
    return cumulative_df.select(
        "slots",
        "row_count",
        (col("row_count") / col("all_rows")).alias("share"),
        (col("so_far") / col("all_rows")).alias("cumulative_share"),
        when(slots >= 1, float(slot_probability) * miss_probability ** (slots - 1))
        .otherwise(0.0)
        .alias("expected_share"),
        when(slots >= 1, 1 - miss_probability**slots)
        .otherwise(0.0)
        .alias("expected_cumulative"),
    )
