"""Segment each chain's history into regimes of normal and slow block production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from ledger_metrics.functions import utc
from ledger_metrics.operators.blocks import DELTA, deduplicate_block_times
from ledger_metrics.operators.distribution import exact_summary
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.operators.ordered import RunningSum, with_running_aggregates
from ledger_metrics.sources.files import materialize


def _z_score() -> Column:
    """Return the number of standard errors by which an interval's mean block time exceeds the baseline.

    Slot lottery waiting times have a standard deviation roughly equal to their mean.
    """
    return (try_divide(col("sum_ms"), col("blocks") * col("usual_ms")) - 1) * sqrt(
        "blocks"
    )


def _merge_adjacent_intervals(intervals: DataFrame, label: Column) -> DataFrame:
    """Merge consecutive intervals that have the same ``label`` and no empty period between them."""
    with_coverage = with_running_aggregates(
        intervals.withColumn("label", label),
        ["chain", "label"],
        ["first_period"],
        covered=RunningSum(col("last_period") - col("first_period") + 1),
    )
    return with_coverage.groupBy(
        "chain", "label", (col("last_period") - col("covered")).alias("run")
    ).agg(
        *(
            F.min(name).alias(name)
            for name in ("first_period", "first_block", "started_ms")
        ),
        *(
            F.max(name).alias(name)
            for name in ("last_period", "last_block", "ended_ms", "max_ms", "usual_ms")
        ),
        *(F.sum(name).alias(name) for name in ("blocks", "sum_ms")),
    )


def block_time_regimes(
    block_times: DataFrame,
    period_ms: int = 10 * utc.MINUTE_MS,
    suspect_z: float = 1.5,
    slow_z: float = 4.0,
) -> DataFrame:
    """Return one row per ``normal`` or ``slow`` regime. Every stored height belongs to exactly one.

    A chain's baseline block time is the median of its per-period means, which is robust to stalls. Consecutive
    periods at least ``suspect_z`` standard errors above it are merged into runs, and a run is slow if its
    overall z-score reaches ``slow_z``. This detects both long, mild slowdowns and short, severe ones while
    ignoring random variation in a single period. A period without blocks ends a regime.
    """
    periods = (
        deduplicate_block_times(block_times)
        .groupBy("chain", utc.period(period_ms).alias("first_period"))
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.min("timestamp_ms").alias("started_ms"),
            F.max("timestamp_ms").alias("ended_ms"),
            count("*").alias("blocks"),
            F.sum(DELTA).alias("sum_ms"),
            F.max(DELTA).alias("max_ms"),
        )
    )
    periods = materialize(periods.withColumn("last_period", col("first_period")))
    period_means = periods.withColumn("pace", floor(col("sum_ms") / col("blocks")))
    baseline = exact_summary(period_means, ["chain"], "pace").select(
        "chain", col("p50_ms").alias("usual_ms")
    )

    is_suspect = coalesce(_z_score() >= suspect_z, lit(False))
    runs = _merge_adjacent_intervals(
        lookup(periods, materialize(baseline), ["chain"]), is_suspect
    )
    regimes = _merge_adjacent_intervals(
        runs, when(col("label") & (_z_score() >= slow_z), "slow").otherwise("normal")
    )
    return regimes.select(
        "chain",
        col("label").alias("regime"),
        "started_ms",
        "ended_ms",
        "first_block",
        "last_block",
        "blocks",
        (col("sum_ms") / col("blocks")).alias("mean_ms"),
        "max_ms",
        "usual_ms",
        _z_score().alias("z_score"),
    )
