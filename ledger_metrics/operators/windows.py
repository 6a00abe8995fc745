"""Hourly tumbling windows over block times, with watermarks and mergeable summaries.

Each chain has its own watermark: a window closes on the first row of its chain whose event time is at least
``lateness_ms`` past the window end. Rows arrive in ``ingestion_ts_ms`` order, and ties arrive together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    col,
    count,
    inline,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    lit,
    sqrt,
    timestamp_millis,
    try_divide,
    var_pop,
)
from pyspark.sql.types import BinaryType, DoubleType

from ledger_metrics.functions import utc
from ledger_metrics.operators.blocks import DELTA
from ledger_metrics.operators.distribution import SKETCH_SIZE, sketch_percentiles
from ledger_metrics.operators.ordered import RunningMax, with_running_aggregates
from ledger_metrics.schemas import LONG, TEXT, struct

WINDOW_KEY = ["chain", "hour"]

# ``squares`` is the sum of squared deviations of the deltas from their mean.
SUMMARY_SCHEMA = struct(
    chain=TEXT,
    hour=LONG,
    row_count=LONG,
    sum_ms=LONG,
    squares=DoubleType(),
    max_ms=LONG,
    newest_ms=LONG,
    sketch=BinaryType(),
)


def with_hour(df: DataFrame) -> DataFrame:
    """Add an ``hour`` column with each row's event time in hours since the Unix epoch."""
    return df.withColumn("hour", utc.period(utc.HOUR_MS))


def window_close_times(df: DataFrame, lateness_ms: int) -> DataFrame:
    """Return the ``ingestion_ts_ms`` at which each non-empty window closes as ``closed_at``, or null if it stays open.

    Each row's ingestion time is recorded only against the latest hour it closes. A row also closes all earlier
    hours, so the close time is a running minimum in descending hour order, which avoids sorting the input rows.
    """
    # Bitwise NOT reverses the order of integers, and cannot overflow.
    window_entry = F.struct(
        bitwise_not(utc.period(utc.HOUR_MS)).alias("back"),
        lit(None).cast(LONG).alias("soonest"),
    )
    last_closed = utc.period(utc.HOUR_MS, col("timestamp_ms") - lateness_ms) - 1
    close_entry = F.struct(
        bitwise_not(last_closed).alias("back"),
        bitwise_not("ingestion_ts_ms").alias("soonest"),
    )
    hours = (
        df.select("chain", inline(array(window_entry, close_entry)))
        .groupBy("chain", "back")
        .agg(
            F.max("soonest").alias("soonest"),
            bool_or(isnull("soonest")).alias("has_rows"),
        )
    )
    close_times = with_running_aggregates(
        hours, ["chain"], ["back"], soonest=RunningMax("soonest")
    ).filter("has_rows")
    return close_times.select(
        "chain",
        bitwise_not("back").alias("hour"),
        bitwise_not("soonest").alias("closed_at"),
    )


def summarize(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each window into the ``SUMMARY_SCHEMA`` columns, plus any ``extra_aggs``."""
    return df.groupBy(WINDOW_KEY).agg(
        count("*").alias("row_count"),
        F.sum(DELTA).alias("sum_ms"),
        (var_pop(DELTA) * count("*")).alias("squares"),
        F.max(DELTA).alias("max_ms"),
        F.max("timestamp_ms").alias("newest_ms"),
        kll_sketch_agg_bigint(DELTA, SKETCH_SIZE).alias("sketch"),
        *extra_aggs,
    )


def mean() -> Column:
    return col("sum_ms") / col("row_count")


def merge(left: DataFrame, right: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge two DataFrames that each have at most one summary per window.

    Sums of squares are combined as in Chan, Golub and LeVeque (1983), which is numerically stable for large means.
    """
    weight = F.min("row_count") * (F.max("row_count") / F.sum("row_count"))
    between_group_squares = weight * F.pow(F.max(mean()) - F.min(mean()), 2)
    return (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy(WINDOW_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("sum_ms").alias("sum_ms"),
            (F.sum("squares") + between_group_squares).alias("squares"),
            F.max("max_ms").alias("max_ms"),
            F.max("newest_ms").alias("newest_ms"),
            kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
            *extra_aggs,
        )
    )


def with_metrics(summaries: DataFrame) -> DataFrame:
    """Add ``window_start``, ``mean_ms``, ``jitter_ms`` (the sample standard deviation) and approximate percentiles."""
    return summaries.select(
        "*",
        timestamp_millis(col("hour") * utc.HOUR_MS).alias("window_start"),
        mean().alias("mean_ms"),
        sqrt(try_divide("squares", col("row_count") - 1)).alias("jitter_ms"),
        *sketch_percentiles("sketch"),
    )
