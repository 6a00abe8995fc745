"""Exact, approximate and sketch-based summary statistics for durations in milliseconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from ledger_metrics.operators.ordered import (
    SPARSE_LEVELS,
    GroupSum,
    RunningSum,
    with_running_aggregates,
)

PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# A KLL sketch of this size uses at most about 100 KB and has a rank error below 0.1%.
SKETCH_SIZE = 4096


def _value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    weight = count("*") if copies is None else F.sum(copies)
    return df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        weight.alias("weight")
    )


def exact_summary(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    copies: str | None = None,
) -> DataFrame:
    """Compute ``row_count``, interpolated percentiles, ``mean_ms``, ``stddev_ms`` and ``max_ms`` per group.

    Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. This function
    instead counts the values, ranks them with a distributed running total, and interpolates between the two
    values around each percentile position. ``extra_aggs`` may reference each distinct ``value`` and its ``weight``.
    ``copies`` optionally names a frequency-weight column: the number of records that each row represents.
    """
    value_ms = col("value").cast("double")
    weight = col("weight")
    group_size = col("size")
    ranked_df = with_running_aggregates(
        _value_counts(df, group_cols, value_col, copies),
        group_cols,
        ["value"],
        rank=RunningSum(weight),
        size=GroupSum(weight),
        mass=GroupSum(value_ms * weight),
    )

    def interpolate_percentile(fraction: float) -> Column:
        position = fraction * (group_size - 1)
        lower = F.min(when(col("rank") > floor(position), value_ms))
        upper = F.min(when(col("rank") > ceil(position), value_ms))
        return lower + (upper - lower) * F.max(position % 1)

    mean = col("mass") / group_size
    sum_of_squares = F.sum(weight * (value_ms - mean) * (value_ms - mean))
    return ranked_df.groupBy(*group_cols).agg(
        coalesce(F.sum(weight), lit(0)).alias("row_count"),
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in PERCENTILES.items()
        ),
        F.max(mean).alias("mean_ms"),
        sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("stddev_ms"),
        F.max("value").alias("max_ms"),
        *extra_aggs,
    )


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact lower ``median`` per group: the value at rank ceil(n / 2) among n non-null values."""
    counts = _value_counts(df.dropna(subset=value_col), group_cols, value_col)
    ranked_df = with_running_aggregates(
        counts,
        group_cols,
        ["value"],
        SPARSE_LEVELS,
        rank=RunningSum("weight"),
        size=GroupSum("weight"),
    )
    return (
        ranked_df.filter(2 * col("rank") >= col("size"))
        .groupBy(*group_cols)
        .agg(F.min("value").alias("median"))
    )


def _named_percentiles(values: Column) -> list[Column]:
    return [
        values[index].cast("double").alias(name)
        for index, name in enumerate(PERCENTILES)
    ]


def approximate_percentiles(value_col: str) -> list[Column]:
    """Return p50, p90 and p99 aggregates that share one quantile summary, with a rank error of 0.01%."""
    return _named_percentiles(percentile_approx(value_col, list(PERCENTILES.values())))


def sketch_percentiles(sketch_col: Column | str) -> list[Column]:
    """Extract p50, p90 and p99 from a KLL sketch."""
    return _named_percentiles(
        kll_sketch_get_quantile_bigint(sketch_col, lit(list(PERCENTILES.values())))
    )


def sketch(
    df: DataFrame, group_cols: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Build a compact, mergeable summary per group: count, sum, maximum and KLL sketch."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        F.sum(value_col).alias("sum_ms"),
        F.max(value_col).alias("max_ms"),
        kll_sketch_agg_bigint(value_col, SKETCH_SIZE).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge summaries per group into exact ``row_count``, ``mean_ms`` and ``max_ms``, and approximate percentiles."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        (F.sum("sum_ms") / F.sum("row_count")).alias("mean_ms"),
        *sketch_percentiles(kll_merge_agg_bigint("sketch", SKETCH_SIZE)),
        F.max("max_ms").alias("max_ms"),
    )
