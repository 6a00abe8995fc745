"""Running aggregates, lags and as-of joins ordered by height, slot or another integer position.

A chain is one long sequence, so a window partitioned by chain would run in a single task. These operators
split the ordering column into fixed-width buckets instead. To bound the bucket size, the input must have few
rows per position (deduplicate first). Positions must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    explode,
    first,
    get,
    isnotnull,
    last,
    max_by,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from ledger_metrics.functions import bitsets
from ledger_metrics.operators.keyed import lookup

BUCKET_BITS = 14

# Log2 bucket sizes per level, for dense positions and for arbitrary 64-bit positions.
DENSE_LEVELS = (BUCKET_BITS,)
SPARSE_LEVELS = (20, 22)

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's rows up to the current row, which is excluded if ``inclusive=False``."""

    value: Column | str
    inclusive: bool = True

    def gather(self) -> Column:
        """Return the aggregate expression to evaluate over the window."""
        raise NotImplementedError

    def summarize(self, position: Column) -> Column:
        """Return the partial aggregate for a whole bucket."""
        return self.gather()

    def over(self, window: WindowSpec, has_carry: bool) -> Column:
        return self.gather().over(
            window.rowsBetween(Window.unboundedPreceding, 0 if self.inclusive else -1)
        )


class RunningSum(RunningAggregate):
    """The cumulative sum."""

    def gather(self) -> Column:
        return F.sum(self.value)


class GroupSum(RunningSum):
    """The sum over the whole group."""

    def over(self, window: WindowSpec, has_carry: bool) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (first(self.value) if has_carry else self.gather()).over(
            unbounded_window
        )


class RunningMax(RunningAggregate):
    """The cumulative maximum. Uses a range frame, so rows at the same position get the same result."""

    def gather(self) -> Column:
        return F.max(self.value)

    def over(self, window: WindowSpec, has_carry: bool) -> Column:
        return self.gather().over(
            window.rangeBetween(Window.unboundedPreceding, 0 if self.inclusive else -1)
        )


class LastNonNull(RunningAggregate):
    """The most recent non-null value, with unbounded lookback (forward fill)."""

    def gather(self) -> Column:
        return last(self.value, ignorenulls=True)

    def summarize(self, position: Column) -> Column:
        return max_by(self.value, when(isnotnull(self.value), position))


def lag(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the previous row's ``value``, which must never be null."""
    return LastNonNull(value, inclusive=False)


def with_running_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    levels: Sequence[int] = DENSE_LEVELS,
    local: WindowColumns | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each named aggregate, computed per ``partition_by`` group in ``order_by`` order.

    Rows are bucketed on the first ordering column. Each bucket is aggregated independently, starting from a
    carry row that holds the result of the preceding buckets. Carry rows are computed recursively from one
    summary row per bucket, until ``levels`` is exhausted.

    ``local`` receives a bucket's unordered window. Use it to add columns that only compare rows at the same
    position, without an extra shuffle.
    """
    if not levels:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return rows.withColumns(
            {
                name: agg.over(window, has_carry=False)
                for name, agg in aggregates.items()
            }
        )

    bucket = f"_bucket{len(levels)}"
    values = {
        name: col(agg.value) if isinstance(agg.value, str) else agg.value
        for name, agg in aggregates.items()
    }
    bucketed = rows.withColumns({**values, bucket: shiftright(order_by[0], levels[0])})
    aggregates = {name: replace(agg, value=name) for name, agg in aggregates.items()}

    position = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    summaries = bucketed.groupBy(*partition_by, bucket).agg(
        *(agg.summarize(position).alias(name) for name, agg in aggregates.items())
    )
    exclusive_aggregates = {
        name: replace(agg, inclusive=False) for name, agg in aggregates.items()
    }
    carries = with_running_aggregates(
        summaries, partition_by, [bucket], levels[1:], **exclusive_aggregates
    )

    # A carry row has a null position, so it sorts first.
    combined, window = bucketed.unionByName(
        carries, allowMissingColumns=True
    ), Window.partitionBy(*partition_by, bucket)
    if local is not None:
        combined = combined.withColumns(local(window))
    results = {
        name: agg.over(window.orderBy(*order_by), has_carry=True)
        for name, agg in aggregates.items()
    }
    return (
        combined.withColumns(results).filter(col(order_by[0]).isNotNull()).drop(bucket)
    )


def with_trailing_window(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    lookback: int,
    columns: WindowColumns,
    bucket_bits: int = BUCKET_BITS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``lookback`` positions, in one pass and one shuffle.

    Rows near the end of a bucket are replicated into the next one, and the replicas are dropped afterwards.
    Buckets are distributed over ``num_partitions``, which defaults to the session's shuffle partitions.
    """
    source_bucket = shiftright(order_by, bucket_bits)
    buckets = explode(
        sequence(source_bucket, shiftright(col(order_by) + lookback, bucket_bits))
    )
    window = Window.partitionBy(*partition_by, "_bucket").orderBy(order_by)
    replicated = rows.withColumn("_bucket", buckets)
    partitioned = (
        replicated.repartition(num_partitions, *partition_by, "_bucket")
        if num_partitions
        else replicated
    )
    return (
        partitioned.withColumns(columns(window))
        .filter(col("_bucket") == source_bucket)
        .drop("_bucket")
    )


def asof_max(
    rows: DataFrame,
    reference: DataFrame,
    position: str,
    value: str,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """As-of join: add the maximum ``value`` among the ``reference`` rows at a strictly lower ``position``.

    The result is a step function of the position. It is precomputed from ``reference`` in pages of 64
    positions, each holding a bitset of the steps and a list of their values. ``rows``, usually the far larger
    side, then only needs an equi-join on the page. See ``lookup`` for how null positions are handled.
    """
    position_col = col(position)
    page_starts = rows.select(
        bitsets.page_start(position_col).alias(position)
    ).distinct()
    steps = reference.select((position_col + 1).alias(position), value).unionByName(
        page_starts, allowMissingColumns=True
    )
    steps = (
        steps.filter(position_col.isNotNull())
        .groupBy(position)
        .agg(F.max(value).alias(value))
    )
    pages = (
        with_running_aggregates(steps, [], [position], **{value: RunningMax(value)})
        .groupBy(bitsets.page_start(position_col).alias("_page"))
        .agg(
            bit_or(bitsets.bit_mask(position_col)).alias("_steps"),
            sort_array(collect_list(struct(position, value)))[value].alias("_values"),
        )
    )
    joined = lookup(
        rows.withColumn("_page", bitsets.page_start(position_col)),
        pages,
        ["_page"],
        "left",
        spread_nulls_by,
    )
    asof_value = get("_values", bitsets.count_up_to(col("_steps"), position_col) - 1)
    return joined.select(*rows.columns, asof_value.alias(value))
