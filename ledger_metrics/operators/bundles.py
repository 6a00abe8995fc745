"""Audits of the bundle history. Bundles are keyed by block number and index; duplicate rows count once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from ledger_metrics.functions import bitsets, lottery, utc
from ledger_metrics.functions.numbers import integer_divide
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.operators.ordered import (
    RunningMax,
    RunningSum,
    asof_max,
    with_running_aggregates,
)
from ledger_metrics.settings import check_integer_at_least

BUNDLE_KEY = ("block_number", "bundle_index")
OUTCOMES = ("accepted", "slot_too_low", "equivocated", "in_future", "in_past")

# A sketch of the 2^14 lowest hashes is exact up to that count, and has a standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14


def _deduplicate_bundles(bundles: DataFrame, *columns: str) -> DataFrame:
    return bundles.select(*BUNDLE_KEY, *columns).distinct()


def _slot_day() -> Column:
    return utc.day(col("slot") * lottery.SLOT_MS)


def _with_produced_after(df: DataFrame, block_slots: DataFrame) -> DataFrame:
    """Add ``produced_after``: the highest block whose slot is earlier than the row's slot."""
    slot_heights = block_slots.withColumnRenamed("block_number", "produced_after")
    return asof_max(df, slot_heights, "slot", "produced_after")


def _age_in_blocks() -> Column:
    """Return a bundle's age in blocks at inclusion, counted from genesis if no block precedes its production."""
    return col("block_number") - coalesce(col("produced_after"), lit(0))


def _with_recency(df: DataFrame, block_slots: DataFrame, longevity: int) -> DataFrame:
    check_integer_at_least(longevity=longevity)
    produced_after_df = _with_produced_after(df, block_slots)
    joined_df = lookup(
        produced_after_df,
        block_slots.select("block_number", "future_slot"),
        ["block_number"],
    )
    in_future = coalesce(col("slot") > col("future_slot"), lit(False))
    return joined_df.withColumns(
        {"in_future": in_future, "stale": _age_in_blocks() > longevity}
    ).drop("future_slot")


def _with_slot_history(df: DataFrame, eligible_slot: Column) -> DataFrame:
    """Add ``repeated_in_block`` and ``highest_earlier_slot``, the operator's max ``eligible_slot`` in prior blocks.

    Task size is bounded even for skewed operators: a task processes an operator's bundles for only one
    bucket of blocks, and each block holds a limited number of bundles.
    """

    def flag_duplicate_slots(bucket_window: WindowSpec) -> dict[str, Column]:
        window = bucket_window.orderBy("block_number", "slot", "bundle_index")
        same_block, same_slot = (
            lag(name).over(window).eqNullSafe(col(name))
            for name in ("block_number", "slot")
        )
        return {"repeated_in_block": same_block & same_slot}

    prior_max = RunningMax(eligible_slot, inclusive=False)
    return with_running_aggregates(
        df,
        ["operator_id"],
        ["block_number"],
        local=flag_duplicate_slots,
        highest_earlier_slot=prior_max,
    )


def _blocks_made() -> Column:
    """Return an aggregate for the number of domain blocks produced by a group's first bundle."""
    return (1 + coalesce(min_by("missed_upgrades", "bundle_index"), lit(0))).alias(
        "blocks_made"
    )


def domain_heads(bundles: DataFrame) -> DataFrame:
    """Compute ``blocks_made`` and the cumulative ``domain_height`` per domain and consensus block with a bundle."""
    heads = bundles.groupBy("domain_id", "block_number").agg(_blocks_made())
    return with_running_aggregates(
        heads, ["domain_id"], ["block_number"], domain_height=RunningSum("blocks_made")
    )


def domain_heights(bundles: DataFrame) -> DataFrame:
    """Return each bundle's domain height and receipt type. A domain's first bundle in a block is its ``NewHead``.

    The input is scanned once: bundle indexes are packed into bitsets per block and exploded at the end.
    """
    index = col("bundle_index")
    block_key = ["domain_id", "block_number"]
    pages = bundles.groupBy(*block_key, bitsets.page_start(index)).agg(
        bit_or(bitsets.bit_mask(index)).alias("bits"),
        F.min(index).alias("first"),
        F.max(index).alias("last"),
        _blocks_made(),
    )
    # This always-true filter prevents column pruning, so both passes of the running total reuse one shuffle.
    pages = pages.filter(col("bits").bitwiseAND(bitsets.bit_mask(col("last"))) != 0)
    heads = pages.groupBy(*block_key).agg(
        F.min("first").alias("first_index"),
        min_by("blocks_made", "first").alias("blocks_made"),
        collect_list(struct("bits", "first", "last")).alias("pages"),
    )
    heights = with_running_aggregates(
        heads, ["domain_id"], ["block_number"], domain_height=RunningSum("blocks_made")
    )
    exploded_df = heights.select("*", inline("pages")).withColumn(
        "bundle_index", explode(sequence("first", "last"))
    )
    receipt_type = when(index == col("first_index"), "NewHead").otherwise("CurrentHead")
    unpacked_bundles = exploded_df.filter(
        col("bits").bitwiseAND(bitsets.bit_mask(index)) != 0
    )
    return unpacked_bundles.select(
        *BUNDLE_KEY, "domain_id", receipt_type.alias("receipt_type"), "domain_height"
    )


def bundle_slot_reuse(bundles: DataFrame) -> DataFrame:
    """Flag, per operator, bundles whose slot does not exceed the max in prior blocks or repeats within a block."""
    unique_bundles = _deduplicate_bundles(bundles, "operator_id", "slot")
    return _with_slot_history(unique_bundles, col("slot")).select(
        *unique_bundles.columns,
        "highest_earlier_slot",
        coalesce(col("slot") <= col("highest_earlier_slot"), lit(False)).alias(
            "not_above_earlier"
        ),
        "repeated_in_block",
    )


def equivocations(bundles: DataFrame) -> DataFrame:
    """Return slots that an operator used for multiple bundles, flagging those reused within a single block."""
    block_counts = bundles.groupBy("operator_id", "slot", "block_number").agg(
        count_distinct("bundle_index").alias("uses")
    )
    slot_counts = block_counts.groupBy("operator_id", "slot").agg(
        F.sum("uses").alias("uses"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        (F.max("uses") > 1).alias("within_block"),
    )
    return slot_counts.filter(col("uses") > 1)


def bundle_recency(
    bundles: DataFrame, block_slots: DataFrame, longevity: int
) -> DataFrame:
    """Flag bundles whose slot exceeds their block's future slot or is more than ``longevity`` blocks old."""
    return _with_recency(_deduplicate_bundles(bundles, "slot"), block_slots, longevity)


def bundle_acceptance_by_operator(
    bundles: DataFrame, block_slots: DataFrame, longevity: int
) -> DataFrame:
    """Apply all slot rules in chain order, and count each operator's bundles by outcome.

    Only accepted bundles affect later ones, but no sequential replay is needed. A timely bundle (neither
    stale nor in the future) is rejected only if an accepted bundle has already reached its slot. The highest
    accepted slot therefore equals the running maximum of timely slots. Likewise, bundles with the same
    operator, block and slot share the same timeliness, so reusing a timely bundle's slot in its block is
    an equivocation.
    """
    recency_df = _with_recency(bundles, block_slots, longevity)
    timely_slot = when(~col("in_future") & ~col("stale"), col("slot"))
    history_df = _with_slot_history(
        _deduplicate_bundles(recency_df, "operator_id", "slot", "in_future", "stale"),
        timely_slot,
    )
    outcome = (
        when(col("slot") <= col("highest_earlier_slot"), "slot_too_low")
        .when(col("in_future"), "in_future")
        .when(col("stale"), "in_past")
        .when(col("repeated_in_block"), "equivocated")
        .otherwise("accepted")
    )
    counts = (count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    return (
        history_df.withColumn("outcome", outcome)
        .groupBy("operator_id")
        .agg(count("*").alias("bundle_count"), *counts)
    )


def longevity_tradeoff(
    bundles: DataFrame,
    block_slots: DataFrame,
    longevities: Sequence[int] = (1, 2, 3, 5, 8, 13),
) -> DataFrame:
    """Count the stale bundles and affected operators per domain for each candidate longevity window."""
    check_integer_at_least(longevity=min(longevities))
    produced_after_df = _with_produced_after(
        _deduplicate_bundles(bundles, "domain_id", "operator_id", "slot"), block_slots
    )
    stale_counts = (
        struct(
            lit(value).cast("long").alias("longevity"),
            count_if(_age_in_blocks() > value).alias("stale"),
        )
        for value in sorted(set(longevities))
    )
    operator_counts = produced_after_df.groupBy("domain_id", "operator_id").agg(
        count("*").alias("bundles"), array(*stale_counts).alias("settings")
    )
    return (
        operator_counts.select("domain_id", "bundles", inline("settings"))
        .groupBy("domain_id", "longevity")
        .agg(
            F.sum("bundles").alias("bundle_count"),
            F.sum("stale").alias("stale_bundles"),
            count_if(col("stale") > 0).alias("stale_operators"),
            (F.sum("stale") / F.sum("bundles")).alias("stale_share"),
        )
    )


def bundle_limit_usage(bundles: DataFrame, domain_configs: DataFrame) -> DataFrame:
    """Count bundles per domain and day that reach their share of the domain block's size and weight limits."""
    expected_bundles = lottery.slot_probability_from_block(col("b_num"), col("b_den"))
    limits = domain_configs.select(
        "domain_id",
        integer_divide(col("max_block_size"), expected_bundles).alias("size_limit"),
        integer_divide(col("max_block_weight"), expected_bundles).alias("weight_limit"),
    )

    def count_at_limit(metric_col: str, limit_col: str) -> Column:
        return when(
            F.max(limit_col).isNotNull(), count_if(col(metric_col) >= col(limit_col))
        )

    joined_df = lookup(
        _deduplicate_bundles(bundles, "domain_id", "slot", "size_bytes", "weight"),
        limits,
        ["domain_id"],
    )
    return joined_df.groupBy("domain_id", _slot_day().alias("day")).agg(
        count("*").alias("bundle_count"),
        F.max("size_limit").alias("max_bundle_size"),
        F.max("weight_limit").alias("max_bundle_weight"),
        avg("size_bytes").alias("avg_size_bytes"),
        avg("weight").alias("avg_weight"),
        count_at_limit("size_bytes", "size_limit").alias("at_size_limit"),
        count_at_limit("weight", "weight_limit").alias("at_weight_limit"),
    )


def operator_participation(bundles: DataFrame) -> DataFrame:
    """Estimate distinct operators, slots and blocks per domain, for each day and overall (period ``all``).

    The input is scanned once into daily theta sketches, which are unioned for the full history. The
    estimates are unaffected by row order or duplicates.
    """
    metric_cols = {
        "active_operators": "operator_id",
        "won_slots": "slot",
        "carrying_blocks": "block_number",
    }
    daily_sketches = bundles.groupBy("domain_id", _slot_day().alias("day")).agg(
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        *(
            theta_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
            for name, column in metric_cols.items()
        ),
    )
    period_sketches = daily_sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    return period_sketches.groupBy("domain_id", "period").agg(
        F.min("first_block").alias("first_block"),
        F.max("last_block").alias("last_block"),
        *(
            theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
                name
            )
            for name in metric_cols
        ),
    )
