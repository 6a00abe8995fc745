"""Data quality checks and repairs for stored block times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    nullif,
    row_number,
    struct,
    trim,
    unix_millis,
    when,
    xxhash64,
)

from ledger_metrics.functions import utc
from ledger_metrics.functions.lottery import EXPECTED_BLOCK_MS, SLOT_MS
from ledger_metrics.operators.blocks import (
    BLOCK_KEY,
    DELTA,
    block_deltas,
    block_time_rows,
    deduplicate_block_times,
)
from ledger_metrics.operators.cross_chain import LINK_KEY
from ledger_metrics.operators.keyed import lookup, latest_per_key
from ledger_metrics.operators.ordered import RunningMax, with_running_aggregates
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources.files import materialize


def validate_block_times(
    block_times: DataFrame, expected_ms: int = EXPECTED_BLOCK_MS
) -> DataFrame:
    """Compute data quality metrics for each chain.

    Reports non-positive deltas, the ratio of mean to expected block time, missing heights, duplicates,
    conflicting hashes, broken parent links and rows in the wrong date partition.

    Each row is exploded into two: one keyed by its own height and hash, and a reference keyed by its parent's.
    A reference is broken if its height is stored but no hash matches, so three aggregations replace a self-join.
    """
    check_integer_at_least(1, expected_ms=expected_ms)
    metrics = {
        "row_count": lit(1),
        "zero_deltas": col(DELTA) == 0,
        "negative_deltas": col(DELTA) < 0,
        "delta_sum": col(DELTA),
        "misfiled_rows": col("date") != utc.day(),
    }
    is_parent_ref = col("is_claim")
    grouped = block_times.withColumn("is_claim", explode(lit([False, True]))).groupBy(
        "chain",
        (col("block_number") - is_parent_ref.cast("int")).alias("height"),
        when(is_parent_ref, col("parent_hash")).otherwise(col("hash")),
    )
    hash_stats = grouped.agg(
        count_if(is_parent_ref).alias("claims"),
        *(
            F.sum(when(~is_parent_ref, metric.cast("long"))).alias(name)
            for name, metric in metrics.items()
        ),
    )
    height_stats = hash_stats.groupBy("chain", "height").agg(
        count("row_count").alias("hashes"),
        F.sum(when(col("row_count").isNull(), col("claims")).otherwise(0)).alias(
            "unmet_claims"
        ),
        *(F.sum(name).alias(name) for name in metrics),
    )
    return (
        height_stats.filter(col("hashes") > 0)
        .groupBy("chain")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "zero_deltas", "negative_deltas")
            ),
            (F.sum("delta_sum") / F.sum("row_count") / expected_ms).alias(
                "mean_over_expected"
            ),
            (F.max("height") - F.min("height") + 1 - count("*")).alias(
                "missing_heights"
            ),
            (F.sum("row_count") - count("*")).alias("surplus_rows"),
            count_if(col("hashes") > 1).alias("conflicting_heights"),
            F.sum("unmet_claims").alias("broken_parents"),
            F.sum("misfiled_rows").alias("misfiled_rows"),
        )
    )


def health(block_times: DataFrame, domain_chain: str) -> DataFrame:
    """Return per-chain counts of repairable issues, plus control totals that reveal lost or duplicated rows."""
    issue_counts = validate_block_times(block_times).select(
        "chain",
        "row_count",
        "missing_heights",
        "surplus_rows",
        "broken_parents",
        "misfiled_rows",
    )
    totals = block_times.groupBy("chain").agg(
        F.max("block_number").alias("last_block"),
        F.sum(DELTA).alias("delta_sum_ms"),
        F.sum(coalesce("bundle_count", lit(0))).alias("bundle_sum"),
        count_if(
            (col("chain") == domain_chain) & _null_if_empty(LINK_KEY).isNull()
        ).alias("unresolved_links"),
    )
    return issue_counts.join(totals, "chain")


def compare_with_source(
    block_times: DataFrame, explorer_export: DataFrame
) -> DataFrame:
    """Return the blocks in an explorer export that are ``not_stored``, or differ in ``hash``, ``time`` or both."""

    def normalize(df: DataFrame, prefix: str, time_ms: Column) -> DataFrame:
        return df.select(
            *BLOCK_KEY,
            lower(trim("hash")).alias(f"{prefix}_hash"),
            time_ms.alias(f"{prefix}_ms"),
        )

    explorer = normalize(explorer_export, "explorer", unix_millis("block_time"))
    stored = normalize(
        deduplicate_block_times(block_times), "stored", col("timestamp_ms")
    )
    hash_mismatch = ~col("explorer_hash").eqNullSafe(col("stored_hash"))
    time_mismatch = ~col("explorer_ms").eqNullSafe(col("stored_ms"))
    problem = (
        when(col("stored_ms").isNull(), "not_stored")
        .when(hash_mismatch & time_mismatch, "hash_and_time")
        .when(hash_mismatch, "hash")
        .when(time_mismatch, "time")
    )
    compared = (
        explorer.distinct()
        .join(stored, list(BLOCK_KEY), "left")
        .withColumn("problem", problem)
    )
    return compared.filter(col("problem").isNotNull()).select(
        *BLOCK_KEY,
        "problem",
        "explorer_hash",
        "stored_hash",
        "explorer_ms",
        "stored_ms",
    )


def spot_check_sample(
    consensus: DataFrame, block_slots: DataFrame, per_day: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each day's blocks and compare their deltas with the elapsed slot time.

    Selects the heights with the lowest seeded hashes. Spark applies this top-k in each task before
    the shuffle, so a high-volume day is never moved in full to a single partition.
    """
    check_integer_at_least(1, per_day=per_day)
    parents = block_slots.select(
        (col("block_number") + 1).alias("block_number"), col("slot").alias("before")
    )
    expected_deltas = block_slots.join(parents, "block_number").select(
        "block_number", ((col("slot") - col("before")) * SLOT_MS).alias("expected_ms")
    )
    deltas = deduplicate_block_times(consensus).select(
        "block_number", utc.day().alias("day"), col(DELTA).alias("delta_ms")
    )
    eligible = deltas.join(expected_deltas, "block_number")
    sample_window = Window.partitionBy("day").orderBy(
        xxhash64(lit(seed), "block_number"), "block_number"
    )
    sampled = eligible.withColumn("lot", row_number().over(sample_window)).filter(
        col("lot") <= per_day
    )
    return sampled.join(
        eligible.groupBy("day").agg(count("*").alias("eligible")), "day"
    ).select(
        "block_number",
        "day",
        "eligible",
        "delta_ms",
        "expected_ms",
        (col("delta_ms") - col("expected_ms")).alias("deviation_ms"),
    )


def missing_height_ranges(block_times: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Return the gaps in the dataset as height ranges, with the number of blocks already refetched for each.

    Heights are grouped by the preceding stored height. Each group contains one gap's refetched heights
    and the stored height that ends it, so the cost does not depend on the length of the gap.
    """
    is_stored = col("stored")
    refetched = raw_blocks.select(*BLOCK_KEY, lit(False).alias("stored"))
    combined = block_times.select(*BLOCK_KEY, lit(True).alias("stored")).unionByName(
        refetched
    )
    heights = with_running_aggregates(
        combined.groupBy(*BLOCK_KEY).agg(F.max(is_stored).alias("stored")),
        ["chain"],
        ["block_number"],
        first_missing=RunningMax(
            when(is_stored, col("block_number") + 1), inclusive=False
        ),
    )
    in_or_ends_gap = col("block_number") >= col("first_missing") + is_stored.cast("int")
    gaps = (
        heights.filter(in_or_ends_gap)
        .groupBy("chain", "first_missing")
        .agg(
            F.max(when(is_stored, col("block_number") - 1)).alias("last_missing"),
            F.max(when(is_stored, col("block_number") - col("first_missing"))).alias(
                "missing_blocks"
            ),
            count_if(~is_stored).alias("refetched_blocks"),
        )
    )
    return gaps.filter(col("last_missing").isNotNull())


def repair_rows(block_times: DataFrame, refetched: DataFrame) -> DataFrame:
    """Build block-time rows for missing heights from the ``block_facts`` of refetched blocks.

    A stored row takes precedence over a refetched block at the same height. ``parent_source`` records which
    source supplied the parent. Gaps are detected from the keys alone, so full rows are compared only for
    blocks inside a gap and the stored rows immediately before them.
    """
    height = col("block_number")
    bounds = materialize(
        block_times.groupBy("chain").agg(
            F.min(height).alias("low"), F.max(height).alias("high")
        )
    )
    in_range = lookup(refetched, bounds, ["chain"]).filter(
        height.between(col("low"), col("high"))
    )
    refetched_keys, stored_keys = (
        df.select(*BLOCK_KEY).distinct() for df in (in_range, block_times)
    )
    missing_keys = materialize(
        refetched_keys.join(stored_keys, list(BLOCK_KEY), "left_anti")
    )
    parents = block_times.join(
        missing_keys.withColumn("block_number", height - 1),
        list(BLOCK_KEY),
        "left_semi",
    )
    stored = parents.select(
        *BLOCK_KEY,
        "hash",
        "timestamp_ms",
        "ingestion_ts_ms",
        lit("stored").alias("source"),
    )
    gap_blocks = lookup(refetched, missing_keys, BLOCK_KEY, "left_semi").withColumn(
        "source", lit("raw")
    )
    combined = gap_blocks.unionByName(stored, allowMissingColumns=True)
    blocks = latest_per_key(
        combined, BLOCK_KEY, struct(col("source") == "stored", "ingestion_ts_ms")
    )
    deltas = block_deltas(blocks, parent_source="source")
    return block_time_rows(deltas.filter(col("source") == "raw"), "parent_source")


def _null_if_empty(col_name: str) -> Column:
    return nullif(col(col_name), lit(""))


def reconcile_links(domain: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicate domain blocks by height and fill missing links from the latest non-empty update.

    ``status`` records whether each link was ``kept``, ``filled`` or left ``unresolved``.
    """
    valid_updates = updates.filter(
        _null_if_empty(LINK_KEY).isNotNull()
    ).withColumnRenamed(LINK_KEY, "resolved_link")
    latest_updates = latest_per_key(
        valid_updates, ["block_number"], struct("resolved_at", "update_id")
    )
    has_link = _null_if_empty(LINK_KEY).isNotNull()
    merged = (
        deduplicate_block_times(domain)
        .join(latest_updates, "block_number", "left")
        .withColumns(
            {
                LINK_KEY: coalesce(_null_if_empty(LINK_KEY), lower("resolved_link")),
                "status": when(has_link, "kept")
                .when(col("update_id").isNull(), "unresolved")
                .otherwise("filled"),
                "update_id": when(~has_link, col("update_id")),
            }
        )
    )
    return merged.select(*domain.columns, "status", "update_id")
