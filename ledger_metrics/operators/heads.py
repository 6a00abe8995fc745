"""Operators on the feed of announced chain heads: forks, confirmations, block times and reorgs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ledger_metrics import schemas
from ledger_metrics.operators.blocks import BLOCK_KEY, DELTA, with_time_columns
from ledger_metrics.operators.forest import descendant_totals
from ledger_metrics.operators.keyed import lookup, latest_per_key
from ledger_metrics.operators.ordered import SPARSE_LEVELS, lag, with_running_aggregates
from ledger_metrics.operators.ranges import FIRST_HEIGHT, confirmation_depth
from ledger_metrics.settings import Settings

SIBLING_KEY = ["chain", "parent_hash", "block_number"]


def _block_tree(head_feed: DataFrame) -> DataFrame:
    """Return each block's first announcement, with the ``depth`` and ``size`` of the subtree rooted at it."""
    announcements = head_feed.select(*schemas.HEADER.names, "arrival_id")
    blocks = latest_per_key(announcements, ["chain", "hash"], -col("arrival_id"))
    return descendant_totals(blocks).withColumn(
        "depth", col("top") - col("block_number") + 1
    )


def head_confirmations(head_feed: DataFrame, settings: Settings) -> DataFrame:
    """Return each block's confirmation count (its longest chain of descendants) and whether it is final."""
    confirmations = col("depth") - 1
    return _block_tree(head_feed).select(
        "chain",
        "hash",
        "block_number",
        confirmations.alias("confirmations"),
        (confirmations >= confirmation_depth(settings)).alias("is_final"),
    )


def abandoned_forks(head_feed: DataFrame, settings: Settings) -> DataFrame:
    """Return the losing branches of each fork. The deepest sibling wins, with ties broken by earliest arrival."""
    tree = _block_tree(head_feed)
    child_height = (col("block_number") + 1).alias("block_number")
    parents = tree.select("chain", col("hash").alias("parent_hash"), child_height)
    winner = min_by("hash", struct(-col("depth"), "arrival_id"))
    sibling_groups = tree.groupBy(*SIBLING_KEY).agg(
        winner.alias("winner_hash"), count("*").alias("children")
    )
    forks = sibling_groups.filter(col("children") > 1).join(parents, SIBLING_KEY)
    return (
        lookup(tree, forks, SIBLING_KEY, "inner")
        .filter(col("hash") != col("winner_hash"))
        .select(
            "chain",
            "hash",
            "block_number",
            "winner_hash",
            "depth",
            col("size").alias("branch_blocks"),
            (col("depth") > confirmation_depth(settings)).alias("beyond_confirmation"),
        )
    )


def provisional_heads(head_feed: DataFrame) -> DataFrame:
    """Return the latest announced hash per chain and height, with the number of competing hashes as ``rivals``."""
    blocks = head_feed.groupBy(*BLOCK_KEY, "hash").agg(
        F.max("arrival_id").alias("arrival_id")
    )
    return blocks.groupBy(*BLOCK_KEY).agg(
        max_by("hash", "arrival_id").alias("hash"),
        max_by("hash", "arrival_id").alias("streamed_hash"),
        (count("*") - 1).alias("rivals"),
        lit("provisional").alias("status"),
    )


def reconcile_heads(heads: DataFrame, confirmed_blocks: DataFrame) -> DataFrame:
    """Mark ``heads`` as ``confirmed`` or ``replaced`` using the confirmed blocks, and return only changed rows."""
    final_hashes = confirmed_blocks.select(
        *BLOCK_KEY, col("hash").alias("final_hash")
    ).distinct()
    status = when(col("final_hash") == col("streamed_hash"), "confirmed").otherwise(
        "replaced"
    )
    return (
        heads.join(final_hashes, list(BLOCK_KEY))
        .filter((col("status") != status) | (col("hash") != col("final_hash")))
        .withColumns({"hash": col("final_hash"), "status": status})
        .select(heads.columns)
    )


def settled_block_times(streamed: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return one block-time row per confirmed block, counting discarded streamed rows in ``dropped_rows``.

    The confirmed blocks come from ``block_deltas``. The latest streamed row with a matching hash is ``confirmed``.
    If there is none, the block's own delta is used: as ``replaced`` when the streamed rows belong to an abandoned
    fork, or as ``added`` when the stream skipped the height.
    """
    key = list(BLOCK_KEY)
    value_cols = [name for name in schemas.BLOCK_TIMES.names if name not in BLOCK_KEY]
    # Rows streamed from nodes have no arrival id and occur once per height.
    arrival = coalesce("arrival_id", lit(0))
    latest_per_hash = streamed.groupBy(*key, "hash").agg(
        max_by(struct(*value_cols), arrival).alias("streamed"), count("*").alias("rows")
    )
    height_counts = latest_per_hash.groupBy(*key).agg(
        F.sum("rows").alias("streamed_rows")
    )
    has_delta = col(DELTA).isNotNull() & (col("block_number") > FIRST_HEIGHT)
    backfill = with_time_columns(confirmed).select(
        *key, "hash", when(has_delta, struct(*value_cols)).alias("backfilled")
    )
    joined = backfill.join(height_counts, key, "left").join(
        latest_per_hash, [*key, "hash"], "left"
    )

    has_match = col("streamed").isNotNull()
    streamed_rows = coalesce("streamed_rows", lit(0))
    status = (
        when(has_match, "confirmed")
        .when(streamed_rows > 0, "replaced")
        .otherwise("added")
    )
    resolved = joined.withColumn("row", coalesce("streamed", "backfilled")).filter(
        col("row").isNotNull()
    )
    dropped_count = streamed_rows - has_match.cast("long")
    return resolved.select(
        *key, "row.*", status.alias("status"), dropped_count.alias("dropped_rows")
    )


def with_previous_head(heads: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_<column>`` from the previous head on the same chain, in arrival order."""
    lags = {f"previous_{name}": lag(name) for name in columns}
    return with_running_aggregates(
        heads, ["chain"], ["arrival_id"], SPARSE_LEVELS, **lags
    )


def head_deltas(heads: DataFrame) -> DataFrame:
    """Add the time since the previous head, for heads that extend it. All heads must have a timestamp."""
    extends_previous = col("parent_hash") == col("previous_hash")
    delta = when(extends_previous, col("timestamp_ms") - col("previous_timestamp_ms"))
    return with_previous_head(heads, "hash", "timestamp_ms").select(
        *heads.columns, delta.alias(DELTA)
    )


def reorg_alerts(heads: DataFrame) -> DataFrame:
    """Return heads that do not extend the previous head, as ``repeat``, ``rollback``, ``other_parent`` or ``jump``."""
    step = col("block_number") - col("previous_block_number")
    kind = (
        when(col("hash") == col("previous_hash"), "repeat")
        .when(step <= 0, "rollback")
        .when(step == 1, "other_parent")
        .otherwise("jump")
    )
    return (
        with_previous_head(heads, "hash", "block_number")
        .filter(col("parent_hash") != col("previous_hash"))
        .select(
            "arrival_id",
            *BLOCK_KEY,
            "hash",
            "previous_hash",
            step.alias("step"),
            kind.alias("kind"),
        )
    )
