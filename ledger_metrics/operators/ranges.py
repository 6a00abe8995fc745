"""Height ranges for jobs: chain tips, confirmation depths and resume points."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, map_from_entries, struct, when

from ledger_metrics.settings import Settings

FIRST_HEIGHT = 1


@dataclass(frozen=True)
class HeightRange:
    """A range of block heights from ``start`` to ``end``, inclusive."""

    start: int
    end: int

    @property
    def is_empty(self) -> bool:
        return self.start > self.end

    def covers(self) -> Column:
        return col("block_number").between(self.start, self.end)


NO_HEIGHTS = HeightRange(FIRST_HEIGHT, FIRST_HEIGHT - 1)


def confirmation_depth(settings: Settings) -> Column:
    """Return the confirmation depth for each row's chain."""
    return when(col("chain") == settings.domain_chain, settings.domain_depth).otherwise(
        settings.consensus_depth
    )


def tips(blocks: DataFrame) -> DataFrame:
    """Return the maximum height of each chain as ``tip``."""
    return blocks.groupBy("chain").agg(F.max("block_number").alias("tip"))


def resume_point(stored: DataFrame) -> DataFrame:
    """Return the maximum stored height plus one for each chain, or a single row if there is no ``chain`` column."""
    group_cols = [name for name in stored.columns if name == "chain"]
    return stored.groupBy(group_cols).agg(
        (F.max("block_number") + 1).alias("resume_from")
    )


def fresh_start(confirmed_tip: int, settings: Settings) -> int:
    """Return the start height for a block-time backfill when nothing is stored."""
    return max(FIRST_HEIGHT, confirmed_tip - settings.lookback)


def confirmed_range(blocks: DataFrame, settings: Settings) -> DataFrame:
    """Filter to blocks that are at least their chain's confirmation depth below its tip.

    The per-chain tips are collected into a map in a scalar subquery to avoid shuffling the blocks.
    """
    tip_by_chain = (
        tips(blocks)
        .agg(map_from_entries(collect_list(struct("chain", "tip"))))
        .scalar()
    )
    return blocks.filter(
        col("block_number") <= tip_by_chain[col("chain")] - confirmation_depth(settings)
    )
