"""Incremental tracking of gaps in a chain's block heights as blocks arrive in any order.

A gap is a row with ``chain`` and the known blocks ``below`` and ``above`` it, each a struct with a ``block_number``.
Only these boundary blocks are stored, so the table does not grow with contiguous history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
)

from ledger_metrics.operators.ordered import lag, with_running_aggregates

# Sentinel upper bound for a chain's last, open-ended gap.
UNBOUNDED_HEIGHT = 2**62


def _block_fields(blocks: DataFrame) -> list[str]:
    return [name for name in blocks.columns if name != "chain"]


def initial_gaps(blocks: DataFrame, chains: Sequence[str], start: int) -> DataFrame:
    """Create one open-ended gap per chain from ``start``. Bounds use the ``blocks`` schema with only the height set."""

    def make_boundary(height: int) -> Column:
        values = {
            name: lit(height if name == "block_number" else None)
            for name in _block_fields(blocks)
        }
        return struct(
            *(
                value.cast(blocks.schema[name].dataType).alias(name)
                for name, value in values.items()
            )
        )

    boundaries = make_boundary(start - 1).alias("below"), make_boundary(
        UNBOUNDED_HEIGHT
    ).alias("above")
    return blocks.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(chains))).alias("chain"), *boundaries
    )


def adjacent_block_pairs(gaps: DataFrame, blocks: DataFrame) -> DataFrame:
    """Insert ``blocks`` into ``gaps``. Blocks must be unique per height and each fall inside a gap.

    Returns each pair of neighbouring blocks within a gap as ``below`` and ``above``, with ``is_new`` set if either
    block was just inserted. Pass the result to ``find_gaps`` to get the remaining gaps.
    """
    # A block bounding two gaps appears twice: it closes the lower gap (0), then opens the upper one (1).
    boundaries = gaps.select(
        "chain", posexplode(array("above", "below")).alias("opens", "block"), lit(False)
    )
    new_blocks = blocks.select(
        "chain", lit(1), struct(*_block_fields(blocks)), lit(True)
    )
    points = boundaries.union(new_blocks).toDF("chain", "opens", "block", "is_new")
    points = points.withColumn("height", col("block.block_number"))
    ordered = with_running_aggregates(
        points,
        ["chain"],
        ["height", "opens"],
        lower=lag(struct("opens", "block", "is_new")),
    )
    return ordered.filter("lower.opens = 1").selectExpr(
        "chain",
        "lower.block AS below",
        "block AS above",
        "is_new OR lower.is_new AS is_new",
    )


def find_gaps(pairs: DataFrame) -> DataFrame:
    return pairs.filter("below.block_number + 1 < above.block_number").select(
        "chain", "below", "above"
    )


def gaps_to_ranges(gaps: DataFrame) -> DataFrame:
    """Convert each gap to an inclusive range of ``chain``, ``first_height`` and ``last_height``."""
    return gaps.selectExpr(
        "chain",
        "below.block_number + 1 AS first_height",
        "above.block_number - 1 AS last_height",
    )


def clip_ranges(ranges: DataFrame, bounds: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Intersect ``ranges`` with a short list of non-overlapping ``bounds``, each an inclusive (chain, low, high)."""
    bounds_array = array(*(struct(*map(lit, bound)) for bound in bounds))
    exploded = ranges.select(
        "*",
        inline(bounds_array.cast("array<struct<of: string, low: long, high: long>>")),
    )
    clipped = {
        "first_height": greatest("first_height", "low"),
        "last_height": least("last_height", "high"),
    }
    return (
        exploded.withColumns(clipped)
        .filter("chain = of AND first_height <= last_height")
        .select(ranges.columns)
    )
