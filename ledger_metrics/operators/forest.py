"""Aggregate over every block's descendants, in trees that are millions of blocks deep.

Blocks are partitioned by height into tiles of bounded size, and each tile is aggregated independently.
Each connected subtree within a tile is identified by its root's hash, stored in ``piece``. The few subtrees
whose parent is in another tile are aggregated by pointer doubling, and their totals are merged back into the tiles.
"""

from __future__ import annotations

from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledger_metrics import schemas
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.sources.files import IterationMaterializer, materialize

TILE_KEY = ["chain", "band", "salt"]


def _aggregate_tile(tile: pa.Table) -> pa.Table:
    """Aggregate ``top`` and ``size`` over each block's in-tile descendants, and add its subtree root as ``piece``."""
    hashes = tile["hash"].combine_chunks()
    height = tile["block_number"].to_numpy()
    max_height = np.array(tile["top"])
    subtree_size = np.array(tile["size"])
    parent = pc.index_in(tile["parent_hash"], value_set=hashes).fill_null(-1).to_numpy()
    ancestor = np.where(height[parent] == height - 1, parent, -1)
    root = np.where(ancestor >= 0, ancestor, np.arange(len(tile)))
    while (active_idx := np.flatnonzero(ancestor >= 0)).size:
        target_idx = ancestor[active_idx]
        np.maximum.at(max_height, target_idx, max_height[active_idx])
        np.add.at(subtree_size, target_idx, subtree_size[active_idx])
        ancestor[active_idx] = ancestor[target_idx]
        root = root[root]
    input_cols = {name: tile[name] for name in tile.column_names}
    return pa.table(
        {
            **input_cols,
            "top": max_height,
            "size": subtree_size,
            "piece": hashes.take(root),
        }
    )


def _aggregate_tiles(blocks: DataFrame) -> DataFrame:
    schema = schemas.struct(*blocks.schema.toNullable(), piece=schemas.TEXT)
    return blocks.groupBy(*TILE_KEY).applyInArrow(_aggregate_tile, schema)


def _assign_tiles(blocks: DataFrame, band_bits: int, rows_per_tile: int) -> DataFrame:
    """Assign blocks to tiles by height band. Only bands skewed by competing blocks are split with a ``salt``."""
    banded_df = blocks.withColumn("band", shiftright("block_number", band_bits))
    tile_counts = banded_df.groupBy("chain", "band").agg(
        ceil(count("*") / rows_per_tile).alias("tiles")
    )
    joined_df = lookup(
        banded_df, materialize(tile_counts.filter(col("tiles") > 1)), ["chain", "band"]
    )
    return joined_df.withColumn("salt", pmod(xxhash64("hash"), col("tiles"))).drop(
        "tiles"
    )


def _cross_tile_subtrees(aggregated_df: DataFrame, band_bits: int) -> DataFrame:
    """Return subtrees whose root has a parent in another tile, with that parent's subtree as ``ancestor``."""
    roots = aggregated_df.filter(col("hash") == col("piece"))
    child_height = col("block_number") + 1
    is_tile_boundary = (shiftright(child_height, band_bits) != col("band")) | col(
        "salt"
    ).isNotNull()
    parents = aggregated_df.filter(is_tile_boundary).select(
        "chain",
        col("hash").alias("parent_hash"),
        child_height.alias("block_number"),
        col("piece").alias("ancestor"),
    )
    cross_tile_roots = roots.join(parents, ["chain", "parent_hash", "block_number"])
    return cross_tile_roots.select(
        "chain", "piece", "parent_hash", "ancestor", "top", "size"
    )


def _add_totals(
    target_df: DataFrame, source_df: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Merge source ``top`` (max) and ``size`` (sum) into the target, joining ``source_key`` to ``target_key``."""
    source_totals = source_df.groupBy("chain", col(source_key).alias(target_key)).agg(
        F.max("top").alias("given_top"), F.sum("size").alias("given_size")
    )
    totals = {
        "top": greatest("top", "given_top"),
        "size": col("size") + coalesce("given_size", lit(0)),
    }
    return (
        target_df.join(source_totals, ["chain", target_key], "left")
        .withColumns(totals)
        .select(target_df.columns)
    )


def _propagate_subtree_totals(
    subtrees: DataFrame, materializer: IterationMaterializer
) -> DataFrame:
    """Propagate totals to ancestors. Each iteration doubles the depth aggregated and the distance to ``ancestor``."""
    while not subtrees.filter(col("ancestor").isNotNull()).isEmpty():
        next_ancestors = subtrees.select(
            "chain", col("piece").alias("ancestor"), col("ancestor").alias("beyond")
        )
        joined_df = lookup(
            _add_totals(subtrees, subtrees, "ancestor", "piece"),
            next_ancestors,
            ["chain", "ancestor"],
        )
        subtrees = materializer.hand_on(
            joined_df.withColumn("ancestor", col("beyond")).drop("beyond")
        )
    return subtrees


def descendant_totals(
    blocks: DataFrame, band_bits: int = 16, rows_per_tile: int = 250_000
) -> DataFrame:
    """Add ``top`` (maximum height) and ``size`` (block count), computed over each block and its descendants.

    ``blocks`` must have one row per ``chain`` and ``hash``. A child references its parent by ``parent_hash``,
    and its ``block_number`` is exactly one greater than the parent's.
    """
    initial_totals = {"top": col("block_number"), "size": lit(1).cast("long")}
    tile_materializer = IterationMaterializer()
    aggregated_df = tile_materializer.hand_on(
        _aggregate_tiles(
            _assign_tiles(blocks, band_bits, rows_per_tile).withColumns(initial_totals)
        )
    )
    with closing(IterationMaterializer()) as subtree_materializer:
        subtrees = subtree_materializer.hand_on(
            _cross_tile_subtrees(aggregated_df, band_bits)
        )
        if not subtrees.isEmpty():
            reset_df = aggregated_df.drop("piece").withColumns(initial_totals)
            seeded_df = _add_totals(
                reset_df,
                _propagate_subtree_totals(subtrees, subtree_materializer),
                "parent_hash",
                "hash",
            )
            aggregated_df = tile_materializer.hand_on(_aggregate_tiles(seeded_df))
    return aggregated_df.select(*blocks.columns, "top", "size")
