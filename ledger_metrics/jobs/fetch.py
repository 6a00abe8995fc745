"""Fetch decoded blocks from chain nodes into the store, where the backfills can read them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from ledger_metrics import schemas
from ledger_metrics.jobs.journal import Journal
from ledger_metrics.operators.blocks import filter_chain
from ledger_metrics.operators.ranges import FIRST_HEIGHT, HeightRange
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources import files
from ledger_metrics.sources.node import (
    UNANSWERED,
    UNAVAILABLE_RANGES_SCHEMA,
    NodePool,
    fetch_ranges,
    height_range,
    highest_tip,
)
from ledger_metrics.sources.store import Store

logger = logging.getLogger(__name__)

FETCHED_FOLDER = "fetched_blocks"
UNAVAILABLE_TABLE = "unavailable_heights"

# Long ranges are fetched and saved in batches, so that a lost task or an interrupted job has little to refetch.
PAGES_PER_TASK = 1000


def read_fetched_blocks(store: Store) -> DataFrame:
    """Return all blocks fetched so far. Refetched ranges produce duplicates, which every job ignores."""
    fetched = files.read_parquet_or_empty(
        store.spark, store.path(FETCHED_FOLDER), schemas.RAW_BLOCKS
    )
    return fetched.select(schemas.RAW_BLOCKS.names)


def read_unavailable(store: Store, chain: str) -> DataFrame:
    """Return the height ranges that could not be fetched, each with its ``reason``."""
    return store.table(f"{UNAVAILABLE_TABLE}/{chain}").read(UNAVAILABLE_RANGES_SCHEMA)


def _subtract_height_range(ranges: DataFrame, heights: HeightRange) -> DataFrame:
    below = ranges.withColumn(
        "last_height", least("last_height", lit(heights.start - 1))
    )
    above = ranges.withColumn(
        "first_height", greatest("first_height", lit(heights.end + 1))
    )
    return below.unionByName(above).filter(col("first_height") <= col("last_height"))


def _save_fetch_results(
    results: DataFrame, still_unavailable: DataFrame, store: Store, chain: str
) -> None:
    with files.scratch_folder(store.spark) as scratch_dir:
        results = files.materialize(results, scratch_dir)
        blocks = results.filter(col("reason").isNull()).select("block.*").drop("chain")
        folder = f"{store.path(FETCHED_FOLDER)}/chain={chain}"
        files.append_rows(
            blocks,
            folder,
            [],
            "block_number",
            store.settings.rows_per_file,
            rebalance=False,
        )
        unavailable = results.filter(col("reason").isNotNull()).select(
            UNAVAILABLE_RANGES_SCHEMA.names
        )
        store.table(f"{UNAVAILABLE_TABLE}/{chain}").replace(
            still_unavailable.unionByName(unavailable).hint("rebalance")
        )
        if not unavailable.isEmpty():
            logger.warning(
                "%s: no node delivered some heights; see %s", chain, UNAVAILABLE_TABLE
            )


def fetch_new_blocks(
    pool: NodePool,
    store: Store,
    chain: str,
    start: int | None = None,
    end: int | None = None,
    depth: int | None = None,
) -> HeightRange:
    """Append a range of a chain's blocks to ``fetched_blocks``, and return the range.

    By default the range starts after the highest fetched block and ends at the highest confirmed tip of any node.
    Stopping there ensures that no fetched block is later replaced by a reorg.

    Heights that no node returns are recorded in ``unavailable_heights/<chain>``. Those that an unresponsive node
    might have are retried on every run. Those missing from all nodes are retried only if a run's range covers them.
    """
    check_integer_at_least(start=start, end=end, depth=depth)
    chain_depth = store.settings.depth(chain)
    journal = Journal(store, f"{FETCHED_FOLDER}/{chain}")
    if start is None:
        next_height = (
            filter_chain(read_fetched_blocks(store), chain)
            .agg(F.max("block_number") + 1)
            .first()[0]
        )
        start = journal.resume_from(next_height)
    tips = pool.tips(chain)
    if end is None:
        end = highest_tip(tips) - (chain_depth if depth is None else depth)

    unavailable = read_unavailable(store, chain)
    is_retryable = col("reason") == UNANSWERED
    if not unavailable.filter(is_retryable).isEmpty():
        _save_fetch_results(
            fetch_ranges(unavailable.filter(is_retryable), pool, chain, tips),
            unavailable.filter(~is_retryable),
            store,
            chain,
        )

    heights = HeightRange(FIRST_HEIGHT if start is None else start, end)
    if heights.is_empty:
        return heights
    batch_size = PAGES_PER_TASK * pool.concurrency * pool.page_size
    with journal.covering(heights) as record_progress:
        for batch_start in range(heights.start, heights.end + 1, batch_size):
            batch = HeightRange(
                batch_start, min(batch_start + batch_size - 1, heights.end)
            )
            results = fetch_ranges(
                height_range(store.spark, batch.start, batch.end), pool, chain, tips
            )
            _save_fetch_results(
                results,
                _subtract_height_range(read_unavailable(store, chain), batch),
                store,
                chain,
            )
            record_progress(batch.end)
    return heights
