"""Turn the provisional rows of the block-time stream into a confirmed dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledger_metrics import schemas
from ledger_metrics.operators import blocks, heads, holes
from ledger_metrics.operators.blocks import BLOCK_KEY, filter_chain
from ledger_metrics.operators.pruning import RangeFilter
from ledger_metrics.session import cached
from ledger_metrics.sources.files import scratch_folder
from ledger_metrics.sources.store import Store

UNSETTLED_TABLE = "unsettled_heights"
HOLES_TABLE = "unsettled_holes"


def read_settled(settled: Store) -> DataFrame:
    """Read the settled block times, including the ``status`` and ``dropped_rows`` columns."""
    return settled.read_block_times(status=schemas.TEXT, dropped_rows=schemas.LONG)


def _get_tip_height(chain_blocks: DataFrame, height_hint: int) -> int | None:
    """Return the maximum height, scanning older files only if there is no block at or above ``height_hint``."""
    recent_max = (
        blocks.filter_block_range(chain_blocks, max(height_hint, 0))
        .agg(F.max("block_number"))
        .first()[0]
    )
    return (
        chain_blocks.agg(F.max("block_number")).first()[0]
        if recent_max is None
        else recent_max
    )


def settle_block_times(
    raw_blocks: DataFrame, streamed: Store, settled: Store
) -> DataFrame:
    """Append to ``settled`` one row for each confirmed height in the range that the stream has covered.

    ``streamed`` and existing rows in ``settled`` are never modified, so the job can be rerun whenever new blocks
    are confirmed. Streamed heights that have no settled row yet are written to ``unsettled_heights``.

    Runs are incremental: each reads only the gaps left by the previous run. The last gap covers all new heights.
    """
    settings = settled.settings
    height = col("block_number")
    key = list(BLOCK_KEY)
    gaps_table = settled.table(HOLES_TABLE)
    initial_gaps = holes.initial_gaps(raw_blocks.select(key), settings.chains, 0)
    gaps = gaps_table.read(initial_gaps.schema) if gaps_table.exists() else initial_gaps

    extents, is_confirmed = [], lit(False)
    for chain, last_settled in (
        gaps.groupBy("chain").agg(F.max("below.block_number")).collect()
    ):
        low, high = streamed.height_index(chain).extent()
        if low is not None:
            extents.append((chain, low, high))
            if (
                tip := _get_tip_height(filter_chain(raw_blocks, chain), last_settled)
            ) is not None:
                is_confirmed |= (col("chain") == chain) & (
                    height <= tip - settings.depth(chain)
                )

    with scratch_folder(settled.spark) as scratch:
        gap_filter = RangeFilter(
            holes.clip_ranges(holes.gaps_to_ranges(gaps), extents), scratch
        )
        provisional = gap_filter.apply(streamed.read_block_times(with_arrival_id=True))
        facts = blocks.block_facts(
            gap_filter.apply(raw_blocks.filter(is_confirmed), with_parents=True),
            settings,
        )
        confirmed = gap_filter.apply(blocks.block_deltas(facts.distinct()))
        candidates = heads.settled_block_times(
            provisional.filter(is_confirmed), confirmed
        )

        def read_stored_keys() -> DataFrame:
            return gap_filter.apply(settled.read_block_times()).select(key).distinct()

        with cached(candidates.join(read_stored_keys(), key, "left_anti")) as new_rows:
            settled.write_block_times(new_rows, skip_stored=False)
        with cached(read_stored_keys()) as stored:
            settled.table(UNSETTLED_TABLE).replace(
                provisional.select(key).distinct().join(stored, key, "left_anti")
            )
            gaps_table.replace(
                holes.find_gaps(holes.adjacent_block_pairs(gaps, stored))
            )
    return read_settled(settled)
