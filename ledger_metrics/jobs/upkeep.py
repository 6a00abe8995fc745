"""Scheduled maintenance of a store's block times: compact, backfill, repair gaps and reconcile links."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledger_metrics.jobs import backfill, maintenance
from ledger_metrics.operators import quality
from ledger_metrics.session import shuffles_sized_for
from ledger_metrics.sources.files import scratch_folder
from ledger_metrics.sources.store import Store

logger = logging.getLogger(__name__)

HEALTH_TABLE = "health"
MISSING_TABLE = "missing_heights"


def _check_health(store: Store, stage: str) -> DataFrame:
    logger.info("checking the block times as %s", stage)
    health = quality.health(store.read_block_times(), store.settings.domain_chain)
    return store.table(f"{HEALTH_TABLE}/{stage}").replace(
        health.select(lit(stage).alias("stage"), "*")
    )


def compact_in_place(store: Store) -> None:
    """Replace the store's block times with a compacted copy. Readers see the old data until the copy is complete.

    Only the ``BLOCK_TIMES`` columns are copied. Old files are left in place for a retention policy to clean up.
    """
    with store.next_generation() as target, scratch_folder(store.spark) as scratch:
        maintenance.compact_block_times(store.read_block_times(), target, scratch)


def maintain_block_times(
    raw_blocks: DataFrame, link_updates: DataFrame, store: Store
) -> DataFrame:
    """Run the four jobs in order and return per-chain ``quality.health`` at the start and after each job.

    Heights that are still missing are written to ``missing_heights``, and unlinked ones to ``unresolved_links``.
    Every job is idempotent, so the next run completes an interrupted one and a rerun changes no rows. Compaction
    is skipped if there are no duplicate or misfiled rows. No other job may write to the store concurrently.
    """
    reports = []

    def compact() -> None:
        if not reports[0].filter("surplus_rows + misfiled_rows > 0").isEmpty():
            compact_in_place(store)

    def reconcile() -> None:
        maintenance.reconcile_links(
            store.read_block_times(store.settings.domain_chain), link_updates, store
        )

    stages = {
        "compacted": compact,
        "resumed": partial(backfill.backfill_chains, raw_blocks, store),
        "repaired": partial(maintenance.repair_missing_heights, raw_blocks, store),
        "reconciled": reconcile,
    }
    with shuffles_sized_for(store.read_block_times(), raw_blocks):
        reports.append(_check_health(store, "stored"))
        for stage, job in stages.items():
            job()
            reports.append(_check_health(store, stage))
        store.table(MISSING_TABLE).replace(
            quality.missing_height_ranges(store.read_block_times(), raw_blocks)
        )
    return reduce(DataFrame.unionByName, reports)
