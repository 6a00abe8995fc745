"""Compaction and repair jobs. Files are never modified in place, so an interrupted job loses no data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from ledger_metrics import schemas
from ledger_metrics.functions import utc
from ledger_metrics.operators import block_stats, cross_chain, heads, quality
from ledger_metrics.operators.blocks import BLOCK_KEY, block_facts
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.operators.offline import EVENT_IDENTITY
from ledger_metrics.operators.ranges import confirmed_range
from ledger_metrics.session import cached, shuffles_sized_for
from ledger_metrics.sources.files import materialize
from ledger_metrics.sources.store import RESOLVED_LINKS, Store

RECONCILED_TABLE = "reconciled_domain_blocks"
UNRESOLVED_TABLE = "unresolved_links"
HEADS_TABLE = "heads"
SUMMARIES_TABLE = "daily_summaries"


def compact_block_times(
    block_times: DataFrame, target: Store, scratch_dir: str | None = None
) -> DataFrame:
    """Write each block's latest row to the correct date partition of ``target``. A restart adds only missing rows.

    Returns the deduplicated rows, with each block's original row count (``copies``) and whether its partition
    changed (``refiled``). They are materialized under ``scratch_dir`` if it is given.
    """
    latest_values = (
        max_by(name, "ingestion_ts_ms").alias(name)
        for name in block_times.columns
        if name not in BLOCK_KEY
    )
    deduplicated = block_times.groupBy(*BLOCK_KEY).agg(
        *latest_values, count("*").alias("copies")
    )
    with shuffles_sized_for(block_times):
        deduplicated = materialize(
            deduplicated.withColumns(
                {"refiled": col("date") != utc.day(), "date": utc.day()}
            ),
            scratch_dir,
        )
        target.write_block_times(deduplicated.select(schemas.BLOCK_TIMES.names))
    return deduplicated


def compact_offline_events(events: DataFrame, target: Store) -> DataFrame:
    """Deduplicate events into the correct date partitions of ``target``, and return daily totals before and after."""
    deduplicated = events.groupBy(EVENT_IDENTITY).agg(
        F.max("ingestion_ts_ms").alias("ingestion_ts_ms")
    )
    # A block's events may span several files, so a restart must compare individual events, not blocks.
    join_keys = [name for name in EVENT_IDENTITY if name != "timestamp_utc"]
    missing = deduplicated.join(target.read_offline_events(), join_keys, "left_anti")
    with cached(
        missing.withColumn("date", utc.day()).select(schemas.OFFLINE_EVENTS.names)
    ) as rows:
        target.write_offline_events(rows, skip_stored=False)

    before = events.groupBy(utc.day().alias("day")).agg(
        count("*").alias("rows_before"),
        count_if(col("date") != utc.day()).alias("misfiled_rows"),
        F.sum("shortfall").alias("shortfall_before"),
    )
    after = (
        target.read_offline_events()
        .groupBy("date")
        .agg(
            count("*").alias("rows_after"), F.sum("shortfall").alias("shortfall_after")
        )
    )
    return (
        before.withColumnRenamed("day", "date")
        .join(after, "date")
        .select(
            "date",
            "rows_before",
            "rows_after",
            "misfiled_rows",
            "shortfall_before",
            "shortfall_after",
        )
    )


def repair_missing_heights(raw_blocks: DataFrame, store: Store) -> DataFrame:
    """Fill gaps in the store's block times from refetched blocks, and return the inserted rows."""
    stored = store.read_block_times()
    with shuffles_sized_for(stored, raw_blocks):
        inserted = materialize(
            quality.repair_rows(stored, block_facts(raw_blocks, store.settings))
        )
        store.write_block_times(inserted.drop("parent_source"), skip_stored=False)
    return inserted


def reconcile_links(domain: DataFrame, updates: DataFrame, store: Store) -> DataFrame:
    """Fill missing links from ``updates``, and return the domain rows with their ``status``.

    New links are upserted into the store's ``resolved_links``, which makes them visible to every reader of its
    block times. ``reconciled_domain_blocks`` and ``unresolved_links`` are replaced.
    """
    domain_with_links = store.with_resolved_links(
        domain.select(schemas.BLOCK_TIMES.names)
    )
    with shuffles_sized_for(domain):
        merged = store.table(RECONCILED_TABLE).replace(
            quality.reconcile_links(domain_with_links, updates)
        )
        store.resolved_links.upsert(
            merged.filter(col("status") == "filled").select(RESOLVED_LINKS.names)
        )
    store.table(UNRESOLVED_TABLE).replace(
        merged.filter(col("status") == "unresolved").select("block_number", "hash")
    )
    return merged


def reconcile_from_bundles(bundles: DataFrame, store: Store) -> DataFrame:
    """Run ``reconcile_links`` on the store's domain blocks, using links inferred from the bundles."""
    consensus, domain = map(store.read_block_times, store.settings.chains)
    domain_bundles = bundles.filter(col("domain_id") == store.settings.domain_id)
    return reconcile_links(
        domain,
        cross_chain.inferred_link_updates(consensus, domain, domain_bundles),
        store,
    )


def record_heads(head_feed: DataFrame, store: Store) -> None:
    """Replace the store's ``heads`` with the provisional head of each announced height."""
    store.table(HEADS_TABLE).replace(heads.provisional_heads(head_feed))


def settle_heads(raw_blocks: DataFrame, store: Store) -> DataFrame:
    """Upsert the confirmed blocks into the store's ``heads``, and return that table."""
    table = store.table(HEADS_TABLE, BLOCK_KEY)
    table.upsert(
        heads.reconcile_heads(table.read(), confirmed_range(raw_blocks, store.settings))
    )
    return table.read()


def refresh_daily_summaries(
    block_times: DataFrame, store: Store, late_rows: DataFrame | None = None
) -> DataFrame:
    """Write the store's ``daily_summaries`` from the full dataset, and return them.

    ``late_rows`` are rows of the dataset that arrived since the last refresh. If they are given, only
    the summaries for the affected chains and days are recomputed.
    """
    table = store.table(SUMMARIES_TABLE, ["chain", "day"])
    if late_rows is None:
        return table.replace(block_stats.daily_sketches(block_times))

    affected_days = materialize(
        late_rows.select("chain", utc.period(utc.DAY_MS).alias("day_number")).distinct()
    )
    first_day, last_day = affected_days.agg(
        F.min("day_number"), F.max("day_number")
    ).first()
    if first_day is not None:
        rows_in_range = block_times.filter(
            col("timestamp_ms").between(
                first_day * utc.DAY_MS, (last_day + 1) * utc.DAY_MS - 1
            )
        )
        rows = lookup(
            rows_in_range.withColumn("day_number", utc.period(utc.DAY_MS)),
            affected_days,
            affected_days.columns,
            "left_semi",
        )
        table.upsert(block_stats.daily_sketches(rows))
    return table.read()
