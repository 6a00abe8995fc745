"""Queries that identify which announced blocks were finalized and which were orphaned."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.jobs import maintenance, settle
from ledger_metrics.operators import heads
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.tables import Tables
from ledger_metrics.streaming.heads import stream_block_times
from ledger_metrics.streaming.replay import replay


def head_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the confirmations of each announced block using only parent links."""
    tables = Tables(spark, folder)
    return heads.head_confirmations(tables["head_feed"], tables.settings)


def abandoned_forks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the depth of each abandoned fork, to check that the confirmation depth is sufficient."""
    tables = Tables(spark, folder)
    return heads.abandoned_forks(tables["head_feed"], tables.settings)


def settle_streamed_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the provisional heads, merge the confirmed blocks into them, and return the table."""
    store = Store.temporary(spark)
    tables = Tables(spark, folder)
    maintenance.record_heads(tables["head_feed"], store)
    return maintenance.settle_heads(tables["raw_blocks"], store)


def settle_streamed_block_times(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the heads into one store, then write their finalized block times to another."""
    stream_store = Store.temporary(spark)
    tables = Tables(spark, folder)
    replay(
        tables["head_feed"],
        "arrival_id",
        stream_block_times,
        stream_store,
        deliveries=2,
    )
    finalized = settle.settle_block_times(
        tables["raw_blocks"], stream_store, Store.temporary(spark)
    )
    return finalized.drop("parent_hash", "timestamp_utc", "ingestion_ts_ms")
