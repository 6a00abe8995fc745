"""Backfill queries that run against a temporary store, and extraction queries over decoded blocks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from ledger_metrics import schemas
from ledger_metrics.functions import utc
from ledger_metrics.jobs import backfill, dump
from ledger_metrics.jobs.backfill import FULL_HISTORY, BlockTimesRun, RangeRequest
from ledger_metrics.operators import blocks, epochs, ranges
from ledger_metrics.operators.blocks import BLOCK_KEY, DELTA
from ledger_metrics.operators.distribution import lower_median
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.tables import Tables


def _read_run_rows(runs: Mapping[str, BlockTimesRun], store: Store) -> DataFrame:
    """Read the stored rows in each run's height range, adding ``range_start`` and ``range_end`` columns."""
    chain_dfs = (
        store.read_block_times(chain)
        .filter(col("block_number").between(run.heights.start + 1, run.heights.end))
        .withColumn("range_start", lit(run.heights.start).cast("long"))
        .withColumn("range_end", lit(run.heights.end).cast("long"))
        for chain, run in runs.items()
    )
    return reduce(DataFrame.unionByName, chain_dfs)


def backfill_consensus_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the consensus chain's block times up to the confirmed tip, and return the dataset."""
    store = Store.temporary(spark)
    chain = store.settings.consensus_chain
    backfill.backfill_block_times(
        Tables(spark, data_dir)["raw_blocks"], store, chain, FULL_HISTORY
    )
    return store.read_block_times(chain).drop("consensus_block_hash")


def backfill_domain_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the domain chain's block times and consensus links, and return the dataset."""
    store = Store.temporary(spark)
    chain = store.settings.domain_chain
    backfill.backfill_block_times(
        Tables(spark, data_dir)["raw_blocks"], store, chain, FULL_HISTORY
    )
    return store.read_block_times(chain).drop(
        "contained_store_segment_headers", "bundle_count"
    )


def backfill_default_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial backfill over the default range: the latest confirmed heights of each chain."""
    store = Store.temporary(spark)
    runs = backfill.backfill_chains(Tables(spark, data_dir)["raw_blocks"], store)
    return _read_run_rows(runs, store).select(
        *BLOCK_KEY, "timestamp_ms", DELTA, "range_start", "range_end"
    )


def backfill_from_time(
    spark: SparkSession, data_dir: str, block_count: int = 100_000
) -> DataFrame:
    """Backfill a range of ``block_count`` blocks starting at each chain's median block timestamp."""
    store = Store.temporary(spark)
    raw_blocks = Tables(spark, data_dir)["raw_blocks"]
    tracked_blocks = raw_blocks.filter(col("chain").isin(*store.settings.chains))
    timestamps = (
        blocks.block_facts(tracked_blocks, store.settings)
        .select(*BLOCK_KEY, "timestamp_ms")
        .distinct()
    )
    medians = dict(lower_median(timestamps, ["chain"], "timestamp_ms").collect())
    requests = {
        chain: RangeRequest(start_time_ms=median, count=block_count)
        for chain, median in medians.items()
    }
    backfill.backfill_chains(raw_blocks, store, requests)
    return store.read_block_times().select(*BLOCK_KEY, "timestamp_ms", DELTA)


def resume_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the backfill of both chains from the last stored block, and return the appended rows."""
    store = Store.temporary(spark)
    tables = Tables(spark, data_dir)
    store.write_block_times(tables["stored_block_times"], skip_stored=False)
    runs = backfill.backfill_chains(tables["raw_blocks"], store)
    return _read_run_rows(runs, store).select(
        *BLOCK_KEY, "hash", "timestamp_ms", DELTA, "date"
    )


def backfill_offline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the offline events of all confirmed epoch transitions, and return the dataset."""
    store = Store.temporary(spark)
    backfill.backfill_offline_events(
        Tables(spark, data_dir)["raw_blocks"], store, FULL_HISTORY
    )
    return store.read_offline_events()


def resume_offline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the backfill after the last stored offline event, and count existing and new rows per day."""
    store = Store.temporary(spark)
    tables = Tables(spark, data_dir)
    store.write_offline_events(tables["stored_offline_events"], skip_stored=False)
    is_new = backfill.backfill_offline_events(
        tables["raw_blocks"], store
    ).heights.covers()
    return (
        store.read_offline_events()
        .groupBy(utc.day().alias("date"))
        .agg(
            count_if(~is_new).alias("kept_rows"),
            count_if(is_new).alias("added_rows"),
            F.max("block_number").alias("last_block"),
            F.sum("shortfall").alias("total_shortfall"),
        )
    )


def backfill_range_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for each backfill's next run: tip, confirmed tip, resume point and pending blocks."""
    tables = Tables(spark, data_dir)
    stored_dfs = tables["stored_block_times"], tables["stored_offline_events"]
    return backfill.build_range_plan(tables["raw_blocks"], *stored_dfs, tables.settings)


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the height from which each chain's block-time backfill would resume."""
    return ranges.resume_point(Tables(spark, data_dir)["stored_block_times"])


def resume_point_from_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset, then get each chain's resume point from Parquet footers without scanning rows."""
    store = Store.temporary(spark)
    store.write_block_times(
        Tables(spark, data_dir)["stored_block_times"], skip_stored=False
    )
    return store.resume_points()


def backfill_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three backfills over the full history, and return the counts collected during each write."""
    store = Store.temporary(spark)
    raw_blocks = Tables(spark, data_dir)["raw_blocks"]
    runs = backfill.backfill_chains(raw_blocks, store, FULL_HISTORY)
    offline_run = backfill.backfill_offline_events(raw_blocks, store, FULL_HISTORY)
    return backfill.run_counts(spark, {**runs, "offline": offline_run})


def confirmed_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct headers of blocks that have reached their chain's confirmation depth."""
    tables = Tables(spark, data_dir)
    return (
        ranges.confirmed_range(tables["raw_blocks"], tables.settings)
        .select(schemas.HEADER.names)
        .distinct()
    )


def load_block_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a JSON Lines export, quarantine invalid records, and return the outcome of each line."""
    return dump.load_lines(
        Tables(spark, data_dir)["block_dump_lines"], Store.temporary(spark)
    )


def backfill_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Parquet and JSON Lines exports, backfill both chains from the loaded blocks, and return the dataset."""
    store = Store.temporary(spark)
    dump.load_export(store, f"{data_dir}/raw_blocks.parquet", "parquet")
    dump.load_lines(Tables(spark, data_dir)["block_dump_lines"], store)
    backfill.backfill_chains(dump.read_loaded_blocks(store), store, FULL_HISTORY)
    return store.read_block_times().drop(
        "parent_hash", "timestamp_utc", "ingestion_ts_ms"
    )


def block_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded block with its timestamp, enrichment columns, and delta or the reason it is missing."""
    tables = Tables(spark, data_dir)
    return blocks.block_deltas(
        blocks.block_facts(tables["raw_blocks"], tables.settings).distinct()
    )


def reorg_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks whose parent hash does not match the preceding block."""
    return blocks.reorg_edges(Tables(spark, data_dir)["raw_blocks"])


def epoch_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each epoch completion with the epoch's length in consensus blocks."""
    return epochs.epoch_completions(Tables(spark, data_dir).consensus("raw_blocks"))


def epoch_transition_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each epoch transition block with its event counts and running totals."""
    return epochs.epoch_transition_log(Tables(spark, data_dir).consensus("raw_blocks"))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transition blocks, epoch completions and offline events in a full offline-event scan."""
    return epochs.ingest_counts(Tables(spark, data_dir).consensus("raw_blocks"))


def offline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded offline event, confirmed or not, with its epoch and any exception reason."""
    return epochs.offline_events(
        epochs.epoch_facts(Tables(spark, data_dir).consensus("raw_blocks"))
    )


def offline_event_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline events that the backfill drops or stores without an epoch, with the reason for each."""
    return epochs.offline_event_exceptions(
        Tables(spark, data_dir).consensus("raw_blocks")
    )
