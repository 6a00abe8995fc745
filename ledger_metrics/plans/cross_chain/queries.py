"""Queries that analyze why the domain chain is slower than the consensus chain."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, percentile_approx

from ledger_metrics.jobs import maintenance
from ledger_metrics.jobs.backfill import FULL_HISTORY, backfill_chains
from ledger_metrics.jobs.link_tables import LinkTables, link_tables
from ledger_metrics.operators import cross_chain
from ledger_metrics.operators.blocks import deduplicate_block_times
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.tables import Tables


def _load_chains(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, folder)
    return tables.consensus("stored_block_times"), tables.domain("stored_block_times")


def domain_gap_from_raw_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill both chains from decoded blocks, then compute the domain gap from the written dataset."""
    store = Store.temporary(spark)
    backfill_chains(Tables(spark, folder)["raw_blocks"], store, FULL_HISTORY)
    return cross_chain.domain_gap(*map(store.read_block_times, store.settings.chains))


def implied_domain_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the observed domain block time with the time implied by the share of linked blocks."""
    return cross_chain.implied_domain_time(*_load_chains(spark, folder))


def hourly_connected(spark: SparkSession, folder: str) -> DataFrame:
    """Compare consensus blocks that advanced the domain with those that did not, by hour."""
    return cross_chain.hourly_connected(*_load_chains(spark, folder))


def unconnected_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean block time of consensus blocks that no domain block links to."""
    return cross_chain.unconnected_mean(*_load_chains(spark, folder))


def linked_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consensus blocks that the domain chain links to, and whether each is stored."""
    return cross_chain.linked_hashes(*_load_chains(spark, folder))


def _link_tables(spark: SparkSession, folder: str) -> LinkTables:
    store = Store.temporary(spark)
    store.write_block_times(
        Tables(spark, folder)["stored_block_times"], skip_stored=False
    )
    return link_tables(store)


def linked_hashes_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``linked_hashes`` on tables bucketed by the join key, so the query itself needs no shuffle."""
    return _link_tables(spark, folder).linked_hashes()


def hourly_connected_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``hourly_connected`` on the bucketed tables, so only the hourly delta counts are shuffled."""
    return _link_tables(spark, folder).hourly_connected()


def linked_hashes_layered(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``linked_hashes`` on bucketed tables, with the most recently ingested 10% of rows as an incremental layer."""
    store = Store.temporary(spark)
    block_times = Tables(spark, folder)["stored_block_times"]
    is_recent = (
        col("ingestion_ts_ms")
        > block_times.agg(percentile_approx("ingestion_ts_ms", 0.9)).first()[0]
    )
    store.write_block_times(block_times.filter(~is_recent), skip_stored=False)
    link_tables(store)
    store.write_block_times(block_times.filter(is_recent), skip_stored=False)
    return link_tables(store).linked_hashes()


def linked_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of consensus heights, timestamps and domain heights covered by the analysis."""
    return cross_chain.linked_span(*_load_chains(spark, folder))


def cross_chain_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of latency between a consensus block and the domain block derived from it."""
    return cross_chain.cross_chain_latency(*_load_chains(spark, folder))


def daily_implied_domain_time(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the share of linked blocks explains the domain block time, by day."""
    return cross_chain.daily_implied_domain_time(*_load_chains(spark, folder))


def fit_domain_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well hourly data fit the model: domain block time = consensus block time / linked share."""
    return cross_chain.fit_domain_time_model(*_load_chains(spark, folder))


def domain_skip_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of consensus blocks skipped per domain block, with block time by skip count."""
    return cross_chain.domain_skip_distribution(*_load_chains(spark, folder))


def infer_links_from_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Infer missing links by counting the bundles that advanced the domain since the last known link."""
    tables = Tables(spark, folder)
    bundles = tables["bundles"].filter(col("domain_id") == tables.settings.domain_id)
    return cross_chain.infer_links_from_bundles(*_load_chains(spark, folder), bundles)


def _measured(store: Store, stage: str) -> DataFrame:
    """Compute the domain gap from a snapshot of the store. The result excludes files added by later writes."""
    consensus, domain = (
        deduplicate_block_times(store.read_block_times(chain))
        for chain in store.settings.chains
    )
    unresolved_count = (
        domain.agg(count_if(isnull(cross_chain.LINK_KEY)))
        .scalar()
        .alias("unresolved_blocks")
    )
    gap = cross_chain.domain_gap(consensus, domain).drop("min_bn", "max_bn")
    return gap.select(lit(stage).alias("stage"), unresolved_count, "*")


def reconciled_domain_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the domain's slowdown as stored, after merging link updates, and after inferring links from bundles."""
    store = Store.temporary(spark)
    tables = Tables(spark, folder)
    store.write_block_times(tables["stored_block_times"], skip_stored=False)
    stages = [_measured(store, "stored")]
    maintenance.reconcile_links(
        store.read_block_times(store.settings.domain_chain),
        tables["link_updates"],
        store,
    )
    stages.append(_measured(store, "updated"))
    maintenance.reconcile_from_bundles(tables["bundles"], store)
    return reduce(DataFrame.unionByName, [*stages, _measured(store, "inferred")])
