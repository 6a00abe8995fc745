"""Data quality checks for the stored datasets, and maintenance jobs run against a temporary store."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, lower, when

from ledger_metrics.functions import utc
from ledger_metrics.jobs import lookups, maintenance, upkeep
from ledger_metrics.operators import quality
from ledger_metrics.operators.blocks import BLOCK_KEY, DELTA
from ledger_metrics.operators.cross_chain import LINK_KEY
from ledger_metrics.session import run_concurrently
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.tables import Tables


def _stored(tables: Tables, **overrides: int) -> Store:
    """Create a temporary store seeded with the stored block times, preserving each row's date partition."""
    store = Store.temporary(tables.spark, replace(tables.settings, **overrides))
    store.write_block_times(tables["stored_block_times"], skip_stored=False)
    return store


def write_read_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored rows in the dataset's layout, read them back, and summarize each partition."""
    store = Store.temporary(spark)
    store.write_block_times(
        Tables(spark, data_dir)["stored_block_times"], skip_stored=False
    )
    has_segment_headers = col("contained_store_segment_headers")
    return (
        store.read_block_times()
        .groupBy("chain", col("date").alias("folder_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(has_segment_headers).alias("segment_rows"),
            count_if(has_segment_headers.isNull()).alias("flagless_rows"),
            F.sum("bundle_count").alias("bundle_sum"),
            count(LINK_KEY).alias("linked_rows"),
            utc.format_iso_timestamp(F.min("timestamp_ms")).alias("first_utc"),
            utc.format_iso_timestamp(F.max("timestamp_ms")).alias("last_utc"),
        )
    )


def compact_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest row per block, and write it to the correct date partition."""
    deduped_df = maintenance.compact_block_times(
        Tables(spark, data_dir)["stored_block_times"], Store.temporary(spark)
    )
    return deduped_df.select(
        *BLOCK_KEY,
        "hash",
        "timestamp_ms",
        DELTA,
        LINK_KEY,
        "ingestion_ts_ms",
        "date",
        "refiled",
        "copies",
    )


def compact_offline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate offline events written by reruns, and compare each day before and after."""
    events = Tables(spark, data_dir)["stored_offline_events"]
    return maintenance.compact_offline_events(events, Store.temporary(spark))


def missing_height_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the height gaps in the stored block times, and how much of each has been refetched."""
    tables = Tables(spark, data_dir)
    return quality.missing_height_ranges(
        tables["stored_block_times"], tables["raw_blocks"]
    )


def repair_missing_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the stored block times with refetched blocks, and return the inserted rows."""
    store = Store.temporary(spark)
    tables = Tables(spark, data_dir)
    store.write_block_times(tables["stored_block_times"], skip_stored=False)
    inserted_df = maintenance.repair_missing_heights(tables["raw_blocks"], store)
    return inserted_df.select(
        *BLOCK_KEY, "hash", "timestamp_ms", DELTA, "date", "parent_source"
    )


def reconcile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-resolved consensus links into the domain rows, and mark those still unresolved."""
    store = Store.temporary(spark)
    tables = Tables(spark, data_dir)
    merged_df = maintenance.reconcile_links(
        tables.domain("stored_block_times"), tables["link_updates"], store
    )
    return merged_df.select("block_number", LINK_KEY, "status", "update_id")


def validate_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each chain's deltas, block rate, gaps, duplicates, broken parent links and rows in the wrong partition."""
    return quality.validate_block_times(Tables(spark, data_dir)["stored_block_times"])


def compare_with_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between an external block explorer's export and the stored blocks."""
    tables = Tables(spark, data_dir)
    return quality.compare_with_source(
        tables["stored_block_times"], tables["explorer_blocks"]
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty random consensus blocks per day, and compare their deltas with the elapsed slots."""
    tables = Tables(spark, data_dir)
    return quality.spot_check_sample(
        tables.consensus("stored_block_times"), tables["block_slots"]
    )


def maintain_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact, backfill, fill gaps and resolve links in one dataset, reporting quality before and after each step."""
    tables = Tables(spark, data_dir)
    return upkeep.maintain_block_times(
        tables["raw_blocks"], tables["link_updates"], _stored(tables)
    )


def _lookup_height_range(store: Store, chain: str, start: int, end: int) -> DataFrame:
    index = store.height_index(chain)
    partition_date = col("date").cast("date").alias("folder_date")
    height_literals = {
        "resume_from": index.resume_point().first()[0],
        "range_start": start,
        "range_end": end,
    }
    partitions_df = index.bounds().select(
        partition_date,
        "row_count",
        "first_block",
        "last_block",
        *(
            lit(height).cast("long").alias(name)
            for name, height in height_literals.items()
        ),
        ((col("first_block") <= end) & (col("last_block") >= start)).alias("needed"),
    )
    by_partition = store.read_height_range(chain, start, end).groupBy(partition_date)
    range_stats_df = by_partition.agg(
        count("*").alias("range_rows"), avg(DELTA).alias("range_mean_ms")
    )
    joined_df = partitions_df.join(range_stats_df, "folder_date", "left").fillna(
        {"range_rows": 0}
    )
    return joined_df.select(lit(chain).alias("chain"), "*")


def height_index_lookup(
    spark: SparkSession, data_dir: str, radius: int = 2500
) -> DataFrame:
    """Index heights by date partition, and use the index to read around each chain's last mispartitioned row."""
    store = _stored(Tables(spark, data_dir))
    height = col("block_number")
    center_expr = coalesce(F.max(when(col("date") != utc.day(), height)), F.max(height))
    centers = dict(store.read_block_times().groupBy("chain").agg(center_expr).collect())
    centers.setdefault(store.settings.consensus_chain, 0)
    run_concurrently(spark, [store.height_index(chain).refresh for chain in centers])
    chain_dfs = (
        _lookup_height_range(store, chain, max(0, center - radius), center + radius)
        for chain, center in centers.items()
    )
    return reduce(DataFrame.unionByName, chain_dfs)


def check_explorer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``compare_with_explorer`` check on a written dataset, shuffling only rows at the export's heights."""
    tables = Tables(spark, data_dir)
    return lookups.check_export(
        tables["explorer_blocks"], _stored(tables, bloom_filter_bytes=1 << 20)
    )


def blocks_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the blocks referenced in the link updates by hash, in a dataset with Bloom filters."""
    tables = Tables(spark, data_dir)
    hashes_df = tables["link_updates"].select(lower(LINK_KEY))
    matched_df = lookups.find_blocks(
        hashes_df, _stored(tables, bloom_filter_bytes=1 << 20)
    )
    return matched_df.select(*BLOCK_KEY, "hash", "timestamp_ms").distinct()
