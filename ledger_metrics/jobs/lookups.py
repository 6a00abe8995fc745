"""Selective lookups that use pruning to avoid scanning the full dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledger_metrics import schemas
from ledger_metrics.operators import quality
from ledger_metrics.operators.blocks import BLOCK_KEY
from ledger_metrics.operators.pruning import filter_by_keys
from ledger_metrics.sources import files
from ledger_metrics.sources.store import Store

FINDINGS_TABLE = "explorer_findings"


def check_export(export: DataFrame, store: Store) -> DataFrame:
    """Replace ``explorer_findings`` with the result of ``quality.compare_with_source``, and return it.

    Only the date partitions around the export's heights are read, and the scan is filtered to those heights.
    """
    height = col("block_number")
    height_ranges = (
        export.filter(col("chain").isin(store.stored_chains()))
        .groupBy("chain")
        .agg(F.min(height), F.max(height))
    )
    empty_df = files.empty_dataframe(store.spark, schemas.BLOCK_TIMES)
    rows_in_range = reduce(
        DataFrame.unionByName,
        (store.read_height_range(*bounds) for bounds in height_ranges.collect()),
        empty_df,
    )
    with files.scratch_folder(store.spark) as scratch_dir:
        candidates = rows_in_range.select(
            *BLOCK_KEY, "hash", "timestamp_ms", "ingestion_ts_ms"
        )
        matched = filter_by_keys(candidates, export.select(*BLOCK_KEY), scratch_dir)
        return store.table(FINDINGS_TABLE).replace(
            quality.compare_with_source(matched, export)
        )


def find_blocks(hashes: DataFrame, store: Store) -> DataFrame:
    """Return stored rows from any chain, including duplicates, whose hash is in the single column of ``hashes``.

    Hashes are unsorted, so file skipping relies on Bloom filters alone; see ``Settings.bloom_filter_bytes``.
    """
    matched = filter_by_keys(
        store.read_block_times(as_written=True), hashes.toDF("hash")
    )
    return store.with_resolved_links(matched)
