"""Bucket both sides of the cross-chain link by hash, so that analyses can join them without a shuffle.

The dataset is partitioned by day, so every join of links to hashes shuffles both chains. These tables shuffle at
write time instead, and only for new rows: new dataset files become a *layer* with the same bucketing, and Spark
reads bucket n of all layers in one task. Layers of similar size are merged to keep the layer count low.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from ledger_metrics import schemas
from ledger_metrics.operators import cross_chain
from ledger_metrics.operators.blocks import DELTA, filter_chain
from ledger_metrics.operators.cross_chain import LINK_KEY
from ledger_metrics.session import run_concurrently
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources import files
from ledger_metrics.sources.bucketed import read_bucketed, write_bucketed
from ledger_metrics.sources.generations import Generations
from ledger_metrics.sources.store import RESOLVED_LINKS, Store

LINK_TABLES_FOLDER = "link_tables"
_LAYER_MANIFEST_FILE = "_layers.json"


@dataclass(frozen=True)
class LinkTables:
    """Two identically bucketed tables. Duplicates are aggregated and null links dropped to avoid bucket skew.

    Attributes:
        blocks: The consensus rows' ``hash``, height, time and delta, with their per-layer row count in ``copies``.
        links: One row per link, with its ``domain_blocks`` and the ``first_domain_block``.
    """

    blocks: DataFrame
    links: DataFrame

    def connected(self) -> DataFrame:
        """Return the blocks with a ``connected`` flag that is true if a link references the block's hash."""
        joined = self.blocks.join(self.links, col("hash") == col(LINK_KEY), "left")
        return joined.select(
            *self.blocks.columns, isnotnull(LINK_KEY).alias("connected")
        )

    def linked_hashes(self) -> DataFrame:
        """Return the same result as ``cross_chain.linked_hashes``."""
        return cross_chain.with_consensus_heights(self.links, self.blocks)

    def hourly_connected(self) -> DataFrame:
        """Return the same result as ``cross_chain.hourly_connected``."""
        return cross_chain.hourly_by_connection(self.connected(), copies="copies")


@dataclass(frozen=True)
class _LayerManifest:
    """The active layers, oldest first, mapping each layer's subfolder to its source files in the dataset."""

    layers: dict[str, list[str]] = field(default_factory=dict)
    resolved_links: list[str] = field(default_factory=list)
    buckets: int | None = None

    def sources(self) -> set[str]:
        return {name for layer_files in self.layers.values() for name in layer_files}

    def kept_under(self, source_files: set[str]) -> _LayerManifest:
        """Exclude the layers to merge next. Each retained layer has at least twice the files of all newer ones."""
        retained, newer_file_count = {}, len(source_files)
        for layer, layer_files in self.layers.items():
            newer_file_count -= len(layer_files)
            if len(layer_files) < 2 * newer_file_count:
                break
            retained[layer] = layer_files
        return replace(self, layers=retained)


def _file_names(*tables: DataFrame) -> set[str]:
    """Return input file names with two parent folders. Files are only ever added, so these identify a table's state."""
    return {
        unquote("/".join(uri.split("/")[-3:]))
        for df in tables
        for uri in df.inputFiles()
    }


def _get_new_links(new_rows: DataFrame, domain: DataFrame) -> DataFrame:
    """Return the (link, height) pairs of ``domain`` that occur only in ``new_rows``, to avoid recounting on reruns."""
    min_height, max_height = new_rows.agg(
        F.min("block_number"), F.max("block_number")
    ).first()
    rows_in_range = domain.filter(
        col("block_number").between(min_height, max_height)
    ).select(LINK_KEY, "block_number", lit(1).alias("rows"))
    grouped = rows_in_range.union(
        new_rows.select(LINK_KEY, "block_number", lit(-1))
    ).groupBy(LINK_KEY, "block_number")
    return grouped.agg(F.sum("rows").alias("rows")).filter("rows = 0")


def _build_link_rows(consensus: DataFrame, domain: DataFrame) -> dict[str, DataFrame]:
    """Return the rows of both tables, keyed by bucketing column."""
    blocks = consensus.groupBy("hash", "block_number", "timestamp_ms", DELTA).agg(
        count("*").alias("copies")
    )
    return {"hash": blocks, LINK_KEY: cross_chain.distinct_links(domain)}


def _build_incremental_link_rows(
    store: Store, layer_files: set[str], domain: DataFrame
) -> dict[str, DataFrame]:
    new_rows = files.read_parquet_or_empty(
        store.spark, store.block_times_folder, schemas.BLOCK_TIMES, sorted(layer_files)
    )
    new_consensus, new_domain = (
        filter_chain(new_rows, chain) for chain in store.settings.chains
    )
    return _build_link_rows(
        new_consensus, _get_new_links(store.with_resolved_links(new_domain), domain)
    )


def list_superseded_layers(store: Store) -> list[str]:
    """List the link table subfolders that are no longer read, so that a retention policy can expire them."""
    generations = _generations(store)
    active_layers = _read_current_manifest(generations).layers
    return [
        folder
        for folder in generations.superseded()
        if posixpath.basename(folder) not in active_layers
    ]


def _generations(store: Store) -> Generations:
    return Generations(store.spark, store.path(LINK_TABLES_FOLDER))


def _read_current_manifest(generations: Generations) -> _LayerManifest:
    folder = generations.live()
    if not folder or not files.exists(
        generations.spark, f"{folder}/{_LAYER_MANIFEST_FILE}"
    ):
        return _LayerManifest()
    return _LayerManifest(
        **json.loads(
            files.read_text(generations.spark, f"{folder}/{_LAYER_MANIFEST_FILE}")
        )
    )


def link_tables(store: Store, buckets: int | None = None) -> LinkTables:
    """Incrementally update the store's link tables with newly written block times, and return them.

    The tables are fully rebuilt once the dataset has grown by half or been compacted, or links have been resolved.
    On a rebuild, ``buckets`` defaults to at least one per core, targeting the settings' ``rows_per_file``. An
    interrupted update leaves the tables unchanged.
    """
    check_integer_at_least(1, buckets=buckets)
    spark = store.spark
    generations = _generations(store)
    resolved_files = sorted(_file_names(store.resolved_links.read(RESOLVED_LINKS)))
    consensus, raw_domain = (
        store.read_block_times(chain, as_written=True)
        for chain in store.settings.chains
    )
    source_files = _file_names(consensus, raw_domain)
    domain = store.with_resolved_links(raw_domain)

    manifest, full_tables = _read_current_manifest(generations), _build_link_rows(
        consensus, domain
    )
    if (
        manifest.sources() - source_files
        or manifest.resolved_links != resolved_files
        or buckets not in (None, manifest.buckets)
    ):
        manifest = _LayerManifest()
    if source_files - manifest.sources() or not manifest.layers:
        retained = manifest.kept_under(source_files)
        folder = generations.following()
        layer_files = source_files - retained.sources()
        if retained.layers:
            layer_tables, buckets = (
                _build_incremental_link_rows(store, layer_files, domain).items(),
                retained.buckets,
            )
        else:
            layer_tables, cores = (
                full_tables.items(),
                spark.sparkContext.defaultParallelism,
            )
            buckets = buckets or max(
                cores, consensus.count() // store.settings.rows_per_file
            )
        run_concurrently(
            spark,
            [
                partial(write_bucketed, df, f"{folder}/by_{key}", key, buckets)
                for key, df in layer_tables
            ],
        )
        manifest = _LayerManifest(
            {**retained.layers, posixpath.basename(folder): sorted(layer_files)},
            resolved_files,
            buckets,
        )
        files.write_text(
            spark, f"{folder}/{_LAYER_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        generations.publish(folder)

    # Read all layers in one scan. For a union of columnar scans, Spark reports the bucketing but does not preserve it.
    layers_glob = f"{generations.folder}/{{{','.join(manifest.layers)}}}"
    blocks, links = (
        read_bucketed(
            spark,
            f"{layers_glob}/by_{key}",
            full_tables[key].schema,
            key,
            manifest.buckets,
        )
        for key in full_tables
    )
    aggregations = F.sum("domain_blocks").alias("domain_blocks"), F.min(
        "first_domain_block"
    ).alias("first_domain_block")
    return LinkTables(blocks, links.groupBy(LINK_KEY).agg(*aggregations))
