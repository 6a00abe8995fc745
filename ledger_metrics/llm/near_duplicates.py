"""Cluster near-duplicate documents using LSH over DartMinHash signatures and exact similarity checks.

Two documents are *linked* if they share an LSH band and their weighted Jaccard similarity meets the threshold.
A *class* is a connected component of those links. No step materializes all pairs in a bucket or applies a cap:

1. Documents with identical shingles are deduplicated to one representative.
2. Each bucket is hash-partitioned into blocks of bounded size. A block plus the bucket's most central member forms a
   *tile*: one task compares its texts exactly and emits fewer links than the tile has members.
3. This resolves all single-block buckets, and large groups of near duplicates merge through the members their tiles
   share. If a larger bucket still has several classes, an exact filter (see ``prefix_filter``) prunes the members
   that cannot match any other class, such as those that only share a template.
4. Remaining members outside their bucket's largest class are compared against all of the bucket's blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledger_metrics.llm.arrays import get_byte_buffers, list_array, mix64, struct_array
from ledger_metrics.llm.bloom import BloomFilter
from ledger_metrics.llm.darts import compute_signatures
from ledger_metrics.llm.prefix_filter import find_link_candidates
from ledger_metrics.llm.shingles import Shingles, weight
from ledger_metrics.llm.skew import salted_join
from ledger_metrics.llm.texts import (
    SLICE_BYTES,
    slices_by_size,
    apply_text_udf,
    text_or_empty,
)
from ledger_metrics.operators.components import connected_components
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.sources.files import materialize, scratch_folder

# DartMinHash needs hundreds of darts even for a short text, so slices are limited by row count as well as by bytes.
_SKETCH_ROWS = 512


@dataclass(frozen=True)
class MatchingConfig:
    """Near-duplicate matching criteria and limits on the average block size.

    With the defaults, the LSH false negative rate for a pair exactly at the threshold is 1 in 20,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_documents: int = 256
    block_bytes: int = 1 << 20

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, self.shingle_words)
        band_keys = []
        for start in range(0, len(texts), _SKETCH_ROWS):
            batch = shingles.between(start, min(start + _SKETCH_ROWS, len(texts)))
            signatures = compute_signatures(
                batch.hashes,
                weight(batch.counts),
                batch.bounds,
                self.bands * self.band_size,
            )
            # Each dart belongs to a single signature position, so the sum of a band's darts also identifies the band.
            band_keys.append(
                mix64(signatures.reshape(-1, self.band_size).sum(axis=1)).view(np.int64)
            )
        buckets = list_array(
            np.concatenate(band_keys), np.arange(len(texts) + 1) * self.bands
        )
        return struct_array(digest=shingles.digests().view(np.int64), buckets=buckets)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each tile member to the first member of its connected component within the tile."""
        for batch in batches:
            tiles = batch["members"]
            tile_bytes = np.diff(
                get_byte_buffers(tiles.values.field("text"))[1][
                    tiles.offsets.to_numpy()
                ]
            )
            for rows in slices_by_size(tile_bytes, SLICE_BYTES):
                members, offsets = tiles[rows].flatten(), tiles[rows].offsets.to_numpy()
                shingles, offsets = (
                    Shingles.of(members.field("text"), self.shingle_words),
                    offsets - offsets[0],
                )
                root_indices = [
                    start
                    + _label_components(
                        shingles.between(start, end).similarities()
                        >= self.threshold - 1e-12
                    )
                    for start, end in zip(offsets, offsets[1:])
                ]
                ids = members.field("doc_id").to_numpy()
                root_ids = ids[np.concatenate(root_indices)]
                yield pa.record_batch(
                    {"node": ids[ids != root_ids], "root": root_ids[ids != root_ids]}
                )

    def blocks(self, n_documents: Column, size: Column) -> Column:
        n_blocks = ceil(
            greatest(n_documents / self.block_documents, size / self.block_bytes)
        )
        return least(n_blocks, n_documents)


# Also matches copies with every fifteenth word changed. The false negative rate at the threshold is 1 in 270.
LOOSE_MATCHING = MatchingConfig(threshold=0.5, bands=42, band_size=3)


def _label_components(linked: np.ndarray) -> np.ndarray:
    """Label each node of a small adjacency matrix with the lowest index in its connected component."""
    labels = linked.argmax(axis=1)
    while (
        labels != (min_labels := np.where(linked, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return labels


def _block(n_blocks_column: str) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), col(n_blocks_column))


def _find_candidate_buckets(
    representatives: DataFrame, config: MatchingConfig, scratch: str
) -> DataFrame:
    """Return the members of buckets with multiple documents, deduplicating buckets with identical membership.

    Nearly all buckets are singletons, so only the bucket keys are shuffled to find the rest.
    """
    banded = representatives.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        banded.groupBy("bucket").count().filter("count > 1").select("bucket"), scratch
    )
    members = materialize(
        banded.filter(BloomFilter.of(shared_buckets).passes("bucket")), scratch
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("documents"),
        F.min("doc_id").alias("lowest"),
        bit_xor(xxhash64("doc_id", "size")).alias("membership"),
        config.blocks(count("*"), F.sum("size")).alias("n_blocks"),
    )
    by_membership = bucket_stats.filter(col("documents") > 1).groupBy(
        "membership", "documents", "lowest", "n_blocks"
    )
    buckets = by_membership.agg(F.min("bucket").alias("bucket")).drop(
        "membership", "lowest"
    )
    return materialize(members.join(buckets, "bucket"), scratch)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, containing the block's members and its bucket's *hub*.

    The hub is the member whose multi-block buckets hold the most documents, so it is the likely source of the others.
    """
    multi_block_members = members.filter(col("n_blocks") > 1)
    centrality = multi_block_members.groupBy("doc_id").agg(
        F.sum("documents").alias("company")
    )
    hub = F.max(struct("company", "doc_id"))["doc_id"].alias("doc_id")
    hubs = (
        multi_block_members.join(centrality, "doc_id")
        .groupBy("bucket", "n_blocks")
        .agg(hub)
    )
    all_blocks = explode(sequence(lit(0).cast("long"), col("n_blocks") - 1)).alias(
        "tile"
    )
    assignments = members.select("doc_id", "bucket", _block("n_blocks").alias("tile"))
    return assignments.unionByName(hubs.select("doc_id", "bucket", all_blocks))


def _find_unresolved_members(
    members: DataFrame,
    roots: DataFrame,
    docs: DataFrame,
    config: MatchingConfig,
    scratch: str,
) -> DataFrame:
    """Return the members of multi-block buckets that could still link to another class, each with its ``root``."""
    multi_block_members = members.filter(col("n_blocks") > 1).select(
        "bucket", "doc_id", "size"
    )
    with_roots = multi_block_members.join(roots, col("doc_id") == col("node"), "left")
    with_roots = materialize(
        with_roots.select(
            *multi_block_members.columns, coalesce("root", "doc_id").alias("root")
        ),
        scratch,
    )
    buckets = with_roots.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed"), count("*").alias("weight")
    )
    mixed_buckets = materialize(buckets.filter("mixed").drop("mixed"), scratch)
    if mixed_buckets.isEmpty():
        return with_roots.limit(0)
    classes = materialize(
        salted_join(with_roots, mixed_buckets, ["bucket"], "doc_id")
        .select("doc_id", "root")
        .distinct(),
        scratch,
    )
    candidates = find_link_candidates(
        docs, classes, config.shingle_words, config.threshold, scratch
    )
    return materialize(with_roots.join(candidates, "doc_id", "left_semi"), scratch)


def _stray_tiles(members: DataFrame, config: MatchingConfig) -> DataFrame:
    """Build tiles that compare each member outside its bucket's largest (*core*) class with all other bucket members.

    Non-core blocks are numbered first. A tile is a pair of blocks in which the lower-numbered block is non-core.
    """
    class_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("documents"), F.sum("size").alias("size")
    )
    core = F.max(struct("documents", "size", "root"))
    block_counts = class_stats.groupBy("bucket").agg(
        core["root"].alias("core"),
        config.blocks(core["documents"], core["size"]).alias("core_blocks"),
        config.blocks(
            F.sum("documents") - core["documents"], F.sum("size") - core["size"]
        ).alias("stray_blocks"),
    )

    non_core_blocks = col("stray_blocks")
    block = col("block")
    zero = lit(0).cast("long")
    in_core = col("root") == col("core")
    assignments = lookup(
        members, block_counts.filter(non_core_blocks > 0), ["bucket"], "inner"
    ).select(
        "doc_id",
        "bucket",
        when(in_core, non_core_blocks + _block("core_blocks"))
        .otherwise(_block("stray_blocks"))
        .alias("block"),
        explode(
            sequence(
                zero,
                non_core_blocks - 1 + when(in_core, 0).otherwise(col("core_blocks")),
            )
        ).alias("other"),
    )
    return assignments.select(
        "doc_id", "bucket", sort_array(array(block, "other")).alias("tile")
    )


def _links(tiles: DataFrame, docs: DataFrame, config: MatchingConfig) -> DataFrame:
    """Compute the links within each tile.

    Only texts that a tile may need are shuffled. Members are sorted so that task retries are deterministic.
    """
    candidate_docs = docs.filter(
        BloomFilter.of(tiles.select("doc_id")).passes("doc_id")
    )
    texts = candidate_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    members = sort_array(collect_list(struct("doc_id", "text"))).alias("members")
    tile_texts = lookup(tiles, texts, ["doc_id"], "inner").repartition("bucket", "tile")
    tile_members = tile_texts.groupBy("bucket", "tile").agg(members)
    return tile_members.select("members").mapInArrow(
        config.link, "node long, root long"
    )


def find_duplicate_classes(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` (the lowest id in its class) and an ``is_duplicate`` flag.

    Texts are compared in full. A text shorter than one shingle matches only texts with the same words, and all null,
    empty and blank texts form one class. Rows with the same id are treated as one document, compared using the text
    that sorts last. Rows with a null id are dropped, other columns are ignored regardless of name, and empty input
    produces an empty result.
    """
    docs = docs.select(col("doc_id").cast("long"), text_or_empty()).filter(
        col("doc_id").isNotNull()
    )
    with scratch_folder(docs.sparkSession) as scratch:
        sketch = apply_text_udf(
            config.sketch, "digest long, buckets array<long>"
        ).alias("sketch")
        sketches = docs.select("doc_id", octet_length("text").alias("size"), sketch)
        sketches = sketches.select(
            "doc_id", "size", "sketch.*", col("sketch.buckets")[0].alias("check")
        )
        sketches = materialize(sketches, scratch)

        representatives = sketches.groupBy("digest", "check").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            any_value("buckets").alias("buckets"),
            count("*").alias("weight"),
        )
        representatives = materialize(representatives, scratch)
        members = _find_candidate_buckets(representatives, config, scratch)

        intra_block_tiles = materialize(_build_intra_block_tiles(members), scratch)
        links = materialize(_links(intra_block_tiles, docs, config).distinct(), scratch)
        roots = connected_components(links, "node", "root", scratch)
        cross_block_tiles = materialize(
            _stray_tiles(
                _find_unresolved_members(members, roots, docs, config, scratch), config
            ),
            scratch,
        )
        if not cross_block_tiles.isEmpty():
            links = materialize(_links(cross_block_tiles, docs, config), scratch)
            roots = connected_components(
                links.unionByName(roots), "node", "root", scratch
            )

        nodes = representatives.select(
            "digest", "check", "weight", col("doc_id").alias("node")
        ).join(roots, "node", "left")
        with_roots = salted_join(
            sketches, materialize(nodes, scratch), ["digest", "check"], "doc_id"
        )
        classes = with_roots.groupBy("doc_id").agg(
            F.min(coalesce("root", "node")).alias("class_id")
        )
        return materialize(
            classes.withColumn("is_duplicate", col("doc_id") != col("class_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each class, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id belong to no class and are kept. Only rows
    whose id is repeated or likely belongs to a duplicate are shuffled.
    """
    duplicates = (
        find_duplicate_classes(docs, config).filter("is_duplicate").select("doc_id")
    )
    maybe_duplicate = BloomFilter.of(duplicates).passes(
        coalesce(col("doc_id").cast("long"), lit(0))
    )
    deduplicated = docs.filter(~maybe_duplicate).unionByName(
        lookup(docs.filter(maybe_duplicate), duplicates, ["doc_id"], "left_anti")
    )
    repeated_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if repeated_ids.isEmpty():
        return deduplicated
    unique_id_docs, repeated_id_docs = (
        lookup(deduplicated, repeated_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_id_docs.unionByName(
        repeated_id_docs.dropDuplicates(["doc_id", "text"])
    )
