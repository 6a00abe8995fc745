"""Exact prefix filter (Xiao et al., 2008) for documents that may be similar to a document in another class.

Given a global shingle order, the overlap of two documents is at most the smaller of their suffix weights at the first
shared shingle, and a similarity of ``t`` requires an overlap of ``t / (1 + t)`` of their combined weight. The bound
holds for any order. Sorting rare shingles first prunes documents that share only a template, because too little suffix
weight remains at that point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledger_metrics.llm.arrays import segment_ids
from ledger_metrics.llm.bloom import BloomFilter
from ledger_metrics.llm.shingles import Shingles, weight
from ledger_metrics.llm.skew import salted_join
from ledger_metrics.llm.texts import text_slices
from ledger_metrics.sources.files import materialize

# Shingles are ordered by document frequency tier. Tasks look up the tier using one Bloom filter per threshold.
_DOC_FREQUENCY_TIERS = (2, 16, 256)

# Slack added to every bound to absorb rounding error in sums of weights.
_TOLERANCE = 1e-3


def _held(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        shingles, doc_counts = np.unique(
            Shingles.of(batch["text"], width).hashes, return_counts=True
        )
        yield pa.record_batch(
            {"shingle": shingles.view(np.int64), "holders": doc_counts}
        )


def _emit_prefixes(
    width: int,
    threshold: float,
    tiers: Sequence[BloomFilter],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield shared shingles whose suffix weight (``left``) is at least ``threshold`` times the document's ``total``."""
    for batch in text_slices(batches):
        shingles = Shingles.of(batch["text"], width)
        row_ids = segment_ids(shingles.bounds)
        tier = sum(bloom.may_hold(shingles.hashes).astype(int) for bloom in tiers)
        order = np.argsort(row_ids * (len(tiers) + 1) + tier, kind="stable")
        cum_weight = np.concatenate([[0], np.cumsum(weight(shingles.counts[order]))])
        suffix_weight = cum_weight[shingles.bounds[row_ids + 1]] - cum_weight[:-1]
        total_weight = np.diff(cum_weight[shingles.bounds])[row_ids]
        mask = (tier[order] > 0) & (
            suffix_weight + _TOLERANCE >= threshold * total_weight
        )
        columns = {
            "shingle": shingles.hashes[order[mask]].view(np.int64),
            "left": suffix_weight[mask],
            "total": total_weight[mask],
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(row_ids[mask]), **columns}
        )


def find_link_candidates(
    docs: DataFrame, classes: DataFrame, width: int, threshold: float, scratch_dir: str
) -> DataFrame:
    """Return a superset of the ids in ``classes`` (``doc_id``, ``root``) that meet the threshold with another class."""
    texts = materialize(
        docs.filter(BloomFilter.of(classes.select("doc_id")).passes("doc_id")),
        scratch_dir,
    )
    partial_counts = texts.select("text").mapInArrow(
        partial(_held, width), "shingle long, holders long"
    )
    shared_shingles = materialize(
        partial_counts.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders > 1"),
        scratch_dir,
    )
    tiers = [
        BloomFilter.of(
            shared_shingles.filter(col("holders") >= min_docs).select("shingle")
        )
        for min_docs in _DOC_FREQUENCY_TIERS
    ]

    schema = "doc_id long, shingle long, left double, total double"
    prefixes = texts.mapInArrow(
        partial(_emit_prefixes, width, threshold, tiers), schema
    )
    prefixes = materialize(prefixes.join(classes, "doc_id"), scratch_dir)
    required_weight = col("total") * (threshold / (1 + threshold))
    slack = col("left") + _TOLERANCE - required_weight
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min(required_weight).alias("least_need"),
        F.max(slack).alias("most_spare"),
        (F.min("root") < F.max("root")).alias("is_mixed"),
        count("*").alias("weight"),
    )
    candidate_shingles = materialize(
        shingle_stats.filter("is_mixed AND least_need <= most_spare"), scratch_dir
    )
    joined = salted_join(prefixes, candidate_shingles, ["shingle"], "doc_id")
    return (
        joined.filter(
            (slack >= col("least_need")) & (required_weight <= col("most_spare"))
        )
        .select("doc_id")
        .distinct()
    )
