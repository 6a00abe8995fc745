"""Deterministic folds and bounded training samples that depend only on ids, never on partitioning."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from ledger_metrics.llm.texts import text_or_empty


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by the hash of ``doc_id``.

    A top-k sends k rows from every partition to a single task, so rows are pre-filtered to about twice the limit.
    """
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(id_hash <= fraction * 2.0**63)
        .distinct()
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``per_class`` documents from each of classes 0 and 1.

    Other label values, null labels and labels with no matching document are ignored. If a document has several
    labels, the highest is used. Texts are deduplicated within each class so that copies add no extra weight.
    Only the bounded list of ids is broadcast, and only the sampled texts are shuffled.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    negative, positive = (
        sample_by_hash(doc_labels.filter(col("label") == label), per_class)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", text_or_empty()).join(
        broadcast(negative.unionByName(positive)), "doc_id"
    )
    return sampled.select("text", "label").distinct()


def limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Drop the longest texts until the sample fits in ``max_bytes``. Its row count must already be bounded."""
    text_bytes = octet_length("text")
    sizes = sorted(sample.select(text_bytes).toArrow()[0].to_pylist())
    cutoff = next(
        (size for size, total in zip(sizes, accumulate(sizes)) if total > max_bytes),
        None,
    )
    return sample if cutoff is None else sample.filter(text_bytes < cutoff)
