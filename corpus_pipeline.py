"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the auxiliary tables ``labels`` and ``benchmark``,
and processes the full output of the previous stage. All stages except the last preserve the input columns.
Every stage accepts empty input and extra columns of any name, and none truncates long texts. Only the second stage
compares documents, breaking ties by id. The other stages do not deduplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.llm import secret_scan
from ledger_metrics.llm.decontamination import drop_contaminated
from ledger_metrics.llm.near_duplicates import drop_near_duplicates
from ledger_metrics.llm.queries import (
    packing_manifest,
    read_table,
    train_toxicity_model,
)
from ledger_metrics.llm.toxicity import drop_toxic
from ledger_metrics.sources.files import IterationMaterializer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` if present. No rows are dropped."""
    model = secret_scan.train_corpus_model(docs)
    return secret_scan.redact_secrets(
        docs, model, length="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence. A null or empty text yields only its end token."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.hand_on(stage(spark, docs, sf_dir))
    return docs
