"""Predefined corpus queries. Each takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from ledger_metrics.llm import (
    lm_scoring,
    packing,
    quality,
    secret_scan,
    shards,
    toxicity,
    vector_codes,
)
from ledger_metrics.llm.decontamination import find_benchmark_overlaps
from ledger_metrics.llm.extraction import extract_main_text
from ledger_metrics.llm.near_duplicates import find_duplicate_classes
from ledger_metrics.llm.sampling import in_fold
from ledger_metrics.llm.substrings import remove_repeated_spans
from ledger_metrics.llm.texts import prefer_small_batches
from ledger_metrics.llm.token_counts import count_tokens
from ledger_metrics.llm.tokenizer import tokenizer_file
from ledger_metrics.sources.files import work_folder

SEQUENCE_LENGTH = 2048
CONTEXT_LIMIT = 4096

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# End-of-document token ids for packed sequences and shards, respectively.
PACKED_END_ID = 1
END_OF_TEXT_ID = 50256

# Documents held out of training, as (fold, number of folds).
TOXICITY_HOLD_OUT = (0, 5)
LANGUAGE_MODEL_HOLD_OUT = (2, 7)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and configure the session to use small batches, since corpus rows are large."""
    prefer_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~in_fold(*TOXICITY_HOLD_OUT)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", in_fold(*TOXICITY_HOLD_OUT).alias("held_out"), *scored.columns[1:]
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled binary shards under ``spark.checkpoint.dir`` and return one row per sequence."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    return shards.write_training_shards(
        docs, work_folder(spark), tokenizer, END_OF_TEXT_ID, "epoch-0", SEQUENCE_LENGTH
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and a neural model fit on the training folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    model = lm_scoring.fit_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum in place of its token ids."""
    return packing.pack_documents(
        docs,
        tokenizer_file(BYTE_TOKENIZER),
        PACKED_END_ID,
        SEQUENCE_LENGTH,
        checksums=True,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return one row per chunk."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by known format, a digest of their full-match spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        docs, secret_scan.train_corpus_model(docs), whole_matches=True
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    known_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return findings.select(
        "doc_id",
        *(count_spans(kind) for kind, *_ in secret_scan.SECRET_FORMATS),
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using five-word shingles and a similarity of at least 0.8."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains at least half of the item, in any order."""
    return find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share, and quality filter flags."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).drop("content_lines")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's product quantization code in hex, per-vector and per-label errors, and a codebook digest."""
    compression = vector_codes.compress_vectors(
        read_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    return vector_codes.with_group_errors(compression.codes, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(compression.digest()).alias("codebooks_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return total and removed word counts and a digest of the rest."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
