"""Score toxicity by comparing a text's likelihood under toxic and non-toxic Kneser-Ney models.

Two model pairs are used. The character-level pair (``kneser_ney``) detects insults with unseen spellings, and the
word-level pair (``phrases``) detects toxic phrases made up of individually harmless words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledger_metrics.llm.arrays import sigmoid, struct_array
from ledger_metrics.llm.kneser_ney import KneserNey, count_ngrams, pool_counts
from ledger_metrics.llm.phrases import PhraseModels, fit_phrases
from ledger_metrics.llm.sampling import labelled_sample, limit_sample_bytes
from ledger_metrics.llm.texts import apply_text_udf, text_slices
from ledger_metrics.sources.files import materialize, scratch_folder

# Pseudo-count added to each text's word count, so a single unusual word cannot dominate a short text's score.
PRIOR_WORDS = 500

# A text is considered toxic even if only this fraction of it resembles the toxic examples.
TOXIC_SHARE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Both language model pairs and the logistic calibration that maps their per-word margins to a score."""

    models: KneserNey
    phrases: PhraseModels
    slope: float = 1.0
    phrase_slope: float = 1.0
    intercept: float = 0.0

    def _rate(self, texts: pa.Array) -> pa.Array:
        nontoxic_loglik, toxic_loglik, word_count = self.models.log_likelihoods(
            texts, TOXIC_SHARE
        )
        margin = (toxic_loglik - nontoxic_loglik) / (word_count + PRIOR_WORDS)
        phrase_margin = self.phrases.log_ratios(texts, TOXIC_SHARE) / (
            word_count + PRIOR_WORDS
        )
        score = sigmoid(
            self.slope * margin + self.phrase_slope * phrase_margin + self.intercept
        )
        return struct_array(
            score=score * (word_count > 0), margin=margin, phrase_margin=phrase_margin
        )

    def rating(self) -> Column:
        """Return the ``score`` of ``text`` and each pair's margin (toxic minus non-toxic log-likelihood per word)."""
        return apply_text_udf(
            self._rate, "score double, margin double, phrase_margin double"
        )


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        for label in pc.unique(batch["label"]).to_pylist():
            ngrams, counts = count_ngrams(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            toxic_counts = counts * label
            yield pa.record_batch(
                {
                    "gram": ngrams.view(np.int64),
                    "ordinary": counts - toxic_counts,
                    "toxic": toxic_counts,
                }
            )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression by Newton's method. A small L2 penalty keeps weights finite for separable classes."""
    scales = np.sqrt((margins**2).sum(axis=0) / max(len(margins), 1)) + 1e-6
    features = np.column_stack([margins / scales, np.ones(len(margins))])
    ridge = np.diag([0.1, 0.1, 0.01])
    weights = prior = np.array([0.0, 0.0, -1.0])
    for _ in range(50):
        scores = sigmoid(features @ weights)
        hessian = features.T @ (features * (scores * (1 - scores))[:, None]) + ridge
        weights = weights - np.linalg.solve(
            hessian, features.T @ (scores - labels) + ridge @ (weights - prior)
        )
    return (weights / [*scales, 1]).tolist()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    min_evidence: float = 15.0,
    min_lift: float = 20.0,
    sample_bytes: int = 64 << 20,
    max_phrases: int = 100_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``), sampling at most ``examples_per_class`` from each class.

    The sample is also capped at ``sample_bytes``, which bounds the character n-grams counted in Spark and collected
    to the driver for estimation. Tasks receive only the terms that do not cancel in the margin. See ``pool_counts``
    and ``fit_phrases`` for the other arguments. Without toxic examples, every text scores below 0.5.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sample_df = materialize(
            labelled_sample(docs, labels, "toxic", examples_per_class), scratch_dir
        )
        sample_df = limit_sample_bytes(sample_df, sample_bytes)
        phrases = fit_phrases(sample_df, min_evidence, min_lift, max_phrases)
        counts_df = sample_df.mapInArrow(
            _class_counts, "gram long, ordinary long, toxic long"
        )
        totals_df = counts_df.groupBy("gram").agg(
            F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
        )
        table = totals_df.toArrow()

        ngrams = table["gram"].to_numpy().view(np.uint64)
        order = np.argsort(ngrams)
        counts = np.stack(
            [table[name].to_numpy()[order] for name in ("ordinary", "toxic")], axis=1
        )
        models = KneserNey.estimate(
            ngrams[order], pool_counts(ngrams[order], counts, min_evidence, min_lift)
        ).contrast()
        scored_df = sample_df.select(
            "label", ToxicityModel(models, phrases).rating().alias("rating")
        )
        calibration_table = scored_df.select(
            "label", "rating.margin", "rating.phrase_margin"
        ).toArrow()
    targets = calibration_table[0].to_numpy()
    margins = np.column_stack(calibration_table.columns[1:])
    coefs = _calibrate(margins, targets)
    # If the character margin fully explains the labels, noise can make the phrase slope negative. If so, refit without it.
    return ToxicityModel(
        models,
        phrases,
        *(coefs if coefs[1] >= 0 else _calibrate(margins * [1, 0], targets)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and both margins for each row.

    Texts are scored in full, in one pass without a shuffle. Text with no letters, including null or empty text,
    scores 0. Duplicate rows and null ids are scored as usual, other columns are ignored regardless of name, and
    empty input produces empty output.
    """
    scored_df = docs.select("doc_id", model.rating().alias("rating"))
    predicted = (col("rating.score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", "rating.score", predicted, "rating.margin", "rating.phrase_margin"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, keeping all columns."""
    return docs.filter(model.rating()["score"] < 0.5)
