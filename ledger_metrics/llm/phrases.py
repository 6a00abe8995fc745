"""Two per-class Kneser-Ney trigram models that back off to shared continuation counts.

Each class scores a word with its discounted trigram count, then backs off with its own weights to the bigram count and
finally to the continuation count: the number of distinct preceding words across both classes. Only *discriminative*
n-grams keep per-class counts. All others contribute to the backoff weights, so rare phrases are smoothed by the shared
counts and the model size is bounded. In two-column arrays, the negative class (label 0) comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ledger_metrics.llm.arrays import mix64, segment_ids, segment_sums
from ledger_metrics.llm.kneser_ney import DISCOUNT
from ledger_metrics.llm.texts import text_slices, word_hashes

# Minimum number of positive texts that must contain an n-gram for it to be a candidate.
MIN_DOC_FREQUENCY = 8


def _hash_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, hashes of each word's one- and two-word contexts, and per-text offsets.

    An n-gram's key is its context hash XOR its word hash.
    """
    words, offsets = word_hashes(texts, str.isalpha)
    has_prev_word = np.ones(len(words) + 1, bool)
    has_prev_word[offsets] = False
    prev_words = np.roll(words, 1) * has_prev_word[:-1]
    contexts = np.stack(
        [
            mix64(prev_words),
            mix64(mix64(prev_words) + np.roll(prev_words, 1) * has_prev_word[:-1]),
        ]
    )
    return words.view(np.int64), contexts.view(np.int64), offsets


def _held(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, context hash and word hash of each n-gram, deduplicated within each text."""
    words, contexts, offsets = _hash_contexts(texts)
    row_ids = segment_ids(offsets)
    _, first_indices = np.unique((contexts ^ words) + row_ids, return_index=True)
    return (
        np.tile(row_ids, 2)[first_indices],
        contexts.ravel()[first_indices],
        np.tile(words, 2)[first_indices],
    )


def _find_key_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` value in the distinct ``keys``, or ``len(keys)`` if it is missing."""
    return pc.index_in(pa.array(wanted), pa.array(keys)).fill_null(len(keys)).to_numpy()


@dataclass(frozen=True)
class PhraseModels:
    """Discriminative n-grams (``grams``) with per-class (``own``) and continuation (``shared``) probabilities, and
    their ``contexts`` with per-class ``backoffs``. The last row of each value table is the default for unknown keys.
    """

    grams: np.ndarray
    own: np.ndarray
    shared: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    def log_ratios(self, texts: pa.Array, positive_weight: float = 1.0) -> np.ndarray:
        """Return each text's positive/negative log-likelihood ratio; see ``KneserNey.log_likelihoods`` for the weight."""
        words, contexts, offsets = _hash_contexts(texts)
        ngram_indices = _find_key_indices(
            self.grams, (contexts ^ words).ravel()
        ).reshape(contexts.shape)
        # If both n-grams are unknown, the continuation probability cancels out, so the default of 1 is safe.
        probs = self.shared[ngram_indices].min(axis=0)[:, None]
        for ngram_idx, context_idx in zip(
            ngram_indices,
            _find_key_indices(self.contexts, contexts.ravel()).reshape(contexts.shape),
        ):
            probs = (
                self.own.take(ngram_idx, axis=0)
                + self.backoffs.take(context_idx, axis=0) * probs
            )
        return segment_sums(
            np.log1p(positive_weight * (probs[:, 1] / probs[:, 0] - 1)),
            offsets,
            np.float64,
        )


def _emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.record_batch(list(_held(batch["text"])[1:]), ["context", "word"])


def _count_ngrams_by_class(
    keys: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams and contexts in ``keys`` per class. ``cell`` encodes the key index and the class."""
    for batch in text_slices(batches):
        row_ids, contexts, words = _held(batch["text"])
        key_indices = _find_key_indices(
            keys, np.concatenate([contexts ^ words, contexts])
        )
        cells, counts = np.unique(
            2 * key_indices + np.tile(batch["label"].to_numpy()[row_ids], 2),
            return_counts=True,
        )
        yield pa.record_batch({"cell": cells, "count": counts})


def _emit_bigrams(
    wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct bigrams, with the second word's index in ``wanted`` as ``cell``."""
    for batch in text_slices(batches):
        words, contexts, _ = _hash_contexts(batch["text"])
        bigrams, first_indices = np.unique(contexts[0] ^ words, return_index=True)
        yield pa.record_batch(
            {"cell": _find_key_indices(wanted, words[first_indices]), "pair": bigrams}
        )


def _collect_cell_counts(counts_df: DataFrame, size: int) -> np.ndarray:
    return np.bincount(
        *(column.to_numpy() for column in counts_df.toArrow().columns), size
    )


def fit_phrases(
    sample: DataFrame, min_evidence: float, min_lift: float, max_phrases: int
) -> PhraseModels:
    """Fit both models on ``text`` and ``label`` rows. Counting runs in Spark; only candidates reach the driver.

    Candidates are the top ``max_phrases`` n-grams by document frequency in the positive class. One is discriminative
    if it is at least ``min_lift`` times as frequent in that class, with a G statistic of at least ``min_evidence``.
    """
    positive_counts = (
        sample.filter("label = 1")
        .mapInArrow(_emit_ngrams, "context long, word long")
        .groupBy("context", "word")
        .count()
    )
    frequent = positive_counts.filter(col("count") >= MIN_DOC_FREQUENCY).orderBy(
        desc("count"), "context", "word"
    )
    contexts, words, _ = (
        column.to_numpy() for column in frequent.limit(max_phrases).toArrow().columns
    )
    ngrams = contexts ^ words
    (contexts, context_indices), (words, word_indices) = (
        np.unique(keys, return_inverse=True) for keys in (contexts, words)
    )

    keys = np.concatenate([ngrams, contexts])
    key_counts = (
        sample.mapInArrow(partial(_count_ngrams_by_class, keys), "cell int, count long")
        .groupBy("cell")
        .sum("count")
    )
    key_counts = _collect_cell_counts(key_counts, 2 * len(keys) + 2).reshape(-1, 2)
    bigrams = sample.mapInArrow(
        partial(_emit_bigrams, words), "cell int, pair long"
    ).distinct()
    continuations = _collect_cell_counts(
        bigrams.groupBy("cell").count(), len(words) + 1
    )

    counts = key_counts[: len(ngrams)]
    context_totals = key_counts[len(ngrams) + context_indices]
    class_totals = key_counts.sum(axis=0) + 1
    lifts = (
        counts / counts.sum(axis=1, keepdims=True) / (class_totals / class_totals.sum())
    )
    g_statistic = 2 * (counts * np.log(np.where(counts > 0, lifts, 1))).sum(axis=1)
    is_discriminative = (g_statistic >= min_evidence) & (
        lifts[:, 1] >= min_lift * lifts[:, 0]
    )
    class_probs = (np.maximum(counts - DISCOUNT, 0) / np.maximum(context_totals, 1))[
        is_discriminative
    ]
    used_contexts, context_indices = np.unique(
        context_indices[is_discriminative], return_inverse=True
    )
    backoffs = 1.0 - np.stack(
        [
            np.bincount(context_indices, column, len(used_contexts) + 1)
            for column in class_probs.T
        ],
        axis=1,
    )
    shared_probs = continuations[word_indices[is_discriminative]] / max(
        continuations.sum(), 1
    )
    return PhraseModels(
        ngrams[is_discriminative],
        np.vstack([class_probs, [0, 0]]),
        np.append(shared_probs, 1),
        contexts[used_contexts],
        backoffs,
    )
