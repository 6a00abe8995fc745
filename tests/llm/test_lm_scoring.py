"""Test the unigram baseline against reference counts, and the neural model's normalisation and held-out gain."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledger_metrics.llm import lm_scoring, skew
from ledger_metrics.llm.lm_scoring import (
    N_SUFFIX_BUCKETS,
    ModelShape,
    _suffix_buckets,
    fit_language_model,
    score_documents,
)
from ledger_metrics.llm.log_bilinear import Examples, LogBilinear, Trainer
from tests.compare import assert_same_rows, record_calls, collect_rows, session_conf
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, documents, generate_prose

# Only 60 words are sent to the executors with the tasks, so most counts must be looked up through the join.
SMALL_MODEL_SHAPE = ModelShape(
    symbols=(N_SUFFIX_BUCKETS + 50, N_SUFFIX_BUCKETS + 40, N_SUFFIX_BUCKETS + 30),
    shipped_words=60,
    merges=2,
)


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


def generate_patterned_words(seed: int) -> list[str]:
    """Sample words from three disjoint groups in round-robin order."""
    rng = random.Random(seed)
    return [rng.choice(WORDS[index % 3 : 30 : 3]) for index in range(200)]


def test_training_uses_both_context_positions_and_probabilities_sum_to_one():
    near, far = np.random.default_rng(0).integers(0, 3, (2, 200_000))
    untrained = LogBilinear.untrained(np.ones(9), n_near=3, n_far=3, dimensions=6)
    trainer = Trainer(untrained, np.zeros(len(untrained.weights)), [0])
    trainer.learn(Examples(3 * near + far, near, far))

    near, far, targets = np.array(list(product(range(3), range(3), range(9)))).T
    log_probs = trainer.model.log_probabilities(
        Examples(targets, near, far), trainer.model.log_normalisers()
    )
    assert np.exp(log_probs).reshape(9, 9).sum(axis=1) == pytest.approx(
        np.ones(9), rel=1e-5
    )
    assert np.exp(log_probs).reshape(9, 9).diagonal().min() > 0.9


def test_baseline_matches_reference_counts_on_edge_case_rows(spark):
    train_rows = (
        [(doc_id, generate_prose(doc_id)) for doc_id in range(40)]
        + EDGE_CASE_ROWS[:5]
        + EDGE_CASE_ROWS[7:]
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ÉÉ AN an\x0ban\x1can unseen"),
        (1, "same id, other text"),
    ]
    model = fit_language_model(documents(spark, train_rows), SMALL_MODEL_SHAPE)
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.masses.sum() == counts.total() + len(counts) + N_SUFFIX_BUCKETS

    def compute_baseline(doc_id, text) -> tuple:
        frequencies = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        return doc_id, len(frequencies), len(frequencies) - frequencies.count(0), score

    scored_rows = collect_rows(score_documents(documents(spark, rows), model))
    assert_same_rows(
        [row[:-1] for row in scored_rows], [compute_baseline(*row) for row in rows]
    )
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)
    assert len({round(row[-1], 6) for row in scored_rows if row[0] in (-8, -9)}) == 1


def test_held_out_text_scores_above_baseline_and_reordered_text(spark):
    model = fit_language_model(
        documents(
            spark,
            [
                (doc_id, " ".join(generate_patterned_words(doc_id)))
                for doc_id in range(600)
            ],
        ),
        SMALL_MODEL_SHAPE,
    )
    rows = [
        (0, " ".join(generate_patterned_words(-999))),
        (1, " ".join(sorted(generate_patterned_words(-999)))),
    ]
    (_, n_tokens, _, base_score, score), reordered_row = sorted(
        collect_rows(score_documents(documents(spark, rows), model))
    )
    assert score / n_tokens == pytest.approx(-1, abs=0.08)
    assert reordered_row[-1] < base_score < score and reordered_row[
        -2
    ] == pytest.approx(base_score)


def test_model_is_independent_of_partitioning_and_batch_size_and_matches_reference_softmax(
    spark,
):
    train_rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(200)]
    shape = replace(SMALL_MODEL_SHAPE, shard_tokens=5000)
    model = fit_language_model(documents(spark, train_rows, partitions=1), shape)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        refitted_model = fit_language_model(
            documents(spark, train_rows, partitions=16), shape
        )
    assert (refitted_model.network.weights == model.network.weights).all()

    counts = Counter(token.decode() for _, text in train_rows for token in tokens(text))
    frequent_words = model.lexicon.words.to_pylist()
    targets, near, far = np.split(
        model.network.weights.astype(float), np.cumsum(shape.symbols)[:2]
    )

    def get_symbol_id(word: str, embeddings: np.ndarray) -> int:
        in_vocab = word in frequent_words[: len(embeddings) - N_SUFFIX_BUCKETS]
        return (
            N_SUFFIX_BUCKETS + frequent_words.index(word)
            if in_vocab
            else _suffix_buckets(pa.array([word]))[0]
        )

    text = f"{generate_prose(-5, 40)} unseen"
    expected = 0.0
    words = ["", "", *(token.decode() for token in tokens(text))]
    for prev2_word, prev_word, word in zip(words, words[1:], words[2:]):
        context = (
            near[get_symbol_id(prev_word, near), :-1]
            + far[get_symbol_id(prev2_word, far), :-1]
        )
        target_id = get_symbol_id(word, targets)
        unnormalised_probs = (
            np.exp(targets[:, :-1] @ context + targets[:, -1]) * model.masses
        )
        expected += math.log10(
            unnormalised_probs[target_id]
            / unnormalised_probs.sum()
            * (counts[word] + 1)
            / model.masses[target_id]
        )
    assert collect_rows(
        score_documents(documents(spark, [(1, text)]), model), "score"
    ) == [(pytest.approx(expected),)]


def test_rare_training_words_are_deduplicated_per_row_before_join(spark, monkeypatch):
    model = fit_language_model(
        documents(
            spark,
            [
                (-1, "seldom"),
                *((doc_id, generate_prose(doc_id)) for doc_id in range(40)),
            ],
        ),
        SMALL_MODEL_SHAPE,
    )
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    join_row_counts = record_calls(
        monkeypatch, lm_scoring, "salted_lookup", lambda df, *_: df.count()
    )
    scored_df = score_documents(
        documents(spark, [(1, "seldom unseen " * 50)] * 100), model
    )

    base_score = (
        50 * math.log10(2)
        + math.log10(42)
        - 101 * math.log10(model.n_tokens + model.n_distinct + 1)
    )
    assert_same_rows(
        collect_rows(scored_df, "n_tokens", "n_known", "base_score"),
        [(101, 51, base_score)] * 100,
    )
    assert join_row_counts == [200]


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []), SMALL_MODEL_SHAPE)
    assert collect_rows(score_documents(documents(spark, []), model)) == []
    [row] = collect_rows(score_documents(documents(spark, [(1, "a b")]), model))
    assert row == pytest.approx((1, 3, 0, 0, -3 * math.log10(N_SUFFIX_BUCKETS)))
