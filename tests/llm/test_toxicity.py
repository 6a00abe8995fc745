"""Test the Kneser-Ney models against a recursive reference and the toxicity classifier on held-out texts."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledger_metrics.llm.kneser_ney import (
    DISCOUNT,
    ORDER,
    KneserNey,
    count_ngrams,
    pool_counts,
)
from ledger_metrics.llm.phrases import MIN_DOC_FREQUENCY, fit_phrases
from ledger_metrics.llm.sampling import limit_sample_bytes
from ledger_metrics.llm.toxicity import (
    PRIOR_WORDS,
    TOXIC_SHARE,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import make_df
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_toxic_text,
    labels,
    generate_prose,
    replace_words,
)


def spelled(word: str) -> list[str]:
    padded = "\0" * (ORDER - 1) + word + "\1"
    return [padded[start : start + ORDER] for start in range(len(word) + 1)]


def reference_probability(counts: Counter, gram: str) -> float:
    if not gram:
        return 1 / 256
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), gram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    return (
        (
            max(counts[gram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def test_likelihoods_match_reference_and_are_normalised():
    texts = ["the theme of the anthem", "then a thermometer", "The, 1 other!"]
    grams, counts = count_ngrams(pa.array(texts))
    model = KneserNey.estimate(
        np.sort(grams), np.stack([counts[np.argsort(grams)]] * 2, axis=1)
    )

    distinct_words_per_text = "the theme of anthem then a thermometer the other".split()
    reference_counts = Counter(
        gram for word in distinct_words_per_text for gram in spelled(word)
    )
    weights = {"the": 1 + math.log(2), "thermostats": 1, "zz": 1}
    expected = sum(
        weights[word] * math.log(reference_probability(reference_counts, gram))
        for word in weights
        for gram in spelled(word)
    )
    clean_loglik, toxic_loglik, lengths = model.log_likelihoods(
        pa.array(["", "THE thermostats-zz the"])
    )
    assert (
        clean_loglik.tolist()
        == toxic_loglik.tolist()
        == pytest.approx([0, expected], rel=1e-5)
    )
    assert lengths == pytest.approx([0, sum(weights.values())])
    for context in (b"", b"the", b"hermome", b"qq"):
        continuations = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(
            256, dtype=np.uint64
        )
        assert np.exp(model.log_probabilities(continuations)).sum(
            axis=0
        ) == pytest.approx([1, 1], rel=1e-5)


def test_only_discriminative_ngrams_keep_per_class_counts():
    grams = np.array([97, 98, 99], np.uint64)
    counts = np.array([[900, 79], [0, 1], [0, 20]])
    clean_counts, toxic_counts = pool_counts(
        grams, counts, min_evidence=25, min_lift=10
    ).T
    assert clean_counts == pytest.approx(
        [998, 1, 0.77], rel=0.01
    ) and toxic_counts == pytest.approx([834, 0.96, 165], rel=0.01)
    assert pool_counts(grams, counts, min_evidence=99, min_lift=10) == pytest.approx(
        np.array([[979, 1, 20]] * 2).T
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on only half of the insults, many toxic duplicates, and some null, duplicate or unmatched labels."""
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id, insults=INSULTS[:6])
                if doc_id % 8 == 0
                else generate_prose(doc_id)
            ),
        )
        for doc_id in range(400)
    ]
    rows += [(doc_id, rows[0][1]) for doc_id in range(400, 2000, 8)]
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (-1, 0),
        (-6, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, "toxic", label_rows)
    )


def test_classifies_held_out_texts_with_unseen_insults(spark, model):
    sizes = {doc_id: 20 + doc_id % 7 * 150 for doc_id in range(5000, 5200)}
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id, size, INSULTS[6:])
                if doc_id % 2
                else generate_prose(doc_id, size)
            ),
        )
        for doc_id, size in sizes.items()
    ]
    scored = collect_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "score", "predicted"
    )
    assert all(
        predicted == doc_id % 2 == (score >= 0.5) for doc_id, score, predicted in scored
    )


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, " ".join([generate_prose(1, 200_000), *INSULTS * 400]))],
    )
    scored = collect_rows(score_toxicity(docs, model), "doc_id", "score")
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scored
    )
    assert [dict(scored)[doc_id] for doc_id in (-1, -2, -3)] == [0, 0, 0]
    assert [doc_id for doc_id, score in scored if score >= 0.5] == [1]
    clean_docs = drop_toxic(docs, model)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        EDGE_CASE_ROWS
    )
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []


def test_margin_is_stable_for_long_texts_with_large_vocabulary(spark, model):
    rng, rows = random.Random(3), []
    vocabulary = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 6))) for _ in range(60_000)
    ]
    for size in (5000, 200_000):
        clean_text = " ".join(
            rng.choices(
                vocabulary, [1 / (rank + 3) for rank in range(len(vocabulary))], k=size
            )
        )
        rows += [
            (-size, clean_text),
            (size, replace_words(clean_text, rng.choices(INSULTS, k=size // 50))),
        ]
    scored = score_toxicity(documents(spark, rows), model).toArrow()
    assert dict(collect_rows(scored, "doc_id", "predicted")) == {
        doc_id: int(doc_id > 0) for doc_id, _ in rows
    }
    margins = dict(collect_rows(scored, "doc_id", "margin"))
    assert margins[200_000] == pytest.approx(margins[5000], rel=0.2)


def test_margins_match_unpruned_model_on_large_sample(spark):
    rng = random.Random(4)
    texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=14)) for _ in range(200))
        for _ in range(240)
    ]
    texts[:40] = [replace_words(text, INSULTS) for text in texts[:40]]
    docs = documents(spark, enumerate(texts))
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))]
    fitted_model = fit_toxicity(docs, labels(spark, "toxic", label_rows))

    grams = np.sort(count_ngrams(pa.array(texts))[0])
    counts = np.zeros((len(grams), 2))
    for label, examples in enumerate((texts[40:], texts[:40])):
        class_grams, frequencies = count_ngrams(pa.array(examples))
        counts[np.searchsorted(grams, class_grams), label] = frequencies
    unpruned_model = KneserNey.estimate(
        grams, pool_counts(grams, counts, min_evidence=15, min_lift=20)
    )
    clean_loglik, toxic_loglik, lengths = unpruned_model.log_likelihoods(
        pa.array(texts), TOXIC_SHARE
    )
    margins = [
        margin
        for _, margin in sorted(
            collect_rows(score_toxicity(docs, fitted_model), "doc_id", "margin")
        )
    ]
    assert margins == pytest.approx(
        (toxic_loglik - clean_loglik) / (lengths + PRIOR_WORDS), abs=1e-7
    )
    assert len(grams) > 500_000 > 100 * len(fitted_model.models.grams)


def test_word_models_match_reference_with_per_class_backoff_weights(spark):
    def extract_ngrams(text: str) -> list[tuple]:
        words = ["", "", *text.split()]
        return [
            tuple(words[end - order : end])
            for end in range(3, len(words) + 1)
            for order in (2, 3)
        ]

    rng = random.Random(5)
    rows = [
        (" ".join(rng.choices("abcdef", [9, 1 + 8 * (n % 2), 3, 2, 1, 1], k=9)), n % 2)
        for n in range(80)
    ]
    counts = [
        Counter(
            gram
            for text, label in rows
            if label == class_id
            for gram in set(extract_ngrams(text))
        )
        for class_id in (0, 1)
    ]
    frequent_grams = {
        gram for gram, count in counts[1].items() if count >= MIN_DOC_FREQUENCY
    }
    continuations = Counter(gram[1] for gram in counts[0] | counts[1] if len(gram) == 2)

    def compute_prob(class_counts: Counter, gram: tuple) -> float:
        if len(gram) == 1:
            return continuations[gram[0]] / continuations.total()
        context_counts = {
            observed: count
            for observed, count in class_counts.items()
            if observed[:-1] == gram[:-1]
        }
        discounted_probs = {
            observed: (count - DISCOUNT) / sum(context_counts.values())
            for observed, count in context_counts.items()
            if observed in frequent_grams
        }
        return discounted_probs.get(gram, 0) + (
            1 - sum(discounted_probs.values())
        ) * compute_prob(class_counts, gram[1:])

    texts = ["a b b a c f", "", "f"]
    trigrams = (extract_ngrams(text)[1::2] for text in texts)
    expected = [
        sum(
            math.log(compute_prob(counts[1], gram) / compute_prob(counts[0], gram))
            for gram in grams
        )
        for grams in trigrams
    ]
    models = fit_phrases(
        make_df(spark, "text string, label int", rows),
        min_evidence=0,
        min_lift=0,
        max_phrases=999,
    )
    assert models.log_ratios(pa.array(texts)) == pytest.approx(expected)
    assert frequent_grams.isdisjoint(extract_ngrams("f")) and expected[-1] != 0


def test_learns_toxic_phrase_made_of_non_toxic_words(spark):
    phrases = ["de an be", "an be de"]
    rows = [
        (
            doc_id,
            replace_words(
                generate_prose(doc_id), [phrases[doc_id % 4 == 0]] * 2, doc_id
            ),
        )
        for doc_id in range(600)
    ]
    docs = documents(spark, rows)
    fitted_model = fit_toxicity(
        docs,
        labels(
            spark, "toxic", [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
        ),
    )
    held_out = collect_rows(
        score_toxicity(docs.filter("doc_id >= 400"), fitted_model),
        "doc_id",
        "predicted",
    )
    assert all(predicted == (doc_id % 4 == 0) for doc_id, predicted in held_out)


def test_sample_respects_byte_limit(spark):
    sample = documents(spark, enumerate(["é" * 50, "a" * 30, "b" * 20, ""]))
    assert [
        collect_sorted_values(limit_sample_bytes(sample, max_bytes), "doc_id")
        for max_bytes in (150, 149)
    ] == [[0, 1, 2, 3], [1, 2, 3]]


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_without_toxic_examples(spark, marks):
    docs = documents(spark, [(1, generate_prose(1)), (2, generate_toxic_text(2))])
    assert collect_sorted_values(
        score_toxicity(docs, fit_toxicity(docs, labels(spark, "toxic", marks))),
        "predicted",
    ) == [0, 0]
