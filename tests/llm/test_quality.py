"""Test the linear-chain CRF against brute force, text statistics against Python, and filtering on held-out texts."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from ledger_metrics.llm.crf import LinearChainCRF, compute_marginals
from ledger_metrics.llm.quality import assess_quality, fit_line_model
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_prose

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_junk_text(seed: int, n_words: int = 120) -> str:
    """Generate synthetic low-quality text with symbols between the words."""
    return generate_prose(seed, n_words).replace(" ", [" | ", "### "][seed % 2])


@pytest.mark.parametrize("length", [1, 2, 6])
def test_viterbi_and_forward_backward_match_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(20, length))
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product((0, 1), repeat=length)))
    transition_counts = np.array(
        [np.bincount(2 * path[:-1] + path[1:], minlength=4) for path in paths]
    )
    scores = emissions @ paths.T + transition_counts @ transitions.ravel()
    probs = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)

    decoded = LinearChainCRF(np.ones(1), 0.0, transitions).decode(
        emissions.reshape(-1, 1), np.arange(21) * length
    )
    assert (decoded.reshape(20, length) == paths[scores.argmax(axis=1)]).all()
    marginals, expected_counts = compute_marginals(emissions, transitions)
    assert marginals == pytest.approx(
        probs @ paths
    ) and expected_counts.ravel() == pytest.approx(
        (probs @ transition_counts).sum(axis=0)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_prose(doc_id) if doc_id % 3 else generate_junk_text(doc_id))
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows] + [
        (1, 1),
        (2, None),
        (None, 0),
        (-1, 0),
        (-3, 1),
        (-6, 1),
    ]
    return fit_line_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, "quality", label_rows)
    )


def test_counts_match_reference_on_edge_cases(spark, model):
    texts = [
        "a b c\na b c\n\n \na b c \nd",
        "a a a a",
        "a b\nc a b c <|>",
        "x y\r\nx y\r\n \n ",
        generate_junk_text(1),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                f"{generate_prose(1, 25)} {generate_prose(1, 25)} {generate_prose(2, 50)}",
            ]
        ),
    ]
    actual = [
        row[:7] for row in collect_rows(assess_quality(documents(spark, rows), model))
    ]
    assert_same_rows(
        actual, [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    )
    [null_text_row] = collect_rows(assess_quality(documents(spark, [(1, None)]), model))
    assert null_text_row == (1, 0, 0, 0, 0, 0, True, False, 0.0, [])
    assert collect_rows(assess_quality(documents(spark, []), model)) == []


def test_content_ratio_determines_which_documents_are_kept(spark, model):
    sizes = {doc_id: 300 if doc_id % 3 else 30 for doc_id in range(1000, 1090)}
    rows = [
        (
            doc_id,
            f"{generate_junk_text(doc_id, 30)}\n{generate_prose(doc_id, size)}\n{generate_junk_text(-doc_id, 30)}",
        )
        for doc_id, size in sizes.items()
    ]
    kept_by_id = dict(
        collect_rows(assess_quality(documents(spark, rows), model), "doc_id", "kept")
    )
    assert kept_by_id == {doc_id: size == 300 for doc_id, size in sizes.items()}
    lines = [
        text.replace("\n", " ")
        for text in (
            generate_junk_text(1, 20),
            generate_prose(1, 40),
            generate_prose(2, 40),
            generate_junk_text(2, 20),
        )
    ]
    quality_df = assess_quality(documents(spark, [(1, "\n\n".join(lines))]), model)
    assert collect_rows(quality_df, "content_lines") == [([False, True, True, False],)]


def test_only_heuristic_rules_apply_without_labels(spark):
    docs = documents(spark, [(1, generate_junk_text(1)), (2, "too short")])
    quality_df = assess_quality(
        docs, fit_line_model(docs, labels(spark, "quality", []))
    )
    assert sorted(collect_rows(quality_df, "doc_id", "kept")) == [(1, True), (2, False)]
