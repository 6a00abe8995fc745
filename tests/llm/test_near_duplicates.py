"""Test signatures against exact weighted Jaccard similarity, and duplicate classes against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledger_metrics.llm import near_duplicates
from ledger_metrics.llm.arrays import mix64
from ledger_metrics.llm.darts import compute_signatures
from ledger_metrics.llm.near_duplicates import (
    LOOSE_MATCHING,
    MatchingConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from ledger_metrics.llm.shingles import Shingles
from tests.compare import record_calls, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    replace_words,
)


def weights(text: str) -> Counter:
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def apply_edits(text: str, n_edits: int, seed: int) -> str:
    return replace_words(text, [f"edit{seed}x{n}" for n in range(n_edits)], seed)


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(1, 1.0), (30, 0.01), (30, 40.0), (20_000, 3.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(n_elements, scale):
    pair_weights = (
        np.random.default_rng(n_elements).uniform(0.1, 1, (2, n_elements)) * scale
    )
    elements = np.tile(mix64(np.arange(n_elements, dtype=np.uint64)), 2)
    left_sig, right_sig = compute_signatures(
        elements, pair_weights.ravel(), np.array([0, 1, 2]) * n_elements, 4096
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        pair_weights.min(axis=0).sum() / pair_weights.max(axis=0).sum(), abs=0.03
    )
    empty_sig, standalone_sig = compute_signatures(
        elements[:n_elements], pair_weights[1], np.array([0, 0, n_elements]), 4096
    )
    assert (
        left_sig.all() and not empty_sig.any() and (standalone_sig == right_sig).all()
    )


def test_similarities_are_exact():
    base = generate_prose(1, 6000)
    texts = [
        base,
        apply_edits(base, 90, 1),
        f"{base} {base[:9000]}",
        base.upper(),
        generate_prose(2),
    ]
    texts += ["a b", "A  b", "a", "", "z " * 50]
    expected = [
        [jaccard_similarity(left, right) for right in map(weights, texts)]
        for left in map(weights, texts)
    ]
    assert Shingles.of(pa.array(texts), 5).similarities() == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("block_documents", [256, 2])
def test_duplicate_classes_match_all_pairs_reference(spark, block_documents):
    """Related documents fall on both sides of the threshold. Tiny blocks leave many matches to the cross-block pass."""
    rng, texts = random.Random(3), [generate_prose(seed) for seed in range(30)]
    texts += [apply_edits(texts[0], 4, seed) for seed in range(40)]
    for seed in range(100, 250):
        texts.append(apply_edits(rng.choice(texts[25:]), rng.randrange(5), seed))
    rng.shuffle(texts)

    shingle_weights, class_ids = list(map(weights, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            class_ids[i] != class_ids[j]
            and jaccard_similarity(shingle_weights[i], shingle_weights[j]) >= 0.8
        ):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    classes_df = find_duplicate_classes(
        documents(spark, enumerate(texts)),
        MatchingConfig(block_documents=block_documents),
    )
    assert sorted(collect_rows(classes_df)) == [
        (doc_id, class_id, doc_id != class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]


def test_finds_all_duplicate_pairs_in_skewed_bucket(spark):
    """With one band of one hash, nearly all documents share a bucket, so within-block comparison misses most pairs."""
    config = MatchingConfig(threshold=0.97, bands=1, band_size=1, block_documents=4)
    texts = []
    for seed in range(30):
        texts += [
            apply_edits(generate_prose(1, 600), 2, seed),
            apply_edits(generate_prose(1, 600), 2, seed) + " more",
        ]
    actual = dict(
        collect_rows(
            find_duplicate_classes(documents(spark, enumerate(texts)), config),
            "doc_id",
            "class_id",
        )
    )
    assert actual == {doc_id: doc_id - doc_id % 2 for doc_id in range(60)}


@pytest.mark.parametrize("edits", [0, 2])
def test_work_scales_linearly_with_near_duplicate_count(spark, monkeypatch, edits):
    """With two edits each, the copies are near duplicates of the original but not of each other."""
    tile_row_counts = record_calls(
        monkeypatch,
        near_duplicates,
        "_links",
        lambda _, tiles_df, *args: tiles_df.count(),
    )
    copies = [
        f"{apply_edits(generate_prose(1), edits, seed)} {seed}" for seed in range(1499)
    ]
    docs_df = documents(spark, enumerate([*copies, generate_prose(1)]))
    assert set(
        collect_rows(
            find_duplicate_classes(docs_df, MatchingConfig(block_documents=16)),
            "class_id",
        )
    ) == {(0,)}
    assert sum(tile_row_counts) < 1.1 * MatchingConfig.bands * 1500


def test_shared_template_does_not_trigger_full_bucket_comparison(spark, monkeypatch):
    """Pairwise similarity is 0.74, except that every tenth document is followed by a near duplicate."""
    tile_row_counts = record_calls(
        monkeypatch,
        near_duplicates,
        "_stray_tiles",
        lambda tiles_df, *_: tiles_df.count(),
    )
    template, texts = generate_prose(1, 200), []
    for doc_id in range(600):
        texts.append(
            f"{texts[-1]} more"
            if doc_id % 10 == 1
            else template + "".join(f" d{doc_id}w{n}" for n in range(35))
        )
    classes_df = find_duplicate_classes(
        documents(spark, enumerate(texts)), MatchingConfig(block_documents=16)
    )
    assert dict(collect_rows(classes_df, "doc_id", "class_id")) == {
        doc_id: doc_id - (doc_id % 10 == 1) for doc_id in range(600)
    }
    assert tile_row_counts == [0]


def test_loose_matching_drops_heavily_edited_duplicates_and_other_rows_skip_join(
    spark, tmp_path, monkeypatch
):
    join_inputs = record_calls(
        monkeypatch, near_duplicates, "lookup", lambda _, df, *args: df
    )
    texts = [
        apply_edits(generate_prose(doc_id // 2, 200), 10 * (doc_id % 2), doc_id)
        for doc_id in range(60)
    ]
    documents(spark, enumerate(texts)).write.parquet(str(tmp_path / "docs"))
    deduped_df = drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "docs")), LOOSE_MATCHING
    )
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(collect_rows(deduped_df, "doc_id")) == list(zip(range(0, 60, 2)))
    assert 30 <= join_inputs[-1].count() <= 32


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, apply_edits(LONG_TEXT, 500, 1)),
            (8, LONG_TEXT[:200_000]),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(
        doc_id for (doc_id,) in collect_rows(deduped_df, "doc_id")
    ) == Counter([-3, -4, -5, -6, -7, -9, 8, None])
    assert collect_rows(find_duplicate_classes(documents(spark, []))) == []
