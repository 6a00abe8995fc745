"""Test substring deduplication against a brute-force index of every word window."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledger_metrics.llm import queries, skew, statements, substrings
from ledger_metrics.llm.de_bruijn import Graph
from ledger_metrics.llm.substrings import remove_repeated_spans, repeated_spans
from tests.compare import (
    assert_same_rows,
    record_calls,
    collect_rows,
    run_sql,
    session_conf,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    replace_words,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(rows: list[tuple], width: int = 50) -> list[tuple]:
    def iter_windows(words):
        return enumerate(
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    first_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in iter_windows(split_words(text)):
            first_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        drop_mask = np.zeros(len(words), bool)
        for start, window in iter_windows(words if doc_id is not None else []):
            drop_mask[start : start + width] |= first_ids[window] < doc_id
        results.append(
            (
                doc_id,
                len(words),
                int(drop_mask.sum()),
                " ".join(w for w, drop in zip(words, drop_mask) if not drop),
            )
        )
    return results


def numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize("width", [2, 9])
def test_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, monkeypatch, width
):
    """A two- or three-word vocabulary makes walks intersect often. Tiny salt buckets make nearly every key hot."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 3)
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abc"[: rng.choice([2, 3])], k=rng.randrange(60)))
        for _ in range(150)
    ]
    rows = [
        (rng.randrange(-50, 80), text)
        for text in (*texts, "a " * 40, "a b " * 30, "b a " * 9)
    ]
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            collect_rows(remove_repeated_spans(documents(spark, rows), width)),
            brute_force_deduplicate(rows, width),
        )


def test_spans_report_first_source_and_require_minimum_length(spark):
    passage = numbered_words("p", 80)
    other_passage = numbered_words("q", 50)
    rows = [
        (1, f"one two {passage} three"),
        (2, f"{passage.replace(' ', '\n\t')} {other_passage}"),
        (3, f"x {numbered_words('p', 49)} y {passage.upper()}"),
        (4, f"{other_passage} z {numbered_words('p', 60)}"),
        (5, f"{numbered_words('r', 70)} {numbered_words('r', 70)}"),
    ]
    expected = [(2, 0, 80, 1, 2), (4, 0, 50, 2, 80), (4, 51, 60, 1, 2)]
    assert sorted(collect_rows(repeated_spans(documents(spark, rows)))) == expected


def test_duplicate_documents_compact_to_one_unitig_each(spark, monkeypatch):
    unitigs = record_calls(
        monkeypatch,
        substrings,
        "_unitigs",
        lambda df, *_: collect_rows(df, "node", "path", "edges"),
    )
    spans = repeated_spans(
        documents(spark, [(doc_id, numbered_words("w", 1000)) for doc_id in range(300)])
    )
    assert sorted(collect_rows(spans)) == [
        (doc_id, 0, 1000, 0, 0) for doc_id in range(1, 300)
    ]
    assert len(unitigs[0]) == 300 and [edges for *_, edges in set(unitigs[0])] == [951]


def test_detects_hash_collisions_and_retries_with_new_seed(spark, monkeypatch):
    class CollidingGraph(Graph):
        def word_hashes(self, texts):
            hashes, offsets = Graph.word_hashes(self, texts)
            return hashes * np.uint64(self.seed > 0), offsets

    monkeypatch.setattr(substrings, "Graph", CollidingGraph)
    seeds = record_calls(
        monkeypatch, substrings, "_walks", lambda _, texts, graph, scratch: graph.seed
    )
    rows = [
        (1, numbered_words("a", 60)),
        (2, numbered_words("b", 60)),
        (3, numbered_words("b", 55)),
    ]
    assert collect_rows(repeated_spans(documents(spark, rows))) == [(3, 0, 55, 2, 0)]
    assert seeds == [0, 1]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, replace_words(LONG_TEXT, ["edit"] * 3000)),
        (0, generate_prose(-10)),
        (None, generate_prose(-8)),
    ]
    rows += [
        (8, generate_prose(1)),
        (8, f"{generate_prose(1)} {generate_prose(2)}"),
        (9, generate_prose(2)),
        (10, generate_prose(2).replace(" ", " ")),
    ]
    assert_same_rows(
        collect_rows(remove_repeated_spans(documents(spark, rows))),
        brute_force_deduplicate(rows),
    )
    assert collect_rows(remove_repeated_spans(documents(spark, []))) == []


def test_repeated_passages(spark, sample_data):
    expected = brute_force_deduplicate(
        run_sql(sample_data / "sf0.01", "SELECT doc_id, text FROM documents")[1]
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    expected_hashed = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in expected
    ]
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, sample_data / "sf0.01")),
        expected_hashed,
    )
    assert_same_rows(
        run_sql(sample_data / "sf0.01", statements.WORDS_IN_REPEATED_PASSAGES)[1],
        expected_hashed,
    )


def test_distinct_source_spans_are_hashed_once_across_salt_buckets(spark, monkeypatch):
    words = [f"w{i}" for i in range(600)]
    copied_spans = {doc_id: (0, 600) for doc_id in range(1, 40)} | {
        doc_id: (doc_id, 300) for doc_id in range(40, 60)
    }
    rows = [
        (doc_id, " ".join(words[start : start + length]))
        for doc_id, (start, length) in {0: (0, 600), **copied_spans}.items()
    ]
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    digest_counts = record_calls(
        monkeypatch,
        substrings,
        "_digests",
        lambda df, *_: df.filter("doc_id = 0").count(),
    )
    salt_buckets = record_calls(
        monkeypatch,
        substrings,
        "with_lanes",
        lambda df, *_: set(collect_rows(df, "lane")),
    )

    spans = substrings.repeated_spans(documents(spark, rows))
    expected = [
        (doc_id, 0, length, 0, start)
        for doc_id, (start, length) in copied_spans.items()
    ]
    assert (
        sorted(
            collect_rows(
                spans, "doc_id", "start", "length", "source_id", "source_start"
            )
        )
        == expected
    )
    assert digest_counts == [21] and len(salt_buckets[0]) > 4
