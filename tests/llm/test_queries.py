"""Test the built-in corpus queries on sample tables and the pipeline on synthetic and edge-case rows."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledger_metrics.llm import queries, statements
from ledger_metrics.sources.files import materialize
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_toxic_text,
    labels,
    generate_prose,
)
from tests.llm.test_token_counts import library


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return dict(run_sql(folder, "SELECT doc_id, text FROM documents")[1])


def assert_columns_match_sql(result: pa.Table, folder, statement: str) -> None:
    columns, expected = run_sql(folder, statement)
    assert_same_rows(collect_rows(result, *columns), expected)


def test_toxicity_scores(spark, folder):
    true_labels = dict(run_sql(folder, "SELECT doc_id, toxic FROM labels")[1])
    scored = collect_rows(
        queries.toxicity_scores(spark, folder), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in scored
    )
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, held_out, predicted in scored
        if held_out and doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 4 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_page_texts(spark, folder):
    def extract_article(markup: str) -> str:
        article_html = re.search("(?s)<article>.*</article>", markup)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in run_sql(folder, "FROM pages")[1]
    ]
    assert_same_rows(collect_rows(queries.page_texts(spark, folder)), expected)


def test_language_model_scores(spark, folder, texts, tmp_path):
    held_out_ids = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    pq.write_table(
        pa.table({"doc_id": held_out_ids}), tmp_path / "held_out_ids.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    scored = queries.language_model_scores(spark, folder).toArrow()
    assert_columns_match_sql(scored, tmp_path, statements.UNIGRAM_BASELINE)
    gains = [
        score - baseline
        for held_out, baseline, score in collect_rows(
            scored, "held_out", "base_score", "score"
        )
        if held_out
    ]
    assert sum(gain > 0 for gain in gains) > 0.95 * len(gains)


def test_token_counts_packing_and_shards(spark, folder, texts):
    counts = {
        doc_id: len(library(queries.PIECE_TOKENIZER)(text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, folder)), expected)

    token_ids = {
        doc_id: [*library(queries.BYTE_TOKENIZER)(text), 1]
        for doc_id, text in texts.items()
    }
    total_tokens = sum(map(len, token_ids.values()))
    seq_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in collect_rows(
        queries.packed_sequences(spark, folder)
    ):
        chunk = b"".join(
            token_id.to_bytes(4, "little")
            for token_id in token_ids[doc_id][start : start + length]
        )
        assert (checksum, doc_tokens) == (zlib.crc32(chunk), len(token_ids[doc_id]))
        seq_lengths[sequence_id] += length
    assert (
        seq_lengths.total() == total_tokens > 0.99 * 2048 * len(seq_lengths)
        and max(seq_lengths.values()) == 2048
    )
    assert (
        sum(
            count
            for (count,) in collect_rows(
                queries.training_shards(spark, folder), "n_tokens"
            )
        )
        == total_tokens
    )


def test_near_duplicate_classes_and_benchmark_leaks(spark, folder, texts):
    class_ids = dict(
        collect_rows(
            queries.near_duplicate_classes(spark, folder), "doc_id", "class_id"
        )
    )
    n_distinct_texts = len(set(texts.values()))
    assert (
        len(set(class_ids.values()))
        < len({(class_ids[doc_id], text) for doc_id, text in texts.items()})
        == n_distinct_texts
    )
    statement = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    _, exact_matches = run_sql(folder, statement)
    assert (
        set()
        < set(exact_matches)
        <= set(
            collect_rows(queries.benchmark_leaks(spark, folder), "doc_id", "item_id")
        )
    )


def test_quality_verdicts(spark, folder):
    true_labels = dict(run_sql(folder, "SELECT doc_id, quality FROM labels")[1])
    result = queries.quality_verdicts(spark, folder).toArrow()
    assert_columns_match_sql(result, folder, statements.QUALITY_COUNTS)
    rows = collect_rows(result, "doc_id", "base_failed", "kept")
    assert all(
        kept == (true_labels[doc_id] == 1 and not failed)
        for doc_id, failed, kept in rows
        if doc_id in true_labels
    )


@pytest.fixture
def side_tables(spark, tmp_path):
    labels(
        spark, "toxic", [(doc_id, int(doc_id < 30)) for doc_id in range(10, 200)]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    make_df(
        spark, "item_id long, text string", [(1, generate_prose(777, 40))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_stages_filter_redact_and_pack_with_edge_cases(spark, side_tables):
    rows = [
        (doc_id, generate_toxic_text(doc_id) if doc_id < 30 else generate_prose(doc_id))
        for doc_id in range(200)
    ]
    # The password is a dummy test value.
    rows += [
        (200, generate_prose(50) + " more"),
        (201, f"{generate_prose(201)} {generate_prose(777, 40)}"),
        (202, "my password=swordfish here"),
    ]
    docs, dropped_ids = documents(spark, rows + EDGE_CASE_ROWS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, side_tables))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in Counter(collect_rows(input_docs, "doc_id"))
                - Counter(collect_rows(docs, "doc_id"))
            }
        )
    assert dropped_ids == [set(range(30)), {200, -1, -2, -8}, {201}, set()]
    assert collect_rows(docs.filter("doc_id = 202"), "text") == [
        ("my password=[SECRET] here",)
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, side_tables)
    assert_same_rows(
        collect_rows(packed_df.filter("start = 0"), "doc_id"),
        collect_rows(docs, "doc_id"),
    )


def test_pipeline_handles_empty_input(spark, side_tables):
    documents(spark, []).write.parquet(f"{side_tables}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, side_tables)) == []
