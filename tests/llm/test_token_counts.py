"""Test token counts and IDs against the tokenizer libraries run on unsplit texts."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_metrics.llm.texts import slices_by_size
from ledger_metrics.llm.token_counts import count_tokens, token_lengths
from ledger_metrics.llm.tokenizer import ByteLevelEncoder, load_encoder, tokenizer_file
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

TOKENIZER_NAMES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]

PIECES = [
    *"  \n\t\xa0\u2003\x85\x1c▁é",
    "  ",
    "the",
    "'s",
    "12",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES) | st.text(max_size=2), max_size=30).map("".join),
    max_size=6,
)


@cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str):
    return load_encoder(name, Path(tokenizer_file(name)).read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(texts=TEXTS)
def test_splitting_and_batching_preserve_token_counts_and_ids(name, texts):
    expected = list(map(library(name), texts))
    column = pa.array(["skipped", *texts])[1:]
    assert token_lengths(
        encoder(name), column, part_bytes=3, batch_bytes=20
    ).tolist() == list(map(len, expected))
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder(name).encode(column, "<u4").to_pylist()
    ] == expected


def test_byte_level_encoder_matches_reference_on_all_fast_path_characters():
    fast_encoder = encoder("byte_bpe_50k.json")
    assert isinstance(fast_encoder, ByteLevelEncoder)
    texts = [
        f"a {char}a 1{char}1 .{char}. {char}{char}'s" for char in map(chr, range(0x800))
    ]
    ids = [
        np.frombuffer(buffer, "<u2").tolist()
        for buffer in fast_encoder.encode(pa.array(texts), "<u2").to_pylist()
    ]
    assert ids == list(map(library("byte_bpe_50k.json"), texts))


@pytest.mark.parametrize("name", TOKENIZER_NAMES[:2])
def test_counts_edge_case_rows_without_truncation(spark, name):
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_rows(
            count_tokens(documents(spark, EDGE_CASE_ROWS), tokenizer_file(name))
        ),
        expected,
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        collect_rows(
            count_tokens(documents(spark, []), tokenizer_file(TOKENIZER_NAMES[0]))
        )
        == []
    )


def test_batches_are_balanced_by_size():
    batches = slices_by_size(np.array([4, 6, 0, 1, 30, 2]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]
