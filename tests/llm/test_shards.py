"""Test the Feistel permutation and the training shard round trip, including resumed reads and writes."""

import hashlib
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest

from ledger_metrics.llm import shards
from ledger_metrics.llm.feistel import permute
from ledger_metrics.llm.tokenizer import tokenizer_file
from tests.compare import fail_after_first_call, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.llm.test_token_counts import library

TOKENIZER, END = "byte_bpe_50k.json", 60_000
ROWS = [(doc_id, generate_prose(doc_id, 5 + doc_id)) for doc_id in range(60)]


def write(docs, output_dir: Path, key: str = "first", shard_sequences: int = 16):
    return shards.write_training_shards(
        docs, str(output_dir), tokenizer_file(TOKENIZER), END, key, 64, shard_sequences
    )


def read_shard_bytes(shard_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in shard_dir.glob("*.bin")}


def reference_slot(sequence_id: int, size: int, key: str) -> int:
    """Permute a single value with eight SplitMix64 Feistel rounds, using native Python integers."""
    modulus = 2
    while modulus * modulus < size:
        modulus *= 2
    left, right = divmod(sequence_id, modulus)
    for round_key in struct.unpack("<8Q", hashlib.shake_128(key.encode()).digest(64)):
        mixed = ((right ^ round_key) + 0x9E3779B97F4A7C15) % 2**64
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
        left, right = right, left ^ (mixed ^ mixed >> 31) % modulus
    slot = right * modulus + left
    return slot if slot < size else reference_slot(slot, size, key)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000, 10**15, 2**62 + 1])
def test_permutation_matches_reference_feistel_network(size):
    values = [*range(min(size, 200)), size - 1]
    assert permute(np.array(values), size, "key").tolist() == [
        reference_slot(value, size, "key") for value in values
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "key", inverse=True).tolist() == list(range(size))


def test_permutation_is_uncorrelated_and_depends_on_key():
    values = np.arange(10_000)
    slots_a = permute(values, 10**15, "one")
    slots_b = permute(values, 10**15, "other")
    assert (
        np.abs(
            np.corrcoef([values[1:], slots_a[1:], slots_a[:-1], slots_b[1:]])
            - np.eye(4)
        ).max()
        < 0.05
    )
    with pytest.raises(ValueError):
        permute(values, 10, "one")


def test_shards_round_trip_all_documents(spark, tmp_path):
    index = sorted(
        collect_rows(
            write(
                documents(spark, EDGE_CASE_ROWS + ROWS), tmp_path, shard_sequences=2000
            )
        )
    )
    files, tokens = read_shard_bytes(tmp_path), []
    assert (
        sorted(row[1] for row in index)
        == [row[0] for row in index]
        == list(range(len(index)))
    )
    assert sum(map(len, files.values())) == 128 * len(index)
    for _, _, shard, offset, n_tokens, checksum in index:
        sequence_bytes = files[f"shard-{shard:08d}.bin"][offset : offset + 128]
        assert zlib.crc32(sequence_bytes) == checksum
        tokens += np.frombuffer(sequence_bytes, "<u2")[:n_tokens].tolist()

    actual = [
        ids[:-1].tolist()
        for ids in np.split(
            np.array(tokens), np.flatnonzero(np.array(tokens) == END)[:-1] + 1
        )
    ]
    assert sorted(actual) == sorted(
        library(TOKENIZER)(text or "") for _, text in EDGE_CASE_ROWS + ROWS
    )
    concatenated = b"".join(files[name] for name in sorted(files))
    for start in (0, 1999, 2000, 2001, len(index)):
        assert (
            b"".join(shards.read_sequences(str(tmp_path), start))
            == concatenated[128 * start :]
        )


def test_sequence_slots_match_reference_permutation(spark, tmp_path):
    index = collect_rows(write(documents(spark, ROWS), tmp_path))
    slots = [
        reference_slot(sequence_id, len(index), "first")
        for sequence_id in range(len(index))
    ]
    expected = [
        (sequence_id, slot, slot // 16, slot % 16 * 128)
        for sequence_id, slot in enumerate(slots)
    ]
    assert (
        len(read_shard_bytes(tmp_path)) > 3
        and sorted(row[:4] for row in index) == expected
    )


def test_interrupted_write_resumes_with_identical_bytes_regardless_of_partitioning(
    spark, tmp_path, monkeypatch
):
    expected_index = sorted(
        collect_rows(write(documents(spark, ROWS, 1), tmp_path / "clean"))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_first_call(patch, shards, "touch")
        write(documents(spark, ROWS, 2), tmp_path / "killed")

    first_shard_mtime = (tmp_path / "killed" / "shard-00000000.bin").stat().st_mtime_ns
    assert (
        sorted(
            collect_rows(write(documents(spark, ROWS[::-1], 4), tmp_path / "killed"))
        )
        == expected_index
    )
    assert read_shard_bytes(tmp_path / "killed") == read_shard_bytes(tmp_path / "clean")
    assert (
        tmp_path / "killed" / "shard-00000000.bin"
    ).stat().st_mtime_ns == first_shard_mtime
    with pytest.raises(ValueError, match="other documents"):
        write(documents(spark, ROWS), tmp_path / "clean", key="second")


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        collect_rows(write(documents(spark, []), tmp_path))
        == list(shards.read_sequences(str(tmp_path)))
        == []
    )
