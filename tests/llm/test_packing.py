"""Test the cutting-stock solver against brute force, and packed sequences against the documents' token IDs."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest

from ledger_metrics.llm.cutting_stock import (
    find_best_patterns,
    build_size_classes,
    solve_relaxation,
    solve_integer_patterns,
)
from ledger_metrics.llm.packing import assemble_sequences, pack_documents, pack_pieces
from ledger_metrics.llm.tokenizer import tokenizer_file
from tests.builders import make_df
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.llm.test_token_counts import library

TOKENIZER = "byte_bpe_50k.json"


@cache
def fewest_sequences(lengths: tuple[int, ...], capacity: int, room: int = 0) -> int:
    """Return the minimum sequence count over all piece orderings. ``room`` is the current sequence's free capacity."""

    def count_starting_with(length: int) -> int:
        index = lengths.index(length)
        needs_new_sequence = length > room
        remaining = lengths[:index] + lengths[index + 1 :]
        return needs_new_sequence + fewest_sequences(
            remaining, capacity, (capacity if needs_new_sequence else room) - length
        )

    return min(map(count_starting_with, set(lengths)), default=0)


def awkward_lengths(seed: int) -> tuple[int, ...]:
    """Sample 20 piece lengths from five distinct values, each fitting one to eight times in a 64-token sequence."""
    rng = random.Random(seed)
    return tuple(sorted(rng.choices(rng.sample(range(8, 45), 5), k=20)))


def test_rounded_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    gap_counts = Counter()
    for lengths in map(awkward_lengths, range(40)):
        plan = solve_integer_patterns(*np.unique(lengths, return_counts=True), 64)
        gap_counts[sum(count for _, count in plan) - fewest_sequences(lengths, 64)] += 1
    assert gap_counts.keys() <= {0, 1} and gap_counts[0] >= 36


@pytest.mark.parametrize("seed", range(2))
def test_sequence_count_matches_brute_force_optimum(spark, seed):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(awkward_lengths(seed))]
    packed_df = pack_pieces(
        make_df(spark, "doc_id long, start long, length long", rows), 64
    )
    sequence_lengths = collect_sorted_values(
        packed_df.groupBy("sequence_id").sum("length"), "sum(length)"
    )
    assert max(sequence_lengths) <= 64 and sum(sequence_lengths) == sum(
        awkward_lengths(seed)
    )
    assert len(sequence_lengths) == fewest_sequences(awkward_lengths(seed), 64)


@pytest.mark.parametrize("seed", range(10))
def test_knapsack_finds_best_pattern_containing_each_size(seed):
    rng = random.Random(seed)
    sizes = np.array(sorted(rng.sample(range(3, 21), 4)))
    prices = np.array([rng.uniform(-0.1, 1) for _ in range(4)])
    feasible_patterns = np.array(
        [counts for counts in product(range(7), repeat=4) if sizes @ counts <= 20]
    )
    best_patterns = find_best_patterns(sizes, prices, 20)
    assert (best_patterns @ sizes <= 20).all()
    assert best_patterns @ prices == pytest.approx(
        [
            (feasible_patterns[feasible_patterns[:, i] > 0] @ prices).max()
            for i in range(4)
        ]
    )


def test_solver_matches_textbook_cutting_stock_solution():
    """Solve the example from chapter 13 of Chvatal's Linear Programming."""
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100, tolerance=1e-9)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)
    plan = solve_integer_patterns(sizes, demand, 100)
    assert sum(count * pattern for pattern, count in plan).tolist() == demand.tolist()
    assert sum(count for _, count in plan) <= 454


def test_solver_outperforms_best_fit_decreasing_on_its_worst_case():
    """Best-fit decreasing uses 11 bins for every 9 in the optimal packing of this input."""
    plan = solve_integer_patterns(
        np.array([23, 26, 27, 51]), np.array([12, 6, 6, 6]) * 10**9, 100
    )
    assert sum(count for _, count in plan) == pytest.approx(9 * 10**9, abs=2)


def test_size_classes_round_up_rare_lengths():
    sizes, demand = build_size_classes(
        np.array([1, 2, 50, 51]), np.array([1000, 1, 5, 1]), 2
    )
    assert (sizes.tolist(), demand.tolist()) == ([1, 51], [1000, 7])


def test_tokens_are_packed_exactly_once_and_round_trip(spark):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_prose(doc_id, 5 + doc_id)) for doc_id in range(200)
    ]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(TOKENIZER), end_id=1, capacity=128
    ).cache()
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, *_ in collect_rows(assemble_sequences(packed_df, 0, 128))
    }
    assert sorted(sequences) == list(range(len(sequences))) and {
        len(ids) for ids in sequences.values()
    } == {128}

    unpacked_pieces = Counter()
    spans = defaultdict(list)
    for doc_id, start, length, n_tokens, _, sequence_id, offset in collect_rows(
        packed_df
    ):
        unpacked_pieces[
            doc_id,
            start,
            n_tokens,
            tuple(sequences[sequence_id][offset : offset + length].tolist()),
        ] += 1
        spans[sequence_id].append((offset, length))
    packed_df.unpersist()
    encoded = [(doc_id, (*library(TOKENIZER)(text or ""), 1)) for doc_id, text in rows]
    assert unpacked_pieces == Counter(
        (doc_id, start, len(ids), ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )
    for pieces in spans.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1]))
    assert sum(len(ids) for _, ids in encoded) > 0.999 * 128 * len(sequences)


def test_packing_is_independent_of_partitioning_with_skewed_lengths(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id doc_id", "0L start", "if(id % 3 = 0, 16, 1 + id % 64) length"
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(pieces_df.repartition(n_partitions), 64) for n_partitions in (1, 5)
    )
    assert sorted(collect_rows(single_partition_df)) == sorted(
        collect_rows(multi_partition_df)
    )
    sequence_lengths = collect_sorted_values(
        single_partition_df.groupBy("sequence_id").sum("length"), "sum(length)"
    )
    assert max(sequence_lengths) == 64 and sum(sequence_lengths) > 0.998 * 64 * len(
        sequence_lengths
    )


def test_splits_documents_when_no_two_fit_in_one_sequence(spark):
    rows = [(doc_id, " a" * (1029 + doc_id * 47 % 471)) for doc_id in range(300)]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(TOKENIZER), end_id=1, checksums=True
    )
    sequence_lengths = Counter()
    doc_lengths = Counter()
    for doc_id, start, length, sequence_id in sorted(
        collect_rows(packed_df, "doc_id", "start", "length", "sequence_id")
    ):
        assert start == doc_lengths[doc_id] and start in (0, 1024)
        sequence_lengths[sequence_id] += length
        doc_lengths[doc_id] += length
    assert doc_lengths == {doc_id: len(text) // 2 + 1 for doc_id, text in rows}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    rows = [(length, 0, length, b"abcd" * length) for length in range(1, 6)]
    packed_df = make_df(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    assert [
        len(ids) // 4
        for _, ids, *_ in sorted(collect_rows(assemble_sequences(packed_df, 0, 8)))
    ] == [1, 2, 8, 4, 8]


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        collect_rows(pack_documents(documents(spark, []), tokenizer_file(TOKENIZER), 1))
        == []
    )
    with pytest.raises(ValueError):
        pack_pieces(spark.sql("SELECT 1 doc_id, 0 start, 65 length"), 64)
