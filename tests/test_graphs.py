"""Tests for descendant totals, connected components and outage groups on worst-case graph shapes."""

import random

import pytest

from ledger_metrics import schemas
from ledger_metrics.operators import components, outages
from ledger_metrics.operators.components import connected_components
from ledger_metrics.operators.forest import descendant_totals
from ledger_metrics.sources import files
from tests.builders import make_df, header, offline_event_row, operator_epoch_row
from tests.compare import assert_same_rows, record_calls, collect_rows


@pytest.mark.parametrize(("band_bits", "tile_rows"), [(16, 1000), (3, 1000), (16, 7)])
def test_descendant_totals_are_independent_of_tiling(spark, band_bits, tile_rows):
    rng = random.Random(3)
    blocks = [header(0)]
    for number in range(1, 300):
        parent = rng.choice(blocks[-4:])
        step = 2 if number % 97 == 0 else 1
        blocks.append(
            {
                **header(parent["block_number"] + step),
                "hash": f"b{number}",
                "parent_hash": parent["hash"],
            }
        )

    totals = {
        row["hash"]: [row["block_number"], row["block_number"], 1] for row in blocks
    }
    for row in reversed(blocks[1:]):
        (height, max_height, size), parent = (
            totals[row["hash"]],
            totals[row["parent_hash"]],
        )
        if parent[0] == height - 1:
            parent[1:] = max(parent[1], max_height), parent[2] + size

    result_df = descendant_totals(
        make_df(spark, schemas.HEADER, blocks), band_bits, tile_rows
    )
    assert_same_rows(
        collect_rows(result_df, "hash", "block_number", "top", "size"),
        [(key, *row) for key, row in totals.items()],
    )


def test_descendant_totals_for_linear_chain_spanning_multiple_tiles(spark):
    size = 200_000
    chain_df = spark.range(size).selectExpr(
        "'c' chain", "id block_number", "string(id) hash", "string(id - 1) parent_hash"
    )
    result_df = descendant_totals(chain_df)
    assert (
        result_df.filter(f"top = {size - 1} AND size = {size} - block_number").count()
        == size
    )


@pytest.mark.parametrize("edges_per_task", [100, 1000])
def test_connected_components_of_long_path_star_and_cycle(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    folders = record_calls(monkeypatch, files, "work_folder", lambda folder, _: folder)
    path = random.Random(4).sample(range(1000, 1500), 500)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [
        *((node, 1000) for node in range(1001, 1500)),
        *((node, 50) for node in [*range(51, 60), 99]),
        (2, 1),
        (3, 1),
    ]
    assert_same_rows(
        collect_rows(
            connected_components(make_df(spark, "a long, b long", edges), "a", "b")
        ),
        expected,
    )
    assert [folder for folder in folders if files.exists(spark, folder)] == folders[-1:]


def compute_outage_groups(spark, histories: dict[int, str]) -> dict[int, tuple]:
    """Return outage groups by operator. Histories use one character per epoch: offline (x), online (.) or inactive (space)."""
    statuses = [
        (operator, epoch, status)
        for operator, history in histories.items()
        for epoch, status in enumerate(history, 1)
    ]
    operator_epochs = [
        operator_epoch_row(operator, epoch=epoch)
        for operator, epoch, status in statuses
        if status != " "
    ]
    events = [
        offline_event_row(operator_id=operator, epoch_index=epoch)
        for operator, epoch, status in statuses
        if status == "x"
    ]
    result_df = outages.outage_groups(
        make_df(spark, schemas.OFFLINE_EVENTS, events),
        make_df(spark, schemas.OPERATOR_EPOCHS, operator_epochs),
    )
    return {operator: tuple(rest) for operator, *rest in collect_rows(result_df)}


def test_ties_count_only_epochs_where_both_operators_were_active(spark, monkeypatch):
    monkeypatch.setattr(outages, "TILE_OPERATORS", 2)
    histories = {
        1: "xxx            ",
        2: "xxxxxxxxxx.....",
        3: "      xxxx.....",
        4: "      xxxx.....",
        5: "..xxx......xxxx",
        6: "xx.............",
        7: "xx.............",
        8: "...............",
    }
    assert compute_outage_groups(spark, histories) == {
        1: (3, 1, 1, 4),
        2: (10, 3, 1, 4),
        3: (4, 2, 1, 4),
        4: (4, 2, 1, 4),
        5: (7, 0, 5, 1),
        6: (2, 0, 6, 1),
        7: (2, 0, 7, 1),
    }


def test_outage_groups_cleans_up_intermediate_directories(spark, monkeypatch):
    folders = record_calls(monkeypatch, files, "work_folder", lambda folder, _: folder)
    assert compute_outage_groups(spark, {1: "xxx.", 2: "xxxx"}) == {
        1: (3, 1, 1, 2),
        2: (4, 1, 1, 2),
    }
    assert sum(files.exists(spark, folder) for folder in folders) == 1


def test_mass_outages_avoid_all_pairs_comparison(spark):
    """All 60,000 operators are offline in two epochs. Half share a third outage; the rest have theirs in pairs."""
    operator_epochs_df = spark.range(60_000).selectExpr(
        "0L domain_id",
        "id operator_id",
        "explode(array(1L, 2L, if(id < 30000, 3, id div 2))) epoch_index",
    )
    sizes_df = (
        outages.outage_groups(operator_epochs_df, operator_epochs_df)
        .groupBy("ties", "group_size")
        .count()
    )
    assert sorted(collect_rows(sizes_df)) == [(1, 2, 30_000), (29_999, 30_000, 30_000)]


def test_five_mass_outages_with_distinct_histories_yield_few_candidate_pairs(
    spark, monkeypatch
):
    """All 2,000 operators are always active. Each has four additional outages, three shared with its neighbour."""
    operator_epochs_df = spark.range(2000).selectExpr(
        "0L domain_id", "id operator_id", "explode(sequence(1L, 405L)) epoch_index"
    )
    extra_epochs_sql = ", ".join(
        f"6 + {100 * n} + pmod(hash({n}, operator_id div {1 + (n > 0)}), 100)"
        for n in range(4)
    )
    candidate_counts = record_calls(
        monkeypatch, outages, "_candidates", lambda pairs_df, _: pairs_df.count()
    )
    groups_df = outages.outage_groups(
        operator_epochs_df.filter(
            f"epoch_index <= 5 OR epoch_index IN ({extra_epochs_sql})"
        ),
        operator_epochs_df,
    )
    assert groups_df.filter("ties >= 1").count() == 2000
    assert candidate_counts[0] < 2000 * 1999 / 2 / 20


@pytest.mark.parametrize("seed", [1, 2])
def test_ties_match_brute_force_when_active_epochs_differ(spark, seed):
    rng, histories = random.Random(seed), {}
    for operator in range(150):
        start, end = sorted(rng.choices([0, 0, 40, 40, *range(0, 40, 3)], k=2))
        outage_probs = [0.9 if epoch % 7 == 0 else 0.15 for epoch in range(start, end)]
        statuses = (
            " " if rng.random() < 0.02 else "x" if rng.random() < prob else "."
            for prob in outage_probs
        )
        histories[operator] = " " * start + "".join(statuses)

    def is_correlated(left: str, right: str) -> bool:
        pairs = [a + b for a, b in zip(left, right)]
        return pairs.count("xx") >= max(3, pairs.count("x.") + pairs.count(".x"))

    expected = {
        operator: sum(
            is_correlated(history, histories[other])
            for other in histories
            if other != operator
        )
        for operator, history in histories.items()
        if "x" in history
    }
    assert {
        operator: row[1]
        for operator, row in compute_outage_groups(spark, histories).items()
    } == expected
