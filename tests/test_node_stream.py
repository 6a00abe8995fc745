"""Tests for streaming from fake nodes that lag, miss blocks or stop responding. No network ports are opened."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from ledger_metrics import Store, schemas
from ledger_metrics.jobs import settle
from ledger_metrics.operators.blocks import DELTA
from ledger_metrics.sources import node_stream
from ledger_metrics.sources.node import NodeResponse, NodePool
from ledger_metrics.sources.node_stream import Subscription
from ledger_metrics.sources.versioned import VersionedTable
from ledger_metrics.streaming import nodes, runner
from tests.builders import block, epoch_completed_event, operator_offline_event, make_df
from tests.compare import collect_rows, collect_sorted_values
from tests.test_sources import make_fake_node


def subscription(*pool_nodes, **options) -> Subscription:
    pool = NodePool(
        pool_nodes, concurrency=2, page_size=10, attempts=3, first_delay_s=0
    )
    return Subscription({"consensus": pool}, **options)


def follow(store: Store, *pool_nodes, **options) -> list[int]:
    nodes.stream_from_nodes(subscription(*pool_nodes, **options), store, drain=True)
    return collect_sorted_values(store.read_block_times(), "block_number")


def pending_heights(store: Store) -> list[int]:
    return collect_sorted_values(nodes.read_pending_heights(store), "first_height")


def test_batch_size_is_bounded_and_pages_are_distributed_across_partitions():
    pool_nodes = make_fake_node(range(1000), cuts=[12, 20]), make_fake_node(range(21))
    reader = node_stream._NodeStreamReader(
        subscription(*pool_nodes, start=5, depth=3, pages_per_task=2), {}
    )
    end_offset = reader.latestOffset()
    assert end_offset == {"consensus": [44, 17]}

    fetched_heights = [
        sorted(
            json.loads(text)["block_number"]
            for page in reader.read(partition)
            for text in page[1].to_pylist()
            if text
        )
        for partition in reader.partitions(reader.initialOffset(), end_offset)
    ]
    assert fetched_heights == [
        [*range(5, 10), *range(20, 30), *range(40, 45)],
        [*range(10, 20), *range(30, 40)],
    ]
    assert reader.latestOffset() == {"consensus": [84, 17]}


def test_offset_never_decreases_when_nodes_regress_fail_or_are_replaced():
    pool_nodes = (
        make_fake_node(range(5)),
        make_fake_node(range(99), is_up=False),
        make_fake_node(range(31)),
    )
    assert subscription(*pool_nodes).advanced({"consensus": [20, 50]}, "consensus") == [
        20,
        50,
        30,
    ]
    assert subscription(pool_nodes[2]).advanced(
        {"consensus": [20, 50]}, "consensus"
    ) == [30, 50]
    with pytest.raises(ConnectionError):
        subscription(pool_nodes[1]).advanced({}, "consensus")


def test_blocks_are_written_exactly_once_after_crash_and_tip_regression(
    store, monkeypatch
):
    assert follow(store, make_fake_node(range(26)), pages_per_task=1) == list(
        range(1, 26)
    )
    assert runner.last_committed_batch_id(store, nodes.JOB_NAME) == 1

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(VersionedTable, "replace", lambda *_: 1 / 0)
        follow(store, make_fake_node(range(31)))
    assert follow(store, make_fake_node(range(31))) == list(range(1, 31))
    assert follow(store, make_fake_node(range(9))) == list(range(1, 31))
    assert follow(store, make_fake_node(range(33))) == list(range(1, 33))
    assert set(collect_sorted_values(store.read_block_times(), DELTA)) == {6000}


def test_lagging_node_backfills_gaps_behind_stream_offset(store):
    """Only the lagging node has heights 5, 7 and 16, and neither node has height 12."""
    leading_node = make_fake_node(set(range(20)) - {5, 7, 12, 16})
    lagging_heights = set(range(20)) - {12}
    assert follow(store, leading_node, make_fake_node(range(3))) == [
        1,
        2,
        3,
        4,
        9,
        10,
        11,
        14,
        15,
        18,
        19,
    ]
    assert pending_heights(store) == [5, 7, 12, 16, 20]
    assert follow(
        store, leading_node, make_fake_node(lagging_heights & set(range(15)))
    ) == [*range(1, 12), 14, 15, 18, 19]
    assert pending_heights(store) == [16, 20]
    assert follow(store, leading_node, make_fake_node(lagging_heights)) == [
        *range(1, 12),
        *range(14, 20),
    ]
    assert pending_heights(store) == [20]


def make_node_with_offline_events(heights) -> SimpleNamespace:
    """Build a fake node whose odd blocks each end an epoch and flag two operators. Block 3 has a mismatched parent hash."""
    offline_events = [
        operator_offline_event(1, 0, 0, 9, 5),
        operator_offline_event(2, 0, 1, 9, 5),
    ]
    raw_blocks = {
        n: block(
            n, events=[epoch_completed_event(0, n), *offline_events] if n % 2 else []
        )
        for n in heights
    }
    documents = {
        n: json.dumps(raw_block | {"parent_hash": "rival"} if n == 3 else raw_block)
        for n, raw_block in raw_blocks.items()
    }
    return SimpleNamespace(
        tip=lambda chain: max(documents),
        blocks=lambda chain, first, last: NodeResponse(last, documents),
    )


def test_offline_events_are_written_exactly_once_despite_crash_and_late_blocks(
    store, monkeypatch
):
    def ingest_events(*pool_nodes) -> list[tuple]:
        nodes.stream_from_nodes(
            subscription(*pool_nodes), store, drain=True, offline_events=True
        )
        return sorted(
            collect_rows(
                store.read_offline_events(),
                "block_number",
                "epoch_index",
                "operator_id",
                "shortfall",
            )
        )

    def make_expected_events(*heights: int) -> list[tuple]:
        return [
            (height, height, *rest) for height in heights for rest in ((1, 5), (2, 4))
        ]

    leading_node = make_node_with_offline_events(set(range(9)) - {5})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(VersionedTable, "replace", lambda *_: 1 / 0)
        ingest_events(leading_node, make_node_with_offline_events(range(2)))
    assert store.read_offline_events().count() == 6
    assert ingest_events(
        leading_node, make_node_with_offline_events(range(2))
    ) == make_expected_events(1, 3, 7)
    assert ingest_events(
        leading_node, make_node_with_offline_events(range(9))
    ) == make_expected_events(1, 3, 5, 7)
    assert collect_sorted_values(store.read_block_times(), "block_number") == [
        1,
        2,
        4,
        5,
        6,
        7,
        8,
    ]


def test_block_is_not_skipped_when_an_unresponsive_node_may_have_it(store):
    incomplete_node = make_fake_node([0, 1, 3])
    with pytest.raises(StreamingQueryException, match="fell silent"):
        follow(store, incomplete_node, make_fake_node(range(4), cuts=[2] * 99))
    assert follow(store, incomplete_node, make_fake_node(range(4))) == [1, 2, 3]


def test_running_stream_picks_up_new_blocks_and_output_can_be_settled(
    spark, store, tmp_path
):
    """Block 2 has no timestamp, so block 1 is the predecessor of block 3."""
    raw_blocks = [
        block(0),
        block(1),
        block(2, extrinsics=[]),
        block(3, parent_hash="c1"),
        block(4, parent_hash="rival"),
    ]
    documents = dict(enumerate(map(json.dumps, raw_blocks)))
    tip_marker = tmp_path / "risen"
    advancing_node = SimpleNamespace(
        tip=lambda chain: 4 if tip_marker.exists() else 2,
        blocks=lambda chain, first, last: NodeResponse(last, documents),
    )
    store = Store(spark, store.root, replace(store.settings, trigger_ms=50))
    query = nodes.stream_from_nodes(subscription(advancing_node), store)
    query.processAllAvailable()
    assert collect_sorted_values(store.read_block_times(), "block_number") == [1]
    tip_marker.touch()
    for _ in range(2):
        query.processAllAvailable()
    query.stop()
    assert sorted(collect_rows(store.read_block_times(), "block_number", DELTA)) == [
        (1, 6000),
        (3, 12_000),
    ]

    target = Store(spark, tmp_path / "settled", store.settings)
    settled_df = settle.settle_block_times(
        make_df(spark, schemas.RAW_BLOCKS, raw_blocks), store, target
    )
    assert collect_sorted_values(settled_df, "status") == ["confirmed"] * 2


def test_reader_yields_each_response_before_next_request_without_duplicates():
    requests = []

    def make_paginated_node(missing_heights: set[int]) -> SimpleNamespace:
        def fetch_blocks(chain: str, first: int, last: int) -> NodeResponse:
            requests.append(first)
            page_end = min(last, first + 2)
            return NodeResponse(
                page_end,
                {
                    height: str(height)
                    for height in sorted(
                        {*range(first, page_end + 1)} - missing_heights
                    )
                },
            )

        return SimpleNamespace(tip=lambda chain: 8, blocks=fetch_blocks)

    reader = node_stream._NodeStreamReader(
        subscription(make_paginated_node({3, 5}), make_paginated_node(set())), {}
    )
    [partition] = reader.partitions(reader.initialOffset(), reader.latestOffset())
    _, *yielded = (
        (len(requests), "".join(filter(None, batch[1].to_pylist())))
        for batch in reader.read(partition)
    )
    assert yielded == [(1, "012"), (2, "4"), (3, "678"), (4, "35")]
