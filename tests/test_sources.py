"""Tests for ingesting decoded blocks from exports and from nodes that fail intermittently."""

import json
import time
from types import SimpleNamespace

import pytest

from ledger_metrics import schemas
from ledger_metrics.jobs import backfill, dump, fetch
from ledger_metrics.operators.ranges import HeightRange
from ledger_metrics.sources.dumps import (
    ALLOW_DUPLICATE_KEYS,
    parse_lines,
    read_raw_blocks,
)
from ledger_metrics.sources.node import NodeResponse, NodePool, UrlNode, fetch_blocks
from tests.builders import (
    BUNDLE_EVENT,
    block,
    operator_offline_event,
    make_df,
    link_log,
    write_parquet_file,
)
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values

BLOCKS = [
    block(
        height,
        events=[BUNDLE_EVENT, operator_offline_event(1, 0, 2, 3, 4)],
        digest_logs=[link_log("é")],
    )
    for height in range(10)
]
LINE = json.dumps(BLOCKS[0])

# Synthetic malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    " ": "blank",
    LINE[:-1]: "not_json",
    LINE + LINE: "not_json",
    LINE + "] or so": "not_json",
    "reconnecting...": "not_json",
    f"[{LINE}]": "not_an_object",
    "null": "not_an_object",
    LINE.replace('"hash"', '"Hash"'): "missing_hash",
    json.dumps({**BLOCKS[0], "block_number": "7"}): "bad_block_number",
    json.dumps({**BLOCKS[0], "block_number": 7.0}): "bad_block_number",
    json.dumps({**BLOCKS[0], "chain": 7}): "bad_chain",
    json.dumps({**BLOCKS[0], "events": "none"}): "bad_events",
    json.dumps({**BLOCKS[0], "events": [{"data": [7]}]}): "bad_events",
    json.dumps({**BLOCKS[0], "events": [{"data": ["7", 7]}]}): "bad_events",
    json.dumps(
        {**BLOCKS[0], "digest_logs": [{"kind": "Seal"}, {"kind": True}]}
    ): "bad_digest_logs",
}


def assert_blocks(spark, actual, expected):
    assert_same_rows(
        collect_rows(actual), collect_rows(make_df(spark, schemas.RAW_BLOCKS, expected))
    )


def test_parse_lines_assigns_rejection_reasons(spark):
    parsed_df = parse_lines(
        make_df(spark, "line_text string", zip([*BAD_LINES, None, LINE]))
    )
    assert dict(collect_rows(parsed_df, "line_text", "reason")) == {
        **BAD_LINES,
        None: "blank",
        LINE: None,
    }


def test_deduplication_keeps_first_line_per_height(spark, store):
    lines = [(7, json.dumps({**BLOCKS[0], "hash": "later"})), (3, LINE)]
    result = dump.load_lines(make_df(spark, schemas.BLOCK_DUMP_LINES, lines), store)
    assert sorted(collect_rows(result, "line_id", "is_repeat")) == [
        (3, False),
        (7, True),
    ]
    assert_blocks(spark, store.table(dump.BLOCKS_TABLE).read(), BLOCKS[:1])


def test_json_export_loads_valid_lines_and_quarantines_invalid_lines(
    spark, store, tmp_path
):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.jsonl").write_text(
        "\n".join([*map(json.dumps, BLOCKS), *BAD_LINES])
    )
    (tmp_path / "export" / "b.jsonl").write_text(LINE)

    assert_blocks(spark, dump.load_export(store, str(tmp_path / "export")), BLOCKS)
    assert (
        dict(
            collect_rows(
                store.table(dump.QUARANTINE_TABLE).read(), "line_text", "reason"
            )
        )
        == BAD_LINES
    )
    assert_blocks(
        spark,
        read_raw_blocks(spark, str(tmp_path / "export" / "b.jsonl"), "json"),
        BLOCKS[:1],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_raw_blocks(spark, str(tmp_path / "export"), "json").toArrow()


def test_parquet_export_is_deduplicated_on_load(spark, store, tmp_path):
    write_parquet_file(
        tmp_path / "export" / "part-0.parquet", schemas.RAW_BLOCKS, BLOCKS + BLOCKS[:3]
    )
    assert_blocks(
        spark, dump.load_export(store, str(tmp_path / "export"), "parquet"), BLOCKS
    )
    with pytest.raises(ValueError):
        dump.load_export(store, str(tmp_path / "export"), "csv")


def test_duplicate_unknown_json_keys_are_ignored(spark, store):
    lines = enumerate(
        LINE[:-1] + suffix for suffix in (',"x":1,"x":2}', ',"x":{"hash":1,"hash":2}}')
    )
    result = dump.load_lines(make_df(spark, schemas.BLOCK_DUMP_LINES, lines), store)
    assert collect_rows(result, "accepted", "hash") == [(True, "c0")] * 2
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS, None) is None


def test_incremental_load_preserves_existing_blocks(spark, store):
    first_batch = [(1, LINE), (2, "?")]
    second_batch = [
        (1, json.dumps({**BLOCKS[0], "hash": "rival"})),
        (3, json.dumps(BLOCKS[1])),
    ]
    for lines in (first_batch, second_batch, first_batch):
        dump.load_lines(make_df(spark, schemas.BLOCK_DUMP_LINES, lines), store)
    assert_blocks(spark, dump.read_all_blocks(store), BLOCKS[:2])
    assert collect_rows(store.table(dump.QUARANTINE_TABLE).read()) == [
        (2, "?", "not_json")
    ]


@pytest.fixture
def pool(tmp_path):
    """Return a pool with an unreachable first node and a fallback that serves pages from a local directory."""
    pages_dir = tmp_path / "node" / "consensus"
    pages_dir.mkdir(parents=True)
    (pages_dir / "tip").write_text("9")
    for first in range(10):
        for last in range(first, 10):
            (pages_dir / f"{first}-{last}").write_text(
                "".join(json.dumps(row) + "\n" for row in BLOCKS[first : last + 1])
            )
    nodes = [UrlNode((tmp_path / name).as_uri()) for name in ("absent", "node")]
    return NodePool(nodes, concurrency=2, page_size=3, first_delay_s=0)


def test_fetched_blocks_match_source(spark, pool):
    fetched_df = fetch_blocks(spark, pool, "consensus", 2, 7)
    assert fetched_df.rdd.getNumPartitions() == pool.concurrency
    assert_blocks(spark, fetched_df, BLOCKS[2:8])
    assert fetch_blocks(spark, pool, "consensus", 5, 4).isEmpty()


def test_fetch_resumes_and_feeds_backfill(pool, store):
    assert fetch.fetch_new_blocks(pool, store, "consensus", depth=4) == HeightRange(
        1, 5
    )
    assert fetch.fetch_new_blocks(pool, store, "consensus") == HeightRange(6, 9)
    assert fetch.fetch_new_blocks(pool, store, "consensus").is_empty
    backfill.backfill_block_times(fetch.read_fetched_blocks(store), store, "consensus")
    assert collect_sorted_values(store.read_block_times(), "block_number") == list(
        range(2, 10)
    )


def test_retries_with_exponential_backoff_then_raises(tmp_path, monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    with pytest.raises(OSError):
        NodePool([UrlNode((tmp_path / "absent").as_uri())], attempts=5).tip("consensus")
    assert len(delays) == 4
    assert all(
        max_delay / 2 <= delay <= max_delay
        for delay, max_delay in zip(delays, [2, 4, 8, 8])
    )


def make_fake_node(heights, cuts=(), is_up=True):
    """Return a fake node serving ``heights``. Each entry in ``cuts`` truncates one response just before that height."""
    documents, cuts = {height: json.dumps(block(height)) for height in heights}, list(
        cuts
    )

    def tip(chain):
        if not is_up:
            raise ConnectionRefusedError
        return max(documents)

    def blocks(chain, first, last):
        assert last <= max(documents)
        if cutoffs_in_range := [cutoff for cutoff in cuts if first <= cutoff <= last]:
            last = cuts.pop(cuts.index(cutoffs_in_range[0])) - 1
        return NodeResponse(
            last,
            {
                height: documents[height]
                for height in documents
                if first <= height <= last
            },
        )

    return SimpleNamespace(tip=tip, blocks=blocks)


def fetch_and_collect(store, *nodes, **bounds) -> tuple[list[int], list[tuple]]:
    fetch.fetch_new_blocks(
        NodePool(nodes, concurrency=2, page_size=10, first_delay_s=0),
        store,
        "consensus",
        **bounds,
    )
    unavailable_ranges = sorted(
        collect_rows(fetch.read_unavailable(store, "consensus"))
    )
    return (
        collect_sorted_values(fetch.read_fetched_blocks(store), "block_number"),
        unavailable_ranges,
    )


def test_fetches_all_blocks_despite_lagging_node(store):
    assert fetch_and_collect(
        store, make_fake_node(range(41)), make_fake_node(range(101))
    ) == (list(range(1, 101)), [])


def test_fetch_continues_after_truncated_and_empty_responses(store):
    assert fetch_and_collect(
        store, make_fake_node(range(30), cuts=[5, 10, 10, 11, 29])
    ) == (list(range(1, 30)), [])


def test_unavailable_heights_are_tracked_until_fetched(store):
    nodes = make_fake_node([1, 2, 8]), make_fake_node([3, 7, 8])
    assert fetch_and_collect(store, *nodes) == ([1, 2, 3, 7, 8], [(4, 6, "lacking")])
    assert fetch_and_collect(store, make_fake_node([5]), start=5, end=5)[1] == [
        (4, 4, "lacking"),
        (6, 6, "lacking"),
    ]


def test_missing_heights_are_retried_if_node_was_unreachable(store):
    node_with_gaps = make_fake_node([1, 4])
    assert fetch_and_collect(
        store, node_with_gaps, make_fake_node([2], is_up=False)
    ) == ([1, 4], [(2, 3, "unanswered")])
    assert fetch_and_collect(store, node_with_gaps, make_fake_node([2])) == (
        [1, 2, 4],
        [(3, 3, "lacking")],
    )


def test_page_raises_when_no_response_covers_height():
    with pytest.raises(OSError, match="height 3"):
        NodePool([make_fake_node(range(9), cuts=[3] * 99)], first_delay_s=0).page(
            "consensus", 1, 8, [8]
        )
