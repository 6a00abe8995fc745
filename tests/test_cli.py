"""End-to-end CLI tests, from decoded blocks to reports."""

import json

import pytest

from ledger_metrics import Store, schemas
from ledger_metrics.cli import instant, main
from ledger_metrics.jobs import backfill
from tests.builders import (
    T0,
    block,
    bundle_row,
    epoch_completed_event,
    operator_offline_event,
    head,
    link_log,
    wall_clock,
    write_parquet_file,
)
from tests.compare import collect_rows, collect_sorted_values


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*arguments) -> str:
        main([*map(str, arguments), "--data", str(tmp_path / "data")], spark)
        return capsys.readouterr().out

    return run_cli


def test_batch_pipeline_builds_reports_from_raw_blocks(spark, run, tmp_path):
    blocks_dir = tmp_path / "blocks"
    consensus_blocks = [
        block(
            height,
            events=[
                epoch_completed_event(0, height),
                operator_offline_event(3, 0, 1, 50, 28),
            ],
        )
        for height in range(1, 76)
    ]
    domain_blocks = [
        block(height, chain="domain", digest_logs=[link_log(f"c{height}")])
        for height in range(1, 6)
    ]
    write_parquet_file(
        blocks_dir / "part-0.parquet",
        schemas.RAW_BLOCKS,
        consensus_blocks + domain_blocks,
    )

    assert "rows=10" in run("backfill", "--blocks", blocks_dir)
    assert "rows=4" in run(
        "backfill", "--blocks", blocks_dir, "--chain", "domain", "--depth", 0
    )
    assert "offline_events=11" in run("backfill-offline", "--blocks", blocks_dir)
    assert "|consensus|75 |11 " in run("plan", "--blocks", blocks_dir)
    assert "|consensus|3 " in run("inspect", "--start", 3, "--end", 5)
    assert "|domain " in run(
        "report", "--after", "2024-01-01", "--until", "2024-01-02T00:00Z"
    )
    assert "|6000.0" in run("domain-gap")
    assert "|consensus|10 " in run("validate")
    assert "|7 " in run("sql", "SELECT row_count FROM block_time_summary(5, NULL)")
    assert "consensus" not in run("repair", "--blocks", blocks_dir)

    assert "|resumed   |consensus|10 " in run("maintain", "--blocks", blocks_dir)

    run("offline-report", "--output", tmp_path / "reports")
    assert collect_rows(
        Store(spark, tmp_path / "reports").table("offline_totals").read(),
        "total_events",
    ) == [(11,)]
    run("compact", "--output", tmp_path / "clean", "--save", tmp_path / "saved")
    assert (
        sum(
            collect_sorted_values(
                spark.read.parquet(str(tmp_path / "saved")), "rows_after"
            )
        )
        == 11
    )


def test_backfill_reads_loaded_and_fetched_blocks(run, tmp_path):
    write_parquet_file(
        tmp_path / "columns" / "part-0.parquet",
        schemas.RAW_BLOCKS,
        map(block, (1, 2, 3)),
    )
    (tmp_path / "lines.jsonl").write_text(
        "".join(json.dumps(block(height)) + "\n" for height in (3, 4, 5))
    )
    (tmp_path / "node" / "consensus").mkdir(parents=True)
    (tmp_path / "node" / "consensus" / "tip").write_text("6")
    response_lines = map(json.dumps, [block(5, hash="rival"), block(6)])
    (tmp_path / "node" / "consensus" / "5-6").write_text("\n".join(response_lines))

    run("load", "--input", tmp_path / "columns")
    assert "rows=2" in run("backfill", "--start", 1, "--depth", 0)
    run("load", "--input", tmp_path / "lines.jsonl", "--format", "json")
    assert "rows=4" in run(
        "backfill",
        "--start",
        1,
        "--depth",
        0,
        "--blocks",
        tmp_path / "data" / "raw_blocks",
    )
    run(
        "fetch",
        "--node",
        (tmp_path / "node").as_uri(),
        "--start",
        5,
        "--depth",
        0,
        "--concurrency",
        1,
    )
    assert "rows=5" in run("backfill", "--start", 1, "--depth", 0)
    assert "|consensus|5 " in run("inspect")


def test_source_without_data_files_is_rejected(run, tmp_path):
    (tmp_path / "empty").mkdir()
    commands = [
        ("backfill",),
        ("backfill", "--blocks", tmp_path / "empty"),
        ("load", "--input", tmp_path / "absent"),
    ]
    for arguments in (
        *commands,
        ("load", "--input", tmp_path / "empty", "--format", "json"),
    ):
        with pytest.raises(SystemExit, match="2"):
            run(*arguments)


def test_resolved_links_are_persisted_and_used_in_analyses(spark, run, tmp_path):
    domain_blocks = [
        block(n, chain="domain", digest_logs=[link_log("c2" if n == 2 else None)])
        for n in range(1, 6)
    ]
    write_parquet_file(
        tmp_path / "blocks" / "part-0.parquet",
        schemas.RAW_BLOCKS,
        [*map(block, range(1, 6)), *domain_blocks],
    )
    for arguments in ((), ("--chain", "domain", "--end", 3), ("--chain", "domain")):
        run("backfill", "--blocks", tmp_path / "blocks", "--depth", 0, *arguments)
    store = Store(spark, tmp_path / "data")
    assert collect_sorted_values(
        backfill.read_issues(store, "domain"), "block_number"
    ) == [3, 4, 5]

    for height in (3, 4):
        update = dict(
            zip(schemas.LINK_UPDATES.names, (1, height, f"C{height}", wall_clock(T0)))
        )
        write_parquet_file(
            tmp_path / f"updates-{height}.parquet", schemas.LINK_UPDATES, [update]
        )
        run("reconcile", "--input", tmp_path / f"updates-{height}.parquet")
    assert collect_sorted_values(
        store.table("unresolved_links").read(), "block_number"
    ) == [5]
    assert collect_sorted_values(
        backfill.read_issues(store, "domain"), "block_number"
    ) == [5]
    assert "|2     |4     |3 " in run("domain-gap")

    write_parquet_file(
        tmp_path / "bundles.parquet", schemas.BUNDLES, [bundle_row(5, 0, 1, 0)]
    )
    run("reconcile", "--input", tmp_path / "bundles.parquet", "--from-bundles")
    assert "[c2, c3, c4, c5]" in run(
        "sql", "SELECT sort_array(collect_list(consensus_block_hash)) FROM block_times"
    )


def test_stream_can_consume_output_of_another_stream(spark, run, tmp_path):
    write_parquet_file(
        tmp_path / "feed" / "part-0.parquet",
        schemas.HEAD_FEED,
        [head(n, n) for n in range(1, 4)],
    )
    store = Store(spark, tmp_path / "data")
    run("stream", "block-times", "--input", tmp_path / "feed", "--drain")
    assert "|consensus|3    |0            |2 " in run("progress")
    run("stream", "window-metrics", "--input", store.block_times_folder, "--drain")
    assert collect_rows(store.table("window_metrics").read(), "chain", "row_count") == [
        ("consensus", 2)
    ]


def test_blocks_streamed_from_nodes_feed_lookups_and_closed_windows(run, tmp_path):
    for chain in ("consensus", "domain"):
        node_blocks = [
            block(n, n * 3_600_000, chain, digest_logs=[link_log(f"c{n}")])
            for n in range(5)
        ]
        (tmp_path / chain / chain).mkdir(parents=True)
        (tmp_path / chain / chain / "tip").write_text("4")
        (tmp_path / chain / chain / "0-4").write_text(
            "\n".join(map(json.dumps, node_blocks))
        )
    write_parquet_file(
        tmp_path / "export.parquet",
        schemas.EXPLORER_BLOCKS,
        [{"chain": "domain", "block_number": 2}],
    )

    run(
        "follow",
        "--node",
        f"{tmp_path.as_uri()}/consensus",
        "--domain-node",
        f"{tmp_path.as_uri()}/domain",
        "--drain",
    )
    assert "|domain   |5 " in run("index")
    assert "|domain|3 " in run("find", "d3", "unknown")
    assert "|c4                  |1            |4                 |4 " in run("links")
    assert "|hash_and_time|" in run(
        "check-export", "--input", tmp_path / "export.parquet"
    )
    run(
        "stream",
        "closed-windows",
        "--input",
        tmp_path / "data" / "block_times",
        "--drain",
    )
    assert run("windows").count("|true ") == 2 * 3


def test_settle_finalizes_stream_output_into_separate_store(spark, run, tmp_path):
    write_parquet_file(
        tmp_path / "feed" / "part-0.parquet",
        schemas.HEAD_FEED,
        [head(1, 1), head(2, 2, hash="rival")],
    )
    write_parquet_file(
        tmp_path / "blocks.parquet", schemas.RAW_BLOCKS, map(block, (1, 2, 99))
    )
    main(
        [
            "stream",
            "block-times",
            "--input",
            f"{tmp_path}/feed",
            "--drain",
            "--data",
            f"{tmp_path}/live",
        ],
        spark,
    )
    output = run(
        "settle", "--input", tmp_path / "live", "--blocks", tmp_path / "blocks.parquet"
    )
    assert "|consensus|replaced|1 " in output


@pytest.mark.parametrize(
    "arguments",
    [
        ("inspect", "--start", "-1"),
        ("backfill", "--chain", "nowhere"),
        ("report", "--after", 9, "--until", 1),
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


def test_instant_parses_epoch_millis_and_iso_timestamps():
    assert (
        instant("1000")
        == instant("1970-01-01T00:00:01")
        == instant("1970-01-01T01:00:01+01:00")
        == 1000
    )
