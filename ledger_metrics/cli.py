"""Command-line interface: ``python -m ledger_metrics <command> --help``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics import schemas, sql
from ledger_metrics.jobs import (
    backfill,
    dump,
    fetch,
    lookups,
    maintenance,
    reports,
    settle,
    upkeep,
)
from ledger_metrics.jobs.link_tables import link_tables
from ledger_metrics.operators import block_stats, cross_chain, quality
from ledger_metrics.plans.catalog import all_queries
from ledger_metrics.session import build_session
from ledger_metrics.sources.dumps import read_raw_blocks
from ledger_metrics.sources.files import empty_dataframe
from ledger_metrics.sources.node import NodePool, UrlNode
from ledger_metrics.sources.node_stream import Subscription
from ledger_metrics.sources.store import Store
from ledger_metrics.streaming import heads, monitors, nodes, progress, runner, windows

STREAMS = {
    "block-times": (
        partial(heads.stream_block_times, accounted=True),
        schemas.HEAD_FEED,
    ),
    "reorg-edges": (heads.stream_reorg_edges, schemas.HEAD_FEED),
    "latency": (heads.stream_cross_chain_latency, schemas.HEAD_FEED),
    "offline-events": (monitors.stream_offline_events, schemas.RAW_BLOCKS),
    "window-metrics": (monitors.stream_window_metrics, schemas.BLOCK_TIMES),
    "closed-windows": (windows.stream_closed_windows, schemas.BLOCK_TIMES),
    "operator-totals": (monitors.stream_operator_totals, schemas.OFFLINE_EVENTS),
    "equivocations": (monitors.stream_equivocations, schemas.BUNDLES),
}


def instant(text: str) -> int:
    """Parse a number or an ISO 8601 timestamp into Unix milliseconds. The time zone defaults to UTC."""
    if text.isdecimal():
        return int(text)
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return round(
        (parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)).timestamp()
        * 1000
    )


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


OPTIONS = {
    "--blocks": {
        "help": "folder of decoded blocks (default: those loaded or fetched into the data folder)"
    },
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "format of the blocks",
    },
    "--chain": {"help": "default: the consensus chain"},
    "--start": {"type": int, "help": "first height"},
    "--end": {"type": int, "help": "last height"},
    "--start-time": {"type": instant, "help": "instead of --start"},
    "--count": {"type": int, "help": "instead of --end"},
    "--depth": {"type": int, "help": "confirmation depth"},
    "--node": {
        "action": "append",
        "required": True,
        "help": "URL of a node; may be repeated",
    },
    "--domain-node": {
        "action": "append",
        "help": "URL of a node of the domain chain (default: those of --node)",
    },
    "--concurrency": {
        "type": int,
        "default": NodePool.concurrency,
        "help": "requests in flight",
    },
    "--input": {"required": True, "help": "folder to read"},
    "--output": {"required": True, "help": "folder to write"},
    "--exact": {"action": "store_true", "help": "exact percentiles"},
    "--after": {
        "type": instant,
        "required": True,
        "help": "start of the window, excluded",
    },
    "--until": {
        "type": instant,
        "required": True,
        "help": "end of the window, included",
    },
    "--brief": {
        "action": "store_true",
        "help": "the short briefing instead of the full analysis",
    },
    "--from-bundles": {
        "action": "store_true",
        "help": "the input holds bundles, from which links are inferred",
    },
    "--drain": {"action": "store_true", "help": "stop once caught up"},
    "--offline-events": {
        "action": "store_true",
        "help": "append the offline events of the same blocks too",
    },
    "--updates": {"help": "folder of links that were resolved later"},
    "--hourly": {
        "action": "store_true",
        "help": "hourly block times by connection instead of the links",
    },
    "hash": {"nargs": "+"},
    "job": {"choices": list(STREAMS)},
    "statement": {
        "help": "may use block_times, offline_operators and block_time_summary(start, end)"
    },
    "name": {"choices": sorted(all_queries()), "metavar": "name"},
}

RANGE_OPTIONS = ("--start", "--end", "--start-time", "--count", "--depth")

Command = Callable[[Store, Namespace], object]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _read_blocks(store: Store, args: Namespace) -> DataFrame:
    if args.blocks:
        return read_raw_blocks(store.spark, args.blocks, args.format)
    if (
        dump.read_loaded_blocks(store).isEmpty()
        and fetch.read_fetched_blocks(store).isEmpty()
    ):
        raise ValueError(
            f"{store.root} holds no blocks: load or fetch some, or name them with --blocks"
        )
    return dump.read_all_blocks(store)


def _chain(store: Store, args: Namespace) -> str:
    return args.chain or store.settings.consensus_chain


def _build_range_request(args: Namespace) -> backfill.RangeRequest:
    return backfill.RangeRequest(
        args.start, args.end, args.start_time, args.count, args.depth
    )


@command("fetch", "--node", "--concurrency", "--chain", "--start", "--end", "--depth")
def _fetch(store: Store, args: Namespace) -> object:
    """Fetch decoded blocks from nodes into the data folder."""
    pool = NodePool([UrlNode(url) for url in args.node], args.concurrency)
    return fetch.fetch_new_blocks(
        pool, store, _chain(store, args), args.start, args.end, args.depth
    )


@command("load", "--input", "--format")
def _load(store: Store, args: Namespace) -> object:
    """Load a block export and quarantine invalid records."""
    return dump.load_export(store, args.input, args.format).groupBy("chain").count()


@command("backfill", "--blocks", "--format", "--chain", *RANGE_OPTIONS)
def _backfill(store: Store, args: Namespace) -> object:
    """Append a chain's block times."""
    return backfill.backfill_block_times(
        _read_blocks(store, args),
        store,
        _chain(store, args),
        _build_range_request(args),
    )


@command("backfill-offline", "--blocks", "--format", *RANGE_OPTIONS)
def _backfill_offline(store: Store, args: Namespace) -> object:
    """Append offline-operator events."""
    return backfill.backfill_offline_events(
        _read_blocks(store, args), store, _build_range_request(args)
    )


@command("plan", "--blocks", "--format")
def _plan(store: Store, args: Namespace) -> object:
    """Show the range each backfill would process next."""
    existing_dfs = store.read_block_times(), store.read_offline_events()
    return backfill.build_range_plan(
        _read_blocks(store, args), *existing_dfs, store.settings
    )


@command("stream", "job", "--input", "--drain")
def _stream(store: Store, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, schema = STREAMS[args.job]
    with progress.monitoring(store):
        job(
            runner.read_feed(store.spark, args.input, schema), store, args.drain
        ).awaitTermination()


@command(
    "follow",
    "--node",
    "--domain-node",
    "--concurrency",
    "--start",
    "--depth",
    "--offline-events",
    "--drain",
)
def _follow(store: Store, args: Namespace) -> None:
    """Stream the block times of both chains directly from their nodes."""
    chain_urls = zip(store.settings.chains, (args.node, args.domain_node or args.node))
    pools = {
        chain: NodePool([UrlNode(url) for url in urls], args.concurrency)
        for chain, urls in chain_urls
    }
    with progress.monitoring(store):
        subscription = Subscription(pools, args.start or 0, args.depth or 0)
        nodes.stream_from_nodes(
            subscription, store, args.drain, args.offline_events
        ).awaitTermination()


@command("progress")
def _progress(store: Store, args: Namespace) -> object:
    """Summarize the heads processed by the block-time stream, and warn if its log and dataset do not match."""
    progress.audit_written_rows(store)
    return progress.summarize_heads(store)


@command("windows")
def _windows(store: Store, args: Namespace) -> object:
    """Correct the hours of the closed-windows stream from its late rows, and show them all."""
    windows.correct_windows(store)
    return windows.read_windows(store).orderBy("window_start", "chain", ascending=False)


@command("settle", "--input", "--blocks", "--format")
def _settle(store: Store, args: Namespace) -> object:
    """Append confirmed block times from the stream's data folder given by --input."""
    result_df = settle.settle_block_times(
        _read_blocks(store, args), Store(store.spark, args.input), store
    )
    return result_df.groupBy("chain", "status").count()


@command("inspect", "--chain", "--start", "--end", "--exact")
def _inspect(store: Store, args: Namespace) -> object:
    """Summarize a chain's block times between two heights."""
    chain = _chain(store, args)
    block_times_df = store.read_height_range(chain, args.start, args.end)
    return block_stats.block_time_summary(block_times_df, chain, exact=args.exact)


@command("index")
def _index(store: Store, args: Namespace) -> object:
    """Index the heights in each daily partition. Later writes keep the index up to date."""
    for index in (
        *map(store.height_index, store.stored_chains()),
        store.offline_height_index(),
    ):
        index.refresh()
    return store.resume_points()


@command("find", "hash")
def _find(store: Store, args: Namespace) -> object:
    """Look up stored blocks by hash."""
    return lookups.find_blocks(
        store.spark.createDataFrame(args.hash, schemas.TEXT), store
    )


@command("links", "--hourly")
def _links(store: Store, args: Namespace) -> object:
    """Join domain links to consensus blocks, using bucketed tables that are reused until the dataset changes."""
    tables = link_tables(store)
    return tables.hourly_connected() if args.hourly else tables.linked_hashes()


@command("report", "--after", "--until")
def _report(store: Store, args: Namespace) -> object:
    """Summarize each chain's block times over a time window."""
    return block_stats.time_window_report(
        store.read_block_times(), args.after, args.until
    )


@command("domain-gap")
def _domain_gap(store: Store, args: Namespace) -> object:
    """Analyze why the domain chain is slower than the consensus chain."""
    return cross_chain.domain_gap(*map(store.read_block_times, store.settings.chains))


@command("offline-report", "--output", "--brief")
def _offline_report(store: Store, args: Namespace) -> object:
    """Write the offline-operator reports."""
    selected_reports = (
        reports.SUMMARY_REPORTS if args.brief else reports.FULL_ANALYSIS_REPORTS
    )
    return reports.write_reports(
        store.read_offline_events(), Store(store.spark, args.output), selected_reports
    )


@command("validate")
def _validate(store: Store, args: Namespace) -> object:
    """Run data quality checks on the block times."""
    return quality.validate_block_times(store.read_block_times())


@command("check-export", "--input")
def _check_export(store: Store, args: Namespace) -> object:
    """List mismatches between a block explorer export and the stored block times."""
    return lookups.check_export(
        store.spark.read.schema(schemas.EXPLORER_BLOCKS).parquet(args.input), store
    )


@command("maintain", "--blocks", "--format", "--updates")
def _maintain(store: Store, args: Namespace) -> object:
    """Compact and backfill the block times, fill gaps and resolve links, with data quality checks after each step."""
    reader = store.spark.read.schema(schemas.LINK_UPDATES)
    updates_df = (
        reader.parquet(args.updates)
        if args.updates
        else empty_dataframe(store.spark, schemas.LINK_UPDATES)
    )
    return upkeep.maintain_block_times(_read_blocks(store, args), updates_df, store)


@command("repair", "--blocks", "--format")
def _repair(store: Store, args: Namespace) -> object:
    """Backfill missing heights in the block times from refetched blocks."""
    return (
        maintenance.repair_missing_heights(_read_blocks(store, args), store)
        .groupBy("chain")
        .count()
    )


@command("compact", "--output")
def _compact(store: Store, args: Namespace) -> object:
    """Compact both datasets into a new data folder, with no duplicates or rows in the wrong partition."""
    target_store = Store(store.spark, args.output)
    maintenance.compact_block_times(store.read_block_times(), target_store)
    return maintenance.compact_offline_events(store.read_offline_events(), target_store)


@command("reconcile", "--input", "--from-bundles")
def _reconcile(store: Store, args: Namespace) -> object:
    """Merge a folder of late-resolved links into the domain rows."""
    if args.from_bundles:
        bundles_df = store.spark.read.schema(schemas.BUNDLES).parquet(args.input)
        return (
            maintenance.reconcile_from_bundles(bundles_df, store)
            .groupBy("status")
            .count()
        )
    updates_df = store.spark.read.schema(schemas.LINK_UPDATES).parquet(args.input)
    domain_df = store.read_block_times(store.settings.domain_chain)
    return (
        maintenance.reconcile_links(domain_df, updates_df, store)
        .groupBy("status")
        .count()
    )


@command("sql", "statement")
def _sql(store: Store, args: Namespace) -> object:
    """Run a Spark SQL statement on the datasets."""
    sql.register(store)
    return store.spark.sql(args.statement)


@command("query", "name")
def _query(store: Store, args: Namespace) -> object:
    """Run a predefined query; the data folder must contain the input tables."""
    return all_queries()[args.name](store.spark, store.root)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the data folder")
    common.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    common.add_argument(
        "--save",
        help="write a resulting table to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--show", type=int, default=50, help="rows of a resulting table to show"
    )
    common.add_argument(
        "--log-level", choices=["DEBUG", "INFO", "WARN", "ERROR"], default="WARN"
    )
    parser = argparse.ArgumentParser(prog="ledger-metrics")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledger_metrics").setLevel(args.log_level)
    if spark is None:
        spark = build_session(
            conf={"spark.log.level": args.log_level, **dict(args.conf)}
        )
    try:
        result = args.run(Store(spark, args.data), args)
    except ValueError as error:
        parser.error(str(error))
    if not isinstance(result, DataFrame):
        print(result or "done")
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
