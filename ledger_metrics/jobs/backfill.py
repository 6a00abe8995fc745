"""Backfill block times and offline events from decoded blocks.

Run metrics are collected with ``Observation`` during the write, so they need no extra scan. They are observed after
the final shuffle, where Spark counts each task once even if it is retried.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ledger_metrics import schemas
from ledger_metrics.functions import payloads, utc
from ledger_metrics.jobs.journal import Journal
from ledger_metrics.operators import blocks, epochs, ranges
from ledger_metrics.operators.blocks import BLOCK_KEY, DELTA, filter_chain
from ledger_metrics.operators.ordered import BUCKET_BITS
from ledger_metrics.operators.ranges import FIRST_HEIGHT, NO_HEIGHTS, HeightRange
from ledger_metrics.session import cached, run_concurrently
from ledger_metrics.settings import Settings, check_integer, check_integer_at_least
from ledger_metrics.sources.store import RESOLVED_LINKS, Store

logger = logging.getLogger(__name__)

ISSUES_TABLE = "backfill_issues"
ISSUE_TYPES = ("no_time", "gap", "parent_mismatch", "unresolved_link")
ISSUES_SCHEMA = schemas.struct(
    chain=schemas.TEXT, block_number=schemas.LONG, hash=schemas.TEXT, issue=schemas.TEXT
)

# Long ranges are processed in batches to limit the cache size and the work repeated after an interruption.
LEG_HEIGHTS_PER_CORE = 1 << 23

# Approximate maximum number of heights that one task compares, caches and writes, regardless of batch size.
HEIGHTS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class RangeRequest:
    """The requested backfill range. Unset fields are derived from the settings or the data.

    Attributes:
        start: First height. By default the job resumes where its dataset ends, or where an interrupted run began.
        end: Last height. Defaults to the confirmed tip, but an explicit value is not capped at it.
        start_time_ms: Alternative to ``start``: begin at the lowest height at or after this timestamp.
        count: Alternative to ``end``: process at most this many heights, capped at the confirmed tip.
        depth: Confirmation depth. Overrides the chain's setting.
    """

    start: int | None = None
    end: int | None = None
    start_time_ms: int | None = None
    count: int | None = None
    depth: int | None = None

    def __post_init__(self) -> None:
        check_integer(start_time_ms=self.start_time_ms)
        check_integer_at_least(start=self.start, end=self.end, depth=self.depth)
        check_integer_at_least(1, count=self.count)
        if self.start is not None and self.start_time_ms is not None:
            raise ValueError("give a start height or a start time, not both")
        if self.end is not None and self.count is not None:
            raise ValueError("give an end height or a count, not both")


FULL_HISTORY = RangeRequest(start=FIRST_HEIGHT)


@dataclass(frozen=True)
class BlockTimesRun:
    """Metrics for one chain's block-time backfill. ``rows`` includes previously stored rows in the range."""

    heights: HeightRange
    rows: int = 0
    no_time: int = 0
    gap: int = 0
    parent_mismatch: int = 0
    unresolved_link: int = 0


@dataclass(frozen=True)
class OfflineRun:
    """Metrics for an offline-event backfill. ``offline_events`` includes previously stored events in the range."""

    heights: HeightRange
    epoch_completions: int = 0
    offline_events: int = 0
    unreadable_events: int = 0


def _first_non_null(*choices: int | None) -> int | None:
    return next((choice for choice in choices if choice is not None), None)


def _get_max_height(rows: DataFrame) -> int | None:
    return rows.agg(F.max("block_number")).first()[0]


def _chain_journal(store: Store, chain: str) -> Journal:
    return Journal(store, f"block_times/{chain}")


def _offline_journal(store: Store) -> Journal:
    return Journal(store, "offline_events")


def _resolve_start_height(
    request: RangeRequest, chain_blocks: DataFrame, tip: int, settings: Settings
) -> int | None:
    if request.start_time_ms is None:
        return _first_non_null(request.start, settings.start)
    blocks_since_start = chain_blocks.filter(
        payloads.block_timestamp() >= request.start_time_ms
    )
    return _first_non_null(
        blocks_since_start.agg(F.min("block_number")).first()[0], tip + 1
    )


def _resolve_height_range(
    request: RangeRequest, start: int, confirmed_tip: int, settings: Settings
) -> HeightRange:
    if request.count is not None:
        return HeightRange(start, min(start + request.count - 1, confirmed_tip))
    return HeightRange(start, _first_non_null(request.end, settings.end, confirmed_tip))


def plan_block_times(
    raw_blocks: DataFrame, store: Store, chain: str, request: RangeRequest
) -> HeightRange:
    """Return the heights to scan. The first yields no row, so a resumed range starts at the highest stored height."""
    settings = store.settings
    chain_blocks = filter_chain(raw_blocks, chain)
    depth = _first_non_null(request.depth, settings.depth(chain))
    tip = _get_max_height(chain_blocks)
    if tip is None:
        return NO_HEIGHTS
    start = _resolve_start_height(request, chain_blocks, tip, settings)
    if start is None:
        resume_height = _chain_journal(store, chain).resume_from(
            store.height_index(chain).extent()[1]
        )
        start = _first_non_null(
            resume_height, ranges.fresh_start(tip - depth, settings)
        )
    return _resolve_height_range(request, start, tip - depth, settings)


def plan_offline_events(
    raw_blocks: DataFrame, store: Store, request: RangeRequest
) -> HeightRange:
    """Return the heights to scan. A resumed range starts after the last block that has a stored event."""
    settings = store.settings
    consensus = filter_chain(raw_blocks, settings.consensus_chain)
    tip = _get_max_height(consensus)
    if tip is None:
        return NO_HEIGHTS
    start = _resolve_start_height(request, consensus, tip, settings)
    if start is None:
        next_height = store.offline_height_index().resume_point().first()[0]
        start = _first_non_null(
            _offline_journal(store).resume_from(next_height), FIRST_HEIGHT
        )
    return _resolve_height_range(
        request,
        start,
        tip - _first_non_null(request.depth, settings.consensus_depth),
        settings,
    )


def _task_count(heights: HeightRange, store: Store) -> int:
    """Scale the task count with the range. Height buckets stay the same size, as the blocks may be skewed."""
    span = heights.end - heights.start
    cores = store.spark.sparkContext.defaultParallelism
    return min((span >> BUCKET_BITS) + 1, max(2 * cores, span // HEIGHTS_PER_TASK + 1))


def _append_missing(
    rows: DataFrame, store: Store, chain: str, heights: HeightRange
) -> None:
    """Append rows not yet stored. They arrive clustered by height, so they need rebalancing only after a join."""
    stored = store.stored_blocks(chain, heights.start + 1, heights.end)
    if stored.isEmpty():
        store.append_chain(rows, chain, rebalance=False)
    else:
        missing = rows.join(
            stored.select("block_number").distinct(), "block_number", "left_anti"
        )
        store.append_chain(missing, chain)


def read_issues(store: Store, chain: str) -> DataFrame:
    """Return the blocks skipped by any backfill of the chain, and stored blocks whose link is still unresolved."""
    issues = store.table(f"{ISSUES_TABLE}/{chain}").read(ISSUES_SCHEMA)
    resolved = store.resolved_links.read(RESOLVED_LINKS).withColumn(
        "issue", lit("unresolved_link")
    )
    return issues.join(resolved, ["block_number", "issue"], "left_anti").select(
        ISSUES_SCHEMA.names
    )


def _summarize_issues(deltas: DataFrame, observation: Observation) -> DataFrame:
    """Observe run metrics and return blocks with issues. Other blocks reduce to one row per task before the shuffle."""
    has_issue = col("issue").isNotNull()
    groups = deltas.groupBy(
        *(when(has_issue, col(name)).alias(name) for name in ISSUES_SCHEMA.names)
    )
    row_count = coalesce(F.sum("rows"), lit(0)).alias("rows")
    issue_counts = (
        count_if(col("issue") == issue).alias(issue) for issue in ISSUE_TYPES
    )
    return (
        groups.agg(F.count(DELTA).alias("rows"))
        .observe(observation, row_count, *issue_counts)
        .filter(has_issue)
        .drop("rows")
    )


def _backfill_range(
    raw_blocks: DataFrame, store: Store, chain: str, heights: HeightRange
) -> dict[str, int]:
    facts = blocks.block_facts(
        filter_chain(raw_blocks, chain).filter(heights.covers()), store.settings
    )
    is_unresolved = (
        lit(chain == store.settings.domain_chain) & col("consensus_block_hash").isNull()
    )
    in_output_range = col("block_number").between(heights.start + 1, heights.end)
    deltas = (
        blocks.block_deltas(facts.distinct(), tasks=_task_count(heights, store))
        .filter(in_output_range)
        .withColumn(
            "issue", coalesce("skip_reason", when(is_unresolved, "unresolved_link"))
        )
    )
    observation = Observation()
    with cached(deltas):
        issues = (
            read_issues(store, chain)
            .filter(~in_output_range)
            .unionByName(_summarize_issues(deltas, observation))
        )
        run_concurrently(
            store.spark,
            [
                partial(
                    _append_missing,
                    blocks.block_time_rows(deltas),
                    store,
                    chain,
                    heights,
                ),
                partial(store.table(f"{ISSUES_TABLE}/{chain}").replace, issues),
            ],
        )
    return observation.get


def backfill_block_times(
    raw_blocks: DataFrame,
    store: Store,
    chain: str,
    request: RangeRequest = RangeRequest(),
) -> BlockTimesRun:
    """Append a chain's block times to the store, skipping rows that already exist.

    Skipped blocks and unresolved links are recorded in the table ``backfill_issues/<chain>``, where a run
    replaces only the entries in its own range.
    """
    heights = plan_block_times(raw_blocks, store, chain, request)
    if heights.start >= heights.end:
        logger.info("%s: nothing to backfill", chain)
        return BlockTimesRun(heights)

    counts = Counter()
    batch_size = LEG_HEIGHTS_PER_CORE * store.spark.sparkContext.defaultParallelism
    with _chain_journal(store, chain).covering(heights) as record_progress:
        for start in range(heights.start, heights.end, batch_size):
            batch = HeightRange(start, min(start + batch_size, heights.end))
            counts.update(_backfill_range(raw_blocks, store, chain, batch))
            record_progress(batch.end)
    run = BlockTimesRun(heights, **counts)
    logger.info("%s: %s", chain, run)
    return run


def backfill_chains(
    raw_blocks: DataFrame,
    store: Store,
    request: RangeRequest | Mapping[str, RangeRequest] = RangeRequest(),
) -> dict[str, BlockTimesRun]:
    """Backfill both chains concurrently, or only the listed chains if ``request`` maps chains to ranges."""
    requests = (
        request
        if isinstance(request, Mapping)
        else dict.fromkeys(store.settings.chains, request)
    )
    jobs = [
        partial(backfill_block_times, raw_blocks, store, *chain_request)
        for chain_request in requests.items()
    ]
    return dict(zip(requests, run_concurrently(store.spark, jobs)))


def _append_missing_events(
    facts: DataFrame, store: Store, heights: HeightRange
) -> dict[str, int]:
    """Append missing events in one Spark action. A stored event with a null index matches all events in its block."""
    wildcard_index = lit(-1).cast("long")
    block_observation = Observation()
    event_observation = Observation()
    stored_by_block = store.stored_events(heights.start, heights.end).groupBy(
        "block_number"
    )
    stored_indexes = stored_by_block.agg(
        collect_set(coalesce("event_index", wildcard_index)).alias("stored")
    )
    joined = facts.join(stored_indexes, "block_number", "left")
    completions = coalesce(F.sum(array_size("completions")), lit(0)).alias(
        "epoch_completions"
    )
    by_day = (
        joined.withColumn("day", utc.day())
        .hint("rebalance", "day")
        .observe(block_observation, completions)
    )
    events = epochs.offline_events(by_day).observe(
        event_observation,
        count_if(epochs.is_storable()).alias("offline_events"),
        count_if(col("reason") == "unreadable").alias("unreadable_events"),
    )
    is_missing = isnull("stored") | ~arrays_overlap(
        "stored", array("event_index", wildcard_index)
    )
    store.append_offline_events(
        epochs.storable_rows(events.filter(is_missing)), rebalance=False
    )
    return block_observation.get | event_observation.get


def backfill_offline_events(
    raw_blocks: DataFrame, store: Store, request: RangeRequest = RangeRequest()
) -> OfflineRun:
    """Append the consensus chain's offline events to the store, skipping events that already exist."""
    heights = plan_offline_events(raw_blocks, store, request)
    if heights.is_empty:
        logger.info("offline events: nothing to backfill")
        return OfflineRun(heights)

    consensus = filter_chain(raw_blocks, store.settings.consensus_chain).filter(
        heights.covers()
    )
    with _offline_journal(store).covering(heights):
        run = OfflineRun(
            heights,
            **_append_missing_events(epochs.epoch_facts(consensus), store, heights),
        )
    logger.info("offline events: %s", run)
    return run


def run_counts(
    spark: SparkSession, runs: Mapping[str, BlockTimesRun | OfflineRun]
) -> DataFrame:
    """Return the metrics of the named runs as a DataFrame of ``job``, ``measure`` and ``total``."""
    counts = [
        (job, *metric)
        for job, run in runs.items()
        for metric in asdict(run).items()
        if metric[0] != "heights"
    ]
    return spark.createDataFrame(counts, "job string, measure string, total long")


def build_range_plan(
    raw_blocks: DataFrame,
    block_times: DataFrame,
    offline_events: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row for each of the three backfills, with its bounds and its pending and unconfirmed block counts."""
    is_configured_chain = col("chain").isin(*settings.chains)
    tips, resume_points, offline_resume_point = run_concurrently(
        raw_blocks.sparkSession,
        [
            lambda: dict(ranges.tips(raw_blocks.filter(is_configured_chain)).collect()),
            lambda: dict(
                ranges.resume_point(block_times.filter(is_configured_chain)).collect()
            ),
            lambda: ranges.resume_point(offline_events).first()[0],
        ],
    )

    def build_job_plan(
        job: str, chain: str, resume_from: int | None, fresh_start: int | None = None
    ) -> Column:
        tip = confirmed_tip = tips.get(chain)
        if tip is not None:
            confirmed_tip = tip - settings.depth(chain)
            fresh_start = _first_non_null(
                fresh_start, ranges.fresh_start(confirmed_tip, settings)
            )
        bounds = {
            "tip": tip,
            "confirmed_tip": confirmed_tip,
            "resume_from": resume_from,
            "fresh_start": fresh_start,
        }
        height = when(col("chain") == chain, col("block_number"))
        return struct(
            lit(job).alias("job"),
            *(lit(value).cast("long").alias(name) for name, value in bounds.items()),
            count_if(
                height.between(_first_non_null(resume_from, fresh_start), confirmed_tip)
            ).alias("pending_blocks"),
            count_if(height > confirmed_tip).alias("unconfirmed_blocks"),
        )

    jobs = [
        build_job_plan(chain, chain, resume_points.get(chain))
        for chain in settings.chains
    ]
    jobs.append(
        build_job_plan(
            "offline", settings.consensus_chain, offline_resume_point, FIRST_HEIGHT
        )
    )
    heights = raw_blocks.select(*BLOCK_KEY).distinct()
    return heights.agg(array(*jobs).alias("jobs")).select(inline("jobs"))
