"""Cross-chain metrics that explain why the domain chain is slower than the consensus chain.

A domain block is derived only from a consensus block that contains one of the domain's bundles, and stores
that block's hash as its *link*. If a fraction ``p`` of the consensus blocks is linked, the expected domain block
time is the consensus block time divided by ``p``. The operators take the two chains' block-time rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    isnull,
    lit,
    log,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
)

from ledger_metrics.functions import utc
from ledger_metrics.functions.numbers import correlation
from ledger_metrics.operators.blocks import DELTA, deduplicate_block_times
from ledger_metrics.operators.bundles import domain_heads
from ledger_metrics.operators.distribution import exact_summary
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.operators.ordered import (
    LastNonNull,
    asof_max,
    with_running_aggregates,
    with_trailing_window,
)
from ledger_metrics.session import run_concurrently
from ledger_metrics.sources.files import materialize

LINK_KEY = "consensus_block_hash"


def _filter_linked(domain: DataFrame) -> DataFrame:
    return domain.filter(col(LINK_KEY).isNotNull())


def _mark_connected(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Add ``connected``: whether any domain block links to the consensus block's hash."""
    links = (
        _filter_linked(domain)
        .select(col(LINK_KEY).alias("hash"))
        .distinct()
        .withColumn("connected", lit(True))
    )
    return lookup(consensus, links, ["hash"]).fillna({"connected": False})


def _lowest_heights(consensus: DataFrame, output_col: str) -> DataFrame:
    return consensus.groupBy(col("hash").alias(LINK_KEY)).agg(
        F.min("block_number").alias(output_col)
    )


def _with_source_heights(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Deduplicate domain blocks and add ``source``: the lowest consensus height whose hash matches the link."""
    sources = _lowest_heights(deduplicate_block_times(consensus), "source")
    return lookup(
        deduplicate_block_times(domain),
        sources,
        [LINK_KEY],
        spread_nulls_by="block_number",
    )


def _link_totals(consensus: DataFrame, domain: DataFrame) -> Column:
    """Return a scalar subquery with a struct of totals over the links and their matching consensus rows.

    Both chains are unioned and aggregated by hash in one step, so duplicate rows and shared links are
    combined map-side before the only shuffle.
    """
    union_df = consensus.select(
        "hash", "block_number", "timestamp_ms", DELTA
    ).unionByName(
        _filter_linked(domain).select(
            col(LINK_KEY).alias("hash"), col(DELTA).alias("domain_delta")
        ),
        allowMissingColumns=True,
    )
    # Output name -> (per-hash aggregate, function that merges the results across hashes).
    agg_specs = {
        "min_bn": (F.min("block_number"), F.min),
        "max_bn": (F.max("block_number"), F.max),
        "first_ms": (F.min("timestamp_ms"), F.min),
        "last_ms": (F.max("timestamp_ms"), F.max),
        "connected_rows": (count(DELTA), F.sum),
        "connected_ms": (F.sum(DELTA), F.sum),
        "domain_rows": (count("domain_delta"), F.sum),
        "domain_ms": (F.sum("domain_delta"), F.sum),
    }
    hash_totals = union_df.groupBy("hash").agg(
        *(agg_expr.alias(name) for name, (agg_expr, _) in agg_specs.items())
    )
    final_aggs = (
        merge_fn(name).alias(name) for name, (_, merge_fn) in agg_specs.items()
    )
    links = hash_totals.filter(col("domain_rows") > 0)
    return links.agg(struct(count("*").alias("links"), *final_aggs)).scalar()


def distinct_links(domain: DataFrame) -> DataFrame:
    """Return each link with the distinct count and the minimum of the domain heights that reference it."""
    return (
        _filter_linked(domain)
        .groupBy(LINK_KEY)
        .agg(
            count_distinct("block_number").alias("domain_blocks"),
            F.min("block_number").alias("first_domain_block"),
        )
    )


def with_consensus_heights(links: DataFrame, consensus: DataFrame) -> DataFrame:
    return links.join(_lowest_heights(consensus, "consensus_block"), LINK_KEY, "left")


def linked_hashes(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Return ``distinct_links`` with each link's consensus height, or null if that block is not stored."""
    return with_consensus_heights(distinct_links(domain), consensus)


def linked_span(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Return one row with the height and time ranges of linked consensus blocks, and the domain height range."""
    domain_range = domain.agg(
        F.min("block_number").alias("min_domain_bn"),
        F.max("block_number").alias("max_domain_bn"),
    )
    return domain_range.withColumn("linked", _link_totals(consensus, domain)).select(
        "linked.min_bn",
        "linked.max_bn",
        utc.format_iso_timestamp("linked.first_ms").alias("first_utc"),
        utc.format_iso_timestamp("linked.last_ms").alias("last_utc"),
        "min_domain_bn",
        "max_domain_bn",
    )


def domain_gap(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Return one row comparing the observed domain block time with that implied by ``p`` over the linked span.

    ``p`` is the number of distinct links, matched or not, divided by the stored consensus rows in the span,
    so it can exceed 1. All connected rows are in the span, so unconnected totals are derived by subtraction.
    """
    link_totals = _link_totals(consensus, domain)
    span_totals = consensus.filter(
        col("block_number").between(link_totals["min_bn"], link_totals["max_bn"])
    ).agg(count("*").alias("span_blocks"), F.sum(DELTA).alias("span_ms"))
    avg_consensus = try_divide("span_ms", "span_blocks")
    p = try_divide("linked.links", "span_blocks")
    unconnected_ms = col("span_ms") - col("linked.connected_ms")
    unconnected_rows = col("span_blocks") - col("linked.connected_rows")
    return span_totals.withColumn("linked", link_totals).select(
        "linked.min_bn",
        "linked.max_bn",
        "span_blocks",
        avg_consensus.alias("avg_consensus_ms"),
        try_divide(unconnected_ms, unconnected_rows).alias("avg_unconnected_ms"),
        p.alias("p"),
        try_divide(avg_consensus, p).alias("implied_domain_ms"),
        try_divide("linked.domain_ms", "linked.domain_rows").alias("avg_domain_ms"),
    )


def implied_domain_time(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Return one row with the observed domain block time and that implied by bundle frequency. See ``domain_gap``."""
    return domain_gap(consensus, domain).select(
        "avg_consensus_ms", "p", "implied_domain_ms", "avg_domain_ms"
    )


def unconnected_mean(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Return one row with the mean block time of the consensus rows in the span that no domain block links to."""
    return domain_gap(consensus, domain).select(
        col("avg_unconnected_ms").alias("avg_ms")
    )


def hourly_by_connection(
    flagged_consensus: DataFrame, copies: str | None = None
) -> DataFrame:
    """Compute ``hourly_connected`` from consensus rows that already have the ``connected`` flag."""
    group = when(col("connected"), "connected").otherwise("not_connected")
    keyed_df = flagged_consensus.withColumns(
        {"grp": group, "hour": utc.period_start(utc.HOUR_MS)}
    )
    summary = exact_summary(keyed_df, ["grp", "hour"], DELTA, copies=copies)
    return summary.select(
        "grp", "hour", col("mean_ms").alias("avg_ms"), "p50_ms"
    ).orderBy("hour", "grp")


def hourly_connected(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Compute the hourly mean and exact median block time for linked and unlinked consensus rows."""
    return hourly_by_connection(_mark_connected(consensus, domain))


def cross_chain_latency(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Return one row of exact latency statistics from each consensus block to the domain blocks derived from it."""
    sources = deduplicate_block_times(consensus).select(
        col("hash").alias(LINK_KEY), col("timestamp_ms").alias("source_ms")
    )
    pairs = deduplicate_block_times(domain).join(sources, LINK_KEY)
    return exact_summary(
        pairs.withColumn("latency", col("timestamp_ms") - col("source_ms")),
        [],
        "latency",
    )


def _mean_block_times_by_period(
    consensus: DataFrame, domain: DataFrame, period: Column
) -> DataFrame:
    """Compute both chains' mean block times and the linked fraction ``p`` for each period with consensus blocks."""
    domain = deduplicate_block_times(domain)
    union_df = _mark_connected(deduplicate_block_times(consensus), domain).unionByName(
        domain, allowMissingColumns=True
    )
    is_domain = col("connected").isNull()
    period_stats = union_df.groupBy(period).agg(
        count("connected").alias("consensus_blocks"),
        avg(when(~is_domain, col(DELTA))).alias("avg_consensus_ms"),
        avg(col("connected").cast("int")).alias("p"),
        avg(when(is_domain, col(DELTA))).alias("avg_domain_ms"),
        avg(when(is_domain & col(LINK_KEY).isNotNull(), col(DELTA))).alias(
            "avg_linked_ms"
        ),
    )
    implied_ms = try_divide("avg_consensus_ms", "p")
    return period_stats.filter(col("consensus_blocks") > 0).withColumn(
        "implied_domain_ms", implied_ms
    )


def daily_implied_domain_time(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Compare the daily domain block time implied by ``p`` with the observed mean of linked domain blocks."""
    return _mean_block_times_by_period(
        consensus, domain, utc.day().alias("day")
    ).select(
        "day",
        "consensus_blocks",
        "avg_consensus_ms",
        "p",
        "implied_domain_ms",
        col("avg_linked_ms").alias("avg_domain_ms"),
    )


def fit_domain_time_model(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit of ``ln(observed) = intercept + slope * ln(implied)`` on hourly means.

    The model predicts intercept 0 and slope 1. The fit is null with fewer than three hours, or if
    either variable has zero variance.
    """
    hourly_stats = _mean_block_times_by_period(
        consensus, domain, utc.period(utc.HOUR_MS).alias("hour")
    )
    hourly_stats = hourly_stats.filter(
        (col("implied_domain_ms") > 0) & (col("avg_domain_ms") > 0)
    )
    x = log("implied_domain_ms")
    y = log("avg_domain_ms")
    r = correlation(x, y)
    can_fit = (count("*") >= 3) & r.isNotNull()
    return hourly_stats.agg(
        count("*").alias("hours"),
        when(can_fit, regr_intercept(y, x)).alias("intercept"),
        when(can_fit, regr_slope(y, x)).alias("slope"),
        when(can_fit, r * r).alias("r_squared"),
    )


def domain_skip_distribution(consensus: DataFrame, domain: DataFrame) -> DataFrame:
    """Compute the count, share and mean block time of domain blocks by number of ``skipped`` consensus blocks."""
    matched_blocks = _with_source_heights(consensus, domain).filter(
        col("source").isNotNull()
    )
    skips = with_trailing_window(
        matched_blocks.select("block_number", "source", DELTA),
        [],
        "block_number",
        1,
        lambda window: {
            "skipped": col("source")
            - F.max("source").over(window.rangeBetween(-1, -1))
            - 1
        },
    )
    counts = (
        skips.dropna(subset="skipped")
        .groupBy("skipped")
        .agg(count("*").alias("domain_blocks"), avg(DELTA).alias("avg_domain_ms"))
    )
    # The filter prevents column pruning, so the total and the counts reuse one shuffle.
    total = (
        counts.filter(col("avg_domain_ms").isNotNull())
        .agg(F.sum("domain_blocks"))
        .scalar()
    )
    share = col("domain_blocks") / total
    return counts.select(
        "skipped", "domain_blocks", share.alias("share"), "avg_domain_ms"
    )


def infer_links_from_bundles(
    consensus: DataFrame, domain: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Infer the source consensus height for each domain block without a link.

    ``bundles`` must contain only this domain's bundles. They give a cumulative count of domain blocks at each
    consensus height. The nearest preceding block with a known source, the *anchor*, aligns that count with the
    domain's heights. The inferred height is where the count has increased by the block's distance from the anchor.
    """
    blocks = _with_source_heights(consensus, domain).select(
        "block_number", "source", isnull(LINK_KEY).alias("is_open")
    )
    anchored_blocks = with_running_aggregates(
        materialize(blocks),
        [],
        ["block_number"],
        anchor_block=LastNonNull(when(col("source").isNotNull(), col("block_number"))),
        above_source=LastNonNull(col("source") + 1),
    )
    unlinked_blocks, heads = run_concurrently(
        domain.sparkSession,
        [
            partial(materialize, df)
            for df in (anchored_blocks.filter("is_open"), domain_heads(bundles))
        ],
    )

    base_heights = heads.select(
        col("block_number").alias("above_source"), col("domain_height").alias("base")
    )
    joined_df = asof_max(
        unlinked_blocks,
        base_heights,
        "above_source",
        "base",
        spread_nulls_by="block_number",
    )
    target = coalesce(col("base"), lit(0)) + col("block_number") - col("anchor_block")
    is_in_range = target <= heads.agg(F.max("domain_height")).scalar()
    targets = materialize(
        joined_df.select(
            "block_number", "anchor_block", when(is_in_range, target).alias("target")
        )
    )

    # A target is reached in the last consensus block whose starting count is still below it.
    start_count = col("domain_height") - col("blocks_made")
    start_counts = heads.select(
        start_count.alias("target"), col("block_number").alias("consensus_block")
    )
    return asof_max(
        targets,
        start_counts,
        "target",
        "consensus_block",
        spread_nulls_by="block_number",
    ).drop("target")


def inferred_link_updates(
    consensus: DataFrame, domain: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Build link updates for inferred links whose consensus block is stored. ``update_id`` is the domain height."""
    hashes = deduplicate_block_times(consensus).select(
        col("block_number").alias("consensus_block"), col("hash").alias(LINK_KEY)
    )
    return (
        infer_links_from_bundles(consensus, domain, bundles)
        .join(hashes, "consensus_block")
        .select(
            col("block_number").alias("update_id"),
            "block_number",
            LINK_KEY,
            current_timestamp().alias("resolved_at"),
        )
    )
