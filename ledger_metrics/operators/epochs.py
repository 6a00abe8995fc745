"""Epoch completions and offline events, extracted from the decoded blocks of the consensus chain."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    inline,
    inline_outer,
    lit,
    struct,
    try_divide,
    when,
)

from ledger_metrics import schemas
from ledger_metrics.functions import payloads
from ledger_metrics.functions.numbers import round_to_hundredths
from ledger_metrics.operators.blocks import with_time_columns
from ledger_metrics.operators.ordered import RunningSum, lag, with_running_aggregates

UNKNOWN_EPOCH = 0
OFFLINE_EVENT_NUMERIC_FIELDS = (
    "operator_id",
    "domain_id",
    "submitted_bundles",
    "expected_bundles",
    "min_required_bundles",
)


def epoch_transition_blocks(blocks: DataFrame) -> DataFrame:
    """Filter to blocks that complete an epoch of any domain."""
    return blocks.filter(payloads.has_event(payloads.EPOCH_EVENT))


def completion_events(blocks: DataFrame) -> DataFrame:
    """Return one row per parseable completion: ``block_number``, ``event_index``, ``domain_id``, ``epoch_index``."""
    return (
        epoch_transition_blocks(blocks)
        .select("block_number", inline(payloads.completions()))
        .distinct()
    )


def epoch_completions(blocks: DataFrame) -> DataFrame:
    """Return completions with the epoch length as ``epoch_blocks``; null unless epoch indexes are consecutive."""
    completions = with_running_aggregates(
        completion_events(blocks),
        ["domain_id"],
        ["block_number", "event_index"],
        last_epoch=lag("epoch_index"),
        last_block=lag("block_number"),
    )
    is_consecutive = col("last_epoch") == col("epoch_index") - 1
    epoch_length = when(is_consecutive, col("block_number") - col("last_block"))
    return completions.withColumn("epoch_blocks", epoch_length).drop(
        "last_epoch", "last_block"
    )


def _transition_counts(blocks: DataFrame) -> DataFrame:
    counts = epoch_transition_blocks(blocks).select(
        "block_number",
        payloads.event_count(payloads.EPOCH_EVENT).alias("epoch_transitions"),
        payloads.event_count(payloads.OFFLINE_EVENT).alias("offline_events"),
    )
    return counts.distinct()


def epoch_transition_log(blocks: DataFrame) -> DataFrame:
    """Count completions and offline events per transition block, with running totals. Includes malformed events."""
    return with_running_aggregates(
        _transition_counts(blocks),
        [],
        ["block_number"],
        total_epochs=RunningSum("epoch_transitions"),
        total_offline=RunningSum("offline_events"),
    )


def ingest_counts(blocks: DataFrame) -> DataFrame:
    """Return one row counting transition blocks and their completions and offline events, including malformed ones."""
    totals = _transition_counts(blocks).agg(
        count("*").alias("transition_blocks"),
        F.sum("epoch_transitions").alias("epoch_transitions"),
        F.sum("offline_events").alias("offline_events"),
    )
    return totals.fillna(0)


def _has_epoch_or_offline_event() -> Column:
    return payloads.has_event(payloads.EPOCH_EVENT) | payloads.has_event(
        payloads.OFFLINE_EVENT
    )


def _fact_columns() -> list[Column]:
    return [
        col("block_number"),
        col("hash").alias("block_hash"),
        payloads.block_timestamp().alias("timestamp_ms"),
        payloads.completions().alias("completions"),
        payloads.offline_flags().alias("flags"),
    ]


def epoch_facts(blocks: DataFrame) -> DataFrame:
    """Return the distinct blocks that have an epoch or offline event, with decoded ``completions`` and ``flags``."""
    return (
        blocks.filter(_has_epoch_or_offline_event()).select(_fact_columns()).distinct()
    )


def epoch_facts_struct() -> Column:
    """Return a block's ``epoch_facts`` row as a struct (null if none), for jobs that also extract other columns."""
    return when(_has_epoch_or_offline_event(), struct(_fact_columns()))


def attach_epoch(events: DataFrame) -> DataFrame:
    """Add the ``epoch_index`` of the block's first completion for the event's domain, or null if there is none."""
    domain_completions = F.filter(
        "completions", lambda completion: completion["domain_id"] == col("domain_id")
    )
    return events.withColumn("epoch_index", get(domain_completions, 0)["epoch_index"])


def offline_events(facts: DataFrame) -> DataFrame:
    """Explode ``epoch_facts`` into one row per offline event, with a ``reason`` if it fails a validation check."""
    # A plain ``inline`` would make the planner add a size filter that decodes every block twice more.
    events = facts.select("*", inline_outer("flags")).dropna(subset="event_index")
    is_malformed = reduce(
        operator.or_, (col(name).isNull() for name in OFFLINE_EVENT_NUMERIC_FIELDS)
    )
    reason = (
        when(is_malformed, "unreadable")
        .when(array_size("completions") == 0, "no_epoch")
        .when(col("timestamp_ms").isNull(), "no_time")
        .when(col("epoch_index").isNull(), "other_domain")
    )
    return (
        attach_epoch(events).withColumn("reason", reason).drop("completions", "flags")
    )


def is_storable() -> Column:
    """Return a predicate for events that are valid or only lack a completion for their own domain."""
    return col("reason").isNull() | (col("reason") == "other_domain")


def shortfall(events: DataFrame) -> DataFrame:
    """Add ``shortfall`` (required minus submitted bundles) and its percentage of expected bundles (0 if none)."""
    missing_bundles = col("min_required_bundles") - col("submitted_bundles")
    percent = coalesce(
        try_divide(missing_bundles, col("expected_bundles")) * 100, lit(0.0)
    )
    return events.withColumns(
        {"shortfall": missing_bundles, "shortfall_pct": round_to_hundredths(percent)}
    )


def storable_rows(events: DataFrame) -> DataFrame:
    """Return the storable ``offline_events``, projected to the offline-events schema plus ``event_index``."""
    storable_events = events.filter(is_storable()).fillna(
        {"epoch_index": UNKNOWN_EPOCH}
    )
    return with_time_columns(shortfall(storable_events)).select(
        *schemas.OFFLINE_EVENTS.names, "event_index"
    )


def offline_event_rows(facts: DataFrame) -> DataFrame:
    return storable_rows(offline_events(facts))


def offline_event_exceptions(blocks: DataFrame) -> DataFrame:
    """Return the events that the backfill drops or stores without an epoch, each with its ``reason``."""
    events = offline_events(epoch_facts(blocks)).dropna(subset="reason")
    return events.select("block_number", "event_index", "operator_id", "reason")
