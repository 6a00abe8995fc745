"""Extract fields from the ``extrinsics``, ``events`` and ``digest_logs`` arrays of a decoded block.

Expressions that run on every block avoid higher-order functions. This keeps them eligible for codegen
and lets the Parquet scan prune the event payloads, which account for most of a block's size.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    get_json_object,
    lit,
    lower,
    nullif,
    struct,
    transform,
    when,
)

from ledger_metrics.functions.numbers import parse_unsigned_integer

# Call and event names defined by the chain's runtime, as section.method.
TIME_CALL = "timestamp.set"
BUNDLE_EVENT = "domains.BundleStored"
EPOCH_EVENT = "domains.DomainEpochCompleted"
OFFLINE_EVENT = "domains.OperatorOffline"

# Kind and engine id ("RGTR") of the digest log that links a domain block to its consensus block.
LINK_LOG = {"kind": "PreRuntime", "engine_id": "0x52475452"}


def _parse_qualified_name(name: str) -> dict[str, str]:
    section, method = name.split(".")
    return {"section": section, "method": method}


def _build_match_keys(
    array_col: str, criteria: dict[str, str]
) -> tuple[Column, Column]:
    """Return an array of key structs, one per element, and a search key with the same schema."""
    keys = arrays_zip(*(col(f"{array_col}.{field}").alias(field) for field in criteria))
    return keys, struct(*(lit(value).alias(field) for field, value in criteria.items()))


def _get_first_match(array_col: str, criteria: dict[str, str], field: str) -> Column:
    position = array_position(*_build_match_keys(array_col, criteria))
    return get(col(f"{array_col}.{field}"), (position - 1).cast("int"))


def has_event(name: str) -> Column:
    """Check whether the block has an event with the given name. A null array is treated as empty."""
    return coalesce(
        array_contains(*_build_match_keys("events", _parse_qualified_name(name))),
        lit(False),
    )


def event_count(name: str) -> Column:
    """Count events with the given name, regardless of payload. A null array is treated as empty."""
    keys, search_key = _build_match_keys("events", _parse_qualified_name(name))
    match_count = array_size(col("events.method")) - array_size(
        array_remove(keys, search_key)
    )
    return coalesce(match_count, lit(0)).cast("long")


def block_timestamp() -> Column:
    """Parse the block time in Unix ms from the first ``timestamp.set`` call, falling back to the chain state."""
    call_ms = parse_unsigned_integer(
        get(_get_first_match("extrinsics", _parse_qualified_name(TIME_CALL), "args"), 0)
    )
    return coalesce(call_ms, col("state_timestamp_ms"))


def segment_header_flag(segment_event: str) -> Column:
    """Check whether a consensus block stored a segment header. The event name varies by network."""
    return has_event(segment_event)


def bundle_count() -> Column:
    """Count the bundles stored in a consensus block across all domains."""
    return event_count(BUNDLE_EVENT)


def consensus_link() -> Column:
    """Return the lowercase hash of the consensus block a domain block was derived from, or null if unknown."""
    return nullif(lower(_get_first_match("digest_logs", LINK_LOG, "data")), lit(""))


def _decode_events(
    name: str, extract_fields: Callable[[Column], dict[str, Column]]
) -> Column:
    """Decode events with the given name into structs of ``event_index`` and the integers ``extract_fields`` selects."""
    criteria = _parse_qualified_name(name)

    def match_event(event: Column, index: Column) -> Column:
        is_match = (event["section"] == criteria["section"]) & (
            event["method"] == criteria["method"]
        )
        return when(
            is_match,
            struct(index.cast("long").alias("index"), event["data"].alias("data")),
        )

    def parse_event(event: Column) -> Column:
        columns = (
            parse_unsigned_integer(text).alias(field)
            for field, text in extract_fields(event["data"]).items()
        )
        return struct(event["index"].alias("event_index"), *columns)

    return transform(
        F.filter(transform("events", match_event), lambda event: event.isNotNull()),
        parse_event,
    )


def completions() -> Column:
    """Return the block's parseable epoch completions in order, as ``event_index``, ``domain_id``, ``epoch_index``."""
    decoded = _decode_events(
        EPOCH_EVENT,
        lambda data: {"domain_id": get(data, 0), "epoch_index": get(data, 1)},
    )
    return F.filter(
        decoded,
        lambda event: event["domain_id"].isNotNull() & event["epoch_index"].isNotNull(),
    )


def offline_flags() -> Column:
    """Return all of the block's offline events in order. Unparseable numeric fields are null."""
    return _decode_events(
        OFFLINE_EVENT,
        lambda data: {
            "operator_id": get(data, 0),
            "domain_id": get(data, 1),
            "submitted_bundles": get(data, 2),
            "expected_bundles": get_json_object(get(data, 3), "$.expectedBundles"),
            "min_required_bundles": get_json_object(
                get(data, 3), "$.minRequiredBundles"
            ),
        },
    )
