"""Deployment-specific settings: chain names, confirmation depths, default ranges and file sizes."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.ledger_metrics."


def check_integer(**values: int | None) -> None:
    """Raise ``ValueError`` if any value is neither an integer nor ``None``."""
    for name, value in values.items():
        if value is not None and (
            isinstance(value, bool) or not isinstance(value, int)
        ):
            raise ValueError(f"{name} must be an integer, not {value!r}")


def check_integer_at_least(minimum: int = 0, **values: int | None) -> None:
    """Raise ``ValueError`` unless each value is ``None`` or an integer of at least ``minimum``."""
    check_integer(**values)
    for name, value in values.items():
        if value is not None and value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Job arguments take precedence over these, which in turn override the built-in defaults.

    Attributes:
        consensus_chain: Value of ``chain`` for the consensus chain.
        domain_chain: Value of ``chain`` for the tracked domain chain.
        domain_id: ID of that domain in bundles and events.
        segment_event: ``section.method`` of the event that marks a stored segment header.
        consensus_depth: Confirmation depth of the consensus chain, in blocks behind the tip.
        domain_depth: Confirmation depth of the domain chain, in blocks behind the tip.
        lookback: Number of confirmed heights covered by an initial block-time backfill.
        start: First height of a backfill. If unset, the backfill resumes where the dataset ends.
        end: Last height of a backfill. If unset, the backfill runs to the confirmed tip.
        rows_per_file: Maximum number of rows per Parquet file.
        bloom_filter_bytes: Maximum size in bytes of a row group's height and hash Bloom filters. 0 disables them.
        trigger_ms: Streaming trigger interval, at which files are closed and a new micro-batch starts.
        lateness_ms: Allowed lateness. An hour is published once its chain's event time is this far past its end.
    """

    consensus_chain: str = "consensus"
    domain_chain: str = "domain"
    domain_id: int = 0
    segment_event: str = "archive.SegmentHeaderStored"
    consensus_depth: int = 64
    domain_depth: int = 64
    lookback: int = 5000
    start: int | None = None
    end: int | None = None
    rows_per_file: int = 2_000_000
    bloom_filter_bytes: int = 0
    trigger_ms: int = 60_000
    lateness_ms: int = 600_000

    def __post_init__(self) -> None:
        check_integer_at_least(
            domain_id=self.domain_id,
            consensus_depth=self.consensus_depth,
            domain_depth=self.domain_depth,
            lookback=self.lookback,
            start=self.start,
            end=self.end,
            bloom_filter_bytes=self.bloom_filter_bytes,
            lateness_ms=self.lateness_ms,
        )
        check_integer_at_least(
            1, rows_per_file=self.rows_per_file, trigger_ms=self.trigger_ms
        )
        if self.consensus_chain == self.domain_chain:
            raise ValueError("the two chains need different names")
        for chain in self.chains:
            if not re.fullmatch(r"[\w.-]+", chain):
                raise ValueError(f"chain name {chain!r} cannot name a folder")
        if not re.fullmatch(r"\w+\.\w+", self.segment_event):
            raise ValueError(
                f"segment_event must look like section.method, not {self.segment_event!r}"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> Settings:
        """Read the settings from the session's ``spark.ledger_metrics.<name>`` config keys."""
        overrides = {}
        for field in fields(cls):
            raw_value = spark.conf.get(CONF_PREFIX + field.name, None)
            if raw_value is not None:
                overrides[field.name] = (
                    int(raw_value)
                    if field.type != "str" and raw_value.isdecimal()
                    else raw_value
                )
        return cls(**overrides)

    @property
    def chains(self) -> tuple[str, str]:
        return self.consensus_chain, self.domain_chain

    def depth(self, chain: str) -> int:
        """Return the confirmation depth of ``chain``, which must be one of the two configured chains."""
        if chain not in self.chains:
            raise ValueError(f"chain must be one of {self.chains}, not {chain!r}")
        return self.domain_depth if chain == self.domain_chain else self.consensus_depth
