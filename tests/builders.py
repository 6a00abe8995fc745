"""Builders for small test datasets. All chains, hashes and operators are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# 2024-01-01T23:59:40Z, chosen so that test data crosses midnight after 20 seconds.
T0 = 1_704_153_580_000
DAY_MS = 86_400_000


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_parquet_file(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def read_data_files(folder: Path | str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(folder).rglob("*.parquet")}


def wall_clock(ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def to_iso_timestamp(ms: int) -> str:
    return wall_clock(ms).isoformat(timespec="milliseconds") + "Z"


def day_of(ms: int) -> date:
    return wall_clock(ms).date()


def event(name: str, *data) -> dict:
    section, method = name.split(".")
    return {
        "section": section,
        "method": method,
        "data": [None if item is None else str(item) for item in data],
    }


BUNDLE_EVENT = event("domains.BundleStored")
SEGMENT_EVENT = event("archive.SegmentHeaderStored")


def epoch_completed_event(domain, epoch) -> dict:
    return event("domains.DomainEpochCompleted", domain, epoch)


def operator_offline_event(operator, domain, submitted, expected, min_required) -> dict:
    thresholds_json = json.dumps(
        {"expectedBundles": expected, "minRequiredBundles": min_required}
    )
    return event(
        "domains.OperatorOffline", operator, domain, submitted, thresholds_json
    )


def timestamp_call(*args) -> dict:
    return {
        "section": "timestamp",
        "method": "set",
        "args": [None if arg is None else str(arg) for arg in args],
    }


def link_log(
    data: str | None, kind: str = "PreRuntime", engine_id: str = "0x52475452"
) -> dict:
    return {"kind": kind, "engine_id": engine_id, "data": data}


def header(height: int, chain: str = "consensus") -> dict:
    """Build a block header. Hashes are the chain's first letter followed by the height, such as ``c101``."""
    prefix = chain[:1]
    return {
        "chain": chain,
        "block_number": height,
        "hash": f"{prefix}{height}",
        "parent_hash": f"{prefix}{height - 1}",
    }


def block(
    height: int, at: int | None = None, chain: str = "consensus", **columns
) -> dict:
    """Build a decoded block timestamped ``at`` milliseconds after ``T0``, by default six seconds per block."""
    return {
        **header(height, chain),
        "extrinsics": [timestamp_call(T0 + (height * 6000 if at is None else at))],
        **columns,
    }


def block_time(
    height: int,
    at: int | None = None,
    delta: int = 6000,
    chain: str = "consensus",
    **columns,
) -> dict:
    """Build a stored block-time row."""
    ms = T0 + (height * 6000 if at is None else at)
    time_columns = {
        "timestamp_ms": ms,
        "timestamp_utc": to_iso_timestamp(ms),
        "date": day_of(ms),
        "ingestion_ts_ms": 1,
    }
    return {
        **header(height, chain),
        **time_columns,
        "delta_since_parent_ms": delta,
        **columns,
    }


def offline_event_row(
    submitted: int = 0,
    expected: int = 100,
    min_required: int = 69,
    at: int = 0,
    **columns,
) -> dict:
    """Build a stored offline-event row."""
    ms = T0 + at
    return {
        "block_number": 1,
        "block_hash": "c1",
        "timestamp_ms": ms,
        "timestamp_utc": to_iso_timestamp(ms),
        "date": day_of(ms),
        "ingestion_ts_ms": 1,
        "domain_id": 0,
        "epoch_index": 1,
        "operator_id": 1,
        "submitted_bundles": submitted,
        "expected_bundles": expected,
        "min_required_bundles": min_required,
        "shortfall": min_required - submitted,
        "shortfall_pct": (
            round((min_required - submitted) / expected * 100, 2) if expected else 0.0
        ),
        **columns,
    }


def operator_epoch_row(
    operator: int, stake: int = 1, epoch: int = 1, **columns
) -> dict:
    """Build a stake history row."""
    defaults = {"domain_id": 0, "slots": 600, "b_num": 1, "b_den": 1}
    return {
        **defaults,
        "epoch_index": epoch,
        "operator_id": operator,
        "stake": stake,
        **columns,
    }


def bundle_row(height: int, index: int, operator: int, slot: int, **columns) -> dict:
    return {
        "block_number": height,
        "bundle_index": index,
        "domain_id": 0,
        "operator_id": operator,
        "slot": slot,
        **columns,
    }


def head(arrival: int, height: int, chain: str = "consensus", **columns) -> dict:
    """Build a head feed row. Consecutive arrivals are received one second apart."""
    time_columns = {
        "received_at": wall_clock(T0 + arrival * 1000),
        "timestamp_ms": T0 + height * 6000,
    }
    return {"arrival_id": arrival, **header(height, chain), **time_columns, **columns}
