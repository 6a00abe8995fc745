"""Explicit schemas for every table. The library never uses schema inference on its input."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
TEXT = StringType()


def struct(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a struct of ``base_fields`` followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


EXTRINSICS = ArrayType(struct(section=TEXT, method=TEXT, args=ArrayType(TEXT)))
EVENTS = ArrayType(struct(section=TEXT, method=TEXT, data=ArrayType(TEXT)))
DIGEST_LOGS = ArrayType(struct(kind=TEXT, engine_id=TEXT, data=TEXT))
HEADER = struct(chain=TEXT, block_number=LONG, hash=TEXT, parent_hash=TEXT)

RAW_BLOCKS = struct(
    *HEADER,
    extrinsics=EXTRINSICS,
    state_timestamp_ms=LONG,
    events=EVENTS,
    digest_logs=DIGEST_LOGS,
)

BLOCK_DUMP_LINES = struct(line_id=LONG, line_text=TEXT)

HEAD_FEED = struct(
    *struct(arrival_id=LONG, received_at=TimestampType()),
    *HEADER,
    timestamp_ms=LONG,
    events=EVENTS,
    digest_logs=DIGEST_LOGS,
)

# In both stored datasets, ``date`` is the partition column. Other writers may have put a row
# in the wrong partition, so every analysis derives its times from ``timestamp_ms``.
BLOCK_TIMES = struct(
    *HEADER,
    timestamp_ms=LONG,
    timestamp_utc=TEXT,
    delta_since_parent_ms=LONG,
    ingestion_ts_ms=LONG,
    contained_store_segment_headers=BooleanType(),
    bundle_count=LONG,
    consensus_block_hash=TEXT,
    date=DateType(),
)

OFFLINE_EVENTS = struct(
    block_number=LONG,
    block_hash=TEXT,
    timestamp_ms=LONG,
    timestamp_utc=TEXT,
    domain_id=LONG,
    epoch_index=LONG,
    operator_id=LONG,
    submitted_bundles=LONG,
    expected_bundles=LONG,
    min_required_bundles=LONG,
    shortfall=LONG,
    shortfall_pct=DoubleType(),
    ingestion_ts_ms=LONG,
    date=DateType(),
)

OPERATOR_EPOCHS = struct(
    domain_id=LONG,
    epoch_index=LONG,
    operator_id=LONG,
    stake=DecimalType(38, 0),
    slots=LONG,
    b_num=LONG,
    b_den=LONG,
    submitted_bundles=LONG,
)

BUNDLES = struct(
    block_number=LONG,
    bundle_index=LONG,
    domain_id=LONG,
    operator_id=LONG,
    slot=LONG,
    missed_upgrades=LONG,
    size_bytes=LONG,
    weight=LONG,
)

BLOCK_SLOTS = struct(block_number=LONG, slot=LONG, future_slot=LONG)

LINK_UPDATES = struct(
    update_id=LONG,
    block_number=LONG,
    consensus_block_hash=TEXT,
    resolved_at=TimestampType(),
)

EXPLORER_BLOCKS = struct(
    chain=TEXT, block_number=LONG, hash=TEXT, block_time=TimestampType()
)

DOMAIN_CONFIGS = struct(
    domain_id=LONG, b_num=LONG, b_den=LONG, max_block_size=LONG, max_block_weight=LONG
)
