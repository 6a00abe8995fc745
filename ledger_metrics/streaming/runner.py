"""Helpers shared by all streaming jobs for reading feeds and starting queries."""

from __future__ import annotations

import json
import posixpath
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledger_metrics.session import cached
from ledger_metrics.sources import files
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.versioned import VersionedTable

_CONF_PREFIX = "spark.sql.streaming."
_CLASS_PREFIX = "org.apache.spark.sql.execution.streaming."
STATE_PROVIDER_KEY = _CONF_PREFIX + "stateStore.providerClass"
ROCKSDB_PROVIDER = _CLASS_PREFIX + "state.RocksDBStateStoreProvider"

# Sentinel arrival value that sorts a job's saved state before every row of the next batch.
MIN_LONG = -(2**63)

_conf_lock = threading.Lock()


def _preferred_conf(store: Store) -> dict[str, str]:
    conf = {
        # This permanently fixes the number of state partitions; adaptive query execution cannot coalesce them.
        "spark.sql.shuffle.partitions": str(
            store.spark.sparkContext.defaultParallelism
        ),
        # Jobs that accept arbitrarily late rows have unbounded state, which must stay off the heap.
        STATE_PROVIDER_KEY: ROCKSDB_PROVIDER,
        _CONF_PREFIX + "stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # No job's output waits for a watermark, so no-data micro-batches would only add overhead.
        _CONF_PREFIX + "noDataMicroBatches.enabled": "false",
    }
    if files.is_local_path(store.spark, store.root):
        # On a local filesystem, the default checkpoint file manager spawns several processes per rename.
        conf[_CONF_PREFIX + "checkpointFileManagerClass"] = (
            _CLASS_PREFIX + "checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return conf


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, conf: dict[str, str]
) -> Iterator[None]:
    """Apply defaults for unset session config keys, just long enough for a starting query to copy them."""
    with _conf_lock:
        unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, conf[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def checkpoint_name(job: str) -> str:
    """Return a job's checkpoint path, relative to the store root."""
    return f"checkpoints/{job}"


def _last_logged_batch_id(store: Store, job: str, log_name: str) -> int:
    """Return the latest batch ID in a checkpoint log, or -1 if it is empty. Spark keeps these logs short."""
    file_names = files.entries(
        store.spark, store.path(f"{checkpoint_name(job)}/{log_name}")
    )
    return max(map(int, filter(str.isdecimal, file_names)), default=-1)


def last_committed_batch_id(store: Store, job: str) -> int:
    """Return the ID of a job's last committed batch, or -1 if there is none."""
    return _last_logged_batch_id(store, job, "commits")


def read_planned_offset(store: Store, job: str) -> dict | None:
    """Return the end offset of a single-source job's last planned batch, whether or not it was committed."""
    if (batch_id := _last_logged_batch_id(store, job, "offsets")) < 0:
        return None
    entry = files.read_text(
        store.spark, store.path(f"{checkpoint_name(job)}/offsets/{batch_id}")
    )
    return json.loads(entry.splitlines()[-1])


def state_after(store: Store, job: str, name: str, batch_id: int) -> VersionedTable:
    """Return the table in the checkpoint folder that holds a job's state after the given batch."""
    return store.table(f"{checkpoint_name(job)}/{name}/{batch_id}")


@dataclass(frozen=True)
class MicroBatch:
    """A job's micro-batch with its cached ``rows``. ``may_be_replay`` is true only for the first batch after a start.

    State keyed by chain would send all of a chain's rows through one task, so jobs keep their state in small tables
    instead. Each batch writes its own state and reads only the previous batch's, so a replay sees the same state.
    """

    rows: DataFrame
    number: int
    may_be_replay: bool
    store: Store
    job: str

    def state_before(self, name: str) -> VersionedTable:
        table = state_after(self.store, self.job, name, self.number - 1)
        if self.number and not table.exists():
            raise FileNotFoundError(f"the checkpoint lacks {table.folder}")
        return table

    def state_after(self, name: str) -> VersionedTable:
        return state_after(self.store, self.job, name, self.number)


def for_each_batch(
    stream_df: DataFrame, store: Store, job: str, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    may_be_replay = True

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        with cached(batch_df):
            handler(MicroBatch(batch_df, batch_id, may_be_replay, store, job))
        may_be_replay = False

    return stream_df.writeStream.foreachBatch(run_batch)


def _start(writer: DataStreamWriter, store: Store, job: str) -> StreamingQuery:
    checkpoint_path = store.path(checkpoint_name(job))
    with _temporary_conf_defaults(store.spark, _preferred_conf(store)):
        return (
            writer.queryName(checkpoint_path)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


def start(
    writer: DataStreamWriter, store: Store, job: str, drain: bool
) -> StreamingQuery:
    """Start or resume a job. With ``drain`` it stops after processing the available data; otherwise it keeps running."""
    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{store.settings.trigger_ms} milliseconds"}
    )
    return _start(writer.trigger(**trigger), store, job)


def start_polling(
    writer: DataStreamWriter, store: Store, job: str, drain: bool
) -> StreamingQuery:
    """Like ``start``, for a Python source, which Spark cannot drain in multiple batches. Blocks while draining."""
    if not drain:
        return start(writer, store, job, drain)
    query = _start(writer, store, job)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def start_upserts(
    updates_df: DataFrame, store: Store, table: VersionedTable, drain: bool
) -> StreamingQuery:
    """Upsert a streaming aggregate into a keyed table. Replaying a batch is idempotent."""
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(writer, store, posixpath.basename(table.folder), drain)
