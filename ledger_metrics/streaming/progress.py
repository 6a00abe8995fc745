"""Per-batch streaming metrics, stored in two tables under ``progress``.

``batches`` holds Spark's progress reports for every job: input rows, duration, lag and state store size. Spark reports
a batch only after committing it, so a crash in between loses that report. The block-time stream therefore also
writes its head metrics to ``heads`` as part of each batch, so that table covers every batch.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    try_divide,
    unix_millis,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)
from pyspark.sql.types import DecimalType, TimestampType

from ledger_metrics.schemas import LONG, TEXT, struct
from ledger_metrics.sources import files
from ledger_metrics.sources.store import Store
from ledger_metrics.streaming import runner

logger = logging.getLogger(__name__)

BATCHES_FOLDER = "progress/batches"
BATCHES_SCHEMA = struct(
    job=TEXT,
    batch_id=LONG,
    started_at=TimestampType(),
    duration_ms=LONG,
    input_rows=LONG,
    lag_ms=LONG,
    store_rows=LONG,
    store_bytes=LONG,
)

HEADS_FOLDER = "progress/heads"
COUNT_COLUMNS = ("heads", "untimed_heads", "written_rows")
HEAD_METRICS_SCHEMA = struct(
    batch_id=LONG,
    chain=TEXT,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
    last_arrival_id=LONG,
    lag_sum_ms=DecimalType(38, 0),
    max_lag_ms=LONG,
    state_rows=LONG,
)

_OBSERVATION_NAME = "event_time"
_FLUSH_TIMEOUT_S = 120


def observe_event_time(stream_df: DataFrame) -> DataFrame:
    """Observe each batch's maximum ``timestamp_ms``, which is used to compute its lag."""
    return stream_df.observe(_OBSERVATION_NAME, F.max("timestamp_ms"))


class ProgressListener(StreamingQueryListener):
    """Appends a row to ``progress/batches`` for every batch of the jobs that run on one store."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._prefix = store.path(runner.checkpoint_name(""))
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._prefix):
            with self._changed:
                self._running.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if (
            not (progress.name or "").startswith(self._prefix)
            or "addBatch" not in progress.durationMs
        ):
            return
        max_event_time_ms = progress.observedMetrics.get(_OBSERVATION_NAME, [None])[0]
        values = [
            progress.name.removeprefix(self._prefix),
            progress.batchId,
            progress.timestamp,
            progress.batchDuration,
            progress.numInputRows,
            unix_millis(lit(progress.timestamp).cast("timestamp")) - max_event_time_ms,
            sum(state.numRowsTotal for state in progress.stateOperators),
            sum(state.memoryUsedBytes for state in progress.stateOperators),
        ]
        columns = (
            lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(values, BATCHES_SCHEMA)
        )
        _append(
            self._store.spark.range(0, 1, 1, 1).select(*columns),
            self._store,
            BATCHES_FOLDER,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()

    def flush(self) -> None:
        """Wait for the pending events of stopped queries, since Spark delivers them on a separate thread."""
        active_run_ids = {query.runId for query in self._store.spark.streams.active}
        with self._changed:
            if not self._changed.wait_for(
                lambda: self._running <= active_run_ids, _FLUSH_TIMEOUT_S
            ):
                logger.warning("%s may lack the last batches", BATCHES_FOLDER)


@contextmanager
def monitoring(store: Store) -> Iterator[None]:
    """Log batch progress for the store's streaming queries while the context is active."""
    listener = ProgressListener(store)
    store.spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.flush()
        store.spark.streams.removeListener(listener)


def _append(rows: DataFrame, store: Store, folder: str) -> None:
    files.append_rows(
        rows,
        store.path(folder),
        [],
        "batch_id",
        store.settings.rows_per_file,
        rebalance=False,
    )


def _known_chains(store: Store) -> DataFrame:
    return store.spark.range(0, 1, 1, 1).select(
        explode(lit(list(store.settings.chains))).alias("chain")
    )


def account_for_heads(
    store: Store, batch: runner.MicroBatch, written: DataFrame, state: DataFrame
) -> None:
    """Log a batch's head metrics per chain. Both configured chains get a row even if the batch is empty."""
    lag = unix_millis("received_at") - col("timestamp_ms")
    entries_df = (
        batch.rows.select(
            "chain",
            "arrival_id",
            isnull("timestamp_ms").alias("is_untimed"),
            lag.alias("lag_ms"),
        )
        .unionByName(
            written.select("chain", lit(True).alias("is_written")),
            allowMissingColumns=True,
        )
        .unionByName(_known_chains(store), allowMissingColumns=True)
    )
    metrics_df = entries_df.groupBy(
        lit(batch.number).cast(LONG).alias("batch_id"), "chain"
    ).agg(
        count("is_untimed").alias("heads"),
        count_if("is_untimed").alias("untimed_heads"),
        count("is_written").alias("written_rows"),
        F.max("arrival_id").alias("last_arrival_id"),
        F.sum(col("lag_ms").cast(HEAD_METRICS_SCHEMA["lag_sum_ms"].dataType)).alias(
            "lag_sum_ms"
        ),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    _append(
        metrics_df.withColumn("state_rows", state.agg(count("*")).scalar()),
        store,
        HEADS_FOLDER,
    )


def read_batches(store: Store) -> DataFrame:
    return files.read_parquet_or_empty(
        store.spark, store.path(BATCHES_FOLDER), BATCHES_SCHEMA
    )


def read_head_metrics(store: Store) -> DataFrame:
    """Return one row per batch and chain, deduplicating the identical rows that replayed batches write."""
    return files.read_parquet_or_empty(
        store.spark, store.path(HEADS_FOLDER), HEAD_METRICS_SCHEMA
    ).distinct()


def summarize_heads(store: Store) -> DataFrame:
    """Summarize head counts and arrival lag for both configured chains, using only the progress log."""
    metrics_df = read_head_metrics(store)
    totals_df = metrics_df.groupBy("chain").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.sum(col("heads") - col("untimed_heads") - col("written_rows")).alias(
            "skipped_heads"
        ),
        F.max("last_arrival_id").alias("last_arrival_id"),
        try_divide(
            F.sum("lag_sum_ms").cast("double"), F.sum("heads") - F.sum("untimed_heads")
        ).alias("mean_lag_ms"),
        F.max("max_lag_ms").alias("max_lag_ms"),
        count_if(col("heads") > 0).alias("batches"),
    )
    peak_state_rows = metrics_df.agg(F.max("state_rows")).scalar()
    summary_df = (
        _known_chains(store)
        .join(totals_df, "chain", "left")
        .withColumn("peak_state_rows", peak_state_rows)
    )
    return summary_df.fillna(
        0, [*COUNT_COLUMNS, "skipped_heads", "batches", "peak_state_rows"]
    )


def audit_written_rows(store: Store) -> dict[str, int]:
    """Reconcile streamed row counts with the log. Warn of each mismatched chain and return stored minus logged."""
    stored_df = (
        store.read_block_times(with_arrival_id=True)
        .groupBy("chain")
        .agg(count("arrival_id").alias("surplus"))
    )
    counts_df = stored_df.union(
        read_head_metrics(store).select("chain", -col("written_rows"))
    )
    differences = dict(
        counts_df.groupBy("chain")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .collect()
    )
    for chain, difference in differences.items():
        logger.warning(
            "%s: the dataset differs from the progress log by %+d rows",
            chain,
            difference,
        )
    return differences
