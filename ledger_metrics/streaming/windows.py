"""Publish block-time metrics as hourly windows close, store late rows separately, and apply them as corrections.

Spark's built-in watermark is shared by all chains, advances only between batches and silently drops late rows, so its
output depends on batch boundaries. Here lateness is decided per row (see ``operators.windows``). The state is one
summary per open window, and the latest event times in those summaries also serve as the per-chain watermarks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from ledger_metrics import schemas
from ledger_metrics.operators import windows
from ledger_metrics.operators.distribution import PERCENTILES
from ledger_metrics.operators.keyed import lookup, latest_per_key
from ledger_metrics.operators.windows import SUMMARY_SCHEMA, WINDOW_KEY
from ledger_metrics.schemas import LONG
from ledger_metrics.session import cached, run_concurrently
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.versioned import VersionedTable
from ledger_metrics.streaming import progress, runner
from ledger_metrics.streaming.log import RangePartitionedLog

JOB_NAME = "closed_windows"
STATE_NAME = "open_windows"

LATE_ROWS_SCHEMA = schemas.struct(*schemas.BLOCK_TIMES, hour=LONG, batch_id=LONG)
CORRECTIONS_SCHEMA = schemas.struct(
    *SUMMARY_SCHEMA, late_rows=LONG, on_time_mean_ms=DoubleType(), batch_id=LONG
)

# Published windows and late rows are partitioned into ranges of 2^10 hours (about six weeks).
PARTITION_BITS = 10


def _published_windows_log(store: Store) -> RangePartitionedLog:
    return RangePartitionedLog(store, JOB_NAME, "hour", PARTITION_BITS)


def _late_rows_log(store: Store) -> RangePartitionedLog:
    return RangePartitionedLog(store, "late_rows", "hour", PARTITION_BITS)


def corrections_table(store: Store) -> VersionedTable:
    return store.table("corrected_windows", WINDOW_KEY)


def read_published_windows(store: Store) -> DataFrame:
    """Return each closed window's metrics as originally published, computed from on-time rows only."""
    return windows.with_metrics(_published_windows_log(store).read(SUMMARY_SCHEMA))


def read_late_rows(store: Store) -> DataFrame:
    """Return the rows that arrived after their ``hour`` closed, with the ``batch_id`` they arrived in."""
    return _late_rows_log(store).read(LATE_ROWS_SCHEMA)


def read_open_windows(store: Store) -> DataFrame:
    """Return the open windows, which are the stream's entire state, as of the last committed batch."""
    return runner.state_after(
        store, JOB_NAME, STATE_NAME, runner.last_committed_batch_id(store, JOB_NAME)
    ).read(SUMMARY_SCHEMA)


def stream_closed_windows(
    block_times: DataFrame, store: Store, drain: bool = False
) -> StreamingQuery:
    """Append each window to ``closed_windows`` when it closes, and rows that arrive afterwards to ``late_rows``.

    The ``lateness_ms`` setting is the allowed lateness. Batches must arrive in ``ingestion_ts_ms`` order, with equal
    values in the same batch; the output is then independent of batch size.
    """

    def process_batch(batch: runner.MicroBatch) -> None:
        prev_state_df = batch.state_before(STATE_NAME).read(SUMMARY_SCHEMA)
        watermarks_df = prev_state_df.select("chain", "newest_ms", lit(runner.MIN_LONG))
        timestamps_df = batch.rows.select(
            "chain", "timestamp_ms", "ingestion_ts_ms"
        ).union(watermarks_df)
        with cached(
            windows.window_close_times(timestamps_df, store.settings.lateness_ms)
        ) as close_times_df:
            batch_df = lookup(windows.with_hour(batch.rows), close_times_df, WINDOW_KEY)
            is_late = coalesce(col("closed_at") < col("ingestion_ts_ms"), lit(False))
            late_df = (
                batch_df.filter(is_late)
                .drop("closed_at")
                .withColumn("batch_id", lit(batch.number).cast(LONG))
            )
            merged_df = windows.merge(
                windows.summarize(batch_df.filter(~is_late)), prev_state_df
            )
            with cached(merged_df.join(close_times_df, WINDOW_KEY)) as windows_df:
                closed_df = windows_df.dropna(subset="closed_at").drop("closed_at")
                if batch.may_be_replay:
                    closed_df = closed_df.join(
                        _published_windows_log(store).around(closed_df),
                        WINDOW_KEY,
                        "left_anti",
                    )
                    late_df = late_df.exceptAll(_late_rows_log(store).around(late_df))
                writes = [
                    partial(
                        _published_windows_log(store).append,
                        windows.with_metrics(closed_df),
                    ),
                    partial(_late_rows_log(store).append, late_df),
                    partial(
                        batch.state_after(STATE_NAME).replace,
                        windows_df.filter("closed_at IS NULL").drop("closed_at"),
                    ),
                ]
                run_concurrently(batch.rows.sparkSession, writes)

    return runner.start(
        runner.for_each_batch(
            progress.observe_event_time(block_times), store, JOB_NAME, process_batch
        ),
        store,
        JOB_NAME,
        drain,
    )


def correct_windows(store: Store) -> int:
    """Upsert late-row corrections into ``corrected_windows`` and return the number of windows that changed.

    Only windows with late rows since the last correction are processed. Each is recomputed from its published
    summary and all of its late rows, so the operation is idempotent.
    """
    table = corrections_table(store)
    existing_df = table.read(CORRECTIONS_SCHEMA)
    # Reprocess the last corrected batch, since the stream may still have been writing it.
    last_batch_id = existing_df.agg(F.max("batch_id")).first()[0] or 0
    with cached(
        read_late_rows(store)
        .filter(col("batch_id") >= last_batch_id)
        .select(WINDOW_KEY)
        .distinct()
    ) as affected_df:
        late_df = _late_rows_log(store).around(affected_df, schema=LATE_ROWS_SCHEMA)
        late_df = windows.summarize(
            late_df, count("*").alias("late_rows"), F.max("batch_id").alias("batch_id")
        )
        on_time_df = (
            _published_windows_log(store)
            .around(affected_df, schema=SUMMARY_SCHEMA)
            .withColumn("on_time_mean_ms", windows.mean())
        )
        extra_aggs = (
            F.max(name).alias(name)
            for name in CORRECTIONS_SCHEMA.names[len(SUMMARY_SCHEMA) :]
        )
        corrected_df = windows.merge(on_time_df, late_df, *extra_aggs).join(
            affected_df, WINDOW_KEY, "left_semi"
        )
        with cached(
            corrected_df.join(existing_df, [*WINDOW_KEY, "row_count"], "left_anti")
        ) as changed_df:
            if changed_count := changed_df.count():
                table.upsert(changed_df.select(CORRECTIONS_SCHEMA.names))
    return changed_count


def read_windows(store: Store) -> DataFrame:
    """Return the latest version of each window, preferring corrected, then published, then open."""
    default_columns = {
        "late_rows": lit(0).cast(LONG),
        "on_time_mean_ms": windows.mean(),
    }
    versions_df = (
        read_open_windows(store)
        .withColumns(default_columns)
        .withColumn("stage", lit(0))
        .unionByName(
            _published_windows_log(store)
            .read(SUMMARY_SCHEMA)
            .withColumns(default_columns)
            .withColumn("stage", lit(1))
        )
        .unionByName(
            corrections_table(store)
            .read(CORRECTIONS_SCHEMA)
            .drop("batch_id")
            .withColumn("stage", lit(2))
        )
    )
    latest_df = windows.with_metrics(
        latest_per_key(versions_df, WINDOW_KEY, "stage")
    ).withColumn("closed", col("stage") > 0)
    lateness_columns = "closed", "late_rows", "on_time_mean_ms"
    return latest_df.select(
        "chain",
        "window_start",
        *lateness_columns,
        "row_count",
        "mean_ms",
        "jitter_ms",
        "max_ms",
        *PERCENTILES,
    )
