"""Each query replays a table in micro-batches, restarts the job between them, and returns its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.operators.blocks import DELTA
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.tables import Tables
from ledger_metrics.streaming import heads, monitors, progress, windows
from ledger_metrics.streaming.replay import StreamingJob, replay


def _replay_stream(df: DataFrame, order_col: str, job: StreamingJob) -> Store:
    store = Store.temporary(df.sparkSession)
    replay(df, order_col, job, store)
    return store


def stream_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the heads of both chains, and append each enriched block time to its date partition."""
    store = _replay_stream(
        Tables(spark, data_dir)["head_feed"], "arrival_id", heads.stream_block_times
    )
    df = store.read_block_times(with_arrival_id=True).drop(
        "parent_hash", "timestamp_utc", "ingestion_ts_ms"
    )
    return df.select("arrival_id", *df.drop("arrival_id").columns)


def stream_reorg_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a reorg alert whenever a new head does not extend the previous one."""
    headers = Tables(spark, data_dir)["head_feed"].drop("events", "digest_logs")
    return heads.read_reorg_alerts(
        _replay_stream(headers, "arrival_id", heads.stream_reorg_edges)
    )


def stream_cross_chain_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match domain heads to their consensus heads as both arrive, and return the latency between them."""
    feed = Tables(spark, data_dir)["head_feed"].drop("events")
    return heads.read_latencies(
        _replay_stream(feed, "arrival_id", heads.stream_cross_chain_latency)
    )


def stream_offline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offline events from a stream of decoded blocks."""
    blocks = Tables(spark, data_dir).consensus("raw_blocks").drop("digest_logs")
    df = _replay_stream(
        blocks, "block_number", monitors.stream_offline_events
    ).read_offline_events(with_event_index=True)
    return df.select(
        "block_number",
        "event_index",
        "timestamp_ms",
        "domain_id",
        "epoch_index",
        "operator_id",
        "submitted_bundles",
        "expected_bundles",
        "min_required_bundles",
        "shortfall",
        "date",
    )


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly percentiles and jitter as block-time rows arrive."""
    df = Tables(spark, data_dir)["stored_block_times"].select(
        "chain", "timestamp_ms", DELTA, "ingestion_ts_ms"
    )
    return monitors.window_metrics_table(
        _replay_stream(df, "ingestion_ts_ms", monitors.stream_window_metrics)
    ).read()


def stream_operator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running offline-event totals per operator, ignoring duplicates from reruns."""
    events = Tables(spark, data_dir)["stored_offline_events"]
    return monitors.operator_totals_table(
        _replay_stream(events, "ingestion_ts_ms", monitors.stream_operator_totals)
    ).read()


def stream_equivocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the bundle stream for operators that use the same slot more than once."""
    bundles = Tables(spark, data_dir)["bundles"].select(
        "block_number", "bundle_index", "operator_id", "slot"
    )
    return monitors.equivocations_table(
        _replay_stream(bundles, "block_number", monitors.stream_equivocations)
    ).read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metrics as each hourly window closes, correct them for late data, and return all windows."""
    store = _replay_stream(
        Tables(spark, data_dir)["stored_block_times"],
        "ingestion_ts_ms",
        windows.stream_closed_windows,
    )
    windows.correct_windows(store)
    return windows.read_windows(store)


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the block-time stream, audit its progress log against the dataset, and summarize logged head outcomes."""
    store = Store.temporary(spark)
    job = partial(heads.stream_block_times, accounted=True)
    with progress.monitoring(store):
        replay(Tables(spark, data_dir)["head_feed"], "arrival_id", job, store)
    progress.audit_written_rows(store)
    return progress.summarize_heads(store)
