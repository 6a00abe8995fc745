"""SparkSession setup, and helpers for jobs that run multiple actions."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Recommended session defaults; none of them affect query results.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Shuffle sizing: input rows per shuffle partition, and the advisory size for coalescing adjacent partitions.
PARTITION_ROWS = 1 << 17
TASK_SIZE = "32m"

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("ledger-metrics").config(
        map={**SESSION_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with this one's configuration plus ``conf`` overrides, to isolate a query's settings."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **conf,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


_setting_locks = defaultdict(threading.RLock)


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A per-key lock serializes threads that override the same one."""
    with _setting_locks[key]:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


@contextmanager
def shuffles_sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily raise the shuffle partition count if ``inputs`` have too many rows for the session's setting.

    Larger inputs then get more tasks rather than larger tasks. Unlike ``repartition``, this lets partial aggregation
    collapse duplicates before the shuffle. Triggers a count of each input, and relies on AQE partition coalescing.
    """
    spark = inputs[0].sparkSession
    required_partitions = sum(df.count() for df in inputs) // PARTITION_ROWS + 1
    if required_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        yield
        return
    num_partitions = max(
        required_partitions, int(spark.conf.get(_INITIAL_PARTITIONS, "1"))
    )
    with (
        configured(spark, _INITIAL_PARTITIONS, str(num_partitions)),
        configured(spark, _ADVISORY_SIZE, spark.conf.get(_ADVISORY_SIZE, TASK_SIZE)),
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently in the caller's job group, and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
