"""Replay a stored table through a streaming job to rebuild its output or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources import files
from ledger_metrics.sources.store import Store
from ledger_metrics.streaming.runner import read_feed

StreamingJob = Callable[[DataFrame, Store, bool], StreamingQuery]


def replay(
    df: DataFrame, order_col: str, job: StreamingJob, store: Store, deliveries: int = 3
) -> None:
    """Feed ``df`` to the job in roughly equal chunks, split by ranges of ``order_col``.

    The job starts after each chunk is written and stops once it has caught up, as it would under a scheduler, so
    every batch after the first also resumes from the checkpoint.
    """
    check_integer_at_least(1, deliveries=deliveries)
    quantiles = df.approxQuantile(
        order_col, [i / deliveries for i in range(1, deliveries)], 0.01
    )
    with files.scratch_folder(store.spark) as input_folder:
        for lower, upper in pairwise(
            [None, *sorted({int(quantile) for quantile in quantiles}), None]
        ):
            chunk_df = df if lower is None else df.filter(col(order_col) > lower)
            chunk_df = (
                chunk_df if upper is None else chunk_df.filter(col(order_col) <= upper)
            )
            chunk_df.write.mode("append").parquet(input_folder)
            job(
                read_feed(store.spark, input_folder, df.schema), store, True
            ).awaitTermination()
