"""Helpers for measuring data skew across a job's Spark tasks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledger_metrics import Store, schemas
from ledger_metrics.sources.files import empty_dataframe
from tests.builders import T0


def make_long_chain(spark, length: int, tip: int) -> DataFrame:
    """Return synthetic consensus blocks at heights 1 through ``length``, plus a final block at ``tip``."""
    blocks_df = (
        spark.range(1, length + 1)
        .union(spark.range(tip, tip + 1))
        .selectExpr(
            "'consensus' AS chain",
            "id AS block_number",
            "concat('c', id) AS hash",
            "concat('c', id - 1) AS parent_hash",
            f"{T0} + id * 6000 AS state_timestamp_ms",
        )
    )
    return empty_dataframe(spark, schemas.RAW_BLOCKS).unionByName(
        blocks_df, allowMissingColumns=True
    )


def max_rows_per_task(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] or 0


def watch_appends(monkeypatch, store: Store) -> Callable[[], int]:
    """Spy on ``store.append_chain`` and return a callable giving the maximum rows appended by one task so far."""
    max_partition_sizes = []
    original_append = store.append_chain

    def measure_and_append(df, chain, **options):
        max_partition_sizes.append(max_rows_per_task(df))
        original_append(df, chain, **options)

    monkeypatch.setattr(store, "append_chain", measure_and_append)
    return lambda: max(max_partition_sizes)
