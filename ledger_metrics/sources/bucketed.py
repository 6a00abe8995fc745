"""Parquet datasets hash-bucketed by a key, so that aggregations and joins on that key avoid a shuffle.

Spark reads bucketing metadata only from the catalog. Each directory is registered as an external table just long
enough to write or open it, so no persistent metastore is needed, and dropping the table leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledger_metrics.sources import files


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledger_metrics_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(rows: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Write ``rows`` to a new directory with one sorted file per bucket."""
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(rows.sparkSession, folder)
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read bucketed data from a directory or glob. It must have been written with the same ``key`` and ``buckets``."""
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :folder"
        spark.sql(statement, {"folder": files.qualify_path(spark, folder)})
        return spark.table(table_name)
