"""Unbounded streaming state, stored as range-partitioned Parquet so that a batch reads only the partitions it needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import StructType

from ledger_metrics.sources import files
from ledger_metrics.sources.store import Store


@dataclass(frozen=True)
class RangePartitionedLog:
    """An append-only log sorted by an integer ``position`` column and partitioned into ranges of 2^``bits`` values."""

    store: Store
    name: str
    position: str
    bits: int

    def append(self, rows: DataFrame) -> None:
        output_df = rows.withColumn("stretch", self._stretch())
        folder = self.store.path(self.name)
        files.append_rows(
            output_df,
            folder,
            ["stretch"],
            self.position,
            self.store.settings.rows_per_file,
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the entire log."""
        return files.read_parquet_or_empty(
            self.store.spark, self.store.path(self.name), schema
        ).select(schema.names)

    def around(
        self, batch_df: DataFrame, margin: int = 0, schema: StructType | None = None
    ) -> DataFrame:
        """Read the logged rows within ``margin`` of any position in the batch.

        The result may include extra rows from the same partitions. Files in other partitions are never listed, so
        an outlier position does not trigger a full scan. ``schema`` defaults to the batch's schema.
        """
        spark = batch_df.sparkSession
        folder = self.store.path(self.name)
        bound_exprs = F.min(self.position) - margin, F.max(self.position) + margin
        ranges = [
            row[1:]
            for row in batch_df.groupBy(self._stretch()).agg(*bound_exprs).collect()
        ]
        partition_names = {
            f"stretch={n}"
            for low, high in ranges
            for n in range(low >> self.bits, (high >> self.bits) + 1)
        }
        partition_paths = [
            f"{folder}/{name}"
            for name in files.entries(spark, folder)
            if name in partition_names
        ]
        if not partition_paths:
            return files.empty_dataframe(spark, schema or batch_df.schema)
        log_df = spark.read.schema(schema or batch_df.schema).parquet(*partition_paths)
        return log_df.filter(col(self.position).between(min(ranges)[0], max(ranges)[1]))

    def _stretch(self) -> Column:
        return shiftright(self.position, self.bits)
