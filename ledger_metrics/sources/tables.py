"""Readers for the input tables, stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from ledger_metrics import schemas
from ledger_metrics.settings import Settings


def _export_schema(dataset_schema: StructType) -> StructType:
    """Return the schema of a dataset's flat export, where ``folder_date`` replaces the ``date`` partition column."""
    return schemas.struct(
        *(field for field in dataset_schema if field.name != "date"),
        folder_date=DateType(),
    )


TABLE_SCHEMAS = {
    "raw_blocks": schemas.RAW_BLOCKS,
    "block_dump_lines": schemas.BLOCK_DUMP_LINES,
    "head_feed": schemas.HEAD_FEED,
    "stored_block_times": _export_schema(schemas.BLOCK_TIMES),
    "stored_offline_events": _export_schema(schemas.OFFLINE_EVENTS),
    "operator_epochs": schemas.OPERATOR_EPOCHS,
    "bundles": schemas.BUNDLES,
    "block_slots": schemas.BLOCK_SLOTS,
    "link_updates": schemas.LINK_UPDATES,
    "explorer_blocks": schemas.EXPLORER_BLOCKS,
    "domain_configs": schemas.DOMAIN_CONFIGS,
}


class Tables:
    """``Tables(spark, folder)["bundles"]`` reads one table with its explicit schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, renaming ``folder_date`` to ``date`` so that exports match their source dataset."""
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        return df.withColumnRenamed("folder_date", "date")

    @cached_property
    def settings(self) -> Settings:
        return Settings.from_session(self.spark)

    def consensus(self, name: str) -> DataFrame:
        """Read a table filtered to the consensus chain."""
        return self[name].filter(col("chain") == self.settings.consensus_chain)

    def domain(self, name: str) -> DataFrame:
        """Read a table filtered to the domain chain."""
        return self[name].filter(col("chain") == self.settings.domain_chain)
