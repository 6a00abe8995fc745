"""Index of block heights per date partition, used to avoid a full scan when resuming or reading a height range.

Rows may be stored under any date, so the index records each partition's actual bounds rather than expected ones.
Each entry includes a fingerprint of the partition's file listing. Every lookup compares fingerprints and recomputes
the bounds of changed partitions, so a missing or stale index slows reads down but never causes rows to be skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    count,
    regexp_extract,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ledger_metrics.schemas import LONG, TEXT, struct
from ledger_metrics.session import clone_session
from ledger_metrics.sources import files
from ledger_metrics.sources.versioned import VersionedTable

# Spark looks up Parquet footer statistics by column position, so they are only trusted for files with this prefix.
# The store applies it to files whose first column is the height.
HEIGHT_FIRST_PREFIX = "part-h"

# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# ``date`` is the raw partition value from the directory name.
BOUNDS_SCHEMA = struct(date=TEXT, row_count=LONG, first_block=LONG, last_block=LONG)
INDEX_SCHEMA = struct(*BOUNDS_SCHEMA, fingerprint=LONG)


@dataclass(frozen=True)
class HeightIndex:
    """Index of a date-partitioned ``folder``, stored in ``table``. The driver collects one row per partition."""

    spark: SparkSession
    folder: str
    table: VersionedTable

    def bounds(self) -> DataFrame:
        """Return an up-to-date ``BOUNDS_SCHEMA`` row for each non-empty partition, without writing to the index."""
        return self._bounds(*self._compared(self._stored())).where("row_count > 0")

    def refresh(self) -> None:
        """Update the index table. Unchanged partitions are listed but not scanned."""
        stored_entries = self._stored()
        valid_entries, changed_partitions = self._compared(stored_entries)
        if (
            changed_partitions
            or len(valid_entries) < len(stored_entries)
            or not self.table.exists()
        ):
            bounds_by_date = {
                row.date: row.asDict()
                for row in self._bounds([], changed_partitions).collect()
            }
            entries = [row.asDict() for row in valid_entries] + [
                row.asDict() | bounds_by_date.get(row.date, {})
                for row in changed_partitions
            ]
            self.table.replace(self._frame(entries).coalesce(1))

    def keep_up(self) -> None:
        """Refresh the index if it already exists."""
        if self.table.exists():
            self.refresh()

    def resume_point(self) -> DataFrame:
        """Return one row with ``resume_from``: the maximum height plus one, or null if there is no data."""
        return self.bounds().agg((F.max("last_block") + 1).alias("resume_from"))

    def extent(self) -> tuple[int | None, int | None]:
        """Return the minimum and maximum height."""
        return tuple(
            self.bounds().agg(F.min("first_block"), F.max("last_block")).first()
        )

    def days(self, start: int | None = None, end: int | None = None) -> list[str]:
        """Return the partition directories that may contain heights from ``start`` to ``end`` (None is unbounded)."""
        return [
            f"date={partition.date}"
            for partition in self.bounds().collect()
            if (start is None or partition.last_block >= start)
            and (end is None or partition.first_block <= end)
        ]

    def _stored(self) -> list[Row]:
        return self.table.read(INDEX_SCHEMA).collect()

    def _compared(self, stored_entries: Sequence[Row]) -> tuple[list[Row], list[Row]]:
        """Return the entries whose fingerprints still match, and the partitions that are new or changed."""
        if not files.exists(self.spark, self.folder):
            return [], []
        file_name = substring_index("path", "/", -1)
        date = regexp_extract("path", "/date=([^/]+)/[^/]+$", 1)
        files_df = self.spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        fingerprints_df = files_df.groupBy(date.alias("date")).agg(
            bit_xor(xxhash64(file_name, "length", "modificationTime")).alias(
                "fingerprint"
            ),
            bool_and(file_name.startswith(f"{HEIGHT_FIRST_PREFIX}-")).alias(
                "is_height_first"
            ),
        )
        fingerprint_rows = fingerprints_df.collect()
        partitions = {
            (row.date, row.fingerprint): row for row in fingerprint_rows if row.date
        }
        if fingerprint_rows and not partitions:
            raise ValueError(f"the files in {self.folder} are not in folders by date")
        valid_entries = [
            entry
            for entry in stored_entries
            if partitions.pop((entry.date, entry.fingerprint), None)
        ]
        return valid_entries, list(partitions.values())

    def _bounds(
        self, valid_entries: Sequence[Row], changed_partitions: Sequence[Row]
    ) -> DataFrame:
        # A union runs in the session of its first DataFrame, so the one that needs aggregate pushdown goes first.
        bounds_dfs = []
        if pushdown_dates := [
            partition.date
            for partition in changed_partitions
            if partition.is_height_first
        ]:
            bounds_dfs.append(
                self._measured(
                    clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF), pushdown_dates
                )
            )
        if scan_dates := [
            partition.date
            for partition in changed_partitions
            if not partition.is_height_first
        ]:
            bounds_dfs.append(self._measured(self.spark, scan_dates))
        return reduce(
            DataFrame.union,
            [
                *bounds_dfs,
                self._frame([entry.asDict() for entry in valid_entries]).drop(
                    "fingerprint"
                ),
            ],
        )

    def _measured(self, session: SparkSession, dates: Sequence[str]) -> DataFrame:
        partition_dirs = [f"date={date}" for date in dates]
        heights_df = files.read_parquet_or_empty(
            session, self.folder, struct(block_number=LONG, date=TEXT), partition_dirs
        )
        bounds_df = heights_df.groupBy("date").agg(
            count("*"), F.min("block_number"), F.max("block_number")
        )
        return bounds_df.toDF(*BOUNDS_SCHEMA.names)

    def _frame(self, entries: list[dict]) -> DataFrame:
        if not entries:
            return files.empty_dataframe(self.spark, INDEX_SCHEMA)
        return self.spark.createDataFrame(
            pa.Table.from_pylist(entries, to_arrow_schema(INDEX_SCHEMA)), INDEX_SCHEMA
        )
