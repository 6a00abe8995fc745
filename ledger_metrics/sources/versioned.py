"""Replace, append and upsert on plain Parquet, without modifying existing data files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledger_metrics.operators.keyed import latest_per_key
from ledger_metrics.sources import files

VERSION_KINDS = ("changes", "added", "full")
VERSION_NAME_PATTERN = re.compile(rf"(\d{{9}})-({'|'.join(VERSION_KINDS)})")
LATEST_SNAPSHOT_POINTER = "_newest_full"


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each write in a new version folder: ``000000001-full``, ``000000002-changes``, ...

    A version is committed once Spark writes its ``_SUCCESS`` marker, so writes are atomic for readers.
    The current state is the latest full snapshot, with later versions appended or merged on ``keys``.
    Only one writer at a time is supported.

    A table with a long history also records its latest snapshot in a pointer file, so later versions can be found
    by number without a directory listing. A missing, partially written or stale pointer only affects performance.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    max_pending_changes: int = 32

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with ``rows`` and return a DataFrame backed by the new snapshot."""
        version = self._write(rows, "full")
        if _parse_version_number(version) > self.max_pending_changes:
            files.write_text(
                self.spark, f"{self.folder}/{LATEST_SNAPSHOT_POINTER}", version
            )
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{version}")

    def append(self, rows: DataFrame) -> None:
        """Append rows, whose keys must not already exist. An append-only table is read without a shuffle."""
        self._write(rows, "added")

    def upsert(self, rows: DataFrame) -> None:
        """Insert or overwrite rows by key. Only the changes are written, apart from periodic compaction."""
        if not self.keys:
            raise ValueError("a table needs keys to take upserts")
        self._write(rows, "changes")
        if len(self._live_versions()) > self.max_pending_changes:
            self.replace(self.read(rows.schema))

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. If ``schema`` is given, a missing table is read as an empty DataFrame."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        folders = [f"{self.folder}/{version}" for version in self._live_versions()]
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no table has been written to {self.folder}")
            return files.empty_dataframe(self.spark, schema)
        if not any(folder.endswith("changes") for folder in folders[1:]):
            return reader.parquet(*folders)
        version_dfs = [reader.parquet(folder) for folder in folders]
        numbered_dfs = (
            df.withColumn("_version", lit(number))
            for number, df in enumerate(version_dfs)
        )
        merged_df = latest_per_key(
            reduce(DataFrame.unionByName, numbered_dfs), self.keys, "_version"
        )
        return merged_df.select(version_dfs[0].columns)

    def superseded(self) -> list[str]:
        """List the version folders that are no longer read and can be expired by a retention policy."""
        oldest_live_version = self._noted_version() or min(
            self._live_versions(), default=""
        )
        return [
            f"{self.folder}/{version}"
            for version in self._versions()
            if version < oldest_live_version
        ]

    def _versions(self) -> list[str]:
        return [
            name
            for name in files.entries(self.spark, self.folder)
            if VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def _has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}")

    def _noted_version(self) -> str | None:
        try:
            version = (
                files.read_text(self.spark, f"{self.folder}/{LATEST_SNAPSHOT_POINTER}")
                if self._has(LATEST_SNAPSHOT_POINTER)
                else ""
            )
        except Py4JJavaError:
            return None
        return (
            version
            if VERSION_NAME_PATTERN.fullmatch(version)
            and self._has(f"{version}/_SUCCESS")
            else None
        )

    def _recent_versions(self) -> list[str]:
        """List versions, committed or not, from the snapshot pointer onward, or all if there is no valid pointer."""
        version, recent_versions = self._noted_version(), []
        while version:
            recent_versions.append(version)
            version = next(
                filter(
                    self._has,
                    (
                        f"{_parse_version_number(version) + 1:09d}-{kind}"
                        for kind in VERSION_KINDS
                    ),
                ),
                None,
            )
        return recent_versions or self._versions()

    def _live_versions(self) -> list[str]:
        live_versions = []
        for version in reversed(self._recent_versions()):
            if self._has(f"{version}/_SUCCESS"):
                live_versions.insert(0, version)
                if version.endswith("full"):
                    break
        return live_versions

    def _write(self, rows: DataFrame, kind: str) -> str:
        version = f"{max(map(_parse_version_number, self._recent_versions()), default=0) + 1:09d}-{kind}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(f"{self.folder}/{version}")
        return version
