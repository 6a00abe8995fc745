"""File and Parquet utilities for any file system that Spark supports."""

from __future__ import annotations

import secrets
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Check whether the path is on the local file system rather than HDFS or an object store."""
    return _resolve(spark, path)[0].getUri().getScheme() == "file"


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as a single "{path,path}" string to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(
        f",{listing[1:-1]}".split(f",{filesystem.makeQualified(hadoop_path)}/")[1:]
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _shared_temp_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def work_folder(spark: SparkSession) -> str:
    """Create a temporary directory under ``spark.checkpoint.dir`` that is deleted when the application exits.

    The setting is optional only in local mode, which falls back to the system temporary directory.
    """
    folder = f"{_shared_temp_dir(spark).rstrip('/')}/ledger-metrics-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new temporary directory and delete it when the context exits."""
    folder = work_folder(spark)
    filesystem, hadoop_path = _resolve(spark, folder)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, within: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics. Data
    written ``within`` a scratch directory is deleted along with that directory.
    """
    folder = f"{within or work_folder(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class IterationMaterializer:
    """Materializes each iteration's result and deletes it once the next one is written."""

    def __init__(self) -> None:
        self._held: tuple[SparkSession, str] | None = None

    def hand_on(self, rows: DataFrame) -> DataFrame:
        folder = work_folder(rows.sparkSession)
        materialized_df = materialize(rows, folder)
        self.close()
        self._held = rows.sparkSession, folder
        return materialized_df

    def close(self) -> None:
        """Delete the latest result, which is otherwise kept until the application exits."""
        if self._held:
            filesystem, hadoop_path = _resolve(*self._held)
            filesystem.delete(hadoop_path, True)
            self._held = None


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType, parts: list[str] | None = None
) -> DataFrame:
    """Read a Parquet directory, or only the subdirectories in ``parts``.

    Return an empty DataFrame if the directory does not exist. Other errors propagate.
    """
    if parts == [] or not exists(spark, folder):
        return empty_dataframe(spark, schema)
    if parts is None:
        return spark.read.schema(schema).parquet(folder)
    return (
        spark.read.schema(schema)
        .option("basePath", folder)
        .parquet(*(f"{folder}/{part}" for part in parts))
    )


def append_rows(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    sort_by: str,
    rows_per_file: int,
    rebalance: bool = True,
    options: Mapping[str, object] | None = None,
) -> None:
    """Append rows as sorted Parquet files. Empty input writes no files to a partitioned directory.

    Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks. Disable
    it if the rows are already clustered and evenly distributed.

    Each write stages its files under its own attempt ID. With the default ID, the commit would also
    publish any staged files left by an earlier write that was killed.
    """
    output_df = rows.hint("rebalance", *partition_by) if rebalance else rows
    (
        output_df.sortWithinPartitions(*partition_by, sort_by)
        .write.partitionBy(*partition_by)
        .options(**(options or {}))
        .option("maxRecordsPerFile", rows_per_file)
        .option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .mode("append")
        .parquet(folder)
    )
