"""Parquet storage layer that jobs write to and reports read from."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, nullif, struct, when
from pyspark.sql.types import DataType, StructType

from ledger_metrics import schemas
from ledger_metrics.functions import utc
from ledger_metrics.operators.blocks import filter_block_range
from ledger_metrics.session import run_concurrently
from ledger_metrics.settings import Settings
from ledger_metrics.sources import files
from ledger_metrics.sources.generations import Generations
from ledger_metrics.sources.height_index import HEIGHT_FIRST_PREFIX, HeightIndex
from ledger_metrics.sources.versioned import VersionedTable

CONSENSUS_DEFAULTS = {"contained_store_segment_headers": False, "bundle_count": 0}
LINK_COLUMN = "consensus_block_hash"
RESOLVED_LINKS = schemas.struct(
    block_number=schemas.LONG, consensus_block_hash=schemas.TEXT, update_id=schemas.LONG
)

# Spark writes both null and empty partition values to this partition.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _height_bounds(condition: Column) -> Column:
    """Return the min and max height of the rows matching ``condition``, or null if none match."""
    height = when(condition, col("block_number"))
    return when(bool_or(condition), struct(F.min(height), F.max(height)))


class Store:
    """A data folder with two append-only datasets and any number of derived tables::

        <root>/block_times/chain=<chain>/date=<day>/part-*.parquet
        <root>/offline_operators/date=<day>/part-*.parquet
        <root>/<table>/<version>/part-*.parquet

    After in-place compaction, block times are stored in ``<root>/generations/<number>/block_times`` instead.
    Each chain, dataset and table supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings | None = None
    ) -> None:
        if not str(root).strip():
            raise ValueError("the data folder must not be blank")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.settings = settings or Settings.from_session(spark)
        self.generations = Generations(spark, self.path("generations"))
        self.offline_events_folder = self.path("offline_operators")
        self.resolved_links = self.table("resolved_links", ["block_number"])

    @classmethod
    def temporary(cls, spark: SparkSession, settings: Settings | None = None) -> Store:
        """Create an empty store on shared storage that lasts until the application ends."""
        return cls(spark, files.work_folder(spark), settings)

    @property
    def block_times_folder(self) -> str:
        return f"{self.generations.live() or self.root}/block_times"

    @contextmanager
    def next_generation(self) -> Iterator[Store]:
        """Yield an empty staging store and, on success, publish its block times as the live generation."""
        staging_store = Store(self.spark, self.generations.following(), self.settings)
        yield staging_store
        self.generations.publish(staging_store.root)
        for chain in self.stored_chains():
            self.height_index(chain).keep_up()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, keys: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), keys)

    def stored_chains(self) -> list[str]:
        """List the chains that have a partition in the block times dataset."""
        return list(self._chain_folders())

    def height_index(self, chain: str) -> HeightIndex:
        """Return a chain's index of heights by date. After its first refresh, the store updates it on write."""
        folder = self._chain_folder(chain)
        partition_value = folder.rpartition("/chain=")[2]
        return HeightIndex(
            self.spark, folder, self.table(f"height_index/chain-{partition_value}")
        )

    def offline_height_index(self) -> HeightIndex:
        return HeightIndex(
            self.spark,
            self.offline_events_folder,
            self.table("height_index/offline_operators"),
        )

    def resume_points(self) -> DataFrame:
        """Return each stored ``chain`` and its ``resume_from`` height, from its index or else Parquet footers."""
        resume_dfs = [
            self.height_index(chain)
            .resume_point()
            .select(lit(chain).alias("chain"), "resume_from")
            for chain in self.stored_chains()
        ]
        empty_df = files.empty_dataframe(
            self.spark, schemas.struct(chain=schemas.TEXT, resume_from=schemas.LONG)
        )
        return reduce(DataFrame.unionByName, [*resume_dfs, empty_df]).dropna()

    def read_height_range(
        self, chain: str, start: int | None = None, end: int | None = None
    ) -> DataFrame:
        """Read a chain's block times within optional, inclusive height bounds, pruning date partitions."""
        index = self.height_index(chain)
        df = self._read(
            index.folder, schemas.BLOCK_TIMES, index.days(start, end)
        ).withColumn("chain", lit(chain))
        df = filter_block_range(df, start, end)
        return (
            self.with_resolved_links(df) if chain == self.settings.domain_chain else df
        )

    def read_block_times(
        self,
        chain: str | None = None,
        *,
        with_arrival_id: bool = False,
        as_written: bool = False,
        **extra_fields: DataType,
    ) -> DataFrame:
        """Read all block times for one chain or all chains, filling in resolved links unless ``as_written`` is set.

        Columns missing from a chain's files, including any ``extra_fields``, are read as null.
        """
        extra_fields = (
            {**extra_fields, "arrival_id": schemas.LONG}
            if with_arrival_id
            else extra_fields
        )
        schema = schemas.struct(*schemas.BLOCK_TIMES, **extra_fields)
        if chain in self.settings.chains:
            # Read the partition directly to avoid listing the other chains' files.
            df = self._read(self._chain_folder(chain), schema).withColumn(
                "chain", lit(chain)
            )
        else:
            df = self._read(self.block_times_folder, schema).fillna({"chain": ""})
            df = df if chain is None else df.filter(col("chain") == chain)
        has_links = chain in (None, self.settings.domain_chain)
        return self.with_resolved_links(df) if has_links and not as_written else df

    def with_resolved_links(self, rows: DataFrame) -> DataFrame:
        """Fill in missing consensus links on domain rows from ``resolved_links``, where available."""
        if not self.resolved_links.exists():
            return rows
        # Aggregating makes the join key provably unique, so the optimizer drops the join when the link is unused.
        links_by_height = self.resolved_links.read(RESOLVED_LINKS).groupBy(
            col("block_number").alias("_height")
        )
        joined_df = rows.join(
            links_by_height.agg(F.max(LINK_COLUMN).alias("_link")),
            col("block_number") == col("_height"),
            "left",
        )
        needs_link = (col("chain") == self.settings.domain_chain) & nullif(
            col(LINK_COLUMN), lit("")
        ).isNull()
        return joined_df.withColumn(
            LINK_COLUMN, coalesce(when(needs_link, col("_link")), LINK_COLUMN)
        ).select(rows.columns)

    def read_offline_events(self, *, with_event_index: bool = False) -> DataFrame:
        """Read all offline events. ``event_index`` is null in files produced by other writers."""
        extra_fields = {"event_index": schemas.LONG} if with_event_index else {}
        return self._read(
            self.offline_events_folder,
            schemas.struct(*schemas.OFFLINE_EVENTS, **extra_fields),
        )

    def stored_blocks(self, chain: str, start: int, end: int) -> DataFrame:
        """Return the ``chain``, height and nullable ``arrival_id`` of block times in an inclusive height range."""
        return self._keys_between(
            self.height_index(chain), "arrival_id", start, end
        ).withColumn("chain", lit(chain))

    def stored_events(self, start: int, end: int) -> DataFrame:
        """Return the height and nullable ``event_index`` of offline events in an inclusive height range."""
        return self._keys_between(
            self.offline_height_index(), "event_index", start, end
        )

    def write_block_times(self, rows: DataFrame, *, skip_stored: bool = True) -> None:
        """Append rows partitioned by ``chain`` and ``date``, writing only the columns that apply to each chain.

        With ``skip_stored``, existing rows are skipped, so the write is idempotent and can be retried
        after a crash. Streamed rows are matched on ``arrival_id``, all others on height.
        ``rows`` is evaluated more than once, so cache it if it is expensive to compute.
        """
        is_known_chain = col("chain").isin(*self.settings.chains)
        chain_filters = (col("chain") == chain for chain in self.settings.chains)
        other_bounds, *known_bounds = rows.agg(
            *map(_height_bounds, (~is_known_chain, *chain_filters))
        ).first()
        bounds_by_chain = {
            chain: bounds
            for chain, bounds in zip(self.settings.chains, known_bounds)
            if bounds
        }
        if skip_stored and (bounds_by_chain or other_bounds):
            join_keys = [
                "chain",
                "arrival_id" if "arrival_id" in rows.columns else "block_number",
            ]
            existing_dfs = [
                self.stored_blocks(chain, *bounds)
                for chain, bounds in bounds_by_chain.items()
            ]
            if other_bounds:
                existing_other_df = self.read_block_times(with_arrival_id=True).filter(
                    ~is_known_chain
                )
                existing_dfs.append(
                    filter_block_range(existing_other_df, *other_bounds)
                )
            existing_keys_df = reduce(
                DataFrame.union, (df.select(join_keys) for df in existing_dfs)
            )
            rows = rows.join(
                existing_keys_df.distinct(), join_keys, "left_anti"
            ).select(rows.columns)
        writes = [
            partial(self.append_chain, rows.filter(col("chain") == chain), chain)
            for chain in bounds_by_chain
        ]
        if other_bounds:
            other_chains_df = rows.filter(~is_known_chain).drop(
                LINK_COLUMN, *CONSENSUS_DEFAULTS
            )
            writes.append(partial(self._append_other_chains, other_chains_df))
        run_concurrently(self.spark, writes)

    def append_chain(
        self, rows: DataFrame, chain: str, *, rebalance: bool = True
    ) -> None:
        """Append rows for one of the two configured chains in a single pass. All rows must belong to ``chain``."""
        if chain == self.settings.consensus_chain:
            rows = rows.drop(LINK_COLUMN).fillna(CONSENSUS_DEFAULTS)
        else:
            rows = rows.drop(*CONSENSUS_DEFAULTS).withColumn(
                LINK_COLUMN, nullif(col(LINK_COLUMN), lit(""))
            )
        # Write directly to the chain's partition so that chains can be written concurrently.
        self._append(rows.drop("chain"), self._chain_folder(chain), ["date"], rebalance)
        self.height_index(chain).keep_up()

    def write_offline_events(
        self, rows: DataFrame, *, skip_stored: bool = True
    ) -> None:
        """Append events partitioned by ``date``.

        With ``skip_stored``, events that match an existing row on block number and ``event_index`` are skipped.
        If either side has no index, they are matched on block number alone. ``rows`` is evaluated twice.
        """
        min_height, max_height = rows.agg(
            F.min("block_number"), F.max("block_number")
        ).first()
        if min_height is None:
            return
        if skip_stored:
            existing_keys_df = (
                self.stored_events(min_height, max_height)
                .toDF("_block", "_index")
                .distinct()
            )
            event_index = (
                col("event_index") if "event_index" in rows.columns else lit(None)
            )
            index_matches = coalesce(col("_index") == event_index, lit(True))
            rows = rows.join(
                existing_keys_df,
                (col("_block") == col("block_number")) & index_matches,
                "left_anti",
            )
        self.append_offline_events(rows)

    def append_offline_events(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Append events in a single pass, without deduplication."""
        self._append(rows, self.offline_events_folder, ["date"], rebalance)
        self.offline_height_index().keep_up()

    def _keys_between(
        self, index: HeightIndex, key_column: str, start: int, end: int
    ) -> DataFrame:
        """Read keys in a height range, pruning by the index if it exists and by Parquet footer statistics otherwise."""
        partitions = index.days(start, end) if index.table.exists() else None
        schema = schemas.struct(block_number=schemas.LONG, **{key_column: schemas.LONG})
        df = files.read_parquet_or_empty(self.spark, index.folder, schema, partitions)
        return filter_block_range(df, start, end).select(schema.names)

    def _append_other_chains(self, rows: DataFrame) -> None:
        self._append(rows, self.block_times_folder, ["chain", "date"])
        for chain in set(self.stored_chains()) - set(self.settings.chains):
            self.height_index(chain).keep_up()

    def _chain_folders(self) -> dict[str, str]:
        partition_names = (
            name
            for name in files.entries(self.spark, self.block_times_folder)
            if name.startswith("chain=")
        )
        return {
            unquote(name.removeprefix("chain=")).replace(
                _HIVE_DEFAULT_PARTITION, ""
            ): name
            for name in partition_names
        }

    def _chain_folder(self, chain: str) -> str:
        """Return a chain's partition path.

        Spark escapes special characters in partition values, so unconfigured chains are looked up in the directory
        listing. A chain that is not stored resolves to a nonexistent path.
        """
        partition_name = (
            f"chain={chain}"
            if chain in self.settings.chains
            else self._chain_folders().get(chain, "chain=")
        )
        return f"{self.block_times_folder}/{partition_name}"

    def _append(
        self,
        rows: DataFrame,
        folder: str,
        partition_by: Sequence[str],
        rebalance: bool = True,
    ) -> None:
        options = {"mapreduce.output.basename": HEIGHT_FIRST_PREFIX}
        if self.settings.bloom_filter_bytes:
            bloom_flags = ("enabled#block_number", "enabled#hash", "adaptive.enabled")
            options |= {f"parquet.bloom.filter.{flag}": True for flag in bloom_flags}
            options["parquet.bloom.filter.max.bytes"] = self.settings.bloom_filter_bytes
        rows = rows.select(
            "block_number", *(name for name in rows.columns if name != "block_number")
        )
        files.append_rows(
            rows,
            folder,
            partition_by,
            "block_number",
            self.settings.rows_per_file,
            rebalance,
            options,
        )

    def _read(
        self, folder: str, schema: StructType, partitions: list[str] | None = None
    ) -> DataFrame:
        """Read a dataset, deriving ``timestamp_utc`` because writers store it as either a string or a timestamp."""
        read_schema = schemas.struct(
            *(field for field in schema if field.name != "timestamp_utc")
        )
        df = files.read_parquet_or_empty(self.spark, folder, read_schema, partitions)
        return df.withColumn("timestamp_utc", utc.format_iso_timestamp()).select(
            schema.names
        )
