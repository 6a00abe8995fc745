"""Structured Streaming source that reads blocks from chain nodes.

An offset maps each chain to the height consumed so far from each of its nodes. A micro-batch covers the heights
between the maximums of its start and end offsets, fetched in pages by parallel tasks. Spark logs the offset before
running the batch, so a task retry or a restart requests exactly the same heights.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ledger_metrics.schemas import LONG, RAW_BLOCKS, TEXT, struct
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources.node import UNANSWERED, NodePool

Offset = Mapping[str, Sequence[int]]

TIP_COLUMNS = ("tips_before", "tips")
_SOURCE_SCHEMA = struct(
    chain=TEXT, document=TEXT, **dict.fromkeys(TIP_COLUMNS, ArrayType(LONG))
)


@dataclass(frozen=True)
class Subscription:
    """Configuration for the chains to stream.

    Attributes:
        pools: Each chain's nodes and their concurrency. Between runs, add nodes only at the end of a pool.
        start: Starting height for a chain with no previous offset.
        depth: Confirmation depth, or the number of blocks to stay behind each node's tip.
        pages_per_task: Maximum pages per task per micro-batch, so a large backlog is processed incrementally.
    """

    pools: Mapping[str, NodePool]
    start: int = 0
    depth: int = 0
    pages_per_task: int = 100

    def __post_init__(self) -> None:
        check_integer_at_least(start=self.start, depth=self.depth)
        check_integer_at_least(1, pages_per_task=self.pages_per_task)
        if not self.pools:
            raise ValueError("at least one chain is needed")

    def followed(self, offset: Offset, chain: str) -> list[int]:
        """Return a chain's per-node heights. Nodes missing from ``offset`` are treated as not yet consumed."""
        heights = list(offset.get(chain, [self.start - 1]))
        return heights + [min(self.start - 1, *heights)] * (
            len(self.pools[chain].nodes) - len(heights)
        )

    def advanced(self, offset: Offset, chain: str) -> list[int]:
        """Poll the nodes and return their next heights. Heights never decrease, and unresponsive nodes keep theirs."""
        pool = self.pools[chain]
        previous_heights = self.followed(offset, chain)
        try:
            tips = replace(pool, attempts=1).tips(chain)
        except ConnectionError:
            tips = pool.tips(chain)
        height_limit = (
            max(previous_heights)
            + self.pages_per_task * pool.concurrency * pool.page_size
        )
        height_tip_pairs = zip_longest(previous_heights, tips)
        return [
            height if tip is None else max(height, min(tip - self.depth, height_limit))
            for height, tip in height_tip_pairs
        ]


@dataclass
class _NodePartition(InputPartition):
    """The ``pages`` of a chain assigned to one task. Each chain's first partition also emits the tips."""

    chain: str
    tips_before: list[int]
    tips: list[int]
    pages: range
    reports: bool


class _NodeStreamReader(DataSourceStreamReader):
    def __init__(self, subscription: Subscription, offset: Offset) -> None:
        self.subscription = subscription
        self.offset = offset

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        next_heights = {
            chain: self.subscription.advanced(self.offset, chain)
            for chain in self.subscription.pools
        }
        self.offset = {**self.offset, **next_heights}
        return self.offset

    def partitions(self, start: dict, end: dict) -> list[_NodePartition]:
        input_partitions = []
        for chain, pool in self.subscription.pools.items():
            tips_before, tips = (
                self.subscription.followed(offset, chain) for offset in (start, end)
            )
            pages = range(
                (max(tips_before) + 1) // pool.page_size,
                max(tips) // pool.page_size + 1,
            )
            pages = pages if max(tips) > max(tips_before) else range(0)
            num_tasks = max(1, min(pool.concurrency, len(pages)))
            input_partitions += [
                _NodePartition(chain, tips_before, tips, pages[i::num_tasks], i == 0)
                for i in range(num_tasks)
            ]
        return input_partitions

    def read(self, partition: _NodePartition) -> Iterator[pa.RecordBatch]:
        pool = self.subscription.pools[partition.chain]
        schema = to_arrow_schema(_SOURCE_SCHEMA)
        if partition.reports:
            yield pa.record_batch(
                [[partition.chain], [None], [partition.tips_before], [partition.tips]],
                schema,
            )
        for page in partition.pages:
            start = max(max(partition.tips_before) + 1, page * pool.page_size)
            end = min(max(partition.tips), (page + 1) * pool.page_size - 1)
            error_message = f"a node that may hold heights {start} to {end} of {partition.chain} fell silent"
            for documents, unavailable in pool.pieces(
                partition.chain, start, end, partition.tips[: len(pool.nodes)]
            ):
                if any(reason == UNANSWERED for *_, reason in unavailable):
                    raise ConnectionError(error_message)
                if documents:
                    nulls = [None] * len(documents)
                    yield pa.record_batch(
                        [[partition.chain] * len(documents), documents, nulls, nulls],
                        schema,
                    )


def read_node_stream(
    spark: SparkSession, subscription: Subscription, resume_offset: Offset | None = None
) -> DataFrame:
    """Stream blocks from the nodes with the columns of ``RAW_BLOCKS``, emitting each height at most once.

    Every micro-batch also includes one metadata row per chain, with each node's height before (``tips_before``) and
    after (``tips``) the batch. A height is skipped if it is missing from all nodes that have reached it; the metadata
    rows show when a lagging node catches up to it. If a node that might have a height stops responding, the task
    fails and is retried.

    Spark does not give a source its position on restart, so pass the last checkpointed offset as ``resume_offset``.
    """
    source_name = f"chain_nodes_{uuid.uuid4().hex}"

    class NodeSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return _SOURCE_SCHEMA

        def streamReader(self, schema: StructType) -> _NodeStreamReader:
            return _NodeStreamReader(subscription, resume_offset or {})

    # Spark resolves data sources in the thread's active session, which may differ from the reading session.
    for session in (spark, SparkSession.active()):
        session.dataSource.register(NodeSource)
    block = from_json("document", RAW_BLOCKS, {"mode": "FAILFAST"}).alias("block")
    stream_df = (
        spark.readStream.format(source_name).load().select("chain", block, *TIP_COLUMNS)
    )
    return stream_df.select(
        "chain",
        *(f"block.{name}" for name in RAW_BLOCKS.names if name != "chain"),
        *TIP_COLUMNS,
    )
