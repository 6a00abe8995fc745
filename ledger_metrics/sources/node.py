"""Fetch decoded blocks from chain nodes, in pages of heights distributed across Spark tasks.

Any node may lag, be missing blocks, time out or truncate a response. A height is therefore reported as
unavailable only after every node has either confirmed that it is missing or stopped responding.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.request import urlopen

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, from_json, greatest, least, lit

from ledger_metrics.schemas import LONG, RAW_BLOCKS, TEXT, struct
from ledger_metrics.settings import check_integer_at_least

# Height ranges that could not be fetched: either no node has them, or a node that might have them did not respond.
UNAVAILABLE_RANGES_SCHEMA = struct(first_height=LONG, last_height=LONG, reason=TEXT)
LACKING, UNANSWERED = "lacking", "unanswered"

_RETRYABLE_ERRORS = (OSError, HTTPException)


class NodeResponse(NamedTuple):
    """Block JSON by height. Omitted heights up to ``reached`` are missing from the node; later ones are unknown."""

    reached: int
    documents: Mapping[int, str]


class Node(Protocol):
    """A source of decoded blocks. Implementations must be picklable and raise ``OSError`` on retryable failures."""

    def tip(self, chain: str) -> int:
        """Return the node's highest block height."""

    def blocks(self, chain: str, start: int, end: int) -> NodeResponse:
        """Return the blocks in an inclusive range, or a prefix of it, each with the columns of ``RAW_BLOCKS``."""


@dataclass(frozen=True)
class UrlNode:
    """A node behind a gateway that serves ``<url>/<chain>/tip`` and ``<url>/<chain>/<start>-<end>``.

    A range response has one JSON line per block and may end with ``{"reached": <height>}``. Without that
    line, the response covers heights up to its highest block.
    """

    url: str
    timeout_s: float = 30.0

    def tip(self, chain: str) -> int:
        return int(self._get(f"{chain}/tip"))

    def blocks(self, chain: str, start: int, end: int) -> NodeResponse:
        covered_end, documents = start - 1, {}
        for line in filter(
            bytes.strip, self._get(f"{chain}/{start}-{end}").splitlines()
        ):
            try:
                record = json.loads(line)
            except ValueError as error:
                raise OSError(f"{self.url} sent a broken line") from error
            if "block_number" in record:
                documents[record["block_number"]] = line.decode()
            covered_end = max(
                covered_end,
                record.get("block_number", record.get("reached", covered_end)),
            )
        return NodeResponse(covered_end, documents)

    def _get(self, resource: str) -> bytes:
        with urlopen(
            f"{self.url.rstrip('/')}/{resource}", timeout=self.timeout_s
        ) as response:
            return response.read()


@dataclass(frozen=True)
class NodePool:
    """Nodes that serve the same chains, with concurrency, paging and retry settings.

    Attributes:
        nodes: Nodes to distribute pages across. Heights that one does not return fail over to the next.
        concurrency: Maximum number of concurrent requests.
        page_size: Maximum heights per request. A failure halves the size of the next request to that node.
        attempts: Consecutive failed requests after which a node is skipped for the rest of a page.
        first_delay_s: Backoff delay after the first failure. It doubles with each further failure.
        max_delay_s: Maximum backoff delay.
    """

    nodes: Sequence[Node]
    concurrency: int = 16
    page_size: int = 500
    attempts: int = 8
    first_delay_s: float = 2.0
    max_delay_s: float = 8.0

    def __post_init__(self) -> None:
        check_integer_at_least(
            1,
            concurrency=self.concurrency,
            page_size=self.page_size,
            attempts=self.attempts,
        )
        if not self.nodes:
            raise ValueError("at least one node is needed")

    def tips(self, chain: str) -> list[int | None]:
        """Return each node's tip, or None for an unresponsive node. Raise ``ConnectionError`` if none respond."""
        tips = [self._tip_of(node, chain) for node in self.nodes]
        if all(tip is None for tip in tips):
            raise ConnectionError(f"no node gave the tip of {chain}")
        return tips

    def tip(self, chain: str) -> int:
        return highest_tip(self.tips(chain))

    def page(
        self, chain: str, start: int, end: int, tips: Sequence[int | None]
    ) -> tuple[list[str], list[tuple]]:
        """Return the blocks in a range that any node has, and ``UNAVAILABLE_RANGES_SCHEMA`` rows for the rest."""
        chunks = list(self.pieces(chain, start, end, tips))
        return [document for documents, _ in chunks for document in documents], [
            row for _, rows in chunks for row in rows
        ]

    def pieces(
        self, chain: str, start: int, end: int, tips: Sequence[int | None]
    ) -> Iterator[tuple[list[str], list[tuple]]]:
        """Yield a ``page`` in non-empty chunks: new blocks as each response arrives, then any unavailable ranges."""
        heights = np.arange(start, end + 1)
        is_fetched = np.zeros(len(heights), bool)
        is_pending = np.array(
            [heights <= (end if tip is None else tip) for tip in tips]
        )
        failures = np.array([self.attempts * (tip is None) for tip in tips])
        request_sizes = [self.page_size] * len(tips)
        node_order = np.roll(np.arange(len(tips)), -(start // self.page_size))
        while candidates := [
            i for i in node_order if failures[i] < self.attempts and is_pending[i].any()
        ]:
            node_idx = min(candidates, key=failures.__getitem__)
            self._pause(failures[node_idx])
            pending_heights = heights[is_pending[node_idx]]
            low, high = int(pending_heights[0]), int(
                pending_heights[
                    np.searchsorted(
                        pending_heights, pending_heights[0] + request_sizes[node_idx]
                    )
                    - 1
                ]
            )
            try:
                covered_end, documents = self.nodes[node_idx].blocks(chain, low, high)
            except _RETRYABLE_ERRORS:
                covered_end, documents = low - 1, {}
            if covered_end < low:
                failures[node_idx], request_sizes[node_idx] = (
                    failures[node_idx] + 1,
                    (high - low) // 2 + 1,
                )
                continue
            new_indices = [
                height - start
                for height in documents
                if low <= height <= high and not is_fetched[height - start]
            ]
            is_pending[node_idx, : min(covered_end, high) - start + 1] = False
            is_pending[:, new_indices], is_fetched[new_indices] = False, True
            failures[node_idx], request_sizes[node_idx] = 0, min(
                2 * request_sizes[node_idx], self.page_size
            )
            if new_indices:
                yield [documents[start + index] for index in new_indices], []

        if is_pending.all(axis=0).any():
            raise ConnectionError(
                f"no node answered for height {heights[is_pending.all(axis=0)][0]} of {chain}"
            )
        is_unanswered = is_pending.any(axis=0)
        masks_by_reason = {
            LACKING: ~is_unanswered & ~is_fetched,
            UNANSWERED: is_unanswered,
        }
        if unavailable := [
            (*bounds, reason)
            for reason in masks_by_reason
            for bounds in _contiguous_ranges(masks_by_reason[reason], start)
        ]:
            yield [], unavailable

    def _tip_of(self, node: Node, chain: str) -> int | None:
        for failures in range(self.attempts):
            self._pause(failures)
            try:
                return node.tip(chain)
            except _RETRYABLE_ERRORS:
                continue
        return None

    def _pause(self, failures: int) -> None:
        if failures:
            # Add jitter so that tasks do not all retry at the same time.
            time.sleep(
                min(self.first_delay_s * 2.0 ** (failures - 1), self.max_delay_s)
                * random.uniform(0.5, 1)
            )


def highest_tip(tips: Sequence[int | None]) -> int:
    return max(tip for tip in tips if tip is not None)


def _contiguous_ranges(mask: np.ndarray, start: int) -> list[list[int]]:
    """Return the first and last height of each contiguous run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return (boundaries.reshape(-1, 2) + [start, start - 1]).tolist()


def height_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    check_integer_at_least(start=start, end=end)
    bounds = lit(start).cast(LONG).alias("first_height"), lit(end).cast(LONG).alias(
        "last_height"
    )
    return spark.range(0, int(start <= end), numPartitions=1).select(*bounds)


def fetch_ranges(
    ranges_df: DataFrame, pool: NodePool, chain: str, tips: Sequence[int | None]
) -> DataFrame:
    """Fetch each ``first_height`` to ``last_height`` range, returning one row per ``block`` or unavailable range.

    Unavailable ranges use the columns of ``UNAVAILABLE_RANGES_SCHEMA``. Every action refetches the data, so
    materialize the result first. A task buffers one response at a time, and a retried task refetches its pages.
    Pages are assigned round-robin, so a run of large blocks is spread across all tasks.
    """

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["document", *UNAVAILABLE_RANGES_SCHEMA.names]
        arrow_types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        for start, end in (
            page for batch in batches for page in zip(*batch.to_pydict().values())
        ):
            for documents, unavailable in pool.pieces(chain, start, end, tips):
                rows = [(document, None, None, None) for document in documents] + [
                    (None, *row) for row in unavailable
                ]
                yield pa.record_batch(
                    [
                        pa.array(column, arrow_type)
                        for column, arrow_type in zip(zip(*rows), arrow_types)
                    ],
                    column_names,
                )

    page_size = pool.page_size
    pages_df = ranges_df.withColumn(
        "page",
        explode(
            expr(f"sequence(first_height div {page_size}, last_height div {page_size})")
        ),
    )
    partitioned_df = pages_df.repartitionById(
        pool.concurrency, (col("page") % pool.concurrency).cast("int")
    ).select(
        greatest("first_height", col("page") * page_size).alias("first"),
        least("last_height", (col("page") + 1) * page_size - 1).alias("last"),
    )
    responses_df = partitioned_df.mapInArrow(
        fetch_pages, struct(*struct(document=TEXT), *UNAVAILABLE_RANGES_SCHEMA)
    )
    return responses_df.select(
        from_json("document", RAW_BLOCKS, {"mode": "FAILFAST"}).alias("block"),
        *UNAVAILABLE_RANGES_SCHEMA.names,
    )


def fetch_blocks(
    spark: SparkSession, pool: NodePool, chain: str, start: int, end: int
) -> DataFrame:
    """Fetch the blocks in an inclusive height range, omitting unavailable heights. See ``fetch_ranges``."""
    responses_df = fetch_ranges(
        height_range(spark, start, end), pool, chain, pool.tips(chain)
    )
    return responses_df.filter(col("reason").isNull()).select("block.*")
