"""Write token ids in training order to binary shards that a trainer reads sequentially.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed permutation assigns
each sequence a *slot* (its position in training order), and each shard stores a range of slots at a fixed stride.
A slot's file and byte offset can be computed directly, so a trainer needs only its consumed sequence count to resume.

    <folder>/layout.json            metadata needed to read the shards
    <folder>/shard-<number>.bin     little-endian unsigned token ids, no header
    <folder>/index/<shards>/        Parquet, one row per sequence
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    broadcast,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from ledger_metrics.llm.expressions import bind
from ledger_metrics.llm.feistel import permute
from ledger_metrics.llm.texts import text_slices, text_or_empty
from ledger_metrics.llm.tokenizer import (
    ENCODE_BYTES,
    encode_with_eos,
    distribute_encoder,
)
from ledger_metrics.session import configured
from ledger_metrics.sources.files import exists, materialize, scratch_folder, touch

# Number of document hash buckets (lanes) concatenated into the stream. This bounds the size of the offset table.
LANES = 1 << 16

INDEX_SCHEMA = "sequence_id long, slot long, shard long, byte_offset long, n_tokens long, ids_crc32 long"

# Makes Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Layout:
    key: str
    sequence_length: int
    shard_sequences: int
    id_bytes: int
    end_id: int
    n_tokens: int
    fingerprint: int

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _publish(folder: str, name: str, content: bytes | np.ndarray) -> None:
    """Write to a hidden temp file and rename it, so a failed or retried task never publishes a partial file."""
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink:
        sink.write(pa.py_buffer(content))
    fs.move(temp_path, f"{root}/{name}")


def read_layout(folder: str) -> Layout | None:
    fs, root = FileSystem.from_uri(folder)
    if fs.get_file_info(f"{root}/layout.json").type == FileType.NotFound:
        return None
    with fs.open_input_stream(f"{root}/layout.json") as source:
        return Layout(**json.loads(source.read()))


def read_sequences(folder: str, start: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences from slot ``start`` onward, using one seek followed by sequential reads."""
    layout, (fs, root) = read_layout(folder), FileSystem.from_uri(folder)
    if layout is None:
        raise FileNotFoundError(f"{folder} holds no shards")
    for shard, slots in groupby(
        range(start, layout.n_sequences), lambda slot: slot // layout.shard_sequences
    ):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as source:
            source.seek(max(start - shard * layout.shard_sequences, 0) * layout.stride)
            for _ in slots:
                yield np.frombuffer(
                    source.read(layout.stride),
                    f"<u{layout.id_bytes}",
                    layout.sequence_length,
                )


def _encode_lanes(
    docs: DataFrame, tokenizer: str, key: str, end_id: int, id_bytes: int
) -> DataFrame:
    """Tokenize each document into ``lane``, ``before`` (offset in the lane), ``length``, ``ids`` and ``digest``."""
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_per_lane = Counter()
        for batch in text_slices(batches, ENCODE_BYTES):
            ids = encode_with_eos(get_encoder(), batch["text"], end_id, id_bytes)
            lengths = pc.binary_length(ids).to_numpy().astype(np.int64) // id_bytes
            offsets = []
            for lane, length in zip(batch["lane"].to_pylist(), lengths.tolist()):
                offsets.append(tokens_per_lane[lane])
                tokens_per_lane[lane] += length
            yield pa.record_batch(
                {
                    "lane": batch["lane"],
                    "before": offsets,
                    "length": lengths,
                    "ids": ids,
                }
            )

    lane = pmod(xxhash64(lit(key), "doc_id", "text"), lit(LANES))
    partitioned_df = (
        docs.select("doc_id", text_or_empty())
        .withColumn("lane", lane)
        .repartition("lane")
    )
    sorted_df = partitioned_df.sortWithinPartitions("lane", "doc_id", "text").select(
        "lane", "text"
    )
    encoded_df = sorted_df.mapInArrow(
        encode, "lane long, before long, length long, ids binary"
    )
    return encoded_df.withColumn("digest", xxhash64("lane", "before", "ids"))


def _fragments(encoded_df: DataFrame, lanes: DataFrame, layout: Layout) -> DataFrame:
    """Split documents at sequence boundaries into rows of ``slot``, ``offset`` within the sequence, and ``ids``."""

    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            permute(sequence_ids.to_numpy(), layout.n_sequences, layout.key)
        )

    seq_len = layout.sequence_length
    doc_start = col("lane_start") + col("before")
    offsets_df = encoded_df.join(broadcast(lanes), "lane").select(
        doc_start.alias("first"), "length", "ids"
    )
    doc_seq_ids = expr(
        f"sequence(first div {seq_len}, (first + length - 1) div {seq_len})"
    )

    def build_fragment(ids: Column, seq_id: Column) -> Column:
        seq_start = seq_id * seq_len - col("first")
        start = greatest(seq_start, lit(0))
        end = least(seq_start + seq_len, col("length"))
        fragment_ids = substring(
            ids,
            (start * layout.id_bytes + 1).cast("int"),
            ((end - start) * layout.id_bytes).cast("int"),
        )
        return struct(
            seq_id.alias("sequence_id"),
            (start - seq_start).alias("offset"),
            fragment_ids.alias("ids"),
        )

    # Slice the ids before exploding, or every output row would carry a copy of the whole document.
    fragments = offsets_df.select(
        inline(
            bind(
                col("ids"),
                lambda ids: transform(
                    doc_seq_ids, lambda seq_id: build_fragment(ids, seq_id)
                ),
            )
        )
    )
    return fragments.select(
        assign_slots.asNondeterministic()("sequence_id").alias("slot"), "offset", "ids"
    )


def _fill_shards(
    folder: str, layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write shards from fragments and yield their index rows. The input must be grouped by shard."""
    fragments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_fragments in groupby(fragments, itemgetter(0)):
        first_slot = shard * layout.shard_sequences
        slots = np.arange(
            first_slot, min(first_slot + layout.shard_sequences, layout.n_sequences)
        )
        content = np.full(
            (len(slots), layout.sequence_length), layout.end_id, f"<u{layout.id_bytes}"
        )
        for _, slot, offset, ids in shard_fragments:
            content[
                slot - first_slot, offset : offset + len(ids) // layout.id_bytes
            ] = np.frombuffer(ids, content.dtype)
        _publish(folder, _shard_name(shard), content)

        sequence_ids = permute(slots, layout.n_sequences, layout.key, inverse=True)
        index = {
            "sequence_id": sequence_ids,
            "slot": slots,
            "shard": np.full(len(slots), shard),
            "byte_offset": (slots - first_slot) * layout.stride,
            "n_tokens": np.minimum(
                layout.n_tokens - sequence_ids * layout.sequence_length,
                layout.sequence_length,
            ),
            "ids_crc32": [zlib.crc32(sequence) for sequence in content],
        }
        yield pa.record_batch(index)


def _write_wave(
    fragments: DataFrame, folder: str, layout: Layout, shards: range
) -> str:
    """Write a range of shards, unless an earlier run completed it, and return the path of its index."""
    spark = fragments.sparkSession
    index_path = f"{folder}/index/{shards.start:08d}-{shards.stop:08d}"
    if not exists(spark, f"{index_path}/_COMPLETE"):
        sharded_df = fragments.select(
            expr(f"slot div {layout.shard_sequences}").alias("shard"), "*"
        )
        wave_df = sharded_df.filter(col("shard").between(shards.start, shards.stop - 1))
        # Slots are dense, so the range partition bounds are known without a sampling pass.
        n_partitions = min(
            len(shards), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned_df = wave_df.repartitionById(
            n_partitions,
            ((col("shard") - shards.start) * n_partitions / len(shards)).cast("int"),
        )
        index_df = partitioned_df.sortWithinPartitions("shard").mapInArrow(
            partial(_fill_shards, folder, layout), INDEX_SCHEMA
        )
        index_df.write.mode("append").parquet(index_path)
        touch(spark, f"{index_path}/_COMPLETE")
    return index_path


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    id_bytes: int = 2,
    waves: int = 3,
) -> DataFrame:
    """Write all documents to ``folder`` in the order determined by ``key``, and return the sequence index.

    ``folder`` must be an absolute path or URI accessible to every executor. Each task holds one shard in memory.
    Shards are written in up to ``waves`` passes, each shuffling only its own token ids. The output depends only on
    the input rows and arguments, so rerunning the same call after a failure resumes at the first incomplete
    wave. Raises ``ValueError`` if the folder was initialized with different rows or a different layout.

    Every document ends with ``end_id``, which also pads the last sequence of the stream. A null or empty text is
    encoded as that id alone, and a long text spans as many sequences as needed. Duplicate rows and rows with a null
    id are written like any other. Empty input produces no shards and an empty index. Extra columns are ignored,
    regardless of their names.
    """
    spark = docs.sparkSession
    with scratch_folder(spark) as scratch, configured(spark, _SHUFFLE_CLEANUP, "true"):
        encoded_df = materialize(
            _encode_lanes(docs, tokenizer, key, end_id, id_bytes), scratch, "zstd"
        )
        lane_totals = encoded_df.groupBy("lane").agg(
            F.sum("length").alias("tokens"), bit_xor("digest").alias("digest")
        )
        lane_start = F.sum("tokens").over(Window.orderBy("lane")) - col("tokens")
        lanes = materialize(lane_totals.withColumn("lane_start", lane_start), scratch)
        n_tokens, fingerprint = lanes.agg(F.sum("tokens"), bit_xor("digest")).first()

        layout = Layout(
            key,
            sequence_length,
            shard_sequences,
            id_bytes,
            end_id,
            n_tokens or 0,
            fingerprint or 0,
        )
        existing_layout = read_layout(folder)
        if existing_layout is None:
            _publish(folder, "layout.json", json.dumps(asdict(layout)).encode())
        elif existing_layout != layout:
            raise ValueError(
                f"{folder} holds shards of other documents or of another layout"
            )

        fragments = _fragments(encoded_df, lanes.select("lane", "lane_start"), layout)
        shards = range(layout.n_shards)
        wave_size = max(-(-layout.n_shards // waves), 1)
        index_paths = [
            _write_wave(fragments, folder, layout, shards[start : start + wave_size])
            for start in shards[::wave_size]
        ]
    # Deduplicate, since retrying a wave that failed while committing its index appends some rows twice.
    return spark.read.schema(INDEX_SCHEMA).parquet(*index_paths).distinct()
