"""Load and run tokenizers on executors: ``.json`` files use tokenizers and ``.model`` files use sentencepiece."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    factorize,
    from_bytes,
    segment_sums,
)
from ledger_metrics.llm.texts import slices_by_size, apply_text_udf

# Larger slices benefit more from word deduplication, but encoding uses about 8x the slice size in memory.
ENCODE_BYTES = 8 << 20

# The tokenizer libraries return Python lists, which use about 20x the memory of the input text.
LIBRARY_BYTES = 1 << 19


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _ends_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position follows a known non-whitespace character: visible ASCII, or U+00C0 to U+07FF."""
    last_byte = data.take(positions - 1, mode="clip")
    lead_byte = data.take(positions - 2, mode="clip")
    return ((last_byte > 0x20) & (last_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte < 0xE0)
    )


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces that directly follow a word."""
    spaces = np.flatnonzero(data == 0x20)
    return spaces[_ends_word(data, spaces)]


class Encoder:
    """Base class for tokenizers that encode without adding special tokens, truncating or padding.

    ``splits_at_spaces`` is true if no token spans a safe split point, so text can be split before that space.
    ``restores_space`` is true if the tokenizer prepends a space, so the space at a split point must be dropped.
    """

    size: int
    splits_at_spaces: bool
    restores_space: bool
    id_lists: Callable[[list[str]], list[list[int]]]

    def encode(self, texts: pa.Array, dtype: str) -> pa.Array:
        """Encode each text and pack its token ids into one binary value."""
        chunks = [pa.array([], pa.binary())]
        for row_slice in slices_by_size(
            pc.binary_length(texts).to_numpy(), LIBRARY_BYTES
        ):
            id_lists = self.id_lists(texts[row_slice].to_pylist())
            token_ids = np.fromiter(chain.from_iterable(id_lists), dtype)
            chunks.append(
                from_bytes(
                    token_ids,
                    lengths_to_offsets([len(ids) for ids in id_lists]),
                    pa.binary(),
                )
            )
        return pa.concat_arrays(chunks)


class SentencePieceEncoder(Encoder):
    def __init__(self, file: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.size = self.library.get_piece_size()
        pieces = self.library.id_to_piece(list(range(self.size)))
        self.restores_space = self.library.normalize("a") == "▁a"
        self.splits_at_spaces = self.restores_space and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

    def id_lists(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


class JsonEncoder(Encoder):
    splits_at_spaces = False
    restores_space = False

    def __init__(self, file: bytes) -> None:
        self.library = tokenizers.Tokenizer.from_buffer(file)
        self.library.no_truncation()
        self.library.no_padding()
        self.size = self.library.get_vocab_size()

    def id_lists(self, texts: list[str]) -> list[list[int]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self.library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class ByteLevelEncoder(JsonEncoder):
    """Encoder for plain byte-level BPE, where a word's token ids do not depend on its context.

    Words are deduplicated per slice, so each is encoded only once. Regular words go to tiktoken in a single call,
    using the file's vocabulary as merge ranks. Words containing a special token or a character above U+07FF, which
    the two libraries may classify differently, fall back to the tokenizers library, the reference implementation.
    """

    splits_at_spaces = True

    # Pre-tokenization regex that byte-level BPE applies before merging.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    @staticmethod
    def suits(config: dict) -> bool:
        """Check whether the config is plain byte-level BPE, with no extra options and token ids in merge order."""
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        options = [
            config.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        options += [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        options += [
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        ]
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(options):
            return False
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        return merged_ids == sorted(merged_ids)

    def __init__(self, file: bytes) -> None:
        """Build the tiktoken encoding, mapping the file's placeholders (U+0100 and up) back to non-printing bytes."""
        super().__init__(file)
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        byte_decoder = {
            256 + index: byte
            for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
        }
        added_tokens = self.library.get_added_tokens_decoder()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in self.library.get_vocab().items()
            if rank not in added_tokens
        }
        self.widths = np.zeros(max(ranks.values()) + 1, np.int32)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]
        self.merger = tiktoken.Encoding(
            "words", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _is_ordinary(self, words: pa.Array) -> np.ndarray:
        data, offsets = get_byte_buffers(words)
        is_regular = (
            (data[offsets[:-1]] == 0x20)
            & _ends_word(data, offsets[1:])
            & (segment_sums(data >= 0xE0, offsets) == 0)
        )
        for special_token in self.library.get_added_tokens_decoder().values():
            is_regular &= ~pc.match_substring(words, special_token.content).to_numpy(
                zero_copy_only=False
            )
        return is_regular

    def _merge_together(self, words: pa.Array, dtype: str) -> pa.Array:
        data, offsets = get_byte_buffers(words)
        ids = self.merger.encode_to_numpy(str(data, "utf-8"), disallowed_special=())
        return from_bytes(
            ids.astype(dtype),
            np.searchsorted(lengths_to_offsets(self.widths[ids]), offsets),
            pa.binary(),
        )

    def encode(self, texts: pa.Array, dtype: str) -> pa.Array:
        data, offsets = get_byte_buffers(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[find_safe_split_points(data)] = is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        word_indices, words = factorize(from_bytes(data, split_points, pa.string()))

        is_regular = self._is_ordinary(words)
        chunks = [
            self._merge_together(words.filter(is_regular), dtype),
            super().encode(words.filter(~is_regular), dtype),
        ]
        positions = (
            np.where(
                is_regular,
                np.cumsum(is_regular),
                is_regular.sum() + np.cumsum(~is_regular),
            )
            - 1
        )
        ids, word_offsets = get_byte_buffers(
            pa.concat_arrays(chunks).take(positions).take(word_indices)
        )
        return from_bytes(
            ids, word_offsets[np.searchsorted(split_points, offsets)], pa.binary()
        )


def load_encoder(name: str, file: bytes) -> Encoder:
    if name.endswith(".model"):
        return SentencePieceEncoder(file)
    if name.endswith(".json"):
        return (
            ByteLevelEncoder(file)
            if ByteLevelEncoder.suits(json.loads(file))
            else JsonEncoder(file)
        )
    raise ValueError(f"a tokenizer must be a .json or .model file, not {name}")


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that loads it once per worker process."""
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = load_encoder(path, broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_encoder


def encode_with_eos(
    encoder: Encoder, texts: pa.Array, eos_id: int, id_bytes: int
) -> pa.Array:
    """Encode each text and append ``eos_id``, packing ids as little-endian unsigned integers of ``id_bytes`` bytes."""
    if encoder.size > 256**id_bytes:
        raise ValueError(f"{encoder.size} ids do not fit in {id_bytes} bytes")
    ids = encoder.encode(texts, f"<u{id_bytes}")
    return pc.binary_join_element_wise(ids, eos_id.to_bytes(id_bytes, "little"), b"")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, id_bytes: int = 4
) -> DataFrame:
    """Return ``doc_id`` and binary token ``ids`` for every row. Empty or null text encodes to just ``eos_id``."""
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)
    ids = apply_text_udf(
        lambda texts: encode_with_eos(get_encoder(), texts, eos_id, id_bytes),
        "binary",
        ENCODE_BYTES,
    )
    return docs.select("doc_id", ids.alias("ids"))
