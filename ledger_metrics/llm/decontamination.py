"""Detect benchmark contamination with greedy string tiling, including reordered or partly reworded items.

A *seed* is an n-gram of ``min_match`` words, ignoring case and punctuation. Every tile consists of seeds shared by
both texts, so a single pass reduces each document to the spans that match a Bloom filter of the benchmark's seeds.
Document and item seeds are then joined to generate candidate pairs, and each pair is tiled. The benchmark can be
any size, because only the size-bounded filter is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    row_number,
    size,
    when,
    xxhash64,
)

from ledger_metrics.llm.arrays import (
    list_array,
    segment_ids,
    concat_ranges,
    struct_array,
)
from ledger_metrics.llm.bloom import BloomFilter
from ledger_metrics.llm.skew import salted_join
from ledger_metrics.llm.texts import (
    apply_text_udf,
    text_slices,
    text_or_empty,
    window_hashes,
    word_hashes,
)
from ledger_metrics.llm.tiling import greedy_tiles
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.sources.files import materialize, scratch_folder

_TILES_SCHEMA = "array<struct<length: int, item_start: int, doc_start: int>>"

# Scripts written without spaces between words. Each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 "), str.isalnum
    )


def _compute_seeds(
    words: np.ndarray, offsets: np.ndarray, widths: Iterable[int]
) -> tuple[np.ndarray, ...]:
    """Return the hash, start position and width of every n-gram of the given ``widths``."""
    windows = [(*window_hashes(words, offsets, width)[:2], width) for width in widths]
    return tuple(
        map(np.concatenate, zip(*(np.broadcast_arrays(*window) for window in windows)))
    )


def _tokenize_items(min_match: int, texts: pa.Array) -> pa.Array:
    words, offsets = _hash_words(texts)
    seeds, starts, widths = _compute_seeds(words, offsets, range(1, min_match + 1))
    selected = np.flatnonzero(
        widths == np.minimum(np.diff(offsets), min_match)[segment_ids(offsets)[starts]]
    )
    selected = selected[np.argsort(starts[selected])]
    seed_lists = list_array(
        seeds[selected].view(np.int64), np.searchsorted(starts[selected], offsets)
    )
    return struct_array(
        item_words=list_array(words.view(np.int64), offsets), seeds=seed_lists
    )


def _extract_excerpts(
    known: BloomFilter, widths: set[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document with a Bloom filter hit, yield the matching ``seeds``, their ``words`` and ``positions``."""
    for batch in text_slices(batches):
        words, offsets = _hash_words(batch["text"])
        seeds, starts, lengths = _compute_seeds(words, offsets, widths)
        hits = np.flatnonzero(known.may_hold(seeds))
        hits = hits[np.argsort(starts[hits], kind="stable")]
        word_indices = np.unique(concat_ranges(starts[hits], lengths[hits]))
        excerpt_offsets = np.searchsorted(word_indices, offsets)
        excerpts = {
            "doc_id": batch["doc_id"],
            "seeds": list_array(
                seeds[hits].view(np.int64), np.searchsorted(starts[hits], offsets)
            ),
            "words": list_array(words[word_indices].view(np.int64), excerpt_offsets),
            "positions": list_array(
                word_indices - offsets[segment_ids(excerpt_offsets)], excerpt_offsets
            ),
        }
        yield pa.record_batch(excerpts).filter(np.diff(excerpt_offsets) > 0)


def _min_covered_words(n_words: Column, min_coverage: float) -> Column:
    return greatest(ceil(n_words * min_coverage - 1e-9), lit(1))


def _telling_seeds(
    items: DataFrame, doc_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Prefix-filter each item's seeds, dropping the most frequent in the corpus while they cover under ``min_coverage``.

    Any document that reaches ``min_coverage`` must contain a remaining seed, so no match is lost, and boilerplate
    shared by many items and documents generates no candidate pairs.
    """
    item_seeds = items.select(
        "item",
        _min_covered_words(size("item_words"), min_coverage).alias("needed"),
        posexplode(arrays_zip("item_words", "seeds")["seeds"]).alias(
            "position", "seed"
        ),
    )
    item_seeds = lookup(
        item_seeds, doc_seeds.groupBy("seed").agg(count("*").alias("holders")), ["seed"]
    )

    window = Window.partitionBy("item")
    seed_rank = when(
        col("seed").isNotNull(),
        row_number().over(window.orderBy(desc("holders"), "position")),
    )
    first_covering_rank = F.min("turn").over(
        window.orderBy("position").rowsBetween(1 - min_match, 0)
    )
    reaches_coverage = row_number().over(window.orderBy("covered_in_turn")) == col(
        "needed"
    )
    ranked = item_seeds.withColumn("turn", seed_rank).withColumn(
        "covered_in_turn", first_covering_rank
    )
    ranked = ranked.withColumn("enough", when(reaches_coverage, col("covered_in_turn")))
    ranked = ranked.withColumn("enough", F.max("enough").over(window))
    return ranked.filter(
        (col("turn") >= col("enough")) & col("holders").isNotNull()
    ).select("item", "seed")


def _match_tiles(
    item: list[int], words: list[int], positions: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item against a document excerpt, inserting a ``None`` sentinel at each gap in the excerpt."""
    tokens, doc_positions = [], []
    for word, position in zip(words, positions):
        if doc_positions and doc_positions[-1] != position - 1:
            tokens.append(None)
            doc_positions.append(None)
        tokens.append(word)
        doc_positions.append(position)
    tiles = greedy_tiles(item, tokens, min(min_match, len(item)))
    return [
        (length, item_start, doc_positions[token_start])
        for length, item_start, token_start in tiles
    ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``tiles`` cover at least ``min_coverage`` of the item's words.

    ``benchmark`` has ``item_id`` and ``text`` columns. Tiles span at least ``min_match`` words and are indexed by word
    position. Shorter items match wherever they appear in full, so exclude items that are just common words.

    Null or empty texts match nothing, and long texts are not truncated. Ties go to the earliest match. Duplicate
    rows in either input produce one output row, and extra columns are ignored regardless of name. Documents with a
    null id are skipped; items with a null id are still matched.
    """
    docs = docs.select(col("doc_id").cast("long"), text_or_empty()).filter(
        col("doc_id").isNotNull()
    )

    @arrow_udf(_TILES_SCHEMA)
    def compute_tiles(
        items: pa.Array, words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tiles = [
            _match_tiles(*(value.as_py() for value in row), min_match)
            for row in zip(items, words, positions)
        ]
        return pa.array(
            tiles,
            pa.list_(
                pa.struct(
                    dict.fromkeys(("length", "item_start", "doc_start"), pa.int32())
                )
            ),
        )

    with scratch_folder(docs.sparkSession) as scratch:
        tokenized = apply_text_udf(
            partial(_tokenize_items, min_match),
            "item_words array<long>, seeds array<long>",
        ).alias("read")
        items = benchmark.select("item_id", text_or_empty()).distinct()
        items = items.select(
            "item_id", xxhash64("item_id", "text").alias("item"), tokenized
        )
        items = materialize(items.select("item_id", "item", "read.*"), scratch)

        short_widths = (
            items.select(size("item_words").alias("width"))
            .filter(col("width").between(1, min_match))
            .distinct()
        )
        widths = {min_match, *(row.width for row in short_widths.collect())}
        probe = partial(
            _extract_excerpts,
            BloomFilter.of(items.select(explode("seeds")), bits_per_key=256),
            widths,
        )
        excerpts = docs.mapInArrow(
            probe,
            "doc_id long, seeds array<long>, words array<long>, positions array<long>",
        )
        excerpts = materialize(excerpts, scratch)

        doc_seeds = excerpts.select(
            "doc_id", explode(array_distinct("seeds")).alias("seed")
        )
        selective_seeds = materialize(
            _telling_seeds(items, doc_seeds, min_match, min_coverage).distinct(),
            scratch,
        )
        pairs = materialize(
            doc_seeds.join(selective_seeds, "seed").select("doc_id", "item").distinct(),
            scratch,
        )
        matched_items = items.drop("seeds").join(
            pairs.groupBy("item").agg(count("*").alias("weight")), "item"
        )
        candidates = salted_join(
            pairs, materialize(matched_items, scratch), ["item"], "doc_id"
        ).join(excerpts, "doc_id")
        tiled = candidates.withColumn(
            "tiles",
            compute_tiles.asNondeterministic()("item_words", "words", "positions"),
        )

        n_covered = aggregate("tiles.length", lit(0), lambda acc, x: acc + x)
        n_words = size("item_words")
        overlaps = tiled.filter(
            n_covered >= _min_covered_words(n_words, min_coverage)
        ).withColumn("coverage", n_covered / n_words)
        return materialize(
            overlaps.select("doc_id", "item_id", "coverage", "tiles").distinct()
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_overlaps``, preserving all columns. Rows with a null id are kept."""
    contaminated_ids = find_benchmark_overlaps(
        docs, benchmark, min_match, min_coverage
    ).select("doc_id")
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )
