"""Exact substring deduplication: remove long passages found in earlier documents, using a compacted de Bruijn graph.

See ``de_bruijn`` for terminology. The number of joins is independent of passage length:

1. An edge can be a duplicate only if its anchor occurs in multiple documents. Runs of such edges are the *walks*.
2. Group the walks' node visits by node to find the junctions.
3. Join with the junctions to split each walk into *unitigs*, or non-branching paths (Minkin et al., 2017). Walks
   that share an edge share its whole unitig, so one row represents all of its edges.
4. Join on unitig to give each occurrence the position of the first one. Unitigs that are adjacent in both
   documents are merged into one span.
5. Verify the words of each span against those of its source, so no result depends on a short hash alone.

Duplicates are never joined pairwise, and every join on a potentially hot key is salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    inline_outer,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sha2,
    split,
    struct,
    transform,
    unhex,
)

from ledger_metrics.llm.arrays import lengths_to_offsets
from ledger_metrics.llm.bloom import BloomFilter
from ledger_metrics.llm.de_bruijn import Graph, covered, join_words
from ledger_metrics.llm.skew import replicate_for_salts, salted_join, with_lanes
from ledger_metrics.llm.texts import split_words, text_slices, text_or_empty
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources.files import (
    IterationMaterializer,
    materialize,
    scratch_folder,
)

MIN_WORDS = 50

# ``variant`` is a hash of the text that distinguishes rows with the same id.
_ROW_KEY = ["doc_id", "variant"]
_ROW_KEY_SCHEMA = "doc_id long, variant int"
_UNITIG_COLUMNS = ["node", "path", "edges"]
_SPAN_COLUMNS = ["walk", "start", "length"]

# When sizing salt buckets, hashing this many words counts as one row.
_WORDS_PER_ROW = 100

# Hash seeds to try in order. A retry is needed only if two different paths collide on all their hashes.
_SEEDS = (0, 1, 2)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        F.hash(text_or_empty()).alias("variant"),
        text_or_empty(),
    )


def _split_by_candidate_ids(
    texts: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split texts into those whose id may be in ``lookup_df`` and the rest, which can skip the join's shuffle."""
    is_candidate = BloomFilter.of(lookup_df.select("doc_id")).passes(
        coalesce("doc_id", lit(0))
    )
    return texts.filter(is_candidate), texts.filter(~is_candidate)


def _walks(texts: DataFrame, graph: Graph, scratch: str) -> DataFrame:
    """Return the text ranges that may contain duplicate edges, each with a unique ``walk`` id."""
    with scratch_folder(texts.sparkSession) as temp_dir:
        anchors = materialize(
            texts.mapInArrow(
                graph.anchors, f"{_ROW_KEY_SCHEMA}, anchor long, start int, length int"
            ),
            temp_dir,
        )
        is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
        anchor_counts = anchors.groupBy("anchor").agg(
            is_shared, count("*").alias("weight")
        )
        shared_anchors = materialize(
            anchor_counts.filter("is_shared").drop("is_shared"), temp_dir
        )
        runs_agg = collect_set(struct("start", "length")).alias("runs")
        runs = materialize(
            salted_join(anchors, shared_anchors, ["anchor"], "doc_id")
            .groupBy(_ROW_KEY)
            .agg(runs_agg),
            temp_dir,
        )
        candidates = _split_by_candidate_ids(texts, runs)[0].join(runs, _ROW_KEY)
        walks = candidates.mapInArrow(
            graph.walks, f"{_ROW_KEY_SCHEMA}, start int, text string"
        )
        return materialize(
            walks.withColumn("walk", monotonically_increasing_id()), scratch
        )


def _unitigs(
    walks: DataFrame, graph: Graph, materializer: IterationMaterializer
) -> DataFrame:
    """Return each unitig occurrence with its position, first ``node``, ``path`` hash and number of ``edges``.

    A node hash collision creates a spurious junction. This is harmless because it splits all walks consistently.
    """
    visits = walks.select("text").mapInArrow(graph.turns, "node long, turn long")
    nodes = visits.groupBy("node").agg(
        (F.min("turn") < F.max("turn")).alias("branches"), count("*").alias("weight")
    )
    with scratch_folder(walks.sparkSession) as temp_dir:
        junctions = materialize(nodes.filter("branches").drop("branches"), temp_dir)
        split_candidates = walks.select("walk", "doc_id", "start", "text").mapInArrow(
            partial(graph.stops, BloomFilter.of(junctions.select("node"))),
            "walk long, doc_id long, start int, step int, node long, trail long, is_end boolean",
        )
        split_candidates = materialize(
            split_candidates.withColumn("start", col("start") + col("step")).drop(
                "step"
            ),
            temp_dir,
        )
        split_points = salted_join(
            split_candidates.filter("NOT is_end"), junctions, ["node"], "walk"
        ).unionByName(split_candidates.filter("is_end"))
        walk_window = Window.partitionBy("walk").orderBy("start")
        path_hash = lead("trail").over(walk_window).bitwiseXOR(col("trail"))
        n_edges = lead("start").over(walk_window) - col("start")
        paths = split_points.select(
            "walk",
            "doc_id",
            "start",
            "node",
            path_hash.alias("path"),
            n_edges.alias("edges"),
        )
        return materializer.hand_on(paths.dropna(subset="edges"))


def _merge_unitigs_into_spans(
    unitigs: DataFrame, graph: Graph, scratch: str
) -> DataFrame:
    """Merge unitigs that are consecutive both in a walk and at their first occurrence into maximal spans."""
    sources = unitigs.groupBy(_UNITIG_COLUMNS).agg(
        F.min(struct("doc_id", "start", "walk")).alias("source"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("weight"),
    )
    shared_unitigs = materialize(
        sources.filter("source.doc_id < last_id").drop("last_id"), scratch
    )
    duplicates = (
        salted_join(unitigs, shared_unitigs, _UNITIG_COLUMNS, "walk")
        .filter("source.doc_id < doc_id")
        .select(
            "walk",
            "start",
            "edges",
            col("source.walk").alias("source_walk"),
            (col("source.start") - col("start")).alias("shift"),
        )
    )
    alignment_keys = ["walk", "source_walk", "shift"]
    cumulative_gap = (
        col("start")
        + col("edges")
        - F.sum("edges").over(Window.partitionBy(alignment_keys).orderBy("start"))
    )
    runs = duplicates.withColumn("skipped", cumulative_gap).groupBy(
        *alignment_keys, "skipped"
    )
    length = (F.sum("edges") + graph.k - 1).cast("int")
    return runs.agg(F.min("start").alias("start"), length.alias("length")).drop(
        "skipped"
    )


def _digests(spans: DataFrame, walks: DataFrame) -> DataFrame:
    """Add the document key and a SHA-256 ``digest`` of the words to each span of a walk.

    Walks with many distinct spans are salted according to the number of words to hash.
    """
    walk_weights = spans.groupBy("walk").agg(
        F.sum(ceil(col("length") / _WORDS_PER_ROW)).alias("weight")
    )
    salted_spans = with_lanes(spans, walk_weights, ["walk"], struct("start", "length"))
    grouped_spans = salted_spans.groupBy("walk", "lane").agg(
        collect_list(struct("start", "length", "weight")).alias("reads")
    )

    def with_digest(span: Column) -> Column:
        words = F.slice("words", span["start"] - col("start") + 1, span["length"])
        return span.withField("digest", unhex(sha2(array_join(words, " "), 256)))

    # Wrap the split in a generator (explode) so that it runs once per row instead of once per span.
    joined_df = grouped_spans.join(
        replicate_for_salts(walks, walk_weights, ["walk"]), ["walk", "lane"]
    )
    words_df = joined_df.withColumn("words", explode(array(split("text", " "))))
    return words_df.select(
        "walk", *_ROW_KEY, inline_outer(transform("reads", with_digest))
    )


def _verify_spans(spans: DataFrame, walks: DataFrame, scratch: str) -> DataFrame:
    """Return spans in document coordinates, with ``is_verified`` set where the SHA-256 matches the source's.

    Each source span is hashed once, regardless of how many duplicates it has.
    """
    duplicate_location = struct(lit(False).alias("is_source"), "walk", "start")
    source_location = struct(lit(True), "source_walk", col("start") + col("shift"))
    locations = inline(
        array(
            duplicate_location,
            source_location.cast("struct<is_source: boolean, walk: long, start: int>"),
        )
    )
    occurrences = spans.select(
        struct("walk", "start").alias("span"), "length", locations
    )
    distinct_spans = materialize(
        occurrences.groupBy(_SPAN_COLUMNS).agg(count("*").alias("weight")), scratch
    )
    digests = salted_join(
        occurrences,
        materialize(_digests(distinct_spans, walks), scratch),
        _SPAN_COLUMNS,
        "span",
    )
    duplicate_columns = {
        "doc_id": "doc_id",
        "variant": "variant",
        "start": "start",
        "length": "length",
    }
    source_columns = {"source_id": "doc_id", "source_start": "start"}
    return (
        digests.groupBy("span")
        .agg(
            *(
                min_by(column, "is_source").alias(name)
                for name, column in duplicate_columns.items()
            ),
            *(
                max_by(column, "is_source").alias(name)
                for name, column in source_columns.items()
            ),
            (F.min("digest") == F.max("digest")).alias("is_verified"),
        )
        .drop("span")
    )


def _find_repeats(texts: DataFrame, min_words: int) -> DataFrame:
    check_integer_at_least(2, min_words=min_words)
    for seed in _SEEDS:
        graph = Graph(min_words, seed)
        with scratch_folder(texts.sparkSession) as scratch, closing(
            IterationMaterializer()
        ) as materializer:
            walks = _walks(texts.dropna(subset="doc_id"), graph, scratch)
            spans = materializer.hand_on(
                _merge_unitigs_into_spans(
                    _unitigs(walks, graph, materializer), graph, scratch
                )
            )
            spans = materialize(_verify_spans(spans, walks, scratch))
        if spans.filter("NOT is_verified").isEmpty():
            return spans.drop("is_verified")
    raise RuntimeError("different passages had equal hashes under every seed")


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return spans of at least ``min_words`` words that also occur in a document with a lower id.

    Each row has ``doc_id``, ``start`` and ``length`` (in words), plus ``source_id`` and ``source_start``, which locate
    the first occurrence of the span's ``min_words``-word windows. Spans with different sources may overlap. See
    ``remove_repeated_spans`` for edge cases.
    """
    return _find_repeats(_select_texts(docs), min_words).drop("variant")


def _remove_span_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, offsets = split_words(batch["text"])
        keep_mask = ~covered(batch["spans"], offsets)
        retained_offsets = lengths_to_offsets(keep_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - retained_offsets),
                "text": join_words(words.filter(keep_mask), retained_offsets),
            }
        )


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``, joined by single spaces.

    A word is removed if it is in a run of ``min_words`` words that also occurs in the original text of a document with
    a lower id. Words are split on ASCII whitespace and compared exactly. Null and blank texts have no words. Long
    texts are read in full, and each must fit in a task's memory.

    Repetition within a document is preserved. Rows that share an id are evaluated separately and are not deduplicated
    against each other. Rows with a null id neither lose words nor cause removals. Extra columns are ignored,
    regardless of their names, and empty input produces an empty result.
    """
    texts = _select_texts(docs)
    spans_agg = collect_set(struct("start", "length")).alias("spans")
    spans = materialize(
        _find_repeats(texts, min_words).groupBy(_ROW_KEY).agg(spans_agg)
    )
    candidates, non_candidates = _split_by_candidate_ids(texts, spans)
    texts_with_spans = candidates.join(spans, _ROW_KEY, "left").unionByName(
        non_candidates, allowMissingColumns=True
    )
    return texts_with_spans.drop("variant").mapInArrow(
        _remove_span_words, "doc_id long, n_words long, n_removed long, text string"
    )
