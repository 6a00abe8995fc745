"""Document scoring with a log-bilinear language model and an add-one smoothed unigram baseline.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The model predicts *symbols*:
each frequent word has its own symbol, and all other words are hashed into a few hundred buckets by their last two
bytes. A word's probability is its symbol's probability times its add-one smoothed share of that symbol's count, so
the probabilities of all known words, plus one unknown word per bucket, sum to 1.

The vocabulary is a DataFrame of any size. Tasks hold only the most frequent words in memory; counts for the
remaining words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from ledger_metrics.llm.arrays import (
    get_byte_buffers,
    factorize,
    list_array,
    mix64,
    segment_sums,
    struct_array,
)
from ledger_metrics.llm.log_bilinear import Examples, LogBilinear, Trainer
from ledger_metrics.llm.skew import salted_lookup
from ledger_metrics.llm.texts import split_words, text_slices, text_or_empty
from ledger_metrics.sources.files import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

N_SUFFIX_BUCKETS = 256

_COUNT_BATCH_BYTES = 8 << 20
_MODEL_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ModelShape:
    """Per-task size limits. ``symbols`` is (target, near context, far context), each including ``N_SUFFIX_BUCKETS``."""

    symbols: tuple[int, int, int] = (4096, 2048, 512)
    dimensions: int = 11
    min_count: int = 8
    shipped_words: int = 100_000
    merges: int = 4
    shard_tokens: int = 1_000_000


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the token ids, the distinct tokens, and each text's token offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    token_ids, distinct_words = factorize(words)
    distinct_tokens = pa.concat_arrays(
        [distinct_words, pa.array([END_TOKEN], distinct_words.type)]
    )
    return (
        np.insert(token_ids, offsets[1:], len(distinct_words)),
        distinct_tokens,
        offsets + np.arange(len(offsets)),
    )


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    data, offsets = get_byte_buffers(words)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    lengths = np.diff(offsets)
    suffixes = padded[offsets[1:]].astype(np.uint64) * (lengths > 1) * 256 + padded[
        offsets[1:] + 1
    ] * (lengths > 0)
    return (mix64(suffixes) % np.uint64(N_SUFFIX_BUCKETS)).astype(np.int32)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words in descending count order, and the number of target, near and far symbols."""

    words: pa.Array
    counts: np.ndarray
    symbols: tuple[int, int, int]

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or the lexicon size if it is missing. ``words`` must be distinct."""
        ranks = np.full(len(words) + 1, len(self.words), np.int32)
        ranks[pc.index_in(self.words, words).fill_null(len(words)).to_numpy()] = (
            np.arange(len(self.words))
        )
        return ranks[:-1]

    def examples(
        self,
        token_ids: np.ndarray,
        words: pa.Array,
        ranks: np.ndarray,
        offsets: np.ndarray,
    ) -> Examples:
        """Build one example per token, padding the context at the start of each text with end tokens."""
        buckets = _suffix_buckets(words)
        target, near, far = (
            np.where(
                N_SUFFIX_BUCKETS + ranks < limit, N_SUFFIX_BUCKETS + ranks, buckets
            )
            for limit in self.symbols
        )
        far_token_ids = np.roll(token_ids, 2)
        far_token_ids[offsets[:-1]] = len(words) - 1
        return Examples(
            target[token_ids], near[np.roll(token_ids, 1)], far[far_token_ids]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``vocabulary`` holds every training ``word`` and its ``count``; ``masses`` holds each symbol's add-one count.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    masses: np.ndarray
    network: LogBilinear


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, _COUNT_BATCH_BYTES):
        token_ids, words, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {
                "word": words,
                "ending": _suffix_buckets(words),
                "count": np.bincount(token_ids),
            }
        )


def _deterministic_slices(texts: Iterable[str]) -> Iterator[pa.Array]:
    """Yield slices whose boundaries depend only on the texts, not on how the input was batched."""
    buffer, size = [], 0
    for text in texts:
        if size >= _MODEL_BATCH_BYTES:
            yield pa.array(buffer)
            buffer, size = [], 0
        buffer.append(text)
        size += len(text) + 1
    yield pa.array(buffer)


def _train_replicas(
    lexicon: Lexicon,
    network: LogBilinear,
    squares: np.ndarray,
    turn: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in text_slices(batches)
        for row in zip(*batch.to_pydict().values())
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        trainer = Trainer(network, squares, [turn, shard])
        for texts in _deterministic_slices(text for _, text in shard_rows):
            token_ids, words, offsets = _tokenize(texts)
            trainer.learn(
                lexicon.examples(token_ids, words, lexicon.ranks(words), offsets)
            )
        updated_rows = np.flatnonzero(trainer.uses)
        state = np.column_stack([trainer.model.weights, trainer.squares])[updated_rows]
        values = list_array(
            state.ravel(), np.arange(len(updated_rows) + 1) * state.shape[1]
        )
        yield pa.record_batch(
            {"row": updated_rows, "uses": trainer.uses[updated_rows], "state": values}
        )


def _train(
    docs: DataFrame, lexicon: Lexicon, network: LogBilinear, merges: int, n_shards: int
) -> LogBilinear:
    """Train for one epoch in ``merges`` rounds. Each round trains a replica per shard and averages them in Spark.

    A row's hash determines its round, its shard and its order within the shard, and sums use exact decimals. The
    model is therefore independent of the input partitioning.
    """
    state = np.column_stack([network.weights, np.zeros(len(network.weights))])
    row_hash = col("lot")
    weighted = (
        (col("state")[i] * col("uses")).cast("decimal(38, 9)")
        for i in range(state.shape[1])
    )
    weighted_mean = array(
        *(F.sum(value).cast("double") / F.sum("uses") for value in weighted)
    )
    sharded_docs = docs.select(xxhash64("doc_id", "text").alias("lot"), text_or_empty())
    sharded_docs = sharded_docs.withColumn(
        "shard", pmod(F.hash(row_hash), lit(n_shards))
    )
    for round_index in range(merges):
        round_docs = sharded_docs.filter(
            pmod(row_hash, lit(merges)) == round_index
        ).repartitionById(n_shards, "shard")
        sorted_docs = round_docs.sortWithinPartitions("shard", "lot").select(
            "shard", "text"
        )
        train = partial(_train_replicas, lexicon, network, state[:, -1], round_index)
        replicas = sorted_docs.mapInArrow(
            train, "row long, uses double, state array<double>"
        )
        merged = replicas.groupBy("row").agg(weighted_mean).toArrow()
        state[merged[0].to_numpy()] = (
            merged[1].combine_chunks().flatten().to_numpy().reshape(-1, state.shape[1])
        )
        network = replace(network, weights=state[:, :-1].astype(np.float32))
    return network


def _most_frequent(vocabulary: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` most frequent words.

    A count histogram filters out rare words first, so no single task has to merge every partition's top ``top_k``.
    """
    count_bin = floor(4 * log2("count"))
    histogram = sorted(
        vocabulary.groupBy(count_bin).agg(count("*")).collect(), reverse=True
    )
    cumulative_counts = accumulate(n_words for _, n_words in histogram)
    min_bin = next(
        (
            row[0]
            for row, n_words in zip(histogram, cumulative_counts)
            if n_words >= top_k
        ),
        0,
    )
    return (
        vocabulary.filter(count_bin >= min_bin)
        .orderBy(desc("count"), "word")
        .limit(top_k)
    )


def fit_language_model(
    docs: DataFrame, shape: ModelShape = ModelShape()
) -> LanguageModel:
    """Build the vocabulary and train on every token in ``docs``. With no tokens, all symbols are equally likely."""
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_tokens, "word string, ending int, count long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    top_words = _most_frequent(vocabulary, shape.shipped_words).toArrow()
    bucket_totals = (
        vocabulary.groupBy("ending").agg(F.sum("count"), count("*")).toArrow()
    )
    buckets, token_counts, distinct_counts = (
        column.to_numpy() for column in bucket_totals.columns
    )

    counts = top_words["count"].to_numpy()
    n_word_symbols = min(
        int((counts >= shape.min_count).sum()), shape.symbols[0] - N_SUFFIX_BUCKETS
    )
    word_masses = counts[:n_word_symbols] + 1
    bucket_masses = np.bincount(
        buckets, token_counts + distinct_counts, N_SUFFIX_BUCKETS
    )
    bucket_masses = bucket_masses - np.bincount(
        top_words["ending"].to_numpy()[:n_word_symbols], word_masses, N_SUFFIX_BUCKETS
    )
    masses = np.concatenate([bucket_masses + 1, word_masses])

    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        counts,
        tuple(min(limit, len(masses)) for limit in shape.symbols),
    )
    untrained = LogBilinear.untrained(masses, *lexicon.symbols[1:], shape.dimensions)
    n_shards = 1 + int(token_counts.sum()) // (shape.merges * shape.shard_tokens)
    network = _train(docs, lexicon, untrained, shape.merges, n_shards)
    return LanguageModel(
        vocabulary.drop("ending"),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        lexicon,
        masses,
        network,
    )


def _count_words_per_text(
    positions: np.ndarray, token_ids: np.ndarray, words: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Return, per text, each distinct ``word`` among the tokens at ``positions`` and its count (``times``)."""
    text_ids = np.searchsorted(offsets, positions, side="right") - 1
    pair_keys, counts = np.unique(
        text_ids * len(words) + token_ids[positions], return_counts=True
    )
    word_counts = struct_array(
        word=words.take(pair_keys % len(words)), times=counts.astype(np.int32)
    )
    return list_array(
        word_counts, np.searchsorted(pair_keys, np.arange(len(offsets)) * len(words))
    )


def _score_symbols(
    lexicon: Lexicon,
    network: LogBilinear,
    normalisers: np.ndarray,
    masses: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial document scores, excluding the counts of ``rare`` words that are not in the lexicon."""
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)
    log_masses = np.log(masses)
    for batch in text_slices(batches, _MODEL_BATCH_BYTES):
        token_ids, words, offsets = _tokenize(batch["text"])
        ranks = lexicon.ranks(words)
        examples = lexicon.examples(token_ids, words, ranks, offsets)
        log_per_count = (
            network.log_probabilities(examples, normalisers)
            - log_masses[examples.targets]
        )
        is_rare = (ranks == len(lexicon.words))[token_ids]
        scored = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "log_counts": segment_sums(
                log_counts[ranks][token_ids], offsets, np.float64
            ),
            "log_per_count": segment_sums(log_per_count, offsets, np.float64)
            / np.log(10),
            "rare": _count_words_per_text(
                np.flatnonzero(is_rare), token_ids, words, offsets
            ),
        }
        yield pa.record_batch(scored)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``base_score`` assigns each token (count + 1) / (tokens + distinct tokens + 1); ``score`` uses the model. A null or
    empty text is scored as a single end token, and long texts are not truncated. Duplicate rows and null ids get no
    special handling, extra columns are ignored regardless of name, and empty input gives empty output.
    """
    score = partial(
        _score_symbols,
        model.lexicon,
        model.network,
        model.network.log_normalisers(),
        model.masses,
    )
    texts = docs.select("doc_id", text_or_empty())
    score_schema = "n_tokens long, log_counts double, log_per_count double, rare array<struct<word: string, times: int>>"
    scored = texts.mapInArrow(score, f"doc_id {texts.dtypes[0][1]}, {score_schema}")
    # Materialize a unique surrogate key per row so that heavily duplicated rows do not cause skew.
    scored = materialize(scored.withColumn("key", monotonically_increasing_id()))

    # Salt the join: a word that was rare in training can still be a hot key in the documents being scored.
    rare_words = salted_lookup(
        scored.select("key", inline("rare")), model.vocabulary, "word", "key"
    )
    rare_totals = rare_words.groupBy("key").agg(
        F.sum(col("times") * log10(col("count") + 1)).alias("rare_log_counts"),
        F.sum(when(col("count").isNull(), col("times"))).alias("n_unknown"),
    )

    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0))
    return (
        scored.drop("rare")
        .join(rare_totals, "key", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - coalesce("n_unknown", lit(0))).alias("n_known"),
            (
                log_counts
                - col("n_tokens")
                * float(np.log10(model.n_tokens + model.n_distinct + 1))
            ).alias("base_score"),
            (log_counts + col("log_per_count")).alias("score"),
        )
    )
