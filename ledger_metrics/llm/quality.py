"""Document quality filtering, using two heuristic rules and the fraction of text that a line model labels as content.

Words are split on ASCII whitespace and lines on ``\\n``. Lines with no words are not labelled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, size, xxhash64

from ledger_metrics.llm.arrays import (
    lengths_to_offsets,
    factorize,
    list_array,
    segment_ids,
    concat_ranges,
    segment_sums,
    struct_array,
)
from ledger_metrics.llm.crf import LinearChainCRF, fit_crf
from ledger_metrics.llm.sampling import labelled_sample
from ledger_metrics.llm.texts import map_characters, apply_text_udf, split_words

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?!。？！"

_SPACE, _LOWER, _UPPER, _DIGIT, _SYMBOL, _SENTENCE_END, _OTHER = range(7)

N_FEATURES = 13

# Number of lines per training sequence.
_SEQUENCE_LINES = 16


def _classify_char(char: str) -> int:
    if char.isalpha():
        return _UPPER if char.isupper() else _LOWER
    if char.isspace() or char.isdigit():
        return _SPACE if char.isspace() else _DIGIT
    return (
        _SYMBOL
        if char in SYMBOLS
        else _SENTENCE_END if char in SENTENCE_ENDS else _OTHER
    )


def _flag_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag words belonging to a trigram that occurs more than once in the same text."""
    n_windows = np.maximum(np.diff(offsets) - 2, 0)
    base = len(word_ids)
    starts = concat_ranges(offsets[:-1], n_windows)
    word_ids = word_ids.astype(np.int64)
    bigram_ids, _ = factorize(
        (segment_ids(lengths_to_offsets(n_windows)) * base + word_ids[starts]) * base
        + word_ids[starts + 1]
    )
    may_repeat = np.bincount(bigram_ids)[bigram_ids] > 1
    starts = starts[may_repeat]
    trigram_ids, _ = factorize(
        bigram_ids[may_repeat].astype(np.int64) * base + word_ids[starts + 2]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _flag_repeated_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flag lines that duplicate an earlier line in the same text."""
    line_ids, _ = factorize(segment_ids(offsets) * len(lines) + factorize(lines)[0])
    return np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0


@dataclass(frozen=True)
class LineStats:
    """``counts`` and ``features`` for each non-blank line in a batch of texts, with per-text offsets in ``bounds``."""

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineStats:
        raw_lines = pc.split_pattern(texts, "\n")
        words, word_offsets = split_words(raw_lines.values)
        has_word = np.diff(word_offsets) > 0
        lines = raw_lines.values.filter(has_word)
        line_offsets = lengths_to_offsets(has_word)[raw_lines.offsets.to_numpy()]
        n_words = np.diff(word_offsets)[has_word]
        word_ids = factorize(words)[0]
        word_offsets = lengths_to_offsets(n_words)
        char_classes, char_offsets = map_characters(
            pc.ascii_trim_whitespace(lines), _classify_char, np.uint8
        )

        def count_chars(char_class: int) -> np.ndarray:
            return np.diff(
                np.searchsorted(
                    np.flatnonzero(char_classes == char_class), char_offsets
                )
            )

        word_chars = segment_sums(pc.utf8_length(words).to_numpy(), word_offsets)
        counts = {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": count_chars(_SYMBOL),
            "n_dup_lines": _flag_repeated_lines(lines, line_offsets),
            "n_repeat_words": segment_sums(
                _flag_repeated_words(word_ids, word_offsets[line_offsets]), word_offsets
            ),
        }
        repeats_prev_word = word_ids == np.roll(word_ids, 1)
        repeats_prev_word[word_offsets[:-1]] = False
        features = [
            np.log(n_words),
            np.log(word_chars / n_words),
            counts["n_dup_lines"],
            counts["n_repeat_words"] / n_words,
            segment_sums(repeats_prev_word, word_offsets) / (n_words + 2),
            char_classes[char_offsets[:-1]] == _UPPER,
            char_classes[char_offsets[1:] - 1] == _SENTENCE_END,
            *(
                count_chars(char_class) / (word_chars + 10)
                for char_class in (_UPPER, _DIGIT, _SYMBOL, _SENTENCE_END, _OTHER)
            ),
            np.minimum(counts["n_symbols"] / n_words, 0.5),
        ]
        return cls(line_offsets, counts, np.column_stack(features))


def _line_features(texts: pa.Array) -> pa.Array:
    stats = LineStats.of(texts)
    return list_array(stats.features.ravel(), stats.bounds * N_FEATURES)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 2000,
    run_lines: int = 6,
) -> LinearChainCRF:
    """Fit a CRF that labels lines as content (1) or boilerplate (0), using document-level ``quality`` labels.

    Up to ``examples_per_class`` documents per class each contribute ``run_lines`` consecutive lines, which inherit
    the document's label. These runs are concatenated in random order so the model also sees label transitions.
    Without enough examples of both classes, the model labels every line as content.
    """
    sample = labelled_sample(docs, labels, "quality", examples_per_class)
    features = apply_text_udf(_line_features, "array<double>").alias("all")
    sample = sample.select("label", xxhash64("text").alias("lot"), features)
    start_line = pmod(
        "lot", greatest((size("all") / N_FEATURES).cast("int") - run_lines + 1, lit(1))
    ).cast("int")
    run = F.slice("all", start_line * N_FEATURES + 1, run_lines * N_FEATURES).alias(
        "run"
    )
    table = (
        sample.select("label", "lot", run)
        .toArrow()
        .sort_by([("lot", "ascending"), ("label", "ascending")])
    )

    runs = table["run"].combine_chunks()
    states = np.repeat(
        table["label"].to_numpy(), runs.value_lengths().to_numpy() // N_FEATURES
    )
    states = states[: len(states) - len(states) % _SEQUENCE_LINES].reshape(
        -1, _SEQUENCE_LINES
    )
    if len(np.unique(states)) < 2:
        return LinearChainCRF(np.zeros(N_FEATURES), 0.0, np.zeros((2, 2)))
    return fit_crf(
        runs.flatten()
        .to_numpy()[: states.size * N_FEATURES]
        .reshape(*states.shape, -1),
        states,
    )


def _measure(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    stats = LineStats.of(texts)
    is_content = model.decode(stats.features, stats.bounds)
    totals = {
        name: segment_sums(values, stats.bounds)
        for name, values in stats.counts.items()
    }
    content_share = segment_sums(
        stats.counts["word_chars"] * is_content, stats.bounds
    ) / np.maximum(totals["word_chars"], 1)
    return struct_array(
        **totals,
        content_share=content_share,
        content_lines=list_array(is_content, stats.bounds),
    )


def assess_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics and filter flags over each row's full text, in one pass without a shuffle.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS``, ``n_dup_lines`` duplicates of
    earlier lines, and ``n_repeat_words`` words in repeated trigrams. ``base_failed`` flags texts with too few words
    or too many repeated words. Any other text is ``kept`` if ``content_share``, the fraction of its word characters
    in ``content_lines``, is at least ``min_content_share``.

    Null, empty and blank texts get all-zero metrics and fail. Duplicate rows and null ids are processed normally,
    extra columns are ignored regardless of name, and empty input gives an empty result.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = (
        "".join(f"{name} long, " for name in count_cols)
        + "content_share double, content_lines array<boolean>"
    )
    metrics = docs.select(
        "doc_id", apply_text_udf(partial(_measure, model), schema).alias("of")
    ).select("doc_id", "of.*")
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    passes_filters = ~base_failed & (col("content_share") >= min_content_share)
    flag_cols = base_failed.alias("base_failed"), passes_filters.alias("kept")
    return metrics.select(
        "doc_id", *count_cols, *flag_cols, "content_share", "content_lines"
    )
