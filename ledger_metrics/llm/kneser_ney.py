"""Two interpolated Kneser-Ney character models (Chen and Goodman, 1998), one per class, with pooled counts.

Each n-gram is packed into one integer with its last character in the lowest bits, so a mask gives its suffix and a
shift gives its context. Near the start of a word, the high bytes are zero-padded. In two-column arrays, the first
column is the negative (background) class and the second is the positive class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledger_metrics.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    factorize,
    from_bytes,
    concat_ranges,
    segment_sums,
)
from ledger_metrics.llm.texts import encode_words

ORDER = 8
DISCOUNT = 0.75

# Term frequency is damped within passages of this many words, so a word's weight still scales with text length.
PASSAGE_WORDS = 250

_BITS_PER_CHAR = 8
_WORD_END = 1
_MASKS = np.array(
    [(1 << _BITS_PER_CHAR * order) - 1 for order in range(ORDER + 1)], np.uint64
)


def _encode_char(char: str) -> int:
    """Encode a lowercased letter as one byte and a non-letter as 0. Letters beyond Latin-1 wrap into the same range."""
    code_point = ord(char.lower()[0]) if char.isalpha() else 0
    return code_point if code_point < 256 else 2 + code_point % 254


def _suffix(ngrams: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    return ngrams & _MASKS[order]


class _PassageNgrams:
    """The distinct ``words`` of each passage, their counts (``repeats``), and the character n-grams of each word.

    Each text is split into consecutive passages of ``passage_words`` words. By default a text is a single passage.
    """

    def __init__(self, texts: pa.Array, passage_words: int = 1 << 31) -> None:
        letters, word_offsets, text_offsets = encode_words(
            texts, _encode_char, np.uint8
        )
        word_ids, distinct_words = factorize(
            from_bytes(letters, word_offsets, pa.binary())
        )
        passage_starts = (
            np.arange(len(word_ids))
            - concat_ranges(0, np.diff(text_offsets)) % passage_words
        )
        pair_keys, self.repeats = np.unique(
            passage_starts << 32 | word_ids, return_counts=True
        )
        self.words = pair_keys & 0xFFFFFFFF
        self.text_bounds = np.searchsorted(pair_keys, text_offsets << 32)
        letters, word_offsets = get_byte_buffers(distinct_words)
        self.lengths = np.diff(word_offsets) + 1
        symbols = np.concatenate(
            [np.zeros(ORDER, np.uint8), np.insert(letters, word_offsets[1:], _WORD_END)]
        )
        windows = np.ndarray(len(symbols) - ORDER, ">u8", symbols, offset=1, strides=1)
        self.spelled, ngrams = factorize(
            _suffix(windows, np.minimum(concat_ranges(1, self.lengths), ORDER))
        )
        self.grams = ngrams.to_numpy()


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts. Words are deduplicated within each text before counting."""
    passages = _PassageNgrams(texts)
    doc_freqs = np.bincount(passages.words)
    return passages.grams, np.bincount(
        passages.spelled, np.repeat(doc_freqs, passages.lengths)
    ).astype(np.int64)


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the column sums per key, and each row's index into the distinct keys."""
    distinct_keys, group_ids = np.unique(keys, return_inverse=True)
    return (
        distinct_keys,
        np.stack(
            [np.bincount(group_ids, column, len(distinct_keys)) for column in values.T],
            axis=1,
        ),
        group_ids,
    )


def _compute_lifts(
    keys: np.ndarray, counts: np.ndarray, min_evidence: float, min_lift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of keys with a discriminative suffix, and the longest one's lifts (class / pooled frequency)."""
    priors = counts.sum(axis=0) / counts.sum()
    is_discriminative = np.zeros(len(keys), bool)
    lifts = np.ones(counts.shape)
    for order in range(1, ORDER + 1):
        _, suffix_counts, group_ids = _sum_by_key(_suffix(keys, order), counts)
        suffix_lifts = suffix_counts / priors / suffix_counts.sum(axis=1, keepdims=True)
        g_statistic = 2 * (
            suffix_counts * np.log(np.where(suffix_counts > 0, suffix_lifts, 1))
        ).sum(axis=1)
        is_significant = (
            (g_statistic >= min_evidence)
            & (suffix_lifts[:, 1] >= min_lift * suffix_lifts[:, 0])
        )[group_ids]
        is_discriminative[is_significant], lifts[is_significant] = (
            True,
            suffix_lifts[group_ids[is_significant]],
        )
    return is_discriminative, lifts


def pool_counts(
    ngrams: np.ndarray, counts: np.ndarray, min_evidence: float, min_lift: float
) -> np.ndarray:
    """Pool the counts of sorted n-grams across both classes, except where the positive class is clearly favoured.

    An n-gram is *discriminative* if it, or one of its suffixes, is at least ``min_lift`` times as frequent in the
    positive class, with a G statistic of at least ``min_evidence``. It and its continuations then use class-specific
    frequencies. Rare or neutral n-grams share one estimate, so sparse counts in the minority class add no noise.

    Every context keeps its pooled total and all its n-grams in both classes. The models therefore have the same
    backoff weights and lower orders, and neither an unseen word ending nor an unknown script favours either class.
    """
    pooled = np.repeat(counts.sum(axis=1, keepdims=True), 2, axis=1).astype(float)
    if not counts.sum(axis=0).all():
        return pooled
    contexts = ngrams >> _BITS_PER_CHAR
    (is_discriminative, ngram_lifts), (_, context_lifts) = (
        _compute_lifts(keys, counts, min_evidence, min_lift)
        for keys in (ngrams, contexts)
    )
    deltas = pooled * (
        np.where(is_discriminative[:, None], ngram_lifts, context_lifts) - 1
    )

    # A word prefix's count is the sum over its continuations, so propagate their adjustments up to it.
    depths = np.searchsorted(_MASKS, ngrams)
    parents = np.searchsorted(ngrams, contexts)
    should_propagate = (ngrams[parents] == contexts) & (deltas[parents, 1] == 0)
    for depth in range(ORDER - 1, 1, -1):
        children = np.flatnonzero(should_propagate & (depths == depth))
        np.add.at(deltas, parents[children], deltas[children])

    _, totals, context_ids = _sum_by_key(contexts, pooled)
    weights = np.maximum(pooled + deltas, 0) + pooled / totals[context_ids]
    weights *= 1 - DISCOUNT / pooled
    scales = (
        _sum_by_key(contexts, pooled - DISCOUNT)[1] / _sum_by_key(contexts, weights)[1]
    )
    return DISCOUNT + weights * scales[context_ids]


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values for ``query_keys`` (0 where missing) and a mask of the keys that were found."""
    indices = np.searchsorted(keys, query_keys)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == query_keys[found]
    result = np.zeros((len(query_keys), 2), np.float32)
    result[found] = values[indices[found]]
    return result, found


@dataclass(frozen=True)
class KneserNey:
    """One order of both models, stored as log-probabilities of observed n-grams and log backoff weights."""

    order: int
    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    lower: KneserNey | None

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int = ORDER
    ) -> KneserNey:
        """Estimate the model from sorted n-grams and their counts.

        Lower orders use continuation counts: the number of distinct characters that precede an n-gram.
        """
        suffixes, continuation_counts, _ = _sum_by_key(
            _suffix(ngrams, order - 1), counts > 0
        )
        lower_model = (
            cls.estimate(suffixes, continuation_counts, order - 1)
            if order > 1
            else None
        )
        contexts, totals, context_ids = _sum_by_key(ngrams >> _BITS_PER_CHAR, counts)
        discounted_probs = (
            np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[context_ids]
        )
        backoffs = 1 - _sum_by_key(ngrams >> _BITS_PER_CHAR, discounted_probs)[1]
        log_probs = np.log(
            discounted_probs
            + backoffs[context_ids]
            * np.exp(_lower_order_log_probs(lower_model, ngrams))
        )
        return cls(
            order,
            ngrams,
            log_probs.astype(np.float32),
            contexts,
            np.log(backoffs).astype(np.float32),
            lower_model,
        )

    def contrast(self) -> KneserNey:
        """Prune a model estimated from ``pool_counts`` to the n-grams whose probabilities differ between classes.

        All other n-grams, the backoff weights and the lower orders are identical for both classes and cancel out. The
        pruned model therefore preserves every text's likelihood ratio, but not its individual likelihoods.
        """
        differs = self.logs[:, 0] != self.logs[:, 1]
        return KneserNey(
            self.order,
            self.grams[differs],
            self.logs[differs],
            self.grams[[]],
            self.logs[[]],
            None,
        )

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each n-gram's last character given its context."""
        log_probs, seen = _look_up(self.grams, self.logs, ngrams)
        unseen = ngrams[~seen]
        log_probs[~seen] = _look_up(
            self.contexts, self.backoffs, unseen >> _BITS_PER_CHAR
        )[0] + _lower_order_log_probs(self.lower, unseen)
        return log_probs

    def log_likelihoods(
        self, texts: pa.Array, mixture_weight: float = 1.0
    ) -> tuple[np.ndarray, ...]:
        """Return each text's log-likelihood under the negative and positive class, and its weighted word count.

        A positive text draws a ``mixture_weight`` fraction of its words from the positive model and the rest from the
        negative one. Repeats are not independent evidence, so a word occurring n times in a passage has weight 1 + ln n.
        """
        passages = _PassageNgrams(texts, PASSAGE_WORDS)
        sort_indices = np.argsort(passages.grams)
        log_probs = np.empty((2, len(sort_indices)), np.float32)
        log_probs[:, sort_indices] = self.log_probabilities(
            passages.grams[sort_indices]
        ).T
        word_offsets = lengths_to_offsets(passages.lengths)
        weights = 1 + np.log(passages.repeats)
        negative, positive = (
            segment_sums(column[passages.spelled], word_offsets, np.float64)
            for column in log_probs
        )
        if mixture_weight < 1:
            positive = np.logaddexp(
                positive + np.log(mixture_weight), negative + np.log1p(-mixture_weight)
            )
        terms = (
            negative[passages.words] * weights,
            positive[passages.words] * weights,
            weights,
        )
        return tuple(
            segment_sums(term, passages.text_bounds, np.float64) for term in terms
        )


def _lower_order_log_probs(
    lower_model: KneserNey | None, ngrams: np.ndarray
) -> np.ndarray | float:
    return (
        -_BITS_PER_CHAR * np.log(2)
        if lower_model is None
        else lower_model.log_probabilities(_suffix(ngrams, lower_model.order))
    )
