"""Detect secrets in text: known formats by regex, and unknown formats by character randomness.

Two first-order character Markov models are fit on labelled strings, one on random keys and one on ordinary
identifiers. A token, or a span within it, is a secret if it is far more likely under the first model. Everything
runs in built-in Spark functions, and the scan needs no shuffle.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    instr,
    least,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledger_metrics.llm.expressions import (
    bind,
    find_matches,
    replace_spans,
    prefix_scan,
)
from ledger_metrics.llm.secret_samples import build_training_samples
from ledger_metrics.sources.files import materialize, scratch_folder

# Known formats, as (kind, pattern, capture group of the secret, minimum secret length).
SECRET_FORMATS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM_KIND = "random"

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"

# Candidates are runs of ALPHABET characters, except short word-like ones with no digit next to a letter and no
# internal case change. The models cannot distinguish such a key from a word missing from their training sample.
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_PATTERN = "(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]|[A-Z]{2}[a-z])"
CANDIDATE_PATTERN = f"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{16}}|{_TOKEN_CHAR_PATTERN}*?{_MIXED_CHARS_PATTERN}){_TOKEN_CHAR_PATTERN}+"

# A segment between separators in a path or identifier. A UUID is one segment, so it is never partially redacted.
SEGMENT_PATTERN = (
    "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+"
)

# Shorter tokens are too guessable to be keys. Those with fewer distinct characters are placeholders or text like "hahaha".
MIN_LENGTH = 8
MIN_DISTINCT_CHARS = 6

# Each length up to _CALIBRATED_LENGTHS gets its own threshold, _MARGIN above the scores of held-out non-secrets.
_CALIBRATED_LENGTHS = 32
_MARGIN = 1.0

# States are 1-based positions in ALPHABET, plus 0 for the start of a token.
_NUM_STATES = len(ALPHABET) + 1


def _encode_transitions(token: Column) -> Column:
    """Encode each (previous character, character) transition in a token as a single integer."""

    def encode_pairs(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, index: coalesce(get(codes, index - 1), lit(0)) * _NUM_STATES
            + code,
        )

    return bind(
        transform(split(token, ""), lambda char: instr(lit(ALPHABET), char)),
        encode_pairs,
    )


@dataclass(frozen=True)
class SecretModel:
    """Likelihood-ratio classifier that separates random tokens from ordinary ones.

    Attributes:
        log_ratios: For each transition, the natural log of its probability in random strings over that in identifiers.
        thresholds: Minimum log ratio for tokens of length 1, 2, ... The last entry applies to all longer tokens.
        min_log_ratio: Lower bound on every threshold.
        min_per_character: Minimum log ratio per character, also required to flag a multi-segment token as a whole.
    """

    log_ratios: tuple[float, ...]
    thresholds: tuple[float, ...] = (0.0,)
    min_log_ratio: float = 10.0
    min_per_character: float = 0.5

    def log_ratio(self, token: Column) -> Column:
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )

    def is_random(self, token: Column, as_whole: bool = False) -> Column:
        """Return whether a token looks random. Tokens without letters are treated as numbers and never flagged."""
        length = F.length(token)
        lookup = from_json(lit(json.dumps(self.thresholds)), "array<double>")
        length_threshold = lookup[least(length, lit(len(self.thresholds))) - 1]
        threshold = greatest(
            length_threshold,
            lit(self.min_log_ratio),
            length * (self.min_per_character * as_whole),
        )
        has_enough_distinct = (
            size(array_distinct(split(token, ""))) >= MIN_DISTINCT_CHARS
        )
        return (
            token.rlike("[A-Za-z]")
            & (length >= MIN_LENGTH)
            & (self.log_ratio(token) >= threshold)
            & has_enough_distinct
        )


def _extract_tokens(samples: DataFrame) -> DataFrame:
    tokens = samples.select(
        regexp_replace("value", f"[^{ALPHABET}]", "").alias("token"), "is_random"
    )
    return tokens.filter(col("token") != "")


def fit_secret_model(samples: DataFrame, smoothing: float = 0.5) -> SecretModel:
    """Fit both Markov models on ``value`` and ``is_random`` rows, adding ``smoothing`` to every transition count.

    Rows containing nulls and characters outside ``ALPHABET`` are ignored. The result has one log ratio per
    character pair. With no samples, both models are uniform and nothing is classified as random.
    """
    transitions = _extract_tokens(samples).select(
        explode(_encode_transitions(col("token"))).alias("id"), "is_random"
    )
    all_transitions = transitions.unionByName(
        samples.sparkSession.range(_NUM_STATES**2), allowMissingColumns=True
    )
    counts = all_transitions.groupBy("id").agg(
        count_if("is_random").alias("random"),
        count_if(~col("is_random")).alias("ordinary"),
    )

    def log_probability(count_col: str) -> Column:
        state_total = expr(f"sum({count_col}) OVER (PARTITION BY id div {_NUM_STATES})")
        return log(
            (col(count_col) + smoothing) / (state_total + smoothing * len(ALPHABET))
        )

    ratios = counts.select(
        "id", F.round(log_probability("random") - log_probability("ordinary"), 3)
    )
    return SecretModel(tuple(ratio for _, ratio in sorted(ratios.collect())))


def calibrate_thresholds(model: SecretModel, held_out: DataFrame) -> SecretModel:
    """Return the model with each length's threshold set above all ``held_out`` non-secrets of that length or less."""
    token = col("token")
    by_length = (
        _extract_tokens(held_out)
        .filter(~col("is_random"))
        .groupBy(least(F.length(token), lit(_CALIBRATED_LENGTHS)))
    )
    max_ratios = dict(by_length.agg(F.max(model.log_ratio(token))).collect())
    thresholds = (
        max_ratios.get(length + 1, 0.0) + _MARGIN
        for length in range(_CALIBRATED_LENGTHS)
    )
    return replace(model, thresholds=tuple(accumulate(thresholds, max)))


def train_corpus_model(docs: DataFrame) -> SecretModel:
    """Fit a model on three quarters of the rows from ``build_training_samples`` and calibrate it on the rest."""
    with scratch_folder(docs.sparkSession) as scratch_dir:
        samples = materialize(build_training_samples(docs), scratch_dir)
        is_held_out = xxhash64("value") % 4 == 0
        return calibrate_thresholds(
            fit_secret_model(samples.filter(~is_held_out)), samples.filter(is_held_out)
        )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _max_scoring_spans(segments: Column, model: SecretModel) -> Column:
    """Return the index ranges of consecutive segments whose summed log ratio is a local maximum.

    A span is closed once its running sum drops to zero or falls at least ``min_log_ratio`` below its peak.
    """

    def make_state(*values: Column) -> Column:
        return struct(
            *map(
                Column.alias, values, ("done", "start", "end", "place", "total", "best")
            )
        )

    def start_span(completed: Column, index: Column) -> Column:
        return make_state(completed, index, index, index, lit(0.0), lit(0.0))

    def close_span(acc: Column) -> Column:
        with_current = array_append(acc["done"], _span(acc["start"], acc["end"]))
        return when(acc["best"] >= model.min_log_ratio, with_current).otherwise(
            acc["done"]
        )

    def update_state(acc: Column, ratio: Column) -> Column:
        total = acc["total"] + ratio
        index = acc["place"] + 1
        end = when(total > acc["best"], index).otherwise(acc["end"])
        extended = make_state(
            acc["done"], acc["start"], end, index, total, greatest(total, acc["best"])
        )
        should_close = total <= greatest(lit(0.0), acc["best"] - model.min_log_ratio)
        return when(should_close, start_span(close_span(acc), index)).otherwise(
            extended
        )

    ratios = transform(segments, lambda segment: model.log_ratio(segment["value"]))
    return aggregate(
        ratios,
        start_span(array().cast("array<struct<start:int,end:int>>"), lit(0)),
        update_state,
        close_span,
    )


def _random_spans(candidate: Column, model: SecretModel) -> Column:
    """Return a candidate's random spans, trying the whole token, then max-scoring ranges, then their single segments."""
    token = candidate["value"]

    def is_secret(span: Column, as_whole: bool) -> Column:
        substring = F.substring(token, span["start"] + 1, span["end"] - span["start"])
        return bind(
            substring,
            lambda value: value.rlike(CANDIDATE_PATTERN)
            & model.is_random(value, as_whole),
        )

    def select_secret_spans(segments: Column) -> Column:
        full_span = _span(segments[0]["start"], element_at(segments, -1)["end"])
        segment_spans = transform(
            segments, lambda segment: _span(segment["start"], segment["end"])
        )
        return when(is_secret(full_span, True), array(full_span)).otherwise(
            F.filter(segment_spans, lambda span: is_secret(span, False))
        )

    def scan_segments(segments: Column) -> Column:
        def scan_range(index_range: Column) -> Column:
            return bind(
                F.slice(
                    segments,
                    index_range["start"] + 1,
                    index_range["end"] - index_range["start"],
                ),
                select_secret_spans,
            )

        relative_spans = flatten(
            transform(_max_scoring_spans(segments, model), scan_range)
        )
        return transform(
            relative_spans,
            lambda span: _span(
                candidate["start"] + span["start"], candidate["start"] + span["end"]
            ),
        )

    inner_spans = bind(find_matches(token, SEGMENT_PATTERN), scan_segments)
    return when(
        model.is_random(token, as_whole=True),
        array(_span(candidate["start"], candidate["end"])),
    ).otherwise(inner_spans)


def secret_spans(
    text: Column, model: SecretModel, whole_matches: bool = False
) -> Column:
    """Return ``kind``, ``start`` and ``end`` for each secret in a non-null text, sorted by start and then by format.

    Every known-format match is included, even where formats overlap. Random tokens found by the model are added
    unless an earlier span fully covers them. An assignment's span covers only its value, which is all that needs
    redacting. With ``whole_matches``, it starts at the name instead.
    """

    def tag_spans(spans: Column, kind: str, priority: int) -> Column:
        fields = lit(priority).alias("turn"), lit(kind).alias("kind")
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"), *fields, span["end"].alias("end")
            ),
        )

    def match_format(
        priority: int, kind: str, pattern: str, group: int, min_length: int
    ) -> Column:
        def is_long_enough(match: Column) -> Column:
            secret = (
                regexp_extract(match["value"], pattern, group)
                if whole_matches and group
                else match["value"]
            )
            return F.length(secret) >= min_length

        return tag_spans(
            F.filter(
                find_matches(text, pattern, 0 if whole_matches else group),
                is_long_enough,
            ),
            kind,
            priority,
        )

    def drop_covered_spans(spans: Column) -> Column:
        return bind(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, index: (span["kind"] != RANDOM_KIND)
                | (span["end"] > max_ends[index]),
            ),
        )

    random_spans = flatten(
        transform(
            find_matches(text, CANDIDATE_PATTERN),
            lambda candidate: _random_spans(candidate, model),
        )
    )
    all_spans = concat(
        *(
            match_format(priority, *spec)
            for priority, spec in enumerate(SECRET_FORMATS)
        ),
        tag_spans(random_spans, RANDOM_KIND, len(SECRET_FORMATS)),
    )
    filtered_spans = bind(sort_array(all_spans), drop_covered_spans)
    return transform(
        filtered_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and ``spans``; see ``secret_spans``.

    Null and empty texts have no spans. Duplicate rows and null ids are scanned normally, extra columns are
    ignored regardless of name, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id",
        secret_spans(coalesce("text", lit("")), model, whole_matches).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    marker: str = "[SECRET]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

    When a text changes, the column named by ``length`` is set to its new length. All other rows, including those with
    null text, are unchanged, as are other columns regardless of name. Long texts are redacted in full, and runtime
    scales with text length rather than with length times the number of secrets.
    """
    spans = secret_spans(coalesce("text", lit("")), model)
    redacted = docs.select(
        struct("*").alias("old"),
        replace_spans(col("text"), spans, marker).alias("text"),
    )
    updated_cols = {"text": col("text")}
    if length:
        updated_cols[length] = when(
            col("text") != col("old.text"), F.length("text")
        ).otherwise(col("old")[length])
    return redacted.select(
        *(updated_cols.get(name, col("old")[name]).alias(name) for name in docs.columns)
    )
