"""Synthetic training strings for the secret scanner, for unlabelled corpora. Uses only built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    broadcast,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode_outer,
    format_string,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from ledger_metrics.functions import utc
from ledger_metrics.llm.expressions import bind
from ledger_metrics.llm.sampling import sample_by_hash
from ledger_metrics.llm.texts import text_or_empty

_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

# Character sets commonly used for secret keys.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words common in code and config identifiers, regardless of the language of the surrounding text.
COMMON_WORDS = (
    "access account address admin allow amount application array async backup batch block body buffer build cache "
    "callback change check class client cloud cluster column command config connection content context count create "
    "current custom database debug default delete deploy device display document download driver enable engine error "
    "event example exception export factory field file filter first fixed flag folder format function global group "
    "handler header height history host image index input install job key language layout length level library limit "
    "link list local login manager max memory message method minimum model module name network next number object "
    "offset open option output owner package page password path policy pool project property proxy public query queue "
    "quick range read region request response result retry route rule schema search security server service session "
    "show size socket source start status storage stream string support switch system table target task template "
    "thread timeout token type unknown update upload user value version view warning width window worker write zone"
).split()

# The most common elements in chemical formulas.
ELEMENTS = "C H O N S P K F Na Cl Ca Fe".split()


def _random_int(seed: Column, salt: int, upper_bound: int) -> Column:
    return pmod(xxhash64(seed, lit(salt)), lit(upper_bound))


def _random_choice(seed: Column, salt: int, options: Sequence[Column]) -> Column:
    return array(*options)[_random_int(seed, salt, len(options))]


def _random_word(seed: Column, salt: int, words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")[_random_int(seed, salt, len(words))]


def _random_identifier(words: Column, seed: Column) -> Column:
    """Join three words in a randomly chosen identifier or URL naming style."""
    lowercase_words = transform(words, lambda word: lower(word))
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    number = _random_int(seed, 0, 2100).cast("string")
    styles = [
        concat(lowercase_words[0], initcap(words[1]), initcap(words[2])),
        pascal_case,
        concat(pascal_case, right(number, lit(2))),
        upper(array_join(words, "_")),
        upper(concat_ws("-", words, number)),
        concat_ws("/", number, array_join(lowercase_words, "-")),
        concat_ws("_", lowercase_words, concat(lit("v"), right(number, lit(1)))),
        concat_ws(
            "-",
            lowercase_words,
            date_from_unix_date(_random_int(seed, 1, 25_000).cast("int")).cast(
                "string"
            ),
        ),
        *(array_join(words, separator) for separator in ("", "_", "-", "/", "+")),
    ]
    return _random_choice(seed, 2, styles)


def _random_non_secret_token(seed: Column) -> Column:
    """Generate a non-secret mix of letters and digits: a timestamp, version, platform, size or chemical formula."""
    timestamp = utc.format_iso_timestamp(_random_int(seed, 3, 25_000 * utc.DAY_MS))
    letter = _random_word(seed, 4, string.ascii_lowercase)
    small_int = _random_int(seed, 5, 13)
    large_int = _random_int(seed, 6, 2000)
    bits = F.pow(2, 3 + _random_int(seed, 15, 7)).cast("int")
    formula_parts = (
        part
        for salt in (7, 9, 11)
        for part in (
            _random_word(seed, salt, ELEMENTS),
            _random_int(seed, salt + 1, 13),
        )
    )
    styles = [
        timestamp,
        translate(timestamp, "-:.", ""),
        format_string("v%d-rc%d", large_int, small_int),
        format_string("%s%d_%d", letter, large_int, small_int),
        format_string("%dx%d", large_int, _random_int(seed, 13, 2000)),
        format_string(
            "%.3s%d%.2s",
            _random_word(seed, 16, COMMON_WORDS),
            bits,
            _random_word(seed, 17, COMMON_WORDS),
        ),
    ]
    formula = format_string("%s%d%s%d%s%d", *formula_parts)
    return when(_random_int(seed, 18, 4) == 0, formula).otherwise(
        _random_choice(seed, 14, styles)
    )


def _random_secret_key(seed: Column) -> Column:
    """Generate a 40-character key from a SHA-256 digest, mapped to one of the ``KEY_ALPHABETS``."""
    digest = left(base64(unhex(sha2(seed.cast("string"), 256))), lit(40))
    return _random_choice(
        seed,
        15,
        [translate(digest, _BASE64, (alphabet * 4)[:64]) for alphabet in KEY_ALPHABETS],
    )


def _sample_word_trigrams(docs: DataFrame, sample_documents: int) -> DataFrame:
    """Return distinct non-overlapping trigrams (``words``) from sampled documents, ignoring fragments of keys."""

    def to_trigrams(words: Column) -> Column:
        starts = F.filter(
            sequence(lit(0), size(words), lit(3)), lambda start: start + 2 < size(words)
        )
        return transform(
            starts,
            lambda start: array(words[start], words[start + 1], words[start + 2]),
        )

    ids = broadcast(sample_by_hash(docs.select("doc_id").dropna(), sample_documents))
    sampled = docs.select("doc_id", text_or_empty()).join(ids, "doc_id", "left_semi")
    words = regexp_extract_all(
        "text", lit(r"(?<![\p{L}\d+/])[A-Za-z][a-z]{1,19}(?![\p{L}\d+/])"), 0
    )
    return (
        sampled.select(explode_outer(bind(words, to_trigrams)).alias("words"))
        .dropna()
        .distinct()
    )


def build_training_samples(
    docs: DataFrame, sample_documents: int = 1000, per_class: int = 20_000
) -> DataFrame:
    """Build training rows (``value``, ``is_random``): ``per_class`` generated keys and at most as many non-secrets.

    Up to half of the non-secrets are identifiers built from words in ``sample_documents`` documents, to cover the
    corpus's languages. The rest are corpus-independent, so an empty or non-Latin corpus still yields a working model.
    """
    spark, seed = docs.sparkSession, col("id")
    corpus_trigrams = (
        _sample_word_trigrams(docs, sample_documents)
        .withColumn("id", xxhash64("words"))
        .orderBy("id")
        .limit(per_class // 2)
    )
    words = array(*(_random_word(seed, salt, COMMON_WORDS) for salt in (16, 17, 18)))
    trigrams = corpus_trigrams.unionByName(
        spark.range(per_class * 3 // 10).withColumn("words", words)
    )
    mixed_tokens = spark.range(per_class // 5).select(_random_non_secret_token(seed))
    non_secrets = trigrams.select(_random_identifier(col("words"), seed)).union(
        mixed_tokens
    )
    keys = spark.range(per_class).select(
        _random_secret_key(seed).alias("value"), lit(True).alias("is_random")
    )
    return keys.union(non_secrets.withColumn("is_random", lit(False)))
