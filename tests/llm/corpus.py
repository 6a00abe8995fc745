"""Small test corpora. All words, insults and keys are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = ("an", "be", "cho", "de", "el", "fi", "go", "ha", "in", "lu", "mé", "no")
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
INSULTS = [f"grux{syllable}" for syllable in SYLLABLES]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score predicted label start length offset sequence_id ids lane key word count spans old value size digest "
    "bucket root node class_id item seed tiles n_tokens n_words kept host wrapper "
    "own points code error weight variant walk runs n_removed tree tile index leaf proof"
).split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate deterministic text with about eight words per sentence and three sentences per line."""
    rng = random.Random(str(seed))
    pieces = []
    is_sentence_start = True
    for word in rng.choices(
        WORDS, [1 / (rank + 20) for rank in range(len(WORDS))], k=n_words
    ):
        separator = rng.choices([" ", ". ", ".\n"], [21, 2, 1])[0]
        pieces.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator != " "
    return "".join(pieces).rstrip(". \n") + "."


def replace_words(text: str, replacements: Iterable[str], seed: int = 0) -> str:
    """Replace randomly selected words in ``text`` with ``replacements``."""
    words = text.split(" ")
    replacements = list(replacements)
    for index, replacement in zip(
        random.Random(seed).sample(range(len(words)), len(replacements)), replacements
    ):
        words[index] = replacement
    return " ".join(words)


def generate_toxic_text(
    seed: int, n_words: int = 120, insults: list[str] = INSULTS
) -> str:
    return replace_words(
        generate_prose(seed, n_words),
        random.Random(seed).choices(insults, k=2 + n_words // 50),
        seed,
    )


LONG_TEXT = generate_prose(-1, 250_000)

# Covers null, empty, blank, short, special-character and very long texts, duplicate rows and texts, and a null ID.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t\r\n "),
    (-4, "x"),
    (-5, "日本語 🙂 İß\x00 <|endoftext|> <s>  ▁ end "),
    (-6, LONG_TEXT),
    (-7, "y" * 5000),
    (-8, generate_prose(-8)),
    (-8, generate_prose(-8)),
    (-9, generate_prose(-8)),
    (None, generate_prose(-10)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of document IDs and texts that also includes all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(partitions)
    )


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, f"doc_id long, {label_col} int", rows)
    ).withColumn("text", lit("other"))
