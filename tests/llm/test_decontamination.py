"""Test greedy string tiling and benchmark overlap detection against a brute-force, all-pairs reference."""

import random
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_metrics.llm import decontamination
from ledger_metrics.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
)
from ledger_metrics.llm.tiling import greedy_tiles
from tests.builders import make_df
from tests.compare import assert_same_rows, record_calls, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
    replace_words,
)


def brute_force_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for start, text_start in product(range(len(pattern)), range(len(text))):
            length = 0
            while (
                pattern[start + length] is not None
                and pattern[start + length] == text[text_start + length]
            ):
                length += 1
            best = (length, start, text_start) if length > best[0] else best
        length, start, text_start = best
        if length < min_match:
            return tiles
        pattern[start : start + length] = text[text_start : text_start + length] = [
            None
        ] * length
        tiles.append(best)


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.integers(-1, 1), max_size=60),
    st.lists(st.slices(60), max_size=4),
    st.integers(1, 20),
)
def test_running_karp_rabin_tiling_matches_brute_force(pattern, slices, min_match):
    text = [word for span in slices for word in pattern[span.start : span.stop]]
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_match_longer_than_search_width_yields_single_tile():
    assert greedy_tiles(range(200), [*range(120, 200), None, *range(120)], 4) == [
        (120, 0, 81),
        (80, 120, 0),
    ]


def test_overlaps_match_all_pairs_tiling(spark):
    rng = random.Random(1)
    items = [generate_prose(seed, 30) for seed in range(100, 108)]
    texts = []
    for seed in range(90):
        words = (
            replace_words(rng.choice(items), ["changed"] * rng.randrange(5), seed)
            .upper()
            .split()
        )
        phrases = [" ".join(words[start : start + 6]) for start in range(0, 30, 6)]
        texts.append(
            " — ".join(
                [
                    generate_prose(seed, 20),
                    *rng.sample(phrases, rng.randrange(6)),
                    generate_prose(-seed, 9),
                ]
            )
        )

    expected = []
    for (doc_id, text), (item_id, passage) in product(
        enumerate(texts), enumerate(items)
    ):
        tiles = brute_force_tiles(
            *(re.findall(r"\w+", content.lower()) for content in (passage, text)), 4
        )
        if (n_covered := sum(length for length, *_ in tiles)) >= 15:
            tile_dicts = [
                dict(zip(("length", "item_start", "doc_start"), tile)) for tile in tiles
            ]
            expected.append((doc_id, item_id, n_covered / 30, tile_dicts))
    assert 15 < len(expected) < 60
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert_same_rows(collect_rows(overlaps_df), expected)


def test_common_phrase_produces_no_candidate_pairs(spark, monkeypatch):
    phrase = "which of the following is the right one"
    seed_counts = record_calls(
        monkeypatch,
        decontamination,
        "_telling_seeds",
        lambda seeds_df, *_: seeds_df.count(),
    )
    items_df = benchmark(
        spark,
        [
            (item_id, phrase + "".join(f" q{item_id}w{n}" for n in range(20)))
            for item_id in range(50)
        ],
    )
    assert find_benchmark_overlaps(
        documents(
            spark,
            [(doc_id, f"{generate_prose(doc_id)} {phrase}") for doc_id in range(50)],
        ),
        items_df,
    ).isEmpty()
    assert seed_counts == [0]


def test_detects_short_items_and_items_without_whitespace(spark):
    items_df = benchmark(
        spark,
        enumerate(
            [
                "Who wrote Hamlet?",
                "水在标准大气压下的沸点是多少",
                generate_prose(3, 30),
                "two words",
            ]
        ),
    )
    texts = [
        f"{generate_prose(1)} WHO wrote Hamlet",
        "Hamlet, who wrote words two",
        f"问：沸点是多少，水在标准大气压下的。{generate_prose(2)}",
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate([*texts, f"two words {generate_prose(3, 30)}"])),
        items_df,
    )
    assert sorted(collect_rows(overlaps_df, "doc_id", "item_id", "coverage")) == [
        (0, 0, 1),
        (2, 1, 1),
        (3, 2, 1),
        (3, 3, 1),
    ]


def test_handles_edge_case_rows(spark):
    passage = "one two three four five six seven eight"
    items_df = benchmark(
        spark,
        [
            (1, passage),
            (1, passage),
            (None, "ab cd ef gh"),
            (2, None),
            (3, ""),
            (4, "x"),
        ],
    )
    contaminated_rows = [
        (1, f"{LONG_TEXT} {passage}"),
        (2, passage),
        (2, passage),
        (3, "Ab, cd; EF\ngh!"),
        (None, passage),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    actual = collect_rows(
        find_benchmark_overlaps(docs_df, items_df), "doc_id", "item_id", "coverage"
    )
    assert_same_rows(actual, [(1, 1, 1.0), (2, 1, 1.0), (3, None, 1.0), (-4, 4, 1.0)])
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert find_benchmark_overlaps(docs_df, benchmark(spark, [])).isEmpty()
    assert find_benchmark_overlaps(documents(spark, []), items_df).isEmpty()
