"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on sequences of word hashes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

_MODULUS = (1 << 61) - 1
_BASE = 1_000_000_007
_FIRST_SEARCH = 16

# None marks a word that is already in a tile or is excluded from matching.
Words = list[int | None]


def _rolling_hashes(words: Words, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``width`` unmarked words."""
    rolling_hash = 0
    run_length = 0
    outgoing_factor = pow(_BASE, width, _MODULUS)
    for end, word in enumerate(words):
        if word is None:
            rolling_hash = run_length = 0
            continue
        run_length += 1
        rolling_hash = (
            rolling_hash * _BASE
            + word
            - (words[end - width] * outgoing_factor if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield end - width + 1, rolling_hash


def _find_matches(
    pattern: Words, text: Words, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, pattern_start, text_start)`` for each right-maximal match of at least ``width`` words."""
    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in _rolling_hashes(pattern, width):
        starts_by_hash[window_hash].append(pattern_start)
    for text_start, window_hash in (
        _rolling_hashes(text, width) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            length = 0
            while (
                pattern[pattern_start + length] is not None
                and pattern[pattern_start + length] == text[text_start + length]
            ):
                length += 1
            if length >= width:
                yield length, pattern_start, text_start


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(length, pattern_start, text_start)`` tiles by repeatedly taking the longest remaining match.

    Tiles never overlap and may occur in any order. Ties on length are broken by the earliest position in the
    pattern, then in the text. The search width grows when a much longer match is found, and is halved once no
    matches of that width remain.
    """
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    width = max(_FIRST_SEARCH, min_match)
    while True:
        matches = []
        for match in _find_matches(pattern, text, width):
            matches.append(match)
            if match[0] > 2 * width:
                width = match[0]
                break
        else:
            tiles += _mark_tiles(pattern, text, matches, width)
            if width == min_match:
                return tiles
            width = max(width // 2, min_match)


def _mark_tiles(
    pattern: Words, text: Words, matches: list[tuple[int, int, int]], width: int
) -> list[tuple[int, int, int]]:
    """Mark matches as tiles, longest first. If a match overlaps a tile, requeue its unmarked prefix."""
    matches_by_length, tiles = defaultdict(list), []
    for length, *starts in matches:
        matches_by_length[length].append(starts)
    for length in range(max(matches_by_length, default=0), width - 1, -1):
        for pattern_start, text_start in sorted(matches_by_length[length]):
            n_unmarked = 0
            while (
                n_unmarked < length
                and pattern[pattern_start + n_unmarked] is not None
                and text[text_start + n_unmarked] is not None
            ):
                n_unmarked += 1
            if n_unmarked < length:
                matches_by_length[n_unmarked].append([pattern_start, text_start])
            else:
                pattern[pattern_start : pattern_start + length] = text[
                    text_start : text_start + length
                ] = [None] * length
                tiles.append((length, pattern_start, text_start))
    return tiles
