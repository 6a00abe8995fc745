"""Column expressions for arrays and text spans. Offsets are 0-based code point positions; ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Spark resolves an offset by scanning from the start of the string, so text is first split into blocks of this size.
_BLOCK_SIZE = 1024


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced inside array functions."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array, with a leading 0. ``combine`` must be associative.

    Appending would copy the array for every element, so this uses a Hillis-Steele scan: each pass doubles the stride.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        )

    return bind(array_prepend(values, 0).cast("array<int>"), scan)


def _last(values: Column) -> Column:
    return element_at(values, -1)


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the ``value``, ``start`` and ``end`` of a capture group for each leftmost non-overlapping match.

    The group must end where the full match ends.
    """

    def locate_matches(matches: Column) -> Column:
        deltas = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = F.slice(
            prefix_scan(deltas, lambda end, delta: end + delta), 2, size(matches)
        )
        values = (
            transform(matches, lambda match: regexp_extract(match, pattern, group))
            if group
            else matches
        )
        spans = zip_with(
            values,
            ends,
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(F.array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each run of overlapping or adjacent spans with one ``replacement``. Spans must be sorted by start."""

    def rebuild_text(bound_spans: Column, max_ends: Column, blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (offset / _BLOCK_SIZE).cast("int") for offset in (start, end)
            )
            block_text = array_join(
                transform(sequence(first, last), lambda i: get(blocks, i)), ""
            )
            return substring(block_text, start % _BLOCK_SIZE + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            starts_run = (i == 0) | (span["start"] > max_ends[i])
            return when(
                starts_run,
                concat(slice_text(max_ends[i], span["start"]), lit(replacement)),
            )

        return concat(
            array_join(transform(bound_spans, build_segment), ""),
            slice_text(_last(max_ends), length(text)),
        )

    def replace(bound_spans: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
        rebuilt = bind(
            prefix_scan(bound_spans["end"], greatest),
            lambda ends: bind(blocks, lambda b: rebuild_text(bound_spans, ends, b)),
        )
        return when(size(bound_spans) > 0, rebuilt).otherwise(text)

    return bind(spans, replace)
