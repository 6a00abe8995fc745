"""Integer bitsets stored as 64-bit pages, each covering 64 consecutive values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, call_function, lit, sequence

PAGE_SIZE = 64


def _bit_offset(value: Column) -> Column:
    return value.bitwiseAND(PAGE_SIZE - 1).cast("int")


def page_start(value: Column) -> Column:
    """Round ``value`` down to the start of its page."""
    return value.bitwiseAND(-PAGE_SIZE)


def bit_mask(value: Column) -> Column:
    """Return a mask with only the bit for ``value`` set."""
    return call_function("shiftleft", lit(1).cast("long"), _bit_offset(value))


def count_up_to(bits: Column, value: Column) -> Column:
    """Count the set bits in a page up to and including the bit for ``value``."""
    return bit_count(
        call_function("shiftleft", bits, PAGE_SIZE - 1 - _bit_offset(value))
    )


def members(bits: Column, start: Column) -> Column:
    """Decode the page that begins at ``start`` into an array of integers."""
    return F.filter(
        sequence(start, start + (PAGE_SIZE - 1)),
        lambda value: bits.bitwiseAND(bit_mask(value)) != 0,
    )
