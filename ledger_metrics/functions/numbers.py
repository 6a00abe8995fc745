"""Numeric parsing, division and rounding that avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    covar_pop,
    exists,
    lit,
    lpad,
    regexp_extract,
    signum,
    stddev_pop,
    struct,
    substring,
    try_divide,
    when,
)

WIDE_INTEGER = "decimal(38,0)"
HALF_WIDE_INTEGER = "decimal(19,0)"


def parse_unsigned_integer(text: Column) -> Column:
    """Parse a string of 1 to 15 digits as a long; return null for any other input."""
    return regexp_extract(text, r"\A[0-9]{1,15}\z", 0).try_cast("long")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of non-negative values, or null when the divisor is 0."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def _split_wide_integer(value: Column) -> tuple[Column, Column]:
    """Split a non-negative wide integer into its high and low 19 digits."""
    digits = lpad(value.cast("string"), 38, "0")
    return substring(digits, 1, 19).cast(HALF_WIDE_INTEGER), substring(
        digits, 20, 19
    ).cast(HALF_WIDE_INTEGER)


def full_product(left: Column, right: Column) -> Column:
    """Multiply two non-negative wide integers, returning a struct of digit groups that sorts in numeric order."""
    (left_high, left_low), (right_high, right_low) = _split_wide_integer(
        left
    ), _split_wide_integer(right)
    carry, low = _split_wide_integer(left_low * right_low)
    first_carry, partial = _split_wide_integer(left_high * right_low + carry)
    second_carry, middle = _split_wide_integer(left_low * right_high + partial)
    high = left_high * right_high + first_carry + second_carry
    return struct(high.alias("high"), middle.alias("middle"), low.alias("low"))


def product_is_less(
    left: tuple[Column, Column], right: tuple[Column, Column]
) -> Column:
    """Check exactly whether the ``left`` pair of non-negative wide integers has a smaller product than ``right``.

    Long multiplication references each factor many times. As a lambda argument, each is planned and evaluated once.
    """
    wrapped_factors = array(array(*left, *right))
    return exists(
        wrapped_factors, lambda x: full_product(x[0], x[1]) < full_product(x[2], x[3])
    )


def round_ratio(numerator: Column, denominator: Column, decimal_places: int) -> Column:
    """Round the exact ratio of two integers, with ties away from zero. The denominator must be positive."""
    scale = 10**decimal_places
    scaled_ratio = integer_divide(
        F.abs(numerator).cast(WIDE_INTEGER) * (2 * scale) + denominator, denominator * 2
    )
    return when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def round_to_hundredths(value: Column) -> Column:
    """Round the exact binary value of a double to two decimal places, with ties away from zero.

    Spark's ``round`` uses the shortest decimal representation instead: it rounds 0.075, which is stored as
    0.07499..., to 0.08. Here the fractional part is converted to fixed point in units of 2^-60, which is
    lossless for any value large enough to round to 0.01.
    """
    scale = 2**60
    magnitude = F.abs(value)
    fraction = magnitude % 1
    scaled_fraction = (fraction * float(scale)).cast("long").cast(WIDE_INTEGER)
    hundredths = integer_divide(scaled_fraction * 100 + scale // 2, lit(scale))
    # Adding 0.0 normalizes -0.0 to 0.0.
    return signum(value) * ((magnitude - fraction) * 100 + hundredths) / 100 + 0.0


def correlation(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs into a Pearson correlation; null if either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
