"""Slot lottery formulas.

Every one-second slot yields a consensus block with probability ``s``. In the same slot each operator
of a domain wins the right to submit a bundle with probability ``min(1, b * share)``, where ``b`` is
the domain's bundle slot probability and ``share`` is the operator's fraction of the domain's stake.
"""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, sqrt, try_multiply, when

from ledger_metrics.functions.numbers import (
    WIDE_INTEGER,
    product_is_less,
    integer_divide,
)

# Protocol constants: slot duration, consensus slot probability and the resulting expected block time.
SLOT_MS = 1000
CONSENSUS_SLOT_PROBABILITY = Fraction(1, 6)
EXPECTED_BLOCK_MS = 6000

# Offline detection: target false-positive rate and the minimum expected bundle count for the test to apply.
FALSE_POSITIVE_RATE = 0.01
MIN_EXPECTED_BUNDLES = 10


def correct_near_integer_ratio(
    estimate: Column, factor: Column, part: Column, divisor: Column, total: Column
) -> Column:
    """Correct the ``estimate`` of ``factor * part / (divisor * total)`` so that its floor is exact.

    Stakes exceed double precision, so an integer ratio can be slightly underestimated, and a ratio
    just below an integer can round up to it. The few estimates that close to an integer are resolved
    by comparing the products at full precision (up to 76 digits).
    """
    rounded = rint(estimate)
    is_below = product_is_less(
        (factor, part), (try_multiply(rounded.try_cast(WIDE_INTEGER), divisor), total)
    )
    corrected = when(is_below, rounded * math.nextafter(1.0, 0.0)).otherwise(rounded)
    return when(F.abs(estimate - rounded) < rounded * 1e-14, corrected).otherwise(
        estimate
    )


def chernoff_threshold(mu: Column, tau: float = FALSE_POSITIVE_RATE) -> Column:
    """Return the minimum bundle count for an expected ``mu``; a healthy operator misses it with probability <= tau."""
    if not 0 < tau < 1:
        raise ValueError(f"tau must lie between 0 and 1, not {tau!r}")
    return floor(mu - sqrt(2 * mu * math.log(1 / tau)))


def block_probability(
    p_slot: Column, s: Fraction = CONSENSUS_SLOT_PROBABILITY
) -> Column:
    """Return the fraction of consensus blocks with a bundle, if a slot has a winner with probability ``p_slot``."""
    return (
        p_slot * s.denominator / (s.numerator + (s.denominator - s.numerator) * p_slot)
    )


def slot_target(p_block: Fraction, s: Fraction = CONSENSUS_SLOT_PROBABILITY) -> float:
    """Return the per-slot probability required to reach ``p_block``; the inverse of ``block_probability``."""
    if not 0 < p_block < 1:
        raise ValueError(f"the target share must lie between 0 and 1, not {p_block}")
    return float(s * p_block / (1 - (1 - s) * p_block))


def slot_probability_from_block(
    b_num: Column, b_den: Column, s: Fraction = CONSENSUS_SLOT_PROBABILITY
) -> Column:
    """Return the expected bundles per consensus block, rounded down: ``floor(b / s)``. Null if ``b_den`` is 0."""
    return integer_divide(
        b_num.cast(WIDE_INTEGER) * s.denominator, b_den.cast(WIDE_INTEGER) * s.numerator
    )
