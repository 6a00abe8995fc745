"""The slot lottery replayed over the stake history: who wins, how fast a domain runs, who falls short.

The input has one row per domain, epoch and operator; repeated rows count once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    nullif,
    product,
    struct,
    try_divide,
    when,
)

from ledger_metrics.functions import bitsets, lottery, solvers, utc
from ledger_metrics.functions.lottery import (
    CONSENSUS_SLOT_PROBABILITY,
    EXPECTED_BLOCK_MS,
    FALSE_POSITIVE_RATE,
    MIN_EXPECTED_BUNDLES,
)
from ledger_metrics.functions.numbers import WIDE_INTEGER
from ledger_metrics.operators.epochs import UNKNOWN_EPOCH, completion_events
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.operators.ordered import (
    GroupSum,
    RunningSum,
    with_running_aggregates,
    with_trailing_window,
)

EPOCH_KEY = ["domain_id", "epoch_index"]
OPERATOR_EPOCH_KEY = [*EPOCH_KEY, "operator_id"]
TARGET_PERCENTAGES = (50, 60, 70, 75, 80, 85, 90, 92, 95, 98, 99)


def _with_win_probabilities(
    operator_epochs: DataFrame, with_win: bool = True
) -> DataFrame:
    """Add ``total_stake``, ``stake_share``, the chance to ``win`` a slot, and the expected bundles ``mu``."""
    # Turning a wide decimal into a double is costly. Before the shuffle it cannot be inlined and repeated.
    seats = operator_epochs.withColumn("weight", col("stake").cast("double")).distinct()
    totals = seats.groupBy(*EPOCH_KEY).agg(
        F.sum("stake").alias("total_stake"),
        F.sum("stake").cast("double").alias("total_weight"),
    )
    share = try_divide("weight", "total_weight")

    def wins_in(slots: Column) -> Column:
        estimate = try_divide(share * slots * col("b_num"), col("b_den"))
        draws = slots.cast(WIDE_INTEGER) * col("b_num")
        exact = lottery.correct_near_integer_ratio(
            estimate, draws, col("stake"), col("b_den"), col("total_stake")
        )
        return when(estimate.isNotNull(), least(exact, slots))

    return lookup(seats, totals, EPOCH_KEY).withColumns(
        {
            "stake_share": share,
            **({"win": wins_in(lit(1))} if with_win else {}),
            "mu": wins_in(col("slots")),
            "submitted": coalesce(col("submitted_bundles"), lit(0)),
        }
    )


def _any_winner_probability(win: Column) -> Column:
    """Aggregate: the chance that a slot has a winner; null if any operator's chance is unknown."""
    return when(count("win") == count("*"), 1 - product(1 - win))


def win_probability(operator_epochs: DataFrame) -> DataFrame:
    """Each operator's stake share and chance to win a slot, and whether its epoch's ``b`` lies in (0, 1]."""
    return _with_win_probabilities(operator_epochs).select(
        *OPERATOR_EPOCH_KEY,
        "total_stake",
        "stake_share",
        col("win").alias("win_probability"),
        ((col("b_num") > 0) & (col("b_num") <= col("b_den"))).alias("b_valid"),
    )


def slot_success(operator_epochs: DataFrame) -> DataFrame:
    """Per epoch, the chance that a slot has a winner, beside the estimate for many equal stakes."""
    return (
        _with_win_probabilities(operator_epochs)
        .groupBy(*EPOCH_KEY)
        .agg(
            count("*").alias("operators"),
            F.max("stake_share").alias("top_share"),
            _any_winner_probability(col("win")).alias("p_slot"),
            (-expm1(-F.max(try_divide("b_num", "b_den")))).alias("p_slot_equal"),
        )
    )


def predicted_domain_time(
    operator_epochs: DataFrame,
    consensus_ms: float = EXPECTED_BLOCK_MS,
    s: Fraction = CONSENSUS_SLOT_PROBABILITY,
) -> DataFrame:
    """Per epoch, the domain block time that the stakes predict, and the same without the silent operators."""
    p_block = lottery.block_probability(_any_winner_probability(col("win")), s)
    live = lottery.block_probability(
        _any_winner_probability(when(col("submitted") > 0, col("win")).otherwise(0)), s
    )
    live = least(live, p_block)
    return (
        _with_win_probabilities(operator_epochs)
        .groupBy(*EPOCH_KEY)
        .agg(
            p_block.alias("p_block"),
            try_divide(lit(consensus_ms), p_block).alias("predicted_ms"),
            live.alias("live_p_block"),
            try_divide(lit(consensus_ms), live).alias("live_predicted_ms"),
        )
    )


def size_slot_probability(
    operator_epochs: DataFrame,
    target_percentages: Sequence[int] = TARGET_PERCENTAGES,
    s: Fraction = CONSENSUS_SLOT_PROBABILITY,
) -> DataFrame:
    """Per epoch and target share of bundle-carrying blocks, the ``b`` that reaches it with the real stakes."""
    targets = [
        lottery.slot_target(Fraction(percent, 100), s) for percent in target_percentages
    ]
    epochs = (
        _with_win_probabilities(operator_epochs)
        .groupBy(*EPOCH_KEY)
        .agg(solvers.stake_profile(col("stake_share"), targets).alias("profile"))
    )
    solved = epochs.withColumn(
        "solutions", solvers.slot_probability_for(col("profile"), targets)
    )
    rows = (
        struct(
            lit(percent).cast("long").alias("target_pct"),
            lit(target).alias("p_slot_target"),
            lit(-math.log1p(-target)).alias("b_equal"),
            get("solutions", index).alias("b_exact"),
        )
        for index, (percent, target) in enumerate(zip(target_percentages, targets))
    )
    # A root of exactly 1 may be found a rounding error too high.
    return solved.select(*EPOCH_KEY, inline(array(*rows))).withColumn(
        "above_limit", col("b_exact") > 1 + 1e-14
    )


def detect_offline(
    operator_epochs: DataFrame,
    tau: float = FALSE_POSITIVE_RATE,
    min_mu: int = MIN_EXPECTED_BUNDLES,
) -> DataFrame:
    """The Chernoff lower-tail test: who expected enough bundles to be ``checked``, and who is ``flagged``."""
    checked = coalesce(col("mu") >= min_mu, lit(False))
    minimum = when(checked, lottery.chernoff_threshold(col("mu"), tau))
    return _with_win_probabilities(operator_epochs, with_win=False).select(
        *OPERATOR_EPOCH_KEY,
        "submitted",
        "mu",
        floor("mu").alias("expected_bundles"),
        checked.alias("checked"),
        minimum.alias("min_required_bundles"),
        coalesce(col("submitted") < minimum, lit(False)).alias("flagged"),
    )


def flag_rate(
    operator_epochs: DataFrame, events: DataFrame, tau: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Per operator, the share of its checked epochs with a stored flag, within the epochs that were scanned."""
    scanned = events.groupBy("domain_id").agg(
        F.min(nullif("epoch_index", lit(UNKNOWN_EPOCH))).alias("first_epoch"),
        F.max("epoch_index").alias("last_epoch"),
    )
    was_scanned = col("epoch_index").between(col("first_epoch"), col("last_epoch"))
    seats = lookup(operator_epochs, scanned, ["domain_id"]).filter(was_scanned)
    checked = detect_offline(seats.select(operator_epochs.columns), tau).filter(
        "checked"
    )
    flags = events.select(OPERATOR_EPOCH_KEY).distinct().withColumn("stored", lit(True))
    rate = count("stored") / count("*")
    return (
        lookup(checked, flags, OPERATOR_EPOCH_KEY)
        .groupBy("operator_id")
        .agg(
            count("*").alias("checked_epochs"),
            count("stored").alias("flagged_epochs"),
            rate.alias("flag_rate"),
            (rate > tau).alias("above_tau"),
        )
    )


def offline_event_audit(operator_epochs: DataFrame, events: DataFrame) -> DataFrame:
    """In the epochs that have stored events, every disagreement between those and the replayed test."""
    replayed_as = {
        "submitted_bundles": "submitted",
        "expected_bundles": "expected_bundles",
        "min_required_bundles": "min_required_bundles",
    }
    # An operator's events all agree with a count only if their least and greatest value are that count.
    stored = events.groupBy(*OPERATOR_EPOCH_KEY).agg(
        count("*").alias("stored_rows"),
        *(
            when(F.min(name) == F.max(name), F.min(name)).alias(f"stored_{name}")
            for name in replayed_as
        ),
    )
    agrees = array(*(f"stored_{name}" for name in replayed_as)) == array(
        *replayed_as.values()
    )
    audited = detect_offline(
        lookup(
            operator_epochs, events.select(EPOCH_KEY).distinct(), EPOCH_KEY, "left_semi"
        )
    )
    finding = (
        when(col("flagged").isNull(), "unknown_operator")
        .when(col("stored_rows").isNull(), when(col("flagged"), "missing_event"))
        .when(~col("flagged"), "unexpected_event")
        .when(~agrees, "different_counts")
    )
    findings = audited.join(stored, OPERATOR_EPOCH_KEY, "full").select(
        *OPERATOR_EPOCH_KEY, finding.alias("finding"), "stored_rows"
    )
    return findings.filter(col("finding").isNotNull()).fillna({"stored_rows": 0})


def threshold_sweep(
    operator_epochs: DataFrame, one_in: Sequence[int] = (10, 20, 100, 1000, 10000)
) -> DataFrame:
    """For each false-positive target: the flags it raises, and those that chance would among the healthy."""
    checked = _with_win_probabilities(operator_epochs).filter(
        col("mu") >= MIN_EXPECTED_BUNDLES
    )
    thresholds = {
        odds: lottery.chernoff_threshold(col("mu"), 1 / odds) for odds in one_in
    }
    tested = checked.select(
        "operator_id",
        lit(1).alias("rows"),
        *(
            (col("submitted") < r).cast("int").alias(f"flags_{odds}")
            for odds, r in thresholds.items()
        ),
        *(
            solvers.binomial_lower_tail(r, col("slots"), col("win")).alias(
                f"chance_{odds}"
            )
            for odds, r in thresholds.items()
        ),
    )
    operators = tested.groupBy("operator_id").agg(
        *(F.sum(name).alias(name) for name in tested.columns[1:])
    )
    rows = (
        struct(
            lit(odds).cast("long").alias("one_in"),
            F.sum("rows").alias("checked_rows"),
            F.sum(f"flags_{odds}").alias("flagged_rows"),
            count_if(col(f"flags_{odds}") > 0).alias("flagged_operators"),
            F.sum(f"chance_{odds}").alias("expected_false_flags"),
        )
        for odds in thresholds
    )
    return operators.agg(array(*rows).alias("rows")).select(inline("rows")).fillna(0)


def bundle_rate(
    consensus: DataFrame,
    b: Fraction = Fraction(1),
    s: Fraction = CONSENSUS_SLOT_PROBABILITY,
) -> DataFrame:
    """Per day, the bundles in a stored consensus block against the ``floor(b / s)`` that are expected."""
    bundles = coalesce(col("bundle_count"), lit(0))
    expected = lit(b // s).cast("long")
    return consensus.groupBy(utc.day().alias("day")).agg(
        count("*").alias("row_count"),
        avg(bundles).alias("avg_bundles"),
        avg((bundles > 0).cast("int")).alias("share_with_bundle"),
        expected.alias("expected_bundles"),
        try_divide(avg(bundles), expected).alias("observed_over_expected"),
    )


def epoch_model_vs_observed(
    blocks: DataFrame, bundles: DataFrame, operator_epochs: DataFrame
) -> DataFrame:
    """Per epoch, the share of its consensus blocks that carried a bundle, beside what the stakes predict.

    Instead of a range join, bundles and carrying blocks are counted along each domain's heights. An
    epoch's figures are the counters at its end, less those at the end of the epoch before it.
    """
    place = ["domain_id", "block_number"]
    index = col("bundle_index")
    # Bit sets of the indexes drop the repeats and shrink a block's bundles to one row before the shuffle.
    pages = bundles.groupBy(*place, bitsets.page_start(index)).agg(
        bit_or(bitsets.bit_mask(index)).alias("indexes")
    )
    carriers = pages.groupBy(*place).agg(F.sum(bit_count("indexes")).alias("bundles"))
    ends = (
        completion_events(blocks)
        .groupBy(*EPOCH_KEY)
        .agg(F.min("block_number").alias("block_number"))
    )
    # A carrying block has no epoch index, so it is counted before any epoch that ends in it.
    counters = with_running_aggregates(
        carriers.unionByName(ends, allowMissingColumns=True),
        ["domain_id"],
        ["block_number", "epoch_index"],
        bundles_so_far=RunningSum(coalesce("bundles", lit(0))),
        carriers_so_far=RunningSum(isnotnull("bundles").cast("int")),
        domain_bundles=GroupSum("bundles"),
    )
    readings = counters.filter(
        col("epoch_index").isNotNull() & (col("domain_bundles") > 0)
    )
    advances = {
        "span_blocks": "block_number",
        "bundle_count": "bundles_so_far",
        "carriers": "carriers_so_far",
    }
    spans = with_trailing_window(
        readings,
        ["domain_id"],
        "epoch_index",
        1,
        lambda window: {
            name: col(counter) - F.max(counter).over(window.rangeBetween(-1, -1))
            for name, counter in advances.items()
        },
    )
    return lookup(
        spans.filter(col("span_blocks") > 0),
        predicted_domain_time(operator_epochs),
        EPOCH_KEY,
    ).select(
        *EPOCH_KEY,
        "span_blocks",
        "bundle_count",
        (col("carriers") / col("span_blocks")).alias("observed_p"),
        col("p_block").alias("predicted_p"),
    )
