"""Features and labels for predicting which operators will be flagged offline in an upcoming epoch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from ledger_metrics.operators.keyed import lookup
from ledger_metrics.operators.ordered import (
    GroupSum,
    RunningSum,
    with_running_aggregates,
    with_trailing_window,
)
from ledger_metrics.operators.stakes import EPOCH_KEY, OPERATOR_EPOCH_KEY

# Lookback window sizes, in epochs, for the operator history features.
HORIZONS = (1, 4, 32)

FEATURES = [
    *(
        f"{metric}_{horizon}"
        for horizon in HORIZONS
        for metric in ("flag_rate", "deficit")
    ),
    "served_last_epoch",
    "domain_flag_rate",
    "required_part",
]


def _history_features(window: WindowSpec) -> dict[str, Column]:
    """Build features from an operator's past performance. Every window frame excludes the current epoch."""
    features = {"served_last_epoch": count("*").over(window.rangeBetween(-1, -1))}
    for horizon in HORIZONS:
        frame = window.rangeBetween(-horizon, -1)
        deficit = F.sum(col("mu") - col("submitted")).over(frame)
        # The smoothing constants shrink the features towards zero for operators with little history or stake.
        features[f"flag_rate_{horizon}"] = count_if("flagged").over(frame) / (
            count_if("checked").over(frame) + 1
        )
        features[f"deficit_{horizon}"] = greatest(
            deficit / (F.sum("mu").over(frame) + 5), lit(0.0)
        )
    return features


def risk_examples(detections: DataFrame) -> DataFrame:
    """Return the checked rows of ``detect_offline`` with their ``FEATURES`` and a ``held_out`` flag.

    The last 20% of each domain's epochs form the holdout set. Features use the current epoch's stakes,
    but only submissions from earlier epochs.
    """
    epochs = detections.groupBy(*EPOCH_KEY).agg(
        (count_if("flagged") / (count_if("checked") + 1)).alias("rate")
    )
    ranked = with_running_aggregates(
        epochs,
        ["domain_id"],
        ["epoch_index"],
        rank=RunningSum(lit(1)),
        epochs=GroupSum(lit(1)),
    )
    epoch_features = with_trailing_window(
        ranked,
        ["domain_id"],
        "epoch_index",
        1,
        lambda window: {
            "domain_flag_rate": F.max("rate").over(window.rangeBetween(-1, -1))
        },
    )
    epoch_features = epoch_features.select(
        *EPOCH_KEY,
        "domain_flag_rate",
        (5 * col("rank") > 4 * col("epochs")).alias("held_out"),
    )

    history = with_trailing_window(
        detections,
        ["domain_id", "operator_id"],
        "epoch_index",
        max(HORIZONS),
        _history_features,
    )
    examples = lookup(history.filter("checked"), epoch_features, EPOCH_KEY).fillna(
        {"domain_flag_rate": 0.0}
    )
    examples = examples.withColumn(
        "required_part", col("min_required_bundles") / col("mu")
    )
    return examples.select(*OPERATOR_EPOCH_KEY, "flagged", "held_out", *FEATURES)
