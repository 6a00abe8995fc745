"""Frequency and severity metrics for operators flagged offline. Every stored row counts as an event."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from ledger_metrics import schemas
from ledger_metrics.functions import utc
from ledger_metrics.functions.numbers import correlation, round_ratio
from ledger_metrics.operators.blocks import DELTA
from ledger_metrics.operators.epochs import UNKNOWN_EPOCH
from ledger_metrics.operators.ordered import RunningSum, with_running_aggregates
from ledger_metrics.settings import check_integer_at_least

# The four severity scales map each label to the upper bound of its band. The first matching band applies.
# SILENT matches operators that submitted no bundles, and OPEN is the catch-all.
SILENT, OPEN = "silent", "open"
SHORTFALL_BANDS = {
    "0-10% shortfall": 10,
    "10-25% shortfall": 25,
    "25-50% shortfall": 50,
    "50-75% shortfall": 75,
    "75%+ shortfall": OPEN,
}
PRODUCTION_BANDS = {
    "0 bundles (completely offline)": SILENT,
    "< 25% of expected": 0.25,
    "25-50% of expected": 0.5,
    "50-75% of expected": 0.75,
    "75%+ of expected (marginal miss)": OPEN,
}
SEVERITY_BANDS = {
    "0 bundles (offline)": SILENT,
    "< 10% shortfall": 10,
    "10-25% shortfall": 25,
    "25-50% shortfall": 50,
    "50%+ shortfall": OPEN,
}
MISS_BANDS = {
    "marginal (1-2 bundles)": 2,
    "moderate (3-5 bundles)": 5,
    "significant (6-10 bundles)": 10,
    "severe (10+ bundles)": OPEN,
}

# Stored rows that match on these columns are duplicates of the same event.
EVENT_IDENTITY = [
    name
    for name in schemas.OFFLINE_EVENTS.names
    if name not in ("ingestion_ts_ms", "date")
]


def _band(
    bands: Mapping[str, float | str], is_within: Callable[[float], Column]
) -> Column:
    sentinels = {SILENT: col("submitted_bundles") == 0, OPEN: lit(True)}
    conditions = {
        label: sentinels[bound] if bound in sentinels else is_within(bound)
        for label, bound in bands.items()
    }
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def _percent_of_all(count: str, places: int) -> Column:
    """Return ``count`` as a percentage of its total. The unpartitioned window is meant for at most five band rows."""
    return round_ratio(
        col(count) * 100, F.sum(count).over(Window.partitionBy()), places
    )


def _percent_of_expected(bundles: Column) -> Column:
    return avg(try_divide(bundles, col("expected_bundles")) * 100)


def _event_and_operator_counts() -> list[Column]:
    return [
        F.count("*").alias("offline_events"),
        count_distinct("operator_id").alias("unique_operators"),
    ]


def _first_and_last_flag() -> list[Column]:
    return [
        F.min("timestamp_utc").alias("first_flagged"),
        F.max("timestamp_utc").alias("last_flagged"),
    ]


def _rank_operators(events: DataFrame, *measures: Column) -> DataFrame:
    totals = events.groupBy("operator_id").agg(
        F.count("*").alias("times_flagged"), *measures
    )
    return totals.orderBy(desc("times_flagged"), "operator_id")


def offline_quick_summary(events: DataFrame) -> DataFrame:
    """Return one row with event, operator and domain counts, the time range and the mean shortfall."""
    return events.agg(
        F.count("*").alias("total_events"),
        count_distinct("operator_id").alias("unique_operators"),
        count_distinct("domain_id").alias("unique_domains"),
        F.min("timestamp_utc").alias("first_event"),
        F.max("timestamp_utc").alias("last_event"),
        avg("shortfall_pct").alias("avg_shortfall_pct"),
    )


def offline_totals(events: DataFrame) -> DataFrame:
    """Return ``offline_quick_summary`` without the mean shortfall."""
    return offline_quick_summary(events).drop("avg_shortfall_pct")


def offline_daily(events: DataFrame) -> DataFrame:
    """Return daily counts of events, flagged operators and epoch transitions with at least one event."""
    transitions = count_distinct("block_number").alias("epoch_transitions")
    return (
        events.groupBy(utc.day().alias("day"))
        .agg(*_event_and_operator_counts(), transitions)
        .orderBy("day")
    )


def offline_daily_counts(events: DataFrame) -> DataFrame:
    """Count events and flagged operators per day."""
    return offline_daily(events).drop("epoch_transitions")


def offline_by_hour(events: DataFrame) -> DataFrame:
    """Count events and flagged operators by UTC hour of day."""
    by_hour = events.groupBy(utc.hour_of_day().alias("hour_of_day"))
    return by_hour.agg(*_event_and_operator_counts()).orderBy("hour_of_day")


def offline_time_of_day(events: DataFrame) -> DataFrame:
    """Return ``offline_by_hour`` with the column names used in the briefing."""
    return offline_by_hour(events).withColumnsRenamed(
        {"hour_of_day": "hour_utc", "offline_events": "events"}
    )


def offline_rolling_7d(events: DataFrame) -> DataFrame:
    """Return daily counts and their mean over the last seven days with events. The window input is one row per day."""
    daily_counts = events.groupBy(utc.day().alias("day")).agg(
        F.count("*").alias("daily_count")
    )
    rolling_window = Window.orderBy("day").rowsBetween(-6, 0)
    return daily_counts.withColumn(
        "rolling_7d_avg", avg("daily_count").over(rolling_window)
    ).orderBy("day")


def most_flagged_operators(events: DataFrame) -> DataFrame:
    """Rank operators by times flagged, with shortfall statistics and first and last event timestamps."""
    return _rank_operators(
        events,
        avg("shortfall").alias("avg_shortfall"),
        avg("shortfall_pct").alias("avg_shortfall_pct"),
        F.sum("shortfall").alias("total_shortfall"),
        *_first_and_last_flag(),
    )


def operator_performance(events: DataFrame) -> DataFrame:
    """Return each operator's average bundle production over the epochs in which it was flagged."""
    return _rank_operators(
        events,
        avg("submitted_bundles").alias("avg_submitted"),
        avg("expected_bundles").alias("avg_expected"),
        avg("min_required_bundles").alias("avg_threshold"),
        _percent_of_expected(col("submitted_bundles")).alias("avg_production_rate_pct"),
    )


def operator_leaderboard(events: DataFrame) -> DataFrame:
    """Rank operators for display. Means use exact decimal sums, so rounding does not depend on row order."""

    def rounded_mean(name: str, places: int) -> Column:
        hundredths = F.sum(col(name).cast("decimal(24,2)")) * 100
        return round_ratio(hundredths, F.count("*") * 100, places)

    return _rank_operators(
        events,
        rounded_mean("shortfall_pct", 1).alias("avg_shortfall_pct"),
        rounded_mean("submitted_bundles", 0).alias("avg_submitted"),
        rounded_mean("expected_bundles", 0).alias("avg_expected"),
        *_first_and_last_flag(),
    )


def shortfall_severity(events: DataFrame) -> DataFrame:
    """Count events in five bands of shortfall percentage."""
    band = _band(SHORTFALL_BANDS, lambda bound: col("shortfall_pct") < bound)
    counts = events.groupBy(band.alias("severity_bucket")).agg(
        F.count("*").alias("event_count")
    )
    return counts.withColumn("pct_of_total", _percent_of_all("event_count", 2)).orderBy(
        "severity_bucket"
    )


def severity_with_offline(events: DataFrame) -> DataFrame:
    """Count events in four bands of shortfall percentage, plus a separate band for zero submitted bundles."""
    band = _band(SEVERITY_BANDS, lambda bound: col("shortfall_pct") < bound)
    counts = events.groupBy(band.alias("severity")).agg(F.count("*").alias("events"))
    return counts.withColumn("pct", _percent_of_all("events", 1)).orderBy("severity")


def production_buckets(events: DataFrame) -> DataFrame:
    """Count events by the fraction of expected bundles that were submitted."""
    band = _band(
        PRODUCTION_BANDS,
        lambda fraction: col("submitted_bundles") < col("expected_bundles") * fraction,
    )
    return (
        events.groupBy(band.alias("production_bucket"))
        .agg(F.count("*").alias("event_count"), avg("shortfall").alias("avg_shortfall"))
        .orderBy("production_bucket")
    )


def miss_categories(events: DataFrame) -> DataFrame:
    """Count events in categories from marginal to severe, based on the number of missing bundles."""
    return (
        events.groupBy(
            _band(MISS_BANDS, lambda bound: col("shortfall") <= bound).alias(
                "miss_category"
            )
        )
        .agg(
            F.count("*").alias("events"),
            avg("shortfall_pct").alias("avg_shortfall_pct"),
        )
        .orderBy("miss_category")
    )


def shortfall_histogram(events: DataFrame) -> DataFrame:
    """Count events by the exact number of bundles below the threshold."""
    by_shortfall = events.groupBy(col("shortfall").alias("bundles_below_threshold"))
    return by_shortfall.agg(F.count("*").alias("occurrences")).orderBy(
        "bundles_below_threshold"
    )


def threshold_parameters(events: DataFrame) -> DataFrame:
    """Return one row with the means of the expected bundles, the threshold and the margin between them."""
    margin = col("expected_bundles") - col("min_required_bundles")
    return events.agg(
        avg("expected_bundles").alias("avg_expected"),
        avg("min_required_bundles").alias("avg_threshold"),
        avg(margin).alias("avg_buffer_size"),
        _percent_of_expected(margin).alias("avg_buffer_pct"),
    )


def threshold_analysis(events: DataFrame) -> DataFrame:
    """Return ``threshold_parameters`` rounded to one decimal place."""
    means = threshold_parameters(events).withColumnRenamed(
        "avg_buffer_size", "avg_buffer"
    )
    return means.withColumns({name: F.round(name, 1) for name in means.columns})


def recent_offline_events(events: DataFrame, count: int = 50) -> DataFrame:
    """Return the latest ``count`` events by block number, ranked in ``position``. All other columns break ties."""
    check_integer_at_least(1, count=count)
    sort_keys = ["block_number", "domain_id", "operator_id", "ingestion_ts_ms"]
    order = [
        desc(sort_keys[0]),
        *sort_keys[1:],
        *(name for name in events.columns if name not in sort_keys),
    ]
    position = row_number().over(Window.orderBy(*order)).cast("long").alias("position")
    return (
        events.orderBy(*order)
        .limit(count)
        .select(position, "*")
        .withColumnRenamed("date", "folder_date")
    )


def recent_offline_brief(events: DataFrame, count: int = 20) -> DataFrame:
    """Return the main columns of the most recent events."""
    return recent_offline_events(events, count).select(
        "position",
        "timestamp_utc",
        "block_number",
        "operator_id",
        "submitted_bundles",
        "expected_bundles",
        "min_required_bundles",
        "shortfall",
        "shortfall_pct",
    )


def offline_streaks(events: DataFrame) -> DataFrame:
    """Return each run of consecutive flagged epochs per domain and operator. Duplicate events count once."""
    operator_key = ["domain_id", "operator_id"]
    flags = (
        events.filter(col("epoch_index") != UNKNOWN_EPOCH)
        .groupBy(*operator_key, "epoch_index")
        .agg(
            F.max("shortfall").alias("shortfall"),
            F.min("timestamp_ms").alias("started_ms"),
            F.max("timestamp_ms").alias("ended_ms"),
        )
    )
    # Gaps and islands: the epoch index minus the running count is constant within a run.
    numbered = with_running_aggregates(
        flags, operator_key, ["epoch_index"], flags_so_far=RunningSum(lit(1))
    )
    runs = numbered.groupBy(
        *operator_key, (col("epoch_index") - col("flags_so_far")).alias("run")
    ).agg(
        F.min("epoch_index").alias("first_epoch"),
        F.max("epoch_index").alias("last_epoch"),
        F.count("*").alias("epochs"),
        F.sum("shortfall").alias("total_shortfall"),
        F.min("started_ms").alias("started_ms"),
        F.max("ended_ms").alias("ended_ms"),
    )
    return runs.drop("run")


def offline_vs_network(events: DataFrame, consensus: DataFrame) -> DataFrame:
    """Correlate hourly offline event counts with mean block time and with jitter, returning one row per metric."""
    hour = utc.period(utc.HOUR_MS).alias("hour")
    measures = {"mean_delta": avg(DELTA), "jitter": stddev_samp(DELTA)}
    network = consensus.groupBy(hour).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    hourly = network.join(events.groupBy(hour).count(), "hour", "left").fillna(
        {"count": 0}
    )
    metric_rows = (
        struct(
            lit(name).alias("metric"),
            F.count(name).alias("hours"),
            coalesce(F.sum(when(isnotnull(name), col("count"))), lit(0)).alias(
                "offline_events"
            ),
            correlation(col(name), col("count")).alias("correlation"),
        )
        for name in measures
    )
    return hourly.agg(array(*metric_rows).alias("rows")).select(inline("rows"))
