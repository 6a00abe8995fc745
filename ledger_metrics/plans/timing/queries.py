"""Percentiles, jitter, outliers and regimes of the stored block times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_metrics import sql
from ledger_metrics.jobs import maintenance
from ledger_metrics.operators import block_stats, regimes
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.tables import Tables

SUMMARY_UNDER_EACH_BOUND = """
SELECT 'none' AS bounds, * FROM consensus_summary(NULL, NULL)
UNION ALL SELECT 'start', * FROM consensus_summary(:start, NULL)
UNION ALL SELECT 'end', * FROM consensus_summary(NULL, :end)
UNION ALL SELECT 'both', * FROM consensus_summary(:start, :end)
"""


def _block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["stored_block_times"]


def _load_consensus_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).consensus("stored_block_times")


def inspect_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize block times per chain: approximate percentiles, mean, jitter and maximum."""
    return block_stats.block_time_summary(_block_times(spark, data_dir), chain=None)


def block_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize block times per chain: exact percentiles, mean, jitter and maximum."""
    return block_stats.block_time_summary(
        _block_times(spark, data_dir), chain=None, exact=True
    )


def inspect_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL summary function on the middle half of the consensus heights, with and without each bound."""
    consensus_df = _load_consensus_block_times(spark, data_dir)
    low, high = (
        height or 0
        for height in consensus_df.agg(
            F.min("block_number"), F.max("block_number")
        ).first()
    )
    quarter_span = (high - low) // 4
    sql.register_summary_function(consensus_df, "consensus_summary")
    return spark.sql(
        SUMMARY_UNDER_EACH_BOUND,
        {"start": low + quarter_span, "end": high - quarter_span},
    )


def report_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per chain over the last hour, day and week of the data."""
    return block_stats.recent_windows_report(_block_times(spark, data_dir))


def hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles per chain and hour."""
    return block_stats.windowed_percentiles(_block_times(spark, data_dir))


def sliding_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per chain over 24-hour windows with a one-hour slide."""
    return block_stats.sliding_percentiles(_block_times(spark, data_dir))


def percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary per chain and day, and roll the summaries up into daily, monthly and all-time percentiles."""
    summaries = maintenance.refresh_daily_summaries(
        _block_times(spark, data_dir), Store.temporary(spark)
    )
    return block_stats.percentile_rollup(summaries)


def rolling_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily mean and jitter, along with their trailing 24-hour and 7-day values respectively."""
    block_times = _block_times(spark, data_dir)
    hourly = block_stats.rolling_jitter(block_times, "hour", 24)
    daily = block_stats.rolling_jitter(block_times, "day", 7)
    return hourly.unionByName(daily)


def delta_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks that took more than three times the expected six seconds."""
    return block_stats.delta_outliers(_block_times(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare block times of consensus blocks with and without a stored segment header."""
    return block_stats.segment_distribution(
        _load_consensus_block_times(spark, data_dir)
    )


def delta_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the histogram of consensus block times, in slots, with that expected for a 1/6 slot probability."""
    return block_stats.delta_histogram(_load_consensus_block_times(spark, data_dir))


def block_time_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each chain's history into periods of normal and slow block production."""
    return regimes.block_time_regimes(_block_times(spark, data_dir))
