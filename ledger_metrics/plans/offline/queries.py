"""Frequency, severity and patterns of the stored offline events."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.jobs import reports
from ledger_metrics.operators import offline, outages
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.tables import Tables


def _load_offline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["stored_offline_events"]


def offline_operator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven full-analysis reports, and return all their metrics."""
    return reports.write_reports(
        _load_offline_events(spark, data_dir),
        Store.temporary(spark),
        reports.FULL_ANALYSIS_REPORTS,
    )


def offline_measurement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight summary reports, and return all their metrics."""
    return reports.write_reports(
        _load_offline_events(spark, data_dir),
        Store.temporary(spark),
        reports.SUMMARY_REPORTS,
    )


def offline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, the number of affected operators and domains, and the time range covered."""
    return offline.offline_totals(_load_offline_events(spark, data_dir))


def offline_quick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event totals and the mean shortfall percentage."""
    return offline.offline_quick_summary(_load_offline_events(spark, data_dir))


def offline_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, flagged operators and affected epoch transitions per day."""
    return offline.offline_daily(_load_offline_events(spark, data_dir))


def offline_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and flagged operators per day."""
    return offline.offline_daily_counts(_load_offline_events(spark, data_dir))


def offline_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by hour of day."""
    return offline.offline_by_hour(_load_offline_events(spark, data_dir))


def offline_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-of-day distribution of events in the summary report's format."""
    return offline.offline_time_of_day(_load_offline_events(spark, data_dir))


def offline_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts with their seven-day moving average."""
    return offline.offline_rolling_7d(_load_offline_events(spark, data_dir))


def most_flagged_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators by flag count, with their shortfalls and their first and last flag."""
    return offline.most_flagged_operators(_load_offline_events(spark, data_dir))


def operator_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's average bundle production over the epochs in which it was flagged."""
    return offline.operator_performance(_load_offline_events(spark, data_dir))


def operator_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable leaderboard of the most frequently flagged operators."""
    return offline.operator_leaderboard(_load_offline_events(spark, data_dir))


def shortfall_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of events across five shortfall percentage buckets."""
    return offline.shortfall_severity(_load_offline_events(spark, data_dir))


def severity_with_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events by severity, with a separate category for operators that submitted no bundles."""
    return offline.severity_with_offline(_load_offline_events(spark, data_dir))


def production_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of events by ratio of submitted to expected bundles."""
    return offline.production_buckets(_load_offline_events(spark, data_dir))


def miss_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize misses from marginal to severe by the number of missing bundles."""
    return offline.miss_categories(_load_offline_events(spark, data_dir))


def shortfall_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of shortfalls, measured in bundles below the threshold."""
    return offline.shortfall_histogram(_load_offline_events(spark, data_dir))


def threshold_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean expected bundle count, threshold and margin between them."""
    return offline.threshold_parameters(_load_offline_events(spark, data_dir))


def threshold_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``threshold_parameters`` means to one decimal place, as in the summary report."""
    return offline.threshold_analysis(_load_offline_events(spark, data_dir))


def recent_offline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full details of the 50 most recent events."""
    return offline.recent_offline_events(_load_offline_events(spark, data_dir))


def recent_offline_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary columns for the 20 most recent events."""
    return offline.recent_offline_brief(_load_offline_events(spark, data_dir))


def offline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive epochs in which an operator was flagged."""
    return offline.offline_streaks(_load_offline_events(spark, data_dir))


def offline_vs_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether more operators are flagged in hours with slow or irregular consensus blocks."""
    tables = Tables(spark, data_dir)
    return offline.offline_vs_network(
        tables["stored_offline_events"], tables.consensus("stored_block_times")
    )


def outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of operators that repeatedly go offline together."""
    tables = Tables(spark, data_dir)
    return outages.outage_groups(
        tables["stored_offline_events"], tables["operator_epochs"]
    )
