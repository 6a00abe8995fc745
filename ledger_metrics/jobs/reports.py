"""Build a set of offline-operator reports in one run, writing each report to its own table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from ledger_metrics.operators import offline
from ledger_metrics.session import cached, run_concurrently
from ledger_metrics.sources.store import Store


@dataclass(frozen=True)
class ReportSpec:
    """The function that builds a report from the events, and the key column if the report has multiple rows."""

    build: Callable[[DataFrame], DataFrame]
    key: str | None = None

    def cells(self, section: str, table: DataFrame) -> DataFrame:
        """Unpivot the written report's numeric columns into one row per item and metric."""
        metrics = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        ]
        metrics = [name for name in metrics if name != self.key]
        item = col(self.key).cast("string") if self.key else lit("all")
        values = [col(name).cast("double").alias(name) for name in metrics]
        return table.unpivot(
            [lit(section).alias("section"), item.alias("item")],
            values,
            "metric",
            "value",
        )


FULL_ANALYSIS_REPORTS = {
    "offline_totals": ReportSpec(offline.offline_totals),
    "offline_daily": ReportSpec(offline.offline_daily, "day"),
    "most_flagged_operators": ReportSpec(offline.most_flagged_operators, "operator_id"),
    "operator_performance": ReportSpec(offline.operator_performance, "operator_id"),
    "shortfall_severity": ReportSpec(offline.shortfall_severity, "severity_bucket"),
    "production_buckets": ReportSpec(offline.production_buckets, "production_bucket"),
    "shortfall_histogram": ReportSpec(
        offline.shortfall_histogram, "bundles_below_threshold"
    ),
    "threshold_parameters": ReportSpec(offline.threshold_parameters),
    "offline_by_hour": ReportSpec(offline.offline_by_hour, "hour_of_day"),
    "offline_rolling_7d": ReportSpec(offline.offline_rolling_7d, "day"),
    "recent_offline_events": ReportSpec(offline.recent_offline_events, "position"),
}

SUMMARY_REPORTS = {
    "quick_summary": ReportSpec(offline.offline_quick_summary),
    "daily_counts": ReportSpec(offline.offline_daily_counts, "day"),
    "operator_leaderboard": ReportSpec(offline.operator_leaderboard, "operator_id"),
    "severity_with_offline": ReportSpec(offline.severity_with_offline, "severity"),
    "miss_categories": ReportSpec(offline.miss_categories, "miss_category"),
    "time_of_day": ReportSpec(offline.offline_time_of_day, "hour_utc"),
    "recent_brief": ReportSpec(offline.recent_offline_brief, "position"),
    "threshold_analysis": ReportSpec(offline.threshold_analysis),
}


def write_reports(
    events: DataFrame, output: Store, reports: Mapping[str, ReportSpec]
) -> DataFrame:
    """Replace each report's table in ``output``, and return all their metrics in one long-format DataFrame.

    The events are read once and cached, so all reports see the same snapshot even while a backfill is appending.
    """

    def write_report(section: str, report: ReportSpec) -> DataFrame:
        return report.cells(
            section, output.table(section).replace(report.build(events))
        )

    with cached(events):
        events.count()
        sections = run_concurrently(
            output.spark, [partial(write_report, *entry) for entry in reports.items()]
        )
    return reduce(DataFrame.unionByName, sections)
