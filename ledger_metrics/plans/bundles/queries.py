"""Queries that validate the bundle history against height, slot and size rules."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.operators import bundles
from ledger_metrics.sources.tables import Tables

LONGEVITY_BLOCKS = 5


def domain_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each domain's height from its bundles."""
    return bundles.domain_heights(Tables(spark, folder)["bundles"])


def bundle_slot_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Check that operators do not reuse a slot, either across blocks or within a block."""
    return bundles.bundle_slot_reuse(Tables(spark, folder)["bundles"])


def bundle_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each bundle's slot is neither in the future nor too old."""
    tables = Tables(spark, folder)
    return bundles.bundle_recency(
        tables["bundles"], tables["block_slots"], LONGEVITY_BLOCKS
    )


def bundle_acceptance_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Count each operator's accepted and rejected bundles with all slot rules applied."""
    tables = Tables(spark, folder)
    return bundles.bundle_acceptance_by_operator(
        tables["bundles"], tables["block_slots"], LONGEVITY_BLOCKS
    )


def longevity_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bundles that each longevity window size would reject as too old."""
    tables = Tables(spark, folder)
    return bundles.longevity_tradeoff(tables["bundles"], tables["block_slots"])


def bundle_limit_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the per-bundle size and weight limits are a bottleneck, by domain and day."""
    tables = Tables(spark, folder)
    return bundles.bundle_limit_usage(tables["bundles"], tables["domain_configs"])


def operator_participation_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and overall counts of active operators, slots won and blocks with bundles for each domain."""
    return bundles.operator_participation(Tables(spark, folder)["bundles"])
