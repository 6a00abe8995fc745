"""Stake-based predictions and their comparison with observed results."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.jobs.risk import train_risk_model
from ledger_metrics.operators import stakes
from ledger_metrics.sources.store import Store
from ledger_metrics.sources.tables import Tables


def _load_operator_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["operator_epochs"]


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's stake share and slot win probability per epoch."""
    return stakes.win_probability(_load_operator_epochs(spark, data_dir))


def slot_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-epoch probability that a slot has a winner, along with the equal-stake estimate."""
    return stakes.slot_success(_load_operator_epochs(spark, data_dir))


def predicted_domain_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each epoch's domain block time from its stakes, and the delay added by inactive operators."""
    return stakes.predicted_domain_time(_load_operator_epochs(spark, data_dir))


def size_slot_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-epoch bundle slot probability needed for each target share of blocks with bundles."""
    return stakes.size_slot_probability(_load_operator_epochs(spark, data_dir))


def detect_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run offline detection over the full history, and report which operators were checked and flagged."""
    return stakes.detect_offline(_load_operator_epochs(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flag counts at alternative false-positive targets with the counts expected by chance."""
    return stakes.threshold_sweep(_load_operator_epochs(spark, data_dir))


def flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's observed flag rate with the 1% false-positive target."""
    tables = Tables(spark, data_dir)
    return stakes.flag_rate(tables["operator_epochs"], tables["stored_offline_events"])


def offline_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between stored events and the flags recomputed from stakes and submissions."""
    tables = Tables(spark, data_dir)
    return stakes.offline_event_audit(
        tables["operator_epochs"], tables["stored_offline_events"]
    )


def offline_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the offline risk model on earlier epochs, and return risk scores for the latest epochs."""
    return train_risk_model(
        _load_operator_epochs(spark, data_dir), Store.temporary(spark)
    ).scores


def bundle_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily bundles per consensus block with the rate expected from the slot probabilities."""
    return stakes.bundle_rate(Tables(spark, data_dir).consensus("stored_block_times"))


def epoch_model_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and observed share of blocks with bundles for each epoch."""
    tables = Tables(spark, data_dir)
    blocks = tables.consensus("raw_blocks")
    return stakes.epoch_model_vs_observed(
        blocks, tables["bundles"], tables["operator_epochs"]
    )
