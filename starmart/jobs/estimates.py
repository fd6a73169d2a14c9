"""Approximate aggregation and machine learning jobs."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.inputs import read_raw_batch, read_snapshot
from starmart.models import peers, risk, wordings
from starmart.plans import sketches
from starmart.sources.layouts import BALANCES


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active insurers and plans at four grains from a saved sketch per state and month."""
    return sketches.estimated_active_counts(read_snapshot(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate closing balance quantiles per quarter and account group for outlier detection."""
    return sketches.balance_quantiles(read_snapshot(spark, data_dir))


def critical_ratio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each insurer's risk of a critical loss ratio in the latest quarter.

    The model is trained on earlier quarters.
    """
    return risk.critical_ratio_risk(read_snapshot(spark, data_dir))


def insurer_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster insurers into five peer groups by size and loss ratio."""
    return peers.peer_groups(read_snapshot(spark, data_dir))


def suggest_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and rule-based account groups for each new account description."""
    return wordings.suggest_groups(
        read_raw_batch(spark, data_dir, BALANCES), read_snapshot(spark, data_dir)
    )
