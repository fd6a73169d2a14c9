"""Jobs that report on revenue, claims and accounts."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.inputs import read_snapshot
from starmart.plans import accounts, finance


def loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, claims expense and loss ratio per insurer and quarter."""
    return finance.loss_ratio(read_snapshot(spark, data_dir))


def revenue_vs_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, claims, loss ratio and profit per insurer and quarter.

    Rows for the focus insurer are flagged.
    """
    return finance.revenue_vs_expense(read_snapshot(spark, data_dir))


def profit_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten by profit among insurers with revenue."""
    return finance.profit_loss_ranking(read_snapshot(spark, data_dir))


def focus_loss_ratio_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus insurer's quarterly loss ratio and whether it is at most 90%."""
    return finance.focus_loss_ratio_card(read_snapshot(spark, data_dir))


def loss_ratio_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each insurer's quarterly loss ratio as healthy, warning or critical."""
    return finance.loss_ratio_status(read_snapshot(spark, data_dir))


def top_revenue_vs_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, claims and loss ratio for the top ten insurers by revenue."""
    return finance.top_revenue_vs_expense(read_snapshot(spark, data_dir))


def most_profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten insurers by profit (revenue minus claims)."""
    return finance.most_profitable(read_snapshot(spark, data_dir))


def least_profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten insurers by profit (revenue minus claims)."""
    return finance.least_profitable(read_snapshot(spark, data_dir))


def revenue_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and claims per member-month for each insurer and quarter."""
    return finance.revenue_per_member(read_snapshot(spark, data_dir))


def account_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per insurer and quarter, with a column for each of the five account groups."""
    return accounts.account_group_totals(read_snapshot(spark, data_dir))


def leaf_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loss ratio over leaf accounts with the ratio that includes parent accounts."""
    return accounts.leaf_loss_ratio(read_snapshot(spark, data_dir))


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each statement's account hierarchy and reconcile accounts against their leaves."""
    return accounts.account_tree_rollup(read_snapshot(spark, data_dir))
