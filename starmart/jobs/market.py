"""Jobs that report on members and market share."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.inputs import read_snapshot
from starmart.plans import growth, market


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's member count and market share by month and member state."""
    return market.market_share(read_snapshot(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market leader's share and the Herfindahl-Hirschman index by state and month."""
    return market.market_concentration(read_snapshot(spark, data_dir))


def members_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by state and month, with share of the grand total and focus insurer share."""
    return market.members_by_state(read_snapshot(spark, data_dir))


def share_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market share by insurer type, year and state, listing the focus brand separately."""
    return market.share_by_modality(read_snapshot(spark, data_dir))


def members_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by month, state, contract type and insurer, for interactive filtering."""
    return market.members_base(read_snapshot(spark, data_dir))


def members_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member counts and market share by insurer type."""
    return market.members_by_modality(read_snapshot(spark, data_dir))


def top_insurers_by_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten insurers by member count."""
    return market.top_insurers_by_members(read_snapshot(spark, data_dir))


def state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by state of residence and by their insurer's home state."""
    return market.state_concentration(read_snapshot(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare member counts between the focus insurer and the other medical cooperatives."""
    return market.peer_comparison(read_snapshot(spark, data_dir))


def monthly_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members across the whole market by month."""
    return market.monthly_members(read_snapshot(spark, data_dir))


def members_by_plan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by month, plan coverage, geographic scope and co-payment."""
    return market.members_by_plan_features(read_snapshot(spark, data_dir))


def member_age_sex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the focus insurer's age and sex distribution with the market's, by month."""
    return market.member_age_sex_profile(read_snapshot(spark, data_dir))


def municipal_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three insurers and the focus insurer's rank by municipality and month."""
    return market.municipal_market_leaders(read_snapshot(spark, data_dir))


def member_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's change in member count between consecutive loaded months."""
    return growth.member_change(read_snapshot(spark, data_dir))


def largest_member_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten insurers that lost the most members in each month."""
    return growth.largest_member_losses(read_snapshot(spark, data_dir))


def member_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each insurer and state, and forecast one month ahead."""
    return growth.member_trend_forecast(read_snapshot(spark, data_dir))
