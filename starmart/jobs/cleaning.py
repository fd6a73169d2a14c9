"""Jobs that clean staged data without writing to the warehouse.

Jobs that drop rows count them by rejection reason during execution. Pass an `Observation` as
`dropped` to read the counts after an action has run on the result.
"""

from pyspark.sql import DataFrame, Observation, SparkSession

from starmart.functions.accounts import ACCOUNT_RULES, Rules
from starmart.jobs.inputs import raw, read_raw_batch, read_snapshot
from starmart.operators.screening import filter_valid_with_metrics, filter_loadable_rows
from starmart.plans import cleaning
from starmart.plans.accounts import classify_descriptions
from starmart.plans.finance import quarterly_loss_ratio
from starmart.schema import LEDGER
from starmart.sources.layouts import BALANCES, CATALOGUE, MEMBER_COUNTS, REGISTRY


def dim_insurer(
    spark: SparkSession, data_dir: str, dropped: Observation | None = None
) -> DataFrame:
    """Clean the registry and deduplicate by insurer, keeping the last row in file order."""
    return cleaning.build_dimension_rows(
        raw(spark, data_dir, REGISTRY), REGISTRY, dropped
    )


def dim_plan(
    spark: SparkSession, data_dir: str, dropped: Observation | None = None
) -> DataFrame:
    """Clean and deduplicate plans by insurer and plan code, keeping the last row in file order."""
    return cleaning.build_dimension_rows(
        raw(spark, data_dir, CATALOGUE), CATALOGUE, dropped
    )


def fact_members(
    spark: SparkSession, data_dir: str, dropped: Observation | None = None
) -> DataFrame:
    """Build typed member count facts with keys from the stored insurer and plan dimensions."""
    star = read_snapshot(spark, data_dir)
    members_df = cleaning.screen_members(
        raw(spark, data_dir, MEMBER_COUNTS), star.insurers, star.plans
    )
    return filter_valid_with_metrics(members_df, dropped)


def fact_ledger(
    spark: SparkSession,
    data_dir: str,
    dropped: Observation | None = None,
    quarter: str | None = None,
) -> DataFrame:
    """Build ledger facts with exact amounts, account groups, quarter labels and insurer keys.

    If set, `quarter` overrides the quarter labels derived from the dates.
    """
    insurers_df = read_snapshot(spark, data_dir).insurers
    ledger_df = cleaning.screen_ledger(
        raw(spark, data_dir, BALANCES), insurers_df, quarter=quarter
    )
    return filter_valid_with_metrics(ledger_df, dropped)


def classify_accounts(
    spark: SparkSession, data_dir: str, rules: Rules = ACCOUNT_RULES
) -> DataFrame:
    """Classify each raw ledger description into an account group using the keyword rules."""
    return classify_descriptions(raw(spark, data_dir, BALANCES), rules)


def loss_ratio_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss ratios per insurer and quarter from raw data, bypassing the warehouse."""
    batch = read_raw_batch(spark, data_dir, REGISTRY, BALANCES)
    insurers_df = cleaning.build_dimension_rows(batch[REGISTRY], REGISTRY)
    ledger_df = filter_loadable_rows(cleaning.clean_ledger(batch[BALANCES]), LEDGER)
    return quarterly_loss_ratio(ledger_df, insurers_df, "registro_ans")
