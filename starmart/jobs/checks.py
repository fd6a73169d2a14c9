"""Jobs for pre-load batch validation, load previews and warehouse data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.inputs import read_raw_batch, read_snapshot
from starmart.plans import audits, previews, quality, reconciliation, summaries
from starmart.sources.layouts import BALANCES, CATALOGUE, MEMBER_COUNTS, REGISTRY


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the registry and catalogue, and flag those with conflicting rows."""
    return audits.repeated_source_keys(
        read_raw_batch(spark, data_dir, REGISTRY, CATALOGUE)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insurer, plan and date keys in incoming facts that are missing from the warehouse."""
    batch = read_raw_batch(spark, data_dir, MEMBER_COUNTS, BALANCES)
    return audits.missing_parents(batch, read_snapshot(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that would produce a null in each required warehouse key."""
    return audits.null_keys(
        read_raw_batch(spark, data_dir), read_snapshot(spark, data_dir)
    )


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cleaned strings against column lengths and amounts against decimal precision."""
    return audits.oversized_values(
        read_raw_batch(spark, data_dir), read_snapshot(spark, data_dir)
    )


def check_unmatched_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each period's share of rows with an unregistered insurer against a 5% threshold."""
    return audits.unmatched_rates(
        read_raw_batch(spark, data_dir, REGISTRY, MEMBER_COUNTS, BALANCES)
    )


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many dates, counts and amounts lenient cleaning coerces to null or zero."""
    return audits.coercion_losses(read_raw_batch(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's rows by the first reason a refresh would quarantine them."""
    return audits.rejection_reasons(read_raw_batch(spark, data_dir))


def periods_to_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact periods the batch would replace, add or keep, and the insurers dropped."""
    batch = read_raw_batch(spark, data_dir, MEMBER_COUNTS, BALANCES)
    return previews.periods_to_replace(batch, read_snapshot(spark, data_dir))


def plan_changes_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which plans the upsert would insert, update or leave unchanged."""
    return previews.plan_changes(
        read_raw_batch(spark, data_dir, CATALOGUE), read_snapshot(spark, data_dir)
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how reloading a quarter would change each insurer's revenue, claims and loss ratio."""
    batch = read_raw_batch(spark, data_dir, BALANCES)
    return previews.restatement_impact(batch, read_snapshot(spark, data_dir))


def member_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn per insurer and reconcile member counts with joiners and leavers."""
    return reconciliation.member_flows(read_raw_batch(spark, data_dir, MEMBER_COUNTS))


def repeated_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate stored fact rows and their contribution to each period's total."""
    return reconciliation.repeated_fact_rows(read_snapshot(spark, data_dir))


def ledger_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each insurer's opening balances with the previous quarter's closing balances."""
    return reconciliation.ledger_continuity(read_snapshot(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run post-load checks on row counts, focus insurer, null keys and loss ratio plausibility."""
    return quality.quality_report(read_snapshot(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dimension and fact table."""
    return summaries.table_row_counts(read_snapshot(spark, data_dir))


def warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows violating each declared key, foreign key, not-null and size constraint."""
    return quality.constraint_violations(read_snapshot(spark, data_dir))
