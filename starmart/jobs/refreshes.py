"""Jobs that run end-to-end refreshes against a temporary warehouse."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.errors import LoadAbortedError
from starmart.etl.deliveries import load_deliveries
from starmart.etl.refresh import load_insurers, load_members, refresh
from starmart.jobs.inputs import (
    TRIAL_LOAD,
    read_source_lines,
    read_raw_batch,
    create_trial_warehouse,
)
from starmart.plans.market import market_share
from starmart.plans.summaries import insurer_summary, load_summary, period_summary
from starmart.schema import INSURERS, MEMBERS, SOURCED_TABLES
from starmart.sources.layouts import MEMBER_COUNTS, REGISTRY
from starmart.warehouse.table import BatchId, Table


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly refresh end to end, then summarise each table and period."""
    warehouse = create_trial_warehouse(spark, data_dir, *SOURCED_TABLES)
    refresh(warehouse, read_raw_batch(spark, data_dir), TRIAL_LOAD)
    return period_summary(warehouse.star())


def warehouse_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the member load, rerun the refresh and summarise each insurer.

    The failure is injected at the worst point, after the new months are written but before the
    commit. `key_kept` indicates whether the insurer's surrogate key is unchanged since the failure.
    """
    warehouse = create_trial_warehouse(spark, data_dir, *SOURCED_TABLES)
    batch = read_raw_batch(spark, data_dir)
    load_context = replace(
        TRIAL_LOAD, batch_id=BatchId("refresh", TRIAL_LOAD.time.isoformat())
    )
    with suppress(LoadAbortedError):
        refresh(
            replace(warehouse, before_commit=_abort_member_load), batch, load_context
        )
    keys_at_failure = (
        warehouse.star()
        .insurers_with()
        .withColumnRenamed("sk_operadora", "key_at_stop")
    )

    refresh(warehouse, batch, load_context)
    return (
        insurer_summary(warehouse.star())
        .join(keys_at_failure, "registro_ans", "left")
        .withColumn("key_kept", col("sk_operadora").eqNullSafe(col("key_at_stop")))
        .drop("sk_operadora", "key_at_stop")
    )


def refresh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from scratch, one refresh per delivery, and summarise its rows by load."""
    warehouse = create_trial_warehouse(spark, data_dir)
    load_deliveries(warehouse, read_source_lines(spark, data_dir))
    return load_summary(warehouse.star())


def market_share_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new registry and member counts, then compute market share for old and new months."""
    warehouse = create_trial_warehouse(spark, data_dir, INSURERS, MEMBERS)
    batch = read_raw_batch(spark, data_dir, REGISTRY, MEMBER_COUNTS)
    insurers, _ = load_insurers(warehouse, batch[REGISTRY], TRIAL_LOAD)
    load_members(warehouse, batch[MEMBER_COUNTS], insurers, None, TRIAL_LOAD)
    return market_share(warehouse.star())


def _abort_member_load(table: Table) -> None:
    if table.spec is MEMBERS:
        raise LoadAbortedError(f"stopped before the commit to {table.spec.name}")
