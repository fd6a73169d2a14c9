"""Jobs that replay a table as a stream, including restarts, and return the persisted output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.config import TRIAL_LOAD_TIME
from starmart.jobs.inputs import (
    LINES_TABLE,
    read_source_lines,
    table_path,
    create_trial_warehouse,
)
from starmart.plans.summaries import summarize_monthly_deliveries
from starmart.schema import INSURERS, LOAD_TIME_COL, MEMBERS, PLANS
from starmart.sources.delimited import LINE_SCHEMA, read_headers
from starmart.sources.layouts import BALANCES, CATALOGUE, MEMBER_COUNTS, Source
from starmart.streaming import figures, loads
from starmart.streaming.replay import StreamJob, replay


def stream_fact_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming member counts to an empty member fact table with exactly-once semantics."""
    warehouse = create_trial_warehouse(spark, data_dir, INSURERS, PLANS)
    warehouse.table(MEMBERS).create()
    job = partial(loads.append_members, warehouse=warehouse)
    _replay_source(spark, data_dir, MEMBER_COUNTS, job)
    return warehouse.table(MEMBERS).read().drop(MEMBERS.surrogate_key, LOAD_TIME_COL)


def stream_plan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming catalogue rows into the plan dimension, keeping the latest version."""
    warehouse = create_trial_warehouse(spark, data_dir, PLANS)
    job = partial(loads.upsert_plans, warehouse=warehouse)
    _replay_source(spark, data_dir, CATALOGUE, job)
    return warehouse.table(PLANS).read()


def stream_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load member files from a stream of lines, keeping the latest delivery for each month."""
    warehouse = create_trial_warehouse(spark, data_dir, INSURERS)
    source_lines = read_source_lines(spark, data_dir)
    warehouse.create_tables()
    headers = read_headers(source_lines)
    job = partial(
        loads.replace_months, warehouse=warehouse, find_headers=lambda: headers
    )
    replay(spark, table_path(data_dir, LINES_TABLE), LINE_SCHEMA, job)
    return summarize_monthly_deliveries(warehouse.star())


def stream_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the focus insurer's market share by month and state as member counts arrive."""
    warehouse = create_trial_warehouse(spark, data_dir, INSURERS)
    job = partial(figures.track_market_share, warehouse=warehouse)
    _replay_source(spark, data_dir, MEMBER_COUNTS, job)
    return warehouse.table(figures.LIVE_MARKET_SHARE).create().read()


def stream_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each insurer's quarterly loss ratio and health flag as balances arrive."""
    warehouse = create_trial_warehouse(spark, data_dir, INSURERS)
    job = partial(figures.track_loss_ratio, warehouse=warehouse)
    _replay_source(spark, data_dir, BALANCES, job)
    return warehouse.table(figures.LIVE_LOSS_RATIO).create().read()


def _replay_source(
    spark: SparkSession, data_dir: str, source: Source, job: StreamJob
) -> None:
    replay(
        spark,
        table_path(data_dir, source.raw_table),
        source.raw_schema,
        job,
        TRIAL_LOAD_TIME,
    )
