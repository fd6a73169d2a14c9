"""Jobs that run a single load against a copy of one table and return the resulting table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import DEFAULT_CALENDAR, DEFAULT_FOCUS, TRIAL_LOAD_TIME, DateRange
from starmart.etl import backfills, refresh
from starmart.functions.accounts import (
    ACCOUNT_RULES,
    PLURAL_KEYWORDS,
    Rules,
    extend_rules,
)
from starmart.jobs.inputs import TRIAL_LOAD, raw, read_snapshot, create_trial_warehouse
from starmart.operators.screening import filter_loadable_rows
from starmart.plans.cleaning import build_dimension_rows
from starmart.plans.lookups import get_insurer_facts
from starmart.schema import CALENDAR, FACTS, INSURERS, LEDGER, MEMBERS, PLANS
from starmart.session import materialize
from starmart.sources.layouts import BALANCES, CATALOGUE, MEMBER_COUNTS, REGISTRY
from starmart.warehouse import loads
from starmart.warehouse.maintenance import ingest_external_files

REVISED_RULES = extend_rules(ACCOUNT_RULES, PLURAL_KEYWORDS)


def load_dim_calendar(
    spark: SparkSession, data_dir: str, span: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Upsert the daily calendar dimension so that it covers every date in the fact tables."""
    warehouse = create_trial_warehouse(spark, data_dir, MEMBERS, LEDGER)
    refresh.load_calendar(warehouse, loads.Load(TRIAL_LOAD_TIME, span))
    return warehouse.table(CALENDAR).read()


def load_dim_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry into the insurer dimension, keeping surrogate keys stable."""
    warehouse = create_trial_warehouse(spark, data_dir, INSURERS)
    refresh.load_insurers(warehouse, raw(spark, data_dir, REGISTRY), TRIAL_LOAD)
    return warehouse.table(INSURERS).read()


def load_dim_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalogue into the plan dimension, keeping surrogate keys stable."""
    warehouse = create_trial_warehouse(spark, data_dir, PLANS)
    refresh.load_plans(warehouse, raw(spark, data_dir, CATALOGUE), TRIAL_LOAD)
    return warehouse.table(PLANS).read()


def load_fact_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the batch's months in the member fact table, leaving other months unchanged."""
    warehouse = create_trial_warehouse(spark, data_dir, MEMBERS)
    star = read_snapshot(spark, data_dir)
    member_counts = raw(spark, data_dir, MEMBER_COUNTS)
    refresh.load_members(
        warehouse, member_counts, star.insurers, star.plans, TRIAL_LOAD
    )
    return warehouse.table(MEMBERS).read()


def load_fact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the batch's quarters in the ledger fact table, leaving other quarters unchanged."""
    warehouse = create_trial_warehouse(spark, data_dir, LEDGER)
    star = read_snapshot(spark, data_dir)
    refresh.load_ledger(
        warehouse, raw(spark, data_dir, BALANCES), star.insurers, TRIAL_LOAD
    )
    return warehouse.table(LEDGER).read()


def upsert_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert placeholders for plan codes in the member counts but missing from the dimension."""
    warehouse = create_trial_warehouse(spark, data_dir, PLANS)
    backfills.add_placeholder_plans(
        warehouse, raw(spark, data_dir, MEMBER_COUNTS), TRIAL_LOAD
    )
    return warehouse.table(PLANS).read()


def upsert_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new plans and update only the status column of existing ones."""
    plans = create_trial_warehouse(spark, data_dir, PLANS).table(PLANS)
    catalogue = build_dimension_rows(raw(spark, data_dir, CATALOGUE), CATALOGUE)
    batch = materialize(filter_loadable_rows(catalogue, PLANS), "plans")
    loads.upsert(
        plans, batch, TRIAL_LOAD, PLANS.natural_key, update=["situacao_produto"]
    )
    return plans.read()


def repair_trade_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace `nan` trade names from earlier loads with null."""
    warehouse = create_trial_warehouse(spark, data_dir, INSURERS)
    backfills.repair_trade_names(warehouse)
    return warehouse.table(INSURERS).read()


def reclassify_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = REVISED_RULES
) -> DataFrame:
    """Reclassify the ledger with revised keyword rules and report the reclassified amounts."""
    return backfills.reclassify_ledger(
        create_trial_warehouse(spark, data_dir, LEDGER), rules
    )


def insurer_lookup(
    spark: SparkSession, data_dir: str, registry_numbers: Collection[str] | None = None
) -> DataFrame:
    """Write both fact tables sorted by insurer, then look up the focus and first insurers."""
    warehouse = create_trial_warehouse(spark, data_dir, INSURERS, *FACTS)
    for fact in FACTS:
        ingest_external_files(warehouse.table(fact))
    star = warehouse.star()
    if registry_numbers is None:
        registry_numbers = [
            DEFAULT_FOCUS.key,
            *star.insurers.agg(F.min("registro_ans")).first(),
        ]
    return get_insurer_facts(star, registry_numbers)
