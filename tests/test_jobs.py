"""Test each deterministic job against its SQL definition."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from starmart.jobs.catalogue import JOBS
from starmart.jobs.definitions import definition, definition_names
from starmart.jobs.inputs import read_snapshot
from starmart.schema import INSURERS, LEDGER, MEMBERS, PLANS
from tests.support import (
    assert_same_rows,
    run_sql,
    get_sample_data_dir,
    collect_sorted_tuples,
)

# Loads that generate surrogate keys: (target table, SQL definition excluding the new keys).
KEYED_LOADS = {
    "load_dim_insurer": (INSURERS, "merged_insurers"),
    "load_dim_plan": (PLANS, "merged_plans"),
    "load_fact_members": (MEMBERS, "reloaded_members"),
    "load_fact_ledger": (LEDGER, "reloaded_ledger"),
    "upsert_insert_only": (PLANS, "plans_with_placeholders"),
    "upsert_chosen_columns": (PLANS, "plans_with_new_status"),
    "stream_plan_upsert": (PLANS, "streamed_plans"),
}
JOBS_WITH_SQL_DEFINITION = [*definition_names(), *KEYED_LOADS]

# Jobs that must return rows on empty input, or that might incorrectly do so.
EMPTY_INPUT_SENSITIVE_JOBS = [
    "check_not_null",
    "finance_kpis",
    "finance_page_sliced",
    "finance_slicer_totals",
    "market_page_sliced",
    "member_change",
    "quality_report",
    "refresh_from_files",
    "stream_loss_ratio",
    "warehouse_refresh",
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "InPandas",
)


def assert_job_matches_sql(spark, name, data_dir):
    actual_df = JOBS[name](spark, data_dir)
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in KEYED_LOADS:
        spec, name = KEYED_LOADS[name]
        key = col(spec.surrogate_key)
        row_count, distinct_key_count = actual_df.agg(
            count("*"), count_distinct(key)
        ).first()
        assert row_count == distinct_key_count
        (max_existing_key,) = (
            read_snapshot(spark, data_dir).table(spec).agg(F.max(key)).first()
        )
        actual_df = actual_df.withColumn(
            spec.surrogate_key, when(key <= max_existing_key, key)
        )
    assert_same_rows(actual_df, run_sql(definition(name), data_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_on_sample_data(spark, name):
    assert_job_matches_sql(spark, name, get_sample_data_dir("sf0.001"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward_folder, no_broadcast, name
):
    assert_job_matches_sql(spark, name, awkward_folder)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_job_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_job_matches_sql(spark, name, empty_folder)


def test_lookup_returns_all_fact_rows_for_requested_insurers(spark, awkward_folder):
    star = read_snapshot(spark, awkward_folder)
    registration_by_key = dict(
        collect_sorted_tuples(star.insurers, "sk_operadora", "registro_ans")
    )
    requested_registrations = {"084217", min(registration_by_key.values())}
    actual_df = JOBS["insurer_lookup"](spark, awkward_folder)
    expected = [
        (
            fact.name,
            row[0],
            registration_by_key[row.sk_operadora],
            *map(row.asDict().get, actual_df.columns[3:]),
        )
        for fact in (MEMBERS, LEDGER)
        for row in star.table(fact).collect()
        if registration_by_key.get(row.sk_operadora) in requested_registrations
    ]
    assert expected
    assert collect_sorted_tuples(actual_df) == sorted(expected)
