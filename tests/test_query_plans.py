"""Tests for query plan properties that determine performance at scale."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starmart.config import DEFAULT_CALENDAR, DEFAULT_FOCUS
from starmart.jobs.catalogue import JOBS
from starmart.jobs.dashboards import FINANCE_PAGE
from starmart.jobs.inputs import raw, read_snapshot
from starmart.plans.dashboards import finance_kpis
from starmart.sources.layouts import MEMBER_COUNTS
from starmart.streaming.figures import aggregate_market_totals
from tests.support import final_plan, get_sample_data_dir

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8_000


@pytest.fixture
def queries_of(spark, configure, monkeypatch):
    """Run a job and return every DataFrame that it wrote, followed by its result."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    def run_job(name):
        result_df = JOBS[name](spark, get_sample_data_dir("sf0.01"))
        return [*written_dfs, result_df]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return run_job


def get_ancestor_operators(plan: str, scan_pattern: str) -> list[str]:
    """Return the plan lines from the scan matching `scan_pattern` up to the root, inclusive."""
    lines = plan.splitlines()
    (scan_index,) = [
        i
        for i, line in enumerate(lines)
        if re.search(f"FileScan.*{scan_pattern}", line)
    ]
    operators, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        if (indent := len(re.match(r"[ :+-]*", line)[0])) < depth:
            operators = [*operators, line[indent:]]
            depth = indent
    return operators


def get_operators_before_first_exchange(df: DataFrame, scan_pattern: str) -> list[str]:
    operators = get_ancestor_operators(final_plan(df), scan_pattern)
    return list(takewhile(lambda line: not line.startswith("Exchange"), operators))


def test_filters_and_projections_are_pushed_down(queries_of):
    (page_df,) = queries_of("finance_page_sliced")
    scan = next(
        line for line in final_plan(page_df).splitlines() if "stored_ledger" in line
    )
    assert "GreaterThanOrEqual(sk_data,2024-01-01)" in scan
    assert "descricao_conta" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "account_tree_rollup",
        "check_foreign_keys",
        "critical_ratio_risk",
        "finance_page_sliced",
        "leaf_loss_ratio",
        "ledger_continuity",
        "market_page_sliced",
        "market_share",
        "member_change",
        "member_trend_forecast",
        "members_by_modality",
        "members_by_state",
        "profit_loss_ranking",
        "restatement_impact",
    ],
)
def test_multi_part_results_scan_each_fact_table_once(queries_of, no_broadcast, name):
    plans = "\n".join(map(final_plan, queries_of(name)))
    scans = re.findall(r"(?:stored|raw)_(?:members|ledger)\.parquet", plans)
    assert scans
    assert len(scans) == len(set(scans))


def test_filtering_invalid_rows_does_not_repeat_parsing(queries_of):
    (ratios_df,) = queries_of("loss_ratio_from_raw")
    filters = [
        line for line in final_plan(ratios_df).splitlines() if " Filter " in line
    ]
    assert filters
    assert not [line for line in filters if "vl_saldo" in line]


@pytest.mark.parametrize(
    "name",
    [
        "check_value_bounds",
        "dim_insurer",
        "dim_plan",
        "fact_ledger",
        "fact_members",
        "load_dim_insurer",
        "load_dim_plan",
        "load_fact_ledger",
        "load_fact_members",
        "periods_to_replace",
        "rejection_reasons",
    ],
)
def test_cleaning_codegen_stays_below_jit_limit(spark, configure, queries_of, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    explain = spark._jvm.PythonSQLUtils.explainString
    codegen = "".join(
        explain(df._jdf.queryExecution(), "codegen") for df in queries_of(name)
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < JIT_LIMIT


@pytest.mark.parametrize("name", ["finance_page_sliced", "market_page_sliced"])
def test_filtered_pages_partially_aggregate_before_first_shuffle(
    queries_of, no_broadcast, name
):
    operators = get_operators_before_first_exchange(
        queries_of(name)[-1], "stored_(members|ledger)"
    )
    assert "partial_sum" in operators[-1]


def test_large_dimension_is_broadcast_after_selective_filter(queries_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "6000"})
    operators = get_operators_before_first_exchange(
        queries_of("market_page_sliced")[-1], "stored_members"
    )
    assert any("BroadcastHashJoin [sk_produto" in line for line in operators)


def test_finance_kpis_push_down_insurer_filter(spark, configure, no_broadcast):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    kpis_df = finance_kpis(
        read_snapshot(spark, get_sample_data_dir("sf0.01")).sliced(FINANCE_PAGE)
    )
    scan, *_ = get_ancestor_operators(final_plan(kpis_df), "stored_ledger")
    assert re.search(r"PushedFilters: .*EqualTo\(sk_operadora", scan)


def test_member_rows_are_shuffled_once(queries_of, no_broadcast):
    operators = get_ancestor_operators(
        final_plan(queries_of("fact_members")[-1]), "nm_municipio"
    )
    assert sum(line.startswith("Exchange") for line in operators) == 1


@pytest.mark.parametrize(
    ("name", "column"),
    [("load_fact_members", "nm_municipio"), ("load_fact_ledger", "vl_saldo_final")],
)
def test_fact_load_shuffles_rows_once(queries_of, no_broadcast, name, column):
    *_, written_df, _ = queries_of(name)
    operators = get_ancestor_operators(final_plan(written_df), column)
    assert sum(line.startswith("Exchange") for line in operators) == 1


def test_streaming_member_counts_are_partially_aggregated_before_first_shuffle(
    spark, no_broadcast
):
    data_dir = get_sample_data_dir("sf0.01")
    batch_df = raw(spark, data_dir, MEMBER_COUNTS)
    insurers_df = read_snapshot(spark, data_dir).insurers
    totals_df = aggregate_market_totals(
        batch_df, insurers_df, DEFAULT_FOCUS, DEFAULT_CALENDAR
    )
    assert (
        "partial_sum"
        in get_operators_before_first_exchange(totals_df, "raw_members")[-1]
    )
