"""End-to-end refresh tests: reruns, restarts, retries and deliveries. All data is synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from starmart.errors import CheckFailedError, LoadAbortedError, SourceError
from starmart.etl.deliveries import DELIVERY_LOG, load_deliveries
from starmart.etl.refresh import QUALITY_CHECKS, RefreshOptions, refresh
from starmart.etl.staging import staging_spec
from starmart.jobs.inputs import read_raw_batch
from starmart.plans.audits import rejection_reasons
from starmart.schema import ALL_TABLES, FACTS, INSURERS, MEMBERS, PLANS
from starmart.session import with_retries
from starmart.sources.delimited import LINE_SCHEMA, UTF_8
from starmart.sources.layouts import (
    BALANCES,
    CATALOGUE,
    MEMBER_COUNTS,
    REGISTRY,
    SOURCES_BY_NAME,
)
from starmart.warehouse.loads import Load
from starmart.warehouse.table import BatchId
from tests.support import LOADED_AT, create_df, create_staging_df, collect_sorted_tuples

LOAD = Load(LOADED_AT)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def batch(spark, member_counts, listed=("1",)):
    """Build a raw batch from (month, insurer, member count) tuples."""
    columns = ["id_cmpt_movel", "cd_operadora", "qt_beneficiario_ativo"]
    rows_by_source = {
        REGISTRY: [{"registro_operadora": key} for key in listed],
        CATALOGUE: [{"registro_operadora": "1", "cd_plano": "A"}],
        MEMBER_COUNTS: [
            dict(zip(columns, row, strict=True), cd_plano="A") for row in member_counts
        ],
        BALANCES: [
            {
                "data": "2026-01-01",
                "reg_ans": "1",
                "descricao": "Prêmio",
                "vl_saldo_final": "9",
            }
        ],
    }
    return {
        source: create_staging_df(spark, source, rows)
        for source, rows in rows_by_source.items()
    }


def get_member_counts(warehouse):
    return collect_sorted_tuples(
        warehouse.star().members, "sk_data", "qtd_beneficiarios"
    )


def assert_audit_matches_result(raw_batch, result):
    audit_counts = Counter()
    audit_df = rejection_reasons(raw_batch).filter("reason != 'superseded'")
    for source, reason, row_count in collect_sorted_tuples(audit_df):
        audit_counts[
            SOURCES_BY_NAME[source].target.name, reason.partition(":")[0]
        ] += row_count
    load_counts = {
        r.table: {"loadable": r.rows} | r.quarantined for r in result.loads[1:]
    }
    assert audit_counts == {
        (t, kind): n for t, counts in load_counts.items() for kind, n in counts.items()
    }


def test_refresh_is_idempotent_except_for_fact_surrogate_keys(spark, warehouse):
    def snapshot_tables():
        table_dfs = (warehouse.table(spec).read() for spec in ALL_TABLES)
        return [
            collect_sorted_tuples(df.drop("sk_beneficiarios", "sk_financeiro"))
            for df in table_dfs
        ]

    raw_batch = batch(spark, [("2026-01", "1", "5")] * 2)
    refresh(warehouse, raw_batch, LOAD)
    before_rerun = snapshot_tables()
    result = refresh(warehouse, raw_batch, LOAD)

    assert snapshot_tables() == before_rerun
    assert [report.rows for report in result.loads] == [2_557, 1, 1, 2, 1]
    assert collect_sorted_tuples(
        spark.sql("SELECT total_vidas FROM vw_market_share")
    ) == [(10,)]
    assert collect_sorted_tuples(result.quality.filter("check_no = 1"), "status") == [
        ("fail",)
    ]


def test_audit_matches_refresh_and_rerun_leaves_quarantine_unchanged(spark, warehouse):
    refresh(warehouse, batch(spark, [], listed=["1", "2"]), LOAD)
    # Insurer 2 is delisted, 3 is new, and the latest row for 4 has an oversized name.
    raw_batch = batch(
        spark, [("2026-01", key, "5") for key in "1223334"] + [("?", "1", "5")]
    )
    long_name = "x" * 201
    names = [
        ("1", long_name),
        ("1", "a"),
        ("3", "c"),
        ("4", "d"),
        ("4", long_name),
        (" ", ""),
        ("", ""),
    ]
    registry_rows = [
        {"registro_operadora": key, "razao_social": name} for key, name in names
    ]
    raw_batch[REGISTRY] = create_staging_df(spark, REGISTRY, registry_rows)

    assert collect_sorted_tuples(rejection_reasons(raw_batch)) == [
        ("beneficiarios", "loadable", 4),
        ("beneficiarios", "unknown_insurer", 3),
        ("beneficiarios", "unreadable_period", 1),
        ("financeiro", "loadable", 1),
        ("operadoras", "blank_key: registro_ans", 2),
        ("operadoras", "loadable", 2),
        ("operadoras", "oversized: razao_social", 1),
        ("operadoras", "superseded", 2),
        ("produtos", "loadable", 1),
    ]
    assert_audit_matches_result(raw_batch, refresh(warehouse, raw_batch, LOAD))
    before_rerun = [
        collect_sorted_tuples(warehouse.table(spec).quarantined())
        for spec in (INSURERS, MEMBERS)
    ]
    refresh(warehouse, raw_batch, Load(datetime(2026, 4, 1, tzinfo=UTC)))
    assert [
        collect_sorted_tuples(warehouse.table(spec).quarantined())
        for spec in (INSURERS, MEMBERS)
    ] == before_rerun


def test_audit_matches_refresh_on_edge_cases(spark, warehouse, awkward_folder):
    raw_batch = read_raw_batch(spark, awkward_folder)
    assert_audit_matches_result(raw_batch, refresh(warehouse, raw_batch, LOAD))


def test_broadcast_and_shuffle_joins_produce_same_facts(
    spark, warehouse, awkward_folder, configure
):
    def refresh_and_collect_facts(subdir):
        isolated_warehouse = replace(warehouse, root=f"{warehouse.root}/{subdir}")
        refresh(isolated_warehouse, read_raw_batch(spark, awkward_folder), LOAD)
        tables = map(isolated_warehouse.table, FACTS)
        return [
            (
                collect_sorted_tuples(t.read().drop(t.spec.surrogate_key)),
                collect_sorted_tuples(t.quarantined()),
            )
            for t in tables
        ]

    broadcast_facts = refresh_and_collect_facts("broadcast")
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert refresh_and_collect_facts("shuffled") == broadcast_facts


def test_delisted_insurer_keeps_history_but_gets_no_new_facts(spark, warehouse):
    refresh(warehouse, batch(spark, [("2026-01", "2", "5")], listed=["1", "2"]), LOAD)
    refresh(
        warehouse, batch(spark, [("2026-02", "2", "6"), ("2026-02", "1", "7")]), LOAD
    )
    assert warehouse.star().insurers.count() == 2
    assert get_member_counts(warehouse) == [(JANUARY, 5), (FEBRUARY, 7)]
    assert collect_sorted_tuples(warehouse.table(MEMBERS).quarantined(), "reason") == [
        ("unknown_insurer",)
    ]


def test_aborted_refresh_leaves_no_partial_periods_and_resumes(spark, warehouse):
    def abort_members_commit(table):
        if table.spec is MEMBERS:
            raise LoadAbortedError

    refresh(warehouse, batch(spark, [("2026-01", "1", "5")]), LOAD)
    checks_version = warehouse.table(QUALITY_CHECKS).version
    restated_batch = batch(
        spark, [("2026-01", "1", "6"), ("2026-02", "2", "7")], listed=["1", "2"]
    )
    context = replace(LOAD, batch_id=BatchId("refresh", "march"))
    with pytest.raises(LoadAbortedError):
        refresh(
            replace(warehouse, before_commit=abort_members_commit),
            restated_batch,
            context,
        )
    assert get_member_counts(warehouse) == [(JANUARY, 5)]
    assert warehouse.table(QUALITY_CHECKS).version == checks_version
    insurers_after_abort = collect_sorted_tuples(warehouse.star().insurers)

    result = refresh(warehouse, restated_batch, context)
    assert get_member_counts(warehouse) == [(JANUARY, 6), (FEBRUARY, 7)]
    assert collect_sorted_tuples(warehouse.star().insurers) == insurers_after_abort
    skipped_tables = [report.table for report in result.loads if report.already_loaded]
    assert skipped_tables == ["dim_operadora", "dim_produto", "fact_financeiro"]


def test_refresh_succeeds_after_two_transient_failures(spark, warehouse):
    pending_errors = [OSError("storage is away")] * 2

    def inject_failure(table):
        if table.spec is MEMBERS and pending_errors:
            raise pending_errors.pop()

    refresh(
        replace(warehouse, before_commit=inject_failure),
        batch(spark, [("2026-01", "1", "5")]),
        LOAD,
    )
    assert not pending_errors
    assert get_member_counts(warehouse) == [(JANUARY, 5)]


@pytest.mark.parametrize(
    ("failure", "attempts"), [(OSError, 3), (SourceError, 1), (LoadAbortedError, 1)]
)
def test_retries_only_transient_errors_at_most_twice(failure, attempts):
    calls = []

    def failing_step():
        calls.append(None)
        raise failure

    with pytest.raises(failure):
        with_retries(failing_step)
    assert len(calls) == attempts


def test_missing_required_column_fails_before_any_write(spark, warehouse):
    raw_batch = batch(spark, [])
    raw_batch[BALANCES] = raw_batch[BALANCES].drop("vl_saldo_final")
    with pytest.raises(SourceError, match="vl_saldo_final"):
        refresh(warehouse, raw_batch, LOAD)
    assert not warehouse.table(INSURERS).exists


def test_strict_refresh_accepts_only_fully_valid_batches(spark, warehouse):
    strict_options = RefreshOptions(strict=True)
    with pytest.raises(CheckFailedError, match="sk_operadora"):
        refresh(warehouse, batch(spark, [("2026-01", "9", "5")]), LOAD, strict_options)
    assert not warehouse.table(INSURERS).exists
    refresh(warehouse, batch(spark, [("2026-01", "1", "5")]), LOAD, strict_options)
    assert get_member_counts(warehouse) == [(JANUARY, 5)]


def test_deliveries_load_in_order_and_missing_columns_keep_existing_values(
    spark, warehouse
):
    headers_only = {
        s: [";".join(s.required_names)] for s in (REGISTRY, MEMBER_COUNTS, BALANCES)
    }
    partial_header = "registro_operadora;cd_plano;nm_plano"
    full_header = f"{partial_header};fator_moderador"
    deliveries = {
        9: headers_only | {CATALOGUE: [partial_header, "1;A;", "1;B;Novo", "1"]},
        8: headers_only | {CATALOGUE: [full_header, "1;A;Antigo;Coparticipação", "1"]},
        10: {CATALOGUE: [full_header, "1;C;Sem companhia;"]},
        11: headers_only | {CATALOGUE: ["cd_plano", "D"]},
    }
    delivery_times = {
        month: datetime(2026, month, 1, tzinfo=UTC) for month in deliveries
    }
    lines = [
        (
            f"{month}_{source.name}",
            source.name,
            UTF_8,
            delivery_times[month],
            line_no,
            line.encode(),
        )
        for month, files in deliveries.items()
        for source, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    outcomes = load_deliveries(warehouse, create_df(spark, lines, LINE_SCHEMA))

    columns = ["cd_produto", "nome_plano", "coparticipacao", "month(dt_carga)"]
    plans_df = warehouse.table(PLANS).read().selectExpr(columns)
    assert collect_sorted_tuples(plans_df) == [
        ("A", None, "S", 8),
        ("B", "Novo", None, 9),
    ]
    assert [outcome.refusal for outcome in outcomes] == [
        None,
        None,
        "no file of source operadoras, beneficiarios, financeiro",
        "11_produtos: header lacks registro_operadora",
    ]
    assert "min_rows on dim_operadora" in outcomes[0].failed_check
    log_rows = collect_sorted_tuples(warehouse.table(DELIVERY_LOG).read())
    assert [row[1:] for row in log_rows] == [
        (o.refusal, o.failed_check) for o in outcomes
    ]
    quarantined_df = warehouse.table(staging_spec(CATALOGUE)).quarantined()
    assert collect_sorted_tuples(quarantined_df, "file_name", "line_no") == [
        ("8_produtos", 3),
        ("9_produtos", 4),
    ]
