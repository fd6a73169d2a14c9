"""Report tests for what the reference SQL cannot cover: row order, parameters and thresholds."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.config import FocusInsurer
from starmart.errors import CheckFailedError
from starmart.functions import measures
from starmart.jobs.catalogue import JOBS
from starmart.jobs.inputs import read_snapshot
from starmart.plans import dashboards
from starmart.plans.quality import quality_report, require_quality
from starmart.schema import INSURERS, LEDGER, MEMBERS
from starmart.star import Filters
from tests.support import assert_same_rows, run_sql, create_star, collect_sorted_tuples

SORT_KEYS = {
    "members_by_state": lambda row: -row.total_vidas,
    "share_by_modality": lambda row: -row.total_vidas,
    "members_base": lambda row: (row.ano, row.mes, -row.total_vidas),
    "monthly_members": lambda row: (row.ano, row.mes),
    "revenue_vs_expense": lambda row: -row.receita_assistencial,
    "profit_loss_ranking": lambda row: -row.resultado,
    "focus_loss_ratio_card": lambda row: (row.ano, row.trimestre),
    "quality_report": lambda row: row.check_no,
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_are_sorted(spark, awkward_folder, name):
    keys = [SORT_KEYS[name](row) for row in JOBS[name](spark, awkward_folder).collect()]
    assert len(set(keys)) > 1
    assert keys == sorted(keys)


def test_filters_accept_multiple_values_and_measures_support_any_grouping(
    spark, awkward_folder
):
    filters = Filters(
        year=[2019, 2024],
        quarter=(2, 3),
        insurer_state={"CE", "SP"},
        contract_type=["IND", "COL_EMP"],
    )
    members_df = read_snapshot(spark, awkward_folder).sliced(filters).members
    actual_df = members_df.groupBy("sexo").agg(
        measures.total_members().alias("members"),
        measures.active_insurers().alias("insurers"),
    )
    reference_sql = """
        SELECT sexo, sum(qtd_beneficiarios)::BIGINT AS members,
               count(DISTINCT sk_operadora) AS insurers
        FROM stored_members JOIN stored_insurers i USING (sk_operadora)
        JOIN stored_plans p USING (sk_produto)
        WHERE year(sk_data) IN (2019, 2024) AND quarter(sk_data) IN (2, 3)
          AND i.uf IN ('CE', 'SP') AND p.tipo_contratacao IN ('IND', 'COL_EMP')
        GROUP BY sexo
    """
    assert not actual_df.isEmpty()
    assert_same_rows(actual_df, run_sql(reference_sql, awkward_folder))


def test_empty_filters_keep_all_members_and_plan_filters_do_not_affect_ledger(
    spark, awkward_folder
):
    star = read_snapshot(spark, awkward_folder)
    assert star.sliced(Filters()).members.count() == star.members.count()
    filtered_star = star.sliced(Filters(contract_type="no such type"))
    assert filtered_star.members.isEmpty()
    assert filtered_star.ledger.count() == star.ledger.count()


def test_focus_insurer_is_configurable(spark):
    insurers = [{"sk_operadora": n, "registro_ans": f"00000{n}"} for n in (1, 2)]
    members = [
        {"sk_operadora": n, "qtd_beneficiarios": count}
        for n, count in ((1, 30), (2, 10))
    ]
    star = create_star(spark, {INSURERS: insurers, MEMBERS: members})
    assert collect_sorted_tuples(
        dashboards.market_kpis(star, FocusInsurer(key="000002"))
    ) == [(40, 10, 25.0, 2)]
    assert collect_sorted_tuples(dashboards.market_kpis(star)) == [(40, None, None, 2)]


def test_ratio_measures_return_fallback_for_zero_or_missing_denominator(spark):
    claims_row = {"grupo_conta": "DESPESA_ASSISTENCIAL", "vl_saldo_final": Decimal(5)}
    star = create_star(
        spark, {MEMBERS: [{"qtd_beneficiarios": 0}], LEDGER: [claims_row]}
    )
    members_df = star.members.selectExpr("*", "'000001' AS registro_ans")
    for fallback in (None, 0):
        market_share = measures.focus_market_share(FocusInsurer(), fallback)
        assert collect_sorted_tuples(members_df.agg(market_share)) == [(fallback,)]
        assert collect_sorted_tuples(
            star.ledger.agg(measures.loss_ratio(undefined=fallback))
        ) == [(fallback,)]


def checked_market(spark, spent, earned="100", orphans=0):
    """Build the quality report for a single-insurer market with 20 member rows."""
    base_row = {"sk_operadora": 1, "sk_data": date(2026, 1, 1)}
    tables = {
        INSURERS: [{"sk_operadora": 1, "registro_ans": "084217"}],
        MEMBERS: [{"sk_operadora": None if n < orphans else 1} for n in range(20)],
        LEDGER: [
            base_row
            | {"grupo_conta": "RECEITA_EVENTOS", "vl_saldo_final": Decimal(earned)},
            base_row
            | {"grupo_conta": "DESPESA_ASSISTENCIAL", "vl_saldo_final": Decimal(spent)},
        ],
    }
    return quality_report(create_star(spark, tables), min_rows={MEMBERS: 20})


@pytest.mark.parametrize(
    ("market", "last_status"),
    [
        ({"spent": "20", "orphans": 1}, "pass"),
        ({"spent": "200"}, "pass"),
        ({"spent": "5", "earned": "0"}, "warn"),
    ],
)
def test_thresholds_are_inclusive_and_warnings_do_not_raise(spark, market, last_status):
    report_df = checked_market(spark, **market)
    assert [row.status for row in report_df.collect()] == ["pass"] * 4 + [last_status]
    require_quality(report_df)


@pytest.mark.parametrize(
    ("market", "first_failure"),
    [
        ({"spent": "200.01"}, "ratio_range on fact_financeiro"),
        ({"spent": "19.99"}, "ratio_range on fact_financeiro"),
        ({"spent": "999", "orphans": 2}, "null_rate on fact_beneficiarios"),
    ],
)
def test_error_reports_first_failed_check(spark, market, first_failure):
    with pytest.raises(CheckFailedError, match=first_failure):
        require_quality(checked_market(spark, **market))
