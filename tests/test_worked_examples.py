"""Test reports on small synthetic datasets against hand-calculated results.

Insurers A and B exist in the insurer dimension. Fact rows with insurer key 9 are orphans.
"""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from starmart.plans import (
    accounts,
    finance,
    growth,
    market,
    previews,
    quality,
    reconciliation,
)
from starmart.schema import INSURERS, LEDGER, MEMBERS
from starmart.sources.delimited import LINE_SCHEMA, UTF_8, parse_headers
from starmart.sources.layouts import BALANCES, CATALOGUE, SOURCES
from starmart.sources.profiling import delivery_report
from tests.support import (
    LOADED_AT,
    create_df,
    create_staging_df,
    create_star,
    collect_sorted_tuples,
)

A, B = "000001", "000002"
JAN, FEB, MAR, APR, OCT = (date(2025, month, 1) for month in (1, 2, 3, 4, 10))
REVENUE = "RECEITA_EVENTOS"
CLAIMS = "DESPESA_ASSISTENCIAL"


@pytest.fixture
def market_with(spark):
    """Return a factory for a star schema with both insurers and the given fact columns and rows."""

    def build_star(fact_spec, columns, rows):
        def cast_value(column_name, value):
            return Decimal(value) if column_name.startswith("vl_") else value

        column_names = ["sk_operadora", "sk_data", *columns.split()]
        fact_rows = [
            {fact_spec.surrogate_key: key}
            | dict(zip(column_names, map(cast_value, column_names, row), strict=True))
            for key, row in enumerate(rows)
        ]
        insurers = [
            {"sk_operadora": 1, "registro_ans": A},
            {"sk_operadora": 2, "registro_ans": B},
        ]
        return create_star(spark, {INSURERS: insurers, fact_spec: fact_rows})

    return build_star


def test_market_concentration(market_with):
    rows = [
        *[
            (1, JAN, "CE", 20),
            (1, JAN, "CE", 10),
            (2, JAN, "CE", 10),
            (9, JAN, "CE", 500),
        ],
        *[(1, JAN, None, 7), (2, JAN, None, 7)],
        *[(1, FEB, "CE", 5), (2, FEB, "CE", -5), (2, MAR, "CE", 0)],
    ]
    star = market_with(MEMBERS, "uf qtd_beneficiarios", rows)
    assert collect_sorted_tuples(market.market_concentration(star)) == [
        (2025, 1, None, 2, 14, 50, pytest.approx(50**2 + 50**2)),
        (2025, 1, "CE", 2, 40, 75, pytest.approx(75**2 + 25**2)),
        (2025, 2, "CE", 1, 5, 100, pytest.approx(10_000)),
    ]


def test_member_trend_forecast(market_with):
    rows = [
        *[
            (1, JAN, "CE", 10),
            (1, FEB, "CE", 15),
            (1, FEB, "CE", 5),
            (1, APR, "CE", 40),
        ],
        *[(1, JAN, None, 4), (1, FEB, None, 4), (1, MAR, None, 4)],
        *[(2, JAN, "CE", 9), (2, FEB, "CE", 3), (2, MAR, "CE", 3), (2, JAN, "SP", 1)],
        (9, OCT, "CE", 1),
    ]
    star = market_with(MEMBERS, "uf qtd_beneficiarios", rows)
    may = date(2025, 5, 1)
    assert collect_sorted_tuples(growth.member_trend_forecast(star)) == [
        (A, None, 3, 0.0, may, 4.0),
        (A, "CE", 3, 10.0, may, 50.0),
        (B, "CE", 3, -3.0, may, -4.0),
    ]


def test_repeated_fact_rows(market_with):
    rows = [
        *[(1, JAN, None, 5)] * 3,
        *[(9, JAN, "CE", 2)] * 2,
        *[(1, JAN, "CE", 5), (1, FEB, None, 5)],
    ]
    star = market_with(MEMBERS, "uf qtd_beneficiarios", rows)
    assert collect_sorted_tuples(reconciliation.repeated_fact_rows(star)) == [
        ("fact_beneficiarios", "2025-01-01", 6, 3, 24, 12),
        ("fact_beneficiarios", "2025-02-01", 1, 0, 5, 0),
    ]


def test_ledger_continuity(market_with):
    rows = [
        *[
            (1, date(2025, 3, 31), "1", 0, 100),
            (1, APR, "1", 60, 0),
            (1, APR, "1", 40, 0),
        ],
        *[
            (1, JAN, "2", 0, 50),
            (1, APR, "2", 43, 0),
            (1, JAN, "3", 0, 1),
            (1, APR, "3", 8, 0),
        ],
        *[(1, APR, "new", 5, 5), (1, JAN, None, 0, 1), (1, APR, None, 9, 0)],
        *[
            (2, JAN, "1", 0, 1),
            (2, OCT, "1", 9, 0),
            (9, JAN, "1", 0, 1),
            (9, APR, "1", 9, 0),
        ],
    ]
    star = market_with(
        LEDGER, "cd_conta_contabil vl_saldo_inicial vl_saldo_final", rows
    )
    assert collect_sorted_tuples(reconciliation.ledger_continuity(star)) == [
        (A, "2T2025", 3, 2, 0, 7)
    ]


def test_leaf_loss_ratio(market_with):
    rows = [
        *[
            (1, JAN, "3", REVENUE, 300),
            (1, JAN, "31", REVENUE, 100),
            (1, JAN, "31", REVENUE, 100),
        ],
        *[
            (1, JAN, "4", CLAIMS, 70),
            (1, JAN, "411", CLAIMS, 30),
            (1, JAN, "42", None, 40),
        ],
        *[(2, JAN, "4", CLAIMS, 5), (9, JAN, "311", REVENUE, 1)],
    ]
    star = market_with(LEDGER, "cd_conta_contabil grupo_conta vl_saldo_final", rows)
    assert collect_sorted_tuples(accounts.leaf_loss_ratio(star)) == [
        (A, JAN, 500, 100, 20, 200, 30, 15),
        (B, JAN, 0, 5, None, 0, 5, None),
    ]


def test_profit_loss_ranking_breaks_ties_by_registry_number_in_both_ranks(market_with):
    rows = [
        (2, JAN, REVENUE, 4),
        (1, JAN, REVENUE, 10),
        (1, APR, CLAIMS, 6),
        (9, JAN, REVENUE, 99),
    ]
    ranking_df = finance.profit_loss_ranking(
        market_with(LEDGER, "grupo_conta vl_saldo_final", rows)
    )
    columns = ["registro_ans", "resultado", "rank_lucrativo", "rank_prejuizo"]
    assert collect_sorted_tuples(ranking_df, *columns) == [(A, 4, 1, 1), (B, 4, 2, 2)]


def test_restatement_impact(spark, market_with):
    existing_rows = [
        *[(1, JAN, "1T2025", REVENUE, 200), (1, JAN, "1T2025", CLAIMS, 100)],
        *[(2, JAN, "1T2025", REVENUE, 8), (9, JAN, "1T2025", REVENUE, 1)],
        (1, JAN, None, CLAIMS, 1),
        *[(1, APR, "2T2025", REVENUE, 3), (1, OCT, "4T2025", REVENUE, 1)],
    ]
    incoming_rows = [
        *[("31/03/2025", "1", "Prêmio", "300"), ("2025-01-01", "1", "Exame", "100")],
        *[("2025-04-01", "1", "Prêmio", "3"), ("2025-07-01", "1", "Prêmio", "1")],
        ("2025-10-01", "9", "Prêmio", "1"),
    ]
    columns = ["data", "reg_ans", "descricao", "vl_saldo_final"]
    batch = {
        BALANCES: create_staging_df(
            spark, BALANCES, [dict(zip(columns, row)) for row in incoming_rows]
        )
    }
    star = market_with(
        LEDGER, "trimestre_ref grupo_conta vl_saldo_final", existing_rows
    )
    assert collect_sorted_tuples(previews.restatement_impact(batch, star)) == [
        ("1T2025", A, 200, 300, 100, 100, 50, Decimal("33.33"), True),
        ("1T2025", B, 8, None, 0, None, 0, None, True),
        ("2T2025", A, 3, 3, 0, 0, 0, 0, False),
    ]


def test_member_flows(spark):
    rows = [
        ("1", "2025-01", "100", "0", "0"),
        *[("1", "2025-02", "52", "5", "2"), (" 000001", "2025-2", "52", "5", "2")],
        ("1", "2025-04", "90", "?", "1"),
        *[(None, "2025-01", "1", "1", "1"), ("2", "?", "1", "1", "1")],
    ]
    count_columns = [
        f"qt_beneficiario_{flow}" for flow in ("ativo", "aderido", "cancelado")
    ]
    records = [
        dict(zip(["cd_operadora", "id_cmpt_movel", *count_columns], row))
        for row in rows
    ]
    batch = {source: create_staging_df(spark, source, records) for source in SOURCES}
    assert collect_sorted_tuples(reconciliation.member_flows(batch)) == [
        (A, JAN, 100, 0, 0, None, None, None),
        (A, FEB, 104, 10, 4, 100, 4, -2),
        (A, APR, 90, None, 1, None, None, None),
    ]


def test_constraint_violations(spark):
    insurer = {"sk_operadora": 1, "registro_ans": A, "dt_carga": LOADED_AT}
    member = {
        "sk_data": JAN,
        "sk_operadora": 9,
        "qtd_beneficiarios": 1,
        "dt_carga": LOADED_AT,
    }
    tables = {
        INSURERS: [insurer, insurer | {"sk_operadora": 2, "uf": "CEA"}],
        MEMBERS: [
            member | {"sk_beneficiarios": 1},
            member | {"sk_operadora": 1, "sk_produto": 5},
        ],
    }
    report_df = quality.constraint_violations(create_star(spark, tables))
    assert collect_sorted_tuples(report_df.filter("violations > 0")) == [
        ("dim_operadora", "size", "uf", 1, "fail"),
        ("dim_operadora", "unique", "registro_ans", 2, "fail"),
        ("fact_beneficiarios", "foreign_key", "sk_data", 2, "fail"),
        ("fact_beneficiarios", "foreign_key", "sk_operadora", 1, "fail"),
        ("fact_beneficiarios", "foreign_key", "sk_produto", 1, "fail"),
        ("fact_beneficiarios", "not_null", "sk_beneficiarios", 1, "fail"),
    ]


def test_delivery_report(spark):
    complete_delivery = {
        (1, source): [";".join(source.required_names), "x", "", "y"]
        for source in SOURCES
    }
    lines = [
        (
            f"{month}{s.name}",
            s.name,
            UTF_8,
            datetime(2026, month, 1, tzinfo=UTC),
            n,
            line.encode(),
        )
        for (month, s), content in (
            complete_delivery | {(2, CATALOGUE): ["cd_plano", "x"]}
        ).items()
        for n, line in enumerate(content, start=1)
    ]
    lines_df = create_df(spark, lines, LINE_SCHEMA)
    missing_sources_message = "no file of source operadoras, beneficiarios, financeiro"
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            delivery_report(lines_df, parse_headers(lines_df))
        )
    ] == [
        (4, 0, 8, None),
        (
            1,
            1,
            1,
            f"{missing_sources_message}; 2produtos: header lacks registro_operadora",
        ),
    ]
