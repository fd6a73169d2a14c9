"""Test cleaning raw data into dimension and fact rows. All insurers and amounts are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Observation

from starmart.config import DateRange
from starmart.errors import SourceError
from starmart.operators.screening import filter_valid_with_metrics
from starmart.plans.calendar import build_calendar
from starmart.plans.cleaning import clean_ledger, build_dimension_rows, screen_members
from starmart.schema import INSURERS, PLANS
from starmart.sources.layouts import (
    BALANCES,
    CATALOGUE,
    MEMBER_COUNTS,
    REGISTRY,
    normalize_columns,
)
from tests.support import (
    create_df,
    create_staging_df,
    create_star,
    collect_sorted_tuples,
)


def test_normalizes_headers_to_column_names(spark):
    headers = ["Nome Fantasia", "UF/Estado", "Data.Registro"]
    df = spark.range(1).select("id", "id", "id").toDF(*headers)
    assert normalize_columns(df).columns == [
        "nome_fantasia",
        "uf_estado",
        "data_registro",
    ]
    assert normalize_columns(df, {"uf_estado": "uf"}).columns[1] == "uf"
    with pytest.raises(SourceError, match="nome_fantasia"):
        normalize_columns(df.toDF("Nome Fantasia", "NOME.FANTASIA", "uf"))


def test_keeps_last_row_per_normalized_key_and_counts_blank_keys(spark):
    rows = [
        {"registro_operadora": "1", "nome_fantasia": "Old", "uf": "sp"},
        {"registro_operadora": " ", "nome_fantasia": "Keyless"},
        {"registro_operadora": "000001", "nome_fantasia": "nan", "uf": "ceará"},
    ]
    drop_metrics = Observation()
    insurers_df = build_dimension_rows(
        create_staging_df(spark, REGISTRY, rows), REGISTRY, drop_metrics
    )
    assert collect_sorted_tuples(
        insurers_df, "registro_ans", "nome_fantasia", "uf"
    ) == [("000001", None, "CE")]
    assert drop_metrics.get["blank_key"] == 1


def test_insurers_may_share_a_plan_code(spark):
    rows = [
        {"registro_operadora": "1", "cd_plano": "001", "gr_contratacao": "IND"},
        {"registro_operadora": "2", "cd_plano": "001", "gr_contratacao": "COL_EMP"},
        {"registro_operadora": "2", "cd_plano": "1", "gr_contratacao": "ADESAO"},
    ]
    plans_df = build_dimension_rows(
        create_staging_df(spark, CATALOGUE, rows), CATALOGUE
    )
    assert collect_sorted_tuples(
        plans_df, "registro_ans", "cd_produto", "tipo_contratacao"
    ) == [
        ("000001", "001", "Individual"),
        ("000002", "001", "Coletivo Empresarial"),
        ("000002", "1", "ADESAO"),
    ]


def test_missing_columns_raise_only_when_required(spark):
    raw_df = create_staging_df(
        spark, CATALOGUE, [{"registro_operadora": "1", "cd_plano": "A"}]
    )
    required_only_df = raw_df.select("row_no", "registro_operadora", "cd_plano")
    assert collect_sorted_tuples(build_dimension_rows(required_only_df, CATALOGUE)) == [
        ("000001", "A")
    ]
    with pytest.raises(SourceError, match="cd_plano"):
        build_dimension_rows(raw_df.drop("cd_plano"), CATALOGUE)
    with pytest.raises(SourceError, match="row_no"):
        build_dimension_rows(raw_df.drop("row_no"), CATALOGUE)


def test_member_validation_allows_unknown_plan_but_drops_invalid_insurer_or_month(
    spark,
):
    star = create_star(
        spark,
        {
            INSURERS: [{"sk_operadora": 7, "registro_ans": "000001"}],
            PLANS: [{"sk_produto": 3, "registro_ans": "000001", "cd_produto": "A"}],
        },
    )
    valid_row = {"id_cmpt_movel": "2026-1", "cd_operadora": "1", "cd_plano": " A"}
    overrides = [
        {},
        {},
        {"cd_plano": "a"},
        {"cd_operadora": "2"},
        {"id_cmpt_movel": "202601"},
    ]
    raw_df = create_staging_df(
        spark, MEMBER_COUNTS, [valid_row | override for override in overrides]
    )
    drop_metrics = Observation()
    members_df = filter_valid_with_metrics(
        screen_members(raw_df, star.insurers, star.plans), drop_metrics
    )
    actual = collect_sorted_tuples(
        members_df, "sk_operadora", "sk_produto", "qtd_beneficiarios"
    )
    assert actual == [(7, None, 0), (7, 3, 0), (7, 3, 0)]
    assert (
        drop_metrics.get["unknown_insurer"]
        == drop_metrics.get["unreadable_period"]
        == 1
    )


def test_explicit_quarter_overrides_derived_quarter(spark):
    raw_df = create_staging_df(spark, BALANCES, [{"data": "31/12/2025"}])
    assert collect_sorted_tuples(clean_ledger(raw_df), "trimestre_ref") == [("4T2025",)]
    assert collect_sorted_tuples(
        clean_ledger(raw_df, quarter="3T2025"), "trimestre_ref"
    ) == [("3T2025",)]


def test_preserves_values_of_already_typed_columns(spark):
    schema = "data date, reg_ans int, descricao string, vl_saldo_inicial int, vl_saldo_final double"
    raw_df = create_df(spark, [(date(2025, 7, 1), 42, None, None, 12.34)], schema)
    amount_columns = ["vl_saldo_inicial", "vl_saldo_final"]
    actual = collect_sorted_tuples(
        clean_ledger(raw_df), "sk_data", "registro_ans", *amount_columns
    )
    assert actual == [(date(2025, 7, 1), "000042", 0, Decimal("12.34"))]


def test_default_calendar(spark):
    days = {row.sk_data: row for row in build_calendar(spark).collect()}
    assert len(days) == 2_557
    assert sum(day.is_fim_semana for day in days.values()) == 730
    assert days[date(2021, 1, 1)][1:] == (
        2021,
        1,
        1,
        1,
        "Janeiro",
        53,
        1,
        "Sexta-feira",
        False,
    )
    assert days[date(2025, 12, 31)].semana_ano == 1


def test_calendar_covers_date_range_and_out_of_range_fact_dates(spark):
    out_of_range_date = date(2019, 3, 3)
    in_range_date = date(2025, 1, 2)
    fact_df = create_df(
        spark,
        [(out_of_range_date,), (out_of_range_date,), (in_range_date,)],
        "sk_data date",
    )
    calendar_df = build_calendar(
        spark, DateRange(date(2025, 1, 1), date(2025, 1, 7)), [fact_df, fact_df]
    )
    assert calendar_df.count() == 8
    weekend_days = collect_sorted_tuples(
        calendar_df.filter("is_fim_semana"), "sk_data", "dia_semana"
    )
    assert weekend_days == [
        (out_of_range_date, "Domingo"),
        (date(2025, 1, 4), "Sabado"),
        (date(2025, 1, 5), "Domingo"),
    ]
