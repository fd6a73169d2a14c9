"""End-to-end CLI tests, from source files to reports, using synthetic data."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.cli import commands, menus
from starmart.cli.main import build_parser, main
from starmart.schema import SOURCED_TABLES
from starmart.sources.delimited import LINE_SCHEMA, UTF_8
from starmart.warehouse.views import run_saved_views
from tests.support import (
    LOADED_AT,
    create_arrow_table,
    get_sample_data_dir,
    collect_sorted_tuples,
)

SOURCE_FILES = {
    "registry_cadop.csv": """\
REGISTRO_OPERADORA;Razao_Social;Nome_Fantasia;Modalidade;UF;Data_Registro_ANS
42;Saúde Alfa S.A.;Alfa;Cooperativa Médica;ce;01/02/2003
7;Beta Ltda;nan;Seguradora;SP;2010-05-06
""",
    "produtos.csv": "REGISTRO_OPERADORA;CD_PLANO;GR_CONTRATACAO\n42;001;IND\n",
    "beneficiarios.csv": """\
ID_CMPT_MOVEL;CD_OPERADORA;SG_UF;CD_PLANO;QT_BENEFICIARIO_ATIVO
2026-01;42;CE;001;30
2026-01;7;CE;001;10
2026-01;404;CE;001;99
""",
    "1T2026.csv": """\
DATA;REG_ANS;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL
2026-01-01;42;Contraprestação;0;1.000,00
2026-01-01;42;Internação;0;812,50
""",
}
SMALL_MARKET_ARGS = ["--focus", "000042", "--min-rows", "dim_operadora=2"]


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("files")
    for name, content in SOURCE_FILES.items():
        (source_dir / name).write_text(content, encoding="latin-1")
    return str(source_dir)


@pytest.fixture(scope="module")
def loaded(spark, files, tmp_path_factory):
    """Build a warehouse from the source files and return its CLI arguments."""
    warehouse_args = ["--warehouse", str(tmp_path_factory.mktemp("warehouse"))]
    assert (
        main(["refresh", *warehouse_args, "--files", files, *SMALL_MARKET_ARGS], spark)
        == 0
    )
    return warehouse_args


@pytest.fixture
def result(spark, tmp_path):
    def run_cli(*args):
        assert main([*args, "--output", str(tmp_path / "result")], spark) == 0
        return spark.read.parquet(str(tmp_path / "result"))

    return run_cli


def test_sql_queries_published_views(loaded, result):
    query = (
        "SELECT nome_fantasia, trimestre_ref, sinistralidade_pct FROM vw_sinistralidade"
    )
    assert collect_sorted_tuples(result("sql", query, *loaded)) == [
        ("Alfa", "1T2026", 81.25)
    ]


def test_saved_sql_with_qualified_names_runs_unchanged(loaded, result):
    query = """
        SELECT o.registro_ans, EXTRACT(YEAR FROM f.sk_data)::INT AS ano,
               ROUND(100.0 * SUM(qtd_beneficiarios) / SUM(SUM(qtd_beneficiarios)) OVER (), 2) AS pct
        FROM ans.fact_beneficiarios f JOIN ans.dim_operadora o USING (sk_operadora)
        WHERE o.razao_social ILIKE '%a%'
        GROUP BY 1, 2;
    """
    assert collect_sorted_tuples(result("sql", query, *loaded)) == [
        ("000007", 2026, 25),
        ("000042", 2026, 75),
    ]


def test_report_applies_filters(loaded, result):
    kpis_df = result(
        "report", "market_kpis", *loaded, "--focus", "42", "--year", "2025", "2026"
    )
    assert collect_sorted_tuples(kpis_df) == [(40, 30, 75.0, 2)]


@pytest.mark.parametrize("name", menus.REPORTS)
def test_every_report_resolves_against_warehouse(spark, loaded, name):
    args = build_parser().parse_args(["report", name, *loaded])
    assert commands.run_report(spark, args).columns


def test_quarantine_shows_raw_source_records(loaded, result):
    quarantined_df = result("quarantine", "fact_beneficiarios", *loaded)
    ((reason, record),) = collect_sorted_tuples(quarantined_df, "reason", "record")
    assert reason == "unknown_insurer"
    assert '"cd_operadora":"404"' in record


def test_audit_previews_partial_delivery_without_loading(
    files, loaded, result, tmp_path
):
    partial_dir = shutil.copytree(files, tmp_path / "partial")
    (partial_dir / "beneficiarios.csv").write_text(
        SOURCE_FILES["beneficiarios.csv"].replace(";7;", ";42;")
    )
    paths_before = sorted(Path(loaded[1]).rglob("*"))
    assert collect_sorted_tuples(
        result("audit", "periods_to_replace", *loaded, "--files", str(partial_dir))
    ) == [
        ("fact_beneficiarios", "2026-01-01", 2, 2, "replace", 1),
        ("fact_financeiro", "1T2026", 2, 2, "replace", 0),
    ]
    assert sorted(Path(loaded[1]).rglob("*")) == paths_before


def test_audit_rejects_files_that_fail_refresh_validation(
    spark, files, loaded, tmp_path, caplog
):
    invalid_dir = shutil.copytree(files, tmp_path / "faulty")
    (invalid_dir / "produtos.csv").write_text("CD_PLANO\n001\n")
    assert (
        main(["audit", "plan_changes", *loaded, "--files", str(invalid_dir)], spark)
        == 1
    )
    assert "header lacks registro_operadora" in caplog.text


@pytest.mark.parametrize("name", menus.AUDITS)
def test_every_audit_resolves_against_warehouse(spark, loaded, name):
    args = build_parser().parse_args(
        ["audit", name, *loaded, "--staged", get_sample_data_dir("sf0.001")]
    )
    assert commands.run_audit(spark, args).columns


def test_restart_with_explicit_files_and_header_aliases_skips_completed_tables(
    spark, files, warehouse, tmp_path
):
    source_dir = shutil.copytree(files, tmp_path / "renamed")
    headers_path = tmp_path / "headers.json"
    (source_dir / "produtos_operadoras.csv").write_text(
        "Registro_ANS;CD_Produto\n42;009\nbroken\n"
    )
    aliases = {"Registro_ANS": "registro_operadora", "CD_Produto": "cd_plano"}
    headers_path.write_text(json.dumps({"produtos": aliases}))
    layout_args = [
        "--file",
        "produtos=produtos_operadoras.csv",
        "--headers",
        str(headers_path),
    ]
    command = [
        "refresh",
        "--warehouse",
        warehouse.root,
        "--files",
        str(source_dir),
        *layout_args,
    ]

    def refresh_and_get_versions():
        assert main([*command, "--run-id", "2026/07", *SMALL_MARKET_ARGS], spark) == 0
        return [warehouse.table(spec).version for spec in SOURCED_TABLES]

    assert refresh_and_get_versions() == refresh_and_get_versions()
    assert collect_sorted_tuples(warehouse.star().plans, "cd_produto") == [("009",)]
    assert warehouse.table(menus.TABLES["staging_produtos"]).quarantined().count() == 1


def test_refresh_saves_views_for_new_sessions(spark, loaded):
    new_session = spark.newSession()
    for statement in (
        max(Path(loaded[1], "views").glob("*.sql")).read_text().split(";\n")[:-1]
    ):
        new_session.sql(statement)
    shares_df = new_session.sql(
        "SELECT registro_ans, market_share_pct FROM vw_market_share"
    )
    assert collect_sorted_tuples(shares_df) == [("000007", 25), ("000042", 75)]


def test_lookup_returns_insurer_rows(loaded, result):
    df = result("lookup", "7", *loaded)
    assert collect_sorted_tuples(df, "registro_ans", "qtd_beneficiarios") == [
        ("000007", 10)
    ]


def test_maintenance_finds_no_unused_fact_files_after_initial_load(
    spark, loaded, result
):
    assert main(["compact", *loaded, "--take-in"], spark) == 0
    assert main(["views", *loaded], spark) == 0
    assert result("unused", *loaded).filter("table_name LIKE 'fact%'").isEmpty()


def test_profile_detects_charset_for_single_source(files, result):
    report_df = result(
        "profile", "charset_report", "--files", files, "--source", "financeiro"
    )
    assert collect_sorted_tuples(report_df, "file_name", "detected_charset") == [
        ("1T2026.csv", "ISO-8859-1")
    ]


def test_refresh_writes_delivery_log(loaded, result):
    log_df = result("show", "delivery_log", *loaded)
    assert collect_sorted_tuples(log_df, "refusal", "failed_check") == [(None, None)]


def test_reclassify_applies_rules_file(loaded, result, tmp_path):
    warehouse_copy = shutil.copytree(loaded[1], tmp_path / "copy")
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"RECEITA_EVENTOS": ["contraprestação"]}))
    assert collect_sorted_tuples(
        result(
            "reclassify", "--warehouse", str(warehouse_copy), "--rules", str(rules_path)
        )
    ) == [
        ("1T2026", "DESPESA_ASSISTENCIAL", "OUTROS", 1, 812.5),
        ("1T2026", "RECEITA_EVENTOS", "RECEITA_EVENTOS", 1, 1000),
    ]


@pytest.mark.parametrize("content", ["{", "[]", '{"A": "word"}', '{"A": [""]}'])
def test_argument_parser_rejects_malformed_rules(tmp_path, content):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(content)
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["reclassify", "--warehouse", "w", "--rules", str(rules_path)]
        )


def test_extract_stages_single_source(files, result, warehouse):
    ledger_args = ["--files", files, "--source", "financeiro"]
    report_df = result("extract", "--warehouse", warehouse.root, *ledger_args)
    assert collect_sorted_tuples(report_df, "file_name", "staged_rows") == [
        ("1T2026.csv", 2)
    ]


def test_check_fails_and_logs_first_failed_check(spark, loaded, caplog):
    assert main(["check", *loaded, *SMALL_MARKET_ARGS, "--constraints"], spark) == 0
    assert main(["check", *loaded], spark) == 1
    assert "min_rows on dim_operadora" in caplog.text


def test_failed_check_fails_refresh_without_rollback(spark, warehouse, caplog):
    data_dir = get_sample_data_dir("sf0.001")
    input_args = [
        "--staged",
        data_dir,
        "--snapshot",
        data_dir,
        "--load-time",
        "2026-07-01T06:00",
    ]
    assert main(["refresh", "--warehouse", warehouse.root, *input_args], spark) == 1
    assert "quality check 1" in caplog.text
    years_df = warehouse.star().members.selectExpr("year(dt_carga)").distinct()
    assert {2023, 2026} <= {year for (year,) in years_df.collect()}


def test_stream_reads_headers_from_inbox(spark, tmp_path, warehouse):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    content = SOURCE_FILES["beneficiarios.csv"].encode().splitlines()
    lines = [
        ("f", "beneficiarios", UTF_8, LOADED_AT, n, line)
        for n, line in enumerate(content, 1)
    ]
    pq.write_table(create_arrow_table(lines, LINE_SCHEMA), inbox / "lines.parquet")
    path_args = ["--inbox", str(inbox), "--checkpoint", str(tmp_path / "checkpoint")]
    assert (
        main(
            ["stream", "member_files", "--warehouse", warehouse.root, *path_args], spark
        )
        == 0
    )
    quarantined_df = warehouse.table(menus.TABLES["fact_beneficiarios"]).quarantined()
    assert collect_sorted_tuples(quarantined_df, "reason") == [("unknown_insurer",)] * 3


def test_stream_saves_views_after_each_micro_batch(spark, tmp_path):
    inbox = tmp_path / "inbox"
    root = tmp_path / "warehouse"
    inbox.mkdir()
    _, schema = menus.STREAMS["plans"]
    for i in range(2):
        plan = {"row_no": i, "registro_operadora": "1", "cd_plano": str(i)}
        rows = [tuple(map(plan.get, schema.names))]
        pq.write_table(create_arrow_table(rows, schema), inbox / f"{i}.parquet")
    options = ["--inbox", str(inbox), "--checkpoint", str(tmp_path / "checkpoint")]
    options += ["--warehouse", str(root), "--bytes-per-batch", "1"]
    assert main(["stream", "plans", *options], spark) == 0
    assert len(list((root / "views").glob("*.sql"))) == 2
    new_session = spark.newSession()
    run_saved_views(new_session, str(root))
    assert collect_sorted_tuples(new_session.table("dim_produto"), "cd_produto") == [
        ("0",),
        ("1",),
    ]


def test_job_command_runs_named_job(result):
    assert (
        result(
            "job", "table_row_counts", "--data", get_sample_data_dir("sf0.001")
        ).count()
        == 4
    )
