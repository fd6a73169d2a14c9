"""Export the five tables and two analytical views as a Spark SQL script stored in the warehouse.

A session can query them without this library or a metastore by running the latest script in the
warehouse's `views` folder, for example with `spark-sql -i`. The script references the tables'
current folders without copying data, so it is regenerated whenever they change.
"""

import re
from collections.abc import Collection
from posixpath import dirname

from pyspark.sql import SparkSession

from starmart.filesystem import FileSystem, format_sequence_filename
from starmart.schema import ALL_TABLES
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Period, Table, is_managed_path

# Percentages are truncated to three decimal places and then rounded, as in `rounded_percent`.
LOSS_RATIO_VIEW_SQL = """
WITH totals AS (
    SELECT sk_operadora, year(sk_data) AS ano, quarter(sk_data) AS trimestre, trimestre_ref,
        sum(if(grupo_conta = 'RECEITA_EVENTOS', vl_saldo_final, 0)) AS earned,
        sum(if(grupo_conta = 'DESPESA_ASSISTENCIAL', vl_saldo_final, 0)) AS spent
    FROM fact_financeiro
    GROUP BY ALL
)
SELECT registro_ans, nome_fantasia, modalidade, uf AS uf_operadora, ano, trimestre, trimestre_ref,
    earned AS receita_eventos, spent AS despesa_assistencial,
    try_divide(spent * 100000 - try_mod(spent * 100000, earned), earned * 1000)::DECIMAL(28, 2)
        AS sinistralidade_pct
FROM totals JOIN dim_operadora USING (sk_operadora)"""

MARKET_SHARE_VIEW_SQL = """
WITH totals AS (
    SELECT sk_operadora, year(sk_data) AS ano, month(sk_data) AS mes, uf,
        sum(qtd_beneficiarios) AS own
    FROM fact_beneficiarios
    GROUP BY ALL
), insurers AS (
    SELECT ano, mes, totals.uf, modalidade, nome_fantasia, registro_ans, own,
        own::DECIMAL(28, 2) * 100000 AS scaled
    FROM totals JOIN dim_operadora USING (sk_operadora)
), markets AS (
    SELECT ano, mes, uf, sum(own)::DECIMAL(28, 2) AS whole FROM insurers GROUP BY ALL
)
SELECT i.ano, i.mes, i.uf, modalidade, nome_fantasia, registro_ans,
    own AS total_vidas, whole::BIGINT AS total_vidas_mercado,
    try_divide(scaled - try_mod(scaled, whole), whole * 1000)::DECIMAL(28, 2) AS market_share_pct
FROM insurers AS i JOIN markets AS m ON i.ano <=> m.ano AND i.mes <=> m.mes AND i.uf <=> m.uf"""

VIEW_SQL = {
    "vw_sinistralidade": LOSS_RATIO_VIEW_SQL,
    "vw_market_share": MARKET_SHARE_VIEW_SQL,
}

_CREATE_VIEW_SQL = "CREATE OR REPLACE TEMPORARY VIEW"
_STATEMENT_TERMINATOR = ";\n"


def save_views(warehouse: Warehouse) -> str:
    """Save the view script for the current table versions, if it changed, and return its path."""
    statements = [
        s
        for spec in ALL_TABLES
        for s in _build_table_view_statements(warehouse.table(spec))
    ]
    statements += [
        f"{_CREATE_VIEW_SQL} {name} AS{query}" for name, query in VIEW_SQL.items()
    ]
    script = "".join(statement + _STATEMENT_TERMINATOR for statement in statements)
    fs = FileSystem(warehouse.spark, warehouse.root)
    folder = f"{warehouse.root}/views"
    version = fs.newest_number(folder, ".sql")
    if (
        not version
        or fs.read_text(f"{folder}/{format_sequence_filename(version, '.sql')}")
        != script
    ):
        version += 1
        fs.create_text(folder, format_sequence_filename(version, ".sql"), script)
    return f"{folder}/{format_sequence_filename(version, '.sql')}"


def run_saved_views(spark: SparkSession, root: str) -> None:
    """Load and run the warehouse's latest view script using only SQL, as any client could."""
    latest_script_query = f"SELECT string(content) FROM binaryFile.`{root}/views` ORDER BY path DESC LIMIT 1"
    for statement in (
        spark.sql(latest_script_query).first()[0].split(_STATEMENT_TERMINATOR)[:-1]
    ):
        spark.sql(statement)


def _build_table_view_statements(table: Table) -> list[str]:
    """Build the DDL for one view per scan in `Table.read`, plus a view that unions them."""
    spec, scans = table.spec, []
    if table.folders.by_period:
        base_path = _to_sql_literal(f"{table.root}/data")
        scans.append(
            (
                f"path {_build_glob(table.root, table.folders.by_period)}, basePath {base_path}",
                (),
            )
        )
    for replaced, paths in table.folders.mixed_by_replaced().items():
        by_parent = {}
        for path in paths:
            parent = table.root if is_managed_path(path) else dirname(path)
            by_parent.setdefault(parent, []).append(path.removeprefix(f"{parent}/"))
        scans += [
            (f"path {_build_glob(parent, names)}", replaced)
            for parent, names in by_parent.items()
        ]

    column_types = {field.name: field.type.simpleString() for field in spec.fields}
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    statements, selects = [], []
    for index, (options, replaced) in enumerate(scans, start=1):
        view_name = f"{spec.name}_files_{index}"
        statements.append(
            f"{_CREATE_VIEW_SQL} {view_name} ({schema_ddl})\nUSING parquet OPTIONS ({options})"
        )
        selects.append(
            f"SELECT {', '.join(column_types)} FROM {view_name}{_build_period_exclusion(spec.period, replaced)}"
        )
    null_columns = ", ".join(
        f"NULL::{data_type} AS {name}" for name, data_type in column_types.items()
    )
    query = "\nUNION ALL\n".join(selects) or f"SELECT {null_columns} WHERE false"
    return [*statements, f"{_CREATE_VIEW_SQL} {spec.name} AS\n{query}"]


def _build_period_exclusion(column: str | None, periods: Collection[Period]) -> str:
    predicates = [
        f"{column} IS DISTINCT FROM {_to_sql_literal(period)}" for period in periods
    ]
    return f" WHERE {' AND '.join(predicates)}" if predicates else ""


def _build_glob(parent: str, names: Collection[str]) -> str:
    """Build a quoted glob for `names` under `parent`, replacing glob metacharacters with `?`."""
    parent, *names = (re.sub(r"[\\*\[\]{},]", "?", path) for path in (parent, *names))
    return _to_sql_literal(f"{parent}/{{{','.join(names)}}}")


def _to_sql_literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + re.sub(r"['\\\n]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
