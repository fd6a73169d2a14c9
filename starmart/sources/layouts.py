"""Source layouts: column definitions, cleaning functions and source-to-target mappings."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starmart import schema
from starmart.errors import SourceError
from starmart.functions import text
from starmart.functions.parsing import parse_count, parse_date, parse_money, parse_month

# Header characters that are replaced with underscores in column names.
NAME_SEPARATORS = " /."


@dataclass(frozen=True)
class SourceColumn:
    """A source column and its target mapping.

    `clean` converts the raw string to a value for the target column named by `feeds`. If the target
    is a foreign key, the value is the parent table's natural key instead, and `via` is its name.
    """

    name: str
    feeds: str | None = None
    clean: Callable[[Column], Column] | None = None
    required: bool = False
    via: str | None = None


@dataclass(frozen=True, eq=False)
class Source:
    """A published dataset, with its raw table and target table."""

    name: str
    raw_table: str
    target: schema.TableSpec
    columns: tuple[SourceColumn, ...]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required_names(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def raw_schema(self) -> StructType:
        """The raw schema, using strings to keep leading zeros. Dimension sources add `row_no`."""
        order_fields = (
            [StructField("row_no", LongType())] if self.target.natural_key else []
        )
        return StructType(
            order_fields + [StructField(n, StringType()) for n in self.column_names]
        )

    def feeding(self, target_column: str) -> SourceColumn:
        """Return the source column that maps to `target_column`."""
        return next(column for column in self.columns if column.feeds == target_column)


REGISTRY = Source(
    "operadoras",
    "raw_insurers",
    schema.INSURERS,
    (
        SourceColumn(
            "registro_operadora", "registro_ans", text.insurer_key, required=True
        ),
        SourceColumn("nome_fantasia", "nome_fantasia", text.trade_name, required=True),
        SourceColumn("razao_social", "razao_social", text.strip, required=True),
        SourceColumn("modalidade", "modalidade", text.strip, required=True),
        SourceColumn("uf", "uf", text.state_code, required=True),
        SourceColumn("cidade", "municipio"),
        SourceColumn("cnpj", "cnpj"),
        SourceColumn("data_registro_ans", "data_registro", parse_date, required=True),
    ),
)

CATALOGUE = Source(
    "produtos",
    "raw_plans",
    schema.PLANS,
    (
        SourceColumn(
            "registro_operadora", "registro_ans", text.insurer_key, required=True
        ),
        SourceColumn("cd_plano", "cd_produto", text.non_blank, required=True),
        SourceColumn("nm_plano", "nome_plano"),
        SourceColumn("sgmt_assistencial", "segmentacao"),
        SourceColumn("gr_contratacao", "tipo_contratacao", text.contract_type),
        SourceColumn("abrangencia_cobertura", "abrangencia"),
        SourceColumn("fator_moderador", "coparticipacao", text.copay_flag),
        SourceColumn("dt_registro_plano", "dt_registro_produto", parse_date),
        SourceColumn("situacao_plano", "situacao_produto"),
    ),
)

MEMBER_COUNTS = Source(
    "beneficiarios",
    "raw_members",
    schema.MEMBERS,
    (
        SourceColumn("id_cmpt_movel", "sk_data", parse_month, required=True),
        SourceColumn(
            "cd_operadora",
            "sk_operadora",
            text.insurer_key,
            required=True,
            via="registro_ans",
        ),
        SourceColumn(
            "cd_plano", "sk_produto", text.non_blank, required=True, via="cd_produto"
        ),
        SourceColumn("sg_uf", "uf", text.state_code, required=True),
        SourceColumn("nm_municipio", "municipio"),
        SourceColumn("de_faixa_etaria", "faixa_etaria"),
        SourceColumn("tp_sexo", "sexo"),
        SourceColumn("de_contratacao_plano", "tipo_contratacao"),
        SourceColumn(
            "qt_beneficiario_ativo", "qtd_beneficiarios", parse_count, required=True
        ),
        SourceColumn("qt_beneficiario_aderido"),
        SourceColumn("qt_beneficiario_cancelado"),
    ),
)

BALANCES = Source(
    "financeiro",
    "raw_ledger",
    schema.LEDGER,
    (
        SourceColumn("data", "sk_data", parse_date, required=True),
        SourceColumn(
            "reg_ans",
            "sk_operadora",
            text.insurer_key,
            required=True,
            via="registro_ans",
        ),
        SourceColumn("cd_conta_contabil", "cd_conta_contabil"),
        SourceColumn("descricao", "descricao_conta", required=True),
        SourceColumn(
            "vl_saldo_inicial", "vl_saldo_inicial", parse_money, required=True
        ),
        SourceColumn("vl_saldo_final", "vl_saldo_final", parse_money, required=True),
    ),
)

SOURCES = (REGISTRY, CATALOGUE, MEMBER_COUNTS, BALANCES)
SOURCES_BY_NAME = {source.name: source for source in SOURCES}

# The input DataFrames for one refresh, keyed by source.
Batch = Mapping[Source, DataFrame]

# Per-source mapping of header aliases to canonical column names.
HeaderMap = Mapping[Source, Mapping[str, str]]


def column_name(header: str) -> str:
    """A header field as a column name: `Data.Registro` becomes `data_registro`."""
    return header.lower().translate(
        str.maketrans(NAME_SEPARATORS, "_" * len(NAME_SEPARATORS))
    )


def get_column_aliases(source: Source, header_map: HeaderMap | None) -> dict[str, str]:
    """Return a source's alias-to-column mapping with keys and values normalized."""
    aliases = (header_map or {}).get(source, {})
    return {
        column_name(header): column_name(column) for header, column in aliases.items()
    }


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize all column names, then rename those that have an alias."""
    names = [(aliases or {}).get(name, name) for name in map(column_name, df.columns)]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SourceError(f"several columns are named {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, source: Source) -> None:
    """Raise `SourceError` if any of the source's required columns are missing."""
    missing = sorted(set(source.required_names) - set(df.columns))
    if missing:
        raise SourceError(
            f"source {source.name} lacks required columns: {', '.join(missing)}"
        )
