"""The star schema: three dimensions and two periodic-snapshot facts.

Table and column names are Portuguese because they are what SQL users and dashboards query.
Parquet does not enforce length, key or NOT NULL constraints, so they are declared here and
validated before each write.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAD_TIME_COL = "dt_carga"

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


@dataclass(frozen=True)
class Field:
    """A table column definition.

    `width` is the maximum string length in code points. `default` applies if the column is omitted.
    """

    name: str
    type: DataType = StringType()
    width: int | None = None
    required: bool = False
    default: int | bool | None = None

    @property
    def size_limit(self) -> int | None:
        """The maximum number of code points for a string, or integer digits for a decimal."""
        if isinstance(self.type, DecimalType):
            return self.type.precision - self.type.scale
        return self.width


def to_struct_type(fields: tuple[Field, ...]) -> StructType:
    """Convert fields to a Spark schema. All are nullable, matching how Spark reads file columns."""
    return StructType([StructField(f.name, f.type) for f in fields])


_LOAD_TIME_FIELD = Field(LOAD_TIME_COL, TimestampType(), required=True)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's columns and keys.

    `period` is the column by which a fact table is partitioned and reloaded. `control` is the
    column summed as a control total to verify that a copy is complete. Files are sorted by `order`
    so that filters on those columns skip most Parquet pages. `parents` maps each foreign key to the
    referenced table, which has a column of the same name. `quarantine` is the schema for rejected
    rows.
    """

    name: str
    fields: tuple[Field, ...]
    surrogate_key: str | None = None
    natural_key: tuple[str, ...] = ()
    period: str | None = None
    order: tuple[str, ...] = ()
    control: str | None = None
    parents: Mapping[str, "TableSpec"] = field(default_factory=dict)
    quarantine: tuple[Field, ...] = (Field("reason"), Field("record"), _LOAD_TIME_FIELD)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def struct(self) -> StructType:
        return to_struct_type(self.fields)


CALENDAR = TableSpec(
    "dim_calendario",
    (
        Field("sk_data", DateType(), required=True),
        Field("ano", ShortType(), required=True),
        Field("semestre", ShortType(), required=True),
        Field("trimestre", ShortType(), required=True),
        Field("mes", ShortType(), required=True),
        Field("nome_mes", width=20, required=True),
        Field("semana_ano", ShortType(), required=True),
        Field("dia", ShortType(), required=True),
        Field("dia_semana", width=15, required=True),
        Field("is_fim_semana", BooleanType(), required=True, default=False),
    ),
    natural_key=("sk_data",),
)

INSURERS = TableSpec(
    "dim_operadora",
    (
        Field("sk_operadora", LongType(), required=True),
        Field("registro_ans", width=10, required=True),
        Field("nome_fantasia", width=200),
        Field("razao_social", width=200),
        Field("modalidade", width=100),
        Field("uf", width=2),
        Field("municipio", width=120),
        Field("cnpj", width=18),
        Field("situacao", width=80),
        Field("data_registro", DateType()),
        _LOAD_TIME_FIELD,
    ),
    surrogate_key="sk_operadora",
    natural_key=("registro_ans",),
)

PLANS = TableSpec(
    "dim_produto",
    (
        Field("sk_produto", LongType(), required=True),
        Field("registro_ans", width=10, required=True),
        Field("cd_produto", width=30, required=True),
        Field("nome_plano", width=300),
        Field("segmentacao", width=100),
        Field("tipo_contratacao", width=80),
        Field("abrangencia", width=80),
        Field("cobertura_acidente", width=20),
        Field("coparticipacao", width=5),
        Field("dt_registro_produto", DateType()),
        Field("situacao_produto", width=60),
        _LOAD_TIME_FIELD,
    ),
    surrogate_key="sk_produto",
    natural_key=("registro_ans", "cd_produto"),
)

MEMBERS = TableSpec(
    "fact_beneficiarios",
    (
        Field("sk_beneficiarios", LongType(), required=True),
        Field("sk_data", DateType(), required=True),
        Field("sk_operadora", LongType(), required=True),
        Field("sk_produto", LongType()),
        Field("uf", width=2),
        Field("municipio", width=120),
        Field("faixa_etaria", width=30),
        Field("sexo", width=1),
        Field("tipo_contratacao", width=80),
        Field("qtd_beneficiarios", IntegerType(), required=True, default=0),
        _LOAD_TIME_FIELD,
    ),
    surrogate_key="sk_beneficiarios",
    period="sk_data",
    order=("sk_operadora",),
    control="qtd_beneficiarios",
    parents={"sk_data": CALENDAR, "sk_operadora": INSURERS, "sk_produto": PLANS},
)

LEDGER = TableSpec(
    "fact_financeiro",
    (
        Field("sk_financeiro", LongType(), required=True),
        Field("sk_data", DateType(), required=True),
        Field("sk_operadora", LongType(), required=True),
        Field("cd_conta_contabil", width=30),
        Field("descricao_conta", width=300),
        Field("grupo_conta", width=100),
        Field("vl_saldo_inicial", MONEY, required=True, default=0),
        Field("vl_saldo_final", MONEY, required=True, default=0),
        Field("trimestre_ref", width=6),
        _LOAD_TIME_FIELD,
    ),
    surrogate_key="sk_financeiro",
    period="trimestre_ref",
    order=("sk_operadora",),
    control="vl_saldo_final",
    parents={"sk_data": CALENDAR, "sk_operadora": INSURERS},
)

FACTS = (MEMBERS, LEDGER)

# Tables loaded from sources, dimensions first. The calendar is generated.
SOURCED_TABLES = (INSURERS, PLANS, MEMBERS, LEDGER)
ALL_TABLES = (CALENDAR, *SOURCED_TABLES)
