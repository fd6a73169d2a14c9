"""Generate a small market dataset of edge cases.

All names, keys and amounts are synthetic, and the malformed lines are intentional. Values are
sampled from short lists, so ties, duplicates and zero totals are common.
"""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starmart.jobs.inputs import SNAPSHOT_TABLES
from starmart.sources.delimited import LATIN_1, LINE_SCHEMA, UTF_8
from starmart.sources.layouts import (
    BALANCES,
    CATALOGUE,
    MEMBER_COUNTS,
    REGISTRY,
    SOURCES,
    Source,
)
from tests.support import LOADED_AT, create_arrow_table

SCHEMAS = {
    **{name: spec.struct for spec, name in SNAPSHOT_TABLES.items()},
    **{source.raw_table: source.raw_schema for source in SOURCES},
    "source_lines": LINE_SCHEMA,
}

INSURER_KEYS = ["084217", "1234567", "00 abc", *(f"{n:06d}" for n in range(1, 28))]
RAW_INSURER_KEYS = [
    *INSURER_KEYS,
    *["84217"] * 15,
    "\xa01\t",
    " 2",
    "777",
    "12345678901",
    "",
    "\u3000",
    None,
]
PLAN_CODES = ["001", "1", "a", "A", "002"]
RAW_PLAN_CODES = [*PLAN_CODES, *PLAN_CODES, " 001 ", "new", "c" * 31, " ", None]
NAMES = [
    "Coralume Sul",
    "a CORALUME",
    "Outra",
    "Outra",
    "nan",
    "NaN",
    " nan",
    "Nanci",
    "",
    None,
]
INSURER_TYPES = [
    *["Cooperativa Médica"] * 6,
    "COOPERATIVA MÉDICA",
    "Coralumes",
    "Seguradora",
    "",
    None,
]
STATES = ["CE", "CE", "CE", "SP", "ce", "", None]
RAW_STATES = [*STATES, " ceará ", "\t"]
CONTRACT_TYPES = [*["Coletivo Empresarial"] * 3, "IND", "COL_EMP", " IND", None]
DATES = [
    "2024-07-01",
    "30/09/2024",
    "2024-12-31T00:00:00.000",
    " 2025-01-01 08:30:00\xa0",
]
RAW_DATES = [
    *DATES * 5,
    "2025-02-30",
    "2019-12-31",
    "2027-01-01",
    "1/7/2024",
    "2024",
    "",
    None,
]
MONTHS = ["2024-07", "2024-8", " 2025-01\t", "2026-12"]
RAW_MONTHS = [
    *MONTHS * 5,
    "2026-13",
    "202601",
    "2026-01-15",
    "2019-12",
    "2027-1",
    "",
    None,
]
COUNTS = [
    "0",
    "7",
    "+7",
    " 12 ",
    "-3.7",
    "1.204",
    "2147483647",
    "2147483648",
    "1e3",
    "3,5",
    None,
]
AMOUNTS = [
    "0",
    "90,00",
    "100",
    "R$ -1.234,5",
    "12.34",
    "1 000,005",
    "-0,005",
    "(1,00)",
    " ",
    None,
]
RAW_AMOUNTS = [
    *AMOUNTS * 3,
    "9.999.999.999.999.999,99",
    "9999999999999999,995",
    "1" * 36,
]
ACCOUNT_DESCRIPTIONS = [
    "Prêmio de sinistros",
    "mensalidades",
    "Consultas",
    'Exame; "raio x"',
    "Renda fixa",
]
RAW_ACCOUNT_DESCRIPTIONS = [
    *ACCOUNT_DESCRIPTIONS * 2,
    "Pessoal",
    "Contraprestações",
    "Internações",
    "x" * 301,
    "",
    None,
]
ACCOUNT_CODES = [
    "3",
    "31",
    "311",
    "3119",
    "31190001",
    "32",
    "4",
    "4111",
    "41112",
    "5é",
    "5éa",
    "",
    None,
]

RAW_VALUES = {
    REGISTRY: {
        "registro_operadora": RAW_INSURER_KEYS,
        "nome_fantasia": [*NAMES, "n" * 201],
        "razao_social": [" Alfa S.A. ", "Beta Saúde", "  ", None],
        "modalidade": INSURER_TYPES,
        "uf": RAW_STATES,
        "cidade": ["Vila A", " Vila B", "é" * 120, None],
        "cnpj": ["00000000000001", None],
        "data_registro_ans": RAW_DATES,
    },
    CATALOGUE: {
        "registro_operadora": RAW_INSURER_KEYS,
        "cd_plano": RAW_PLAN_CODES,
        "nm_plano": ["Básico", "Básico", "Básico", "p" * 300, "p" * 301, None],
        "sgmt_assistencial": ["Hospitalar", None],
        "gr_contratacao": CONTRACT_TYPES,
        "abrangencia_cobertura": ["Nacional", None],
        "fator_moderador": ["Sem COPARTicipação", "S", None],
        "dt_registro_plano": RAW_DATES,
        "situacao_plano": ["Ativo", "Cancelado", None],
    },
    MEMBER_COUNTS: {
        "id_cmpt_movel": RAW_MONTHS,
        "cd_operadora": RAW_INSURER_KEYS,
        "cd_plano": RAW_PLAN_CODES,
        "sg_uf": RAW_STATES,
        "nm_municipio": ["Vila A", "São José", None],
        "de_faixa_etaria": ["0 a 18 anos", None],
        "tp_sexo": [*"FMFMFMFM", "F ", None],
        "de_contratacao_plano": CONTRACT_TYPES,
        "qt_beneficiario_ativo": COUNTS,
        "qt_beneficiario_aderido": ["0", "01", "-01", None],
        "qt_beneficiario_cancelado": ["0", "1.5"],
    },
    BALANCES: {
        "data": RAW_DATES,
        "reg_ans": RAW_INSURER_KEYS,
        "cd_conta_contabil": [*ACCOUNT_CODES, "9" * 31],
        "descricao": RAW_ACCOUNT_DESCRIPTIONS,
        "vl_saldo_inicial": RAW_AMOUNTS,
        "vl_saldo_final": RAW_AMOUNTS,
    },
}

# The focus insurer has the first surrogate key. The last fact key is an orphan with no insurer.
INSURER_IDS = [2**40 + 3 * n for n in range(len(INSURER_KEYS))]
FACT_INSURER_IDS = [*[INSURER_IDS[0]] * 15, *INSURER_IDS, 5]
JULY_DAYS = [date(2024, 7, day) for day in (1, 1, 15)]
DAYS = [date(2019, 5, 1), date(2023, 12, 1), *JULY_DAYS, date(2024, 9, 1)]
BALANCE_VALUES = [
    Decimal(v) for v in ("0", "0", "75", "90", "100", "100", "100", "-100", "0.01")
]

STORED_VALUES = {
    "stored_insurers": {
        "nome_fantasia": NAMES,
        "razao_social": ["Alfa S.A.", "Ômega \U0001f3e5 ", None],
        "modalidade": INSURER_TYPES,
        "uf": STATES,
        "situacao": ["Ativa", None],
        "data_registro": [date(2001, 2, 3), None],
    },
    "stored_plans": {
        "nome_plano": ["Básico", None],
        "segmentacao": ["Hospitalar", None],
        "tipo_contratacao": CONTRACT_TYPES,
        "abrangencia": ["Nacional", None],
        "cobertura_acidente": ["Sim", None],
        "coparticipacao": ["S", "N", None],
        "situacao_produto": ["Ativo", None],
    },
    "stored_members": {
        "sk_data": DAYS,
        "sk_operadora": FACT_INSURER_IDS,
        "sk_produto": [*range(1, 20), 999, None],
        "uf": STATES,
        "municipio": ["Vila A", "Vila A", "vila a", "", None],
        "faixa_etaria": ["0 a 18 anos", None],
        "sexo": ["F", "M", None],
        "tipo_contratacao": CONTRACT_TYPES,
        "qtd_beneficiarios": [0, 0, 1, 1, 2, -1, -2],
    },
    "stored_ledger": {
        "sk_data": DAYS,
        "sk_operadora": FACT_INSURER_IDS,
        "cd_conta_contabil": ACCOUNT_CODES,
        "descricao_conta": [
            description
            for description in RAW_ACCOUNT_DESCRIPTIONS
            if len(description or "") <= 300
        ],
        "grupo_conta": [
            *["RECEITA_EVENTOS", "DESPESA_ASSISTENCIAL"] * 2,
            "DESPESA_ADM",
            "x",
            None,
        ],
        "vl_saldo_inicial": [*BALANCE_VALUES, Decimal("9999999999999999.99")],
        "vl_saldo_final": BALANCE_VALUES,
        "trimestre_ref": [
            "3T2024",
            "3T2024",
            "4T2023",
            "3t2024",
            "1/2=é%",
            "",
            " ",
            "007",
            None,
        ],
    },
}


def write_edge_case_market(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    plan_keys = rng.sample(
        [(key, code) for key in INSURER_KEYS for code in PLAN_CODES], 60
    )
    keys_by_table = {
        "stored_insurers": [
            {"sk_operadora": n, "registro_ans": key}
            for n, key in zip(INSURER_IDS, INSURER_KEYS, strict=True)
        ],
        "stored_plans": [
            {"sk_produto": n, "registro_ans": key, "cd_produto": code}
            for n, (key, code) in enumerate(plan_keys, start=1)
        ],
        "stored_members": [{"sk_beneficiarios": 2 * n} for n in range(700)],
        "stored_ledger": [{"sk_financeiro": 2 * n} for n in range(400)],
    }
    tables = {
        name: [
            row | _generate_row(rng, STORED_VALUES[name]) | {"dt_carga": LOADED_AT}
            for row in rows
        ]
        for name, rows in keys_by_table.items()
    }
    for source, n_rows in {
        REGISTRY: 90,
        CATALOGUE: 250,
        MEMBER_COUNTS: 500,
        BALANCES: 400,
    }.items():
        row_numbers = rng.sample(range(10 * n_rows), n_rows)
        tables[source.raw_table] = [
            {"row_no": n} | _generate_row(rng, RAW_VALUES[source]) for n in row_numbers
        ]
    tables["source_lines"] = _generate_deliveries(rng)
    return _write_tables(folder, tables)


def write_empty_market(folder: Path) -> str:
    return _write_tables(folder, dict.fromkeys(SCHEMAS, []))


def _write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_row(rng: random.Random, values_by_column: dict[str, list]) -> dict:
    return {column: rng.choice(choices) for column, choices in values_by_column.items()}


def _generate_deliveries(rng: random.Random) -> list[dict]:
    """Generate two valid deliveries with two files per source, then one with invalid headers."""
    files = [
        (month, s, _generate_file(rng, s))
        for month in (8, 9)
        for s in SOURCES
        for _ in range(2)
    ]
    charset, lines = _generate_file(rng, BALANCES)
    invalid_headers = [
        None,
        b"",
        b'"data;reg_ans',
        b"data;reg_ans",
        b"DATA;" + lines[0][3:],
        b";x",
    ]
    files += [
        (10, BALANCES, (charset, [header, *lines[1:4]])) for header in invalid_headers
    ]
    files.append((10, BALANCES, (charset, lines[:1])))
    return [
        {
            "file_name": f"{file_index:02d}_{source.name}.csv",
            "source_name": source.name,
            "charset": charset,
            "delivered_at": datetime(2026, month, 1, 6, tzinfo=UTC),
            "line_no": 1 + 2 * line_index,
            "line_bytes": line,
        }
        for file_index, (month, source, (charset, lines)) in enumerate(files)
        for line_index, line in enumerate(lines)
        if line is not None
    ]


def _generate_file(rng: random.Random, source: Source) -> tuple[str, list[bytes]]:
    charset = rng.choice([UTF_8, LATIN_1])
    line_end = rng.choice([b"", b"\r"])
    columns = [c.name for c in source.columns if c.required or rng.random() < 0.6] + [
        "Obs/Nota"
    ]
    rng.shuffle(columns)

    def encode_line(values: list[str | None]) -> bytes:
        fields = [
            (
                '"' + (v or "").replace('"', '""') + '"'
                if ";" in (v or "") or rng.random() < 0.1
                else v
            )
            for v in values
        ]
        return ";".join(field or "" for field in fields).encode(charset, "replace")

    header = b"\xef\xbb\xbf" + encode_line(
        [c.upper().replace("_", rng.choice(" ./_")) for c in columns]
    )
    records = [
        encode_line(list(map(_generate_row(rng, RAW_VALUES[source]).get, columns)))
        for _ in range(40)
    ]
    valid = records[0]
    malformed = [
        b"",
        b" ",
        valid + b";",
        valid + b"\xff",
        b'"' + valid,
        b'"a"b;' + valid,
        valid + b'a"b',
    ]
    return charset, [line + line_end for line in (header, *records, valid, *malformed)]
