"""Edge-case tests for column functions."""

import random
import sys
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from starmart.functions import dates, measures, text
from starmart.functions.accounts import (
    ACCOUNT_RULES,
    PLURAL_KEYWORDS,
    account_group,
    extend_rules,
)
from starmart.functions.parsing import parse_count, parse_date, parse_money, parse_month
from starmart.functions.ratios import rounded_percent
from tests.support import create_df

JULY = date(2025, 7, 1)

CASES = {
    text.strip: {
        "\t a b\xa0\u3000": "a b",
        "é\n": "é",
        " \x85": "",
        "~a~": "~a~",
        "": "",
    },
    text.non_blank: {" 001 ": "001", "a": "a", "\xa0": None, "": None},
    text.insurer_key: {
        "1": "000001",
        " 84217\t": "084217",
        "1234567": "1234567",
        " ": None,
    },
    text.state_code: {" ceará": "CE", "s": "S", " ": ""},
    text.trade_name: {" NaN ": None, "nan": None, "Nanci": "Nanci", " ": ""},
    text.copay_flag: {
        "Coparticipação": "S",
        "Sem coparticipação": "S",
        "S": "N",
        None: "N",
    },
    text.contract_type: {
        "IND": "Individual",
        "COL_EMP": "Coletivo Empresarial",
        "ind": "ind",
    },
    parse_month: {
        "2025-07": JULY,
        " 2025-7\xa0": JULY,
        "2025-07\n": JULY,
        **dict.fromkeys(
            ["2025-13", "2025-0", "202507", "2025", "2025-07-15", "0000-01", ""]
        ),
    },
    parse_date: {
        "2025-07-01": JULY,
        "01/07/2025": JULY,
        "\t01/07/2025 ": JULY,
        "2025-07-01T00:00:00.000": JULY,
        " 2025-07-01 23:59:59-03:00 ": JULY,
        "29/02/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-30", "29/02/2025", "2025-7-1", "1/7/2025", "2025-07-01 x"]
        ),
        **dict.fromkeys(["01/07/2025 10:00", "2025-07", "0000-01-01", "٢٠٢٥-07-01"]),
    },
    parse_count: {
        "3.7": 3,
        "-3.7": -3,
        "1.204": 1,
        " +007\xa0": 7,
        "-2147483648": -(2**31),
        "2147483647.9": 2**31 - 1,
        **dict.fromkeys(["2147483648", "abc", "3,5", "1e3", ".5", "5.", ""]),
    },
    parse_money: {
        "3.094.590,67": Decimal("3094590.67"),
        "R$ 1.234,56": Decimal("1234.56"),
        "R$ -500,00": Decimal("-500"),
        "-R$\xa01 234,5": Decimal("-1234.50"),
        "1234.56": Decimal("123456"),
        "0": Decimal(0),
        "-0,005": Decimal("-0.01"),
        "0,004" + "9" * 60: Decimal(0),
        "9" * 35 + ",995": Decimal(10**35),
        **dict.fromkeys(
            ["(1,00)", "abc", "1e3", "1,2,3", ",5", "5,", "1" * 36 + ",00", ""]
        ),
    },
    account_group: {
        "prêmio de sinistros": "RECEITA_EVENTOS",
        "Consultas": "DESPESA_ASSISTENCIAL",
        "Renda fixa": "RECEITA_FINANCEIRA",
        "Pessoal": "DESPESA_ADM",
        **dict.fromkeys(
            ["Contraprestações", "Pre\u0302mio", "Renda  fixa", "", None], "OUTROS"
        ),
    },
}


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_strings_are_parsed_as_documented(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {None: None} | CASES[function]
    assert evaluate(spark, function, expected) == expected


def test_strip_handles_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace_chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    stripped = evaluate(
        spark, text.strip, [f"{c}a{c}b{c}{c}" for c in whitespace_chars]
    )
    assert sorted(stripped.values()) == sorted(f"a{c}b" for c in whitespace_chars)


def test_extend_rules_preserves_group_precedence(spark):
    rules = extend_rules(ACCOUNT_RULES, PLURAL_KEYWORDS | {"TRIBUTOS": ["imposto"]})
    expected = {
        "Internações e contraprestações": "RECEITA_EVENTOS",
        "Imposto sobre pessoal": "DESPESA_ADM",
        "Impostos": "TRIBUTOS",
    }
    assert (
        evaluate(spark, lambda value: account_group(value, rules), expected) == expected
    )


def test_quarter_tag(spark):
    expected = {date(2025, 9, 30): "3T2025", date(999, 1, 1): "1T0999", None: None}
    assert evaluate(spark, dates.quarter_tag, expected, "date") == expected


def test_rounded_percent_matches_exact_fractions(spark):
    rng = random.Random(1)
    pairs = [(1, 0), (0, 5), (1, 800), (-1, 800), (1, -800), (10**21, 1)]
    for _ in range(300):
        denominator = rng.randrange(1, 10 ** rng.randrange(1, 24)) * rng.choice([1, -1])
        midpoint = denominator * (2 * rng.randrange(20_000) + 1) // 20_000
        pairs += [(midpoint + offset, denominator) for offset in (-1, 0, 1)]
    decimal_pairs = [tuple(Decimal(f"{n}e-2") for n in pair) for pair in pairs]
    df = create_df(spark, decimal_pairs, "part decimal(28,2), whole decimal(28,2)")

    for numerator, denominator, actual in df.select(
        "*", rounded_percent(df.part, df.whole)
    ).collect():
        if denominator == 0:
            assert actual is None
            continue
        exact = 10_000 * Fraction(numerator) / Fraction(denominator)
        assert actual * 100 == int(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


@pytest.mark.parametrize(
    ("spent", "earned", "expected"),
    [
        ("750", "1000", (1, "OK", "#27AE60")),
        ("750.01", "1000", (1, "ATENÇÃO", "#F39C12")),
        ("900", "1000", (1, "ATENÇÃO", "#F39C12")),
        ("900.04", "1000", (0, "CRÍTICO", "#E74C3C")),
        ("9000000000000000000.01", "10000000000000000000", (0, "CRÍTICO", "#E74C3C")),
        ("-950", "-1000", (0, "CRÍTICO", "#E74C3C")),
        ("950", "-1000", (1, "OK", "#27AE60")),
        ("950", "0", (0, "OK", "#27AE60")),
    ],
)
def test_healthy_flag_and_status_use_unrounded_ratio(spark, spent, earned, expected):
    df = create_df(
        spark, [(Decimal(spent), Decimal(earned))], "a decimal(28,2), b decimal(28,2)"
    )
    status = measures.ratio_status(df.a, df.b)
    is_healthy = measures.healthy_flag(df.a, df.b)
    actual_df = df.select(is_healthy, status, measures.status_colour(status))
    assert tuple(actual_df.first()) == expected
