"""Generated text and generated load histories, against plain Python models of the rules."""

import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmart.functions.parsing import parse_count, parse_date, parse_money, parse_month
from starmart.functions.text import insurer_key, state_code
from starmart.schema import LEDGER
from starmart.warehouse import loads
from starmart.warehouse.maintenance import compact
from starmart.warehouse.store import Warehouse
from tests.support import LOADED_AT, create_df, collect_sorted_tuples

DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


def date_or_none(year, month, day):
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def read_month(text):
    found = re.fullmatch(r"(\d{4})-(\d\d?)", text.strip())
    return found and date_or_none(*found.groups(), 1)


def read_date(text):
    if found := re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", text.strip()):
        return date_or_none(*reversed(found.groups()))
    found = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)(?:[T ]\d\d:\d\d)?", text.strip())
    return found and date_or_none(*found.groups())


def read_count(text):
    found = re.fullmatch(r"([+-]?\d+)(?:\.\d+)?", text.strip())
    return int(found[1]) if found and -(2**31) <= int(found[1]) < 2**31 else None


def read_money(text):
    bare = "".join(text.replace("R$", "").replace(".", "").split())
    found = re.fullmatch(r"([+-]?)(\d{1,35})(?:,(\d+))?", bare)
    if not found:
        return None
    tenths_of_cents = int(found[2] + f"{found[3] or ''}000"[:3])
    return Decimal(f"{found[1]}{(tenths_of_cents + 5) // 10}e-2")


def build_text_strategy(*slots):
    """Texts made of one choice from each slot, between margins."""
    margin = ["", "", " ", "\t", "\xa0", "\u3000 "]
    return st.tuples(*map(st.sampled_from, (margin, *slots, margin))).map("".join)


YEARS = ["2024", "2025", "0000", "0001", "24", "20245"]
MONTHS = ["02", "12", "2", "00", "13", ""]
DAYS = ["01", "29", "31", "1", "00"]
SIGNS = ["", "", "-", "+", "- ", "("]
INTEGER_PARTS = [
    "0",
    "007",
    "1.234",
    "2147483647",
    "2147483648",
    "9" * 16,
    "9" * 35,
    "9" * 36,
    "1e3",
    "",
]
FRACTIONAL_PARTS = ["", "", ".5", ".", ",5", ",56", ",995", ",0049", ",", ",5,6"]
CODES = build_text_strategy(
    ["", "1", "ce", "~", "!", "é", "084217"], ["", " ", "0", "ará", "~"]
)

REFERENCE_PARSERS = {
    parse_month: (
        read_month,
        build_text_strategy(YEARS, ["-", "-", "/", ""], MONTHS, ["", "", "-01"]),
    ),
    parse_date: (
        read_date,
        build_text_strategy(
            YEARS, "-", MONTHS, "-", DAYS, ["", "T08:30", " 08:30", " x"]
        )
        | build_text_strategy(DAYS, "/", MONTHS, "/", YEARS),
    ),
    parse_count: (
        read_count,
        build_text_strategy(SIGNS, INTEGER_PARTS, FRACTIONAL_PARTS),
    ),
    parse_money: (
        read_money,
        build_text_strategy(["", "", "R$ "], SIGNS, INTEGER_PARTS, FRACTIONAL_PARTS),
    ),
    insurer_key: (
        lambda text: text.strip().rjust(6, "0") if text.strip() else None,
        CODES,
    ),
    state_code: (lambda text: text.strip().upper()[:2], CODES),
}


@pytest.mark.parametrize(
    "function", REFERENCE_PARSERS, ids=lambda function: function.__name__
)
def test_text_is_read_like_the_model(spark, function):
    model, strategy = REFERENCE_PARSERS[function]
    texts = set()

    # A Spark job per example would be slow, so the examples are gathered first.
    @settings(DETERMINISTIC_SETTINGS, max_examples=1_000)
    @given(strategy)
    def gather(text):
        texts.add(text)

    gather()
    rows = create_df(spark, [(text,) for text in texts], "text string")
    found = dict(rows.select("text", function(col("text"))).collect())
    assert found == {text: model(text) for text in texts}
    assert any(found.values())


PERIOD_VALUES = st.sampled_from(["1T2026", "2T2026", "a/b=%", None, "too long"])
LOAD_FUNCTIONS = st.sampled_from([loads.append, loads.replace_periods])
LOAD_STEPS = st.tuples(LOAD_FUNCTIONS, st.lists(PERIOD_VALUES, max_size=4))


@settings(DETERMINISTIC_SETTINGS, max_examples=5)
@given(st.lists(LOAD_STEPS, min_size=4, max_size=5))
def test_any_history_of_loads_leaves_the_rows_of_the_model(
    spark, tmp_path_factory, history
):
    table = (
        Warehouse(spark, str(tmp_path_factory.mktemp("history"))).table(LEDGER).create()
    )
    schema = "sk_operadora long, trimestre_ref string, sk_data date"
    expected, turned_away = [], 0
    for number, (load, tags) in enumerate(history):
        batch = [(number, tag, date(2026, 1, 1)) for tag in tags]
        load(table, create_df(spark, batch, schema), loads.Load(LOADED_AT))
        if load is loads.replace_periods:
            expected = [row for row in expected if row[1] not in tags]
        expected += [row for row in batch if row[1] != "too long"]
        turned_away += tags.count("too long")
    compact(table)

    stored = table.read()
    found = collect_sorted_tuples(stored, "sk_operadora", "trimestre_ref", "sk_data")
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert len(set(collect_sorted_tuples(stored, "sk_financeiro"))) == len(expected)
    assert table.quarantined().count() == turned_away
