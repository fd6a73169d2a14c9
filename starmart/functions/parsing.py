"""Parse the regulator's raw strings into typed values. Invalid input returns null.

Values are validated with a regex before casting because Spark's casts are too permissive:
they accept a bare year as a date, or an exponent in an amount.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, when
from pyspark.sql.types import DecimalType

from starmart.functions.text import WHITE_SPACE, first_match

# Wider than the stored type, so that an oversized amount is reported rather than lost.
PARSED_MONEY = DecimalType(38, 2)

_YEAR = r"(?!0000)\d{4}"
ISO_DAY = rf"{_YEAR}-\d\d-\d\d"

_MONTH = rf"{_YEAR}-\d\d?"
_TIME = r"[T ]\d\d?:\d\d.*"
_DAY_FIRST = rf"(\d\d)/(\d\d)/({_YEAR})"
_WHOLE_NUMBER, _FRACTION = r"[+-]?\d+", r"\.\d+"

_MONEY = r"^[+-]?\d{1,35}(?:,\d+)?\z"
_MONEY_FORMATTING = rf"[.{WHITE_SPACE}]|R\$"
_MONEY_FAST_PATH = r"^-?\d[\d.]{0,34},\d\d\z"


def parse_month(text: Column) -> Column:
    """Parse a month such as `2026-01` or `2026-1` to the first day of that month."""
    return _extract_with_fast_path(text, _MONTH).try_cast("date")


def parse_date(text: Column) -> Column:
    """Parse a valid `dd/MM/yyyy` or `yyyy-MM-dd` date, ignoring a time suffix on the latter."""
    iso_date = regexp_replace(_extract(text, _DAY_FIRST), _DAY_FIRST, "$3-$2-$1")
    return coalesce(
        _extract_with_fast_path(text, ISO_DAY, ignored=_TIME), iso_date
    ).try_cast("date")


def parse_count(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fractional part, so `-3.7` becomes -3."""
    return _extract_with_fast_path(text, _WHOLE_NUMBER, ignored=_FRACTION).try_cast(
        "int"
    )


def parse_money(text: Column) -> Column:
    """Parse a Brazilian amount such as `R$ -1.234,5`, rounding half away from zero to the cent.

    A dot is always a thousands separator, so `12.34` becomes 1234.00.
    """
    amount = when(text.rlike(_MONEY_FAST_PATH), replace(text, lit("."))).otherwise(
        first_match(regexp_replace(text, _MONEY_FORMATTING, ""), _MONEY)
    )
    return replace(amount, lit(","), lit(".")).try_cast(PARSED_MONEY)


def _extract_with_fast_path(text: Column, pattern: str, ignored: str = "") -> Column:
    """Apply `_extract`, with a fast path for the common case of an exact match."""
    return when(text.rlike(rf"^{pattern}\z"), text).otherwise(
        _extract(text, pattern, ignored)
    )


def _extract(text: Column, pattern: str, ignored: str = "") -> Column:
    """Extract a full match of `pattern`, allowing outer whitespace and an `ignored` suffix."""
    return first_match(
        text, rf"^{WHITE_SPACE}*+({pattern})(?:{ignored})?+{WHITE_SPACE}*+\z", 1
    )
