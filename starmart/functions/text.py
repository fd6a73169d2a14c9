"""String cleaning for keys, codes and names. Nulls are preserved unless otherwise noted."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    substring,
    upper,
    when,
)

# Matches any Unicode whitespace. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"
_CONTENT = rf"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?"

INSURER_KEY_WIDTH = 6

# Maps contract type abbreviations in the plan catalogue to their full names.
CONTRACT_TYPES = {"IND": "Individual", "COL_EMP": "Coletivo Empresarial"}


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first match. Unlike `regexp_extract`, return null on no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return when(_is_trimmed(text), text).otherwise(regexp_extract(text, _CONTENT, 0))


def non_blank(text: Column) -> Column:
    """Return the trimmed string, or null if it is blank."""
    return when(_is_trimmed(text), text).otherwise(first_match(text, _CONTENT))


def insurer_key(text: Column) -> Column:
    """Left-pad the key to restore leading zeros dropped by spreadsheets.

    Longer keys are not truncated, and blank keys become null.
    """
    key = non_blank(text)
    return lpad(key, greatest(length(key), lit(INSURER_KEY_WIDTH)), "0")


def state_code(text: Column) -> Column:
    """Return the first two characters in uppercase, so `ceará` becomes `CE`."""
    return substring(upper(strip(text)), 1, 2)


def is_missing_marker(name: Column) -> Column:
    """Return whether a name is the `nan` placeholder that export tools write for missing values."""
    return upper(name) == "NAN"


def trade_name(text: Column) -> Column:
    """Return the trimmed name, or null if it is a missing-value placeholder."""
    name = strip(text)
    return when(~is_missing_marker(name), name)


def copay_flag(text: Column) -> Column:
    """Return `S` if the text mentions co-payment, even if negated, else `N` (also for null)."""
    return when(lower(text).contains("copart"), "S").otherwise("N")


def contract_type(text: Column) -> Column:
    """Expand contract type abbreviations, leaving other values unchanged."""
    expansions = [
        when(text == abbreviation, full_name)
        for abbreviation, full_name in CONTRACT_TYPES.items()
    ]
    return coalesce(*expansions, text)


def _is_trimmed(text: Column) -> Column:
    """Return whether both ends are visible ASCII, a common case that lets callers skip the regex."""
    last_char = text.substr(-1, 1)
    return (text >= "!") & (text <= "~") & (last_char >= "!") & (last_char <= "~")
