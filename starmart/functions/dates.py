"""Calendar attribute expressions, with Portuguese labels for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    dayofweek,
    element_at,
    lit,
    lpad,
    quarter,
)

# Months start at January and weekdays at Sunday. Names are stored without accents.
MONTH_NAMES = [
    "Janeiro",
    "Fevereiro",
    "Marco",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]
WEEKDAY_NAMES = [
    "Domingo",
    "Segunda-feira",
    "Terca-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sabado",
]

_SUNDAY, _SATURDAY = 1, 7


def month_name(month: Column) -> Column:
    """Return the month name for a 1-based month number."""
    return element_at(lit(MONTH_NAMES), month)


def weekday_name(day: Column) -> Column:
    """Return the weekday name, such as `Segunda-feira`."""
    return element_at(lit(WEEKDAY_NAMES), dayofweek(day))


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return dayofweek(day).isin(_SUNDAY, _SATURDAY)


def semester(day: Column) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return ceil(quarter(day) / 2)


def quarter_tag(day: Column) -> Column:
    """Return the quarter label in the regulator's format, such as `3T2025`."""
    year = lpad(F.year(day).cast("string"), 4, "0")
    return concat(quarter(day).cast("string"), lit("T"), year)


def month_index(day: Column) -> Column:
    """Return a sequential month index, where consecutive months differ by 1."""
    return F.year(day) * 12 + F.month(day)


def quarter_index(day: Column) -> Column:
    """Return a sequential quarter index, where consecutive quarters differ by 1."""
    return F.year(day) * 4 + quarter(day)


def fact_year() -> Column:
    """Derive the year (`ano`) from the fact's date key, avoiding a calendar dimension join."""
    return F.year("sk_data").alias("ano")


def fact_quarter() -> Column:
    """Derive the quarter (`trimestre`) from the fact's date key, ignoring its quarter label."""
    return quarter("sk_data").alias("trimestre")


def fact_month() -> Column:
    """Derive the month (`mes`, 1 to 12) from the fact's date key."""
    return F.month("sk_data").alias("mes")
