"""Row validation: invalid rows are flagged with a reject reason instead of silently dropped.

A validated DataFrame has a `reason` column, null for valid rows, and may include the raw source
row in `record`. A single pass can then feed the target table, its quarantine and the metrics.
"""

import uuid
from collections.abc import Collection
from enum import StrEnum, auto
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DecimalType, StringType

from starmart.config import DEFAULT_CALENDAR, DateRange
from starmart.schema import CALENDAR, Field, TableSpec
from starmart.tuning import isolate_codegen, filter_without_pushdown

REASON_COL = "reason"
RECORD_COL = "record"


class RejectReason(StrEnum):
    """Why a source row is rejected. Column-level failures are reported as `<reason>: <column>`."""

    BLANK_KEY = auto()
    UNREADABLE_PERIOD = auto()
    UNKNOWN_INSURER = auto()
    MISSING_VALUE = auto()
    OVERSIZED = auto()
    OUTSIDE_CALENDAR = auto()


def flag_rejected_rows(df: DataFrame, reason: Column) -> DataFrame:
    """Flag the rows for which `reason` is not null. An existing reason takes precedence."""
    return df.withColumn(
        REASON_COL, coalesce(REASON_COL, reason) if REASON_COL in df.columns else reason
    )


def get_reject_reason(
    spec: TableSpec, columns: Collection[str], calendar: DateRange = DEFAULT_CALENDAR
) -> Column:
    """Return the reason for the first failed check on `columns`, or null if all checks pass."""
    checks = [
        check
        for field in spec.fields
        if field.name in columns
        for check in _build_field_checks(
            field, calendar if spec.parents.get(field.name) is CALENDAR else None
        )
    ]
    return coalesce(*checks, lit(None).cast(StringType()))


def flag_invalid_rows(
    df: DataFrame, spec: TableSpec, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Flag the rows that violate the table's column constraints."""
    return flag_rejected_rows(
        df, isolate_codegen(get_reject_reason(spec, df.columns, calendar))
    )


def finalize_validation(
    df: DataFrame, spec: TableSpec, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Apply `flag_invalid_rows` as the final check, keeping `record` as JSON for flagged rows only.

    Call this before shuffling or caching, or every row carries its raw text. Already finalized
    input is returned unchanged. If there is no `record` column, the row itself is serialized.
    """
    dtypes = dict(df.dtypes)
    if dtypes.get(RECORD_COL) == "string":
        return df
    record = (
        col(RECORD_COL)
        if RECORD_COL in dtypes
        else struct([c for c in dtypes if c != REASON_COL])
    )
    record_json = when(col(REASON_COL).isNotNull(), to_json(record))
    return flag_invalid_rows(df, spec, calendar).withColumn(RECORD_COL, record_json)


@cache
def reason_counts() -> tuple[Column, ...]:
    """Return one count aggregate per reject reason, aliased to that reason."""
    reason = col(REASON_COL)
    return tuple(
        count_if(reason.startswith(kind.value)).alias(kind.value)
        for kind in RejectReason
    )


def filter_valid_with_metrics(
    df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return the unflagged rows, counting rejected rows by reason in the same pass.

    The counts are reported to `observation` if given, otherwise to the session's query listeners.
    """
    observed_df = df.observe(
        observation or f"dropped_rows_{uuid.uuid4().hex}", *reason_counts()
    )
    return observed_df.filter(col(REASON_COL).isNull()).drop(REASON_COL, RECORD_COL)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the unflagged rows. Use `filter_valid_with_metrics` to also count rejected rows."""
    return filter_without_pushdown(df, col(REASON_COL).isNull()).drop(
        REASON_COL, RECORD_COL
    )


def filter_loadable_rows(
    df: DataFrame, spec: TableSpec, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the rows a load would accept: unflagged and within the table's column constraints."""
    return filter_valid_rows(flag_invalid_rows(df, spec, calendar))


@cache
def _build_field_checks(field: Field, days: DateRange | None) -> tuple[Column, ...]:
    """Build one expression per field constraint: the reject reason if violated, otherwise null."""
    value = col(field.name)
    violations = {}
    if field.required:
        violations[RejectReason.MISSING_VALUE] = value.isNull()
    if field.width:
        # Byte length is cheap to check and almost always short-circuits the character count.
        may_exceed_width = octet_length(value) > field.width
        violations[RejectReason.OVERSIZED] = may_exceed_width & (
            length(value) > field.width
        )
    if isinstance(field.type, DecimalType):
        violations[RejectReason.OVERSIZED] = (
            value.isNotNull() & value.try_cast(field.type).isNull()
        )
    if days:
        violations[RejectReason.OUTSIDE_CALENDAR] = ~value.between(days.start, days.end)
    return tuple(
        when(condition, f"{reason}: {field.name}")
        for reason, condition in violations.items()
    )
