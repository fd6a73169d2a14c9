"""Database-style constraint checks for any DataFrame.

Each check returns its results as a DataFrame. Use `require_no_violations` or `require_checks_pass`
to raise an error on failure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StringType

from starmart.errors import CheckFailedError
from starmart.schema import Field, TableSpec

PASS, WARN, FAIL = "pass", "warn", "fail"


def to_check_status(condition: Column) -> Column:
    """Map a condition to `pass` if true, `fail` if false and `warn` if null."""
    return when(condition, PASS).when(~condition, FAIL).otherwise(WARN).alias("status")


def evaluate(rows: DataFrame, table_name: str, checks: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass over a table, returning one row each."""
    summary_df = rows.agg(array(*checks).alias("findings"))
    return summary_df.select(lit(table_name).alias("table_name"), inline("findings"))


def repeated_keys(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their `row_count` and any extra aggregates."""
    counts_df = rows.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggs)
    return counts_df.filter(col("row_count") > 1)


def find_orphan_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return foreign keys missing from the parent, with their `row_count`. Null keys are ignored.

    Results are also grouped by the `by` columns. `weight` names a column holding the number of rows
    that each child row represents.
    """
    row_count = F.sum(weight) if weight else count("*")
    counts_df = (
        child_df.dropna(subset=list(keys))
        .groupBy(*by, *keys)
        .agg(row_count.alias("row_count"))
    )
    return counts_df.join(parent_df.select(*keys), list(keys), "left_anti")


def null_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the nulls in each required column that has no default."""
    input_cols = rows.columns
    checks = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
        )
        for field in spec.fields
        if field.required and field.default is None and field.name in input_cols
    ]
    return evaluate(rows, spec.name, checks).select(
        "*", to_check_status(col("null_count") == 0)
    )


def size_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the values that exceed each column's maximum string length or decimal precision."""
    input_cols = rows.columns
    bounded_fields = [
        field for field in spec.fields if field.size_limit and field.name in input_cols
    ]
    sizes_df = rows.select(
        [_measure_value_length(field).alias(field.name) for field in bounded_fields]
    )
    checks = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.size_limit).alias("size_limit"),
            F.max(field.name).alias("max_size"),
            count_if(col(field.name) > field.size_limit).alias("violations"),
        )
        for field in bounded_fields
    ]
    return evaluate(sizes_df, spec.name, checks).select(
        "*", to_check_status(col("violations") == 0)
    )


def require_no_violations(violations_df: DataFrame, check_name: str) -> None:
    """Raise `CheckFailedError` with details of the first violation, if there is one."""
    violation = violations_df.first()
    if violation is not None:
        details = {
            name: value
            for name, value in violation.asDict().items()
            if value is not None
        }
        raise CheckFailedError(f"{check_name} failed: {details}")


def require_checks_pass(report_df: DataFrame, check_name: str) -> None:
    """Raise `CheckFailedError` if any row of the report has the status `fail`."""
    require_no_violations(report_df.filter(col("status") == FAIL), check_name)


def _measure_value_length(field: Field) -> Column:
    """Return the number of code points in a string, or of integer digits in a decimal."""
    if isinstance(field.type, DecimalType):
        return length(floor(F.abs(field.name)).cast(StringType()))
    return length(field.name)
