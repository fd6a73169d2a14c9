"""Upsert helpers: update matched rows and generate surrogate keys for new ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

# Optional batch column that lists, for each row, the columns missing from its source file.
ABSENT_COLUMNS_COL = "absent_columns"

_KEY_BUCKETS = 4096


def update_matched_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return all target rows, updating `columns` of matched rows from the batch, nulls included.

    A column that a batch row lists in `absent_columns` keeps its existing value.
    """
    if not columns:
        return target_df
    absent_cols = (
        col(ABSENT_COLUMNS_COL)
        if ABSENT_COLUMNS_COL in batch_df.columns
        else array().cast("array<string>")
    )
    updates = batch_df.select(
        *keys, struct(*columns).alias("_new"), absent_cols.alias(ABSENT_COLUMNS_COL)
    )
    # `absent_columns` is null for unmatched rows, so they keep all their existing values.
    values = {
        name: when(
            ~array_contains(ABSENT_COLUMNS_COL, name), col("_new")[name]
        ).otherwise(col(name))
        for name in columns
    }
    return (
        target_df.join(updates, list(keys), "left")
        .withColumns(values)
        .select(target_df.columns)
    )


def set_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that match `condition`, evaluating all `values` against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def generate_dimension_key(
    natural_key: Sequence[str], max_existing_key: Column
) -> Column:
    """Generate a unique, nearly dense surrogate key above `max_existing_key` for each new row.

    Rows are hashed into buckets and numbered within each, and the sequences are interleaved. No
    single task processes all rows, and the keys depend only on the data, not on its partitioning.
    """
    bucket = pmod(xxhash64(*natural_key), _KEY_BUCKETS)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("long")
    )
    return max_existing_key + (row_number - 1) * _KEY_BUCKETS + bucket + 1


def generate_fact_key(max_existing_key: Column) -> Column:
    """Generate a unique key above `max_existing_key` for each new fact row, without a shuffle.

    Use it in the write stage. If a shuffle follows, a retried task could assign keys in a different
    order from the output that downstream tasks have already read. Each task reserves 2^33 keys,
    so a table's key space allows for about a billion write tasks.
    """
    return max_existing_key + monotonically_increasing_id() + 1
