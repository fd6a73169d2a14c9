"""Unions of partial results, and cube aggregations over every combination of filters."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the rows' origin after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def cube_with_grouping_flags(
    df: DataFrame, flags: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate the measures for every subset of the columns in `flags`.

    `flags` maps each column to the name of a boolean column that is true when the row is grouped by
    it. This distinguishes nulls in the data from the nulls of rolled-up columns.
    """
    grouping_flags = [
        (grouping(column) == 0).alias(flag) for column, flag in flags.items()
    ]
    cube = df.cube(*flags).agg(*grouping_flags, *measures)
    return cube.select(
        *flags.values(), *(c for c in cube.columns if c not in flags.values())
    )
