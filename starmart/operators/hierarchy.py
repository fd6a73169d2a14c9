"""Operators for prefix-encoded hierarchies, where an ancestor's code prefixes its descendants'.

Each node is matched against the prefixes of its own code. The work is therefore linear in the
number of nodes, needs no iteration over levels, and never collects a whole tree in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    length,
    lit,
    sequence,
    substring,
    when,
)

from starmart.operators.joins import join_dimension
from starmart.operators.reshape import union_by_name

_PREFIX, _CUT = "_prefix", "_prefix_length"


def aggregate_nodes(
    df: DataFrame,
    tree_keys: Sequence[str],
    code_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum each of the `amounts` per tree and code, and add an `is_leaf` flag.

    A node is a leaf unless its code is a prefix of a longer code in the same tree. Null codes are
    outside the hierarchy and count as leaves. Each row is exploded to its code's prefixes, but
    partial aggregation combines those rows before the shuffle, so leaf detection costs little more
    than the sums alone.
    """
    is_full_code = col(_PREFIX).eqNullSafe(col(code_col))
    sums = [
        F.sum(when(is_full_code, amount)).alias(name)
        for name, amount in amounts.items()
    ]
    return (
        _explode_prefixes(df, code_col, shortest=0, longest=length(code_col))
        .groupBy(*tree_keys, _PREFIX)
        .agg(
            *sums,
            bool_and(is_full_code).alias("is_leaf"),
            bool_or(is_full_code).alias("_is_node")
        )
        .filter("_is_node")
        .select(*tree_keys, col(_PREFIX).alias(code_col), *amounts, "is_leaf")
    )


def roll_up(
    nodes_df: DataFrame, tree_keys: Sequence[str], code_col: str, amount_col: str
) -> DataFrame:
    """Add `parent_code`, `root_code`, `depth` and `leaf_total` to nodes from `aggregate_nodes`.

    Codes must not be null or empty, and levels may be skipped. `leaf_total` is the sum over a
    node's descendant leaves, or the node's own amount if it is a leaf. `nodes_df` is read several
    times, so materialize it first.
    """
    prefixes_df = _explode_prefixes(
        nodes_df.filter(length(code_col) > 1), code_col, 1, length(code_col) - 1
    )
    internal_nodes_df = nodes_df.filter(~col("is_leaf")).select(
        *tree_keys, col(code_col).alias(_PREFIX)
    )
    # Internal nodes may be half of all nodes, too many to replicate across more than two salts.
    ancestors_df = join_dimension(
        prefixes_df, internal_nodes_df, [*tree_keys, _PREFIX], "left_semi", salts=2
    )
    leaf_amounts_df = prefixes_df.filter("is_leaf").select(
        *tree_keys, col(_PREFIX).alias(code_col), col(amount_col).alias("_leaf_amount")
    )
    leaf_total = coalesce(F.sum("_leaf_amount"), F.max(amount_col))
    return (
        union_by_name(
            [nodes_df, ancestors_df.select(*tree_keys, code_col, _CUT), leaf_amounts_df]
        )
        .groupBy(*tree_keys, code_col)
        .agg(
            substring(code_col, 1, F.max(_CUT)).alias("parent_code"),
            coalesce(substring(code_col, 1, F.min(_CUT)), code_col).alias("root_code"),
            count(_CUT).cast("int").alias("depth"),
            F.max("is_leaf").alias("is_leaf"),
            F.max(amount_col).alias(amount_col),
            leaf_total.cast(nodes_df.schema[amount_col].dataType).alias("leaf_total"),
        )
        .filter(col("is_leaf").isNotNull())
    )


def _explode_prefixes(
    df: DataFrame, code_col: str, shortest: int, longest: Column
) -> DataFrame:
    """Explode each row into one row per code prefix. A null code yields a single null prefix."""
    prefix_length = explode_outer(sequence(lit(shortest), longest))
    return df.withColumn(_CUT, prefix_length).withColumn(
        _PREFIX, substring(code_col, 1, col(_CUT))
    )
