"""Many-to-one joins for fact tables with skewed join keys.

Dimensions grow with the data, so none is given a broadcast hint. A dimension within
`spark.sql.autoBroadcastJoinThreshold` uses a plain join, and Spark broadcasts it. A larger one
requires a shuffle, in which case the facts are pre-aggregated or their keys are salted.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from starmart.session import materialize
from starmart.tuning import is_broadcastable

# Partition ID assigned by `join_dimensions_by_period`. Rows that have it are already clustered.
CLUSTER_ID_COL = "gathered_in"

_SALT_COL = "_salt"
# A key with more than _ROWS_PER_SALT rows is hot. Only the top _MAX_HOT_KEYS are salted.
_ROWS_PER_SALT = 1_000_000
_MAX_HOT_KEYS = 100_000
_ROWS_PER_TASK = 2 * _ROWS_PER_SALT


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salts: int = 8,
) -> DataFrame:
    """Join every fact row to its dimension row; `how` is `left`, `inner` or `left_semi`.

    A dimension too large to broadcast is replicated `salts` times, and fact partitions are assigned
    to the replicas round-robin. This mitigates skew even in streaming queries, which have no
    adaptive execution; in batch jobs Spark further splits any oversized partitions. The salt comes
    from the partition ID because that separates identical rows and is stable across task retries.
    """
    if is_broadcastable(dimension):
        return facts.join(dimension, list(keys), how)
    replicated_dim = dimension.withColumn(
        _SALT_COL, explode(sequence(lit(0), lit(salts - 1)))
    )
    salted_facts = facts.withColumn(_SALT_COL, pmod(spark_partition_id(), salts))
    return salted_facts.join(replicated_dim, [*keys, _SALT_COL], how).drop(_SALT_COL)


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[tuple[str, ...], DataFrame],
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Left-join facts to each dimension on its join keys, shuffling the fact rows at most once.

    Unless every dimension can be broadcast, the facts' distinct key combinations are counted and
    joined to the dimensions first, which costs a second scan of the key columns. The facts then
    join that result, and only hot combinations are salted, each in proportion to its row count.
    """
    if all(map(is_broadcastable, dimensions.values())):
        return _apply_dimension_joins(facts, dimensions)
    join_keys = _get_join_keys(dimensions)
    # Joining on a struct is null-safe: it matches even when one of its fields is null.
    composite_key = struct(join_keys).alias("_keys")
    salt_counts = facts.groupBy(join_keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    salted_facts = _salt_hot_keys(facts, salt_counts, join_keys)
    salts = explode(sequence(lit(0), col("_salts") - 1)).alias(_SALT_COL)
    replicated_lookup = (
        _apply_dimension_joins(salt_counts, dimensions)
        .select("*", composite_key, salts)
        .drop(*join_keys, "_salts")
    )
    return salted_facts.join(replicated_lookup, ["_keys", _SALT_COL], "left").drop(
        "_keys", _SALT_COL
    )


def join_dimensions_by_period(
    facts: DataFrame,
    dimensions: Mapping[tuple[str, ...], DataFrame],
    period: Column,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Like `join_dimensions`, for rows written by `period`, which must have low cardinality.

    If the join needs a shuffle, that shuffle also clusters the rows by period, and the result
    includes `CLUSTER_ID_COL`. Each period gets partitions in proportion to its row count, and each
    partition receives only the keys its period uses. Periods and keys are counted eagerly, in two
    scans.
    """
    if all(map(is_broadcastable, dimensions.values())):
        return _apply_dimension_joins(facts, dimensions)
    join_keys = _get_join_keys(dimensions)
    period_hash = xxhash64(period)
    period_sizes = dict(sorted(facts.groupBy(period_hash).count().collect()))
    if not period_sizes:
        return _apply_dimension_joins(facts, dimensions)
    partition_counts = [
        math.ceil(row_count / rows_per_task) for row_count in period_sizes.values()
    ]
    *offsets, total_partitions = accumulate(partition_counts, initial=0)
    period_index = col("_period")
    composite_key = struct(join_keys)
    offset = lit(offsets)[period_index]
    partition_count = lit(partition_counts)[period_index]
    partition_id = (
        offset
        + pmod(xxhash64(*join_keys) % partition_count + col(_SALT_COL), partition_count)
    ).cast("int")

    position = array_position(lit(list(period_sizes)), period_hash)
    indexed_facts = facts.withColumn("_period", position.cast("int") - 1)
    # One bit per period. Beyond 64 periods bits are reused, so partitions get some unneeded keys.
    period_bit = call_function("shiftleft", lit(1).cast("long"), period_index % 64)
    key_stats = indexed_facts.groupBy(join_keys).agg(
        ceil(2 * count("*") / rows_per_task).alias("_salts"),
        bit_or(period_bit).alias("_periods"),
    )
    key_stats = materialize(key_stats, "batch-keys")
    period_indices = sequence(lit(0), lit(len(partition_counts) - 1))
    key_periods = F.filter(period_indices, lambda i: bit_get("_periods", i % 64) == 1)
    replicated_lookup = (
        _apply_dimension_joins(key_stats, dimensions)
        .withColumn("_period", explode(key_periods))
        .withColumn(
            _SALT_COL, explode(sequence(lit(0), least("_salts", partition_count) - 1))
        )
        .withColumns({"_task": partition_id, "_keys": composite_key})
        .drop(*join_keys, "_salts", "_periods", "_period", _SALT_COL)
        .repartitionById(total_partitions, "_task")
    )
    clustered_facts = (
        _salt_hot_keys(indexed_facts, key_stats, join_keys)
        .select(*facts.columns, partition_id.alias(CLUSTER_ID_COL))
        .repartitionById(total_partitions, CLUSTER_ID_COL)
    )
    join_condition = (col(CLUSTER_ID_COL) == col("_task")) & (
        composite_key == col("_keys")
    )
    return clustered_facts.join(
        replicated_lookup.hint("shuffle_hash"), join_condition, "left"
    ).drop("_task", "_keys")


def join_for_sum(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    group_cols: Sequence[Column | str],
    amount_col: str,
) -> DataFrame:
    """Inner-join facts to a dimension ahead of a downstream sum of `amount_col`.

    Keeps `key`, `group_cols` and `amount_col`. If the join needs a shuffle, the facts are
    pre-aggregated by `key` and `group_cols`, so a hot key sends one row per group to the join.
    """
    if is_broadcastable(dimension):
        return facts.select(key, *group_cols, amount_col).join(dimension, key)
    return (
        facts.groupBy(key, *group_cols)
        .agg(F.sum(amount_col).alias(amount_col))
        .join(dimension, key)
    )


def _get_join_keys(dimensions: Mapping[tuple[str, ...], DataFrame]) -> list[str]:
    return list(dict.fromkeys(name for keys in dimensions for name in keys))


def _apply_dimension_joins(
    df: DataFrame, dimensions: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    for keys, dimension in dimensions.items():
        df = df.join(dimension, list(keys), "left")
    return df


def _salt_hot_keys(
    facts: DataFrame, salt_counts: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add the composite key as `_keys`, and a salt column that is 0 unless the key is hot."""
    composite_key = struct(join_keys).alias("_keys")
    hot_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"), *join_keys)
        .limit(_MAX_HOT_KEYS)
    )
    joined_df = facts.select("*", composite_key).join(
        broadcast(hot_keys.select(composite_key, "_salts")), "_keys", "left"
    )
    salt = zeroifnull(spark_partition_id() % col("_salts"))
    return joined_df.withColumn(_SALT_COL, salt).drop("_salts")
