"""Connected components from an edge list or from pairwise comparisons within candidate groups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.session import materialize

# Compares one block member with others, all given by index, and returns a mask of the matches.
PairTest = Callable[[int, np.ndarray], np.ndarray]
# Returns the edges of large groups, given their members by block and the spanning forests so far.
GroupResolver = Callable[[DataFrame, DataFrame], DataFrame]

# Average number of members of a large group that are replicated to all of its blocks.
_NUM_PIVOTS = 16
# Up to this many batches of unconnected members, comparing them with the whole group is cheapest.
_FEW_BATCHES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`node`, `parent`) with its minimum reachable ID as `component`.

    Each iteration repoints every node from its smallest neighbour to that neighbour's smallest, and
    connects its other neighbours there too (pointer jumping). Paths halve until only stars remain.
    Both sides of each join are materialized so that Spark can split a hot node's skewed partition.
    """
    is_inner = ((count("parent") > 0) & (count("*") > 1)).alias("is_inner")
    while True:
        edges = materialize(_orient_edges(edges), "links")
        endpoints = edges.union(edges.select("parent", lit(None))).groupBy("node")
        nodes = materialize(
            endpoints.agg(F.min("parent").alias("lowest"), is_inner), "lowest"
        )
        if nodes.filter("is_inner").isEmpty():
            return nodes.select("node", coalesce("lowest", "node").alias("component"))
        min_parents = nodes.select("node", "lowest")
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "beyond"), "parent"
        )
        is_min_parent = col("parent") == col("lowest")
        edges = joined.select(
            when(is_min_parent, col("node")).otherwise(col("lowest")).alias("node"),
            coalesce("beyond", "parent").alias("parent"),
        )


def link_within_groups(
    members: DataFrame,
    build_pair_test: Callable[[pa.Table], PairTest],
    block_weight: int,
    resolve_groups: GroupResolver | None = None,
    lead_order_col: str = "weight",
) -> DataFrame:
    """Return edges (`node`, `parent`) with the same connectivity as testing all pairs per group.

    `members` has `group`, `node`, `weight` and any columns that `build_pair_test` reads from a
    block. Each task processes a total weight of about `block_weight`, or twice that.

    Larger groups are hash-partitioned into blocks that share a few pivots: a random sample plus the
    member with the lowest `lead_order_col`. Among near duplicates, almost all members connect to
    the same pivot and need no more comparisons. Only the unconnected members are then compared with
    all other blocks. That cost scales with their count times the group size, so groups with many
    of them are delegated to `resolve_groups`, if provided.
    """
    members = materialize(
        members.withColumn("weight", col("weight").cast("long")), "members"
    )
    lead_node = F.min(struct(lead_order_col, "node"))["node"].alias("lead")
    group_stats = _count_blocks(members, block_weight, lead_node)
    large_groups = materialize(group_stats.filter("blocks > 1"), "large-groups")
    with_stats = members.join(large_groups, "group", "left").fillna(
        {"blocks": 1, "size": 1}
    )
    is_pivot = _is_pivot("node")
    block_id = _block_id("blocks")
    target_blocks = when(is_pivot, _all_block_ids("blocks")).otherwise(array(block_id))
    block_members = with_stats.withColumns({"pivot": is_pivot, "probe": lit(True)})
    block_members = block_members.withColumn("block", explode(target_blocks))
    trees = materialize(
        _build_block_forests(block_members, ["block"], build_pair_test), "forests"
    )
    edges = trees.select("node", "parent")
    if large_groups.isEmpty():
        return edges

    unconnected = materialize(
        _find_unconnected_members(trees.join(large_groups, "group")), "strays"
    )
    if unconnected.isEmpty():
        return edges
    batches = _count_blocks(unconnected, block_weight).select(
        "group", col("blocks").alias("batches")
    )
    batches = materialize(batches, "stray-batches")
    has_many_batches = col("batches") > _FEW_BATCHES
    if resolve_groups and not batches.filter(has_many_batches).isEmpty():
        unresolved = block_members.join(
            batches.filter(has_many_batches), "group", "left_semi"
        )
        edges = edges.union(resolve_groups(unresolved, trees))
        batches = batches.filter(~has_many_batches)
    if batches.isEmpty():
        return edges

    non_pivots = (
        members.join(large_groups, "group")
        .filter(~is_pivot)
        .withColumn("pivot", lit(False))
    )
    non_pivots = non_pivots.join(batches, "group")
    probes = non_pivots.join(unconnected, ["group", "node"], "left_semi")
    probes = probes.withColumn("block", explode(_all_block_ids("blocks")))
    targets = non_pivots.withColumn("batch", explode(_all_block_ids("batches")))
    tiles = probes.withColumns(
        {"batch": _block_id("batches"), "probe": lit(True)}
    ).unionByName(targets.withColumns({"block": block_id, "probe": lit(False)}))
    return edges.union(
        _build_block_forests(tiles, ["block", "batch"], build_pair_test).select(
            "node", "parent"
        )
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    return edges.filter("node != parent").select(*endpoints).distinct()


def _count_blocks(
    members: DataFrame, block_weight: int, *extra_aggs: Column
) -> DataFrame:
    num_blocks = least(ceil(F.sum("weight") / block_weight), count("*"))
    return members.groupBy("group").agg(
        count("*").alias("size"), num_blocks.alias("blocks"), *extra_aggs
    )


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _is_pivot(node_col: str) -> Column:
    is_sampled = pmod(xxhash64("group", node_col), col("size")) < _NUM_PIVOTS
    return is_sampled | col(node_col).eqNullSafe(col("lead"))


def _find_unconnected_members(trees: DataFrame) -> DataFrame:
    """Return the non-pivot members outside the tree of their group's most connected pivot."""
    pivot_trees = trees.filter(_is_pivot("parent")).groupBy("group")
    main_roots = materialize(
        pivot_trees.agg(mode("parent", True).alias("parent")), "main-trees"
    )
    unconnected = trees.filter(~_is_pivot("node")).join(
        main_roots, ["group", "parent"], "left_anti"
    )
    return unconnected.select("group", "node", "weight")


def _build_block_forests(
    block_members: DataFrame,
    block_keys: list[str],
    build_pair_test: Callable[[pa.Table], PairTest],
) -> DataFrame:
    """Find each member's root within its block. The root is a pivot whenever one is reachable."""

    def build_forest(block: pa.Table) -> pa.Table:
        sort_keys = [
            ("probe", "descending"),
            ("pivot", "descending"),
            ("node", "ascending"),
        ]
        block = block.sort_by(sort_keys)
        num_probes = np.count_nonzero(block["probe"].to_numpy())
        roots = _find_roots(len(block), num_probes, build_pair_test(block))
        members = block.select(["group", "node", "weight"])
        return members.append_column("parent", block["node"].take(roots))

    schema = "group long, node long, weight long, parent long"
    return block_members.groupBy("group", *block_keys).applyInArrow(
        build_forest, schema
    )


def _find_roots(num_members: int, num_probes: int, pair_test: PairTest) -> np.ndarray:
    """Run union-find, testing the first `num_probes` members against later, unconnected ones."""
    roots = np.arange(num_members)
    for member in range(num_probes):
        candidates = member + np.flatnonzero(roots[member:] != roots[member])
        if len(candidates) and (is_match := pair_test(member, candidates)).any():
            merged_roots = np.append(roots[candidates[is_match]], roots[member])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots
