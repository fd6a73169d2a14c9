"""Test the generic operators against brute-force reference implementations."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from starmart.errors import CheckFailedError
from starmart.operators import constraints
from starmart.operators.hierarchy import roll_up, aggregate_nodes
from starmart.operators.joins import (
    CLUSTER_ID_COL,
    join_dimension,
    join_dimensions_by_period,
    join_dimensions,
)
from starmart.operators.merge import generate_dimension_key
from starmart.operators.ranking import (
    top_and_bottom_n,
    deduplicate_keep_last,
    top_n_per_group,
)
from starmart.operators.screening import filter_valid_with_metrics, flag_rejected_rows
from starmart.operators.totals import with_group_total
from starmart.schema import INSURERS
from tests.support import final_plan, create_df, collect_sorted_tuples


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    fact_df = create_df(
        spark, [(1, n) for n in range(50)] + [(2, 0), (3, 0), (None, 0)], "k int, v int"
    )
    dim_df = create_df(
        spark, [(1, "hot"), (2, "cold"), (4, "unused")], "k int, name string"
    )
    assert collect_sorted_tuples(
        join_dimension(fact_df, dim_df, ["k"], how)
    ) == collect_sorted_tuples(fact_df.join(dim_df, "k", how))


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, no_broadcast, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    skewed_df = spark.range(8_000, numPartitions=8).select((col("id") * 0).alias("k"))
    joined_df = join_dimension(skewed_df, spark.range(10).toDF("k"), ["k"], "inner")
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) <= 2_000


def test_small_dimension_is_broadcast_without_salting(spark):
    plan = final_plan(join_dimension(spark.range(1_000), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_group_totals_treat_null_as_a_group(spark):
    df = create_df(
        spark, [("a", 1), ("a", 2), (None, 4), (None, 8)], "g string, v long"
    )
    totals_df = with_group_total(df, ["g"], "v", "total")
    assert collect_sorted_tuples(totals_df) == [
        (None, 4, 12),
        (None, 8, 12),
        ("a", 1, 3),
        ("a", 2, 3),
    ]


@pytest.mark.parametrize(
    ("size", "spread"), [(0, 1), (2, 1), (5, 2), (40, 1), (40, 5), (40, 99)]
)
def test_top_and_bottom_n_matches_full_sort_ranks(spark, size, spread):
    rng = random.Random(size)
    scores = [(key, rng.randrange(spread)) for key in range(size)]
    descending = sorted(scores, key=lambda row: (-row[1], row[0]))
    ascending = sorted(scores, key=lambda row: (row[1], row[0]))
    expected = [
        (*row, descending.index(row) + 1, ascending.index(row) + 1)
        for row in {*descending[:3], *ascending[:3]}
    ]
    ranked_df = top_and_bottom_n(
        create_df(spark, scores, "key int, score int"),
        "score",
        "key",
        3,
        "top",
        "bottom",
    )
    assert collect_sorted_tuples(ranked_df) == sorted(expected)


def test_top_n_per_group_limits_before_shuffle(spark):
    df = spark.range(100).withColumn("g", col("id") < 90)
    top_df = top_n_per_group(df, ["g"], [desc("id")], 2)
    assert collect_sorted_tuples(top_df) == [
        (88, True, 2),
        (89, True, 1),
        (98, False, 2),
        (99, False, 1),
    ]
    assert "row_number(), 2, Partial" in final_plan(top_df)


def test_deduplicate_keeps_entire_last_row_including_nulls(spark):
    rows = [
        ("a", 1, "x", "y"),
        ("a", 3, None, "z"),
        ("a", 2, "w", None),
        ("b", 0, None, None),
    ]
    deduplicated_df = deduplicate_keep_last(
        create_df(spark, rows, "k string, n int, p string, q string"), ["k"], "n"
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        ("a", None, "z"),
        ("b", None, None),
    ]


def test_roll_up_matches_tree_traversal(spark):
    rng = random.Random(5)
    codes = {"".join(rng.choices("12", k=rng.randrange(1, 8))) for _ in range(60)}
    deep_branch = {"3" * n for n in range(1, 31)}
    amounts = {code: rng.randrange(-9, 10) for code in sorted(codes | deep_branch)}
    leaves = {
        c
        for c in amounts
        if not any(other != c and other.startswith(c) for other in amounts)
    }
    expected = []
    for code in amounts:
        ancestors = sorted(
            (other for other in amounts if other != code and code.startswith(other)),
            key=len,
        )
        total = sum(amounts[leaf] for leaf in leaves if leaf.startswith(code))
        expected.append(
            (
                code,
                *(ancestors[-1:] or [None]),
                [*ancestors, code][0],
                len(ancestors),
                total,
            )
        )

    nodes = [
        (tree, code, amount) for tree in (1, 2) for code, amount in amounts.items()
    ]
    nodes_df = create_df(spark, nodes, "tree int, code string, amount long")
    aggregated_df = aggregate_nodes(
        nodes_df, ["tree"], "code", {"amount": col("amount")}
    )
    actual_df = roll_up(aggregated_df, ["tree"], "code", "amount").filter("tree = 2")
    assert (
        collect_sorted_tuples(
            actual_df, "code", "parent_code", "root_code", "depth", "leaf_total"
        )
        == expected
    )


def test_dimension_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(num_partitions):
        df = spark.range(10_000, numPartitions=num_partitions)
        return dict(
            df.withColumn("key", generate_dimension_key(["id"], lit(500))).collect()
        )

    keys_by_id = generate_keys(1)
    assert keys_by_id == generate_keys(7)
    assert len(set(keys_by_id.values())) == 10_000
    assert min(keys_by_id.values()) > 500


def test_rejected_rows_are_counted_by_first_rejection_reason(spark):
    flagged_df = flag_rejected_rows(
        spark.range(10), when(col("id") < 2, "blank_key: id")
    )
    flagged_df = flag_rejected_rows(flagged_df, when(col("id") < 5, "unknown_insurer"))
    observation = Observation()
    assert collect_sorted_tuples(
        filter_valid_with_metrics(flagged_df, observation)
    ) == [(n,) for n in range(5, 10)]
    assert {reason: n for reason, n in observation.get.items() if n} == {
        "blank_key": 2,
        "unknown_insurer": 3,
    }


def test_constraint_violations_raise_check_failed_error(spark):
    df = create_df(
        spark, [("1",), ("1",), ("12345678901",), (None,)], "registro_ans string"
    )
    parent_df = create_df(spark, [("12345678901",)], "registro_ans string")
    key_cols = ["registro_ans"]
    orphans_df = constraints.find_orphan_keys(df, parent_df, key_cols)
    for violations_df in (constraints.repeated_keys(df, key_cols), orphans_df):
        assert collect_sorted_tuples(violations_df) == [("1", 2)]
        with pytest.raises(CheckFailedError, match="'row_count': 2"):
            constraints.require_no_violations(violations_df, "keys")
    for check in (constraints.null_counts, constraints.size_violations):
        with pytest.raises(CheckFailedError, match="registro_ans"):
            constraints.require_checks_pass(check(df, INSURERS), "columns")
        constraints.require_checks_pass(
            check(df.filter("registro_ans = '1'"), INSURERS), "columns"
        )


def test_join_dimensions_preserves_null_keys_and_salts_only_hot_keys(
    spark, configure, no_broadcast
):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [(1, "a")] * 400 + [(1, None), (2, "a"), (3, "b"), (None, None)] * 8
    fact_df = create_df(spark, rows, "k int, code string").repartition(8)
    owners_df = create_df(spark, [(1, "one"), (2, "two")], "k int, owner string")
    codes_df = create_df(
        spark, [(1, "a", 10), (3, "b", 30)], "k int, code string, number int"
    )

    joined_df = join_dimensions(
        fact_df, {("k",): owners_df, ("k", "code"): codes_df}, rows_per_salt=50
    )
    expected_df = fact_df.join(owners_df, "k", "left").join(
        codes_df, ["k", "code"], "left"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(expected_df)
    key_partitions_df = joined_df.select("k", "code", spark_partition_id()).distinct()
    partition_counts_df = key_partitions_df.groupBy("k", "code").count()
    assert collect_sorted_tuples(
        partition_counts_df.filter("count > 1"), "k", "code"
    ) == [(1, "a")]


@pytest.mark.parametrize("periods", [1, 70])
def test_join_dimensions_by_period_matches_left_joins_and_splits_hot_keys(
    spark, no_broadcast, periods
):
    fact_df = spark.range(2_000, numPartitions=8).selectExpr(
        f"if(id % 2 = 0, NULL, id DIV 2 % {periods}) AS period",
        "if(id % 2 = 0, 1, nullif(id % 11, 0)) AS k",
        "if(id % 2 = 0 OR id % 3 = 0, 'a', NULL) AS code",
    )
    owners_df = create_df(
        spark, [(1, "one"), (2, "two"), (2, "too"), (None, "-")], "k long, owner string"
    )
    codes_df = create_df(
        spark, [(1, "a", 10), (3, "a", 30)], "k long, code string, number int"
    )
    dimensions = {("k",): owners_df, ("k", "code"): codes_df}

    joined_df = join_dimensions_by_period(
        fact_df, dimensions, col("period"), rows_per_task=250
    )
    expected_df = fact_df.join(owners_df, "k", "left").join(
        codes_df, ["k", "code"], "left"
    )
    assert collect_sorted_tuples(
        joined_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert set(joined_df.columns) == {*expected_df.columns, CLUSTER_ID_COL}
    partition_sizes = collect_sorted_tuples(
        joined_df.groupBy(spark_partition_id(), "period").count()
    )
    assert len({partition_id for partition_id, _, _ in partition_sizes}) == len(
        partition_sizes
    )
    assert [
        row_count for _, period, row_count in partition_sizes if period is None
    ] == [250] * 4
    assert join_dimensions_by_period(
        fact_df.limit(0), dimensions, col("period")
    ).isEmpty()
