"""Approximate distinct counts and quantiles using fixed-size, mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)
from pyspark.sql.types import DecimalType, LongType

from starmart.functions.dates import fact_month, fact_year
from starmart.schema import MONEY
from starmart.session import materialize
from starmart.star import Star

# 2^13 HyperLogLog buckets: 4 KB per sketch and a standard error of about 1.2%.
DISTINCT_SKETCH_BITS = 13

# A KLL sketch of this size has a normalized rank error below 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

GRAINS = {
    "state_month": ["uf", "ano", "mes"],
    "state_year": ["uf", "ano"],
    "year": ["ano"],
    "all": [],
}
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def estimated_active_counts(star: Star) -> DataFrame:
    """Estimate active insurers and plans at four grains from materialized state-month sketches."""
    return estimate_active_counts(
        materialize(build_activity_sketches(star.members), "sketches")
    )


def build_activity_sketches(members_df: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of insurers and plans per state and month."""
    return members_df.groupBy("uf", fact_year(), fact_month()).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("sk_operadora", DISTINCT_SKETCH_BITS).alias("insurers"),
        hll_sketch_agg("sk_produto", DISTINCT_SKETCH_BITS).alias("plans"),
    )


def estimate_active_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct insurers and plans at every grain from `build_activity_sketches` output.

    Exact distinct counts are not additive across months or states, but sketches can be merged.
    """
    finest_grain = GRAINS["state_month"]
    num_group_cols = len(finest_grain) - bit_count(grouping_id())
    grain = coalesce(
        *(when(num_group_cols == len(cols), name) for name, cols in GRAINS.items())
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_est")
        for name in ("insurers", "plans")
    ]
    return (
        sketches_df.groupingSets(list(GRAINS.values()), *finest_grain)
        .agg(grain.alias("grain"), F.sum("row_count").alias("row_count"), *estimates)
        .select("grain", *finest_grain, "row_count", "insurers_est", "plans_est")
    )


def balance_quantiles(star: Star) -> DataFrame:
    """Return closing balance count, min, max and approximate quantiles per quarter and group.

    Balances are sketched as integer cents, so every quantile is an actual balance.
    `percentile_approx` converts to double, which cannot represent 18 digits exactly.
    """
    cents = (col("vl_saldo_final") * 100).cast(LongType())
    stats_df = star.ledger.groupBy("trimestre_ref", "grupo_conta").agg(
        count("*").alias("row_count"),
        F.min("vl_saldo_final").alias("min_balance"),
        F.max("vl_saldo_final").alias("max_balance"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        name: _estimate_quantile(col("sketch"), rank)
        for name, rank in QUANTILES.items()
    }
    return stats_df.withColumns(quantiles).drop("sketch")


def _estimate_quantile(sketch: Column, rank: float) -> Column:
    cents = kll_sketch_get_quantile_bigint(sketch, lit(rank))
    return (cents.cast(DecimalType(20, 0)) / 100).cast(MONEY)
