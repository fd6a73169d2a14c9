"""Cluster insurers into peer groups by size and loss ratio, regardless of legal type."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count_distinct,
    lit,
    log,
    stddev_pop,
    struct,
)

from starmart.functions.measures import statement_totals, total_members
from starmart.functions.ratios import clip, percent
from starmart.plans.finance import aggregate_ledger_by_insurer
from starmart.session import materialize, run_concurrently
from starmart.star import Star

# Clip ratios before clustering so that a few outliers do not form their own clusters.
_LOSS_RATIO_RANGE = (0, 150)


def peer_groups(star: Star, groups: int = 5, starts: int = 3) -> DataFrame:
    """Cluster insurers that have members and revenue, numbering groups by ascending insurer size.

    K-means can converge to a poor local optimum, so it runs with several seeds and the model with
    the lowest training cost is used.
    """
    profiles_df = materialize(build_insurer_profiles(star), "insurer-profiles")
    features = _standardize_features(
        profiles_df, [log("avg_members"), clip(F.col("ratio_pct"), *_LOSS_RATIO_RANGE)]
    )
    if not features:
        return profiles_df.withColumn("peer_group", lit(1))
    features_df = profiles_df.withColumn("features", array_to_vector(array(features)))

    estimators = [
        KMeans(k=groups, seed=seed, maxIter=50, tol=0.01) for seed in range(starts)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_size = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    group_id = array_position(lit(clusters_by_size), F.col("prediction")).cast("int")
    return best_model.transform(features_df).select(
        *profiles_df.columns, group_id.alias("peer_group")
    )


def build_insurer_profiles(star: Star) -> DataFrame:
    """Return average monthly members and overall loss ratio for each insurer that has both."""
    avg_members = (total_members() / count_distinct("sk_data")).alias("avg_members")
    membership_df = star.members.groupBy("sk_operadora").agg(avg_members)
    loss_ratio = percent(F.col("despesa"), F.col("receita")).alias("ratio_pct")
    return (
        aggregate_ledger_by_insurer(
            star.ledger, star.insurers_with(), [], statement_totals()
        )
        .join(membership_df, "sk_operadora")
        .filter((F.col("receita") > 0) & (F.col("avg_members") > 0))
        .select("registro_ans", "avg_members", loss_ratio)
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in features)).first()
    return [
        (col - mean) / std
        for col, (mean, std) in zip(features, stats, strict=True)
        if std
    ]
