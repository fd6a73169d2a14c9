"""Expose the warehouse to Spark SQL as temporary views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.functions.measures import control_total
from starmart.operators.reshape import union_by_name
from starmart.plans.finance import loss_ratio
from starmart.plans.market import market_share
from starmart.schema import ALL_TABLES
from starmart.star import Star

# Maps each analytical view to its definition and the control column used for reconciliation.
VIEWS = {
    "vw_sinistralidade": (loss_ratio, "receita_eventos"),
    "vw_market_share": (market_share, "total_vidas"),
}


def publish(spark: SparkSession, star: Star) -> None:
    """Create or replace temp views for the five tables and the two analytical views.

    No data is copied: each view is computed from the published tables at query time.
    """
    for spec in ALL_TABLES:
        star.table(spec).createOrReplaceTempView(spec.name)
    published = Star(lambda spec: spark.table(spec.name))
    for name, (build_view, _) in VIEWS.items():
        build_view(published).createOrReplaceTempView(name)


def publish_global_views(spark: SparkSession) -> None:
    """Register the published objects as global temp views for the application's other sessions.

    Names are qualified by `spark.sql.globalTempDatabase`, which `build_session` sets to `ans`.
    """
    for name in (*(spec.name for spec in ALL_TABLES), *VIEWS):
        spark.table(name).createOrReplaceGlobalTempView(name)


def describe_published_objects(spark: SparkSession) -> DataFrame:
    """Query each published object by name for its row count, column count and control total."""
    objects = [(spec.name, "table", spec.control) for spec in ALL_TABLES]
    objects += [(name, "view", control_col) for name, (_, control_col) in VIEWS.items()]
    return union_by_name(
        _summarize_object(spark.table(name), name, kind, control_col)
        for name, kind, control_col in objects
    )


def _summarize_object(
    df: DataFrame, name: str, kind: str, control_col: str | None
) -> DataFrame:
    return df.agg(
        lit(name).alias("object_name"),
        lit(kind).alias("object_kind"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        control_total(control_col),
    )
