"""Row counts and control totals for load reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from starmart.functions import measures
from starmart.operators.reshape import add_label_columns, union_by_name
from starmart.schema import (
    ALL_TABLES,
    LEDGER,
    LOAD_TIME_COL,
    MEMBERS,
    SOURCED_TABLES,
    TableSpec,
)
from starmart.star import Star


def table_row_counts(star: Star) -> DataFrame:
    """Return the row count of each table loaded from a source."""
    row_count = count("*").alias("row_count")
    return union_by_name(
        add_label_columns(star.table(spec).agg(row_count), tabela=spec.name)
        for spec in SOURCED_TABLES
    )


def period_summary(star: Star) -> DataFrame:
    """Return row counts and control totals per table and non-empty fact period."""
    insurer_count = measures.active_insurers().alias("insurers")
    null_plan_count = count_if(isnull("sk_produto")).alias("without_plan")
    extra_aggs = {
        MEMBERS: [insurer_count, null_plan_count, _sum_members()],
        LEDGER: [insurer_count, _sum_closing_balance()],
    }
    return union_by_name(
        _summarize_table(star, spec, [], extra_aggs.get(spec, []))
        for spec in ALL_TABLES
    )


def load_summary(star: Star) -> DataFrame:
    """Return row counts and control totals by table, period and load time to trace each load."""
    extra_aggs = {MEMBERS: [_sum_members()], LEDGER: [_sum_closing_balance()]}
    return union_by_name(
        _summarize_table(star, spec, [LOAD_TIME_COL], extra_aggs.get(spec, []))
        for spec in SOURCED_TABLES
    )


def insurer_summary(star: Star) -> DataFrame:
    """Return each insurer's plan count, fact row counts and control totals, defaulting to 0."""
    row_count = count("*")
    plans_df = star.plans.groupBy("registro_ans").agg(row_count.alias("plans"))
    members_df = star.members.groupBy("sk_operadora").agg(
        row_count.alias("member_rows"), _sum_members()
    )
    ledger_df = star.ledger.groupBy("sk_operadora").agg(
        row_count.alias("ledger_rows"), _sum_closing_balance()
    )
    metric_cols = ["plans", "member_rows", "members", "ledger_rows", "closing_total"]
    return (
        star.insurers_with()
        .join(members_df, "sk_operadora", "left")
        .join(ledger_df, "sk_operadora", "left")
        .join(plans_df, "registro_ans", "left")
        .select(
            "sk_operadora",
            "registro_ans",
            *(zeroifnull(c).alias(c) for c in metric_cols)
        )
    )


def summarize_monthly_deliveries(star: Star) -> DataFrame:
    """Return the row count, total members and latest delivery time per insurer and month."""
    agg_exprs = [
        F.max(LOAD_TIME_COL).alias("delivered_at"),
        count("*").alias("row_count"),
        measures.total_members().alias("total_vidas"),
    ]
    return (
        star.members.groupBy("sk_data", "sk_operadora")
        .agg(*agg_exprs)
        .join(star.insurers_with(), "sk_operadora")
        .select("sk_data", "registro_ans", "delivered_at", "row_count", "total_vidas")
    )


def _summarize_table(
    star: Star, spec: TableSpec, group_cols: list[str], extra_aggs: list[Column]
) -> DataFrame:
    period = (col(spec.period) if spec.period else lit("all")).alias("period_label")
    totals_df = (
        star.table(spec)
        .groupBy(period, *group_cols)
        .agg(count("*").alias("row_count"), *extra_aggs)
    )
    summary_df = totals_df.withColumn(
        "period_label", col("period_label").cast("string")
    )
    return add_label_columns(summary_df, table_name=spec.name)


def _sum_members() -> Column:
    return measures.total_members().alias("members")


def _sum_closing_balance() -> Column:
    return F.sum("vl_saldo_final").alias("closing_total")
