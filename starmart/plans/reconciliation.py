"""Reconciliation reports that measure discrepancies between figures that should match.

Duplicate rows and balance discontinuities violate no constraint, so loads accept them, but they
still distort market shares and loss ratios.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from starmart.functions.dates import quarter_tag
from starmart.functions.parsing import parse_count, parse_month
from starmart.functions.ratios import rounded_percent
from starmart.functions.text import insurer_key
from starmart.operators.reshape import union_by_name
from starmart.plans.finance import aggregate_ledger_by_insurer
from starmart.schema import FACTS, LOAD_TIME_COL, MONEY_TOTAL, TableSpec
from starmart.sources.layouts import MEMBER_COUNTS, Batch
from starmart.star import Star
from starmart.tuning import filter_without_pushdown

# Source columns for active members at month end, and for enrolments and cancellations that month.
_MEMBER_FLOW_COLUMNS = {
    "members": "qt_beneficiario_ativo",
    "joined": "qt_beneficiario_aderido",
    "cancelled": "qt_beneficiario_cancelado",
}


def repeated_fact_rows(star: Star) -> DataFrame:
    """Count duplicate rows per fact table and period, ignoring surrogate key and load time.

    `repeated_total` is the part of the period's member count, or closing balance, that
    deduplication would remove.
    """
    return union_by_name(_count_duplicates(star.table(fact), fact) for fact in FACTS)


def ledger_continuity(star: Star) -> DataFrame:
    """Reconcile each insurer's opening balances with the previous quarter's closing balances.

    Only accounts reported in both quarters are compared. Each row is exploded to its quarter's
    start and end boundaries and aggregated by boundary, which avoids a self-join or a sort.
    """
    quarter = trunc("sk_data", "quarter")
    gap = col("gap")
    boundaries = array(
        _build_period_boundary(
            quarter, opening=col("vl_saldo_inicial"), closing=lit(None)
        ),
        _build_period_boundary(
            add_months(quarter, 3), opening=lit(None), closing=col("vl_saldo_final")
        ),
    )
    account_gaps_df = (
        star.ledger.filter(col("cd_conta_contabil") != "")
        .select("sk_operadora", "cd_conta_contabil", inline(boundaries))
        .groupBy("sk_operadora", "cd_conta_contabil", "turn")
        .agg((F.sum("opening") - F.sum("closing")).alias("gap"))
        .filter(gap.isNotNull())
    )
    metrics = {
        "accounts": count("*"),
        "breaks": count_if(gap != 0),
        "net_gap": F.sum(gap).cast(MONEY_TOTAL),
        "largest_gap": F.max(F.abs(gap)).cast(MONEY_TOTAL),
    }
    quarter_label = quarter_tag(col("turn")).alias("trimestre_ref")
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    insurer_metrics_df = aggregate_ledger_by_insurer(
        account_gaps_df, star.insurers_with(), [quarter_label], agg_exprs
    )
    return insurer_metrics_df.select("registro_ans", "trimestre_ref", *metrics)


def member_flows(batch: Batch) -> DataFrame:
    """Return each insurer's monthly churn and the member change `unexplained` by reported flows.

    Reads the batch because the warehouse stores only active member counts. Both metrics require
    the previous calendar month and are null when it is missing.
    """
    raw_df = batch[MEMBER_COUNTS]
    month = col("sk_data")
    raw_counts = {
        name: col(column) if column in raw_df.columns else lit(None).cast("string")
        for name, column in _MEMBER_FLOW_COLUMNS.items()
    }
    totals_df = raw_df.groupBy(
        insurer_key(col("cd_operadora")).alias("registro_ans"),
        parse_month(col("id_cmpt_movel")).alias("sk_data"),
    ).agg(
        *(
            F.sum(parse_count(raw_count)).alias(name)
            for name, raw_count in raw_counts.items()
        )
    )

    # Each window partition has only one row per month.
    insurer_window = Window.partitionBy("registro_ans").orderBy(month)
    is_consecutive = lag(month).over(insurer_window) == add_months(month, -1)
    previous_members = col("previous_members")
    cancelled = col("cancelled")
    return (
        filter_without_pushdown(
            totals_df, isnotnull("registro_ans") & month.isNotNull()
        )
        .withColumn(
            "previous_members",
            when(is_consecutive, lag("members").over(insurer_window)),
        )
        .withColumn("churn_pct", rounded_percent(cancelled, previous_members))
        .withColumn(
            "unexplained", col("members") - previous_members - col("joined") + cancelled
        )
    )


def _count_duplicates(df: DataFrame, fact: TableSpec) -> DataFrame:
    value_cols = [
        name for name in fact.columns if name not in (fact.surrogate_key, LOAD_TIME_COL)
    ]
    occurrences = col("copies")
    amount = col(fact.control)
    return (
        df.groupBy(value_cols)
        .agg(count("*").alias("copies"))
        .groupBy(
            lit(fact.name).alias("table_name"),
            col(fact.period).cast("string").alias("period_label"),
        )
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            F.sum(amount * occurrences).cast(MONEY_TOTAL).alias("control_total"),
            F.sum(amount * (occurrences - 1)).cast(MONEY_TOTAL).alias("repeated_total"),
        )
    )


def _build_period_boundary(
    boundary_date: Column, opening: Column, closing: Column
) -> Column:
    return struct(
        boundary_date.alias("turn"), opening.alias("opening"), closing.alias("closing")
    )
