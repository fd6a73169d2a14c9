"""Revenue, claims expense and loss-ratio reports.

The loss ratio (sinistralidade) is claims expense as a percentage of revenue. Every report
aggregates the ledger on its narrow keys before joining the insurer attributes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, when

from starmart.config import DEFAULT_FOCUS, FocusInsurer
from starmart.functions import measures
from starmart.functions.dates import fact_quarter, fact_year
from starmart.functions.ratios import rounded_percent
from starmart.operators.ranking import RANK_COL, top_and_bottom_n, top_n
from starmart.operators.reshape import add_label_columns
from starmart.schema import LEDGER, MONEY_TOTAL
from starmart.star import Star


def aggregate_ledger_by_insurer(
    ledger_df: DataFrame,
    insurers_df: DataFrame,
    group_cols: Sequence[Column | str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate the ledger per insurer and group, then inner join the given insurers."""
    return (
        ledger_df.groupBy("sk_operadora", *group_cols)
        .agg(*agg_exprs)
        .join(insurers_df, "sk_operadora")
    )


def rounded_loss_ratio(
    expense_col: str = "despesa", revenue_col: str = "receita"
) -> Column:
    """Return the loss ratio of two pre-aggregated columns, rounded to two decimal places."""
    return rounded_percent(col(expense_col), col(revenue_col))


def with_loss_ratio_status(df: DataFrame) -> DataFrame:
    """Add the loss-ratio `status` and its colour, `cor`, based on `receita` and `despesa`."""
    status = measures.ratio_status(col("despesa"), col("receita"))
    return df.withColumn("status", status).withColumn(
        "cor", measures.status_colour(col("status"))
    )


def loss_ratio(star: Star) -> DataFrame:
    """Return revenue, claims expense and loss ratio per insurer and quarter."""
    return quarterly_loss_ratio(star.ledger, star.insurers, "sk_operadora")


def quarterly_loss_ratio(
    ledger_df: DataFrame, insurers_df: DataFrame, join_key: str
) -> DataFrame:
    """Build the `loss_ratio` report, joining on the insurer's surrogate or natural key."""
    totals_df = ledger_df.groupBy(join_key, *_get_quarter_columns()).agg(
        *measures.statement_totals()
    )
    return totals_df.join(insurers_df, join_key).select(
        "registro_ans",
        "nome_fantasia",
        "modalidade",
        col("uf").alias("uf_operadora"),
        "ano",
        "trimestre",
        "trimestre_ref",
        col("receita").alias("receita_eventos"),
        col("despesa").alias("despesa_assistencial"),
        rounded_loss_ratio().alias("sinistralidade_pct"),
    )


def revenue_vs_expense(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Compare revenue and claims expense per insurer and quarter, sorted by revenue descending."""
    attributes = ["nome_operadora", "modalidade", "uf_operadora"]
    insurers_df = star.insurers_with(*attributes)
    return (
        aggregate_ledger_by_insurer(
            star.ledger,
            insurers_df,
            _get_quarter_columns(),
            measures.statement_totals(),
        )
        .select(
            "registro_ans",
            *attributes,
            "trimestre_ref",
            "ano",
            "trimestre",
            measures.focus_label(focus).alias("destaque"),
            col("receita").alias("receita_assistencial"),
            col("despesa").alias("despesa_assistencial"),
            rounded_loss_ratio().alias("sinistralidade_pct"),
            _compute_net_result().alias("resultado_assistencial"),
        )
        .orderBy(desc("receita_assistencial"), "registro_ans")
    )


def profit_loss_ranking(
    star: Star, focus: FocusInsurer = DEFAULT_FOCUS, n: int = 10
) -> DataFrame:
    """Return the top and bottom n insurers with positive revenue, by all-period net result."""
    attributes = ["nome_operadora", "modalidade", "uf_operadora"]
    insurers_df = star.insurers_with(*attributes)
    net_results_df = (
        aggregate_ledger_by_insurer(
            star.ledger, insurers_df, [], measures.statement_totals()
        )
        .filter(col("receita") > 0)
        .select(
            "registro_ans",
            *attributes,
            "receita",
            "despesa",
            _compute_net_result().alias("resultado"),
        )
    )
    ranked_df = top_and_bottom_n(
        net_results_df,
        "resultado",
        "registro_ans",
        n,
        "rank_lucrativo",
        "rank_prejuizo",
    )
    profit_label = when(col("rank_lucrativo") <= n, f"Top {n} Lucrativas")
    labels = {
        "categoria": profit_label.otherwise(f"Top {n} Prejuízo"),
        "destaque": measures.focus_label(focus, "Outras"),
    }
    return ranked_df.withColumns(labels).orderBy("rank_lucrativo")


def focus_loss_ratio_card(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return the focus insurer's loss ratio and health flag per quarter."""
    focus_ledger_df = star.rows_of_insurer(LEDGER, focus.key)
    by_quarter = focus_ledger_df.groupBy("trimestre_ref", fact_year(), fact_quarter())
    card_df = with_health_flag(by_quarter.agg(*measures.statement_totals()))
    labels = {
        "registro_ans": focus.key,
        "nome_operadora": focus.name.upper(),
        "uf": focus.state,
    }
    return add_label_columns(card_df, **labels).orderBy("ano", "trimestre")


def with_health_flag(totals_df: DataFrame) -> DataFrame:
    """Add the rounded loss ratio and the health flag, based on `receita` and `despesa`."""
    flag = measures.healthy_flag(col("despesa"), col("receita"))
    return totals_df.withColumns(
        {"sinistralidade_pct": rounded_loss_ratio(), "flag_saudavel": flag}
    )


def loss_ratio_status(star: Star) -> DataFrame:
    """Return the loss-ratio status per insurer and calendar quarter."""
    quarter_cols = [fact_year(), fact_quarter()]
    kpis_df = aggregate_ledger_by_insurer(
        star.ledger, star.insurers_with(), quarter_cols, measures.finance_cards()
    )
    columns = [
        "ano",
        "trimestre",
        "receita",
        "despesa",
        "resultado",
        "sinistralidade_pct",
    ]
    return with_loss_ratio_status(kpis_df.select("registro_ans", *columns))


def top_revenue_vs_expense(star: Star, n: int = 10) -> DataFrame:
    """Return revenue, claims expense and loss ratio for the top n insurers by revenue."""
    return _rank_insurers(star, "receita", desc("receita"), n).drop("resultado")


def most_profitable(star: Star, n: int = 10) -> DataFrame:
    """Return the top n insurers by net result, including those without revenue."""
    return _rank_insurers(star, "resultado", desc("resultado"), n).drop(
        "sinistralidade_pct"
    )


def least_profitable(star: Star, n: int = 10) -> DataFrame:
    """Return the bottom n insurers by net result, including those without revenue."""
    return _rank_insurers(star, "resultado", asc("resultado"), n).drop(
        "sinistralidade_pct"
    )


def revenue_per_member(star: Star) -> DataFrame:
    """Return revenue and claims expense per member-month, by insurer and quarter.

    Both fact tables are aggregated to that grain before the full outer join to avoid fan-out.
    """
    grain = ["sk_operadora", fact_year(), fact_quarter()]
    exposure_df = star.members.groupBy(grain).agg(
        measures.total_members().alias("member_months")
    )
    financials_df = star.ledger.groupBy(grain).agg(
        measures.revenue().alias("receita"), measures.expense().alias("despesa")
    )
    member_months = col("member_months")
    per_member_cols = {
        f"{name}_per_member": when(
            member_months > 0, col(name).cast("double") / member_months
        )
        for name in ("receita", "despesa")
    }
    return (
        exposure_df.join(financials_df, ["sk_operadora", "ano", "trimestre"], "full")
        .join(star.insurers_with(), "sk_operadora")
        .select("registro_ans", "ano", "trimestre", member_months, "receita", "despesa")
        .withColumns(per_member_cols)
    )


def _rank_insurers(star: Star, measure: str, order: Column, n: int) -> DataFrame:
    insurers_df = star.insurers_with("nome_operadora")
    kpis_df = aggregate_ledger_by_insurer(
        star.ledger, insurers_df, [], measures.finance_cards()
    )
    ranked_df = top_n(
        kpis_df.filter(col(measure).isNotNull()), [order, "registro_ans"], n
    )
    metric_cols = ["receita", "despesa", "resultado", "sinistralidade_pct"]
    return ranked_df.select(RANK_COL, "registro_ans", "nome_operadora", *metric_cols)


def _get_quarter_columns() -> list[Column | str]:
    """Return the calendar year, quarter and stored quarter tag; mismatches group separately."""
    return [fact_year(), fact_quarter(), "trimestre_ref"]


def _compute_net_result() -> Column:
    return (col("receita") - col("despesa")).cast(MONEY_TOTAL)
