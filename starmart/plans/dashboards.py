"""Datasets for the two dashboard pages: KPI cards, full pages, and totals per slicer combination.

Pass `star.sliced(filters)` to apply slicer filters to any of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, date_format, desc, lit

from starmart.config import DEFAULT_FOCUS, FocusInsurer
from starmart.functions import measures
from starmart.functions.dates import fact_quarter, fact_year
from starmart.operators.joins import join_for_sum
from starmart.operators.ranking import RANK_COL, top_n
from starmart.operators.reshape import (
    cube_with_grouping_flags,
    add_label_columns,
    union_by_name,
)
from starmart.plans.finance import with_loss_ratio_status
from starmart.schema import LEDGER, MEMBERS
from starmart.star import Star

# The loss-ratio gauge's scale and target, in percent.
GAUGE_SETTINGS = {"minimo": 0, "maximo": 150, "alvo": measures.CRITICAL_RATIO}


def market_kpis(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return one row with total members, focus insurer members and share, and active insurers."""
    return _sum_members(star, star.insurers_with()).agg(*measures.market_cards(focus))


def market_page(
    star: Star, focus: FocusInsurer = DEFAULT_FOCUS, n: int = 10
) -> DataFrame:
    """Return market KPIs overall, by insurer type, state and month, and for the top n insurers.

    All five visuals are rolled up from one shared pre-aggregation of the fact table.
    """
    members_df = _sum_members(star, star.insurers_with("modalidade"), "uf", "sk_data")
    kpi_exprs = measures.market_cards(focus)
    axes = {
        "modalidade": col("modalidade"),
        "uf": col("uf"),
        "mes": date_format("sk_data", "yyyy-MM"),
        "top_operadoras": col("registro_ans"),
    }
    visuals = {
        name: members_df.groupBy(axis.alias("label")).agg(*kpi_exprs)
        for name, axis in axes.items()
    }
    top_insurers_df = top_n(
        visuals["top_operadoras"], [desc("total_vidas"), "label"], n
    )
    visuals["top_operadoras"] = top_insurers_df.drop(RANK_COL)
    visuals["cards"] = add_label_columns(members_df.agg(*kpi_exprs), label="all")
    return union_by_name(
        add_label_columns(df, visual=name) for name, df in visuals.items()
    )


def market_slicer_totals(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return market KPIs for every combination of year, member state and contract type."""
    members_df = _sum_members(
        star, star.insurers_with(), fact_year(), "uf", "tipo_contratacao"
    )
    grouping_flags = {
        "ano": "by_ano",
        "uf": "by_uf",
        "tipo_contratacao": "by_contratacao",
    }
    return cube_with_grouping_flags(
        members_df, grouping_flags, measures.market_cards(focus)
    )


def finance_kpis(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return one focus insurer row: revenue, claims expense, net result, loss ratio and status."""
    return with_loss_ratio_status(
        star.rows_of_insurer(LEDGER, focus.key).agg(*measures.finance_cards())
    )


def loss_ratio_gauge(star: Star) -> DataFrame:
    """Return one row with the market-wide loss ratio (not clamped) and the gauge settings."""
    gauge_cols = [lit(value).alias(name) for name, value in GAUGE_SETTINGS.items()]
    return star.ledger.agg(
        measures.loss_ratio().alias("sinistralidade_pct"), *gauge_cols
    )


def finance_page(
    star: Star, focus: FocusInsurer = DEFAULT_FOCUS, n: int = 10
) -> DataFrame:
    """Return finance KPIs for the market, the focus insurer and three rankings of n insurers.

    All five visuals are rolled up from one shared pre-aggregation of the fact table.
    """
    ledger_df = star.sums(LEDGER, "grupo_conta").join(
        star.insurers_with(), "sk_operadora"
    )
    kpi_exprs = measures.finance_cards()
    insurer_kpis_df = ledger_df.groupBy(col("registro_ans").alias("label")).agg(
        *kpi_exprs
    )

    def rank_by(measure: str, descending: bool) -> DataFrame:
        order = desc(measure) if descending else asc(measure)
        return top_n(
            insurer_kpis_df.filter(col(measure).isNotNull()), [order, "label"], n
        ).drop(RANK_COL)

    visuals = {
        "gauge": add_label_columns(ledger_df.agg(*kpi_exprs), label="all"),
        "cards": add_label_columns(
            ledger_df.filter(measures.is_focus(focus)).agg(*kpi_exprs), label=focus.key
        ),
        "top_receita": rank_by("receita", descending=True),
        "top_resultado": rank_by("resultado", descending=True),
        "bottom_resultado": rank_by("resultado", descending=False),
    }
    return union_by_name(
        add_label_columns(df, visual=name) for name, df in visuals.items()
    )


def finance_slicer_totals(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return finance KPIs for every combination of year, quarter and insurer type."""
    grouping_flags = {
        "ano": "by_ano",
        "trimestre": "by_trimestre",
        "modalidade": "by_modalidade",
    }
    insurers_df = star.insurers_with("modalidade").withColumn(
        "is_focus", measures.is_focus(focus)
    )
    group_cols = [fact_year(), fact_quarter(), "grupo_conta"]
    # Pre-aggregate to the cube's finest grain, since it expands each input row into eight.
    base_totals_df = (
        join_for_sum(
            star.ledger, insurers_df, "sk_operadora", group_cols, "vl_saldo_final"
        )
        .groupBy(*grouping_flags, "grupo_conta", "is_focus")
        .agg(F.sum("vl_saldo_final").alias("vl_saldo_final"))
    )
    focus_ratio = measures.loss_ratio(col("is_focus")).alias("sinistralidade_foco_pct")
    return cube_with_grouping_flags(
        base_totals_df, grouping_flags, [*measures.finance_cards(), focus_ratio]
    )


def _sum_members(
    star: Star, insurers_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Sum members per insurer and group, keeping the column name that the measures expect."""
    return star.sums(MEMBERS, *group_cols).join(insurers_df, "sk_operadora")
