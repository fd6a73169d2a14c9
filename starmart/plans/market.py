"""Membership and market-share reports.

Reports at insurer grain aggregate the fact table on its narrow keys before joining insurer names,
so the join input is one row per group regardless of skew. Member counts are monthly snapshots;
reports that do not group by month sum across snapshots.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from starmart.config import DEFAULT_FOCUS, FocusInsurer
from starmart.functions.dates import fact_month, fact_year, month_name
from starmart.functions.measures import (
    focus_label,
    focus_members,
    is_focus,
    total_members,
)
from starmart.functions.ratios import rounded_percent
from starmart.operators.joins import join_for_sum, join_dimension
from starmart.operators.ranking import RANK_COL, top_n, top_n_per_group
from starmart.operators.totals import with_grand_total, with_group_total
from starmart.schema import MEMBERS
from starmart.session import materialize
from starmart.star import Star

# Members can be counted by their state of residence or by their insurer's home state.
STATE_COLUMN_BY_BASIS = {"member": "uf", "insurer": "uf_operadora"}


def aggregate_members_by_insurer(
    members_df: DataFrame, insurers_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute `total_vidas` per insurer and group, then inner join the given insurers."""
    totals_df = members_df.groupBy("sk_operadora", *group_cols).agg(
        total_members().alias("total_vidas")
    )
    return totals_df.join(insurers_df, "sk_operadora")


def join_members_to_insurers(
    members_df: DataFrame, insurers_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Join member counts to insurer attributes, as input for evaluating measures."""
    return join_for_sum(
        members_df, insurers_df, "sk_operadora", group_cols, "qtd_beneficiarios"
    )


def market_share(star: Star) -> DataFrame:
    """Return members and share per insurer, month and state. A null state is its own market."""
    insurers_df = star.insurers_with("modalidade", "nome_fantasia")
    market_keys = ["ano", "mes", "uf"]
    totals_df = aggregate_members_by_insurer(
        star.members, insurers_df, fact_year(), fact_month(), "uf"
    )
    return with_group_total(
        totals_df, market_keys, "total_vidas", "total_vidas_mercado"
    ).select(
        *market_keys,
        "modalidade",
        "nome_fantasia",
        "registro_ans",
        "total_vidas",
        "total_vidas_mercado",
        _compute_market_share(col("total_vidas_mercado")).alias("market_share_pct"),
    )


def market_concentration(star: Star) -> DataFrame:
    """Return market concentration per state and month, counting only insurers with members.

    `hhi` is the Herfindahl-Hirschman index, the sum of the squared percentage shares. It
    approaches 0 in a fragmented market and is 10,000 for a monopoly.
    """
    totals_df = aggregate_members_by_insurer(
        star.members, star.insurers_with(), fact_year(), fact_month(), "uf"
    )
    members = col("total_vidas")
    return (
        totals_df.filter(members > 0)
        .groupBy("ano", "mes", "uf")
        .agg(
            count("*").alias("insurers"),
            F.sum(members).alias("total_vidas"),
            rounded_percent(F.max(members), F.sum(members)).alias("leader_share_pct"),
            (F.sum(members**2) * (100 / F.sum(members)) ** 2).alias("hhi"),
        )
    )


def members_by_state(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return total and focus insurer members per state and month.

    Shares are relative to the grand total across all months.
    """
    insurers_df = star.insurers_with().withColumn("is_focus", is_focus(focus))
    total = col("total_vidas")
    # A single measure in the first aggregation lets the rows and grand total reuse one shuffle.
    state_totals_df = (
        join_members_to_insurers(
            _get_members_with_state(star), insurers_df, "uf", fact_year(), fact_month()
        )
        .groupBy("uf", "ano", "mes", "is_focus")
        .agg(total_members().alias("total_vidas"))
        .groupBy("uf", "ano", "mes")
        .agg(
            F.sum(total).alias("total_vidas"),
            F.sum(when(col("is_focus"), total).otherwise(0)).alias("vidas_foco"),
        )
    )
    return (
        with_grand_total(state_totals_df, "total_vidas", "total_mercado")
        .withColumn("pct_mercado", _compute_market_share(col("total_mercado")))
        .select(
            "uf",
            "total_vidas",
            "total_mercado",
            "pct_mercado",
            "vidas_foco",
            "ano",
            "mes",
        )
        .orderBy(desc("total_vidas"))
    )


def share_by_modality(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return each insurer type's share per year and state, grouping the focus brand separately."""
    is_focus_brand = lower("nome_fantasia").contains(focus.brand.lower())
    group_label = when(is_focus_brand, focus.brand_label).otherwise(col("modalidade"))
    insurers_df = star.insurers.select(
        "sk_operadora", "modalidade", group_label.alias("grupo_modalidade")
    )
    # Each window partition has only one or two rows per insurer type.
    market_total = F.sum("total_vidas").over(Window.partitionBy("ano", "uf"))
    return (
        join_members_to_insurers(
            _get_members_with_state(star), insurers_df, fact_year(), "uf"
        )
        .groupBy("modalidade", "grupo_modalidade", "ano", "uf")
        .agg(total_members().alias("total_vidas"))
        .withColumn("market_share_pct", _compute_market_share(market_total))
        .orderBy(desc("total_vidas"))
    )


def members_base(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return members by month, state, contract type and insurer, for dashboard-side filtering."""
    insurers_df = star.insurers_with("nome_fantasia", "modalidade")
    group_cols = [fact_year(), fact_month(), "uf", "tipo_contratacao"]
    return (
        aggregate_members_by_insurer(
            _get_members_with_state(star), insurers_df, *group_cols
        )
        .select(
            "ano",
            "mes",
            month_name(col("mes")).alias("nome_mes"),
            "uf",
            "tipo_contratacao",
            "nome_fantasia",
            "modalidade",
            "registro_ans",
            focus_label(focus).alias("destaque"),
            "total_vidas",
        )
        .orderBy("ano", "mes", desc("total_vidas"), "registro_ans")
    )


def members_by_modality(star: Star) -> DataFrame:
    """Return members and overall market share by insurer type."""
    members_df = join_members_to_insurers(
        star.members, star.insurers_with("modalidade")
    )
    totals_df = members_df.groupBy("modalidade").agg(
        total_members().alias("total_vidas")
    )
    return with_grand_total(totals_df, "total_vidas", "market").select(
        "modalidade",
        "total_vidas",
        _compute_market_share(col("market")).alias("market_share_pct"),
    )


def top_insurers_by_members(star: Star, n: int = 10) -> DataFrame:
    """Return the top n insurers by members, keyed by registry number as names are not unique."""
    totals_df = aggregate_members_by_insurer(
        star.members, star.insurers_with("nome_operadora")
    )
    ranked_df = top_n(totals_df, [desc("total_vidas"), "registro_ans"], n)
    return ranked_df.select(RANK_COL, "registro_ans", "nome_operadora", "total_vidas")


def state_concentration(star: Star) -> DataFrame:
    """Return members per state, both by state of residence and by the insurer's home state."""
    members_df = join_members_to_insurers(
        star.members, star.insurers_with("uf_operadora"), "uf"
    )
    state_cols = [
        col(column).alias(basis) for basis, column in STATE_COLUMN_BY_BASIS.items()
    ]
    return (
        members_df.groupBy(*state_cols)
        .agg(total_members().alias("total_vidas"))
        .unpivot("total_vidas", list(STATE_COLUMN_BY_BASIS), "basis", "uf")
        .groupBy("basis", "uf")
        .agg(F.sum("total_vidas").alias("total_vidas"))
    )


def peer_comparison(star: Star, focus: FocusInsurer = DEFAULT_FOCUS) -> DataFrame:
    """Return member totals for each insurer of the focus insurer's peer type."""
    insurers_df = star.insurers_with("nome_operadora", "modalidade")
    peers_df = insurers_df.filter(col("modalidade") == focus.peer_type)
    return aggregate_members_by_insurer(star.members, peers_df).select(
        "registro_ans",
        "nome_operadora",
        focus_label(focus).alias("destaque"),
        "total_vidas",
    )


def monthly_members(star: Star) -> DataFrame:
    """Return market-wide member totals per loaded month, in chronological order."""
    by_month = star.members.groupBy(fact_year(), fact_month())
    return by_month.agg(total_members().alias("total_vidas")).orderBy("ano", "mes")


def members_by_plan_features(star: Star) -> DataFrame:
    """Return monthly members by coverage type, area and co-payment, including unknown plans."""
    feature_cols = ["segmentacao", "abrangencia", "coparticipacao"]
    plans_df = star.plans.select(
        "sk_produto", *feature_cols, lit(True).alias("plan_known")
    )
    # Each window partition has only one row per combination of features.
    month_total = F.sum("total_vidas").over(Window.partitionBy("sk_data"))
    return (
        star.members.groupBy("sk_data", "sk_produto")
        .agg(total_members().alias("qtd_beneficiarios"))
        .join(plans_df, "sk_produto", "left")
        .fillna({"plan_known": False})
        .groupBy("sk_data", "plan_known", *feature_cols)
        .agg(
            count_if("plan_known").alias("plans"), total_members().alias("total_vidas")
        )
        .withColumn("share_pct", _compute_market_share(month_total))
    )


def member_age_sex_profile(
    star: Star, focus: FocusInsurer = DEFAULT_FOCUS
) -> DataFrame:
    """Return the monthly age band and sex distribution for the market and the focus insurer."""
    group_cols = ["sk_data", "faixa_etaria", "sexo"]
    market_count = col("total_vidas")
    focus_count = col("vidas_foco")
    # Each window partition has only one row per age band and sex.
    month_window = Window.partitionBy("sk_data")
    return (
        join_members_to_insurers(star.members, star.insurers_with(), *group_cols)
        .groupBy(group_cols)
        .agg(
            total_members().alias("total_vidas"),
            zeroifnull(focus_members(focus)).alias("vidas_foco"),
        )
        .withColumns(
            {
                "market_mix_pct": rounded_percent(
                    market_count, F.sum(market_count).over(month_window)
                ),
                "focus_mix_pct": rounded_percent(
                    focus_count, F.sum(focus_count).over(month_window)
                ),
                "focus_share_pct": rounded_percent(focus_count, market_count),
            }
        )
    )


def municipal_market_leaders(
    star: Star, focus: FocusInsurer = DEFAULT_FOCUS, n: int = 3
) -> DataFrame:
    """Return the top n insurers per municipality and month, plus the focus insurer at any rank.

    To avoid a full ranking, the focus insurer's rank is derived by counting the insurers above it.
    """
    market_keys = ["sk_data", "uf", "municipio"]
    insurer_key = col("registro_ans")
    total = col("total_vidas")
    focus_total = col("focus_total")
    insurer_totals_df = aggregate_members_by_insurer(
        _filter_not_null(star.members, market_keys), star.insurers_with(), *market_keys
    )
    focus_df = _filter_not_null(star.rows_of_insurer(MEMBERS, focus.key), market_keys)
    focus_totals_df = focus_df.groupBy(market_keys).agg(
        total_members().alias("focus_total")
    )

    outranks_focus = (total > focus_total) | (
        (total == focus_total) & (insurer_key < focus.key)
    )
    focus_entry = struct(
        lit(focus.key).alias("registro_ans"),
        (count_if(outranks_focus) + 1).cast("int").alias(RANK_COL),
        F.max(focus_total).alias("total_vidas"),
    )
    market_totals_df = (
        join_dimension(
            insurer_totals_df, materialize(focus_totals_df, "focus-totals"), market_keys
        )
        .groupBy(market_keys)
        .agg(
            count("*").alias("insurers"),
            F.sum(total).alias("total_vidas_mercado"),
            focus_entry.alias("focus"),
        )
    )
    competitor_entry = when(~is_focus(focus), struct(insurer_key, RANK_COL, total))
    competitors_df = (
        top_n_per_group(insurer_totals_df, market_keys, [total.desc(), insurer_key], n)
        .groupBy(market_keys)
        .agg(collect_list(competitor_entry).alias("rivals"))
    )
    metric_cols = ["insurers", "total_vidas", "total_vidas_mercado"]
    share = _compute_market_share(col("total_vidas_mercado")).alias("market_share_pct")
    return (
        market_totals_df.join(competitors_df, market_keys)
        .select("*", inline(array_append("rivals", col("focus"))))
        .filter(total.isNotNull())
        .select(*market_keys, insurer_key, RANK_COL, *metric_cols, share)
    )


def _get_members_with_state(star: Star) -> DataFrame:
    return _filter_not_null(star.members, ["uf"])


def _filter_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, these filters are pushed down."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def _compute_market_share(market_total: Column) -> Column:
    return rounded_percent(col("total_vidas"), market_total)
