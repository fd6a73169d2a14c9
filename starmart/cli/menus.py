"""Registries of CLI choices. The first line of each function's docstring is its help text."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.etl.deliveries import DELIVERY_LOG
from starmart.etl.refresh import QUALITY_CHECKS
from starmart.etl.staging import staging_spec
from starmart.models import peers, risk, wordings
from starmart.plans import (
    accounts,
    audits,
    dashboards,
    finance,
    growth,
    market,
    previews,
    quality,
    reconciliation,
    sketches,
    summaries,
)
from starmart.schema import ALL_TABLES
from starmart.sources import inference, profiling
from starmart.sources.delimited import LINE_SCHEMA
from starmart.sources.layouts import BALANCES, CATALOGUE, MEMBER_COUNTS, SOURCES
from starmart.streaming import figures
from starmart.streaming import loads as stream_loads


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


TABLES = {
    spec.name: spec
    for spec in (
        *ALL_TABLES,
        *map(staging_spec, SOURCES),
        QUALITY_CHECKS,
        DELIVERY_LOG,
        figures.LIVE_MARKET_SHARE,
        figures.LIVE_LOSS_RATIO,
    )
}

# Profiles run on the raw lines and headers of delivered files.
PROFILES = _index_by_name(
    profiling.charset_report,
    profiling.header_report,
    profiling.delivery_report,
    inference.infer_types,
)

# Audits run on a batch that has not been loaded yet and on the warehouse tables.
AUDITS = _index_by_name(
    audits.rejection_reasons,
    audits.repeated_source_keys,
    audits.missing_parents,
    audits.null_keys,
    audits.oversized_values,
    audits.unmatched_rates,
    audits.coercion_losses,
    previews.periods_to_replace,
    previews.insurer_changes,
    previews.plan_changes,
    previews.restatement_impact,
    reconciliation.member_flows,
    wordings.suggest_groups,
)

# Reports run on the warehouse tables.
REPORTS = _index_by_name(
    market.market_share,
    market.market_concentration,
    market.members_by_state,
    market.share_by_modality,
    market.members_base,
    market.members_by_modality,
    market.top_insurers_by_members,
    market.state_concentration,
    market.peer_comparison,
    market.monthly_members,
    market.members_by_plan_features,
    market.member_age_sex_profile,
    market.municipal_market_leaders,
    growth.member_change,
    growth.largest_member_losses,
    growth.member_trend_forecast,
    finance.loss_ratio,
    finance.revenue_vs_expense,
    finance.profit_loss_ranking,
    finance.focus_loss_ratio_card,
    finance.loss_ratio_status,
    finance.top_revenue_vs_expense,
    finance.most_profitable,
    finance.least_profitable,
    finance.revenue_per_member,
    accounts.account_group_totals,
    accounts.leaf_loss_ratio,
    accounts.account_tree_rollup,
    dashboards.market_kpis,
    dashboards.market_page,
    dashboards.market_slicer_totals,
    dashboards.finance_kpis,
    dashboards.loss_ratio_gauge,
    dashboards.finance_page,
    dashboards.finance_slicer_totals,
    summaries.table_row_counts,
    summaries.period_summary,
    summaries.load_summary,
    summaries.insurer_summary,
    quality.constraint_violations,
    reconciliation.repeated_fact_rows,
    reconciliation.ledger_continuity,
    sketches.estimated_active_counts,
    sketches.balance_quantiles,
    peers.peer_groups,
    risk.critical_ratio_risk,
)

# Maps each stream name to its start function and the schema of its input Parquet files.
STREAMS = {
    "members": (stream_loads.append_members, MEMBER_COUNTS.raw_schema),
    "plans": (stream_loads.upsert_plans, CATALOGUE.raw_schema),
    "member_files": (stream_loads.replace_months, LINE_SCHEMA),
    "market_share": (figures.track_market_share, MEMBER_COUNTS.raw_schema),
    "loss_ratio": (figures.track_loss_ratio, BALANCES.raw_schema),
}
