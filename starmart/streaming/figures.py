"""Streaming queries that maintain key metrics in small result tables.

No watermarks are used, because late rows must still count towards their period. The insurer
dimension is joined after aggregation to avoid skew from hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.types import DateType, IntegerType, LongType
from pyspark.sql.streaming import StreamingQuery

from starmart.config import DEFAULT_FOCUS, DateRange, FocusInsurer
from starmart.functions import measures
from starmart.functions.accounts import ACCOUNT_RULES, Rules
from starmart.functions.ratios import rounded_percent
from starmart.operators.screening import filter_loadable_rows
from starmart.plans.cleaning import clean, clean_ledger
from starmart.plans.finance import with_health_flag
from starmart.schema import LEDGER, MEMBERS, MONEY_TOTAL, Field, TableSpec
from starmart.sources.layouts import MEMBER_COUNTS
from starmart.streaming.runner import StreamSettings, cached, start
from starmart.warehouse import loads
from starmart.warehouse.loads import Load
from starmart.warehouse.store import Warehouse

LIVE_MARKET_SHARE = TableSpec(
    "live_market_share",
    (
        Field("sk_data", DateType()),
        Field("uf"),
        Field("row_count", LongType()),
        Field("total_vidas", LongType()),
        Field("vidas_foco", LongType()),
        Field("market_share_pct", MONEY_TOTAL),
    ),
    natural_key=("sk_data", "uf"),
)

LIVE_LOSS_RATIO = TableSpec(
    "live_loss_ratio",
    (
        Field("registro_ans"),
        Field("trimestre_ref"),
        Field("receita", MONEY_TOTAL),
        Field("despesa", MONEY_TOTAL),
        Field("sinistralidade_pct", MONEY_TOTAL),
        Field("flag_saudavel", IntegerType()),
    ),
    natural_key=("registro_ans", "trimestre_ref"),
    period="trimestre_ref",
)


def track_market_share(
    raw: DataFrame,
    settings: StreamSettings,
    warehouse: Warehouse,
    focus: FocusInsurer = DEFAULT_FOCUS,
) -> StreamingQuery:
    """Maintain the focus insurer's running market share by month and state in `live_market_share`.

    Each micro-batch's totals are added to the stored totals, so the result table is the only state
    and earlier input is never reprocessed. A query with a new checkpoint resets the totals.
    """
    keys = list(LIVE_MARKET_SHARE.natural_key)
    sum_cols = ("row_count", "total_vidas", "vidas_foco")
    share_pct = rounded_percent(col("vidas_foco"), col("total_vidas"))

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        table = warehouse.table(LIVE_MARKET_SHARE)
        if table.has_loaded(load.batch_id):
            return
        totals_df = aggregate_market_totals(
            batch_df, warehouse.star().insurers, focus, load.calendar
        )
        if load.batch_id.batch != "0":
            totals_df = totals_df.unionByName(table.read().select(*keys, *sum_cols))
        merged_df = totals_df.groupBy(keys).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        loads.overwrite(
            table, merged_df.withColumn("market_share_pct", share_pct), load.batch_id
        )

    return start(raw, write_batch, settings)


def aggregate_market_totals(
    raw: DataFrame, insurers: DataFrame, focus: FocusInsurer, calendar: DateRange
) -> DataFrame:
    """Aggregate loadable rows into row, member and focus member counts by month and state."""
    keys = list(LIVE_MARKET_SHARE.natural_key)
    insurer_totals_df = (
        filter_loadable_rows(clean(raw, MEMBER_COUNTS), MEMBERS, calendar)
        .groupBy(*keys, "registro_ans")
        .agg(
            count("*").alias("row_count"),
            measures.total_members().alias("qtd_beneficiarios"),
        )
    )
    return (
        insurer_totals_df.join(insurers, "registro_ans", "left_semi")
        .groupBy(keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            measures.total_members().alias("total_vidas"),
            zeroifnull(measures.focus_members(focus)).alias("vidas_foco"),
        )
    )


def track_loss_ratio(
    raw: DataFrame,
    settings: StreamSettings,
    warehouse: Warehouse,
    rules: Rules = ACCOUNT_RULES,
) -> StreamingQuery:
    """Maintain each insurer's running loss ratio by quarter in `live_loss_ratio`.

    Running totals are kept in Spark's state store. Each micro-batch contains the updated totals of
    the affected insurers, and only their quarter partitions are rewritten.
    """
    keys = list(LIVE_LOSS_RATIO.natural_key)
    valid_df = filter_loadable_rows(clean_ledger(raw, rules), LEDGER, settings.calendar)
    ratios_df = with_health_flag(
        valid_df.groupBy(keys).agg(*measures.statement_totals())
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        table = warehouse.table(LIVE_LOSS_RATIO).create()
        with cached(batch_df) as totals_df:
            quarters = loads.list_periods(totals_df, table.spec)
            matched_df = totals_df.join(
                warehouse.star().insurers, "registro_ans", "left_semi"
            )
            unchanged_df = (
                table.read()
                .filter(table.in_periods(quarters))
                .join(totals_df, keys, "left_anti")
            )
            loads.rewrite_periods(
                table, unchanged_df.unionByName(matched_df), quarters, load.batch_id
            )

    return start(ratios_df, write_batch, settings, "update")
