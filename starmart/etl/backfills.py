"""Backfills that correct stored rows. Each is a single commit, and rerunning it is a no-op."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.functions.accounts import Rules, account_group
from starmart.functions.text import is_missing_marker
from starmart.plans.cleaning import clean
from starmart.schema import INSURERS, LEDGER, MONEY_TOTAL, PLANS
from starmart.session import materialize
from starmart.sources.layouts import MEMBER_COUNTS
from starmart.warehouse import loads
from starmart.warehouse.loads import Load
from starmart.warehouse.store import Warehouse


def repair_trade_names(warehouse: Warehouse) -> None:
    """Replace `nan` trade names left by earlier loads with null."""
    is_missing = is_missing_marker(col("nome_fantasia"))
    loads.update_where(
        warehouse.table(INSURERS), is_missing, {"nome_fantasia": lit(None)}
    )


def add_placeholder_plans(
    warehouse: Warehouse, member_counts: DataFrame, context: Load
) -> None:
    """Insert a placeholder plan for each code in the member counts that the dimension lacks."""
    loads.insert_if_absent(
        warehouse.table(PLANS), clean(member_counts, MEMBER_COUNTS), context
    )


def reclassify_ledger(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Reassign account groups using `rules` and report balances by quarter, old and new group.

    The group depends only on the account description, so the distinct descriptions are enough to
    find the quarters to rewrite and to compare the old and new ledgers without a row-level join.
    """
    table = warehouse.table(LEDGER)
    description = col("descricao_conta")
    new_group = account_group(description, rules)
    grouped = table.read().groupBy(
        LEDGER.period, description, col("grupo_conta").alias("old_group")
    )
    totals = grouped.agg(
        count("*").alias("rows"), F.sum("vl_saldo_final").alias("balance")
    )
    old_totals = materialize(totals, "wordings")

    quarters = loads.list_periods(
        old_totals, LEDGER, ~new_group.eqNullSafe(col("old_group"))
    )
    if quarters:
        affected_df = table.read().filter(table.in_periods(quarters))
        loads.rewrite_periods(
            table, affected_df.withColumn("grupo_conta", new_group), quarters
        )

    updated_df = table.read().select(
        description.alias("wording"), col("grupo_conta").alias("new_group")
    )
    return (
        old_totals.join(updated_df.distinct(), description.eqNullSafe(col("wording")))
        .groupBy(LEDGER.period, "old_group", "new_group")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("balance").cast(MONEY_TOTAL).alias("closing_total"),
        )
    )
