"""Aggregate expressions for dashboard measures, usable with any grouping or filter.

Measures return null when there are no rows to sum, so visuals show a blank instead of zero.
Focus insurer measures require `registro_ans` in addition to the fact columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when, zeroifnull

from starmart.config import FocusInsurer
from starmart.functions.accounts import CLAIMS, REVENUE
from starmart.functions.ratios import percent, percent_above
from starmart.schema import MONEY_TOTAL

# Loss ratio thresholds, in percent, above which an insurer has critical or warning status.
CRITICAL_RATIO = 90
WARNING_RATIO = 75

# Loss ratio statuses and their display colours.
CRITICAL = "CRÍTICO"
WARNING = "ATENÇÃO"
HEALTHY = "OK"
STATUS_COLOURS = {CRITICAL: "#E74C3C", WARNING: "#F39C12", HEALTHY: "#27AE60"}


def is_focus(focus: FocusInsurer) -> Column:
    """Return whether a row belongs to the focus insurer."""
    return col("registro_ans") == focus.key


def focus_label(focus: FocusInsurer, default_label: str = "Mercado") -> Column:
    """Return the legend label: the focus insurer's name, or `default_label` for other insurers."""
    return when(is_focus(focus), focus.name).otherwise(default_label)


def total_members() -> Column:
    """Sum member counts across all months in the group."""
    return F.sum("qtd_beneficiarios")


def focus_members(focus: FocusInsurer) -> Column:
    """Return `total_members` for the focus insurer only."""
    return F.sum(when(is_focus(focus), col("qtd_beneficiarios")))


def focus_market_share(focus: FocusInsurer, undefined: float | None = None) -> Column:
    """Return the focus insurer's percentage of all members, or `undefined` for an empty market."""
    return percent(focus_members(focus), total_members(), undefined)


def active_insurers() -> Column:
    """Return the exact distinct count of insurers, including those with zero members."""
    return count_distinct("sk_operadora")


def market_cards(focus: FocusInsurer) -> list[Column]:
    """Return the four market KPIs, aliased to the column names the dashboard expects."""
    return [
        total_members().alias("total_vidas"),
        focus_members(focus).alias("vidas_foco"),
        focus_market_share(focus).alias("market_share_pct"),
        active_insurers().alias("operadoras_ativas"),
    ]


def balance_in_group(group: str, condition: Column | None = None) -> Column:
    """Return the closing balance for rows matching the account group and `condition`, else null."""
    in_group = col("grupo_conta") == group
    return when(
        in_group if condition is None else in_group & condition, col("vl_saldo_final")
    )


def closing_balance(group: str, condition: Column | None = None) -> Column:
    """Sum the closing balances of an account group, optionally filtered by `condition`."""
    return F.sum(balance_in_group(group, condition)).cast(MONEY_TOTAL)


def revenue(condition: Column | None = None) -> Column:
    """Sum premium revenue.

    Pass `is_focus(focus)` as `condition` to limit this or the measures below to the focus insurer.
    """
    return closing_balance(REVENUE, condition)


def expense(condition: Column | None = None) -> Column:
    """Sum claims expense."""
    return closing_balance(CLAIMS, condition)


def result(condition: Column | None = None) -> Column:
    """Return revenue minus claims expense. A null operand is treated as 0 unless both are null."""
    total_revenue = revenue(condition)
    total_expense = expense(condition)
    return coalesce(total_revenue - total_expense, total_revenue, -total_expense).cast(
        MONEY_TOTAL
    )


def loss_ratio(
    condition: Column | None = None, undefined: float | None = None
) -> Column:
    """Return claims expense as a percentage of revenue, or `undefined` for zero or null revenue."""
    return percent(expense(condition), revenue(condition), undefined)


def finance_cards() -> list[Column]:
    """Return the four finance KPIs, aliased to the column names the dashboard expects."""
    return [
        revenue().alias("receita"),
        expense().alias("despesa"),
        result().alias("resultado"),
        loss_ratio().alias("sinistralidade_pct"),
    ]


def statement_totals() -> list[Column]:
    """Return revenue and claims expense for tabular reports, with null totals replaced by 0."""
    return [
        zeroifnull(revenue()).alias("receita"),
        zeroifnull(expense()).alias("despesa"),
    ]


def healthy_flag(total_expense: Column, total_revenue: Column) -> Column:
    """Return 1 if the exact loss ratio is at most `CRITICAL_RATIO`, or 0 if higher or undefined."""
    return when(
        ~percent_above(total_expense, total_revenue, CRITICAL_RATIO), 1
    ).otherwise(0)


def ratio_status(total_expense: Column, total_revenue: Column) -> Column:
    """Return the status for the exact loss ratio. An undefined ratio is treated as healthy."""
    return (
        when(percent_above(total_expense, total_revenue, CRITICAL_RATIO), CRITICAL)
        .when(percent_above(total_expense, total_revenue, WARNING_RATIO), WARNING)
        .otherwise(HEALTHY)
    )


def status_colour(status: Column) -> Column:
    """Map a `ratio_status` value to its dashboard colour."""
    return coalesce(
        *(when(status == name, colour) for name, colour in STATUS_COLOURS.items())
    )


def control_total(column: str | None) -> Column:
    """Sum a column to reconcile two copies of a table. Return null if there is nothing to sum."""
    return (
        (F.sum(column) if column else lit(None))
        .cast(MONEY_TOTAL)
        .alias("control_total")
    )
