"""Chart of accounts: description classification, group totals and the account hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from starmart.functions import measures
from starmart.functions.accounts import (
    ACCOUNT_RULES,
    CLAIMS,
    REVENUE,
    Rules,
    account_group,
)
from starmart.functions.dates import fact_quarter, fact_year
from starmart.operators.hierarchy import roll_up, aggregate_nodes
from starmart.plans.finance import aggregate_ledger_by_insurer, rounded_loss_ratio
from starmart.schema import MONEY_TOTAL
from starmart.session import materialize
from starmart.star import Star

# An insurer files one statement per date, and each statement has its own account hierarchy.
STATEMENT_KEYS = ["sk_operadora", "sk_data"]
ACCOUNT_CODE_COL = "cd_conta_contabil"


def classify_descriptions(
    raw_ledger: DataFrame, rules: Rules = ACCOUNT_RULES
) -> DataFrame:
    """Return each distinct description's group and row count. Rules run once per description."""
    description_counts = raw_ledger.groupBy("descricao").agg(
        count("*").alias("row_count")
    )
    group = account_group(col("descricao"), rules)
    return description_counts.select(
        "descricao", group.alias("grupo_conta"), "row_count"
    )


def account_group_totals(star: Star) -> DataFrame:
    """Return closing balances per insurer and calendar quarter, with one column per account group.

    `outros` is the remainder after the named groups, so the five columns sum to `closing_total`.
    """
    group_balances = {
        group.lower(): measures.closing_balance(group) for group in ACCOUNT_RULES
    }
    totals = [
        *(zeroifnull(balance).alias(name) for name, balance in group_balances.items()),
        F.sum("vl_saldo_inicial").alias("opening_total"),
        F.sum("vl_saldo_final").alias("closing_total"),
    ]
    other_balance = (
        (col("closing_total") - sum(map(col, group_balances)))
        .cast(MONEY_TOTAL)
        .alias("outros")
    )
    quarter_cols = [fact_year(), fact_quarter()]
    return aggregate_ledger_by_insurer(
        star.ledger, star.insurers_with(), quarter_cols, totals
    ).select(
        "registro_ans",
        "ano",
        "trimestre",
        *group_balances,
        other_balance,
        "opening_total",
        "closing_total",
    )


def leaf_loss_ratio(star: Star) -> DataFrame:
    """Compute each statement's loss ratio over all accounts and over leaf accounts only.

    Parent balances include those of their children, so the standard ratio double-counts some amounts.
    """
    amounts = {
        "receita": measures.balance_in_group(REVENUE),
        "despesa": measures.balance_in_group(CLAIMS),
    }
    accounts = aggregate_nodes(star.ledger, STATEMENT_KEYS, ACCOUNT_CODE_COL, amounts)
    totals = []
    for amount_col in amounts:
        leaf_total = zeroifnull(F.sum(when(col("is_leaf"), col(amount_col))))
        totals.append(zeroifnull(F.sum(amount_col)).cast(MONEY_TOTAL).alias(amount_col))
        totals.append(leaf_total.cast(MONEY_TOTAL).alias(f"leaf_{amount_col}"))
    return aggregate_ledger_by_insurer(
        accounts, star.insurers_with(), ["sk_data"], totals
    ).select(
        "registro_ans",
        "sk_data",
        "receita",
        "despesa",
        rounded_loss_ratio().alias("sinistralidade_pct"),
        "leaf_receita",
        "leaf_despesa",
        rounded_loss_ratio("leaf_despesa", "leaf_receita").alias(
            "leaf_sinistralidade_pct"
        ),
    )


def account_tree_rollup(star: Star) -> DataFrame:
    """Roll up each statement's hierarchy; `gap` is an account's balance minus its leaf total."""
    entries_with_code = star.ledger.filter(col(ACCOUNT_CODE_COL) != "")
    accounts = aggregate_nodes(
        entries_with_code,
        STATEMENT_KEYS,
        ACCOUNT_CODE_COL,
        {"balance": col("vl_saldo_final")},
    )
    tree = roll_up(
        materialize(accounts, "accounts"), STATEMENT_KEYS, ACCOUNT_CODE_COL, "balance"
    )
    return tree.withColumn(
        "gap", (col("balance") - col("leaf_total")).cast(MONEY_TOTAL)
    )
