"""Dry-run previews of a load's changes, useful because the tables keep no history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starmart.config import DEFAULT_CALENDAR, DateRange
from starmart.functions.accounts import ACCOUNT_RULES, Rules
from starmart.functions.measures import statement_totals
from starmart.operators.reshape import add_label_columns, union_by_name
from starmart.operators.screening import filter_loadable_rows, get_reject_reason
from starmart.plans.cleaning import build_dimension_rows, screen_ledger, screen_members
from starmart.plans.finance import rounded_loss_ratio
from starmart.schema import LEDGER, MEMBERS, TableSpec
from starmart.session import materialize
from starmart.sources.layouts import (
    BALANCES,
    CATALOGUE,
    MEMBER_COUNTS,
    REGISTRY,
    Batch,
    Source,
)
from starmart.star import Star


def periods_to_replace(
    batch: Batch, star: Star, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Report whether loading the batch would `replace`, `add` or `keep` each fact table period.

    Even a partial batch overwrites its whole period, so `insurers_lost` counts the insurers that
    have rows in a replaced period now and would have none afterwards.
    """
    screened_by_fact = {
        MEMBERS: screen_members(batch[MEMBER_COUNTS], star.insurers),
        # Skip the account classification rules, since account groups do not affect periods.
        LEDGER: screen_ledger(batch[BALANCES], star.insurers, rules={}),
    }
    return union_by_name(
        _plan_period_actions(
            star.table(fact), filter_loadable_rows(df, fact, calendar), fact
        )
        for fact, df in screened_by_fact.items()
    )


def insurer_changes(batch: Batch, star: Star) -> DataFrame:
    """Preview the upsert action and changed columns for each stored or incoming insurer."""
    return _diff_dimension(batch, star, REGISTRY)


def plan_changes(batch: Batch, star: Star) -> DataFrame:
    """Preview the upsert action and changed columns for each stored or incoming plan."""
    return _diff_dimension(batch, star, CATALOGUE)


def restatement_impact(
    batch: Batch,
    star: Star,
    calendar: DateRange = DEFAULT_CALENDAR,
    rules: Rules = ACCOUNT_RULES,
) -> DataFrame:
    """Compare each insurer's stored and incoming totals in the quarters the batch would reload.

    The batch is aggregated first, so that only its quarters are read from the stored ledger.
    """
    grain = ["trimestre_ref", "sk_operadora"]

    def compute_totals(df: DataFrame, prefix: str) -> DataFrame:
        totals_df = df.groupBy(grain).agg(*statement_totals())
        metrics_df = totals_df.select(
            *grain,
            col("receita").alias(f"{prefix}_receita"),
            col("despesa").alias(f"{prefix}_despesa"),
            rounded_loss_ratio().alias(f"{prefix}_ratio_pct"),
        )
        return materialize(
            metrics_df.join(star.insurers_with(), "sk_operadora"), f"{prefix}-totals"
        )

    screened_df = screen_ledger(batch[BALANCES], star.insurers, rules)
    new_df = compute_totals(filter_loadable_rows(screened_df, LEDGER, calendar), "new")
    old_df = compute_totals(star.ledger.filter(_build_quarter_filter(new_df)), "old")
    reloaded_df = new_df.filter(_build_quarter_filter(old_df))
    metrics = ("receita", "despesa", "ratio_pct")
    same_revenue = col("old_receita").eqNullSafe(col("new_receita"))
    same_expense = col("old_despesa").eqNullSafe(col("new_despesa"))
    return old_df.join(reloaded_df, [*grain, "registro_ans"], "full").select(
        "trimestre_ref",
        "registro_ans",
        *(f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")),
        (~(same_revenue & same_expense)).alias("restated"),
    )


def _plan_period_actions(
    stored_df: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    grain = [spec.period, "sk_operadora"]
    is_stored = col("is_stored")
    stored_rows = col("stored_rows")
    batch_rows = col("batch_rows")
    is_replaced = (stored_rows > 0) & (batch_rows > 0)
    action = when(is_replaced, "replace").when(batch_rows > 0, "add").otherwise("keep")
    return (
        add_label_columns(stored_df.select(grain), is_stored=True)
        .union(add_label_columns(batch.select(grain), is_stored=False))
        .groupBy(grain)
        .agg(
            count_if(is_stored).alias("stored_rows"),
            count_if(~is_stored).alias("batch_rows"),
        )
        .groupBy(spec.period)
        .agg(
            F.sum(stored_rows).alias("stored_rows"),
            F.sum(batch_rows).alias("batch_rows"),
            count_if(batch_rows == 0).alias("only_stored"),
        )
        .select(
            lit(spec.name).alias("table_name"),
            col(spec.period).cast("string").alias("period_label"),
            stored_rows,
            batch_rows,
            action.alias("load_action"),
            when(is_replaced, col("only_stored")).otherwise(0).alias("insurers_lost"),
        )
    )


def _diff_dimension(batch: Batch, star: Star, source: Source) -> DataFrame:
    spec = source.target
    incoming_df = build_dimension_rows(batch[source], source)
    join_keys = list(spec.natural_key)
    value_cols = [name for name in incoming_df.columns if name not in join_keys]
    reject_reason = get_reject_reason(spec, incoming_df.columns).alias("fault")
    old_df = star.table(spec).select(
        *join_keys, spec.surrogate_key, struct(value_cols).alias("old")
    )
    new_df = incoming_df.select(
        *join_keys, struct(value_cols).alias("new"), reject_reason
    )
    is_unchanged = {
        name: col("old")[name].eqNullSafe(col("new")[name]) for name in value_cols
    }
    changed_cols = concat_ws(
        ",", *(when(~is_unchanged[name], name) for name in value_cols)
    )
    change_kind = (
        when(isnull("new"), "absent")
        .when(isnotnull("fault"), "unfit")
        .when(isnull("old"), "insert")
        .when(changed_cols != "", "update")
        .otherwise("same")
    )
    return (
        old_df.join(new_df, join_keys, "full")
        .withColumn("change_kind", change_kind)
        .withColumn(
            "changed_columns", when(col("change_kind") == "update", changed_cols)
        )
        .select(*join_keys, spec.surrogate_key, "change_kind", "changed_columns")
    )


def _build_quarter_filter(totals_df: DataFrame) -> Column:
    """Build a filter on the quarters in `totals_df` that can be pushed down to the scan.

    The calendar range bounds the number of quarters collected to the driver.
    """
    (quarters,) = totals_df.agg(collect_set("trimestre_ref")).first()
    return col("trimestre_ref").isin(quarters)
