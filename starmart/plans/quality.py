"""Post-load data quality checks for the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starmart.config import DEFAULT_FOCUS, FocusInsurer
from starmart.errors import CheckFailedError
from starmart.functions import measures
from starmart.functions.ratios import percent, percent_above, percent_below
from starmart.operators import constraints
from starmart.operators.constraints import FAIL, to_check_status
from starmart.operators.reshape import add_label_columns, union_by_name
from starmart.schema import (
    ALL_TABLES,
    FACTS,
    INSURERS,
    LEDGER,
    MEMBERS,
    PLANS,
    TableSpec,
)
from starmart.star import Star

# Quality check thresholds: minimum rows per table, maximum percentage of fact rows with a null
# insurer key, and the plausible range of the market loss ratio.
MIN_ROWS = {INSURERS: 100, PLANS: 10, MEMBERS: 1, LEDGER: 1}
MAX_NULL_KEY_PERCENT = 5
PLAUSIBLE_LOSS_RATIO_RANGE = (20, 200)


def quality_report(
    star: Star,
    focus: FocusInsurer = DEFAULT_FOCUS,
    min_rows: Mapping[TableSpec, int] | None = None,
) -> DataFrame:
    """Return the post-load checks in order, each with its observed value and status.

    `min_rows` replaces all default minimums. Every check is evaluated, in one pass per table;
    `reached` is false for those that come after the first failure.
    """
    row_count = count("*")
    focus_count = count_if(measures.is_focus(focus))
    null_key_count = count_if(isnull("sk_operadora"))
    denominator = greatest(row_count, lit(1))
    null_rate_ok = ~percent_above(null_key_count, denominator, MAX_NULL_KEY_PERCENT)
    expense = zeroifnull(measures.expense())
    revenue = measures.revenue()
    min_ratio, max_ratio = PLAUSIBLE_LOSS_RATIO_RANGE
    ratio_in_range = ~(
        percent_below(expense, revenue, min_ratio)
        | percent_above(expense, revenue, max_ratio)
    )
    minimums = min_rows or MIN_ROWS
    checks = [
        *(
            ("min_rows", spec, row_count, row_count >= minimum)
            for spec, minimum in minimums.items()
        ),
        ("key_present", INSURERS, focus_count, focus_count > 0),
        *(
            ("null_rate", fact, percent(null_key_count, denominator), null_rate_ok)
            for fact in FACTS
        ),
        ("ratio_range", LEDGER, percent(expense, revenue), ratio_in_range),
    ]

    checks_by_table: dict[TableSpec, list[Column]] = {}
    for check_no, (name, spec, observed, passed) in enumerate(checks, start=1):
        check_expr = struct(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            observed.cast("double").alias("observed"),
            to_check_status(passed),
        )
        checks_by_table.setdefault(spec, []).append(check_expr)
    report_df = union_by_name(
        constraints.evaluate(star.table(spec), spec.name, check_exprs)
        for spec, check_exprs in checks_by_table.items()
    )
    return _sort_and_mark_reached(report_df)


def first_failure(report_df: DataFrame) -> str | None:
    """Return a message for the first failed check, or None. Warnings do not count as failures."""
    failed = report_df.filter(col("status") == FAIL).orderBy("check_no").first()
    if failed is None:
        return None
    return (
        f"quality check {failed.check_no}, {failed.check_name} on {failed.table_name}, "
        f"failed with {failed.observed:g}"
    )


def require_quality(report_df: DataFrame) -> None:
    """Raise `CheckFailedError` for the first failed check in the quality report, if any."""
    if message := first_failure(report_df):
        raise CheckFailedError(message)


def constraint_violations(star: Star) -> DataFrame:
    """Count the stored rows that violate each declared constraint, which Parquet cannot enforce."""
    result_dfs = []
    for spec in ALL_TABLES:
        table_df = star.table(spec)
        key_violations = {
            ("unique", ",".join(key)): constraints.repeated_keys(table_df, key)
            for key in (
                spec.natural_key,
                [spec.surrogate_key] if spec.surrogate_key else [],
            )
            if key
        }
        for key, parent in spec.parents.items():
            parent_df = star.table(parent)
            key_violations["foreign_key", key] = constraints.find_orphan_keys(
                table_df, parent_df, [key]
            )
        violation_count = zeroifnull(F.sum("row_count")).alias("violations")
        result_dfs += [
            add_label_columns(
                df.agg(violation_count),
                table_name=spec.name,
                constraint_kind=kind,
                column_name=name,
            )
            for (kind, name), df in key_violations.items()
        ]
        null_counts_df = constraints.null_counts(table_df, spec).withColumnRenamed(
            "null_count", "violations"
        )
        result_dfs.append(add_label_columns(null_counts_df, constraint_kind="not_null"))
        result_dfs.append(
            add_label_columns(
                constraints.size_violations(table_df, spec), constraint_kind="size"
            )
        )
    columns = ["table_name", "constraint_kind", "column_name", "violations"]
    return union_by_name(df.select(columns) for df in result_dfs).select(
        "*", to_check_status(col("violations") == 0)
    )


def _sort_and_mark_reached(report_df: DataFrame) -> DataFrame:
    """Sort the small set of checks by number and mark as `reached` through the first failure."""
    check_no = col("check_no")
    check_struct = struct(check_no, "check_name", "table_name", "observed", "status")
    last_reached = coalesce(
        F.min(when(col("status") == FAIL, check_no)), F.max(check_no)
    )
    return (
        report_df.agg(
            collect_list(check_struct).alias("checks"),
            last_reached.alias("last_reached"),
        )
        .select(inline(sort_array("checks")), "last_reached")
        .withColumn("reached", check_no <= col("last_reached"))
        .drop("last_reached")
    )
