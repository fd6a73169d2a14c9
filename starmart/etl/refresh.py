"""The monthly refresh: dimensions, then facts, then views and quality checks.

Each step is a single idempotent commit, so it is safe to retry a step or restart an interrupted
refresh.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from starmart.config import DEFAULT_FOCUS, FocusInsurer
from starmart.etl.publish import publish
from starmart.functions.accounts import ACCOUNT_RULES, Rules
from starmart.functions.text import is_missing_marker
from starmart.operators.merge import set_where
from starmart.plans.audits import require_clean_batch
from starmart.plans.calendar import build_calendar
from starmart.plans.cleaning import (
    POSITION_COL,
    validate_dimension,
    screen_ledger,
    screen_members,
)
from starmart.plans.quality import quality_report
from starmart.schema import (
    CALENDAR,
    FACTS,
    INSURERS,
    LEDGER,
    MEMBERS,
    PLANS,
    Field,
    TableSpec,
)
from starmart.session import run_concurrently, with_retries
from starmart.sources.layouts import (
    BALANCES,
    CATALOGUE,
    MEMBER_COUNTS,
    REGISTRY,
    SOURCES,
    Batch,
    require_columns,
)
from starmart.warehouse import loads
from starmart.warehouse.loads import Load, LoadReport
from starmart.warehouse.store import Warehouse
from starmart.warehouse.views import save_views

QUALITY_CHECKS = TableSpec(
    "quality_checks",
    (
        Field("check_no", IntegerType()),
        Field("check_name"),
        Field("table_name"),
        Field("observed", DoubleType()),
        Field("status"),
        Field("reached", BooleanType()),
    ),
)


@dataclass(frozen=True)
class RefreshOptions:
    """Refresh settings. `strict` rejects the whole batch instead of quarantining invalid rows."""

    focus: FocusInsurer = DEFAULT_FOCUS
    min_rows: Mapping[TableSpec, int] | None = None
    account_rules: Rules = field(default_factory=lambda: ACCOUNT_RULES)
    quarter: str | None = None
    strict: bool = False
    retries: int = 2
    retry_wait_seconds: float = 0


DEFAULT_OPTIONS = RefreshOptions()


@dataclass(frozen=True)
class RefreshResult:
    """The load reports and the saved quality report. A failed check does not roll back any load."""

    loads: tuple[LoadReport, ...]
    quality: DataFrame


def refresh(
    warehouse: Warehouse,
    batch: Batch,
    context: Load,
    options: RefreshOptions = DEFAULT_OPTIONS,
) -> RefreshResult:
    """Load one batch of the four sources into the warehouse, creating tables as needed.

    Fact foreign keys are resolved against the insurers and plans accepted from this batch, so rows
    for an insurer no longer in the registry are quarantined. Set a `batch_id` on `context` so that
    a restart skips the tables already loaded.
    """
    for source in SOURCES:
        require_columns(batch[source], source)
    if options.strict:
        require_clean_batch(batch, context.calendar)
    warehouse.create_tables()

    def run_steps(*steps: Callable[[], Any]) -> list[Any]:
        retry_kwargs = {
            "retries": options.retries,
            "wait_seconds": options.retry_wait_seconds,
        }
        return run_concurrently(
            warehouse.spark, *(partial(with_retries, s, **retry_kwargs) for s in steps)
        )

    calendar_report, (insurers, insurer_report), (plans, plan_report) = run_steps(
        lambda: load_calendar(warehouse, context),
        lambda: load_insurers(warehouse, batch[REGISTRY], context),
        lambda: load_plans(warehouse, batch[CATALOGUE], context),
    )
    fact_reports = run_steps(
        lambda: load_members(warehouse, batch[MEMBER_COUNTS], insurers, plans, context),
        lambda: load_ledger(
            warehouse,
            batch[BALANCES],
            insurers,
            context,
            options.account_rules,
            options.quarter,
        ),
    )
    quality_report, *_ = run_steps(
        lambda: check_quality(warehouse, options.focus, options.min_rows),
        lambda: publish(warehouse.spark, warehouse.star()),
        lambda: save_views(warehouse),
    )
    return RefreshResult(
        (calendar_report, insurer_report, plan_report, *fact_reports), quality_report
    )


def load_calendar(warehouse: Warehouse, context: Load) -> LoadReport:
    """Upsert the load's calendar range, plus any other dates referenced by stored facts."""
    facts = [table.read() for table in map(warehouse.table, FACTS) if table.exists]
    calendar_df = build_calendar(warehouse.spark, context.calendar, facts)
    return LoadReport(
        CALENDAR.name,
        loads.upsert(warehouse.table(CALENDAR).create(), calendar_df, context),
    )


def load_insurers(
    warehouse: Warehouse, raw_df: DataFrame, context: Load
) -> tuple[DataFrame, LoadReport]:
    """Upsert the registry and clear leftover `nan` trade names in a single commit.

    Returns the accepted insurers with their surrogate keys, and the load report.
    """
    table = warehouse.table(INSURERS)
    validated = validate_dimension(raw_df, REGISTRY)
    return loads.load_dimension(
        table, validated, context, POSITION_COL, clear_missing_names
    )


def clear_missing_names(insurers: DataFrame) -> DataFrame:
    """Replace `nan` trade names left by earlier loads with null."""
    is_missing = is_missing_marker(col("nome_fantasia"))
    return set_where(insurers, is_missing, {"nome_fantasia": lit(None)})


def load_plans(
    warehouse: Warehouse, raw_df: DataFrame, context: Load
) -> tuple[DataFrame, LoadReport]:
    """Upsert the catalogue. Returns the accepted plans with their keys, and the load report."""
    validated = validate_dimension(raw_df, CATALOGUE)
    return loads.load_dimension(
        warehouse.table(PLANS), validated, context, POSITION_COL
    )


def load_members(
    warehouse: Warehouse,
    raw_df: DataFrame,
    insurers: DataFrame,
    plans: DataFrame | None,
    context: Load,
) -> LoadReport:
    """Overwrite the months covered by the incoming member counts."""
    validated = screen_members(raw_df, insurers, plans, context.calendar)
    return loads.replace_periods(warehouse.table(MEMBERS), validated, context)


def load_ledger(
    warehouse: Warehouse,
    raw_df: DataFrame,
    insurers: DataFrame,
    context: Load,
    rules: Rules = ACCOUNT_RULES,
    quarter: str | None = None,
) -> LoadReport:
    """Overwrite the quarters covered by the incoming balances."""
    validated = screen_ledger(raw_df, insurers, rules, quarter, context.calendar)
    return loads.replace_periods(warehouse.table(LEDGER), validated, context)


def check_quality(
    warehouse: Warehouse,
    focus: FocusInsurer = DEFAULT_FOCUS,
    min_rows: Mapping[TableSpec, int] | None = None,
) -> DataFrame:
    """Run the quality checks, save the report in the warehouse and return it."""
    table = warehouse.table(QUALITY_CHECKS)
    loads.overwrite(table, quality_report(warehouse.star(), focus, min_rows))
    return table.read()
