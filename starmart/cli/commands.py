"""CLI command handlers. Each returns a DataFrame to display or save, or None."""

import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Collection
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart.cli.menus import AUDITS, PROFILES, REPORTS, STREAMS, TABLES
from starmart.config import DateRange, FocusInsurer
from starmart.errors import CheckFailedError, SourceError
from starmart.etl import backfills, staging
from starmart.etl.deliveries import load_deliveries
from starmart.etl.publish import publish, publish_global_views
from starmart.etl.refresh import RefreshOptions, check_quality, refresh
from starmart.jobs import inputs
from starmart.jobs.catalogue import JOBS
from starmart.operators.constraints import require_checks_pass
from starmart.operators.reshape import add_label_columns, union_by_name
from starmart.plans import quality, summaries
from starmart.plans.lookups import get_insurer_facts
from starmart.schema import ALL_TABLES, FACTS, SOURCED_TABLES
from starmart.session import new_scratch_path
from starmart.sources.delimited import read_headers
from starmart.sources.files import read_lines
from starmart.sources.layouts import SOURCES, SOURCES_BY_NAME, Batch, Source
from starmart.sources.profiling import require_valid_headers
from starmart.star import Filters
from starmart.streaming.runner import StreamSettings, read_parquet_stream
from starmart.warehouse.export import Database, export, verify_export
from starmart.warehouse.loads import Load
from starmart.warehouse.maintenance import (
    compact,
    ingest_external_files,
    find_unreferenced_files,
)
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import BatchId
from starmart.warehouse.views import save_views

log = logging.getLogger(__name__)


def run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one batch of the four sources, then run the warehouse quality checks."""
    warehouse = Warehouse(spark, args.warehouse)
    calendar = DateRange(*args.calendar)
    load_time = args.load_time or datetime.now(UTC)
    if args.run_id:
        load_time = warehouse.start_of_run(args.run_id, load_time)
    options = RefreshOptions(
        focus=_build_focus(args),
        min_rows=dict(args.min_rows),
        account_rules=args.rules,
        quarter=args.quarter,
        strict=args.strict,
        retry_wait_seconds=args.retry_wait,
    )
    if args.snapshot:
        inputs.adopt_snapshot(warehouse, args.snapshot, *SOURCED_TABLES)
    if args.staged:
        context = Load(
            load_time,
            calendar,
            BatchId("refresh", args.run_id) if args.run_id else None,
        )
        result = refresh(warehouse, _read_staged_batch(spark, args), context, options)
        quality.require_quality(result.quality)
    else:
        lines = read_lines(
            spark, args.files, load_time, SOURCES, args.charset, args.file
        )
        (outcome,) = load_deliveries(
            warehouse, lines, calendar, options, args.run_id, args.headers
        )
        if outcome.refusal:
            raise SourceError(f"the delivery is refused: {outcome.refusal}")
        if outcome.failed_check:
            raise CheckFailedError(outcome.failed_check)
    return summaries.table_row_counts(warehouse.star())


def run_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage one source or all four from a directory of files, without loading them."""
    warehouse = Warehouse(spark, args.warehouse)
    sources = _sources(args)
    lines = _read_source_lines(spark, args, sources)
    return staging.extract(warehouse, lines, sources, header_map=args.headers)


def run_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the charsets, headers or column types of the files in a directory."""
    lines = _read_source_lines(spark, args, _sources(args))
    return _call_with_supported_kwargs(
        PROFILES[args.name], lines, headers=read_headers(lines, args.headers)
    )


def run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a batch's data quality issues or preview its changes, without loading it."""
    star = Warehouse(spark, args.warehouse).star()
    calendar = DateRange(*args.calendar)
    batch = (
        _read_staged_batch(spark, args)
        if args.staged
        else _stage_in_scratch(spark, args)
    )
    return _call_with_supported_kwargs(
        AUDITS[args.name], batch, star=star, calendar=calendar, rules=args.rules
    )


def run_check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the quality checks, save the results and raise an error for the first failure."""
    warehouse = Warehouse(spark, args.warehouse)
    report = check_quality(warehouse, _build_focus(args), dict(args.min_rows))
    quality.require_quality(report)
    if args.constraints:
        require_checks_pass(
            quality.constraint_violations(warehouse.star()), "the check of constraints"
        )
    return report


def run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a report on the warehouse, with optional dashboard filters."""
    filters = Filters(
        args.year,
        args.quarter,
        args.insurer_state,
        args.insurer_type,
        args.contract_type,
    )
    star = Warehouse(spark, args.warehouse).star().sliced(filters)
    return _call_with_supported_kwargs(
        REPORTS[args.name], star, focus=_build_focus(args)
    )


def run_lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch all fact rows for the given insurer registry numbers."""
    return get_insurer_facts(Warehouse(spark, args.warehouse).star(), args.insurers)


def run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query over the warehouse's five tables and two views."""
    publish(spark, Warehouse(spark, args.warehouse).star())
    publish_global_views(spark)
    return spark.sql(args.query)


def run_show(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows of a table, such as the delivery log or a stream's live metrics."""
    return Warehouse(spark, args.warehouse).table(TABLES[args.table]).read()


def run_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a table's quarantined rows or lines with their rejection reasons."""
    return Warehouse(spark, args.warehouse).table(TABLES[args.table]).quarantined()


def run_reclassify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reclassify the ledger with new keyword rules and report balances by old and new group."""
    warehouse = Warehouse(spark, args.warehouse)
    report = backfills.reclassify_ledger(warehouse, args.rules)
    save_views(warehouse)
    return report


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that streams write to the fact tables. Stop the streams first."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in map(warehouse.table, FACTS):
        if args.take_in:
            ingest_external_files(table)
        periods = compact(table, args.target_mib << 20)
        log.info("%s: compacted %d periods", table.spec.name, len(periods))
    save_views(warehouse)


def run_unused(spark: SparkSession, args: Namespace) -> DataFrame:
    """List data files no longer referenced by any table. Run only when no load is in progress."""
    tables = map(Warehouse(spark, args.warehouse).table, TABLES.values())
    return union_by_name(
        add_label_columns(find_unreferenced_files(table), table_name=table.spec.name)
        for table in tables
    )


def run_views(spark: SparkSession, args: Namespace) -> None:
    """Save a SQL script that exposes the current table snapshots and views to other sessions."""
    log.info(
        "the views are defined in %s", save_views(Warehouse(spark, args.warehouse))
    )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the five tables to a SQL database and verify them by reading them back."""
    database = Database(args.url, args.properties, args.schema, args.connections)
    star = Warehouse(spark, args.warehouse).star()
    verify_export(star, export(star, database, ALL_TABLES), ALL_TABLES)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process Parquet files as they arrive in an inbox directory, keeping the views up to date."""
    start_stream, schema = STREAMS[args.name]
    stream_df = read_parquet_stream(spark, args.inbox, schema, args.bytes_per_batch)
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_tables()
    settings = StreamSettings(
        args.checkpoint,
        args.interval,
        calendar=DateRange(*args.calendar),
        after_batch=lambda: save_views(warehouse),
    )

    def find_headers() -> DataFrame:
        return read_headers(
            spark.read.schema(schema).parquet(args.inbox, recursiveFileLookup=True)
        )

    kwargs = {
        "focus": _build_focus(args),
        "rules": args.rules,
        "find_headers": find_headers,
    }
    _call_with_supported_kwargs(
        start_stream, stream_df, settings, warehouse, **kwargs
    ).awaitTermination()
    save_views(warehouse)


def run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job on a data directory without modifying its contents."""
    return JOBS[args.name](spark, args.data)


def _build_focus(args: Namespace) -> FocusInsurer:
    return FocusInsurer(
        args.focus,
        args.focus_name,
        args.focus_state,
        args.brand,
        args.brand_label,
        args.peer_type,
    )


def _sources(args: Namespace) -> Collection[Source]:
    return [SOURCES_BY_NAME[args.source]] if args.source else SOURCES


def _read_source_lines(
    spark: SparkSession, args: Namespace, sources: Collection[Source]
) -> DataFrame:
    return read_lines(
        spark, args.files, datetime.now(UTC), sources, args.charset, args.file
    )


def _read_staged_batch(spark: SparkSession, args: Namespace) -> Batch:
    return inputs.read_raw_batch(spark, args.staged, header_map=args.headers)


def _stage_in_scratch(spark: SparkSession, args: Namespace) -> Batch:
    """Stage the source files in a scratch directory so the warehouse is not modified."""
    lines = _read_source_lines(spark, args, SOURCES)
    headers = read_headers(lines, args.headers)
    require_valid_headers(headers)
    return staging.stage(
        Warehouse(spark, new_scratch_path(spark, "staging")), lines, headers
    )


def _call_with_supported_kwargs(
    function: Callable, *args: object, **kwargs: object
) -> Any:
    """Call the function, dropping any keyword arguments not named in its signature."""
    parameters = inspect.signature(function).parameters
    return function(
        *args, **{name: kwargs[name] for name in kwargs.keys() & parameters}
    )
