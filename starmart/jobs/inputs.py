"""Readers for the input tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.config import TRIAL_LOAD_TIME
from starmart.plans.calendar import build_calendar
from starmart.schema import CALENDAR, INSURERS, LEDGER, MEMBERS, PLANS, TableSpec
from starmart.session import run_concurrently, new_scratch_path
from starmart.sources.delimited import LINE_SCHEMA
from starmart.sources.layouts import (
    SOURCES,
    Batch,
    HeaderMap,
    Source,
    get_column_aliases,
    normalize_columns,
)
from starmart.star import Star
from starmart.warehouse.loads import Load
from starmart.warehouse.store import Warehouse

SNAPSHOT_TABLES = {
    INSURERS: "stored_insurers",
    PLANS: "stored_plans",
    MEMBERS: "stored_members",
    LEDGER: "stored_ledger",
}
LINES_TABLE = "source_lines"

TRIAL_LOAD = Load(TRIAL_LOAD_TIME)


def table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_snapshot(spark: SparkSession, data_dir: str) -> Star:
    """Read the warehouse snapshot. It stores no calendar, so one is generated to cover its facts."""

    def read_table(spec: TableSpec) -> DataFrame:
        if spec is CALENDAR:
            return build_calendar(spark, facts=[star.members, star.ledger])
        return spark.read.schema(spec.struct).parquet(
            table_path(data_dir, SNAPSHOT_TABLES[spec])
        )

    star = Star(read_table)
    return star


def raw(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    header_map: HeaderMap | None = None,
) -> DataFrame:
    """Read a source's raw table and normalize column names, without adding missing columns."""
    raw_df = spark.read.parquet(table_path(data_dir, source.raw_table))
    return normalize_columns(raw_df, get_column_aliases(source, header_map))


def read_raw_batch(
    spark: SparkSession,
    data_dir: str,
    *sources: Source,
    header_map: HeaderMap | None = None,
) -> Batch:
    """Read the raw tables for the given sources, defaulting to all four."""
    sources = sources or SOURCES
    read_tasks = (
        partial(raw, spark, data_dir, source, header_map) for source in sources
    )
    return dict(zip(sources, run_concurrently(spark, *read_tasks), strict=True))


def read_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the source files."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(data_dir, LINES_TABLE))


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a warehouse in scratch space, seeded with the given snapshot tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    adopt_snapshot(warehouse, data_dir, *specs)
    return warehouse


def adopt_snapshot(warehouse: Warehouse, data_dir: str, *specs: TableSpec) -> None:
    """Create missing warehouse tables that reference the snapshot's files without copying them."""
    for spec in specs:
        warehouse.table(spec).create(adopt=table_path(data_dir, SNAPSHOT_TABLES[spec]))
