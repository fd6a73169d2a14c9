"""Stage each source's valid records as strings and quarantine its malformed lines."""

from collections.abc import Collection
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from starmart.errors import SourceError
from starmart.operators.reshape import union_by_name
from starmart.operators.screening import REASON_COL
from starmart.schema import Field, TableSpec
from starmart.session import run_concurrently
from starmart.sources.delimited import (
    MISSING_SOURCE_COLUMNS_COL,
    list_files,
    read_headers,
    parse_data_lines,
    parse_source_records,
)
from starmart.sources.layouts import SOURCES, Batch, HeaderMap, Source
from starmart.warehouse.loads import overwrite
from starmart.warehouse.store import Warehouse

_LINEAGE_FIELDS = (
    Field("file_name", required=True),
    Field("line_no", LongType(), required=True),
)

REJECTED_LINES = TableSpec(
    "rejected_lines",
    (
        *_LINEAGE_FIELDS,
        Field("source_name"),
        Field(REASON_COL),
        Field("line_bytes", BinaryType()),
    ),
)


@cache
def staging_spec(source: Source) -> TableSpec:
    """Return a source's staging table spec. File name and line number preserve record order."""
    source_fields = tuple(Field(name) for name in source.column_names)
    fields = (
        *_LINEAGE_FIELDS,
        *source_fields,
        Field(MISSING_SOURCE_COLUMNS_COL, ArrayType(StringType())),
    )
    return TableSpec(f"staging_{source.name}", fields, quarantine=REJECTED_LINES.fields)


def extract(
    warehouse: Warehouse,
    lines_df: DataFrame,
    sources: Collection[Source] = SOURCES,
    allow_missing: bool = False,
    header_map: HeaderMap | None = None,
) -> DataFrame:
    """Stage the sources and return a report of staged and rejected line counts per file.

    Raises `SourceError` if a source has no files, unless `allow_missing` is set. Files with an
    invalid header are not staged and are flagged in the report.
    """
    if not allow_missing:
        _require_sources(lines_df, sources)
    headers_df = read_headers(lines_df, header_map)
    return _build_staging_report(
        warehouse, lines_df, headers_df, stage(warehouse, lines_df, headers_df, sources)
    )


def stage(
    warehouse: Warehouse,
    lines_df: DataFrame,
    headers_df: DataFrame,
    sources: Collection[Source] = SOURCES,
    keep_quarantine: bool = False,
) -> Batch:
    """Overwrite each source's staging table with its parsed records and return the staged data.

    If `keep_quarantine` is set, append rejected lines to the quarantine instead of overwriting it.
    """

    def stage_source(source: Source) -> DataFrame:
        table = warehouse.table(staging_spec(source))
        records_df = parse_source_records(lines_df, headers_df, source).drop(
            "delivered_at"
        )
        overwrite(table, records_df, keep_quarantine=keep_quarantine)
        return table.read()

    staged_dfs = run_concurrently(
        warehouse.spark, *(partial(stage_source, source) for source in sources)
    )
    return dict(zip(sources, staged_dfs, strict=True))


def quarantine_lines(
    warehouse: Warehouse, lines_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Write rejected lines from all sources to a single table, without staging valid records."""
    table = warehouse.table(REJECTED_LINES)
    rejected_df = parse_data_lines(lines_df, headers_df).filter(
        col(REASON_COL).isNotNull()
    )
    overwrite(table, rejected_df.select(REJECTED_LINES.columns))
    return table.read()


def _require_sources(lines_df: DataFrame, sources: Collection[Source]) -> None:
    presence_exprs = [bool_or(col("source_name") == source.name) for source in sources]
    presence_flags = lines_df.agg(*presence_exprs).first()
    missing = [
        source.name
        for source, has_file in zip(sources, presence_flags, strict=True)
        if not has_file
    ]
    if missing:
        raise SourceError(f"there is no file of source {', '.join(missing)}")


def _build_staging_report(
    warehouse: Warehouse,
    lines_df: DataFrame,
    headers_df: DataFrame,
    staged_batch: Batch,
) -> DataFrame:
    """Count total, staged and rejected data lines for each file of the staged sources.

    Every data line is either staged or quarantined, so the raw bytes do not need a second scan.
    """
    outcome_dfs = []
    for source, staged_df in staged_batch.items():
        null_count = sum(isnull(name).cast("int") for name in source.column_names)
        outcome_dfs.append(staged_df.select("file_name", null_count.alias("nulls")))
        outcome_dfs.append(
            warehouse.table(staging_spec(source)).quarantined().select("file_name")
        )
    counts_df = (
        union_by_name(outcome_dfs)
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            count("nulls").alias("staged_rows"),
            F.sum("nulls").alias("null_values"),
        )
    )
    source_lines_df = lines_df.filter(
        col("source_name").isin([source.name for source in staged_batch])
    )
    return (
        list_files(source_lines_df, headers_df)
        .drop("data_lines")
        .join(counts_df, "file_name", "left")
        .fillna(0, ["data_lines", "staged_rows", "null_values"])
        .select(
            "file_name",
            "source_name",
            "delivered_at",
            isnull("header_fault").alias("header_ok"),
            "data_lines",
            "staged_rows",
            (col("data_lines") - col("staged_rows")).alias("rejected_lines"),
            "null_values",
        )
    )
