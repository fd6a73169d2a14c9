"""Jobs for lenient parsing, staging and profiling of source files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starmart.etl import staging
from starmart.jobs.inputs import read_source_lines, create_trial_warehouse
from starmart.sources import inference, profiling
from starmart.sources.delimited import read_valid_records, parse_headers, read_headers
from starmart.sources.layouts import BALANCES, SOURCES, Source


def extract_sources(
    spark: SparkSession, data_dir: str, sources: Collection[Source] = SOURCES
) -> DataFrame:
    """Stage valid source records and report staged and rejected line counts per file."""
    warehouse = create_trial_warehouse(spark, data_dir)
    return staging.extract(
        warehouse, read_source_lines(spark, data_dir), sources, allow_missing=True
    )


def csv_scan_lenient(
    spark: SparkSession, data_dir: str, source: Source = BALANCES
) -> DataFrame:
    """Read a source's valid records as strings, regardless of file encoding or column order."""
    lines_df = read_source_lines(spark, data_dir)
    records_df = read_valid_records(lines_df, read_headers(lines_df), source)
    return records_df.select("file_name", "line_no", *source.column_names)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines skipped by lenient parsing, with their raw bytes and rejection reason."""
    lines_df = read_source_lines(spark, data_dir)
    warehouse = create_trial_warehouse(spark, data_dir)
    return staging.quarantine_lines(warehouse, lines_df, read_headers(lines_df))


def csv_detect_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's encoding (UTF-8 or Latin-1) and compare it with the declared encoding."""
    return profiling.charset_report(read_source_lines(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from a sample of each file and report where casting would lose data."""
    lines_df = read_source_lines(spark, data_dir)
    return inference.infer_types(lines_df, read_headers(lines_df))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against its source schema for missing, extra or duplicate columns."""
    lines_df = read_source_lines(spark, data_dir)
    return profiling.header_report(lines_df, parse_headers(lines_df))


def check_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's file and line counts, and any reason a refresh would reject it."""
    lines_df = read_source_lines(spark, data_dir)
    return profiling.delivery_report(lines_df, parse_headers(lines_df))
