"""Compaction and other file maintenance that leaves rows unchanged. Stop other writers first."""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    regexp_extract,
    regexp_replace,
)

from starmart.filesystem import FileSystem
from starmart.functions.measures import control_total
from starmart.operators.reshape import union_by_name
from starmart.session import run_concurrently, new_scratch_path
from starmart.warehouse.loads import by_period, list_periods, write_periods
from starmart.warehouse.table import Folders, Period, Table, is_managed_path

TARGET_FILE_BYTES = 128 << 20
# On-disk bytes sorted per task. Rows are roughly 20 times larger in memory.
SORT_CHUNK_BYTES = 4 << 20

_MAX_CONCURRENT_PERIODS = 16


def ingest_external_files(table: Table) -> None:
    """Copy a fact table's external data into the sorted, partitioned layout that loads write."""
    external = {
        path: excluded
        for path, excluded in table.folders.mixed.items()
        if not is_managed_path(path)
    }
    if external:
        df = table.scan(Folders(mixed=external), table.spec.struct)
        new_folders = write_periods(
            table, by_period(df, table.spec), list_periods(df, table.spec)
        )
        managed = {
            path: excluded
            for path, excluded in table.folders.mixed.items()
            if is_managed_path(path)
        }
        table.commit(replace(table.folders, mixed=managed) + new_folders)


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    piece_bytes: int = SORT_CHUNK_BYTES,
) -> list[Period]:
    """Compact each period partition whose average file size is under half the target size.

    Return the rewritten periods. Compacted files may compress well enough to be undersized again,
    so this repeats until no partition needs compaction. Each task sorts about `piece_bytes` of
    on-disk data, regardless of the partition or target size.
    """
    compacted = {}
    while sizes := _find_fragmented_periods(table, target_bytes):
        compact_period = partial(
            _compact_period, table, table.read(), target_bytes, piece_bytes
        )
        jobs = (partial(compact_period, period, size) for period, size in sizes.items())
        new_folders = run_concurrently(
            table.spark, *jobs, at_once=_MAX_CONCURRENT_PERIODS
        )
        table.commit(sum(new_folders, table.folders.without(sizes)))
        compacted |= sizes
    return list(compacted)


def get_period_file_stats(table: Table) -> DataFrame:
    """Return each fact period's file count, and control totals that maintenance must preserve."""
    spec = table.spec
    period_label = col(spec.period).cast("string").alias("period_label")
    df = table.read().withColumn("file", input_file_name())
    return df.groupBy(lit(spec.name).alias("table_name"), period_label).agg(
        count("*").alias("row_count"),
        F.min(spec.surrogate_key).alias("min_key"),
        F.max(spec.surrogate_key).alias("max_key"),
        control_total(spec.control),
        count_distinct("file").alias("files"),
    )


def find_unreferenced_files(table: Table) -> DataFrame:
    """Return the `path` and `bytes` of data files not referenced by the current table version.

    File age is not checked, so the result includes files from loads still in progress.
    """
    spark = table.spark
    data_dir = f"{table.root}/data"
    if not FileSystem(spark, data_dir).exists(data_dir):
        return spark.createDataFrame([], "path string, bytes long")
    files_df = spark.read.format("binaryFile").load(data_dir, recursiveFileLookup=True)
    relative_path = regexp_extract("path", r".*/(data/load=.*)", 1)
    parent_dir = regexp_replace(relative_path, r"/[^/]*$", "")
    referenced = [
        *table.folders.by_period,
        *table.folders.mixed,
        *table.folders.quarantine,
    ]
    unreferenced_df = files_df.filter(
        ~relative_path.isin(referenced) & ~parent_dir.isin(referenced)
    )
    return unreferenced_df.select("path", col("length").alias("bytes"))


def _compact_period(
    table: Table,
    stored: DataFrame,
    target_bytes: int,
    piece_bytes: int,
    period: Period,
    size: int,
) -> Folders:
    """Sort a period in small range partitions, then coalesce them in order into new files."""
    spark, spec = table.spark, table.spec
    # Including the surrogate key lets a large insurer's rows be split across range partitions.
    sort_cols = [*spec.order, spec.surrogate_key]
    df = stored.filter(table.in_periods([period]))
    chunks_df = df.repartitionByRange(
        math.ceil(size / min(piece_bytes, target_bytes)), *sort_cols
    )
    scratch_dir = new_scratch_path(spark, "sorted-pieces")
    chunks_df.sortWithinPartitions(sort_cols).write.parquet(scratch_dir)

    fs = FileSystem(spark, scratch_dir)
    reader = spark.read.schema(spec.struct)
    # File names sort in range order. A single scan of the directory would order the files by size.
    sorted_df = union_by_name(
        reader.parquet(f"{scratch_dir}/{name}") for name in fs.names(scratch_dir)
    )
    # Sorted rows compress better, so they may need fewer files than their original size suggests.
    _, sorted_size = fs.extent(scratch_dir)
    num_files = math.ceil(min(size, sorted_size) / target_bytes)
    return table.write_period(sorted_df.coalesce(num_files), period)


def _find_fragmented_periods(table: Table, target_bytes: int) -> dict[Period, int]:
    """Return the size in bytes of each period partition that has too many small files."""
    # A fact table's managed mixed folders only hold rows whose period is an empty string.
    mixed = table.folders.mixed.items()
    blank_period_paths = {
        path: ""
        for path, excluded in mixed
        if is_managed_path(path) and "" not in excluded
    }
    file_stats = {}
    for path, period in (table.folders.by_period | blank_period_paths).items():
        file_stats.setdefault(period, []).append(table.extent(path))
    totals = {
        period: map(sum, zip(*stats, strict=True))
        for period, stats in file_stats.items()
    }
    return {
        period: size
        for period, (num_files, size) in totals.items()
        if num_files > max(1, 2 * size / target_bytes)
    }
