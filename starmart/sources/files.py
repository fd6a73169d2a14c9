"""Read a folder of source files into a DataFrame of numbered lines."""

import re
from collections import Counter
from collections.abc import Collection
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from starmart.errors import SourceError
from starmart.filesystem import FileSystem
from starmart.operators.joins import join_dimension
from starmart.session import materialize
from starmart.sources.delimited import LINE_SCHEMA
from starmart.sources.layouts import (
    BALANCES,
    CATALOGUE,
    MEMBER_COUNTS,
    REGISTRY,
    SOURCES,
    Source,
)
from starmart.sources.profiling import detect_charsets

# File name patterns for sources whose files are not listed explicitly. Each matches the source
# name or the name under which the regulator publishes that dataset.
FILE_PATTERNS = {
    REGISTRY: r"operadoras|cadop",
    CATALOGUE: r"produtos",
    MEMBER_COUNTS: r"beneficiarios|pda-024",
    BALANCES: r"financeiro|^[1-4]T\d{4}",
}
TEXT_FILE_PATTERN = r"\.(csv|txt)(\.gz|\.bz2)?$"

_SPLIT_KEYS = ["file_name", "split_start"]


class DeliveredFile(NamedTuple):
    """Metadata for an input file. If `charset` is omitted, it is detected from the file's bytes."""

    name: str
    source: Source
    delivered_at: datetime
    charset: str | None = None


def read_lines(
    spark: SparkSession,
    folder: str,
    delivered_at: datetime,
    sources: Collection[Source] = SOURCES,
    charset: str | None = None,
    explicit_files: Collection[tuple[Source, str]] = (),
) -> DataFrame:
    """Discover the files of one delivery and read them with `read_files`.

    Sources not listed in `explicit_files` are matched by file name pattern. Raises `SourceError`
    if a source has no file or a file matches multiple sources.
    """
    unlisted_sources = [
        source for source in SOURCES if source not in dict(explicit_files)
    ]
    explicit_names = {name for _, name in explicit_files}
    source_files = list(explicit_files)
    for name in FileSystem(spark, folder).names(folder):
        if name not in explicit_names and re.search(
            TEXT_FILE_PATTERN, name, re.IGNORECASE
        ):
            matching_sources = (
                s
                for s in unlisted_sources
                if re.search(FILE_PATTERNS[s], name, re.IGNORECASE)
            )
            source_files += [(source, name) for source in matching_sources]
    if missing := [
        source.name for source in sources if source not in dict(source_files)
    ]:
        raise SourceError(f"{folder} holds no file of source {', '.join(missing)}")
    selected_names = {name for source, name in source_files if source in sources}
    files = [
        DeliveredFile(n, source, delivered_at, charset)
        for source, n in source_files
        if n in selected_names
    ]
    return read_files(spark, folder, files)


def read_files(
    spark: SparkSession, folder: str, files: Collection[DeliveredFile]
) -> DataFrame:
    """Read each line of the given files exactly once, as raw bytes.

    Large files are read in parallel splits, and line numbers are offset by the line counts of the
    preceding splits. Raises `SourceError` if a file is missing or listed under multiple sources.
    """
    files = list(dict.fromkeys(files))
    if not files:
        return spark.createDataFrame([], LINE_SCHEMA)
    fs = FileSystem(spark, folder)
    name_counts = Counter(file.name for file in files)
    for name, count in name_counts.items():
        if count > 1:
            source_names = " and ".join(
                file.source.name for file in files if file.name == name
            )
            raise SourceError(f"{name} is ambiguous: it could belong to {source_names}")
    if missing := sorted(set(name_counts) - set(fs.names(folder))):
        raise SourceError(f"{folder} holds no file {', '.join(missing)}")
    empty_files = [name for name in name_counts if fs.size(f"{folder}/{name}") == 0]
    raw_lines = materialize(
        _scan_lines(spark, folder, list(name_counts), empty_files), "lines"
    )

    splits_df = _compute_first_line_numbers(raw_lines).join(
        _build_file_listing(spark, files), "file_name"
    )
    if not all(file.charset for file in files):
        charsets_df = detect_charsets(raw_lines).select("file_name", "detected_charset")
        charset = coalesce("charset", "detected_charset")
        splits_df = splits_df.join(charsets_df, "file_name").withColumn(
            "charset", charset
        )
    line_no = col("first_line_no") + col("read_order") - col("first_read")
    joined_df = join_dimension(
        raw_lines, materialize(splits_df, "splits"), _SPLIT_KEYS, "inner"
    )
    return joined_df.withColumn("line_no", line_no).select(LINE_SCHEMA.names)


def _build_file_listing(spark: SparkSession, files: list[DeliveredFile]) -> DataFrame:
    columns = {
        "file_name": [file.name for file in files],
        "source_name": [file.source.name for file in files],
        "charset": pa.array([file.charset for file in files], pa.string()),
        "delivered_at": [file.delivered_at.astimezone(UTC) for file in files],
    }
    return spark.createDataFrame(pa.table(columns))


def _scan_lines(
    spark: SparkSession, folder: str, file_names: list[str], empty_files: list[str]
) -> DataFrame:
    """Read lines with their read order. Empty files get a blank header so they are not dropped."""
    paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{folder}/{name}") for name in file_names
    ]
    lines = spark.read.text(paths, lineSep="\n").select(
        _decode_file_name(col("_metadata.file_name")).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").cast("binary").alias("line_bytes"),
    )
    if not empty_files:
        return lines
    return lines.union(
        spark.createDataFrame([(name, 0, 0, b"") for name in empty_files], lines.schema)
    )


def _decode_file_name(name: Column) -> Column:
    """Decode a URI-encoded file name reported by Spark, preserving literal plus signs."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _compute_first_line_numbers(raw_lines: DataFrame) -> DataFrame:
    splits_df = raw_lines.groupBy(_SPLIT_KEYS).agg(
        F.count("*").alias("lines"), F.min("read_order").alias("first_read")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    return splits_df.withColumn("first_line_no", running_total - col("lines") + 1).drop(
        "lines"
    )
