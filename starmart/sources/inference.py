"""Infer column types from a sample of each file and report the data loss they would cause.

Lines are parsed in one pass and aggregated into value format counts per block of consecutive
lines. A format is in the sample if it first occurs at or before the sample's last line, and running
totals over the blocks locate that line's block. This avoids extracting the sample or sorting files.
"""

from enum import IntEnum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)

from starmart.functions.parsing import ISO_DAY
from starmart.operators.screening import REASON_COL
from starmart.session import materialize
from starmart.sources.delimited import parse_data_lines

SAMPLE_RECORDS = 50_000

_BLOCK_LINES = 16_384
_BLOCK_KEYS = ["file_name", "block"]


class _ValueFormat(IntEnum):
    INTEGER = auto()
    ZERO_LED_INTEGER = auto()
    NUMBER = auto()
    DAY = auto()
    TEXT = auto()


# Candidate types, narrowest first, and the value formats that each accepts.
_FORMATS_BY_TYPE = {
    "bigint": [_ValueFormat.INTEGER, _ValueFormat.ZERO_LED_INTEGER],
    "double": [
        _ValueFormat.INTEGER,
        _ValueFormat.ZERO_LED_INTEGER,
        _ValueFormat.NUMBER,
    ],
    "date": [_ValueFormat.DAY],
    "string": list(_ValueFormat),
}


def infer_types(
    lines: DataFrame, headers: DataFrame, sample: int = SAMPLE_RECORDS
) -> DataFrame:
    """Infer column types from each file's first records and count values a cast would corrupt.

    `misfits` counts later values incompatible with the inferred type, and `lost_zeros` counts codes
    that would lose leading zeros as integers. Loads read every column as a string to avoid both.
    """
    format_counts_df = materialize(
        _count_formats(_parse_valid_records(lines, headers)), "value-shapes"
    )
    columns_df = headers.filter(col("header_fault").isNull()).select(
        "file_name", posexplode("column_names").alias("index", "column_name")
    )
    file_formats_df = format_counts_df.groupBy("file_name", "index", "shape").agg(
        F.sum("values").alias("values"), F.min("first_line").alias("first_line")
    )
    return (
        columns_df.join(file_formats_df, ["file_name", "index"], "left")
        .join(
            _find_sample_cutoffs(lines, headers, format_counts_df, sample),
            "file_name",
            "left",
        )
        .groupBy("file_name", "column_name")
        .agg(*_build_inference_aggregates())
    )


def _parse_valid_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return parse_data_lines(lines, headers).filter(col(REASON_COL).isNull())


def _compute_block_id() -> Column:
    return floor(col("line_no") / _BLOCK_LINES).alias("block")


def _count_formats(records_df: DataFrame) -> DataFrame:
    """Return the value count and first line number per file, block, field index and format."""
    exploded_fields = posexplode_outer("fields").alias("index", "value")
    return (
        records_df.select("file_name", "line_no", exploded_fields)
        .groupBy(
            "file_name",
            _compute_block_id(),
            "index",
            _detect_format(col("value")).alias("shape"),
        )
        .agg(count("*").alias("values"), F.min("line_no").alias("first_line"))
    )


def _detect_format(value: Column) -> Column:
    """Classify a value as a `_ValueFormat`, returning null if it is empty."""
    has_leading_zero = value.startswith("0") & (value != "0")
    integer_format = when(has_leading_zero, _ValueFormat.ZERO_LED_INTEGER).otherwise(
        _ValueFormat.INTEGER
    )
    # Numbers and dates start with a digit or a minus sign, so they sort between "-" and ":".
    is_text = (value < "-") | (value > ":")
    return (
        when(value == "", None)
        .when(is_text, _ValueFormat.TEXT)
        .when(value.rlike(r"^-?\d{1,18}\z"), integer_format)
        .when(value.rlike(r"^-?\d+(?:\.\d+)?\z"), _ValueFormat.NUMBER)
        .when(
            value.rlike(rf"^{ISO_DAY}\z") & value.try_cast("date").isNotNull(),
            _ValueFormat.DAY,
        )
        .otherwise(_ValueFormat.TEXT)
    )


def _find_sample_cutoffs(
    lines: DataFrame, headers: DataFrame, format_counts_df: DataFrame, sample: int
) -> DataFrame:
    """Return the `last_sampled` line number of each file with at least `sample` records.

    Only the block containing the cutoff is parsed again.
    """
    record_count = col("records")
    running_total = F.sum(record_count).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    cutoff_blocks_df = (
        format_counts_df.filter(col("index") == 0)
        .groupBy(_BLOCK_KEYS)
        .agg(F.sum("values").alias("records"))
        .withColumn("wanted", sample - (running_total - record_count))
        .filter(col("wanted").between(1, record_count))
    )
    row_number = F.row_number().over(Window.partitionBy(_BLOCK_KEYS).orderBy("line_no"))
    return (
        _parse_valid_records(
            lines.select("*", _compute_block_id()).join(cutoff_blocks_df, _BLOCK_KEYS),
            headers,
        )
        .withColumn("place", row_number)
        .filter(col("place") == col("wanted"))
        .select("file_name", col("line_no").alias("last_sampled"))
    )


def _build_inference_aggregates() -> list[Column]:
    """Build the aggregates for a column's inferred type, value count and data loss counts."""
    value_format = col("shape")
    in_sample = isnull("last_sampled") | (col("first_line") <= col("last_sampled"))
    type_checks = {
        dtype: value_format.isin(formats) for dtype, formats in _FORMATS_BY_TYPE.items()
    }

    def count_values_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("values"))))

    candidate_types = [
        when(bool_and(when(in_sample, is_valid)), dtype)
        for dtype, is_valid in type_checks.items()
    ]
    inferred_type = coalesce(*candidate_types, lit("string"))
    mismatch_counts = [
        when(inferred_type == dtype, count_values_if(~is_valid))
        for dtype, is_valid in type_checks.items()
    ]
    leading_zero_count = count_values_if(value_format == _ValueFormat.ZERO_LED_INTEGER)
    return [
        inferred_type.alias("inferred_type"),
        count_values_if(value_format.isNotNull()).alias("value_count"),
        coalesce(*mismatch_counts).alias("misfits"),
        when(inferred_type == "bigint", leading_zero_count)
        .otherwise(0)
        .alias("lost_zeros"),
    ]
