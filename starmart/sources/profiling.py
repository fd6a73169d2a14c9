"""Profile source files before loading: charset, header validity and delivery completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    is_valid_utf8,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from starmart.operators.constraints import require_no_violations
from starmart.sources.delimited import LATIN_1, UTF_8, list_files
from starmart.sources.layouts import SOURCES, Source


def detect_charsets(lines: DataFrame, *file_cols: str) -> DataFrame:
    """Detect each file's charset from its bytes. `file_cols` are file-level columns to keep.

    Accented Latin-1 text is almost never valid UTF-8. Detection uses a majority vote of the
    non-ASCII lines, so a few corrupt lines do not cause a UTF-8 file to be misclassified.
    """
    text = col("line_bytes").cast(StringType())
    is_invalid_utf8 = ~is_valid_utf8(text)
    is_non_ascii = is_invalid_utf8 | (length(text) < octet_length(text))
    counts_df = lines.groupBy("file_name", *file_cols).agg(
        count("*").alias("line_count"),
        count_if(is_non_ascii).alias("non_ascii_lines"),
        count_if(is_invalid_utf8).alias("invalid_utf8_lines"),
    )
    is_latin1 = col("invalid_utf8_lines") * 2 > col("non_ascii_lines")
    return counts_df.withColumn(
        "detected_charset", when(is_latin1, LATIN_1).otherwise(UTF_8)
    )


def charset_report(lines: DataFrame) -> DataFrame:
    """Report each file's detected charset and whether it matches the declared charset."""
    matches_declared = col("detected_charset") == col("charset")
    return (
        detect_charsets(lines, "charset")
        .withColumn("as_declared", matches_declared)
        .drop("charset")
    )


def header_report(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compare each header with its source layout to report missing, extra and duplicate columns."""
    fields_df = headers.select(
        "file_name",
        "header_texts",
        posexplode("column_names").alias("index", "column_name"),
    )
    actual_df = (
        fields_df.filter(col("column_name").isNotNull())
        .groupBy("file_name", "column_name")
        .agg(
            count("*").cast("int").alias("occurrences"),
            (F.min("index") + 1).alias("field_no"),
            min_by(get("header_texts", "index"), "index").alias("header_text"),
        )
    )
    layout = coalesce(
        *(when(col("source_name") == s.name, _build_layout_array(s)) for s in SOURCES)
    )
    files_df = lines.select("file_name", "source_name").distinct()
    expected_df = files_df.select("file_name", inline(layout))
    occurrences = col("occurrences")
    requirement = col("need")
    return (
        actual_df.join(expected_df, ["file_name", "column_name"], "full")
        .fillna({"occurrences": 0, "need": "extra"})
        .withColumn(
            "blocks_load",
            (occurrences > 1) | ((occurrences == 0) & (requirement == "required")),
        )
    )


def delivery_report(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Report file and line counts per delivery.

    `refusal` describes any missing source or invalid header that blocks the load.
    """
    missing_sources = array_except(
        lit([s.name for s in SOURCES]), collect_set("source_name")
    )
    missing_error = concat(lit("no file of source "), array_join(missing_sources, ", "))
    first_header_error = F.min(concat("file_name", lit(": "), "header_fault"))
    rejection_reason = concat_ws(
        "; ", when(size(missing_sources) > 0, missing_error), first_header_error
    )
    return (
        list_files(lines, headers)
        .groupBy("delivered_at")
        .agg(
            count("*").alias("files"),
            count("header_fault").alias("faulty_files"),
            F.sum("data_lines").alias("data_lines"),
            when(rejection_reason != "", rejection_reason).alias("refusal"),
        )
    )


def require_valid_headers(headers: DataFrame) -> None:
    """Raise an error identifying the file if any parsed header is invalid."""
    invalid_df = headers.filter(col("header_fault").isNotNull())
    require_no_violations(
        invalid_df.select("file_name", "header_fault"), "the check of headers"
    )


def _build_layout_array(source: Source) -> Column:
    columns = [
        struct(
            lit(column.name).alias("column_name"),
            lit("required" if column.required else "optional").alias("need"),
            lit(column.feeds).cast(StringType()).alias("stored_column"),
        )
        for column in source.columns
    ]
    return array(*columns)
