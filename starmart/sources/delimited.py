"""Parse lines of semicolon-delimited files into records, accounting for every line.

Spark's CSV reader silently replaces undecodable bytes, accepts malformed quoting, and drops other
rows depending on which columns a query selects. It also needs one scan per charset and column
order. Parsing a DataFrame of lines reads all files in one pass, each with its own header and
charset, and records a reason for every rejected line. Multiline records are not supported.
"""

from enum import StrEnum, auto
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    exists,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starmart.operators.joins import join_dimension
from starmart.operators.screening import REASON_COL
from starmart.session import materialize
from starmart.sources.layouts import (
    NAME_SEPARATORS,
    SOURCES,
    HeaderMap,
    Source,
    get_column_aliases,
)

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("source_name", StringType()),
        StructField("charset", StringType()),
        StructField("delivered_at", TimestampType()),
        StructField("line_no", LongType()),
        StructField("line_bytes", BinaryType()),
    ]
)

# Column listing the optional source columns that are missing from a record's file.
MISSING_SOURCE_COLUMNS_COL = "undelivered"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# A field is quoted, with inner quotes doubled, or does not start with a quote. The quantifiers
# are possessive so that matching takes linear time and constant stack on lines of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^;]*+'
_VALID_QUOTING_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:;(?:{_FIELD_PATTERN}))*+\z"

# Salt the header join to handle skew: one file may hold most of a delivery's lines, and the few
# headers are cheap to replicate.
_HEADER_SALTS = 64


class MalformedLineReason(StrEnum):
    """The reason a data line cannot be parsed into a record."""

    HEADER = auto()
    ENCODING = auto()
    QUOTING = auto()
    TOO_FEW_FIELDS = auto()
    TOO_MANY_FIELDS = auto()


def is_data_line() -> Column:
    """Return a predicate matching non-empty lines after the header."""
    return (col("line_no") > 1) & ~col("line_bytes").isin(b"", b"\r")


def parse_headers(lines: DataFrame, header_map: HeaderMap | None = None) -> DataFrame:
    """Parse each file's first line, if present, into `header_texts` and `column_names`.

    `header_fault` is the error that prevents the file from loading, or null for a valid header.
    Headers are validated after `header_map` is applied.
    """
    line_bytes = col("line_bytes")
    bom = lit(_BYTE_ORDER_MARK)
    without_bom = when(
        line_bytes.startswith(bom), substr(line_bytes, lit(4))
    ).otherwise(line_bytes)
    texts = transform("fields", lambda field: when(field != "", field))
    names = transform(
        texts,
        lambda text: translate(
            lower(text), NAME_SEPARATORS, "_" * len(NAME_SEPARATORS)
        ),
    )
    if header_map:
        names = transform(names, lambda name: _apply_header_map(name, header_map))
    header_lines = lines.filter(col("line_no") == 1).withColumn(
        "line_bytes", without_bom
    )
    headers = _split(header_lines).select(
        "file_name",
        "source_name",
        texts.alias("header_texts"),
        names.alias("column_names"),
    )
    return headers.withColumn("header_fault", _get_header_error())


def read_headers(lines: DataFrame, header_map: HeaderMap | None = None) -> DataFrame:
    """Parse and materialize headers so the planner knows they are the small side of a join."""
    return materialize(parse_headers(lines, header_map), "headers")


def list_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per file with its source, delivery time, `data_lines` and `header_fault`."""
    files_df = lines.groupBy("file_name", "source_name", "delivered_at").agg(
        count_if(is_data_line()).alias("data_lines"),
        F.min("line_no").alias("first_line"),
    )
    header_error = when(col("first_line") > 1, "header is missing").otherwise(
        col("header_fault")
    )
    return (
        files_df.join(headers.select("file_name", "header_fault"), "file_name", "left")
        .withColumn("header_fault", header_error)
        .drop("first_line")
    )


def parse_data_lines(
    lines: DataFrame, headers: DataFrame, *header_cols: Column | str
) -> DataFrame:
    """Split data lines into `fields` and set a `reason` on malformed lines.

    `header_cols` are extra columns computed once per header and joined to that file's lines.
    """
    valid_headers = headers.filter(col("header_fault").isNull())
    layouts_df = valid_headers.select(
        "file_name", size("column_names").alias("field_count"), *header_cols
    )
    split_df = _split(lines.filter(is_data_line()))
    joined_df = join_dimension(split_df, layouts_df, ["file_name"], salts=_HEADER_SALTS)
    return joined_df.withColumn(REASON_COL, _get_line_error())


def parse_source_records(
    lines: DataFrame, headers: DataFrame, source: Source
) -> DataFrame:
    """Parse a source's data lines into string columns, keeping raw bytes and a reason if malformed.

    Columns are resolved by name. Extra columns are ignored, and missing optional columns are null
    and listed in `undelivered`. Values are decoded and unquoted, but not trimmed or cast.
    """
    names = source.column_names
    field_indexes = [
        expr(f"int(array_position(column_names, '{n}')) - 1 AS _at_{n}") for n in names
    ]
    missing_cols = array_except(lit(names), "column_names").alias(
        MISSING_SOURCE_COLUMNS_COL
    )
    source_lines = lines.filter(col("source_name") == source.name)
    return parse_data_lines(
        source_lines, headers, *field_indexes, missing_cols
    ).selectExpr(
        "file_name",
        "line_no",
        "source_name",
        "delivered_at",
        *(f"nullif(get(fields, _at_{n}), '') AS {n}" for n in names),
        MISSING_SOURCE_COLUMNS_COL,
        REASON_COL,
        f"nvl2({REASON_COL}, line_bytes, NULL) AS line_bytes",
    )


def read_valid_records(
    lines: DataFrame, headers: DataFrame, source: Source
) -> DataFrame:
    """Return a source's valid records, dropping malformed lines."""
    parsed_df = parse_source_records(lines, headers, source)
    return parsed_df.filter(col(REASON_COL).isNull()).drop(REASON_COL, "line_bytes")


def _apply_header_map(name: Column, header_map: HeaderMap) -> Column:
    alias_cases = [
        when((col("source_name") == source.name) & (name == alias), column)
        for source in header_map
        for alias, column in get_column_aliases(source, header_map).items()
    ]
    return coalesce(*alias_cases, name)


def _split(lines: DataFrame) -> DataFrame:
    """Add `decodable` and `fields`. `fields` is null if the encoding or quoting is invalid."""
    decodable = isnotnull("_text").alias("decodable")
    return (
        lines.withColumn("_content", _strip_carriage_return())
        .withColumn("_text", _decode_line())
        .select(*lines.columns, decodable, _split_fields().alias("fields"))
    )


@cache
def _strip_carriage_return() -> Column:
    """Remove the trailing carriage return, if any, from `line_bytes`."""
    raw = col("line_bytes")
    return when(raw.endswith(lit(b"\r")), substring(raw, 1, length(raw) - 1)).otherwise(
        raw
    )


@cache
def _decode_line() -> Column:
    """Decode the line using its file's charset, returning null if the bytes are invalid."""
    content = col("_content")
    return when(col("charset") == LATIN_1, decode(content, LATIN_1)).otherwise(
        try_validate_utf8(content.cast(StringType()))
    )


@cache
def _split_fields() -> Column:
    """Split the decoded line into unquoted fields.

    Nearly every line has either no quotes or exactly one pair around each field. These take a fast
    path that splits on semicolons, which is much cheaper than matching each field with a regex.
    """
    text = col("_text")
    quote = lit('"')
    separator = lit(";")
    unquoted = replace(text, quote)
    all_quoted = concat(quote, replace(unquoted, separator, lit('";"')), quote)
    matches = regexp_extract_all(
        concat(text, separator), lit(f"({_FIELD_PATTERN});"), 1
    )
    return when((text == unquoted) | (text == all_quoted), split(unquoted, ";")).when(
        text.rlike(_VALID_QUOTING_PATTERN), transform(matches, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


@cache
def _get_line_error() -> Column:
    fields = col("fields")
    expected_count = col("field_count")
    return (
        when(expected_count.isNull(), MalformedLineReason.HEADER.value)
        .when(~col("decodable"), MalformedLineReason.ENCODING.value)
        .when(fields.isNull(), MalformedLineReason.QUOTING.value)
        .when(size(fields) < expected_count, MalformedLineReason.TOO_FEW_FIELDS.value)
        .when(size(fields) > expected_count, MalformedLineReason.TOO_MANY_FIELDS.value)
    )


@cache
def _get_header_error() -> Column:
    names = col("column_names")
    required = coalesce(
        *(when(col("source_name") == s.name, lit(s.required_names)) for s in SOURCES)
    )
    missing = sort_array(array_except(required, names))
    return (
        when(names.isNull(), "header is unreadable")
        .when(exists(names, isnull), "header has an unnamed column")
        .when(size(array_distinct(names)) < size(names), "header repeats a column")
        .when(
            size(missing) > 0, concat(lit("header lacks "), array_join(missing, ", "))
        )
    )
