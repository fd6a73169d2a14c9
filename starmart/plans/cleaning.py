"""Transform raw source text into dimension and fact rows.

The `screen_*` functions keep every row and flag the invalid ones, so that a load can quarantine
them. Use `starmart.operators.screening.filter_valid_with_metrics` to keep only the valid rows.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from starmart.config import DateRange
from starmart.errors import SourceError
from starmart.functions.accounts import ACCOUNT_RULES, Rules, account_group
from starmart.functions.dates import quarter_tag
from starmart.functions.parsing import PARSED_MONEY, parse_money
from starmart.operators.joins import (
    CLUSTER_ID_COL,
    join_dimensions_by_period,
    join_dimensions,
)
from starmart.operators.merge import ABSENT_COLUMNS_COL
from starmart.operators.ranking import deduplicate_keep_last
from starmart.operators.screening import (
    REASON_COL,
    RECORD_COL,
    RejectReason,
    filter_valid_with_metrics,
    flag_rejected_rows,
    finalize_validation,
    filter_valid_rows,
)
from starmart.schema import INSURERS, LOAD_TIME_COL, PLANS, TableSpec
from starmart.sources.delimited import MISSING_SOURCE_COLUMNS_COL
from starmart.sources.layouts import (
    BALANCES,
    CATALOGUE,
    MEMBER_COUNTS,
    REGISTRY,
    Source,
    SourceColumn,
    require_columns,
)
from starmart.tuning import isolate_codegen, is_broadcastable

# Sort key that preserves the original file order of a dimension source's rows.
POSITION_COL = "position"


def clean(raw: DataFrame, source: Source) -> DataFrame:
    """Parse raw rows into typed columns with warehouse names, keeping the raw text in `record`.

    Missing optional columns are omitted. Unparseable values fall back to the column's default,
    or null. An existing `dt_carga` column is preserved.
    """
    require_columns(raw, source)
    return raw.select(*_build_cleaned_columns(source, raw.schema))


def validate_dimension(raw: DataFrame, source: Source) -> DataFrame:
    """Clean the registry or catalogue and flag blank keys. Duplicate keys are kept."""
    blank_key_checks = [
        when(isnull(key), f"{RejectReason.BLANK_KEY}: {key}")
        for key in source.target.natural_key
    ]
    return flag_rejected_rows(clean(raw, source), coalesce(*blank_key_checks))


def build_dimension_rows(
    raw: DataFrame, source: Source, observation: Observation | None = None
) -> DataFrame:
    """Return the last cleaned row per key in file order. Blank keys are dropped and counted."""
    valid_df = filter_valid_with_metrics(validate_dimension(raw, source), observation)
    return deduplicate_keep_last(valid_df, source.target.natural_key, POSITION_COL)


def get_plans_by_delivery(registry: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each delivery's plans, with insurer attributes from the same delivery's registry.

    Both inputs are file records with `delivered_at`. Within a delivery, duplicate keys are resolved
    by keeping the entire last row.
    """

    def get_latest_records(records: DataFrame, source: Source) -> DataFrame:
        timestamped_df = records.withColumnRenamed("delivered_at", LOAD_TIME_COL)
        valid_df = filter_valid_rows(validate_dimension(timestamped_df, source))
        return deduplicate_keep_last(
            valid_df, [LOAD_TIME_COL, *source.target.natural_key], POSITION_COL
        )

    insurers = get_latest_records(registry, REGISTRY).withColumn("listed", lit(True))
    return (
        get_latest_records(catalogue, CATALOGUE)
        .join(insurers, [LOAD_TIME_COL, "registro_ans"], "left")
        .select(
            col(LOAD_TIME_COL).alias("delivered_at"),
            *PLANS.natural_key,
            "nome_plano",
            "tipo_contratacao",
            isnotnull("listed").alias("insurer_known"),
            "modalidade",
            "municipio",
        )
    )


def screen_members(
    raw: DataFrame,
    insurers: DataFrame,
    plans: DataFrame | None = None,
    calendar: DateRange | None = None,
) -> DataFrame:
    """Convert member counts to fact rows. Rows with an unknown plan are kept, with a null plan key.

    Omit `plans` to skip that join when `sk_produto` is not needed. The rows are shuffled at most
    once. Loads pass `calendar` so that rows are validated right after the insurer lookup, valid
    rows drop their raw text, and any shuffle also clusters the rows by month.
    """
    insurer_keys = _keys_of(insurers, INSURERS)
    initial_lookups = {INSURERS.natural_key: insurer_keys}
    deferred_lookups = {}
    if plans is not None:
        lookups = (
            deferred_lookups if is_broadcastable(insurer_keys) else initial_lookups
        )
        lookups[PLANS.natural_key] = _keys_of(plans, PLANS)
    df = _flag_unmatched(
        _add_surrogate_keys(
            clean(raw, MEMBER_COUNTS), initial_lookups, MEMBER_COUNTS, calendar
        )
    )
    if calendar is not None:
        df = finalize_validation(df, MEMBER_COUNTS.target, calendar)
    return _select_table_columns(
        _add_surrogate_keys(df, deferred_lookups, MEMBER_COUNTS, calendar),
        MEMBER_COUNTS.target,
    )


def clean_ledger(
    raw: DataFrame, rules: Rules = ACCOUNT_RULES, quarter: str | None = None
) -> DataFrame:
    """Clean balances and add the account group and quarter tag, still keyed by `registro_ans`.

    If given, `quarter` overrides the date-derived tag for all rows.
    """
    tag = lit(quarter) if quarter else quarter_tag(col("sk_data"))
    group = isolate_codegen(account_group(col("descricao_conta"), rules))
    return clean(raw, BALANCES).withColumns(
        {"grupo_conta": group, "trimestre_ref": tag}
    )


def screen_ledger(
    raw: DataFrame,
    insurers: DataFrame,
    rules: Rules = ACCOUNT_RULES,
    quarter: str | None = None,
    calendar: DateRange | None = None,
) -> DataFrame:
    """Convert balances to ledger fact rows. With `calendar`, any shuffle clusters them by quarter."""
    insurer_keys = {INSURERS.natural_key: _keys_of(insurers, INSURERS)}
    df = _add_surrogate_keys(
        clean_ledger(raw, rules, quarter), insurer_keys, BALANCES, calendar
    )
    return _select_table_columns(_flag_unmatched(df), BALANCES.target)


@cache
def _build_cleaned_columns(source: Source, given: StructType) -> tuple[Column, ...]:
    """Build the cleaning expressions for a source and its input schema.

    Cached because building them takes many JVM calls and streams need them for every micro-batch.
    """
    present_columns = [
        column for column in source.columns if column.name in given.names
    ]
    defaults = {field.name: field.default for field in source.target.fields}
    is_file_source = MISSING_SOURCE_COLUMNS_COL in given.names
    exprs = []
    for column in (column for column in present_columns if column.feeds):
        value = _clean_column(column, given[column.name].dataType)
        if defaults[column.feeds] is not None:
            value = coalesce(value, lit(defaults[column.feeds]))
        if is_file_source and column.clean and not column.required:
            value = when(
                ~array_contains(MISSING_SOURCE_COLUMNS_COL, column.name), value
            )
        exprs.append(value.alias(column.via or column.feeds))
    if source.target.natural_key:
        exprs.append(_build_row_position(given.names).alias(POSITION_COL))
        if is_file_source:
            exprs.append(_get_absent_columns(source).alias(ABSENT_COLUMNS_COL))
    if LOAD_TIME_COL in given.names:
        exprs.append(col(LOAD_TIME_COL))
    return *exprs, struct([column.name for column in present_columns]).alias(RECORD_COL)


def _clean_column(column: SourceColumn, input_type: DataType) -> Column:
    value = col(column.name)
    if not isinstance(input_type, StringType):
        # Cast numeric amounts directly: as text, the decimal point parses as a thousands separator.
        if column.clean is parse_money:
            return value.try_cast(PARSED_MONEY)
        value = value.cast(StringType())
    return isolate_codegen(column.clean(value)) if column.clean else value


def _build_row_position(columns: list[str]) -> Column:
    if "row_no" in columns:
        return col("row_no")
    if {"file_name", "line_no"} <= set(columns):
        return struct("file_name", "line_no")
    raise SourceError(
        "rows of a dimension need row_no, or file_name and line_no, to be ordered"
    )


def _get_absent_columns(source: Source) -> Column:
    """Return the warehouse names of the columns missing from each row's source file."""
    names = [
        when(array_contains(MISSING_SOURCE_COLUMNS_COL, column.name), column.feeds)
        for column in source.columns
        if not column.required
    ]
    return array_compact(array(*names))


def _keys_of(dimension: DataFrame, spec: TableSpec) -> DataFrame:
    return dimension.select(*spec.natural_key, spec.surrogate_key)


def _add_surrogate_keys(
    df: DataFrame,
    dimensions: dict[tuple[str, ...], DataFrame],
    source: Source,
    calendar: DateRange | None,
) -> DataFrame:
    """Look up surrogate keys. Rows outside the calendar share one period to keep cardinality low."""
    if calendar is None:
        return join_dimensions(df, dimensions)
    in_calendar = col("sk_data").between(calendar.start, calendar.end)
    return join_dimensions_by_period(
        df, dimensions, when(in_calendar, col(source.target.period))
    )


def _flag_unmatched(df: DataFrame) -> DataFrame:
    """Flag the rows with an unparseable period or an unknown insurer."""
    reason = when(isnull("sk_data"), RejectReason.UNREADABLE_PERIOD.value).when(
        isnull("sk_operadora"), RejectReason.UNKNOWN_INSURER.value
    )
    return flag_rejected_rows(df, reason)


def _select_table_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    input_columns = df.columns
    output_columns = [
        name for name in (*spec.columns, CLUSTER_ID_COL) if name in input_columns
    ]
    return df.select(*output_columns, REASON_COL, RECORD_COL)
