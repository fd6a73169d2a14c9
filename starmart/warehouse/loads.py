"""Table write operations: upsert, append, partition overwrite and update. Each is one commit."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    input_file_name,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starmart.config import DEFAULT_CALENDAR, DateRange
from starmart.errors import BatchRejectedError
from starmart.operators.joins import CLUSTER_ID_COL
from starmart.operators.merge import (
    ABSENT_COLUMNS_COL,
    generate_dimension_key,
    generate_fact_key,
    set_where,
    update_matched_rows,
)
from starmart.operators.ranking import deduplicate_keep_last
from starmart.operators.screening import (
    REASON_COL,
    RECORD_COL,
    RejectReason,
    finalize_validation,
    filter_loadable_rows,
    get_reject_reason,
    reason_counts,
)
from starmart.schema import LOAD_TIME_COL, TableSpec
from starmart.session import materialize
from starmart.warehouse.table import BatchId, Folders, Period, Table

log = logging.getLogger(__name__)

RepairFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Load:
    """The timestamp, calendar and batch id of a load. A `batch_id` makes the load idempotent."""

    time: datetime
    calendar: DateRange = DEFAULT_CALENDAR
    batch_id: BatchId | None = None


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded rows and of quarantined rows by reject reason."""

    table: str
    rows: int = 0
    quarantined: dict[str, int] = field(default_factory=dict)
    already_loaded: bool = False

    def __str__(self) -> str:
        if self.already_loaded:
            return f"{self.table}: holds this batch already"
        reasons = ", ".join(
            f"{count} {reason}" for reason, count in self.quarantined.items()
        )
        return f"{self.table}: loaded {self.rows} rows, quarantined {reasons or 'none'}"


def conform_to_schema(
    rows: DataFrame, spec: TableSpec, load_time: datetime
) -> DataFrame:
    """Cast rows to the table's schema, filling missing columns with their defaults."""
    schema = rows.schema
    defaults = {
        f.name: load_time if f.name == LOAD_TIME_COL else f.default for f in spec.fields
    }
    missing = {
        name: lit(value) for name, value in defaults.items() if name not in schema.names
    }
    reject_fields = [
        schema[name] for name in (REASON_COL, RECORD_COL) if name in schema.names
    ]
    return rows.withColumns(missing).to(StructType(spec.struct.fields + reject_fields))


def upsert(
    table: Table,
    batch: DataFrame,
    load: Load,
    keys: Sequence[str] | None = None,
    update: Sequence[str] | None = None,
    repair: RepairFn | None = None,
) -> int:
    """Insert rows with new keys and update rows with existing keys. Return the batch's row count.

    `keys` defaults to the table's natural key, and `update` to the batch's other columns. Existing
    rows keep their surrogate key and load time. `repair` is applied to every merged row. New rows
    are appended, and only files containing changed rows are rewritten. An empty batch is a no-op.
    A batch with duplicate keys or invalid rows raises `BatchRejectedError` before anything is
    written.
    """
    keys = list(keys or table.spec.natural_key)
    row_count = _validate_batch(batch, table.spec, keys, load.calendar)
    if row_count and not table.has_loaded(load.batch_id):
        _merge_changes(table, batch, load, keys, update, repair or _no_op_repair)
    log.info("%s: upserted %d rows", table.spec.name, row_count)
    return row_count


def insert_if_absent(table: Table, batch: DataFrame, load: Load) -> None:
    """Insert one row for each natural key in the batch that is not yet in the table.

    Invalid rows are skipped, and non-key columns take their defaults. Existing rows and files are
    not modified, and nothing is committed if there are no new keys.
    """
    keys = list(table.spec.natural_key)
    valid_df = filter_loadable_rows(
        batch.select(keys).distinct(), table.spec, load.calendar
    )
    inserts_df = materialize(
        _build_insert_rows(table, valid_df, load, keys), "new-rows"
    )
    if not inserts_df.isEmpty():
        _commit_with_retained_folders(table, table.folders, inserts_df, load.batch_id)


def load_dimension(
    table: Table,
    source_df: DataFrame,
    load: Load,
    order_col: str,
    repair: RepairFn | None = None,
) -> tuple[DataFrame, LoadReport]:
    """Upsert the latest row per key, ordered by `order_col`, and quarantine invalid rows.

    If a key's latest row is invalid, there is no fallback to an earlier row. Each delivery is a
    full snapshot of the dimension, so the whole table is rewritten. Return the accepted rows as
    stored, including their surrogate keys, and the load report.
    """
    spec = table.spec
    keys = list(table.spec.natural_key)
    is_valid = col(REASON_COL).isNull()
    # Give already rejected rows a unique deduplication key so that all of them are quarantined.
    keyed_df = source_df.withColumn("_alone", when(~is_valid, col(order_col)))
    validated_df = finalize_validation(keyed_df, spec, load.calendar)
    latest_df = deduplicate_keep_last(validated_df, [*keys, "_alone"], order_col).drop(
        "_alone"
    )
    if table.has_loaded(load.batch_id):
        batch = materialize(latest_df.filter(is_valid).select(keys), "batch-keys")
        report = LoadReport(spec.name, already_loaded=True)
    else:
        timestamped_df = latest_df.withColumn(LOAD_TIME_COL, lit(load.time))
        new_folders, report, _ = _write_with_metrics(
            table, timestamped_df, repeatable=True
        )
        batch = table.scan(new_folders, latest_df.drop(REASON_COL, RECORD_COL).schema)
        updated_df = update_matched_rows(
            table.read(), batch, keys, _get_updatable_columns(batch, spec, keys)
        )
        merged_df = (repair or _no_op_repair)(
            updated_df.unionByName(_build_insert_rows(table, batch, load, keys))
        )
        _commit_with_retained_folders(
            table,
            (table.folders + new_folders).quarantine_only(),
            merged_df,
            load.batch_id,
        )
    log.info("%s", report)
    return table.read().join(batch, keys, "left_semi").select(spec.columns), report


def replace_periods(table: Table, rows: DataFrame, load: Load) -> LoadReport:
    """Overwrite the period partitions that have valid rows in the batch; quarantine invalid rows.

    Other partitions are neither read nor rewritten. The batch must contain complete periods.
    Reloading the same rows leaves the quarantine unchanged.
    """
    return _load_facts(table, rows, load, replacing=None)


def append(
    table: Table, rows: DataFrame, load: Load, replacing: Collection[Period] = ()
) -> LoadReport:
    """Append valid rows, quarantine the rest and clear the `replacing` periods in one commit."""
    return _load_facts(table, rows, load, replacing)


def overwrite(
    table: Table,
    rows: DataFrame,
    batch_id: BatchId | None = None,
    keep_quarantine: bool = False,
) -> None:
    """Overwrite the whole table, including its quarantine unless `keep_quarantine` is set."""
    if keep_quarantine:
        new_folders, _, _ = _write_with_metrics(table, rows, repeatable=True)
        table.commit(table.folders.quarantine_only() + new_folders, batch_id=batch_id)
    else:
        table.commit(table.write(rows), batch_id=batch_id)


def update_where(table: Table, condition: Column, values: Mapping[str, Column]) -> None:
    """Update the rows that match the condition with the given values.

    Only partitions containing a matching row are rewritten. If no row matches, this is a no-op.
    """
    target_df = table.read()
    period_col = table.spec.period
    if period_col is None:
        if not target_df.filter(condition).isEmpty():
            updated_df = set_where(target_df, condition, values)
            _commit_with_retained_folders(
                table, table.folders.quarantine_only(), updated_df
            )
        return
    if period_col in values:
        raise ValueError(
            f"{period_col} partitions {table.spec.name}; reload the rows to move them"
        )
    periods = list_periods(target_df, table.spec, condition)
    if periods:
        updated_df = set_where(
            target_df.filter(table.in_periods(periods)), condition, values
        )
        rewrite_periods(table, updated_df, periods)


def list_periods(
    rows: DataFrame, spec: TableSpec, condition: Column | None = None
) -> list[Period]:
    """Return the distinct periods, optionally only those with a row that matches `condition`.

    The collected result is bounded by the data's time span.
    """
    # Spark applies subexpression elimination in an aggregate, but not in a filter.
    has_match = bool_or(lit(True) if condition is None else condition).alias("found")
    periods_df = rows.groupBy(spec.period).agg(has_match).filter("found")
    return [
        period
        for (period,) in periods_df.select(col(spec.period).cast("string")).collect()
    ]


def rewrite_periods(
    table: Table,
    rows: DataFrame,
    periods: Collection[Period],
    batch_id: BatchId | None = None,
) -> None:
    """Overwrite the given period partitions with rows that already match the table's schema."""
    new_folders = write_periods(table, by_period(rows, table.spec), periods)
    table.commit(table.folders.without(periods) + new_folders, batch_id=batch_id)


def write_periods(
    table: Table, rows: DataFrame, periods: Collection[Period]
) -> Folders:
    """Write rows without committing. They must match the table's schema and belong to `periods`."""
    if "" not in periods:
        return table.write(rows)
    # Partition paths cannot distinguish an empty string from null, so write those rows separately.
    is_blank_period = table.in_periods([""])
    partitioned_folders = table.write(rows.filter(~is_blank_period))
    return partitioned_folders + table.write(
        rows.filter(is_blank_period), by_period=False
    )


def by_period(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebalance rows by period to avoid every task writing a file for every period.

    Spark splits a period that is too large for one task.
    """
    return rows.hint("rebalance", spec.period) if spec.period else rows


def _validate_batch(
    batch: DataFrame, spec: TableSpec, keys: list[str], calendar: DateRange
) -> int:
    """Return the row count, or raise `BatchRejectedError` on duplicate keys or invalid rows."""
    reject_reason = get_reject_reason(spec, batch.columns, calendar)
    counts_df = batch.groupBy(keys).agg(
        F.count("*").alias("rows"), F.count(reject_reason).alias("unfit")
    )
    row_count, duplicate_key_count, invalid_row_count = counts_df.agg(
        zeroifnull(F.sum("rows")), count_if(col("rows") > 1), zeroifnull(F.sum("unfit"))
    ).first()
    if duplicate_key_count or invalid_row_count:
        raise BatchRejectedError(
            spec.name, row_count, duplicate_key_count, invalid_row_count
        )
    return row_count


def _no_op_repair(rows: DataFrame) -> DataFrame:
    return rows


def _get_updatable_columns(
    batch: DataFrame, spec: TableSpec, keys: list[str]
) -> list[str]:
    excluded_cols = {*keys, spec.surrogate_key, LOAD_TIME_COL, ABSENT_COLUMNS_COL}
    return [name for name in batch.columns if name not in excluded_cols]


def _build_insert_rows(
    table: Table, batch: DataFrame, load: Load, keys: list[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the table, conformed to the table's schema."""
    spec = table.spec
    inserts_df = batch.join(table.read().select(keys), keys, "left_anti")
    if spec.surrogate_key:
        inserts_df = inserts_df.withColumn(
            spec.surrogate_key, generate_dimension_key(keys, table.highest_key())
        )
    return conform_to_schema(inserts_df, spec, load.time)


def _merge_changes(
    table: Table,
    batch: DataFrame,
    load: Load,
    keys: list[str],
    update: Sequence[str] | None,
    repair: RepairFn,
) -> None:
    """Merge a batch with unique keys into the table, rewriting only the affected files."""
    spec = table.spec
    inserts_df = _build_insert_rows(table, batch, load, keys)
    update_cols = (
        _get_updatable_columns(batch, spec, keys) if update is None else update
    )
    row = struct(spec.columns)
    target_df = table.read().withColumns({"_file": input_file_name(), "_before": row})
    changed_df = repair(
        update_matched_rows(target_df, batch, keys, update_cols)
    ).filter(row != col("_before"))
    # Collect one path per changed file, plus a null if there are rows to insert.
    affected_files = (
        changed_df.select("_file")
        .union(inserts_df.select(lit(None)))
        .distinct()
        .collect()
    )
    if affected_files:
        to_rewrite, retained = table.split_files(
            [file for (file,) in affected_files if file]
        )
        updated_df = update_matched_rows(
            table.scan(to_rewrite, spec.struct), batch, keys, update_cols
        )
        _commit_with_retained_folders(
            table, retained, repair(updated_df.unionByName(inserts_df)), load.batch_id
        )


def _commit_with_retained_folders(
    table: Table, retained: Folders, rows: DataFrame, batch_id: BatchId | None = None
) -> None:
    """Write the rows and commit them with the retained folders as the new table version."""
    new_folders, _, max_key = _write_with_metrics(table, rows)
    table.commit(retained + new_folders, max_key, batch_id)


def _load_facts(
    table: Table, rows: DataFrame, load: Load, replacing: Collection[Period] | None
) -> LoadReport:
    """Load fact rows, overwriting the `replacing` periods or, if None, the periods written."""
    spec = table.spec
    if table.has_loaded(load.batch_id):
        return LoadReport(spec.name, already_loaded=True)
    validated_df = finalize_validation(rows, spec, load.calendar)
    # Null out rejected rows' values, which may fail to cast. RECORD_COL preserves the originals.
    data_cols = set(spec.columns).intersection(validated_df.columns) - {LOAD_TIME_COL}
    is_valid = col(REASON_COL).isNull()
    castable_df = validated_df.withColumns(
        {name: when(is_valid, col(name)) for name in data_cols}
    )
    conformed_df = conform_to_schema(castable_df, spec, load.time)
    output_df = (
        conformed_df
        if CLUSTER_ID_COL in rows.columns
        else by_period(conformed_df, spec)
    )
    if spec.surrogate_key:
        output_df = output_df.withColumn(
            spec.surrogate_key, generate_fact_key(table.highest_key())
        )
    new_folders, report, max_key = _write_with_metrics(
        table, output_df, repeatable=replacing is None
    )
    if report.rows or report.quarantined:
        replaced_periods = (
            set(new_folders.by_period.values()) if replacing is None else replacing
        )
        table.commit(
            table.folders.without(replaced_periods) + new_folders,
            max_key,
            load.batch_id,
        )
    log.info("%s", report)
    return report


def _write_with_metrics(
    table: Table, rows: DataFrame, repeatable: bool = False
) -> tuple[Folders, LoadReport, int | None]:
    """Write rows, observing row counts and the table's new maximum surrogate key in the same pass.

    A `repeatable` batch also gets a fingerprint that is independent of row order, surrogate keys
    and load time.
    """
    columns = rows.columns
    key_col = table.spec.surrogate_key
    metrics = [F.count("*").alias("rows")]
    if REASON_COL in columns:
        metrics += [F.count(REASON_COL).alias("marked"), *reason_counts()]
    if key_col in columns:
        rows = rows.withColumn("_highest_key", greatest(key_col, table.highest_key()))
        metrics.append(F.max("_highest_key").alias("highest_key"))
    if repeatable:
        checksum_cols = [
            name for name in columns if name not in (key_col, LOAD_TIME_COL)
        ]
        rows = rows.withColumn("_checksum", F.hash(*checksum_cols))
        metrics.append(F.sum("_checksum").alias("checksum"))
    observation = Observation()
    new_folders = table.write(rows.observe(observation, *metrics).select(columns))
    observed = observation.get
    if repeatable and new_folders.quarantine:
        new_folders = replace(
            new_folders, fingerprints=[f"{observed['rows']}:{observed['checksum']}"]
        )
    quarantined = {
        reason.value: observed[reason]
        for reason in RejectReason
        if observed.get(reason)
    }
    report = LoadReport(
        table.spec.name, observed["rows"] - observed.get("marked", 0), quarantined
    )
    return new_folders, report, observed.get("highest_key")
