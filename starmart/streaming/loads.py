"""Streaming loads into warehouse tables. No watermarks are used, so late rows are not dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.ranking import deduplicate_keep_last
from starmart.operators.screening import REASON_COL, filter_loadable_rows
from starmart.plans.cleaning import POSITION_COL, validate_dimension, screen_members
from starmart.schema import LOAD_TIME_COL, MEMBERS, PLANS
from starmart.sources.delimited import read_valid_records
from starmart.sources.layouts import CATALOGUE, MEMBER_COUNTS
from starmart.streaming.runner import StreamSettings, cached, start
from starmart.warehouse import loads
from starmart.warehouse.loads import Load
from starmart.warehouse.store import Warehouse


def append_members(
    raw: DataFrame, settings: StreamSettings, warehouse: Warehouse
) -> StreamingQuery:
    """Append incoming member counts to the member fact table or its quarantine, exactly once.

    Each micro-batch looks up its keys in the latest version of the dimensions.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        star = warehouse.star()
        validated_df = screen_members(
            batch_df, star.insurers, star.plans, load.calendar
        )
        loads.append(warehouse.table(MEMBERS), validated_df, load)

    return start(raw, write_batch, settings)


def upsert_plans(
    raw: DataFrame, settings: StreamSettings, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert the latest valid catalogue row for each plan into the plan dimension.

    The state store tracks each plan's highest `row_no`, so an out-of-order row cannot overwrite a
    newer version. Micro-batches contain only these latest rows, which makes retries idempotent.
    """
    valid_df = filter_loadable_rows(validate_dimension(raw, CATALOGUE), PLANS)

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df) as latest_df:
            loads.upsert(warehouse.table(PLANS), latest_df, load)

    return start(
        deduplicate_keep_last(valid_df, PLANS.natural_key, POSITION_COL),
        write_batch,
        settings,
        "update",
    )


def replace_months(
    lines: DataFrame,
    settings: StreamSettings,
    warehouse: Warehouse,
    find_headers: Callable[[], DataFrame],
) -> StreamingQuery:
    """Load each month's latest delivery into the member fact table, regardless of arrival order.

    Rows use their delivery timestamp as the load time. A newer delivery overwrites the month,
    further lines of the current delivery are appended, and an older delivery is ignored. A file's
    header may be in another micro-batch, so `find_headers` supplies the parsed headers of all files
    seen so far.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        table = warehouse.table(MEMBERS)
        star = warehouse.star()
        records_df = read_valid_records(batch_df, find_headers(), MEMBER_COUNTS)
        timestamped_df = records_df.withColumnRenamed("delivered_at", LOAD_TIME_COL)
        validated_df = screen_members(
            timestamped_df, star.insurers, star.plans, load.calendar
        )
        is_rejected = col(REASON_COL).isNotNull()
        with cached(validated_df) as cached_df:
            batch_times = _get_latest_load_times(cached_df.filter(~is_rejected))
            stored_times = _get_latest_load_times(
                table.read().filter(table.in_periods(batch_times))
            )
            latest_times = {
                month: max(ts, stored_times.get(month, ts))
                for month, ts in batch_times.items()
            }
            latest_map = create_map(
                [lit(value) for pair in latest_times.items() for value in pair]
            )
            is_latest = (
                unix_micros(LOAD_TIME_COL)
                == latest_map.cast("map<date,long>")[col("sk_data")]
            )
            stale_months = [
                month for month, ts in stored_times.items() if ts < latest_times[month]
            ]
            loads.append(
                table,
                cached_df.filter(is_rejected | is_latest),
                load,
                replacing=stale_months,
            )

    return start(lines, write_batch, settings)


def _get_latest_load_times(members: DataFrame) -> dict[str, int]:
    """Collect each month's latest load time in microseconds. The calendar bounds the result size."""
    latest_df = members.groupBy("sk_data").agg(
        unix_micros(F.max(LOAD_TIME_COL)).alias("time")
    )
    return {month.isoformat(): ts for month, ts in latest_df.collect()}
