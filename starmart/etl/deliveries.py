"""Load deliveries sequentially. A delivery is the set of files with the same `delivered_at`."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import TimestampType

from starmart.config import DEFAULT_CALENDAR, DateRange
from starmart.etl.refresh import DEFAULT_OPTIONS, RefreshOptions, refresh
from starmart.etl.staging import stage
from starmart.plans.quality import first_failure
from starmart.schema import Field, TableSpec
from starmart.sources.delimited import read_headers
from starmart.sources.layouts import HeaderMap
from starmart.sources.profiling import delivery_report
from starmart.warehouse.loads import Load, LoadReport, append
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import BatchId

log = logging.getLogger(__name__)

# One row per delivery load attempt, populated from `DeliveryOutcome`.
DELIVERY_LOG = TableSpec(
    "delivery_log",
    (Field("delivered_at", TimestampType()), Field("refusal"), Field("failed_check")),
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class DeliveryOutcome:
    """The result of processing a delivery. It was loaded unless `refusal` is set."""

    delivered_at: datetime
    refusal: str | None = None
    failed_check: str | None = None
    loads: tuple[LoadReport, ...] = ()


def load_deliveries(
    warehouse: Warehouse,
    lines: DataFrame,
    calendar: DateRange = DEFAULT_CALENDAR,
    options: RefreshOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
    header_map: HeaderMap | None = None,
) -> list[DeliveryOutcome]:
    """Stage and refresh once per delivery, oldest first, using `delivered_at` as the load time.

    A delivery with a missing source or an invalid header is rejected entirely, since loading the
    rest would overwrite periods with partial data. A failed quality check does not roll back the
    load. Both cases are recorded in `delivery_log`. Restarting a delivery with the same `run_id`
    skips the tables already loaded.
    """
    warehouse.create_tables()
    headers = read_headers(lines, header_map)

    def load_delivery(delivered_at: datetime) -> DeliveryOutcome:
        delivery_lines = lines.filter(col("delivered_at") == delivered_at)
        batch = stage(warehouse, delivery_lines, headers, keep_quarantine=True)
        batch_id = (
            BatchId("refresh", f"{run_id} {delivered_at.isoformat()}")
            if run_id
            else None
        )
        result = refresh(
            warehouse, batch, Load(delivered_at, calendar, batch_id), options
        )
        return DeliveryOutcome(
            delivered_at, None, first_failure(result.quality), result.loads
        )

    outcomes = []
    for delivered_at, rejection_reason in _find_deliveries(lines, headers):
        outcome = (
            DeliveryOutcome(delivered_at, rejection_reason)
            if rejection_reason
            else load_delivery(delivered_at)
        )
        _log_delivery(warehouse, outcome)
        outcomes.append(outcome)
    return outcomes


def _find_deliveries(
    lines: DataFrame, headers: DataFrame
) -> list[tuple[datetime, str | None]]:
    """Return each delivery's timestamp and rejection reason (if any), oldest first.

    Deliveries are monthly, so the result is small enough to collect to the driver.
    """
    deliveries = delivery_report(lines, headers).select(
        unix_micros("delivered_at"), "refusal"
    )
    return sorted(
        (_EPOCH + timedelta(microseconds=micros), rejection_reason)
        for micros, rejection_reason in deliveries.collect()
    )


def _log_delivery(warehouse: Warehouse, outcome: DeliveryOutcome) -> None:
    delivered_at = outcome.delivered_at
    if outcome.refusal:
        log.warning("the delivery of %s is refused: %s", delivered_at, outcome.refusal)
    if outcome.failed_check:
        log.warning(
            "the delivery of %s is loaded, but %s", delivered_at, outcome.failed_check
        )
    values = [lit(getattr(outcome, name)).alias(name) for name in DELIVERY_LOG.columns]
    entry = warehouse.spark.range(1, numPartitions=1).select(values)
    append(warehouse.table(DELIVERY_LOG).create(), entry, Load(delivered_at))
