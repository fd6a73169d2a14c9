"""Read an input directory as a stream and write its micro-batches with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from starmart.config import DEFAULT_CALENDAR, DateRange
from starmart.warehouse.loads import Load
from starmart.warehouse.table import BatchId

# By default Spark skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Streaming state can hold an entry for every plan, so use RocksDB to keep it off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and load settings for a streaming query.

    With an `interval` such as "5 minutes", the query runs until stopped. Otherwise it processes the
    available data and terminates. `load_time` defaults to each micro-batch's processing time.
    `after_batch` runs after each batch is written, and again if Spark retries it after a failure.
    """

    checkpoint: str
    interval: str | None = None
    load_time: datetime | None = None
    calendar: DateRange = DEFAULT_CALENDAR
    after_batch: Callable[[], object] | None = None


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory recursively, regardless of file age.

    Each micro-batch reads all available files unless `bytes_per_batch` is set.
    """
    rate_limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **rate_limit)
        .parquet(input_dir)
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Load], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` for each micro-batch.

    After a failure Spark retries the last batch. Its `Load` has the same batch id, which
    lets a table detect that the batch is already committed.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # The query id is saved in the checkpoint, so it survives restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_time = settings.load_time or datetime.now(UTC)
        write_batch(
            batch_df,
            Load(load_time, settings.calendar, BatchId(query_id, str(epoch_id))),
        )
        if settings.after_batch:
            settings.after_batch()

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with _apply_default_settings(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", settings.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across actions, keeping its lineage in case an executor is lost."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs. A query keeps those it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
