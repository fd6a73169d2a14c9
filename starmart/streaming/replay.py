"""Replay a staged table through a streaming job, for backfills or to test checkpoint recovery."""

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from starmart.filesystem import FileSystem
from starmart.session import new_scratch_path
from starmart.streaming.runner import StreamSettings, read_parquet_stream

StreamJob = Callable[[DataFrame, StreamSettings], StreamingQuery]

_MIN_ROWS_PER_FILE = 20_000
_POLL_SECONDS = 0.02


def replay(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    start_job: StreamJob,
    load_time: datetime | None = None,
    num_batches: int = 3,
    max_batch_bytes: int = 16 << 30,
) -> None:
    """Stream a whole Parquet table through a job in roughly `num_batches` micro-batches.

    The job is stopped after its first batch and then resumed from its checkpoint. Each batch reads
    whole files, up to `max_batch_bytes` but always at least one. Files are read in place,
    recursively. Only a single-file table is first split into several files.
    """
    scratch_dir = new_scratch_path(spark, "replay")
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    input_dir = table_path
    if len(reader.parquet(table_path).inputFiles()) <= 1:
        input_dir = f"{scratch_dir}/inbox"
        _write_batch_files(reader.parquet(table_path), input_dir, num_batches)
    _, size = FileSystem(spark, input_dir).extent(input_dir)
    # Add half the average file size so that slightly uneven files do not cause an extra batch.
    batch_bytes = math.ceil(
        size / num_batches + size / len(reader.parquet(input_dir).inputFiles()) / 2
    )
    stream_df = read_parquet_stream(
        spark, input_dir, schema, min(batch_bytes, max_batch_bytes)
    )
    settings = StreamSettings(f"{scratch_dir}/checkpoint", load_time=load_time)
    _stop_after_one_batch(start_job(stream_df, replace(settings, interval="1 day")))
    start_job(stream_df, settings).awaitTermination()


def _write_batch_files(df: DataFrame, output_dir: str, num_batches: int) -> None:
    """Write one file per batch, or one per batch and core if the files would be large enough."""
    rows_per_batch = math.ceil(df.count() / num_batches)
    rows_per_core = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)


def _stop_after_one_batch(query: StreamingQuery) -> None:
    try:
        while query.lastProgress is None and not query.awaitTermination(_POLL_SECONDS):
            pass
    finally:
        query.stop()
