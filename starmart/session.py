"""Spark session setup, shared scratch space, and concurrency and retry helpers."""

import logging
import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.errors import DataError, LoadAbortedError

log = logging.getLogger(__name__)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The schema name that saved queries use to qualify tables, as in `ans.fact_financeiro`.
    "spark.sql.globalTempDatabase": "ans",
    # Optimize skewed joins even if that adds a shuffle for the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by state and month. At the default of 128 groups, Spark would fall back
    # to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Unlike the default INT96, this type has statistics, so filters on load time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One refresh compiles more classes than the default of 100, and streams reuse them each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starmart", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `spark-submit` unless overridden."""
    options = SESSION_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`, which survives executor loss."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives the planner the actual
    data size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    All steps finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_retries(
    step: Callable[[], Any], retries: int = 2, wait_seconds: float = 0
) -> Any:
    """Run an idempotent step, retrying on errors other than `DataError` and `LoadAbortedError`."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except (DataError, LoadAbortedError):
            raise
        except Exception:
            log.exception("attempt %d of %d failed", attempt, retries + 1)
            time.sleep(wait_seconds)
    return step()
