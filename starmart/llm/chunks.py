"""Helpers for applying vectorised functions to texts in bounded-size chunks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Columns = Mapping[str, Any]
ChunkTransform = Callable[[pa.RecordBatch], Columns]

# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def map_chunks(
    df: DataFrame,
    process_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `process_partition` to the chunks of each partition.

    A chunk holds up to `chunk_bytes` of `text`, plus at most one more row.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, chunk_bytes)
        )
        for columns in process_partition(chunks):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, output_schema)


def map_texts(
    df: DataFrame,
    transform: ChunkTransform,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace `text` with the columns that `transform` computes for each row of a chunk."""
    return map_texts_stateful(df, lambda: transform, schema, chunk_bytes)


def map_texts_stateful(
    df: DataFrame,
    create_transform: Callable[[], ChunkTransform],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_texts`, but each task builds its own stateful transform with `create_transform`."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        transform = create_transform()
        for chunk in chunks:
            yield {
                **{name: chunk[name] for name in passthrough_cols},
                **transform(chunk),
            }

    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    return map_chunks(df, process_partition, output_schema, chunk_bytes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below `limit`."""
    bins = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(bins, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).to_numpy()
    return (batch[row_slice] for row_slice in slice_by_weight(sizes, chunk_bytes))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size, unless it is already configured for the session.

    Each task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
