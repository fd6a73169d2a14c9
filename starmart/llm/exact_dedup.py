"""Exact deduplication by deterministic block naming, using native Spark expressions.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer ID
(the `name` column). Adjacent IDs are paired and the pairs are assigned IDs in the same way, level
by level, until each document has a single ID (based on Karp, Miller and Rosenberg, 1972). Two texts
end at the same level with the same ID if and only if they are equal: hashes only determine which
task sorts a value.

The text is shuffled once. Each subsequent level has about half as many rows as the previous one,
and those rows contain only integers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from starmart.llm.corpus import filter_kept_documents, select_keyed_texts
from starmart.session import materialize

# Number of sort buckets. An ID encodes a value's bucket and its rank within that bucket.
_NUM_BUCKETS = 1 << 24
# To avoid skew, a capped number of values at least this frequent get IDs from a broadcast table.
_HOT_VALUE_THRESHOLD = 128
_MAX_HOT_VALUES = 4096


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and return the text as UTF-8 bytes."""
    return regexp_replace(text, r"\s+", " ").cast("binary")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` for every row.

    Texts that are equal after whitespace normalisation form a group, and the smallest `doc_id` is
    kept. Null and empty texts form one group. Rows with the same `doc_id` and text all count
    towards `group_size` and have the same `kept` value.
    """
    texts = select_keyed_texts(docs)
    digest = sha2("content", 256).alias("text_sha256")
    block_hashes = transform("blocks", lambda block: xxhash64(block)).alias("hashes")
    doc_hashes = materialize(
        _split_into_blocks(texts, block_bytes).select("row_key", digest, block_hashes),
        "summaries",
    )
    hot_blocks = _find_hot_blocks(texts, doc_hashes, block_bytes)
    content_ids = materialize(
        _assign_content_ids(_explode_blocks(texts, block_bytes), hot_blocks),
        "identities",
    )

    docs_with_ids = materialize(
        doc_hashes.drop("hashes").join(content_ids, "row_key"), "rows"
    )
    groups = docs_with_ids.groupBy("level", "name").agg(
        F.min("row_key").alias("first"), count("*").alias("size")
    )
    duplicate_groups = materialize(groups.filter("size > 1"), "copies")
    canonical_key = coalesce("first", "row_key")
    return docs_with_ids.join(duplicate_groups, ["level", "name"], "left").select(
        "row_key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical_key == col("row_key")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Keep exactly one row per group of equal texts, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, block_bytes))


def _assign_content_ids(blocks: DataFrame, hot_blocks: DataFrame) -> DataFrame:
    """Assign each `row_key` a (`level`, `name`) pair, equal if and only if the texts are equal."""
    segments = blocks
    hot_values = hot_blocks
    levels = []
    while True:
        segment_ids = materialize(_assign_value_ids(segments, hot_values), "names")
        finished = segment_ids.filter("width = 1")
        levels.append(
            finished.select("row_key", lit(len(levels)).alias("level"), "name")
        )
        unfinished = segment_ids.filter("width > 1")
        if unfinished.isEmpty():
            return reduce(DataFrame.union, levels).distinct()
        segments = _pair_adjacent_ids(unfinished)
        hot_values = _find_hot_values(segments, "value")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Add each text's normalised `content` and its `blocks`. Empty text has one empty block."""
    content = col("content")
    starts = sequence(lit(1), greatest(length(content), lit(1)), lit(block_bytes))
    blocks = transform(starts, lambda start: substring(content, start, block_bytes))
    return texts.withColumn("content", normalize_whitespace(col("text"))).withColumn(
        "blocks", blocks
    )


def _explode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one row per block, with its `position` and block count (`width`)."""
    # Use posexplode_outer: for posexplode, Spark infers a filter that normalises each text again.
    exploded_blocks = posexplode_outer("blocks").alias("position", "value")
    with_width = _split_into_blocks(texts, block_bytes).withColumn(
        "width", size("blocks")
    )
    return with_width.select("row_key", "width", exploded_blocks)


def _pair_adjacent_ids(segment_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into one `value`, padding an unpaired last ID with null."""
    pair_ids = [
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    return segment_ids.groupBy(
        "row_key",
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(array(*pair_ids).alias("value"))


def _assign_value_ids(segments: DataFrame, hot_values: DataFrame) -> DataFrame:
    """Replace each `value` with an integer ID (`name`) that is unique to that value.

    The few hot values are ranked separately and get negative IDs. To avoid skew in the main sort,
    their rows have `value` set to null and are bucketed by document and position.
    """
    sorted_hot_values = hot_values.agg(
        sort_array(collect_list("value")).alias("values")
    )
    ranked_hot_values = sorted_hot_values.select(
        posexplode("values").alias("rank", "value")
    )
    hot_ids = ranked_hot_values.select(
        "value", (-1 - col("rank")).cast("long").alias("hot_name")
    )
    with_hot_ids = segments.join(broadcast(hot_ids), "value", "left")
    is_cold = col("hot_name").isNull()
    bucket_hash = when(is_cold, xxhash64("value")).otherwise(
        xxhash64("row_key", "position")
    )
    bucketed = with_hot_ids.withColumns(
        {
            "bucket": pmod(bucket_hash, _NUM_BUCKETS),
            "value": when(is_cold, col("value")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = coalesce("hot_name", rank.cast("long") * _NUM_BUCKETS + col("bucket"))
    return bucketed.select("row_key", "width", "position", value_id.alias("name"))


def _find_hot_values(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    value_counts = df.groupBy(column).agg(count("*").alias("count"), *extra_aggs)
    hot_values = value_counts.filter(col("count") >= _HOT_VALUE_THRESHOLD)
    return hot_values.orderBy(desc("count"), column).limit(_MAX_HOT_VALUES)


def _find_hot_blocks(
    texts: DataFrame, doc_hashes: DataFrame, block_bytes: int
) -> DataFrame:
    """Find the most frequent blocks by hash, then read each one from a document containing it."""
    block_hashes = doc_hashes.withColumn("hash", explode("hashes"))
    row_key_hash = xxhash64("row_key")
    hot_hashes = materialize(
        _find_hot_values(block_hashes, "hash", F.min(row_key_hash).alias("holder")),
        "hot-blocks",
    )
    source_docs = texts.join(
        broadcast(hot_hashes), row_key_hash == col("holder"), "left_semi"
    )
    blocks = _explode_blocks(source_docs, block_bytes).withColumn(
        "hash", xxhash64("value")
    )
    return (
        blocks.join(broadcast(hot_hashes), "hash", "left_semi")
        .select("value")
        .distinct()
    )
