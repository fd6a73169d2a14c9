"""Native helpers for selecting, identifying and removing documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from starmart.llm.bloom import BloomFilter, bloom_join
from starmart.session import materialize


def text_or_empty(text: Column | str = "text") -> Column:
    """The text as operators see it: empty for null, with U+FFFD for bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    """`doc_id`, `text` and the given columns, so that no other name can clash with a result's."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *others
    )


def row_key(docs: DataFrame) -> Column:
    """What identifies a document even where ids are null or repeat. It sorts by id, nulls last."""
    return struct(
        docs["doc_id"].isNull().alias("unnamed"),
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(text_or_empty(docs["text"])).alias("variant"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """`row_key` and `text` of each document."""
    return docs.select(row_key(docs).alias("row_key"), text_or_empty().alias("text"))


def exclude_rows(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose `row_key` is not listed. Only doubtful ones are shuffled."""
    listed = unwanted.select("row_key")
    key = row_key(docs)
    bloom = BloomFilter(listed, "row_key")
    cleared = bloom.maybe_listed(docs, key).join(
        listed, key == listed["row_key"], "left_anti"
    )
    return bloom.surely_unlisted(docs, key).union(cleared)


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose verdict is `kept`. Of rows that repeat both id and text, one stays."""
    tallies = verdicts.groupBy("row_key", "kept").count()
    surplus = materialize(tallies.filter(~col("kept") | (col("count") > 1)), "surplus")
    repeated = surplus.filter("kept").select("row_key")
    single = exclude_rows(docs, surplus)
    if repeated.isEmpty():
        return single
    packed = docs.select(row_key(docs).alias("row_key"), struct("*").alias("row"))
    once = bloom_join(packed, repeated, "row_key").dropDuplicates(["row_key"])
    return single.union(once.select("row.*"))


def is_held_out() -> Column:
    """Whether `doc_id` is in the third of the documents that is set aside for evaluation."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return remainder.eqNullSafe(1)


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """One `label`, 0 or 1, per `doc_id`. Nulls say nothing, and 1 wins where rows disagree."""
    stated = labels.select(
        col("doc_id").cast("long"), col(column).cast("int").alias("label")
    )
    usable = stated.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return usable.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """`doc_id`, `text` and `label` of at most `limit` labelled ids, chosen by a hash of the id.

    The limit bounds what is broadcast, so no text is shuffled to meet its label.
    """
    present = labels.join(
        select_texts(docs).select("doc_id").distinct(), "doc_id", "left_semi"
    )
    chosen = present.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    return select_texts(docs).join(broadcast(chosen), "doc_id")
