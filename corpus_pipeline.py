"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. The first
four return a subset of their input rows with all columns unchanged, including nulls. Null text is
treated as empty, and empty input yields empty output. See `starmart.llm.queries` for the data
directory layout.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import decontaminate
from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.quality import resample_by_labels
from starmart.llm.queries import encode_documents, read_table
from starmart.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the documents labelled good. Duplicates are kept or dropped together."""
    return resample_by_labels(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near-duplicate texts."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to shared storage as Parquet."""
    *filters, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir)
    for name, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
