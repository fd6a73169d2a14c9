"""Test that the Bloom filter reduces shuffled rows and never changes results, even if saturated."""

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import bloom
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(("words", "passing"), [(1 << 20, 2_000), (1, 20_000)])
def test_bloom_join_is_exact(spark, monkeypatch, words, passing):
    monkeypatch.setattr(bloom, "_WORDS", words)
    large_df = spark.range(20_000).withColumn("bits", lit(0))
    small_df = spark.range(0, 20_000, 10)
    bloom_filter = bloom.BloomFilter(small_df, "id")
    assert bloom_filter.maybe_listed(large_df, col("id")).count() == passing
    assert bloom_filter.surely_unlisted(large_df, col("id")).count() == 20_000 - passing
    assert collect_sorted_tuples(
        bloom.bloom_join(large_df, small_df, "id"), "id"
    ) == collect_sorted_tuples(small_df)
