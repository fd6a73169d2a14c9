"""Prefix filtering to split a large group of similar sets into subgroups without losing matches.

Pages that share a template have similar sketches, even when few of them actually match. If all sets
use the same ordering, rarest elements first, any two matching sets share an element in their
prefixes (Xiao et al., 2008). Template elements sort last, so they only group pages that have little
other content.

The matches do not depend on the ordering. Element frequencies are estimated from the group's
pivots, which are replicated to every block, so no aggregation across tasks is needed.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, posexplode, when, xxhash64

from starmart.llm.bloom import bloom_join
from starmart.session import materialize

# Returns the sorted distinct elements of each text.
SetExtractor = Callable[[pa.Array], list[np.ndarray]]


def regroup_by_prefix(
    blocks: DataFrame, trees: DataFrame, extract_sets: SetExtractor, threshold: Fraction
) -> DataFrame:
    """Return `group` and `node` so that matching members of different trees share a new group.

    `blocks` has `group`, `block`, `node`, `pivot`, `n_shingles` and `text`, and `trees` has each
    member's root as `parent`. Pivots are excluded, as they were already compared with all members.
    """
    prefixes = _extract_prefixes(blocks, extract_sets, threshold).join(
        trees, ["group", "node"]
    )
    entries = _entries(materialize(prefixes, "prefixes"), threshold)
    buckets = entries.groupBy("bucket").agg(
        (F.min("parent") < F.max("parent")).alias("is_mixed")
    )
    cross_tree_buckets = materialize(
        buckets.filter("is_mixed").select("bucket"), "mixed-buckets"
    )
    entries = materialize(
        bloom_join(entries, cross_tree_buckets, "bucket"), "prefix-entries"
    )
    matched = materialize(_filter_candidate_entries(entries), "matched-entries")
    return (
        entries.join(matched, ["bucket", "size", "room"])
        .select("group", "node")
        .distinct()
    )


def _extract_prefixes(
    blocks: DataFrame, extract_sets: SetExtractor, threshold: Fraction
) -> DataFrame:
    """Extract each set's rarest elements, taking one more than a matching set can be missing."""

    def extract_block_prefixes(block: pa.Table) -> pa.Table:
        sets = extract_sets(block["text"].combine_chunks())
        is_pivot = block["pivot"].to_numpy()
        pivot_elements = np.sort(np.concatenate(list(compress(sets, is_pivot))))
        prefixes = []
        for elements in compress(sets, ~is_pivot):
            frequencies = np.searchsorted(
                pivot_elements, elements, "right"
            ) - np.searchsorted(pivot_elements, elements)
            length = len(elements) - ceil(threshold * len(elements)) + 1
            prefixes.append(
                elements[np.argsort(frequencies, kind="stable")[:length]].view(np.int64)
            )
        non_pivots = block.select(["group", "node", "n_shingles"]).filter(~is_pivot)
        return non_pivots.append_column(
            "prefix", pa.array(prefixes, pa.list_(pa.int64()))
        )

    schema = "group long, node long, n_shingles long, prefix array<long>"
    return blocks.groupBy("group", "block").applyInArrow(extract_block_prefixes, schema)


def _entries(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode prefixes into inverted index entries, with a `bucket` for each element.

    If an element is the first that two sets share, any further overlap must come after it. `room`
    is the size of the largest set that could still match given that bound (positional filtering).
    """
    size = col("n_shingles")
    position = col("position")
    max_total_size = (
        (size - position) * sum(threshold.as_integer_ratio()) / threshold.numerator
    )
    return prefixes.select(
        "*", posexplode("prefix").alias("position", "element")
    ).select(
        xxhash64("group", "element").alias("bucket"),
        size.alias("size"),
        (floor(max_total_size) - size).alias("room"),
        "node",
        "parent",
    )


def _filter_candidate_entries(entries: DataFrame) -> DataFrame:
    """Return each (`size`, `room`) with a compatible entry in its `bucket`, and its new `group`.

    Two entries are compatible if each one's `size` is at most the other's `room`. Entries are
    deduplicated first, so the rows per bucket depend on the text lengths, not the number of texts.
    """
    distinct_entries = entries.groupBy("bucket", "size", "room").agg(
        F.min("node").alias("first")
    )
    both_sides = distinct_entries.withColumn("seeks", explode(lit([False, True])))
    is_probe = col("seeks")
    size_limit = col("room")
    bucket_window = Window.partitionBy("bucket")
    size_window = bucket_window.orderBy(
        when(is_probe, size_limit).otherwise(col("size"))
    )
    with_max_limit = both_sides.withColumn(
        "offered", F.max(when(~is_probe, size_limit)).over(size_window)
    )
    matched = with_max_limit.filter(is_probe & (col("offered") >= col("size")))
    return matched.select(
        "bucket", "size", "room", F.min("first").over(bucket_window).alias("group")
    )
