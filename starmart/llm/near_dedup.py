"""Near-duplicate detection on word shingles using SetSketch.

1. Sketch every document in a single scan. Documents with identical shingle sets become one node.
2. Bucket the nodes by bands of registers (LSH). Within each bucket, cluster likely near duplicates
   using the joint likelihood estimate, with a wide margin for estimation error.
3. Group the texts by cluster and verify matches on the full shingle sets. A large cluster that is
   not a single set of near duplicates is first split by `prefix_filter`.

Sketches alone never produce a match. With a threshold of 0.75, the false negative rate is about
1e-6 for a pair at the threshold and below 1e-9 at 0.8. Shingles are compared as 64-bit hashes.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from starmart.llm.bloom import BloomFilter, bloom_join
from starmart.llm.chunks import Columns, map_texts
from starmart.llm.corpus import filter_kept_documents, select_keyed_texts
from starmart.llm.linking import PairTest, connected_components, link_within_groups
from starmart.llm.prefix_filter import regroup_by_prefix
from starmart.llm.setsketch import NUM_REGISTERS, estimate_jaccard, sketch
from starmart.llm.words import TokenizedTexts, hash_ngrams, expand_counts
from starmart.session import materialize

# Target number of candidates per block. Blocks of long texts hold fewer.
_BLOCK_MEMBERS = 256
_BLOCK_TEXT_BYTES = 4 << 20
# Near duplicates share many buckets, so each document can skip this many oversized ones.
_SKIPPED_BUCKETS = 4
_MAX_BAND_REGISTERS = 16
_MISS_RATE = 1e-6
# Pairs estimated up to this many standard errors below the threshold are still verified.
_MARGIN = 6
# Maximum recursive splits of a cluster (for nested templates) before comparing across all blocks.
_SPLITS = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of their shingle sets."""

    threshold: float = 0.75
    shingle_words: int = 5

    @property
    def ratio(self) -> Fraction:
        """The decimal threshold as an exact fraction."""
        return Fraction(str(self.threshold))

    def band_registers(self) -> int:
        """Return the largest band width that meets `_MISS_RATE` for a pair at the threshold."""
        for width in range(_MAX_BAND_REGISTERS, 0, -1):
            bands, p = NUM_REGISTERS // width, self.threshold**width
            insufficient_collisions = range(_SKIPPED_BUCKETS + 1)
            if (
                sum(
                    comb(bands, n) * p**n * (1 - p) ** (bands - n)
                    for n in insufficient_collisions
                )
                <= _MISS_RATE
            ):
                return width
        raise ValueError(
            f"{NUM_REGISTERS} registers are too few for a threshold of {self.threshold}"
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct shingles. Short texts yield one, blank texts none."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        row_ids, offsets = expand_counts(counts)
        shingles = hash_ngrams(
            words.hashes, words.bounds[row_ids] + offsets, lengths[row_ids]
        )
        bounds = np.append(0, np.cumsum(counts)).tolist()
        return [
            _sorted_distinct(shingles[start:end]) for start, end in pairwise(bounds)
        ]

    def summarize(self, chunk: pa.RecordBatch) -> Columns:
        sets = self.shingle_sets(chunk["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        registers = sketch(
            np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
        )
        return {
            "n_shingles": sizes,
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "registers": [row.tobytes() for row in registers],
        }

    def sketch_test(self, block: pa.Table) -> PairTest:
        """Build a test that uses set sizes and sketches to find pairs that may be a match."""
        packed = b"".join(block["registers"].to_pylist())
        registers = np.frombuffer(packed, "<u2").reshape(-1, NUM_REGISTERS)
        sizes = block["n_shingles"].to_numpy()
        std_error = np.sqrt(self.threshold * (1 - self.threshold) / NUM_REGISTERS)
        cutoff = self.threshold - max(_MARGIN * std_error, 0.05)

        def may_match(member: int, candidates: np.ndarray) -> np.ndarray:
            # Skip estimation when register agreement is over two margins below the threshold.
            agreement = (registers[candidates] == registers[member]).mean(axis=1)
            passed = agreement >= 2 * cutoff - self.threshold
            remaining = candidates[passed]
            probe = registers[member], sizes[member]
            passed[passed] = (
                estimate_jaccard(*probe, registers[remaining], sizes[remaining])
                >= cutoff
            )
            return passed

        return may_match

    def exact_test(self, block: pa.Table) -> PairTest:
        """Build an exact Jaccard threshold test on full shingle sets, using integer arithmetic."""
        sets = self.shingle_sets(block["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in sets])
        distinct_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        ratio = self.ratio
        in_member = np.zeros(len(distinct_shingles), bool)

        def meets_threshold(member: int, candidates: np.ndarray) -> np.ndarray:
            in_member[encoded_sets[member]] = True
            is_shared = in_member[np.concatenate([encoded_sets[i] for i in candidates])]
            in_member[encoded_sets[member]] = False
            intersection = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            union = sizes[member] + sizes[candidates] - intersection
            return intersection * ratio.denominator >= union * ratio.numerator

        return meets_threshold


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for every row.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. `component_id` is the
    smallest document ID in the connected component, and that document is kept. Texts with no words
    match nothing. Rows with identical ID and text get the same result.
    """
    texts = select_keyed_texts(docs)
    sketch_schema = "n_shingles long, digest binary, registers binary"
    doc_sketches = materialize(
        map_texts(texts, similarity.summarize, sketch_schema), "sketches"
    )
    nodes = materialize(_deduplicate_shingle_sets(doc_sketches), "sets")

    node_sketches = nodes.select(
        "node", "n_shingles", "registers", lit(1).alias("weight")
    )
    candidate_groups = materialize(
        _build_candidate_groups(nodes, similarity.band_registers()), "candidates"
    )
    candidates = bloom_join(node_sketches, candidate_groups, "node")
    candidate_edges = link_within_groups(
        candidates, similarity.sketch_test, _BLOCK_MEMBERS, _cluster_unresolved_groups
    )
    clusters = connected_components(candidate_edges).withColumnRenamed(
        "component", "group"
    )

    node_keys = nodes.select("node", "row_key", "digest", "n_shingles")
    candidate_keys = materialize(clusters.join(node_keys, "node"), "suspects")
    candidate_texts = BloomFilter(candidate_keys, "row_key").maybe_listed(
        texts, col("row_key")
    )
    members = candidate_texts.dropDuplicates(["row_key"]).join(
        candidate_keys, "row_key"
    )
    edges = _verify_links(members, similarity, _SPLITS)

    components = materialize(
        connected_components(edges).join(candidate_keys, "node"), "components"
    )
    min_keys = materialize(
        components.groupBy("component").agg(F.min("row_key").alias("first")), "firsts"
    )
    min_key_by_node = components.join(min_keys, "component").select("node", "first")
    canonical_keys = node_keys.join(min_key_by_node, "node", "left").select(
        "digest", coalesce("first", "row_key").alias("keeper")
    )
    canonical_key = coalesce("keeper", "row_key")
    return doc_sketches.join(canonical_keys, "digest", "left").select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per connected component, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _cluster_unresolved_groups(blocks: DataFrame, trees: DataFrame) -> DataFrame:
    """Make each unresolved group one cluster, as comparing texts is cheaper and more accurate."""
    return blocks.select("node", col("lead").alias("parent"))


def _verify_links(
    members: DataFrame, similarity: SimilarityConfig, max_splits: int
) -> DataFrame:
    """Return edges with the same connectivity as an exact all-pairs comparison per `group`."""

    def split_and_verify(blocks: DataFrame, trees: DataFrame) -> DataFrame:
        subgroups = regroup_by_prefix(
            blocks, trees, similarity.shingle_sets, similarity.ratio
        )
        texts = blocks.select("node", "n_shingles", "text").dropDuplicates(["node"])
        regrouped = texts.join(materialize(subgroups, "subgroups"), "node")
        return _verify_links(regrouped, similarity, max_splits - 1)

    weight = greatest(octet_length("text"), lit(_BLOCK_TEXT_BYTES // _BLOCK_MEMBERS))
    weighted = members.select(
        "group", "node", "n_shingles", "text", weight.alias("weight")
    )
    # Pivot on the shortest page: among pages sharing a template, it is the most likely match.
    return link_within_groups(
        weighted,
        similarity.exact_test,
        _BLOCK_TEXT_BYTES,
        split_and_verify if max_splits else None,
        "n_shingles",
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _deduplicate_shingle_sets(doc_sketches: DataFrame) -> DataFrame:
    """Keep the first document per non-empty set. `node` IDs are stable only once materialized."""
    first_doc = F.min(struct("row_key", "n_shingles", "registers")).alias("first")
    distinct_sets = (
        doc_sketches.filter("n_shingles > 0").groupBy("digest").agg(first_doc)
    )
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


def _build_candidate_groups(nodes: DataFrame, band_registers: int) -> DataFrame:
    """Return `group` and `node` so that nodes sharing a non-skipped LSH bucket share a group.

    Near duplicates collide in dozens of buckets, so buckets with the same minimum node are merged.
    Oversized buckets come from boilerplate shared by unrelated documents. Each node skips only its
    largest few, so two nodes that share more buckets than that still collide in the smallest.
    """
    band = col("band")
    band_bytes = 2 * band_registers
    band_ids = sequence(lit(0), lit(NUM_REGISTERS // band_registers - 1))
    bucket = xxhash64(band, substring("registers", band * band_bytes + 1, band_bytes))
    node_buckets = nodes.withColumn("band", explode(band_ids)).select(
        bucket.alias("bucket"), "node"
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("group")
    )
    shared_buckets = materialize(bucket_stats.filter("size > 1"), "buckets")

    size_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("size"), "bucket")
    )
    ranked = bloom_join(node_buckets, shared_buckets, "bucket").withColumn(
        "crowding", size_rank
    )
    is_skipped = (col("size") > _BLOCK_MEMBERS) & (col("crowding") <= _SKIPPED_BUCKETS)
    return ranked.filter(~is_skipped).select("group", "node").distinct()
