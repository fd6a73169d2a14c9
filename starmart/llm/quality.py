"""Quality filtering by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one on target text and one
on the whole raw corpus. A document's importance weight is the ratio of its likelihoods under the
two. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to their weights.

No text is shuffled. The sample is defined by a model, a seed and one cutoff, so filtering the
corpus is a plain scan.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starmart.llm.chunks import CHUNK_BYTES, Columns, map_chunks, slice_by_weight
from starmart.llm.corpus import (
    sample_labelled_documents,
    resolve_labels,
    text_or_empty,
    select_texts,
)
from starmart.llm.words import (
    GOLDEN_GAMMA,
    WHITESPACE,
    TokenizedTexts,
    build_byte_classes,
    mix64,
)
from starmart.session import materialize

_WORDS_AND_PUNCTUATION = build_byte_classes(WHITESPACE, string.punctuation.encode())
# Additive smoothing of observed and expected target counts, to limit the effect of rare buckets.
_PSEUDO_COUNT = 5.0
_QUANTILE_ERROR = 1e-4


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, raw: DataFrame, target: DataFrame, n_buckets: int = 10_000
    ) -> "ImportanceModel":
        """Fit on the n-gram counts of both corpora. An empty target gives equal weights."""
        raw_counts = _count_ngram_buckets(raw, n_buckets)
        target_counts = _count_ngram_buckets(target, n_buckets)
        expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return cls(np.log((target_counts + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)))

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight of a text, or 0 if it is empty."""
        log_ratios = self.log_ratios

        @arrow_udf("double")
        def log_weight_udf(texts: pa.Array) -> pa.Array:
            batches = slice_by_weight(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
            return pa.array(
                np.concatenate(
                    [
                        _compute_log_weights(texts[batch], log_ratios)
                        for batch in batches
                    ]
                )
            )

        return log_weight_udf(text)


@dataclass(frozen=True)
class ResampleResult:
    """A sample of the documents whose perturbed log weight is at or above the cutoff."""

    model: ImportanceModel
    seed: int
    cutoff: float
    scores: DataFrame

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `log_weight`, `gumbel_key` and `kept` for every input document."""
        return self.scores.withColumn(
            "kept", (col("gumbel_key") >= self.cutoff).eqNullSafe(True)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the sampled documents. Rescoring is cheaper than shuffling them for a join."""
        gumbel_key = self.model.log_weight(text_or_empty()) + _gumbel_noise(self.seed)
        return docs.filter(gumbel_key >= self.cutoff)


def resample(
    docs: DataFrame, model: ImportanceModel, sample_size: int, seed: int = 0
) -> ResampleResult:
    """Sample `sample_size` documents, or all of them if there are fewer.

    The noise is a hash of id, text and seed, so task retries are deterministic. Rows with the same
    id and text tie, and all rows tied at the cutoff are kept. Null or blank texts get a null key
    and are never sampled.
    """
    scores = _score_documents(docs, model, seed)
    return ResampleResult(
        model, seed, kth_largest(scores, "gumbel_key", sample_size), scores
    )


def resample_by_labels(
    docs: DataFrame, labels: DataFrame, max_target_docs: int = 50_000, seed: int = 0
) -> ResampleResult:
    """Sample high-quality documents based on `labels` (`doc_id`, `quality` 0 or 1).

    The target is up to `max_target_docs` documents labelled 1. The sampling fraction is the
    positive label rate. Because that rate is an estimate, the sample size is at least the number
    of documents that are more likely under the target model than the raw one. With no labels, all
    non-blank texts are kept; with only negative labels, none are.
    """
    quality_labels = resolve_labels(labels, "quality")
    target = sample_labelled_documents(
        docs, quality_labels.filter("label = 1"), max_target_docs
    )
    model = ImportanceModel.fit(docs, target)
    scores = _score_documents(docs, model, seed)
    (positive_rate,) = quality_labels.agg(coalesce(avg("label"), lit(1.0))).first()
    n_docs, n_target_like = scores.agg(
        count("*"), count_if(col("log_weight") > 0)
    ).first()
    sample_size = max(round(positive_rate * n_docs), n_target_like)
    return ResampleResult(
        model, seed, kth_largest(scores, "gumbel_key", sample_size), scores
    )


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest non-null value without a global sort.

    Approximate quantiles bracket the answer and exact counts confirm the bracket. Each pass keeps
    about one row in 2,000. Returns inf if k < 1 and -inf if k exceeds the non-null count.
    """
    value = col(column)
    n_remaining = df.filter(value.isNotNull()).count()
    if not 1 <= k <= n_remaining:
        return np.inf if k < 1 else -np.inf
    while True:
        quantile = (n_remaining - k + 0.5) / n_remaining
        bracket = [
            max(quantile - 2 * _QUANTILE_ERROR, 0.0),
            min(quantile + 2 * _QUANTILE_ERROR, 1.0),
        ]
        low, high = df.approxQuantile(column, bracket, _QUANTILE_ERROR)
        bins = [
            value > high,
            value == high,
            (value < high) & (value >= low),
            value < low,
        ]
        counts = df.agg(*map(count_if, bins)).first()
        bin_idx = int(np.searchsorted(np.cumsum(counts), k))
        if bin_idx == 1:
            return high
        df = df.filter(bins[bin_idx])
        n_remaining = counts[bin_idx]
        k = k - sum(counts[:bin_idx])


def _score_documents(docs: DataFrame, model: ImportanceModel, seed: int) -> DataFrame:
    log_weight = model.log_weight(text_or_empty()).alias("log_weight")
    weighted = docs.select(
        col("doc_id").cast("long"), log_weight, _gumbel_noise(seed).alias("noise")
    )
    gumbel_key = (col("log_weight") + col("noise")).alias("gumbel_key")
    return materialize(
        weighted.select("doc_id", "log_weight", gumbel_key), "importance"
    )


def _gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise, or null for blank texts so they never displace others."""
    hash_bits = xxhash64(col("doc_id").cast("long"), text_or_empty(), lit(seed))
    uniform = (shiftrightunsigned(hash_bits, 12) + 0.5) / float(1 << 52)
    return when(text_or_empty().rlike(r"\S"), -log(-log(uniform)))


def _count_ngram_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(n_buckets, np.int64)
        for chunk in chunks:
            totals += np.bincount(
                _hash_ngrams(chunk["text"], n_buckets)[1], minlength=n_buckets
            )
        nonempty_buckets = np.flatnonzero(totals)
        yield {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}

    partial_counts = map_chunks(
        select_texts(docs).select("text"), count_partition, "bucket long, n long"
    )
    counts = np.zeros(n_buckets)
    for bucket, n in partial_counts.groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    text_indices, buckets = _hash_ngrams(texts, len(log_ratios))
    return np.bincount(text_indices, log_ratios[buckets], len(texts)).astype(float)


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    All bigrams of two identical words share one bucket. Each is too rare to learn on its own, but
    together they indicate keyword stuffing.
    """
    words = TokenizedTexts(texts, _WORDS_AND_PUNCTUATION)
    unigrams = words.hashes
    text_indices = words.owners()
    first, second = unigrams[:-1], unigrams[1:]
    bigrams = mix64(first * GOLDEN_GAMMA + second) * (first != second)
    is_same_text = text_indices[:-1] == text_indices[1:]
    hashes = np.concatenate([unigrams, bigrams[is_same_text]])
    buckets = ((hashes >> 32) * n_buckets) >> 32
    return np.concatenate([text_indices, text_indices[1:][is_same_text]]), buckets.view(
        np.int64
    )
