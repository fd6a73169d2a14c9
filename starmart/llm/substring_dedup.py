"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo the period. For
any offset between two copies of a passage, both reach a covered position at the same word within
one period. It is therefore enough to hash *anchors*, n-grams of `window - period + 1` words, at the
covered positions: 6 in 31 for windows of 50 words. Each anchor shared by two documents is extended
to the windows around it, and only those are compared.

Neither step generates document pairs. Each shuffles hashes once, after resolving duplicates within
a chunk and carrying their keys over to the next chunk. This limits skew: a passage shared by a
third of the corpus produces about one row per task for its hash. Across tasks, windows are compared
by a 96-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from starmart.llm.bloom import BloomFilter
from starmart.llm.chunks import Columns, map_chunks
from starmart.llm.corpus import select_texts
from starmart.llm.words import (
    MIX_MULTIPLIERS,
    TokenizedTexts,
    build_interval_mask,
    mix64,
    hash_ngrams,
    expand_counts,
)
from starmart.session import materialize

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_DOCUMENT_KEY = ["rank", "variant"]
_OCCURRENCE_SCHEMA = "key long, settled boolean, rank long, variant int, start int"
_MAX_RANK = (1 << 63) - 1
_CHUNK_BYTES = 2 << 20


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Words are split on ASCII whitespace. A word is removed if it lies in a sequence of `window`
    words that also occurs in an input document with a smaller id. Duplicates within a document or
    between rows with the same id are kept, as are all words of texts shorter than `window`.

    Returns `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by spaces.
    """
    anchoring = Anchoring.for_window(window)
    texts = select_texts(docs).withColumns(
        {"rank": coalesce("doc_id", lit(_MAX_RANK)), "variant": F.hash("text")}
    )

    anchors = _map_sorted_chunks(texts, anchoring.anchors, _OCCURRENCE_SCHEMA)
    is_shared = col("settled") | (count("*").over(Window.partitionBy("key")) > 1)
    shared_anchors = materialize(
        _starts_by_document(anchors.withColumn("found", is_shared)), "anchors"
    )

    bloom = BloomFilter(shared_anchors, "rank")
    candidates = bloom.maybe_listed(texts, col("rank"))
    anchored_texts = candidates.join(shared_anchors, _DOCUMENT_KEY)
    windows = _map_sorted_chunks(
        anchored_texts, anchoring.extend, f"{_OCCURRENCE_SCHEMA}, check int"
    )
    min_rank = F.min("rank").over(Window.partitionBy("key", "check"))
    is_duplicate = col("settled") | (col("rank") > min_rank)
    duplicates = _starts_by_document(windows.withColumn("found", is_duplicate))

    marked_texts = candidates.join(duplicates, _DOCUMENT_KEY, "left").unionByName(
        bloom.surely_unlisted(texts, col("rank")), allowMissingColumns=True
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_chunks(marked_texts, anchoring.cut, schema)


@dataclass(frozen=True)
class Anchoring:
    """The three deduplication passes for a given window length and period."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "Anchoring":
        """Use the longest period whose anchors span at least a third of the window.

        The minimum length keeps chance matches between anchors rare.
        """
        if window < 1:
            raise ValueError("a window has at least one word")
        return cls(
            window, max(p for p in DIFFERENCE_COVERS if 3 * (window - p + 1) >= window)
        )

    def anchors(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each text's distinct anchors; `settled` marks those known to be in another text."""
        duplicate_keys = np.empty(0, np.uint64)
        for chunk in chunks:
            ngrams = self._anchors_of(TokenizedTexts(chunk["text"])).distinct()
            is_first = _has_min_rank(ngrams.key, ngrams.row) & ~_is_in(
                ngrams.key, duplicate_keys
            )
            duplicate_keys = ngrams.key[~is_first]
            yield ngrams.occurrences(chunk, is_first) | {
                "settled": _is_in(ngrams.key, duplicate_keys)
            }

    def extend(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each text's distinct windows around shared anchors.

        `settled` marks known duplicates. Texts are sorted by rank, so once a window is a duplicate,
        it is also a duplicate in all later texts.
        """
        duplicate_keys = np.empty(0, np.uint64)
        for chunk in chunks:
            words = TokenizedTexts(chunk["text"])
            row, start, _ = self._anchors_of(words).like_listed(chunk["starts"], words)
            min_start = words.bounds[row] + np.maximum(start - self.period + 1, 0)
            max_start = words.bounds[row] + np.minimum(
                start, words.counts[row] - self.window
            )
            positions = np.flatnonzero(
                build_interval_mask(min_start, max_start + 1, len(words))
            )
            row = words.owners()[positions]
            ngrams = _Runs.of(
                words, row, positions - words.bounds[row], self.window
            ).distinct()
            checksums = hash_ngrams(
                words.hashes, ngrams.places(words), self.window, MIX_MULTIPLIERS[0]
            )
            is_first = _has_min_rank(ngrams.key, chunk["rank"].to_numpy()[ngrams.row])
            is_first &= ~_is_in(ngrams.key, duplicate_keys)
            duplicate_keys = ngrams.key[~is_first]
            occurrences = ngrams.occurrences(chunk, is_first)
            yield occurrences | {
                "settled": ~is_first,
                "check": checksums.astype(np.int32) * is_first,
            }

    def cut(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Remove from each text all occurrences of the windows at the word offsets in `starts`."""
        for chunk in chunks:
            words = TokenizedTexts(chunk["text"])
            has_duplicates = np.asarray(chunk["starts"].is_valid())
            row, start = expand_counts(
                np.where(has_duplicates, words.counts - self.window + 1, 0)
            )
            windows = _Runs.of(words, row, start, self.window)
            positions = windows.like_listed(chunk["starts"], words).places(words)
            keep_mask = ~build_interval_mask(
                positions, positions + self.window, len(words)
            )
            bounds = np.append(0, np.cumsum(keep_mask))[words.bounds]
            kept_words = pa.LargeListArray.from_arrays(
                bounds, words.strings().filter(keep_mask)
            )
            yield {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(bounds),
                "text": pc.binary_join(kept_words, pa.scalar(" ", pa.large_string())),
            }

    def _anchors_of(self, words: TokenizedTexts) -> "_Runs":
        is_covered = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        length = self.window - self.period + 1
        row, start = expand_counts(
            np.where(words.counts < self.window, 0, words.counts - length + 1)
        )
        is_anchor = is_covered[start % self.period]
        return _Runs.of(words, row[is_anchor], start[is_anchor], length)


class _Runs(NamedTuple):
    """Fixed-length word n-grams in position order: text index, start offset and hash of each."""

    row: np.ndarray
    start: np.ndarray
    key: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, row: np.ndarray, start: np.ndarray, length: int
    ) -> "_Runs":
        return cls(
            row, start, hash_ngrams(words.hashes, words.bounds[row] + start, length)
        )

    def places(self, words: TokenizedTexts) -> np.ndarray:
        return words.bounds[self.row] + self.start

    def distinct(self) -> "_Runs":
        """Deduplicate n-grams within each text, so only the first occurrence is shuffled."""
        return self._where(_has_min_rank(self._keys_by_text(), self.start))

    def like_listed(self, starts: pa.ListArray, words: TokenizedTexts) -> "_Runs":
        """Return all occurrences, within the same text, of the n-grams at the given `starts`."""
        row, _ = expand_counts(starts.value_lengths().fill_null(0).to_numpy())
        listed_positions = words.bounds[row] + starts.flatten().to_numpy()
        listed_indices = np.searchsorted(self.places(words), listed_positions)
        keys = self._keys_by_text()
        is_unlisted = np.bincount(listed_indices, minlength=len(keys)) == 0
        return self._where(_min_rank_by_key(keys, is_unlisted.astype(int)) == 0)

    def occurrences(self, chunk: pa.RecordBatch, needs_comparison: np.ndarray) -> dict:
        """Build the shuffle rows. Those needing no comparison are keyed by document to avoid skew."""
        ranks = chunk["rank"].to_numpy()
        variants = chunk["variant"].to_numpy()
        doc_keys = mix64(
            mix64(ranks.view(np.uint64)) + np.arange(len(ranks), dtype=np.uint64)
        )
        return {
            "key": np.where(needs_comparison, self.key, doc_keys[self.row]).view(
                np.int64
            ),
            "rank": ranks[self.row],
            "variant": variants[self.row],
            "start": self.start.astype(np.int32),
        }

    def _keys_by_text(self) -> np.ndarray:
        return self.key + self.row.view(np.uint64)

    def _where(self, mask: np.ndarray) -> "_Runs":
        return self._make(column[mask] for column in self)


def _map_sorted_chunks(texts: DataFrame, transform: Callable, schema: str) -> DataFrame:
    """Map over sorted partitions, so task retries produce the same chunks and shuffle keys."""
    return map_chunks(
        texts.sortWithinPartitions(_DOCUMENT_KEY), transform, schema, _CHUNK_BYTES
    )


def _starts_by_document(occurrences: DataFrame) -> DataFrame:
    matches = occurrences.filter("found").select(*_DOCUMENT_KEY, "start")
    return matches.groupBy(_DOCUMENT_KEY).agg(collect_set("start").alias("starts"))


def _min_rank_by_key(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return, for each item, the minimum rank among items with the same key."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    min_ranks = np.full(len(unique_keys), _MAX_RANK)
    np.minimum.at(min_ranks, group_ids, ranks)
    return min_ranks[group_ids]


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(keys, pa.array(value_set)))


def _has_min_rank(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return ranks == _min_rank_by_key(keys, ranks)
