"""Detect documents that contain exact or approximate matches of benchmark items.

Texts are lowercased, and each run of whitespace, punctuation and symbols is collapsed to one space.
Items are split into overlapping passages, and a document is contaminated if it contains a passage
within the maximum edit distance; `qgram_search` implements the search. Documents are scanned
without a shuffle. Passages are sent to tasks in size-limited shards, with one scan per shard.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starmart.llm.chunks import Columns, ChunkTransform, map_texts_stateful, map_chunks
from starmart.llm.corpus import select_keyed_texts, text_or_empty, exclude_rows
from starmart.llm.qgram_search import PassageIndex
from starmart.operators.reshape import union_by_name
from starmart.session import materialize

_SPACE = ord(" ")
# All cased letters, punctuation and symbols are in the first two Unicode planes.
_FOLDED_CODE_POINTS = 0x20000
_LEAKS_TYPE = (
    "array<struct<item_id long, item_offset int, edits int, start long, end long>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark passages.

    A match allows `error_rate` edits per character, rounded down. Longer items are split into
    passages of `passage_chars` with 50% overlap, so that partial copies are also detected. Items
    shorter than `min_chars`, including null and empty ones, are skipped to avoid false positives.
    """

    error_rate: float = 0.1
    passage_chars: int = 128
    min_chars: int = 32

    def __post_init__(self) -> None:
        if not (0 <= self.error_rate < 1 and 1 <= self.min_chars <= self.passage_chars):
            raise ValueError(
                "need 0 <= error_rate < 1 and 1 <= min_chars <= passage_chars"
            )

    def passage_offsets(self, item_chars: int) -> list[int]:
        if item_chars < self.min_chars:
            return []
        last_offset = max(item_chars - self.passage_chars, 0)
        return [*range(0, last_offset, math.ceil(self.passage_chars / 2)), last_offset]


@dataclass(frozen=True)
class Contamination:
    """Results of a benchmark contamination search.

    `rows` holds the `row_key` of every searched row. `leaks` holds the best match per passage and
    document: `row_key`, `item_id`, the passage's `item_offset`, `edits`, and `start` and `end` as
    code point offsets into the document. Ties go to the earliest match. Matches from duplicate
    documents or items are deduplicated.
    """

    rows: DataFrame
    leaks: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `contaminated` and `quotes` for every row.

        Each quote has an `item_id`, the `start` and `end` spanning that item's matches, and their
        minimum `edits`.
        """
        quotes = self.leaks.groupBy("row_key", "item_id").agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
        )
        sorted_quotes = sort_array(
            collect_list(struct("item_id", "start", "end", "edits"))
        )
        quotes_by_doc = materialize(
            quotes.groupBy("row_key").agg(sorted_quotes.alias("quotes")), "quotes"
        )
        return self.rows.join(quotes_by_doc, "row_key", "left").select(
            "row_key.doc_id",
            col("quotes").isNotNull().alias("contaminated"),
            coalesce("quotes", array()).alias("quotes"),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_chars: int = 2_000_000,
) -> Contamination:
    """Search all documents for all passages of `benchmark` (`item_id`, `text`)."""
    fold_map = _build_fold_map()
    passages = materialize(
        _passages(benchmark, config, fold_map).distinct(), "passages"
    )
    (total_chars,) = passages.agg(F.sum(length("passage"))).first()
    num_shards = max(math.ceil((total_chars or 0) / shard_chars), 1)
    shard_col = pmod(xxhash64("item_id", "item_offset", "passage"), num_shards)
    shard_results = []
    for shard_id in range(num_shards):
        shard_passages = passages.filter(shard_col == shard_id).toArrow()
        shard_results.append(
            materialize(
                _search_passages(
                    select_keyed_texts(docs), shard_passages, config, fold_map
                ),
                "leaks",
            )
        )
    leaks = union_by_name(shard_results).select("row_key", inline("leaks")).distinct()
    return Contamination(shard_results[0].select("row_key"), leaks)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    return exclude_rows(docs, find_leaks(docs, benchmark, config).leaks)


class _TextNormalizer:
    """Converts text to normalised code points for matching."""

    def __init__(self, fold_map: dict[int, int]) -> None:
        self._table = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._table[list(fold_map)] = list(fold_map.values())

    def apply(self, texts: list[str], gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate and normalise the texts, appending `gap` zeros to each.

        Returns the code points and their offsets in the concatenated input.
        """
        joined = "".join(text.replace("\0", " ") + "\0" * gap for text in texts)
        codes = self._table.take(_code_points(joined))
        keep_mask = codes != _SPACE
        keep_mask[1:] |= codes[:-1] != _SPACE
        source_offsets = np.flatnonzero(keep_mask)
        return codes[source_offsets], source_offsets


def _build_fold_map() -> dict[int, int]:
    fold_map = {}
    for code in range(1, _FOLDED_CODE_POINTS):
        character = chr(code)
        is_separator = unicodedata.category(character).startswith(("P", "S", "Z", "Cc"))
        if (folded := _SPACE if is_separator else ord(character.lower()[0])) != code:
            fold_map[code] = folded
    return fold_map


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _passages(
    benchmark: DataFrame, config: MatchConfig, fold_map: dict[int, int]
) -> DataFrame:
    def split_into_passages(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        normalizer = _TextNormalizer(fold_map)
        for chunk in chunks:
            columns = {"item_id": [], "item_offset": [], "passage": []}
            for item in chunk.to_pylist():
                normalized = (
                    normalizer.apply([item["text"]])[0]
                    .tobytes()
                    .decode("utf-32-le")
                    .strip()
                )
                offsets = config.passage_offsets(len(normalized))
                columns["item_id"] += [item["item_id"]] * len(offsets)
                columns["item_offset"] += offsets
                columns["passage"] += [
                    normalized[offset : offset + config.passage_chars]
                    for offset in offsets
                ]
            yield columns

    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    return map_chunks(
        items, split_into_passages, "item_id long, item_offset int, passage string"
    )


def _search_passages(
    texts: DataFrame,
    shard_passages: pa.Table,
    config: MatchConfig,
    fold_map: dict[int, int],
) -> DataFrame:
    """Return `row_key` and `leaks` for each text. `leaks` is null if the shard is empty."""
    if not len(shard_passages):
        return texts.select("row_key", lit(None).cast(_LEAKS_TYPE).alias("leaks"))

    def create_transform() -> ChunkTransform:
        normalizer = _TextNormalizer(fold_map)
        passages = shard_passages.to_pylist()
        index = PassageIndex(
            [_code_points(p["passage"]) for p in passages], config.error_rate
        )

        def search_chunk(chunk: pa.RecordBatch) -> Columns:
            leaks = [[] for _ in range(len(chunk))]
            for row_idx, passage_idx, *match in _find_best_matches(
                chunk["text"].to_pylist(), index, normalizer
            ):
                passage = passages[passage_idx]
                leaks[row_idx].append(
                    (passage["item_id"], passage["item_offset"], *match)
                )
            return {"leaks": leaks}

        return search_chunk

    return map_texts_stateful(texts, create_transform, f"leaks {_LEAKS_TYPE}")


def _find_best_matches(
    texts: list[str], index: PassageIndex, normalizer: _TextNormalizer
) -> list[tuple]:
    """Return the best matches as (row index, passage index, edits, start, end) tuples.

    The gap between texts exceeds the maximum edit distance, so no match can span two texts.
    """
    gap = index.max_edits + 1
    codes, source_offsets = normalizer.apply(texts, gap)
    text_starts = np.cumsum([0, *(len(text) + gap for text in texts)])
    best_matches = {}
    for passage_idx, edits, start, end in index.search(codes):
        span = slice(max(start, 0), end)
        match_offsets = source_offsets[span][codes[span] != 0]
        row_idx = int(np.searchsorted(text_starts, match_offsets[0], side="right")) - 1
        match = (
            edits,
            match_offsets[0] - text_starts[row_idx],
            match_offsets[-1] + 1 - text_starts[row_idx],
        )
        best_matches[row_idx, passage_idx] = min(
            match, best_matches.get((row_idx, passage_idx), match)
        )
    return [(*key, *match) for key, match in best_matches.items()]
