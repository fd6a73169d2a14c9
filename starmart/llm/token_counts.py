"""Token counting that skips BPE merging for most pre-tokens.

A pre-token in the vocabulary may not encode as that token, because higher-priority merges can
segment it differently. Every vocabulary string is therefore encoded once up front to find those
that do. These are counted by set lookup, and only the rest are merged. No shuffle is needed.
"""

from contextlib import suppress
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from starmart.llm.chunks import ChunkTransform, map_texts_stateful
from starmart.llm.corpus import select_texts
from starmart.llm.transducers import (
    BoundedCache,
    BpeMerger,
    PreTokenizer,
    iter_blocks,
    compute_lookahead_bytes,
)
from starmart.llm.vocabulary import Vocabulary


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the strings that, as a pre-token, encode as exactly one token."""
    single_tokens = set()
    for token_bytes in set(vocabulary.contents):
        if len(vocabulary.merge(token_bytes)) == 1:
            # A partial UTF-8 sequence can be a token, but never a pre-token.
            with suppress(UnicodeDecodeError):
                single_tokens.add(token_bytes.decode())
    return frozenset(single_tokens)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` per row; null or empty texts count as 0.

    No special tokens are added, and one that appears literally in a text counts as one token.
    """
    single_tokens = find_single_token_strings(vocabulary)
    lookahead = compute_lookahead_bytes(vocabulary)

    def make_transform() -> ChunkTransform:
        counter = TokenCounter(vocabulary, single_tokens, lookahead)
        return lambda chunk: {
            "n_tokens": list(map(counter.count, chunk["text"].to_pylist()))
        }

    texts = select_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    return map_texts_stateful(texts, make_transform, "n_tokens long")


class TokenCounter:
    """Counts tokens one text at a time, caching merge results across texts."""

    def __init__(
        self, vocabulary: Vocabulary, single_tokens: frozenset[str], lookahead: int
    ) -> None:
        self._whole = single_tokens
        self._splitter = PreTokenizer(vocabulary)
        self._merger = merger = BpeMerger(vocabulary, lookahead)
        self._merged = BoundedCache(
            lambda pre_token: len(merger.feed(pre_token, last=True))
        )

    def count(self, text: str) -> int:
        total = 0
        for block, is_last in iter_blocks(text):
            for pre_tokens, fragment, special_token in self._splitter.feed(
                block, is_last
            ):
                if pre_tokens and self._merger.held:
                    total += len(self._merger.feed(pre_tokens.pop(0), last=True))
                to_merge = list(filterfalse(self._whole.__contains__, pre_tokens))
                total += (
                    len(pre_tokens)
                    - len(to_merge)
                    + sum(map(self._merged.__getitem__, to_merge))
                )
                total += len(self._merger.feed(fragment, last=False)) + (
                    special_token is not None
                )
        return total
