"""Streaming state machines that encode and decode text block by block in constant memory.

The output does not depend on block boundaries. `feed(..., last=True)` flushes the current text and
resets the state for the next one. Character classes and casing follow the Unicode tables of the
installed Python and `regex` versions.
"""

import codecs
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import regex

from starmart.llm.vocabulary import Vocabulary

BLOCK_SIZE = 1 << 16

# Characters buffered from an incomplete pre-token: enough to resume matching and to fit any
# contraction.
_RESUME_CHARS = 3
_MERGE_STEP_BYTES = 256
_CACHE_MAX_ENTRIES = 400_000
_CACHE_MAX_KEY_CHARS = 32
# Matches the last character that NFC never composes with, or reorders past, preceding characters.
_LAST_STARTER_PATTERN = r"(?rV1)[\p{ccc=0}&&\p{NFC_QC=Y}]"


def iter_blocks(sequence: str | memoryview) -> Iterator[tuple]:
    """Yield consecutive `(block, is_last)` pairs. Empty input yields one empty block."""
    for start in range(0, len(sequence) or 1, BLOCK_SIZE):
        yield sequence[start : start + BLOCK_SIZE], start + BLOCK_SIZE >= len(sequence)


def compute_lookahead_bytes(vocabulary: Vocabulary) -> int:
    """Return the number of trailing bytes whose tokenization can still change with more input.

    An unstable token affects its left neighbour only through a merge of the two, and only if that
    merge ranks after the one that made the token unstable (Berglund and van der Merwe, 2023).
    A single pass in rank order finds the longest such chain: `lookaheads[t]` is the maximum
    distance from the end of the input at which an unstable token t can start.
    """
    rank_by_token = {
        merged_id: rank for rank, merged_id in enumerate(vocabulary.products)
    }
    lookaheads = [0] * len(vocabulary.contents)
    for (left, right), rank in vocabulary.ranks.items():
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
            raise ValueError(
                f"merge {rank} uses a later merge's token, so no lookahead is proven"
            )
        merged_id = vocabulary.products[rank]
        lookaheads[left] = max(
            lookaheads[left], len(vocabulary.contents[left]) + lookaheads[right]
        )
        lookaheads[merged_id] = max(lookaheads[merged_id], lookaheads[left])
    return max(lookaheads)


class BoundedCache(dict):
    """Memoization cache for short string keys. All entries are evicted when it is full."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self._compute(key)
        if len(key) <= _CACHE_MAX_KEY_CHARS:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class PreTokenizer:
    """Streaming splitter from text to pre-tokens.

    Between calls it buffers any possible special token prefix, the last character with its
    combining marks, and the end of an incomplete pre-token.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._vocabulary = vocabulary
        self._pattern = regex.compile(vocabulary.pattern)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._starter = regex.compile(_LAST_STARTER_PATTERN)
        self._longest_special = max(map(len, special_tokens), default=1)
        self._raw = self._open = ""

    def feed(
        self, text: str, last: bool
    ) -> Iterator[tuple[list[str], str, int | None]]:
        """Yield tuples of complete pre-tokens, a fragment of the next one, and a special token id.

        After a fragment, the next complete pre-token contains only that pre-token's remainder.
        """
        *segments, remainder = self._specials.split(self._raw + text)
        for segment, special_token in zip(segments[::2], segments[1::2], strict=True):
            yield *self._split(segment, True), self._vocabulary.specials[special_token]
        stable_length = len(remainder) if last else self._settled_length(remainder)
        self._raw = remainder[stable_length:]
        yield *self._split(remainder[:stable_length], last), None

    def _settled_length(self, text: str) -> int:
        limit = max(len(text) - self._longest_special, 0)
        if not self._vocabulary.composes:
            return limit
        starter = self._starter.search(text, 0, limit + 1)
        return starter.start() if starter else 0

    def _split(self, text: str, is_final: bool) -> tuple[list[str], str]:
        if self._vocabulary.composes:
            text = unicodedata.normalize("NFC", text)
        if self._vocabulary.lowers:
            # Tokenizers lowercase character by character, so a final sigma gets no special form.
            text = text.replace("Σ", "σ").lower()
        text, self._open = self._open + text, ""
        pre_tokens = self._pattern.findall(text, concurrent=False)
        if is_final or not pre_tokens or not text.endswith(pre_tokens[-1]):
            return pre_tokens, ""
        tail = pre_tokens.pop()
        if pre_tokens[-1:] == ["'"] and text[-2:] == "'" + tail:
            tail = pre_tokens.pop() + tail
        self._open = tail[-_RESUME_CHARS:]
        return pre_tokens, tail[:-_RESUME_CHARS]


class BpeMerger:
    """Streaming BPE over one pre-token at a time. Emits tokens once they leave the lookahead."""

    def __init__(self, vocabulary: Vocabulary, lookahead: int) -> None:
        self._vocabulary = vocabulary
        self._lookahead = lookahead
        self.held = b""

    def feed(self, text: str, last: bool) -> list[int]:
        data, tokens = text.encode(), []
        for start in range(0, len(data), _MERGE_STEP_BYTES):
            if len(self.held) > self._lookahead:
                tokens += self._release()
            self.held += data[start : start + _MERGE_STEP_BYTES]
        if last:
            tokens += self._vocabulary.merge(self.held)
            self.held = b""
        return tokens

    def _release(self) -> list[int]:
        tokens = self._vocabulary.merge(self.held, ends_word=False)
        offsets = [
            0,
            *accumulate(len(self._vocabulary.contents[token]) for token in tokens),
        ]
        stable_count = bisect_right(offsets, len(self.held) - self._lookahead) - 1
        self.held = self.held[offsets[stable_count] :]
        return tokens[:stable_count]


class Encoder:
    """Streaming encoder from text to token ids, packed as unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary, lookahead: int) -> None:
        self._splitter = PreTokenizer(vocabulary)
        self._merger = merger = BpeMerger(vocabulary, lookahead)
        self._known = BoundedCache(
            lambda pre_token: _pack_token_ids(merger.feed(pre_token, last=True))
        )

    def feed(self, text: str, last: bool) -> bytes:
        packed = []
        for pre_tokens, fragment, special_id in self._splitter.feed(text, last):
            if pre_tokens and self._merger.held:
                packed.append(
                    _pack_token_ids(self._merger.feed(pre_tokens.pop(0), last=True))
                )
            packed += map(self._known.__getitem__, pre_tokens)
            packed.append(_pack_token_ids(self._merger.feed(fragment, last=False)))
            if special_id is not None:
                packed.append(_pack_token_ids([special_id]))
        return b"".join(packed)


class Decoder:
    """Streaming decoder from token ids to text. Buffers UTF-8 sequences that span tokens.

    If the tokenizer file defines no decoder, the token strings are joined with spaces. With
    `readable`, their bytes are decoded regardless, and each end-of-word suffix becomes a space.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        if vocabulary.decodes_bytes or readable:
            tokens = zip(vocabulary.spellings, vocabulary.contents, strict=True)
            suffix = vocabulary.word_end
            ending = b" " if readable else suffix.encode()
            self._bytes = [
                c + ending if suffix and s.endswith(suffix) else c for s, c in tokens
            ]
            self._separator = b""
        else:
            self._bytes = [token.encode() for token in vocabulary.spellings]
            self._separator = b" "
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: Iterable[int], last: bool) -> str:
        parts = [b""] if self._begun else []
        parts += map(self._bytes.__getitem__, ids)
        self._begun = bool(parts) and not last
        return self._characters.decode(self._separator.join(parts), final=last)


def _pack_token_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
