"""Vectorized word tokenization and word and n-gram hashing with NumPy."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LIMB_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(_LIMB_BYTES + 1)], np.uint64
)


def build_byte_classes(separators: bytes, punctuation: bytes = b"") -> bytes:
    """Build a byte class lookup table for `TokenizedTexts`.

    Separators are dropped, and consecutive `punctuation` bytes form a separate word.
    """
    return bytes(
        0 if b in separators else 2 if b in punctuation else 1 for b in range(256)
    )


WHITESPACE_BYTE_CLASSES = build_byte_classes(WHITESPACE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and position within its group.

    For example, `[2, 1]` gives `[0, 0, 1]` and `[0, 1, 0]`.
    """
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def build_interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class TokenizedTexts:
    """A batch of texts split into words, in order. Text i spans words `bounds[i]:bounds[i + 1]`."""

    def __init__(
        self, texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
    ) -> None:
        encoded = texts.cast(pa.large_binary())
        self._bytes = b" ".join([b"", *encoded.to_pylist(), b" " * _LIMB_BYTES])
        self._classes = np.frombuffer(self._bytes.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(self._classes[1:] != self._classes[:-1]) + 1
        start_indices = np.flatnonzero(self._classes[boundaries])
        self._starts = boundaries[start_indices]
        self._ends = boundaries[start_indices + 1]
        text_ends = np.cumsum(pc.binary_length(encoded).to_numpy() + 1)
        self.bounds = np.searchsorted(self._starts, np.append(0, text_ends))
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        offsets = np.append(0, np.cumsum(self._ends - self._starts))
        content = np.frombuffer(self._bytes, np.uint8)[self._classes != 0]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        limbs = np.ndarray(
            len(self._bytes) - _LIMB_BYTES + 1, "<u8", self._bytes, strides=1
        )
        lengths = self._ends - self._starts
        hashes = mix64(
            limbs[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _LIMB_BYTES)]
        )
        long_words = np.flatnonzero(lengths > _LIMB_BYTES)
        group_ids, limb_indices = expand_counts(
            (lengths[long_words] - 1) // _LIMB_BYTES
        )
        word_indices = long_words[group_ids]
        offsets = (limb_indices + 1) * _LIMB_BYTES
        masks = _LOW_BYTE_MASKS[
            np.minimum(lengths[word_indices] - offsets, _LIMB_BYTES)
        ]
        tail_hashes = mix64(limbs[self._starts[word_indices] + offsets] & masks)
        np.add.at(hashes, word_indices, mix64(tail_hashes + offsets.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))


def hash_ngrams(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute a polynomial hash of each given n-gram using prefix sums. `base` must be odd."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
