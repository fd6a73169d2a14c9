"""Approximate search for many short passages in a text: a q-gram filter, then banded alignment.

By the q-gram lemma, a passage of n characters that occurs with at most k edits shares at least
n + 1 - q(k + 1) of its q-grams with the text, on at most k + 1 neighbouring diagonals (Rasmussen,
Stoye and Myers, 2006). Only bands with that many hits are aligned, with no false negatives.
"""

from collections.abc import Iterator

import numpy as np

from starmart.llm.chunks import slice_by_weight

_MAX_Q = 8
# q is reduced until the lemma requires at least this many hits for every passage.
_MIN_HITS = 4
_HITS_AT_ONCE = 1 << 19
_BANDS_PER_BATCH = 1 << 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DIAGONAL_BITS = 40


class PassageIndex:
    """Hash index over the q-grams of passages, given as arrays of non-zero code points.

    Hash collisions only add candidate hits, so they cost time but never cause a missed match.
    """

    def __init__(self, passages: list[np.ndarray], error_rate: float) -> None:
        self._lengths = np.array([len(passage) for passage in passages])
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(int)
        max_q = (self._lengths + 1 - _MIN_HITS) // (self._budgets + 1)
        self._q = int(np.clip(max_q.min(), 1, _MAX_Q))
        self._needed = self._lengths + 1 - self._q * (self._budgets + 1)
        self.max_edits = int(self._budgets.max())
        self._longest = int(self._lengths.max())
        self._passages = np.zeros((len(passages), self._longest), np.uint32)
        self._passages[np.arange(self._longest) < self._lengths[:, None]] = (
            np.concatenate(passages)
        )

        passage_ids, offsets = np.nonzero(
            np.arange(self._longest) <= self._lengths[:, None] - self._q
        )
        self._bits = min(len(passage_ids).bit_length() + 4, 23)
        slots = self._slots(self._passages.reshape(-1))[
            passage_ids * self._longest + offsets
        ]
        # Adding a text position to an entry gives the packed passage index and diagonal of a hit.
        entries = (passage_ids << _DIAGONAL_BITS) + self._longest - offsets
        self._entries = entries[np.argsort(slots)]
        self._sizes = np.bincount(slots, minlength=1 << self._bits).astype(np.int32)
        self._ends = np.cumsum(self._sizes, dtype=np.int32)
        self._is_used = self._sizes > 0

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (passage index, edits, start, end) for the best match, if any, in each band."""
        slots = self._slots(text)
        positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[positions]
        for batch in slice_by_weight(self._sizes[slots], _HITS_AT_ONCE):
            # Overlap batches by the maximum match length so that all hits of a match fall in one.
            stop = np.searchsorted(
                positions, positions[batch.stop - 1] + self._longest + self.max_edits
            )
            bands = self._dense_bands(
                positions[batch.start : stop], slots[batch.start : stop]
            )
            for offset in range(0, len(bands), _BANDS_PER_BATCH):
                yield from self._align(text, bands[offset : offset + _BANDS_PER_BATCH])

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self._q + 1, 0), np.uint32)
        for shift in range(self._q):
            hashes += code_points[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self._bits)

    def _dense_bands(self, positions: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the starts of dense bands, rounded down to a multiple of the maximum band width.

        Every diagonal starts a band. With hits sorted, a band is dense if the required number of
        consecutive hits lies within the passage's edit budget.
        """
        sizes = self._sizes[slots]
        entry_offsets = np.repeat(self._ends[slots] - np.cumsum(sizes), sizes)
        hits = self._entries[entry_offsets + np.arange(len(entry_offsets))] + np.repeat(
            positions, sizes
        )
        hits.sort()
        padded = np.append(hits, np.full(self._needed.max(), np.iinfo(np.int64).max))
        lookahead = self._needed.min() - 1
        candidates = np.flatnonzero(
            padded[lookahead : lookahead + len(hits)] - hits <= self.max_edits
        )
        passage_ids = hits[candidates] >> _DIAGONAL_BITS
        spans = padded[candidates + self._needed[passage_ids] - 1] - hits[candidates]
        band_starts = hits[candidates[spans <= self._budgets[passage_ids]]]
        return np.unique(
            band_starts - band_starts % (1 << _DIAGONAL_BITS) % (self.max_edits + 1)
        )

    def _align(
        self, text: np.ndarray, bands: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Align each passage to the text near its band and return matches within the edit budget.

        Each dynamic programming cell stores `edits * width` plus its alignment's starting diagonal.
        """
        passage_ids, diagonal = np.divmod(bands, 1 << _DIAGONAL_BITS)
        width = 3 * self.max_edits + 1
        lengths = self._lengths[passage_ids]
        offsets = diagonal - self._longest - self.max_edits
        positions = offsets + np.arange(width + self._longest)[:, None]
        regions = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            0,
        )
        band_diags = np.arange(width, dtype=np.int32)[:, None]
        dp = np.repeat(band_diags, len(bands), axis=1)
        gap_costs = band_diags * width
        for row, passage_chars in enumerate(self._passages[passage_ids].T):
            next_dp = dp + (regions[row : row + width] != passage_chars) * np.int32(
                width
            )
            np.minimum(next_dp[:-1], dp[1:] + width, out=next_dp[:-1])
            next_dp = np.minimum.accumulate(next_dp - gap_costs) + gap_costs
            dp = np.where(row < lengths, next_dp, dp)
        edits, start_diags = np.divmod(dp.min(axis=0), width)
        matches = np.array(
            [
                passage_ids,
                edits,
                offsets + start_diags,
                offsets + dp.argmin(axis=0) + lengths,
            ]
        )
        return map(tuple, matches.T[edits <= self._budgets[passage_ids]].tolist())
