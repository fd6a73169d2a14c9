"""Vectorised forward-backward over all segmentations of words into vocabulary pieces."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.words import expand_counts

# Longer words are still scored in full, but a piece boundary is forced at this byte interval.
_SEGMENT_BYTES = 256
_LOG_ZERO = -1e30


class PieceTrie:
    """Double-array trie of the vocabulary, for vectorised traversal from many start offsets."""

    def __init__(self, pieces: list[bytes]) -> None:
        pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int32
        )
        labels = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_labels = np.full(len(prefixes), 256)
        max_labels = np.zeros(len(prefixes), int)
        np.minimum.at(min_labels, parents, labels)
        np.maximum.at(max_labels, parents, labels)
        widths = np.maximum(max_labels - min_labels + 1, 0)

        self.pieces = pieces
        self._parent = np.append(np.int32(-1), parents)
        self._base = (256 + np.cumsum(widths) - widths - min_labels).astype(np.int32)
        self._child = np.zeros(widths.sum() + 512, np.int32)
        self._child[self._base[parents] + labels] = np.arange(1, len(prefixes))
        self._piece = np.full(len(prefixes), -1, np.int32)
        self._piece[[node_by_prefix[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, length and ID of each piece in `data`, up to `max_lengths[start]`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        matches = []
        while len(starts):
            length = len(matches) + 1
            children = self._child[self._base[nodes] + data[starts + (length - 1)]]
            is_prefix = self._parent[children] == nodes
            pieces = self._piece[children]
            matched = np.flatnonzero(is_prefix & (pieces >= 0))
            matches.append(
                (
                    starts[matched],
                    np.full(len(matched), length, np.int16),
                    pieces[matched],
                )
            )
            active = np.flatnonzero(is_prefix & (max_lengths[starts] > length))
            starts, nodes = starts[active], children[active]
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


class Lattice:
    """Segmentation lattice for a batch of words: a node per byte boundary and an edge per piece.

    Edges are grouped into steps, ordered by offset within the word and then by length. The edges
    in a step belong to different words, so each step runs as a single array operation.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data = np.frombuffer(
            b" ".join([b"", *words.cast(pa.large_binary()).to_pylist()]), np.uint8
        )
        sizes = pc.binary_length(words).to_numpy() + 1
        self.word_of_segment, index_in_word = expand_counts(-(-sizes // _SEGMENT_BYTES))
        sizes = np.minimum(
            sizes[self.word_of_segment] - index_in_word * _SEGMENT_BYTES, _SEGMENT_BYTES
        )
        segment_ids, byte_offsets = expand_counts(sizes)
        starts, lengths, pieces = trie.occurrences(
            data, sizes[segment_ids] - byte_offsets
        )
        edge_offsets = byte_offsets.astype(np.uint8)[starts]
        order = np.argsort(edge_offsets, kind="stable")
        starts, lengths = starts[order], lengths[order]
        step_starts = (
            np.flatnonzero(np.diff(edge_offsets[order]) | np.diff(lengths)) + 1
        )

        self.pieces = pieces[order]
        self.segments = segment_ids[starts]
        self._sources = starts + self.segments
        self._targets = self._sources + lengths
        self._steps = [
            slice(*bounds)
            for bounds in pairwise([0, *step_starts.tolist(), len(order)])
        ]
        self._lasts = np.cumsum(sizes + 1) - 1
        self._firsts = self._lasts - sizes

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp over all paths per word and model, given edge log `weights`."""
        forward = self._sweep(
            weights, self._firsts, self._sources, self._targets, self._steps
        )
        first_segments = np.flatnonzero(np.diff(self.word_of_segment, prepend=-1))
        return np.add.reduceat(forward[self._lasts].astype(float), first_segments)

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior under one model with the forward-backward algorithm."""
        forward = self._sweep(
            weights, self._firsts, self._sources, self._targets, self._steps
        )
        backward = self._sweep(
            weights, self._lasts, self._targets, self._sources, self._steps[::-1]
        )
        log_joint = forward[self._sources] + weights + backward[self._targets]
        return np.exp(log_joint - forward[self._lasts][self.segments])

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        totals = np.full(
            (self._lasts[-1] + 1, *weights.shape[1:]), _LOG_ZERO, np.float32
        )
        totals[start_nodes] = 0
        for step in steps:
            incoming = totals.take(sources[step], axis=0) + weights[step]
            totals[targets[step]] = _log_add(
                totals.take(targets[step], axis=0), incoming
            )
        return totals


def _log_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` using only functions that NumPy vectorises."""
    abs_diff = np.minimum(np.abs(a - b), 30)
    return np.maximum(a, b) + np.log(1 + np.exp(-abs_diff))
