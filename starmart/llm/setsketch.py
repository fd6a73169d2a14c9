"""SetSketch (Ertl, 2021): a compact, mergeable sketch that supports similarity estimation.

Each element seeds a sequence of exponentially spaced points, which are assigned to registers at
random. A register stores its minimum point, quantized to a power of `BASE`. The probability that
two sets have equal values in a register approximates their Jaccard similarity, and the sketch of a
union is the element-wise maximum of the registers.
"""

import numpy as np

from starmart.llm.words import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 256
# Chosen so that 16-bit registers support billions of elements, with a 1 in 8,000 collision rate.
BASE = 1.0005
RATE = 20.0

_LOG_BASE = np.log(BASE)
_POINTS_PER_BATCH = 1 << 17
_ELEMENTS_PER_BATCH = 1 << 18
_JACCARD_GRID = np.linspace(0, 1, 101)[:-1]


def sketch(elements: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    """Build one row of registers per set from 64-bit elements. Empty sets get all zeros."""
    registers = np.zeros((n_sets, NUM_REGISTERS), "<u2")
    for offset in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(offset, offset + _ELEMENTS_PER_BATCH)
        minima = _smallest_points(elements[batch], set_ids[batch], n_sets) / (
            RATE * NUM_REGISTERS
        )
        levels = np.clip(
            np.floor(1 - np.log(minima) / _LOG_BASE), 0, np.iinfo(np.uint16).max
        )
        registers = merge(registers, levels.astype("<u2"))
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one non-empty set to each of several others.

    Finds the maximum likelihood estimate to within 0.01 from the set sizes and the counts of
    larger, smaller and equal registers, which are more informative than the equal count alone.
    """
    n_larger = np.count_nonzero(registers > other_registers, axis=1)[:, None]
    n_smaller = np.count_nonzero(registers < other_registers, axis=1)[:, None]
    u = (size / (size + other_sizes))[:, None]
    v = 1 - u
    similarities = np.minimum(u / v, v / u) * _JACCARD_GRID
    p_larger = _prob_register_larger(u - v * similarities)
    p_smaller = _prob_register_larger(v - u * similarities)
    log_likelihood = (
        n_larger * np.log(p_larger)
        + n_smaller * np.log(p_smaller)
        + (NUM_REGISTERS - n_larger - n_smaller) * np.log1p(-p_larger - p_smaller)
    )
    return similarities[np.arange(len(other_registers)), log_likelihood.argmax(axis=1)]


def _prob_register_larger(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is larger), given the fraction of the union exclusive to it."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / _LOG_BASE


def _smallest_points(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the minimum point for each set and register.

    An element's points are increasing, so it is pruned once it passes all minima of its set.
    """
    minima = np.full((n_sets, NUM_REGISTERS), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        n_points = max(min(_POINTS_PER_BATCH // len(elements), n_drawn), 1)
        steps = (
            np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        hash_bits = mix64(steps[:, None] + elements)
        gaps = -np.log(((hash_bits >> 12) + 0.5) / (1 << 52))
        gaps[0] += last_points
        points = np.cumsum(gaps, axis=0) if n_points > 1 else gaps
        slots = set_ids * NUM_REGISTERS + (hash_bits & (NUM_REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.reshape(-1), slots.reshape(-1), points.reshape(-1))
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn += n_points
    return minima
