"""Build SetSketch registers for shingle sets and estimate Jaccard similarity from pairs of sketches.

The sketch and its joint likelihood are from Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog"
(VLDB 2021). A register is the truncated logarithm of an exponentially distributed minimum, so the sketch of a
union is the register-wise maximum, and similar sets agree in many registers.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglantern.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_run_offsets,
    mix64,
)

REGISTER_BITS = 8
NUM_REGISTERS = 2**REGISTER_BITS
# With this base and rate, a one-byte register supports sets of up to a few hundred million shingles.
BASE, RATE, HIGHEST_VALUE = 1.1, 20.0, 255

LIKELIHOOD_STEPS = 41
# Prune a pair only if the log-likelihood at its best estimate exceeds that at the threshold by this many nats.
PRUNING_MARGIN = 16.0


@dataclass(frozen=True)
class Shingles:
    """Word shingles for a batch of ASCII-lowercased texts. A text shorter than the shingle width is one shingle."""

    words: Words
    table: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.lengths, width)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        table = words.table(
            ranges(words.bounds[:-1], counts), np.repeat(widths, counts), width
        )
        return cls(words, table, lengths_to_offsets(counts))

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes that are consistent across tasks."""
        return self._sets(self.words.hashes(self.table))

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's shingle set as sorted, collision-free ids that are only comparable within this batch."""
        row_type = pa.binary(self.table.shape[1] * self.table.itemsize)
        rows = pa.Array.from_buffers(
            row_type, len(self.table), [None, pa.py_buffer(self.table.tobytes())]
        )
        return self._sets(rows.dictionary_encode().indices.to_numpy())

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        sorted_segments = (
            np.sort(values[start:end]) for start, end in pairwise(self.bounds)
        )
        return [segment[find_run_offsets(segment)[:-1]] for segment in sorted_segments]


def sketch(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per hash set. An empty set produces all zeros.

    Each element seeds an ascending sequence of points with exponential spacings, and each point is assigned to a
    random register. Sampling stops for an element once its points exceed all register minima of its set, usually
    after one draw.
    """
    seeds = np.concatenate(hash_sets)
    set_ids = lengths_to_segment_ids(np.array([len(hashes) for hashes in hash_sets]))
    minima = np.full((len(hash_sets), NUM_REGISTERS), np.inf)
    last_points, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = min(max(num_drawn, 1), NUM_REGISTERS)
        steps = np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
            :, None
        ]
        bits = (mix64(seeds + steps * GOLDEN_GAMMA) >> np.uint64(1)).view(np.int64)
        uniform = ((bits >> REGISTER_BITS) + 0.5) * 2.0 ** (REGISTER_BITS - 63)
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        np.minimum.at(
            minima.ravel(),
            (set_ids * NUM_REGISTERS + (bits & (NUM_REGISTERS - 1))).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        seeds = seeds[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_drawn = num_drawn + batch_size
    registers = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / np.log(BASE))
    return np.clip(registers, 0, HIGHEST_VALUE).astype(np.uint8)


def pack(registers: np.ndarray) -> list[bytes]:
    """Serialize sketches for storage in a binary column."""
    return [row.tobytes() for row in registers]


def unpack_sketches(column: pa.Array) -> np.ndarray:
    """Deserialize a binary column into one row of registers per sketch."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        -1, NUM_REGISTERS
    )


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of non-empty sets, given their sketches and cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self.higher = np.count_nonzero(left > right, axis=1)
        self.lower = np.count_nonzero(left < right, axis=1)
        self.left_share = left_sizes / (left_sizes + right_sizes)
        self.highest_possible = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def at(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood at the given similarity."""
        left, right = self.left_share, 1 - self.left_share
        p_higher = _exceedance_probability(left - right * similarity)
        p_lower = _exceedance_probability(right - left * similarity)
        num_equal = NUM_REGISTERS - self.higher - self.lower
        return (
            self.higher * np.log(p_higher)
            + self.lower * np.log(p_lower)
            + num_equal * np.log1p(-p_higher - p_lower)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using a grid search over the range the set sizes allow."""
        grid = np.linspace(0, 1, LIKELIHOOD_STEPS)
        return (
            grid[self.at(grid[:, None] * self.highest_possible).argmax(axis=0)]
            * self.highest_possible
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Flag candidate pairs for exact comparison. The false-negative rate at the threshold is about 1e-7."""
        estimate = self.estimate()
        log_ratio = self.at(estimate) - self.at(
            np.minimum(threshold, self.highest_possible)
        )
        return (self.highest_possible >= threshold) & (
            (estimate >= threshold) | (log_ratio <= PRUNING_MARGIN)
        )


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register exceeds the other's, given its exclusive fraction of the union."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (BASE - 1) / BASE
    ) / np.log(BASE)
