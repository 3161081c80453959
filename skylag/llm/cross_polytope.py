"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

This follows Andoni et al. (2015), "Practical and optimal LSH for angular distance". A vector is
rotated pseudo-randomly and hashed to the nearest signed axis. Each table's bucket id concatenates
several such hashes, and additional probes replace one of them with a next-nearest axis.
"""

from dataclasses import dataclass, replace
from math import acos, ceil, comb, log, pi, sqrt

import numpy as np

SKETCH_BITS = 128
# Upper bound on the mean number of vectors per bucket, used to choose the number of hashes.
BUCKET_ROWS = 32

_ROTATION_ROUNDS = 3
_MIN_DIMENSIONS = 16
_TRIAL_PAIRS = 2000


def apply_hadamard_transform(columns: np.ndarray) -> None:
    """Apply the fast Walsh-Hadamard transform, unscaled and in place, to each column."""
    size, half = len(columns), 1
    while half < size:
        pairs = columns.reshape(size // (2 * half), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        half *= 2


@dataclass(frozen=True)
class Hashing:
    """An LSH scheme for `width`-dimensional vectors: `tables` tables of `hashes` hashes each."""

    width: int
    hashes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        width: int,
        num_rows: int,
        threshold: float,
        miss_rate: float,
        probes: int,
        seed: int,
    ) -> "Hashing":
        """Choose enough hashes to keep buckets small and enough tables to meet `miss_rate`.

        The per-table collision probability is estimated from random pairs whose cosine similarity
        equals `threshold`.
        """
        trial = cls(max(width, 2), 1, 4, probes, seed)
        if not 1 <= probes <= trial.axes:
            raise ValueError(f"probes must be from 1 to {trial.axes}")
        trial = replace(
            trial, hashes=max(ceil(log(num_rows / BUCKET_ROWS, 2 * trial.axes)), 1)
        )
        samples = np.random.default_rng(seed).normal(
            size=(_TRIAL_PAIRS, trial.width, 2)
        )
        planes = np.linalg.qr(samples).Q
        left = trial.buckets(planes[:, :, 0])
        right = trial.buckets(planes @ [threshold, sqrt(1 - threshold**2)])
        collisions = (left == right[:, :, :1]) | (right == left[:, :, :1])
        collision_prob = np.clip(collisions.any(axis=2).mean(), 0.01, 0.9)
        return replace(
            trial, width=width, tables=ceil(log(miss_rate) / log(1 - collision_prob))
        )

    @property
    def axes(self) -> int:
        """The padded vector dimension, always a power of two."""
        return max(1 << (self.width - 1).bit_length(), _MIN_DIMENSIONS)

    def rotated(self, vectors: np.ndarray, *rotation_key: int) -> np.ndarray:
        """Rotate rows by rounds of sign flips and Hadamard transforms, seeded by `rotation_key`."""
        rng = np.random.default_rng([self.seed, *rotation_key])
        columns = np.zeros((self.axes, len(vectors)), np.float32)
        columns[: self.width] = vectors.T
        for signs in rng.choice([-1, 1], (_ROTATION_ROUNDS, self.axes, 1)):
            columns *= (signs / sqrt(self.axes)).astype(np.float32)
            apply_hadamard_transform(columns)
        return np.ascontiguousarray(columns.T)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return distinct bucket ids for unit vectors, indexed by vector, table and probe.

        Probe 0 is the vector's home bucket. A bucket id modulo `tables` gives its table index.
        """
        by_table = [
            self._probe(vectors, i) * self.tables + i for i in range(self.tables)
        ]
        return np.stack(by_table, axis=1)

    def _probe(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        home, deltas, costs = 0, [], []
        for hash_idx in range(self.hashes):
            rotated = self.rotated(vectors, 1, table_idx, hash_idx)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            coords = np.take_along_axis(rotated, axes, axis=1)
            digits = (2 * axes + (coords < 0)) * (2 * self.axes) ** hash_idx
            home = home + digits[:, :1]
            deltas.append(digits[:, 1:] - digits[:, :1])
            costs.append(np.abs(coords[:, :1]) - np.abs(coords[:, 1:]))
        best_probes = np.argsort(np.hstack(costs), axis=1, kind="stable")[
            :, : self.probes - 1
        ]
        return np.hstack(
            [home, home + np.take_along_axis(np.hstack(deltas), best_probes, axis=1)]
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return `SKETCH_BITS` sign bits per vector from separate rotations, as 64-bit words."""
        rotations = range(ceil(SKETCH_BITS / self.axes))
        signs = np.hstack(
            [self.rotated(vectors, 2, rotation) < 0 for rotation in rotations]
        )
        return np.packbits(signs[:, :SKETCH_BITS], axis=1).view(np.uint64)


def max_sketch_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance cutoff that meets `miss_rate` at cosine `threshold`."""
    p_flip, p_tail = acos(threshold) / pi, 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        p_tail += (
            comb(SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (SKETCH_BITS - bits)
        )
        if p_tail > miss_rate:
            break
    return bits
