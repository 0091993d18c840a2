"""Iterative quantisation (ITQ) binary codes, indexed in multi-probe hash tables calibrated to a target recall.

A learnt rotation produces balanced bits, and each table uses a subset of them as its key. Near duplicates mostly differ
in bits whose coordinates are close to zero. Each vector is therefore indexed under every key that differs from its own
only in its ``radius`` least confident bits, so two vectors can collide at a Hamming distance of up to twice the radius.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_TABLES = 24
MAX_RADIUS = 3
CODED_AXES = 256

_KEY_BITS = range(4, 49)
_TRIAL_PAIRS = 4000
_HELD_OUT_SPACING = 4
_MAX_BUCKET_SIZE = 2**14
# Shuffling an entry costs about as much as comparing it with this many others.
_ENTRY_COST = 50


def learn_rotation(
    centred: np.ndarray, rng: np.random.Generator, n_iter: int = 25
) -> np.ndarray:
    """Learn the rotation that aligns centred points with hypercube vertices, using alternating least squares."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0].astype(
        centred.dtype
    )
    for _ in range(n_iter):
        u, _, vt = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = u @ vt
    return rotation


def _probe_keys(coordinates: np.ndarray, radius: int) -> list[np.ndarray]:
    """Return the probe keys for each radius from 0 to ``radius``. Coordinates are read along the last axis.

    The first key has all low-confidence bits cleared, and the last has them all set.
    """
    keys = [((coordinates > 0) @ (1 << np.arange(coordinates.shape[-1])))[..., None]]
    bits_by_confidence = 1 << np.argsort(np.abs(coordinates), axis=-1, kind="stable")
    for i in range(radius):
        bit = bits_by_confidence[..., i, None]
        keys.append(np.concatenate([keys[-1] & ~bit, keys[-1] | bit], axis=-1))
    return keys


def share_a_key(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Return whether two vectors collide in a table. Only the first and last probe key of each are needed."""
    return (
        left_keys[..., 0] & ~right_keys[..., -1]
        | right_keys[..., 0] & ~left_keys[..., -1]
        == 0
    )


@dataclass(frozen=True)
class Quantiser:
    """Maps unit vectors to their hash keys. ``directions`` is indexed by dimension, table and bit."""

    mean: np.ndarray
    directions: np.ndarray
    radius: int

    @classmethod
    def exhaustive(cls, dimension: int) -> Quantiser:
        """Create a quantiser with a single zero-bit table, which puts all vectors in the same bucket."""
        return cls(np.zeros(dimension), np.zeros((dimension, 1, 0)), 0)

    @property
    def entries(self) -> int:
        """The number of keys per vector across all tables."""
        return self.directions.shape[1] << self.radius

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, indexed by vector, table and probe."""
        return _probe_keys(
            np.tensordot(unit_vectors - self.mean, self.directions, 1), self.radius
        )[-1]


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


class _Calibration:
    """Learns rotations on a training split and evaluates them on pairs built from held-out vectors to avoid bias."""

    def __init__(
        self,
        sample: np.ndarray,
        mean: np.ndarray,
        threshold: float,
        coded_axes: int,
        seed: int,
    ):
        self._mean = mean
        self._random = np.random.default_rng(seed)
        held_out = sample[::_HELD_OUT_SPACING]
        centred = np.delete(sample, np.s_[::_HELD_OUT_SPACING], axis=0) - mean
        self._axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :coded_axes]
        self._taught = (centred @ self._axes).astype(np.float32)
        self._rotations = np.empty((self._axes.shape[1], 0))

        # Perturbations follow the data distribution and stay within the coded axes, where they flip the most bits.
        anchors = self._random.choice(held_out, _TRIAL_PAIRS)
        noise = (
            self._random.choice(sample, _TRIAL_PAIRS)
            - self._random.choice(sample, _TRIAL_PAIRS)
        ) @ self._axes
        noise = (noise + 1e-9 * self._random.normal(size=noise.shape)) @ self._axes.T
        noise = _normalise(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        positives = threshold * anchors + math.sqrt(1 - threshold**2) * noise
        self._pairs = np.stack(
            [(side - mean) @ self._axes for side in (anchors, positives)]
        )

        # Near duplicates collide under any layout, so estimate the bucket distribution from dissimilar vectors only.
        held_out = held_out[:_TRIAL_PAIRS].astype(np.float32)
        is_dissimilar = ~np.tril(
            held_out @ held_out.T >= 2 * threshold**2 - 1, -1
        ).any(axis=1)
        self._strangers = (held_out[is_dissimilar] - mean) @ self._axes

    def _bits(self, start: int, end: int) -> np.ndarray:
        """Return the projection directions for bits ``start:end``, learning more rotations as needed."""
        while self._rotations.shape[1] < end:
            self._rotations = np.hstack(
                [self._rotations, learn_rotation(self._taught, self._random)]
            )
        return self._rotations[:, start:end]

    def _table_costs(self, key_bits: int, n_vectors: int) -> np.ndarray:
        """Estimate one table's cost per vector at each radius: shuffled entries plus false-positive comparisons."""
        costs = []
        for radius, keys in enumerate(
            _probe_keys(self._strangers @ self._bits(0, key_bits), MAX_RADIUS)
        ):
            bucket_sizes = np.unique(keys, return_counts=True)[1]
            collision_rate = max(
                bucket_sizes @ (bucket_sizes - 1) / keys.size / len(keys),
                2.0 ** (radius - key_bits),
            )
            costs.append(2**radius * (_ENTRY_COST + n_vectors * collision_rate))
        return np.array(costs)

    def cheapest(self, n_vectors: int, recall: float) -> Quantiser | None:
        """Find the cheapest radius and table count that reach ``recall``, widening keys until costs stop improving."""
        best = None
        best_cost = math.inf
        best_bits = max(int(n_vectors / _MAX_BUCKET_SIZE).bit_length(), _KEY_BITS.start)
        for key_bits in range(best_bits, _KEY_BITS.stop):
            if key_bits > best_bits + MAX_RADIUS:
                break
            costs = self._table_costs(key_bits, n_vectors)
            found = np.zeros((MAX_RADIUS + 1, _TRIAL_PAIRS), bool)
            for n_tables in range(1, int(min(MAX_TABLES, best_cost / costs.min())) + 1):
                coordinates = self._pairs @ self._bits(
                    (n_tables - 1) * key_bits, n_tables * key_bits
                )
                found |= [
                    share_a_key(*keys) for keys in _probe_keys(coordinates, MAX_RADIUS)
                ]
                for radius in np.flatnonzero(found.mean(axis=1) >= recall).tolist():
                    if n_tables * costs[radius] < best_cost:
                        directions = (
                            self._axes @ self._bits(0, n_tables * key_bits)
                        ).reshape(-1, n_tables, key_bits)
                        best = Quantiser(self._mean, directions, radius)
                        best_cost = n_tables * costs[radius]
                        best_bits = key_bits
        return best


def fit_quantiser(
    sample: np.ndarray,
    n_vectors: int,
    threshold: float,
    recall: float,
    coded_axes: int = CODED_AXES,
    seed: int = 0,
) -> Quantiser:
    """Fit the cheapest quantiser for ``n_vectors`` like the sample that reaches ``recall`` at cosine ``threshold``.

    Codes use the top ``coded_axes`` principal components. Fewer components train faster but need more tables, because
    recall is measured for the worst case where a pair differs only along them. Data whose spread is smaller than the
    match distance is not centred, since the hyperplanes would then split the cluster. Raise ``ValueError`` if no table
    layout reaches the recall.
    """
    mean = sample.mean(axis=0)
    centres = [mean] * bool(1 - mean @ mean > 2 - 2 * threshold) + [np.zeros_like(mean)]
    for centre in centres:
        if quantiser := _Calibration(
            sample, centre, threshold, coded_axes, seed
        ).cheapest(n_vectors, recall):
            return quantiser
    raise ValueError(
        f"{MAX_TABLES} tables cannot find {recall} of the pairs at {threshold}; ask for an exact search"
    )
