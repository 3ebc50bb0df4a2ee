"""Learned binary codes, and hash tables for Hamming radius search."""

from dataclasses import dataclass

import numpy as np

_BUCKETS_PER_TABLE = 256
_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as bits so that large inner products tend to give small Hamming distances.

    Vectors are scaled into the unit ball and augmented to unit norm with an extra component, which
    turns the largest inner product into the smallest angle. The bits are the signs of the
    principal components after a rotation learned by iterative quantisation (Gong and Lazebnik).
    """

    largest_norm: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, largest_norm: float, bits: int, seed: int
    ) -> "BinaryCoder":
        """Learn the rotation that minimises the binary quantisation error on ``sample``."""
        augmented = _augment_to_unit_norm(sample / largest_norm)
        centre = augmented.mean(axis=0)
        centred = augmented - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        axes = np.pad(axes, ((0, 0), (0, bits - axes.shape[1])))
        components = centred @ axes
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits))).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(components.T @ np.sign(components @ rotation))
            rotation = u @ vh
        return cls(largest_norm, centre, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing, returning one row of bytes per vector."""
        return self._signs(vectors / self.largest_norm)

    def encode_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and encode queries; a query's norm does not affect its neighbours."""
        return self._signs(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    def _signs(self, scaled: np.ndarray) -> np.ndarray:
        return np.packbits(
            (_augment_to_unit_norm(scaled) - self.centre) @ self.projection > 0, axis=1
        )


class MultiIndexHashTables:
    """One hash table per byte of the codes (multi-index hashing, by Norouzi, Punjani and Fleet).

    If two codes of m bytes differ in at most r bits, then by the pigeonhole principle some byte t
    differs in at most (r - t) // m bits. Probing those keys therefore finds every code within r.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        table_ids = np.arange(codes.shape[1])
        buckets = (codes + table_ids * _BUCKETS_PER_TABLE).ravel()
        self._rows = np.argsort(buckets, kind="stable") // len(table_ids)
        self._sizes = np.bincount(
            buckets, minlength=len(table_ids) * _BUCKETS_PER_TABLE
        )
        self._ends = np.cumsum(self._sizes)
        self._words = [column[self._rows] for column in codes.view(np.uint64).T]
        self._count, self._radius = len(codes), radius
        probe_radii = (radius - table_ids) // len(table_ids)
        self._tables, self._flips = np.nonzero(
            np.bitwise_count(np.arange(_BUCKETS_PER_TABLE)) <= probe_radii[:, None]
        )

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Return the sorted row indices of all codes within the Hamming radius of ``code``."""
        buckets = self._tables * _BUCKETS_PER_TABLE + (code[self._tables] ^ self._flips)
        sizes = self._sizes[buckets]
        entries = np.repeat(self._ends[buckets] - np.cumsum(sizes), sizes)
        entries += np.arange(len(entries))
        distances = np.zeros(len(entries), np.uint16)
        for words, query_word in zip(self._words, code.view(np.uint64), strict=True):
            distances += np.bitwise_count(words[entries] ^ query_word)
        is_match = np.zeros(self._count, bool)
        is_match[self._rows[entries[distances <= self._radius]]] = True
        return np.flatnonzero(is_match)


def _augment_to_unit_norm(scaled: np.ndarray) -> np.ndarray:
    extra_component = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
    return np.column_stack([scaled, extra_component])
