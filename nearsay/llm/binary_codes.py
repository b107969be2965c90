"""Binary quantization of randomly rotated vectors, with correction factors (based on Gao and Long, "RaBitQ", 2024).

A code holds the sign bits of a unit vector after a random rotation. Its correction factor is the cosine
similarity between the vector and the code. Inverting the rotation and dividing by the factor reconstructs the
vector with a symmetric, zero-mean error. Every vector has two codes from independent rotations, so the dot
product of one vector's first reconstruction and another's second is an unbiased estimate of their cosine
similarity that requires neither original vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Shorter vectors are zero-padded to this many bits, which tightens the confidence bounds.
MIN_BITS = 256

_ROUNDING_TOLERANCE = 1e-5

# Number of rows of the estimated similarity matrix held in memory at once.
_STRIPE = 128


@dataclass(frozen=True)
class Quantizer:
    """Encodes fixed-dimension vectors as binary codes and estimates their similarity."""

    dimensions: int
    seed: int = 0

    @property
    def bits(self) -> int:
        return max(MIN_BITS, 64 * math.ceil(self.dimensions / 64))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two bit-packed codes and their correction factors for each unit vector."""
        rotated = (
            unit_vectors @ self._rotations.reshape(-1, self.dimensions).T
        ).reshape(len(unit_vectors), 2, self.bits)
        return np.packbits(rotated > 0, axis=2), np.abs(rotated).sum(
            axis=2
        ) / math.sqrt(self.bits)

    def restore(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> np.ndarray:
        """Reconstruct an unbiased estimate of each unit vector from the code at ``code_index`` (0 or 1)."""
        signs = 2 * np.unpackbits(codes[:, code_index], axis=1).astype(np.float32) - 1
        scales = (factors[:, code_index, None] * math.sqrt(self.bits)).astype(
            np.float32
        )
        return signs @ self._rotations[code_index].astype(np.float32) / scales

    def upper_bounds(
        self, left: tuple, right: tuple, cosine: float, sigmas: float
    ) -> np.ndarray:
        """Return pairwise upper confidence bounds on cosine similarity for two ``(codes, factors)`` sets.

        Each bound is the estimate plus ``sigmas`` standard errors at ``cosine``. The error decreases as the
        true similarity increases, so the bound also holds for more similar pairs.
        """
        estimates = self.restore(*left, 0) @ self.restore(*right, 1).T
        left_var = self._variance(left[1][:, 0])
        right_var = self._variance(right[1][:, 1])
        return estimates + self._margin(left_var[:, None], right_var, cosine, sigmas)

    def possible_pairs(
        self, left: tuple, right: tuple | None, cosine: float, sigmas: float
    ) -> Iterator[tuple]:
        """Yield left and right indices of candidate pairs whose upper bound is at least ``cosine``.

        ``left`` is processed in blocks. If ``right`` is None, it is self-joined, pairing each vector with later
        ones. Prefiltering with the maximum margin prunes nearly all pairs, so few need an individual margin.
        """
        is_self_join, right = right is None, right or left
        left_vectors = self.restore(*left, 0)
        right_vectors = self.restore(*right, 1)
        left_var = self._variance(left[1][:, 0])
        right_var = self._variance(right[1][:, 1])
        min_estimate = cosine - self._margin(
            left_var.max(initial=0), right_var.max(initial=0), cosine, sigmas
        )
        for start in range(0, len(left_vectors), _STRIPE):
            right_offset = start if is_self_join else 0
            estimates = (
                left_vectors[start : start + _STRIPE] @ right_vectors[right_offset:].T
            )
            flat_indices = np.flatnonzero(estimates >= min_estimate)
            rows, columns = np.divmod(flat_indices, estimates.shape[1]) + np.array(
                [[start], [right_offset]]
            )
            is_candidate = (
                estimates.take(flat_indices)
                + self._margin(left_var[rows], right_var[columns], cosine, sigmas)
                >= cosine
            )
            if is_self_join:
                is_candidate &= rows < columns
            yield rows[is_candidate], columns[is_candidate]

    def _margin(
        self, left_var: np.ndarray, right_var: np.ndarray, cosine: float, sigmas: float
    ) -> np.ndarray:
        """Return the margin of error of a similarity estimate, given the variances of both reconstructed vectors."""
        return (
            sigmas
            * np.sqrt(
                (1 - cosine**2) * (left_var + right_var)
                + self.dimensions * left_var * right_var
            )
            + _ROUNDING_TOLERANCE
        )

    def _variance(self, factors: np.ndarray) -> np.ndarray:
        """Return the variance of a reconstructed vector along any direction orthogonal to the original."""
        return (np.maximum(1 / factors**2 - 1, 0) / (self.bits - 1)).astype(np.float32)

    @cached_property
    def _rotations(self) -> np.ndarray:
        """Two uniformly random rotation matrices, without the columns that would multiply zero padding."""
        gaussian = np.random.default_rng([self.seed, self.dimensions]).standard_normal(
            (2, self.bits, self.dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        return q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]


def sample_key_positions(
    key_bits: int, cosine: float, miss_rate: float, seed: int
) -> np.ndarray:
    """Sample ``key_bits`` bit positions from the two codes for each LSH key, one row per key.

    Enough keys are drawn that a pair with similarity ``cosine`` shares none with probability at most ``miss_rate``.
    Keys sample from the same bits, so the miss probability is averaged over the pair's Hamming distance.
    """
    n_bits = 2 * MIN_BITS
    flip_prob = math.acos(cosine) / math.pi
    hamming_distances = range(n_bits + 1)
    distance_probs = np.array(
        [
            math.comb(n_bits, n) * flip_prob**n * (1 - flip_prob) ** (n_bits - n)
            for n in hamming_distances
        ]
    )
    miss_probs = np.array(
        [
            1 - math.comb(n_bits - n, key_bits) / math.comb(n_bits, key_bits)
            for n in hamming_distances
        ]
    )
    n_keys = 1
    while distance_probs @ miss_probs**n_keys > miss_rate:
        n_keys += 1 + n_keys // 32
    rng = np.random.default_rng(seed)
    return np.array(
        [rng.choice(n_bits, key_bits, replace=False) for _ in range(n_keys)]
    )


def compute_bucket_keys(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each vector's integer LSH bucket keys, one per row of ``positions``."""
    bits = np.unpackbits(codes, axis=2, count=MIN_BITS).reshape(
        len(codes), 2 * MIN_BITS
    )
    keys = np.zeros((len(codes), len(positions)), np.int64)
    for shift, bit_indices in enumerate(positions.T):
        keys |= bits.take(bit_indices, axis=1).astype(np.int64) << shift
    return keys
