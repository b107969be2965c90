"""Word shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from nearsay.llm.words import hash_rows, split_words

_SHINGLE_BATCH_SIZE = 512


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A shorter text produces a single shingle of all its words, and a text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )[words.codes]
    window_hashes = hash_rows(
        sliding_window_view(np.pad(word_hashes, (0, shingle_size)), shingle_size)
    )
    sets, start = [], 0
    for n_words in words.count().tolist():
        if 0 < n_words < shingle_size:
            shingles = hash_rows(word_hashes[None, start : start + n_words])
        else:
            shingles = np.sort(
                window_hashes[start : start + max(n_words - shingle_size + 1, 0)]
            )
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
        start += n_words
    return sets


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures using only two permutations of the shingle hash space (``universe``).

    The first permutation randomises the set. Signature element k is the minimum over that set of the second
    permutation, circularly shifted by k. All values for one shingle are thus a contiguous slice of that permutation.
    """

    bands: int
    band_rows: int
    universe_bits: int = 22
    seed: int = 0

    @property
    def universe(self) -> int:
        return 1 << self.universe_bits

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, band_rows: int = 6
    ) -> "CirculantMinHash":
        """Create an instance with enough LSH bands to miss at most ``miss_rate`` of the pairs at this similarity."""
        band_miss_rate = max(1 - similarity**band_rows, miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log(band_miss_rate)), band_rows)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.permute(shingles.astype(np.uint32) & self.universe - 1, 0)
        shifts = self._shifts
        min_hashes = np.full(shifts.shape[1], self.universe, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket per set and band, hashed from the band's index and signature values."""
        bands = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        ).reshape(-1, self.band_rows)
        band_ids = np.tile(np.arange(self.bands, dtype=np.uint64), len(sets))
        return hash_rows(np.column_stack([band_ids, bands])).reshape(
            len(sets), self.bands
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        """Sliding windows over the second permutation, where row i starts at index i and wraps around."""
        permutation = self.permute(np.arange(self.universe, dtype=np.uint32), 1)
        signature_length = self.bands * self.band_rows
        return sliding_window_view(
            np.pad(permutation, (0, signature_length), "wrap"), signature_length
        )

    @cached_property
    def _steps(self) -> list:
        return (
            np.random.default_rng(self.seed)
            .integers(self.universe, size=(2, 4, 2))
            .tolist()
        )

    def permute(self, indices: np.ndarray, permutation_id: int) -> np.ndarray:
        """Apply pseudo-random permutation 0 or 1 in place, as a sequence of invertible steps."""
        for factor, offset in self._steps[permutation_id]:
            indices *= factor | 1
            indices += offset
            indices &= self.universe - 1
            indices ^= indices >> (self.universe_bits + 1) // 2
        return indices
