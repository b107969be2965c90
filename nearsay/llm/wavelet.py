"""Wavelet matrix: an integer sequence stored as one bit-plane per bit.

Plane 0 holds the most significant bit of every value. Each subsequent plane holds the next bit, after a stable
sort by the previous bit. Rank and select queries on the planes map positions to values and back.
"""

from collections.abc import Iterator

import numpy as np

_WORD_BITS = 64

# The rank directory has one entry per block, making it 1/16 the size of the plane.
_BLOCK_WORDS = 8
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS

# Values are sorted in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 14


class BitPlane:
    """A bit vector supporting rank and select. ``ranks`` holds the number of set bits before each block."""

    def __init__(self, blocks: np.ndarray, ranks: np.ndarray, length: int):
        self.blocks = blocks
        self.ranks = ranks
        self.length = length
        self.zeros = length - int(self.rank(np.array([length]))[0])

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        blocks = (
            np.pad(packed, (0, n_bytes - len(packed)))
            .view("<u8")
            .reshape(-1, _BLOCK_WORDS)
        )
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"), len(bits))

    def moves(self) -> Iterator[tuple[int, np.ndarray, slice]]:
        """Yield this plane's stable sort permutation as (chunk start, offsets in the chunk, destination slice)."""
        bits = np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)
        write_offsets = [0, self.zeros]
        for start in range(0, self.length, _CHUNK_SIZE):
            is_set = bits[start : start + _CHUNK_SIZE]
            for bit, (offsets,) in enumerate([(~is_set).nonzero(), is_set.nonzero()]):
                yield start, offsets, slice(
                    write_offsets[bit], write_offsets[bit] + len(offsets)
                )
                write_offsets[bit] += len(offsets)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS), 0, _WORD_BITS
        )
        prefix_bits = self.blocks[block] << (_WORD_BITS - prefix_lengths).astype(
            np.uint64
        )
        return self.ranks[block] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self.ranks.astype(np.int64)
            if bit
            else _BLOCK_BITS * np.arange(len(self.ranks)) - self.ranks
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self.blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        bit_offsets = (
            matches[
                np.searchsorted(matches, inverse * _BLOCK_BITS)
                + ranks
                - block_ranks[block]
            ]
            % _BLOCK_BITS
        )
        return block * _BLOCK_BITS + bit_offsets

    def follow(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        n_ones = self.rank(positions)
        return np.where(bits, self.zeros + n_ones, positions - n_ones)


class WaveletMatrix:
    """A sequence of fewer than 2 ** 32 values, supporting access, count and locate queries without full decoding."""

    def __init__(self, planes: list[BitPlane]):
        self._planes = planes
        self._length = planes[0].length

    @classmethod
    def of(cls, values: np.ndarray, n_bits: int) -> "WaveletMatrix":
        planes = []
        values = values.astype(_unsigned_dtype(n_bits))
        for shift in reversed(range(n_bits)):
            planes.append(BitPlane.of(values & 1 << shift != 0))
            prev_values = values
            values = np.empty_like(values)
            for start, offsets, sorted_slice in planes[-1].moves():
                prev_values[start:].take(offsets, out=values[sorted_slice], mode="clip")
        return cls(planes)

    @classmethod
    def from_bytes(cls, planes: bytes, ranks: bytes, length: int) -> "WaveletMatrix":
        n_blocks = length // _BLOCK_BITS + 1
        blocks = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _BLOCK_WORDS)
        directories = np.frombuffer(ranks, "<u4").reshape(-1, n_blocks)
        return cls(
            [
                BitPlane(*plane, length)
                for plane in zip(blocks, directories, strict=True)
            ]
        )

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialise the planes as little-endian uint64 and their rank directories as little-endian uint32."""
        return b"".join(p.blocks.tobytes() for p in self._planes), b"".join(
            p.ranks.tobytes() for p in self._planes
        )

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from the last plane to the first."""
        values = np.zeros(self._length, _unsigned_dtype(len(self._planes)))
        for shift, plane in enumerate(reversed(self._planes)):
            values[plane.zeros :] |= 1 << shift
            prev_values = np.empty_like(values)
            for start, offsets, sorted_slice in plane.moves():
                prev_values[start:][offsets] = values[sorted_slice]
            values = prev_values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            values = values << 1 | bits
            positions = plane.follow(positions, bits)
        return values

    def count(self, value: int) -> int:
        """Count the occurrences of ``value``."""
        start, end = self._final_range(value)
        return int(end - start)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._final_range(value))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _final_range(self, value: int) -> np.ndarray:
        """Return the half-open range of ``value`` after the final sort, which makes equal values contiguous."""
        bounds = np.array(
            [0, self._length if 0 <= value < 1 << len(self._planes) else 0]
        )
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            bounds = plane.follow(bounds, value >> shift & 1)
        return bounds


def _unsigned_dtype(n_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << n_bits) - 1)
