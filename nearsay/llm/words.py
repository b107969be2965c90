"""Text splitting and hashing helpers. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextSegments(NamedTuple):
    """Dictionary-encoded words or lines from a batch of texts, in order. Identical segments share a code."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def count(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the segments in each text, or sum the per-segment ``weights`` if given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def total(self, weights_by_code: pa.Array) -> np.ndarray:
        """Sum the segment weights in each text, given one weight per distinct segment."""
        return self.count(weights_by_code.to_numpy(zero_copy_only=False)[self.codes])


def split_words(texts: pa.Array) -> TextSegments:
    """Split the texts into words on ASCII whitespace."""
    segments = pc.ascii_split_whitespace(texts)
    return _pieces(segments, pc.not_equal(segments.flatten(), ""))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split the texts on line feeds only, dropping blank lines."""
    segments = pc.split_pattern(texts, "\n")
    return _pieces(segments, pc.match_substring_regex(segments.flatten(), WORD))


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of unsigned integers, such as the words in a window."""
    hashes = np.full(len(rows), rows.shape[1], np.uint64)
    for column in rows.T:
        hashes ^= column
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def _pieces(segments: pa.ListArray, mask: pa.Array) -> TextSegments:
    encoded = segments.flatten().filter(mask).dictionary_encode()
    parent_indices = pc.list_parent_indices(segments).filter(mask)
    return TextSegments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        parent_indices.to_numpy(),
        len(segments),
    )
