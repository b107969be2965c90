"""Token id cache for recently seen words, with vectorised lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_SLOT_BITS = 21
_KEY_BYTES = 24
_MAX_IDS = 11

# A key is a word's bytes padded with 0xFF, which never occurs in UTF-8. Row n is the mask for an n-byte word.
_PADDING_MASKS = (0xFF * np.triu(np.ones((_KEY_BYTES + 1, _KEY_BYTES), np.uint8))).view(
    np.uint64
)

_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 64, size=_KEY_BYTES // 8, dtype=np.uint64)
    | 1
)


class WordCache:
    """Fixed-size, direct-mapped cache of short words (about 100 MB for 16-bit ids). Collisions evict the old entry."""

    def __init__(self, vocab_size: int):
        self._id_type = np.uint16 if vocab_size <= 1 << 16 else np.uint32
        entry_dtype = [
            ("key", np.uint64, _KEY_BYTES // 8),
            ("ids", self._id_type, _MAX_IDS),
            ("count", self._id_type),
        ]
        self._entries = np.zeros(1 << _SLOT_BITS, entry_dtype)

    def encode(
        self, words: pa.Array, encode_misses: Callable[[list[str]], tuple]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word token counts. ``encode_misses`` does the same for cache misses."""
        keys, fits_key = _keys(words)
        slots = ((keys ^ keys >> 29) @ _MULTIPLIERS >> 64 - _SLOT_BITS).view(np.int64)
        cached = self._entries.take(slots)
        is_hit = fits_key.copy()
        for cached_part, lookup_part in zip(cached["key"].T, keys.T):
            is_hit &= cached_part == lookup_part

        misses = np.flatnonzero(~is_hit)
        missed_words = words.take(misses).dictionary_encode()
        new_ids, new_counts = encode_misses(
            missed_words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_buffer = np.concatenate(
            [cached["ids"].ravel(), new_ids.astype(self._id_type)]
        )
        starts = _MAX_IDS * np.arange(len(words))
        counts = cached["count"].astype(np.int64)
        codes = missed_words.indices
        starts[misses] = (cached["ids"].size + np.cumsum(new_counts) - new_counts)[
            codes.to_numpy()
        ]
        counts[misses] = new_counts[codes.to_numpy()]

        cacheable = misses[fits_key[misses] & (counts[misses] <= _MAX_IDS)]
        entries = np.empty(len(cacheable), self._entries.dtype)
        entries["key"], entries["count"] = keys[cacheable], counts[cacheable]
        entries["ids"] = id_buffer.take(
            starts[cacheable, None] + np.arange(_MAX_IDS), mode="clip"
        )
        self._entries[slots[cacheable]] = entries
        return (
            id_buffer[
                np.repeat(starts + counts - np.cumsum(counts), counts)
                + np.arange(counts.sum())
            ],
            counts,
        )


def string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to 0, and the data buffer of an Arrow string array."""
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key and whether the whole word fits in it."""
    offsets, data = string_buffers(words)
    sliding_windows = np.ndarray(
        len(data) + 1, f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
    )
    keys = sliding_windows[offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    lengths = np.diff(offsets)
    return (
        keys | _PADDING_MASKS.take(lengths, axis=0, mode="clip"),
        lengths < _KEY_BYTES,
    )
