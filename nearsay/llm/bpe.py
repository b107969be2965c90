"""BPE encoding and decoding, using divide and conquer for long texts.

A long text is split recursively at its midpoint, regardless of word boundaries, and the chunks are encoded in
parallel tasks. Chunks are then merged bottom-up by re-encoding a window around each boundary. The window
doubles until one run of its tokens exactly matches the left chunk and another exactly matches the right chunk.
A token sequence is the BPE encoding of its text if every adjacent pair in it is, so splicing at shared tokens
is exact even within an arbitrarily long word.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import (
    map_batches,
    sanitize_strings,
    split_by_length,
    unique_column_name,
    with_computed_columns,
)
from nearsay.llm.encoder import Encoder, is_mark


class _EncodedChunk(NamedTuple):
    text: str
    ids: np.ndarray


def encode_texts(
    documents: DataFrame,
    tokenizer_file: str,
    decoded: bool = False,
    leaf_chars: int = 32_768,
    reach_chars: int = 128,
) -> DataFrame:
    """Add ``ids``, the tokenizer's encoding of the full ``text``, and optionally the round-tripped ``decoded`` text.

    No special tokens are added. Null or empty text produces no ids. All rows, including duplicates, are kept with
    their other columns; existing columns with the output names are replaced. Empty input gives empty output.
    ``reach_chars`` is the initial window size on each side of a chunk boundary.
    """
    if min(leaf_chars, reach_chars) < 1:
        raise ValueError("leaves and windows must hold at least one character")
    encoder = Encoder(documents.sparkSession, tokenizer_file)
    schema = "ids array<int>, decoded string" if decoded else "ids array<int>"

    def build_outputs(ids: pa.ListArray) -> list[pa.Array]:
        return [ids, encoder.decode(ids)] if decoded else [ids]

    row_id_col = unique_column_name(documents, "row")
    chunks_col = unique_column_name(documents, "leaves")
    short_docs, long_docs = split_by_length(documents, leaf_chars, row_id_col)
    chunks = map_batches(
        long_docs.select(row_id_col, "text"),
        partial(_split_into_chunks, leaf_chars),
        "row bigint, leaf bigint, text string",
    )
    repartitioned = chunks.repartition("row", "leaf")
    encoded = with_computed_columns(
        repartitioned, ["text"], "ids array<int>", lambda texts: [encoder.encode(texts)]
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("leaf", "text", "ids")))
    chunked_docs = long_docs.join(
        encoded.groupBy("row").agg(sorted_chunks).toDF(row_id_col, chunks_col),
        row_id_col,
    ).drop(row_id_col)
    merged = with_computed_columns(
        chunked_docs,
        [chunks_col],
        schema,
        lambda trees: build_outputs(_merge_chunk_trees(encoder, reach_chars, trees)),
        False,
    )
    return with_computed_columns(
        short_docs, ["text"], schema, lambda texts: build_outputs(encoder.encode(texts))
    ).union(merged)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded``, the tokenizer's decoding of ``ids`` with special tokens preserved.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    encoder = Encoder(encoded.sparkSession, tokenizer_file)
    return with_computed_columns(
        encoded, ["ids"], "decoded string", lambda ids: [encoder.decode(ids)]
    )


def _split_into_chunks(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_id, text in zip(batch[0].to_pylist(), sanitize_strings(batch[1])):
            chunks = _split_recursively(text.as_py(), limit)
            yield pa.record_batch(
                {
                    "row": [row_id] * len(chunks),
                    "leaf": range(len(chunks)),
                    "text": chunks,
                }
            )


def _split_recursively(text: str, limit: int) -> list[str]:
    midpoint = _skip_combining_marks(text, len(text) // 2, 1)
    if len(text) <= limit or midpoint == len(text):
        return [text]
    return _split_recursively(text[:midpoint], limit) + _split_recursively(
        text[midpoint:], limit
    )


def _skip_combining_marks(text: str, position: int, direction: int) -> int:
    """Return the nearest split position in ``direction`` that keeps a character with its combining marks."""
    position = min(max(position, 0), len(text))
    while 0 < position < len(text) and is_mark(text[position]):
        position += direction
    return position


def _merge_chunk_trees(
    encoder: Encoder, reach: int, trees: pa.ListArray
) -> pa.ListArray:
    def merge_all(chunks: list[_EncodedChunk]) -> _EncodedChunk:
        mid = len(chunks) // 2
        return (
            _merge_chunks(
                encoder, merge_all(chunks[:mid]), merge_all(chunks[mid:]), reach
            )
            if mid
            else chunks[0]
        )

    chunks_per_doc = (
        [
            _EncodedChunk(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
            for leaf in tree.values
        ]
        for tree in trees
    )
    return pa.array(
        [merge_all(chunks).ids for chunks in chunks_per_doc], pa.list_(pa.int32())
    )


def _merge_chunks(
    encoder: Encoder, left: _EncodedChunk, right: _EncodedChunk, reach: int
) -> _EncodedChunk:
    while True:
        tail = left.text[_skip_combining_marks(left.text, len(left.text) - reach, -1) :]
        head = right.text[: _skip_combining_marks(right.text, reach, 1)]
        encodings = map(encoder.encode_whole, (tail + head, tail, head))
        window_ids, tail_ids, head_ids = (
            np.array(encoding.ids, np.int32) for encoding in encodings
        )
        # The two sides are symmetric, so run the same search on reversed arrays for the right chunk.
        left_splice = _find_splice_point(
            left.ids, tail_ids, window_ids, encoder.lookahead, tail == left.text
        )
        right_splice = _find_splice_point(
            right.ids[::-1],
            head_ids[::-1],
            window_ids[::-1],
            encoder.lookahead,
            head == right.text,
        )
        if left_splice is not None and right_splice is not None:
            ids = (
                left.ids[: len(left.ids) - len(tail_ids) + left_splice],
                window_ids[left_splice : len(window_ids) - right_splice],
                right.ids[len(head_ids) - right_splice :],
            )
            return _EncodedChunk(left.text + right.text, np.concatenate(ids))
        reach *= 2


def _find_splice_point(
    chunk_ids: np.ndarray,
    overlap_ids: np.ndarray,
    window_ids: np.ndarray,
    min_match: int,
    covers_chunk: bool,
) -> int | None:
    """Return the index in ``window_ids`` where at least ``min_match`` tokens align with ``chunk_ids``, or None.

    ``overlap_ids`` encodes the text that both cover, from the start of the window to the end of the chunk. Tokens
    that it shares with both the window's prefix and the chunk's suffix therefore represent the same bytes in each.
    """
    if covers_chunk:
        return 0
    match_start = len(overlap_ids) - _common_prefix_length(
        overlap_ids[::-1], chunk_ids[::-1]
    )
    return (
        match_start
        if _common_prefix_length(overlap_ids, window_ids) - match_start >= min_match
        else None
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())
