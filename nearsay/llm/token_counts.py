"""Exact token counts, with very long texts encoded in parallel as overlapping chunks.

Adjacent chunks are spliced at a position in their overlap where both start a pre-token. This boundary is
stable: the left chunk's encoding is correct from its own splice point to its end minus the tokenizer's lookahead,
so the full text also starts a pre-token there. The pre-tokenizer has no lookbehind and tokens never span
pre-tokens, so the right chunk's encoding is correct from that position on. If any overlap has no shared boundary,
the text is re-chunked with wider overlaps, in the worst case as a single chunk.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.llm.batches import (
    map_batches,
    sanitize_strings,
    split_by_length,
    unique_column_name,
    with_computed_columns,
)
from nearsay.llm.encoder import Encoder, is_mark
from nearsay.operators.frames import union_by_name
from nearsay.scratch import store

_WIDENING_FACTOR = 16

# Both maps go from an offset in the overlap to the number of tokens the chunk drops if spliced at that offset.
_CHUNK_SUMMARY_SCHEMA = "n_tokens bigint, head map<int, int>, tail map<int, int>"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the tokenizer library's token count for the full ``text``, without added tokens.

    Null or empty text counts as 0. All rows, including duplicates, and all other columns are preserved; an
    existing ``n_tokens`` column is replaced. Empty input returns an empty DataFrame.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder = Encoder(documents.sparkSession, tokenizer_file)
    row_id_col = unique_column_name(documents, "row")
    short_df, long_df = split_by_length(
        documents.drop("n_tokens"), chunk_chars, row_id_col
    )
    short_counts_df = with_computed_columns(
        short_df,
        ["text"],
        "n_tokens bigint",
        lambda t: [encoder.encode(t).value_lengths()],
    )

    pending_df = long_df.select(F.col(row_id_col).alias("row"), "text")
    count_dfs = []
    while True:
        totals_df = store(
            _count_chunked_tokens(
                pending_df, encoder, max(chunk_chars, overlap_chars), overlap_chars
            )
        )
        count_dfs.append(
            totals_df.filter("aligned").select(
                F.col("row").alias(row_id_col), "n_tokens"
            )
        )
        if totals_df.filter("NOT aligned").isEmpty():
            return short_counts_df.union(
                long_df.join(union_by_name(count_dfs), row_id_col).drop(row_id_col)
            )
        pending_df = pending_df.join(
            totals_df.filter("NOT aligned"), "row", "left_semi"
        )
        overlap_chars *= _WIDENING_FACTOR


def _count_chunked_tokens(
    texts_df: DataFrame, encoder: Encoder, step: int, overlap: int
) -> DataFrame:
    """Return, per ``row``, whether all adjacent chunks are ``aligned``, and ``n_tokens`` (valid only if they are)."""
    chunks = map_batches(
        texts_df,
        partial(_split_into_chunks, step, overlap),
        "row bigint, chunk bigint, text string",
    )
    summarise = partial(_summarise_chunks, encoder, step, overlap)
    summaries = with_computed_columns(
        chunks.repartition("row", "chunk"),
        ["text"],
        _CHUNK_SUMMARY_SCHEMA,
        summarise,
        False,
    )
    return (
        summaries.withColumn(
            "left_tail", F.lag("tail").over(Window.partitionBy("row").orderBy("chunk"))
        )
        .withColumn(
            "splice",
            F.expr("array_min(array_intersect(map_keys(left_tail), map_keys(head)))"),
        )
        .groupBy("row")
        .agg(
            F.expr("bool_and(chunk = 0 OR splice IS NOT NULL) AS aligned"),
            F.expr(
                "sum(n_tokens - coalesce(left_tail[splice] + head[splice], 0)) AS n_tokens"
            ),
        )
    )


def _split_into_chunks(
    step: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_id, value in zip(
            batch["row"].to_pylist(), sanitize_strings(batch["text"])
        ):
            text = value.as_py()
            chunks = [
                text[start : start + step + overlap]
                for start in range(0, max(len(text) - overlap, 1), step)
            ]
            yield pa.record_batch(
                {
                    "row": [row_id] * len(chunks),
                    "chunk": range(len(chunks)),
                    "text": chunks,
                }
            )


def _summarise_chunks(
    encoder: Encoder, step: int, overlap: int, chunks: pa.Array
) -> list[tuple]:
    return list(
        zip(
            *(
                _summarise_chunk(encoder, step, overlap, chunk)
                for chunk in chunks.to_pylist()
            )
        )
    )


def _summarise_chunk(
    encoder: Encoder, step: int, overlap: int, chunk: str
) -> tuple[int, list, list]:
    encoding = encoder.encode_whole(chunk)
    starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
    boundaries = (
        np.flatnonzero((np.diff(encoding.word_ids) != 0) & (ends[:-1] <= starts[1:]))
        + 1
    )

    def find_splice_points(origin: int) -> list[tuple[int, int]]:
        in_overlap = boundaries[
            (starts[boundaries] > origin)
            & (starts[boundaries] <= origin + overlap - encoder.lookahead)
        ]
        return [
            (starts[idx] - origin, idx)
            for idx in in_overlap
            if not is_mark(chunk[starts[idx]])
        ]

    return (
        len(encoding),
        find_splice_points(0),
        [(offset, len(encoding) - idx) for offset, idx in find_splice_points(step)],
    )
