"""Test wavelet matrix queries against the raw sequence, both in memory and from shard files."""

import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash

from nearsay.llm import queries
from nearsay.llm.encoder import tokenizer_path
from nearsay.llm.queries import BYTE_TOKENIZER
from nearsay.llm.token_shards import TokenShards, write_token_shards
from nearsay.llm.wavelet import WaveletMatrix
from tests.helpers import assert_rows_equal, create_df
from tests.llm.samples import (
    documents,
    load_reference_tokenizer,
    reference_token_ids,
    edge_case_rows,
    read_table_rows,
)


def spark_hash(text):
    return (
        42
        if text is None
        else int.from_bytes(
            xxhash.xxh64_digest(text.encode(), seed=42), "big", signed=True
        )
    )


def compute_expected_layout(rows):
    """Yield each document's ID, start offset and token IDs in shard order."""
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], spark_hash(row[1]))
    ):
        ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        yield doc_id, start, ids
        start += len(ids)


@pytest.mark.parametrize("length", [1, 63, 64, 511, 512, 513, 40_000])
@pytest.mark.parametrize("n_bits", [1, 8, 16, 17])
def test_access_count_and_lookup_match_raw_sequence(length, n_bits):
    values = (
        np.random.default_rng(length).zipf(1.3, length) * 7919 % (1 << n_bits)
    ).astype(np.int64)
    matrix = WaveletMatrix.from_bytes(
        *WaveletMatrix.of(values, n_bits).to_bytes(), length
    )
    assert np.array_equal(matrix.values(), values)
    assert np.array_equal(matrix.access(np.arange(0, length, 3)), values[::3])
    for value in {0, -1, (1 << n_bits) - 1, 1 << n_bits, *values[:5].tolist()}:
        assert matrix.count(value) == np.sum(values == value)
        assert np.array_equal(
            matrix.occurrences(value), np.flatnonzero(values == value)
        )


def test_reads_and_searches_shards_with_edge_case_rows(spark, output):
    write_token_shards(
        documents(spark, edge_case_rows()),
        output,
        tokenizer_path(BYTE_TOKENIZER),
        shard_tokens=1500,
    )
    shards = TokenShards(spark, output)
    layout = list(compute_expected_layout(edge_case_rows()))
    assert len(list(Path(output).glob("*.zstd.parquet"))) == shards.extents.count() > 5
    assert_rows_equal(
        shards.documents(),
        [(doc_id, start, len(ids), ids.tobytes()) for doc_id, start, ids in layout],
    )

    corpus = np.concatenate([ids for _, _, ids in layout]).tolist()
    (token_id,) = reference_token_ids(load_reference_tokenizer(BYTE_TOKENIZER), " the")
    assert_rows_equal(
        shards.counts([0, token_id, token_id, 70_000]),
        [(token, corpus.count(token)) for token in (0, token_id, 70_000)],
    )
    expected = [
        (start + pos, doc_id, pos)
        for doc_id, start, ids in layout
        for pos in np.flatnonzero(ids == token_id).tolist()
    ]
    assert_rows_equal(shards.occurrences(token_id), expected)
    positions_df = create_df(
        spark,
        "position bigint",
        [(None,), (0,), *((pos,) for pos in range(-2, len(corpus) + 2))],
    )
    assert_rows_equal(shards.tokens_at(positions_df), list(enumerate(corpus)))


def test_empty_input_produces_no_shards(spark, output):
    assert (
        write_token_shards(documents(spark, []), output, tokenizer_path(BYTE_TOKENIZER))
        .documents()
        .collect()
        == []
    )


def test_shards_query(spark, small_data_dir):
    layout = compute_expected_layout(
        read_table_rows(small_data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids)) for doc_id, start, ids in layout
    ]
    assert_rows_equal(queries.wavelet_shards(spark, small_data_dir), expected)
