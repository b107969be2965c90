"""Test token counting, encoding and decoding against unchunked encoding by the tokenizers library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from nearsay.llm import bpe, queries, token_counts
from nearsay.llm.encoder import Encoder, tokenizer_path
from nearsay.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.helpers import assert_rows_equal, create_df, sort_rows
from tests.llm.samples import (
    EDGE_CASE_FRAGMENTS,
    assert_columns_preserved,
    documents,
    load_reference_tokenizer,
    reference_token_ids,
    edge_case_rows,
    read_table_rows,
    edge_case_text_strategy,
)

TOKENIZERS = [BYTE_TOKENIZER, WORD_TOKENIZER]


@pytest.fixture(scope="module", params=TOKENIZERS)
def encoder(spark, request):
    return Encoder(spark, tokenizer_path(request.param))


def make_random_texts(count, length):
    """Generate texts from a few edge-case fragments each, so that long runs and repeating patterns are common."""
    rng = random.Random(0)
    return [
        "".join(
            rng.choices(
                rng.sample(EDGE_CASE_FRAGMENTS, rng.choice([1, 2, 4, 30])), k=length
            )
        )
        for _ in range(count)
    ]


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(edge_case_text_strategy | st.text(), min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encoder.encode_whole(text).ids for text in texts
    ]


def test_token_count_is_exact_at_every_shared_chunk_boundary(encoder):
    n_boundaries = 0
    for text in make_random_texts(500, 120):
        n_left, _, tail = token_counts._summarise_chunk(encoder, 50, 40, text[:90])
        n_right, head, _ = token_counts._summarise_chunk(encoder, 50, 40, text[50:])
        for offset in dict(tail).keys() & dict(head).keys():
            n_boundaries += 1
            assert n_left - dict(tail)[offset] + n_right - dict(head)[offset] == len(
                encoder.encode_whole(text)
            ), text
    assert n_boundaries > 500


def test_merged_chunks_match_full_text_encoding(encoder):
    for text in make_random_texts(400, 400):
        middle = bpe._skip_combining_marks(text, len(text) // 2, 1)
        chunks = [
            bpe._EncodedChunk(t, np.array(encoder.encode_whole(t).ids, np.int32))
            for t in (text[:middle], text[middle:])
        ]
        assert (
            bpe._merge_chunks(encoder, *chunks, 3).ids.tolist()
            == encoder.encode_whole(text).ids
        ), text


def test_merge_inside_long_word_reencodes_only_a_small_window(encoder, monkeypatch):
    text = "".join(random.Random(0).choices("abcdefghij", k=20_000))
    chunks = [
        bpe._EncodedChunk(t, np.array(encoder.encode_whole(t).ids, np.int32))
        for t in (text[:10_000], text[10_000:])
    ]
    expected = encoder.encode_whole(text).ids
    original_encode = encoder.encode_whole
    lengths = []
    monkeypatch.setattr(
        encoder,
        "encode_whole",
        lambda window: lengths.append(len(window)) or original_encode(window),
    )
    assert bpe._merge_chunks(encoder, *chunks, 4).ids.tolist() == expected
    assert 8 < max(lengths) <= 512


def test_rejects_tokenizer_incompatible_with_chunking(spark, tmp_path):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="encoded apart"):
        Encoder(spark, str(tmp_path / "prefixed.json"))


def test_counts_edge_case_tokens_when_overlap_must_expand(spark):
    rows = edge_case_rows()
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    result = token_counts.count_tokens(
        documents(spark, rows), tokenizer_path(BYTE_TOKENIZER), 100, 30
    ).collect()
    expected = [
        (doc_id, len(reference_token_ids(tokenizer, text))) for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.n_tokens) for row in result) == sort_rows(
        expected
    )
    assert_columns_preserved(result, "n_tokens")


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_rows_round_trip_with_deep_merge_trees(spark, name):
    rows = edge_case_rows()
    tokenizer = load_reference_tokenizer(name)
    path = tokenizer_path(name)
    encoded = bpe.encode_texts(
        documents(spark, rows), path, decoded=True, leaf_chars=150, reach_chars=8
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in encoded) == sort_rows(rows)
    for row in encoded:
        assert row.ids == reference_token_ids(tokenizer, row.text)
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
    assert_columns_preserved(encoded, "ids")


def test_decoding_skips_null_and_unknown_ids(spark):
    ids = reference_token_ids(load_reference_tokenizer(BYTE_TOKENIZER), "two words")
    df = create_df(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [None, ids[0], -1, 10**6, ids[1]], ids]),
    )
    decoded_df = bpe.decode_ids(df.coalesce(1), tokenizer_path(BYTE_TOKENIZER))
    assert_rows_equal(
        decoded_df.drop("ids"), [(0, ""), (1, ""), (2, "two words"), (3, "two words")]
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1L AS doc_id, cast(x'61ff62' AS string) AS text")
    (row,) = (
        bpe.encode_texts(malformed_df, tokenizer_path(BYTE_TOKENIZER), decoded=True)
        .select("decoded")
        .collect()
    )
    assert row.decoded == "a\ufffdb"


def test_empty_input_returns_no_rows(spark):
    for operator in (token_counts.count_tokens, bpe.encode_texts):
        assert (
            operator(documents(spark, []), tokenizer_path(BYTE_TOKENIZER)).collect()
            == []
        )


def test_token_counts_query(spark, data_dir):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    texts = read_table_rows(data_dir, "documents", "doc_id", "text")
    counts = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(
        queries.token_counts(spark, data_dir), [(*row, row[2] > 1024) for row in counts]
    )


def test_round_trip_query(spark, data_dir):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(tokenizer, text)
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)
