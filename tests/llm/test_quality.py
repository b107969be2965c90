"""Test quality signals against pure Python, the label model against known accuracies, and verdicts against labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearsay.llm import quality, queries
from tests.helpers import sort_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_prose,
    read_table_rows,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def assert_counts(result, rows):
    expected = [(doc_id, *plain_counts(text)) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in result
    ) == sort_rows(expected)
    for row in result:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.p_good >= 0.5)


pieces = st.sampled_from(
    [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " ",
        "\r",
        "\x0b",
        "\x1c",
        "\u00a0",
        "#|",
        "😀 ",
        "a a a a ",
    ]
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(pieces, max_size=60).map("".join), min_size=1, max_size=5))
def test_counts_match_python_reference(texts):
    signals = quality._compute_signals(pa.array(["cut off", *texts])[1:]).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in signals] == list(
        map(plain_counts, texts)
    )


def test_estimates_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    prior, estimated = quality.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert prior == pytest.approx(0.75, abs=0.02) and estimated == pytest.approx(
        accuracies, abs=0.02
    )


def test_filters_low_quality_documents_but_tolerates_one_negative_vote(spark):
    good_rows = [(100 + seed, generate_prose(80, seed)) for seed in range(30)]
    duplicate_lines_row = (150, generate_prose(200, 50) + "\nRefrain." * 4)
    # Synthetic low-quality documents.
    words = generate_prose(80, 60).split()
    bad_rows = [
        (200, "!! ".join(words).upper()),
        (201, " | ".join(words[::3] + words[2::3])),
        (202, "$$$ ".join(words)),
    ]
    rows = [
        *edge_case_rows(),
        *good_rows,
        duplicate_lines_row,
        *bad_rows,
        (160, generate_prose(100_000, 70)),
    ]
    df = documents(spark, rows)
    assessed_rows = quality.assess_quality(df).collect()
    filtered_df = quality.keep_good_documents(df)
    assert_counts(assessed_rows, rows)
    kept_ids = Counter(row.doc_id for row in assessed_rows if row.kept)
    filtered_rows = filtered_df.collect()
    assert (
        kept_ids
        == Counter([*range(100, 130), 150, 160, 6, 6, 7, 7, None])
        == Counter(row.doc_id for row in filtered_rows)
    )
    assert filtered_df.columns == df.columns
    assert_columns_preserved(filtered_rows)


def test_empty_input_returns_no_rows(spark):
    for operator in (quality.assess_quality, quality.keep_good_documents):
        assert operator(documents(spark, [])).collect() == []


def test_quality_query_agrees_with_held_out_labels(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir).collect()
    assert_counts(result, read_table_rows(data_dir, "documents", "doc_id", "text"))
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    for label in (0, 1):
        verdicts = [
            row.kept
            for row in result
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert verdicts.count(bool(label)) >= 0.97 * len(verdicts) > 0
