"""Test MinHash near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from nearsay.llm import minhash, queries, set_links
from nearsay.llm.groups import find_components
from nearsay.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from nearsay.llm.shingles import CirculantMinHash
from nearsay.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.helpers import assert_rows_equal, create_df, sort_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_prose,
    min_reachable_ids,
    read_table_rows,
    split_words,
)


def brute_force_near_duplicates(rows, threshold_pct):
    sets, shingle_ids = [], {}
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingles = (
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        sets.append(
            {shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles}
        )
    pairs = itertools.combinations(
        [index for index, shingle_set in enumerate(sets) if shingle_set], 2
    )
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    min_ids = min_reachable_ids([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus of edge cases for near-duplicate detection.

    Includes the common edge-case rows, a cluster with similarities on both sides of the threshold, a chain of
    overlapping sliding windows, documents sharing a passage, and a pair exactly at the threshold.
    """
    rng = random.Random(0)
    base_text = generate_prose(200, 10)
    chain_words = generate_prose(700, 11).split()
    passage = generate_prose(80, 12)
    boundary_words = [f"w{number}" for number in range(24)]
    texts = [
        *(apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(80)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 500, 6)),
        *(
            f"{passage} {generate_prose(rng.randint(3, 30), 100 + seed)}"
            for seed in range(80)
        ),
        *(" ".join(boundary_words[:length]) for length in (24, 21, 17)),
        *("Short TEXT", "short\ttext\n", "text short", "Écho one", "écho one"),
    ]
    rng.shuffle(texts)
    return [*edge_case_rows(), (None, "one"), *enumerate(texts, 100)]


def test_signatures_match_definition_and_estimate_jaccard_similarity():
    small_hasher = CirculantMinHash(bands=5, band_rows=4, universe_bits=8)
    shingles = np.array([3, 77, -5, 2**40 + 9])
    first_perm, second_perm = (
        small_hasher.permute(np.arange(256, dtype=np.uint32), index) for index in (0, 1)
    )
    assert sorted(first_perm) == sorted(second_perm) == list(range(256))
    assert small_hasher.signature(shingles).tolist() == [
        np.roll(second_perm, -k)[first_perm[shingles % 256]].min() for k in range(20)
    ]

    hasher = CirculantMinHash.for_similarity(0.8, 1e-6)
    rng = np.random.default_rng(0)
    pairs = [(pool[:90], pool[10:]) for pool in rng.integers(2**63, size=(500, 100))]
    assert np.mean(
        [hasher.signature(a) == hasher.signature(b) for a, b in pairs]
    ) == pytest.approx(0.8, abs=0.01)
    shared_bands = np.array([np.equal(*hasher.buckets(list(pair))) for pair in pairs])
    assert shared_bands.any(axis=1).all() and shared_bands.mean() == pytest.approx(
        0.8**6, abs=0.02
    )


def test_groups_match_brute_force_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_BYTES, 0)
    configure(ROWS_PER_TASK, 2000)
    rows = make_edge_case_corpus()
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), MinHashConfig(85)),
        brute_force_near_duplicates(rows, 85),
    )


def test_candidate_pair_count_is_linear_in_cluster_size(spark):
    near_duplicates = [[*range(100), 1000 + node] for node in range(300)]
    partial_overlaps = [
        [*range(200, 270), *range(10_000 * node, 10_000 * node + 30)]
        for node in range(1, 301)
    ]
    rows = [
        (node, len(shingles), shingles)
        for node, shingles in enumerate(near_duplicates + partial_overlaps)
    ]
    sets = create_df(spark, "node bigint, size bigint, shingles array<bigint>", rows)
    prefixes = set_links.prefix_shingles(sets, 80)
    hub_pairs = set_links.hub_candidate_pairs(prefixes, 80).distinct()
    assert hub_pairs.count() == len(near_duplicates) - 1
    components = find_components(set_links.confirmed(hub_pairs, sets, 80))
    assert set_links.cross_component_shingles(prefixes, components).isEmpty()


def test_sparse_cluster_without_hub_is_grouped_exactly_with_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    base_text = generate_prose(200, 10)
    candidate_counts = []
    rows = [(doc_id, apply_random_edits(base_text, 3, rng)) for doc_id in range(1200)]

    def confirmed_spy(pairs, sets, threshold_pct):
        candidate_counts.append(pairs.count())
        return set_links.confirmed(pairs, sets, threshold_pct)

    monkeypatch.setattr(minhash, "confirmed", confirmed_spy)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), MinHashConfig(85)),
        brute_force_near_duplicates(rows, 85),
    )
    assert len(candidate_counts) > 1 and sum(candidate_counts) < 100 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(200, 1)
    other_text = generate_prose(50, 2)
    expected = [
        (1, text),
        (3, other_text),
        (4, None),
        (4, None),
        (5, ""),
        (2, "the same id as a dropped copy"),
        (None, "alone"),
    ]
    df = documents(
        spark,
        [
            *expected,
            (2, f"{text} more"),
            (None, text.upper()),
            (3, other_text),
            (3, other_text),
        ],
    )
    result = drop_near_duplicates(df)
    actual = result.collect()
    assert (
        sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(expected)
        and result.columns == df.columns
    )
    assert_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_duplicates_query(spark, small_data_dir):
    expected = brute_force_near_duplicates(
        read_table_rows(small_data_dir, "documents", "doc_id", "text"), 85
    )
    assert_rows_equal(queries.text_duplicates(spark, small_data_dir), expected)
