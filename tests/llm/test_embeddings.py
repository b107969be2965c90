"""Test cosine estimates against their error bounds, and near-duplicate detection against brute force."""

import itertools
import math

import numpy as np
import pytest

from nearsay.llm import embeddings, queries
from nearsay.llm.binary_codes import (
    Quantizer,
    sample_key_positions,
    compute_bucket_keys,
)
from nearsay.llm.embeddings import CosineSearchConfig, near_duplicate_vectors
from nearsay.operators.joins import lookup_join
from tests.helpers import assert_rows_equal
from tests.llm.samples import documents, min_reachable_ids, read_table_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    vectors = {
        index: np.array(vector or [0], float) for index, (_, vector) in enumerate(rows)
    }
    normalized = {
        index: l2_normalize(v / np.abs(v).max())
        for index, v in vectors.items()
        if np.isfinite(v).all() and v.any()
    }
    pairs = itertools.combinations(normalized, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= 0.95
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    min_ids = min_reachable_ids([vec_id for vec_id, _ in rows], edges)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for (vec_id, _), degree, min_id in zip(rows, degrees, min_ids)
    ]


@pytest.mark.parametrize("dimensions", [3, 64, 300])
@pytest.mark.parametrize("cosine", [0.3, 0.95])
def test_cosine_estimates_are_unbiased_and_upper_bounds_hold(dimensions, cosine):
    rng = np.random.default_rng(0)
    estimates = []
    bounds = []
    for seed in range(10):
        quantizer = Quantizer(dimensions, seed)
        left = l2_normalize(rng.standard_normal((200, dimensions)))
        codes = quantizer.encode(left), quantizer.encode(
            vectors_at_cosine(left, cosine, rng)
        )
        estimates += quantizer.upper_bounds(*codes, cosine, 0).diagonal().tolist()
        bounds += quantizer.upper_bounds(*codes, cosine, 5).diagonal().tolist()
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.01)
    assert min(bounds) >= cosine and np.mean(bounds) < cosine + 0.45


@pytest.mark.parametrize("n_right", [None, 0, 1, 290])
def test_possible_pairs_filters_by_upper_bound(n_right):
    rng = np.random.default_rng(0)
    quantizer = Quantizer(64)
    centroids = np.tile(l2_normalize(rng.standard_normal((10, 64))), (30, 1))
    left = quantizer.encode(vectors_at_cosine(centroids, 0.9, rng))
    right = (
        None
        if n_right is None
        else quantizer.encode(vectors_at_cosine(centroids[:n_right], 0.9, rng))
    )
    is_candidate = quantizer.upper_bounds(left, right or left, 0.95, 5) >= 0.95
    actual = [
        pair
        for batch in quantizer.possible_pairs(left, right, 0.95, 5)
        for pair in zip(*batch)
    ]
    assert actual == list(
        zip(*np.nonzero(is_candidate if right else np.triu(is_candidate, 1)))
    )
    assert bool(actual) == (n_right != 0)


def test_bucket_keys_meet_target_recall_with_few_false_positives():
    rng = np.random.default_rng(0)
    quantizer = Quantizer(64)
    positions = sample_key_positions(16, 0.95, 0.01, 0)
    left = l2_normalize(rng.standard_normal((3000, 64)))
    a, b = (
        compute_bucket_keys(quantizer.encode(side)[0], positions)
        for side in (left, vectors_at_cosine(left, 0.95, rng))
    )
    assert (a == b).any(axis=1).mean() >= 0.98 and (a == b[::-1]).any(
        axis=1
    ).mean() < 0.01


def test_near_duplicates_match_brute_force_on_dense_clusters_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((250, 32)))
    vectors = [
        *base_vectors,
        *vectors_at_cosine(base_vectors[:40], 0.9501, rng),
        *vectors_at_cosine(base_vectors[40:80], 0.9499, rng),
        *vectors_at_cosine(np.tile(base_vectors[100], (250, 1)), 0.998, rng),
        *vectors_at_cosine(np.tile(base_vectors[100], (30, 1)), 0.955, rng),
        *vectors_at_cosine(np.tile(base_vectors[101], (120, 1)), 0.974, rng),
        *[base_vectors[102]] * 5,
        *(base_vectors[103] * scale for scale in (3, 1e300, 1e-300, -1)),
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [1.0, None],
        [1.0, None],
        [math.nan] * 32,
        [math.inf] * 32,
        [1.0],
        [2.5],
    ]
    rows = list(
        enumerate(
            [vector.tolist() for vector in vectors]
            + edge_cases
            + [[1.0, 0.0], [1.0, 0.1]]
        )
    )
    rows += [rows[0], (None, rows[1][1]), (None, [0.0, -1.0]), (2, [-1.0])]
    actual = near_duplicate_vectors(
        documents(spark, rows, SCHEMA),
        CosineSearchConfig(bucket_size=16, miss_rate=1e-7),
    )
    assert_rows_equal(actual, brute_force_dedup(rows))


def test_dense_cluster_within_bucket_size_skips_vector_lookup(spark, monkeypatch):
    rng, lookup_counts = np.random.default_rng(2), []
    base_vectors = l2_normalize(rng.standard_normal((400, 64)))
    rows = list(
        enumerate(
            [
                *base_vectors.tolist(),
                *vectors_at_cosine(
                    np.tile(base_vectors[0], (600, 1)), 0.999, rng
                ).tolist(),
            ]
        )
    )

    def lookup_join_spy(facts, lookup, *args):
        if "embedding" in lookup.columns:
            lookup_counts.append(facts.count())
        return lookup_join(facts, lookup, *args)

    monkeypatch.setattr(embeddings, "lookup_join", lookup_join_spy)
    assert_rows_equal(
        near_duplicate_vectors(documents(spark, rows, SCHEMA)), brute_force_dedup(rows)
    )
    assert lookup_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []


def test_embeddings_query(spark, small_data_dir):
    expected = brute_force_dedup(
        read_table_rows(small_data_dir, "embeddings", "vec_id", "embedding")
    )
    assert_rows_equal(queries.embedding_duplicates(spark, small_data_dir), expected)
