"""Near-duplicate embedding detection: binary codes select candidate pairs for exact cosine verification.

1. Deduplicate identical vectors into nodes, and compute their codes and factors with :mod:`nearsay.llm.binary_codes`.
2. Bucket the nodes in several LSH tables, using keys sampled from the codes. Only codes are shuffled.
3. Group nodes within half the threshold angle of a dense cluster's centroid into a clique. The triangle
   inequality guarantees that they are all linked, so their links are counted without pairwise comparison.
4. In tiles of bounded size, flag any other pair whose upper confidence bound reaches the threshold as a candidate.
5. Join the candidates to their vectors and compute exact cosine similarities. Each tile returns a link count and
   one spanning edge per node, never the full list of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import with_computed_columns
from nearsay.llm.binary_codes import (
    Quantizer,
    sample_key_positions,
    compute_bucket_keys,
)
from nearsay.llm.groups import find_components, with_component_min
from nearsay.operators.joins import lookup_join
from nearsay.scratch import store

# Limits the number of centroids sent to every task. Remaining clusters fall back to the regular tiled comparison.
_MAX_CLIQUES = 256
_NO_CLIQUE = -1

_BUCKET_KEYS = ["dimensions", "table", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "left_block", "right_block"]

_CODES_SCHEMA = "codes binary, factors array<float>, keys array<bigint>"
_CANDIDATES_SCHEMA = "tile string, slot int, node bigint, partners binary"
_LINKS_SCHEMA = "node bigint, other bigint, n_links bigint"

# Spark accepts a table with no rows and no columns for any output schema.
_NO_CANDIDATES = pa.table({})


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``cosine``.

    A pair exactly at the threshold shares no bucket with probability ``miss_rate``, and is pruned if its estimated
    similarity is more than ``sigmas`` standard errors below the threshold. ``bucket_size`` is the target number of
    vectors per bucket; buckets over four times that size are split into blocks. For the same ``miss_rate``, larger
    buckets require more similarity estimates but shuffle fewer copies of each code.
    """

    cosine: float = 0.95
    miss_rate: float = 1e-4
    sigmas: float = 5.0
    bucket_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.cosine <= 1
            and 0 < self.miss_rate < 1
            and self.sigmas >= 0
            and self.bucket_size > 0
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def block_size(self) -> int:
        return 4 * self.bucket_size

    @property
    def crowd_size(self) -> int:
        """The vector count above which a sub-bucket (1/256 of a bucket) is searched for a clique."""
        return math.ceil(self.bucket_size / 4)


def near_duplicate_vectors(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row with ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the smallest
    id in the component, nulls last) and ``kept`` (whether the row's id equals its component id).

    Cosine similarities are verified in double precision, so no link is below the threshold. An ``embedding`` that
    is null, empty or zero, or contains a null or non-finite value, has no links. Vectors of different lengths are
    never linked. Duplicate rows link to each other. Extra columns are ignored, and empty input gives empty output.
    """
    vectors = embeddings.select("vec_id", "embedding")
    rows = store(
        with_computed_columns(
            vectors,
            ["embedding"],
            "digest binary",
            lambda values: [_compute_digests(values)],
        )
    )
    key_bits = max(round(math.log2(max(rows.count(), 1) / config.bucket_size)), 0)
    search = _SimilaritySearch(
        config,
        sample_key_positions(key_bits, config.cosine, config.miss_rate, config.seed),
    )

    distinct = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .selectExpr(
            "*",
            "size(embedding) AS dimensions",
            "monotonically_increasing_id() AS node",
        )
    )
    encoded = store(
        with_computed_columns(distinct, ["embedding"], _CODES_SCHEMA, search.code)
    )
    nodes = _assign_cliques(encoded, config)

    candidates = (
        _assign_tiles(nodes, config)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(lambda key, tile: search.flag(key, tile), _CANDIDATES_SCHEMA)
    )
    candidate_vectors = lookup_join(
        store(candidates), encoded.select("node", "copies", "embedding"), ["node"]
    )
    verified_links = candidate_vectors.groupBy("tile").applyInArrow(
        lambda tile: search.recompute(tile), _LINKS_SCHEMA
    )
    links = store(verified_links.union(_clique_links(nodes)))

    components = find_components(links.select("node", "other").distinct())
    grouped = with_component_min(
        nodes.select("node", "digest", "copies", "first"), components
    )
    with_link_counts = grouped.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    results = with_link_counts.selectExpr(
        "digest", "first", "coalesce(n_links, 0) + copies - 1 AS n_links"
    ).filter("n_links > 0")
    return (
        lookup_join(rows.drop("embedding"), store(results), ["digest"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(first, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _assign_cliques(nodes: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Replace each node's ``embedding`` with a ``clique`` id, based on the centroids of the largest dense clusters.

    Cluster members share their first bucket key and one additional code byte, so outliers rarely skew the centroid.
    """
    keyed = nodes.withColumn("key", F.expr("xxhash64(keys[0], substring(codes, 1, 1))"))
    sizes = (
        keyed.groupBy("dimensions", "key")
        .count()
        .filter(F.col("count") > config.crowd_size)
    )
    largest_clusters = sizes.orderBy(F.desc("count"), "dimensions", "key").limit(
        _MAX_CLIQUES
    )
    scale_expr = "array_max(transform(embedding, x -> abs(x)))"
    means = (
        keyed.join(F.broadcast(largest_clusters), ["dimensions", "key"])
        .selectExpr("dimensions", "key", "count", "embedding", f"{scale_expr} AS scale")
        .selectExpr("*", "posexplode(embedding) AS (axis, value)")
        .groupBy("dimensions", "key", "count", "axis")
        .agg(F.expr("avg(value / scale) AS mean"))
        .groupBy("dimensions", "key", "count")
        .agg(F.expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"))
    )
    centroids = [
        np.array(row.centre)
        for row in sorted(means.collect(), key=lambda row: (-row["count"], row.key))
    ]
    if not centroids:
        return nodes.drop("embedding").withColumn("clique", F.lit(_NO_CLIQUE))
    # Add an epsilon to the half-angle cosine so that rounding errors cannot admit a pair below the threshold.
    min_cosine = math.sqrt((1 + config.cosine) / 2) + 1e-9

    def compute_clique_ids(values: pa.ListArray) -> list[np.ndarray]:
        clique_ids = np.full(len(values), _NO_CLIQUE)
        for rows, unit_vectors in _unit_vectors(values):
            for clique_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == unit_vectors.shape[1]:
                    clique_ids[
                        rows[
                            unit_vectors @ centroid
                            > min_cosine * np.linalg.norm(centroid)
                        ]
                    ] = clique_id
        return [clique_ids]

    return store(
        with_computed_columns(
            nodes, ["embedding"], "clique int", compute_clique_ids, False
        )
    )


def _clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(f"clique != {_NO_CLIQUE}").select("clique", "node", "copies")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "other", "size - copies AS n_links"
    )


def _assign_tiles(nodes: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Replicate each node's codes to every tile (pair of blocks within a bucket) that includes its ``block``.

    In an oversized bucket, members of the largest clique go in the last blocks, which need not be compared with
    each other.
    """
    members = nodes.selectExpr(
        "dimensions",
        "posexplode(keys) AS (table, key)",
        "node",
        "clique",
        "codes",
        "factors",
    )
    clique_size_expr = f"if(clique = {_NO_CLIQUE}, 0, count)"
    oversized_buckets = (
        members.groupBy(*_BUCKET_KEYS, "clique")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.sum("count").alias("size"),
            F.expr(f"max(struct({clique_size_expr} AS size, clique)) AS largest"),
        )
        .filter(f"size > {config.block_size}")
        .selectExpr(
            *_BUCKET_KEYS,
            f"nullif(largest.clique, {_NO_CLIQUE}) AS inner_clique",
            f"ceil((size - largest.size) / {config.block_size}) AS n_outer",
            f"ceil(largest.size / {config.block_size}) AS n_inner",
        )
    )
    block_expr = "if(clique = inner_clique, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer))"
    return (
        lookup_join(members, store(oversized_buckets), _BUCKET_KEYS, "left")
        .fillna({"n_outer": 1, "n_inner": 0})
        .filter("n_outer > 0")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "met",
            F.expr(
                "explode(sequence(0L, n_outer + if(block < n_outer, n_inner, 0) - 1))"
            ),
        )
        .withColumns(
            {
                "left_block": F.least("block", "met"),
                "right_block": F.greatest("block", "met"),
            }
        )
        .select(*_TILE_KEYS, "block", "node", "clique", "codes", "factors")
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """The encoding, candidate generation and verification steps that run on executors."""

    closeness: CosineSearchConfig
    positions: np.ndarray
    quantizers: dict[int, Quantizer] = field(default_factory=dict)

    def code(self, values: pa.ListArray) -> list[tuple]:
        encoded = [None] * len(values)
        for rows, unit_vectors in _unit_vectors(values):
            codes, factors = self._quantizer(unit_vectors.shape[1]).encode(unit_vectors)
            for row, *columns in zip(
                rows,
                map(np.ndarray.tobytes, codes),
                factors,
                compute_bucket_keys(codes, self.positions),
            ):
                encoded[row] = columns
        return list(zip(*encoded))

    def flag(self, key: tuple, tile: pa.Table) -> pa.Table:
        """Return the tile's candidate nodes, each with a bitmap of the slots to verify it against."""
        dimensions, table, left_block, right_block = (
            key[index].as_py() for index in (0, 1, 3, 4)
        )
        codes = np.frombuffer(b"".join(tile["codes"].to_numpy()), np.uint8).reshape(
            len(tile), 2, -1
        )
        factors = tile["factors"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        blocks = tile["block"].to_numpy()
        cliques = tile["clique"].to_numpy()
        left = np.flatnonzero(blocks == left_block)
        right = np.flatnonzero(blocks == right_block)
        sides = (codes[left], factors[left]), (
            None if left_block == right_block else (codes[right], factors[right])
        )
        pair_batches = self._quantizer(dimensions).possible_pairs(
            *sides, self.closeness.cosine, self.closeness.sigmas
        )
        # Count each pair once: in its clique, or otherwise in the first LSH table where it shares a bucket.
        clique_labels = np.where(
            cliques == _NO_CLIQUE, _NO_CLIQUE - np.arange(len(tile)), cliques
        )
        counted_groups = [
            clique_labels,
            *compute_bucket_keys(codes, self.positions[:table]).T,
        ]
        pair_mask = np.zeros((len(tile), len(tile)), bool)
        is_candidate = np.zeros(len(tile), bool)
        for left_indices, right_indices in pair_batches:
            a, b = _filter_cross_group_pairs(
                left[left_indices], right[right_indices], counted_groups
            )
            pair_mask[a, b] = is_candidate[a] = is_candidate[b] = True
        candidates = np.flatnonzero(is_candidate)
        if not len(candidates):
            return _NO_CANDIDATES
        return pa.table(
            {
                "tile": pa.array(
                    ["/".join(map(str, key))] * len(candidates), pa.string()
                ),
                "slot": np.arange(len(candidates), dtype=np.int32),
                "node": tile["node"].take(candidates),
                "partners": pa.array(
                    [
                        np.packbits(pair_mask[row, candidates]).tobytes()
                        for row in candidates
                    ],
                    pa.binary(),
                ),
            }
        )

    def recompute(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs, returning each linked node's count of linked rows and a spanning edge to ``other``."""
        tile = tile.sort_by("slot")
        vectors = _rescale_vectors(
            tile["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        norms = np.linalg.norm(vectors, axis=1)
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for slot, bitmap in enumerate(tile["partners"].to_pylist()):
            candidates = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            cosines = (
                vectors[candidates] @ vectors[slot] / (norms[candidates] * norms[slot])
            )
            matches = candidates[cosines >= self.closeness.cosine]
            n_links[slot] += copies[matches].sum()
            n_links[matches] += copies[slot]
            if (roots[matches] != roots[slot]).any():
                roots[np.isin(roots, roots[matches])] = roots[slot]
        links = pa.table(
            {
                "node": tile["node"],
                "other": tile["node"].take(roots),
                "n_links": n_links,
            }
        )
        return links.filter(n_links > 0)

    def _quantizer(self, dimensions: int) -> Quantizer:
        return self.quantizers.setdefault(
            dimensions, Quantizer(dimensions, self.closeness.seed)
        )


def _filter_cross_group_pairs(
    a: np.ndarray, b: np.ndarray, groupings: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs ``a``, ``b`` whose labels differ in every grouping."""
    for labels in groupings:
        if not len(a):
            break
        is_cross_group = labels[a] != labels[b]
        a, b = a[is_cross_group], b[is_cross_group]
    return a, b


def _valid_vectors_by_dimension(
    values: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and rescaled values of finite, non-zero vectors, grouped by vector length."""
    lengths = values.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        vectors = (
            values.take(rows)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), length)
        )
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        yield rows[is_valid], _rescale_vectors(vectors[is_valid])


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring neither overflows nor underflows."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors(values: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows, vectors in _valid_vectors_by_dimension(values):
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_digests(values: pa.ListArray) -> list[bytes | None]:
    digests = [None] * len(values)
    for rows, vectors in _valid_vectors_by_dimension(values):
        for row, vector in zip(rows, vectors):
            digests[row] = xxhash.xxh3_128_digest(vector)
    return digests
