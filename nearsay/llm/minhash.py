"""Near-duplicate document detection using circulant MinHash, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are first deduplicated into one node, so exact duplicates add no further cost.
Nodes that share a bucket in any band are candidates. Small buckets enumerate all their pairs; oversized buckets go
through the exact filter in :mod:`nearsay.llm.set_links`. Only candidates' shingle sets are ever stored or shuffled.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import unique_column_name, with_computed_columns
from nearsay.llm.groups import find_components, with_component_min
from nearsay.llm.set_links import (
    confirmed,
    hub_candidate_pairs,
    cross_component_candidate_pairs,
    prefix_shingles,
    cross_component_shingles,
)
from nearsay.llm.shingles import CirculantMinHash, shingle_sets
from nearsay.operators.joins import lookup_join
from nearsay.scratch import store

# Maximum number of nodes in a bucket for which all pairs are enumerated.
_MAX_SMALL_BUCKET_SIZE = 6

_FIRST_PARTNERS, _PARTNER_GROWTH = 64, 16


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Each shingle has ``shingle_words`` words. ``miss_rate`` is the probability that LSH banding misses a pair
    exactly at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")


def near_duplicate_groups(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component, nulls last) and ``kept`` (whether the row's id equals its component id).

    Full texts are compared, with ASCII letters lowercased and shingles hashed to 64 bits. A text shorter than the
    shingle size has one shingle; a null text or one without words has no shingles and no links. Rows with duplicate
    ids are treated as separate documents. Extra columns are ignored, and empty input gives empty output.
    """
    columns = [
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    ]
    return _group_documents(documents, config).selectExpr(*columns)


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`near_duplicate_groups` group, preserving all columns."""
    key_col = unique_column_name(documents, "identity")
    key_counts = (
        _group_documents(documents, config)
        .filter("n_shingles > 0")
        .groupBy("identity", "first")
        .count()
    )
    duplicates = store(
        key_counts.filter("identity != first OR count > 1").selectExpr(
            "identity", "identity = first AS is_first"
        )
    )
    keyed = documents.withColumn(key_col, _document_key())
    unique_rows = lookup_join(
        keyed, duplicates.select("identity").toDF(key_col), [key_col], "left_anti"
    )
    repeated_rows = lookup_join(
        keyed,
        duplicates.filter("is_first").select("identity").toDF(key_col),
        [key_col],
        "left_semi",
    )
    return unique_rows.union(repeated_rows.dropDuplicates([key_col])).drop(key_col)


def _document_key() -> Column:
    """Build a key that sorts by id, nulls last, and is equal only for rows with the same id and text."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def _group_documents(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``identity``, with its group's smallest identity as ``first``."""
    texts = documents.select("doc_id", "text", _document_key().alias("identity"))
    sketches = store(_compute_sketches(texts, config))
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("identity").alias("first"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    pairs, large_bucket_nodes = _find_lsh_candidates(nodes)
    candidate_nodes = (
        pairs.select(F.explode(F.array("node", "other")).alias("node"))
        .union(large_bucket_nodes)
        .distinct()
    )
    sets = _load_shingle_sets(
        nodes.join(candidate_nodes, "node", "left_semi"), texts, config
    )
    components = _find_similarity_components(
        pairs, sets.join(large_bucket_nodes, "node", "left_semi"), sets, config.percent
    )

    groups = with_component_min(
        nodes.selectExpr("node", "digest", "copies", "first", "first AS own"),
        components,
    )
    duplicates = store(
        groups.filter("copies > 1 OR first != own").select("digest", "first")
    )
    rows = lookup_join(sketches.drop("buckets"), duplicates, ["digest"], "left")
    return rows.selectExpr(
        "doc_id", "n_shingles", "identity", "coalesce(first, identity) AS first"
    )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    minhash = CirculantMinHash.for_similarity(config.percent / 100, config.miss_rate)

    def sketch_batch(values: pa.Array) -> list[list]:
        sets = shingle_sets(values, config.shingle_words)
        return [
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            list(minhash.buckets(sets)),
        ]

    return with_computed_columns(
        texts,
        ["text"],
        "n_shingles bigint, digest binary, buckets array<bigint>",
        sketch_batch,
        False,
    )


def _find_lsh_candidates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs from small buckets and the nodes in oversized buckets."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = store(members.groupBy("bucket").count().filter("count > 1"))
    collisions = store(lookup_join(members, sizes, ["bucket"]))
    small_buckets = (
        collisions.filter(f"count <= {_MAX_SMALL_BUCKET_SIZE}")
        .groupBy("bucket")
        .agg(F.collect_list("node").alias("nodes"))
    )
    pairs = small_buckets.selectExpr("explode(nodes) AS node", "nodes").selectExpr(
        "node", "explode(nodes) AS other"
    )
    large_bucket_nodes = collisions.filter(f"count > {_MAX_SMALL_BUCKET_SIZE}").select(
        "node"
    )
    return store(pairs.filter("node < other").distinct()), store(
        large_bucket_nodes.distinct()
    )


def _load_shingle_sets(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compute the full shingle sets of the given nodes in a second pass over their texts."""

    def shingle_batch(values: pa.Array) -> list[list]:
        sets = shingle_sets(values, config.shingle_words)
        return [list(map(len, sets)), sets]

    node_texts = lookup_join(
        texts, store(nodes.selectExpr("first AS identity", "node")), ["identity"]
    )
    deduplicated = node_texts.select("node", "text").dropDuplicates(["node"])
    return store(
        with_computed_columns(
            deduplicated,
            ["text"],
            "size bigint, shingles array<bigint>",
            shingle_batch,
            False,
        )
    )


def _find_similarity_components(
    pairs: DataFrame, large_bucket_sets: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Build components from verified small-bucket and hub pairs, then merge them iteratively.

    The number of partners per node grows until no cross-component candidate pair is left unchecked. A loose cluster
    becomes connected after a few partners per node, which avoids verifying nearly all of its pairs.
    """
    prefixes = prefix_shingles(large_bucket_sets, percent)
    max_partners = _FIRST_PARTNERS
    candidates = store(pairs.union(hub_candidate_pairs(prefixes, percent)).distinct())
    components = find_components(confirmed(candidates, sets, percent))
    while True:
        unresolved = cross_component_shingles(prefixes, components)
        (required_partners,) = unresolved.selectExpr(
            "coalesce(max(n_outsiders), 0)"
        ).first()
        if required_partners:
            candidates = store(
                cross_component_candidate_pairs(unresolved, sets, percent, max_partners)
            )
            if not (
                candidates.isEmpty()
                or (links := confirmed(candidates, sets, percent)).isEmpty()
            ):
                components = find_components(components.union(links))
        if required_partners <= max_partners:
            return components
        max_partners *= _PARTNER_GROWTH
