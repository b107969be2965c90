"""Main text extraction from web pages using wrapper induction.

A page's layout is the set of tag paths leading to its text. Pages are grouped into families by host, and within
a host by shared path or identical layout. A few model pages are sampled from each family, and their text blocks
define its slots. Every page is aligned with the models of all its families using simple tree matching, and votes
on the slots of each model that it resembles but does not duplicate. A slot is template within a family if most
voting pages (witnesses) fill it with the model's exact text, or only with links. Slots that vary are content. New
models are sampled from the pages that match no model of their layout, until every page is matched.

Ads and comments also vary, so blocks that the markup identifies as such are removed too. If a page marks up its
article or main section, only that section is extracted. Hosts with a single page rely on markup alone.
"""

import json
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import with_row_id, with_computed_columns
from nearsay.llm.dom import UNMARKED, parse_page
from nearsay.llm.tree_matching import Node, TreeMatcher
from nearsay.llm.urls import extract_host
from nearsay.operators.frames import union_by_name
from nearsay.operators.joins import lookup_join
from nearsay.scratch import store

# A model's skeleton is joined to every page in its family, so one above this size is used only if none is smaller.
_SMALL_MODEL_BYTES = 1 << 20

# Article lines match by chance more often than menus do, so dropping a block inside an article requires more votes.
_MIN_WITNESSES, _MIN_WITNESSES_IN_ARTICLE = 1, 4

_PARSED_SCHEMA = "blocks array<string>, paths array<bigint>, skeleton string"

# ``fixed`` lists the candidate template blocks, each with the matching model, model leaf and match reason.
_ALIGNED_SCHEMA = """
    has_model boolean, witnessed array<bigint>,
    fixed array<struct<block: int, model: bigint, leaf: int, is_link: boolean, in_article: boolean, votes: boolean>>
"""
_SLOT_KEYS = ["model", "leaf", "is_link"]


class _Skeleton(NamedTuple):
    """A page's structure and block metadata, without its text. Blocks excluded by the markup have length 0."""

    tree: Node
    text_hashes: list[int]
    links: list[bool]
    lengths: list[int]
    is_marked: bool


def extract_main_text(
    pages: DataFrame, models_per_host: int = 3, template_threshold: float = 0.7
) -> DataFrame:
    """Extract the main text from each page's full ``html``.

    Returns one row per input row with ``page_id``, ``url`` and ``text`` (the content blocks joined by blank lines).

    Up to ``models_per_host`` model pages are sampled per host, and per family within it. A slot is template if the
    fraction of voting pages that agree is at least ``template_threshold``. Null, empty or textless HTML gives empty
    text. Pages whose URL is null or has no host rely on markup alone. Duplicate rows are preserved and do not cause
    an article to be classified as template. Extra columns are ignored, and empty input gives empty output.
    """
    with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    ranked = with_host.withColumn("rank", F.xxhash64("host", "html"))
    parsed = with_row_id(
        with_computed_columns(ranked, ["html"], _PARSED_SCHEMA, _parse_pages, False),
        "row",
    )
    template_blocks = _find_template_blocks(
        parsed.filter("host != '' AND size(paths) > 0"),
        models_per_host,
        template_threshold,
    )
    return (
        lookup_join(parsed, template_blocks, ["row"], "left")
        .withColumn(
            "kept",
            F.expr(
                "array_except(transform(blocks, (text, i) -> i), coalesce(template, array()))"
            ),
        )
        .selectExpr(
            "page_id",
            "url",
            r"array_join(transform(kept, i -> blocks[i]), '\n\n') AS text",
        )
    )


def _find_template_blocks(
    parsed: DataFrame, n_buckets: int, threshold: float
) -> DataFrame:
    """Return the ``template`` block indices of each ``row`` that has any."""
    families_expr = "concat(array(xxhash64(host), layout), transform(paths, path -> xxhash64(host, 'path', path)))"
    excess_bytes_expr = f"greatest(octet_length(skeleton) - {_SMALL_MODEL_BYTES}, 0)"
    pages = parsed.withColumn("layout", F.xxhash64("host", "paths")).selectExpr(
        "row",
        "rank",
        "skeleton",
        "layout",
        f"{families_expr} AS families",
        f"{excess_bytes_expr} AS excess",
    )
    template_blocks = []
    while True:
        models = _sample_model_pages(pages, n_buckets)
        aligned = _align_to_models(pages, models)
        template_blocks.append(_select_consensus_blocks(aligned, models, threshold))
        # A model always matches itself, so the set of unmatched pages shrinks on every iteration.
        unmatched = aligned.filter("NOT has_model").select("row")
        if unmatched.isEmpty():
            return store(
                union_by_name(template_blocks)
                .groupBy("row")
                .agg(F.collect_set("block").alias("template"))
            )
        pages = store(
            lookup_join(pages, unmatched, ["row"], "left_semi").withColumn(
                "families", F.array("layout")
            )
        )
        n_buckets *= 2


def _sample_model_pages(pages: DataFrame, n_buckets: int) -> DataFrame:
    """Return (``layout``, ``family``, ``model``) rows, sampling the lowest-hash page from each hash bucket of a family."""
    buckets = pages.groupBy(
        "layout", "families", F.pmod("rank", F.lit(n_buckets)).alias("lot")
    )
    bucket_mins = buckets.agg(F.min(F.struct("excess", "rank")).alias("first"))
    members = store(
        bucket_mins.selectExpr("layout", "lot", "first", "explode(families) AS family")
    )
    sampled = store(
        members.groupBy("family", "lot")
        .agg(F.min("first")["rank"].alias("model"))
        .drop("lot")
    )
    return store(
        lookup_join(members.select("layout", "family").distinct(), sampled, ["family"])
    )


def _align_to_models(pages: DataFrame, models: DataFrame) -> DataFrame:
    """Align each page with its models, returning ``row``, ``layout`` and the ``_ALIGNED_SCHEMA`` columns."""
    skeletons = pages.selectExpr("rank AS model", "skeleton")
    model_skeletons = lookup_join(
        skeletons, models.select("model").distinct(), ["model"], "left_semi"
    ).distinct()
    layout_models = models.groupBy("layout", "model").agg(
        F.expr("bool_or(family = layout) AS is_own")
    )
    by_layout = store(
        lookup_join(layout_models, store(model_skeletons), ["model"])
        .groupBy("layout")
        .agg(F.collect_list(F.struct("model", "is_own", "skeleton")).alias("models"))
    )
    with_models = lookup_join(
        pages.select("row", "layout", "skeleton"), by_layout, ["layout"]
    )
    return store(
        with_computed_columns(
            with_models, ["skeleton", "models"], _ALIGNED_SCHEMA, _align_pages, False
        )
    )


def _select_consensus_blocks(
    aligned: DataFrame, models: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``row``, ``block``) pairs whose slot is voted template in any of the page's families."""
    candidates = aligned.selectExpr("row", "layout", "inline(fixed)")
    voter_counts = (
        aligned.selectExpr("layout", "explode(witnessed) AS model")
        .groupBy("layout", "model")
        .count()
        .join(models, ["layout", "model"])
        .groupBy("family", "model")
        .agg(F.sum("count").alias("count"))
    )
    slots = store(
        candidates.filter("votes")
        .groupBy("layout", "in_article", *_SLOT_KEYS)
        .count()
        .join(models, ["layout", "model"])
        .groupBy("family", *_SLOT_KEYS)
        .agg(
            F.sum("count").alias("agreeing"),
            F.bool_or("in_article").alias("in_article"),
        )
        .join(voter_counts, ["family", "model"])
        .filter(
            f"agreeing >= greatest({threshold} * count, if(in_article, {_MIN_WITNESSES_IN_ARTICLE}, {_MIN_WITNESSES}))"
        )
        .select("family", *_SLOT_KEYS)
    )
    template = store(
        lookup_join(models, slots, ["family", "model"])
        .select("layout", *_SLOT_KEYS)
        .distinct()
    )
    return lookup_join(
        candidates, template, ["layout", *_SLOT_KEYS], "left_semi"
    ).select("row", "block")


def _parse_pages(html: pa.Array) -> list[tuple]:
    return list(zip(*map(_parse_page_row, html.to_pylist())))


def _parse_page_row(html: str) -> tuple:
    """Parse one page into a ``_PARSED_SCHEMA`` row."""
    tree, blocks = parse_page(html)
    region = max(
        (block.place for block in blocks if not block.is_furniture), default=UNMARKED
    )
    lengths = [
        len(block.text) if block.place == region and not block.is_furniture else 0
        for block in blocks
    ]
    hashes = [xxhash.xxh32_intdigest(block.text.encode()) for block in blocks]
    skeleton = _Skeleton(
        tree, hashes, [block.is_link for block in blocks], lengths, region != UNMARKED
    )
    texts = [block.text for block, length in zip(blocks, lengths) if length]
    return (
        texts,
        sorted(_hash_leaf_paths(tree)) if texts else [],
        json.dumps(skeleton, separators=(",", ":")),
    )


def _hash_leaf_paths(node: Node, parent_hash: int = 0) -> set[int]:
    """Hash the labels along each root-to-leaf path."""
    path_hash = xxhash.xxh64_intdigest(node.label.encode(), parent_hash) >> 1
    return set().union(
        *(_hash_leaf_paths(child, path_hash) for child in set(node.children))
    ) or {path_hash}


def _deserialize_skeleton(skeleton: str) -> _Skeleton:
    tree, *fields = json.loads(skeleton)
    return _Skeleton(Node.from_lists(tree), *fields)


def _align_pages(skeletons: pa.Array, model_lists: pa.ListArray) -> list[tuple]:
    matcher = TreeMatcher()
    load_model = lru_cache(maxsize=256)(_deserialize_skeleton)
    rows = []
    for skeleton, entries in zip(skeletons.to_pylist(), model_lists.to_pylist()):
        models = {entry["model"]: load_model(entry["skeleton"]) for entry in entries}
        rows.append(
            _align(
                _deserialize_skeleton(skeleton),
                models,
                {entry["model"] for entry in entries if entry["is_own"]},
                matcher,
            )
        )
    return list(zip(*rows))


def _align(
    page: _Skeleton,
    models: dict[int, _Skeleton],
    layout_model_ids: set[int],
    matcher: TreeMatcher,
) -> tuple:
    """Return one page's ``_ALIGNED_SCHEMA`` row. ``layout_model_ids`` identifies the models of the page's own layout."""
    leaves = [leaf for leaf, length in enumerate(page.lengths) if length]
    block_indices, overlaps, candidates = (
        {leaf: index for index, leaf in enumerate(leaves)},
        {},
        [],
    )
    for model_id, model in models.items():
        matching = matcher.match(page.tree, model.tree)
        matched = [
            (leaf, slot) for leaf, slot in matching.leaves if leaf in block_indices
        ]
        text_matches = [
            (leaf, slot)
            for leaf, slot in matched
            if page.text_hashes[leaf] == model.text_hashes[slot]
        ]
        link_matches = [
            (leaf, slot)
            for leaf, slot in matched
            if page.links[leaf] and model.links[slot]
        ]
        candidates += [
            (block_indices[leaf], model_id, slot, False) for leaf, slot in text_matches
        ]
        candidates += [
            (block_indices[leaf], model_id, slot, True) for leaf, slot in link_matches
        ]
        if 2 * matching.size > min(page.tree.size, model.tree.size):
            overlaps[model_id] = sum(
                page.lengths[leaf] for leaf, _ in text_matches
            ) / sum(page.lengths)
    # Template text can make up most of an unmarked page, but not most of an article.
    voted_model_ids = {
        model_id
        for model_id, overlap in overlaps.items()
        if overlap < (0.5 if page.is_marked else 1.0)
    }
    # If one model shares most of the page's text and another similar one does not, it may be a revision of the article.
    revision_ids = {
        model_id
        for model_id, overlap in overlaps.items()
        if overlap >= 0.5 > min(overlaps.values())
    }
    candidates = [
        (
            *entry,
            page.is_marked or entry[1] in revision_ids,
            entry[1] in voted_model_ids,
        )
        for entry in candidates
    ]
    return (
        not layout_model_ids.isdisjoint(overlaps),
        sorted(voted_model_ids),
        candidates,
    )
