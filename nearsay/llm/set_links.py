"""Exact Jaccard similarity joins on sets, given as rows of ``node``, ``size`` and ``shingles``.

Large candidate groups, such as all documents that quote one passage, are searched with a prefix filter (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). With shingles sorted by ascending frequency, the
overlap of two sets is bounded by the shorter suffix starting at their first common shingle. Similar sets therefore
share one of their rarest shingles, and a passage common to the whole group generates no candidates. The remaining
candidates are compared using 1024-bit parity bitmaps of their hashed shingles, whose Hamming distance is a lower
bound on the size of the sets' symmetric difference. Only pairs that pass both lossless filters are materialised.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.operators.joins import lookup_join, salted_join
from nearsay.scratch import store

# Each pair is shuffled and compared with all its shingles, so it costs as much as thousands of ordinary rows.
_PAIR_COST = 5000

_PARITY_WORDS = 16


def confirmed(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity is at least ``threshold_pct`` percent.

    ``sets`` grows with the corpus, so it is never broadcast. Each join shuffles only the sets its side references.
    """

    def get_referenced_sets(node_col: str) -> DataFrame:
        return lookup_join(
            sets, pairs.selectExpr(f"{node_col} AS node"), ["node"], "left_semi"
        )

    other_sets = get_referenced_sets("other").selectExpr(
        "node AS other", "size AS other_size", "shingles AS other_shingles"
    )
    joined_df = salted_join(
        pairs.join(get_referenced_sets("node").hint("merge"), "node"),
        other_sets,
        ["other"],
        cost=_PAIR_COST,
    )
    overlap = "size(array_intersect(shingles, other_shingles))"
    return store(
        joined_df.filter(
            _jaccard_threshold_sql(overlap, "other_size", threshold_pct)
        ).select("node", "other")
    )


def prefix_shingles(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: every ``shingle`` that could be the first it shares with a similar set.

    ``rest`` is the length of the set's suffix starting at this shingle. ``hub`` is the set with the largest
    ``rest / size`` ratio, which makes it the most likely to match the other sets containing the shingle.
    """
    shingles = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = store(shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = lookup_join(shingles, shared_shingles, ["shingle"]).withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    prefixes = store(
        ranked.filter(f"100L * rest >= {threshold_pct} * size").drop("count")
    )
    hubs = prefixes.groupBy("shingle").agg(
        F.expr("max_by(struct(node, size, rest), struct(rest / size, node)) AS hub"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n_sets"),
    )
    shared_prefixes = lookup_join(
        prefixes, store(hubs.filter("n_sets > 1")), ["shingle"]
    )
    return store(
        shared_prefixes.filter(
            _jaccard_threshold_sql("rest", "least_size", threshold_pct)
        ).drop("least_size", "n_sets")
    )


def hub_candidate_pairs(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each set with its hubs, which is enough to connect a near-duplicate group of any size."""
    candidates = prefixes.filter(
        _jaccard_threshold_sql("least(rest, hub.rest)", "hub.size", threshold_pct)
    )
    return candidates.selectExpr("node", "hub.node AS other").filter("node != other")


def cross_component_shingles(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the prefix shingles that occur in more than one connected component.

    ``largest`` is the component with the most sets for that shingle, and ``n_outsiders`` counts its other sets.
    """
    labelled_prefixes = prefixes.drop("hub").join(components, "node", "left")
    labelled_prefixes = store(
        labelled_prefixes.withColumn("component", F.coalesce("component", "node"))
    )
    shingle_stats = (
        labelled_prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max_by(component, struct(count, component)) AS largest"),
            F.expr("sum(count) - max(count) AS n_outsiders"),
        )
    )
    return store(
        lookup_join(
            labelled_prefixes, shingle_stats.filter("n_outsiders > 0"), ["shingle"]
        )
    )


def cross_component_candidate_pairs(
    prefixes: DataFrame, sets: DataFrame, threshold_pct: int, sample_size: int
) -> DataFrame:
    """For each shingle, pair each set with about ``sample_size`` sets outside the largest component, or all if fewer.

    Only pairs that pass the filters and are not already in the same connected component are returned.
    """
    n_buckets = (
        f"shiftleft(1L, int(greatest(ceil(log2(n_outsiders / {sample_size})), 0)))"
    )
    parity_df = prefixes.join(
        _parity_bitmaps(
            lookup_join(sets, prefixes.select("node"), ["node"], "left_semi")
        ),
        "node",
    )
    bucketed_df = store(
        parity_df.withColumn(
            "lot", F.expr(f"pmod(xxhash64(node, {sample_size}), {n_buckets})")
        )
    )
    other_cols = (
        f"{name} AS other_{name}" for name in ("size", "rest", "component", "parity")
    )
    minority_df = bucketed_df.filter("component != largest").selectExpr(
        "shingle", "lot", "node AS other", *other_cols
    )
    hamming_distance = " + ".join(
        f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(_PARITY_WORDS)
    )
    max_overlap = (
        f"least(rest, other_rest, (size + other_size - ({hamming_distance})) div 2)"
    )
    return (
        salted_join(bucketed_df, minority_df, ["shingle", "lot"], cost=_PARITY_WORDS)
        .filter(
            f"component != other_component AND {_jaccard_threshold_sql(max_overlap, 'other_size', threshold_pct)}"
        )
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )


def _parity_bitmaps(sets: DataFrame) -> DataFrame:
    hashed_shingles = sets.selectExpr(
        "node", "explode(shingles) AS shingle"
    ).withColumn("slot", F.xxhash64("shingle"))
    word_index = F.pmod(F.shiftright("slot", 6), F.lit(_PARITY_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(slot & 63))")
    bitmap_words = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_PARITY_WORDS)
    )
    return hashed_shingles.groupBy("node").agg(F.array(*bitmap_words).alias("parity"))


def _jaccard_threshold_sql(overlap: str, other_size: str, threshold_pct: int) -> str:
    """Build an integer-only SQL predicate checking that ``overlap`` is at least ``threshold_pct``% of the union."""
    return (
        f"{100 + threshold_pct}L * {overlap} >= {threshold_pct} * (size + {other_size})"
    )
