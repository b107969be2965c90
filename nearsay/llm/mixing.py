"""Mix sources to target weights using Sainte-Laguë apportionment and only built-in DataFrame functions.

Each source's documents are concatenated in a seeded order, once per allowed repeat, and split into blocks with
equal word counts. A source with k blocks has the quotient ``target / (2k + 1)`` for its next block, and the
blocks of the mix (the seats) go to the highest quotients. Consecutive seats form shards, so each shard has integer
quotas and every prefix of the shards is itself a fair apportionment. The seed then selects which blocks fill the
quotas. A source whose target is too small for a full block gets a partial block of its target size at the end.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import with_row_id, unique_column_name
from nearsay.llm.totals import with_exclusive_prefix_sums
from nearsay.llm.words import SPACE, WORD
from nearsay.operators.joins import lookup_join
from nearsay.scratch import store

# Number of quotients that one task generates for a source.
_BIDS_PER_RUN = 65_536


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a list that is cycled over the
    sources in code point order, nulls last. The mix has ``scale`` times the input word count and samples each word
    at most ``max_repeats`` times; a source's shortfall is redistributed to the others by weight. Blocks have
    ``block_words`` words, or fewer if the mix would otherwise have under ``min_blocks`` blocks and be too coarse
    to meet its targets.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: int = 1
    block_words: int = 1024
    min_blocks: int = 16_384
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in [*weights, self.scale]
        ):
            raise ValueError(
                "weights must be given, and they and the scale must be finite and not negative"
            )
        if (
            min(self.max_repeats, self.block_words, self.min_blocks, self.shard_blocks)
            < 1
        ):
            raise ValueError("repeats, blocks and shards must count at least one")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    - ``documents``: each input row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, the ``target`` of
      its source, and the number of words ``taken`` from it, including repeats.
    - ``quotas``: the ``n_blocks`` of each ``source`` in each ``shard``.
    - ``pieces``: the word range [``first``, ``last``) that each ``shard`` samples from each ``doc_id``, and the
      ``repeat`` it belongs to. ``row`` distinguishes input rows with the same ID.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Plan which words to sample from ``documents`` (``doc_id``, ``source``, ``text``).

    Each source ends up within about one block of its target. Null is treated as a separate source. Null or empty
    texts have size 0 and are not sampled; long texts span multiple blocks. Duplicate rows count as separate
    documents, ties go to the earlier source, other columns are ignored, and empty input produces an empty mix.
    The result depends on the rows and the seed, not on partitioning.
    """
    return _build_plan(with_row_id(_with_word_counts(documents), "row"), config)


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix planned by :func:`plan_mix`, emitting each row with all its columns as often as it is sampled.

    If a source's selected blocks start or end inside a document, that copy's ``text`` has only the sampled words.
    """
    row_col, spans_col, words_col, span_col = (
        unique_column_name(documents, name)
        for name in ("row", "spans", "words", "span")
    )
    indexed_df = with_row_id(documents, row_col)
    word_counts = store(_with_word_counts(indexed_df, F.col(row_col).alias("row")))
    merged_spans = F.arrays_zip(
        _unmatched_boundaries("first", "last").alias("first"),
        _unmatched_boundaries("last", "first").alias("last"),
    )
    copies = (
        _build_plan(word_counts, config)
        .pieces.groupBy("row", "repeat", "size")
        .agg(F.when(F.expr("sum(last - first) < size"), merged_spans).alias("spans"))
    )
    first = F.col(span_col)["first"]
    last = F.col(span_col)["last"]
    excerpt = F.array_join(
        F.slice(words_col, (first + 1).cast("int"), (last - first).cast("int")), ""
    )
    return (
        lookup_join(
            indexed_df,
            store(copies.select("row", "spans").toDF(row_col, spans_col)),
            [row_col],
        )
        .withColumn(
            words_col,
            F.when(
                F.isnotnull(spans_col),
                F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0),
            ),
        )
        .withColumn(span_col, F.explode_outer(spans_col))
        .withColumn("text", F.coalesce(excerpt, "text"))
        .drop(row_col, spans_col, words_col, span_col)
    )


def _with_word_counts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return documents.select(
        "doc_id",
        "source",
        size.alias("size"),
        F.xxhash64("text").alias("text_hash"),
        *extra_cols,
    )


def _unmatched_boundaries(boundary_col: str, opposite_col: str) -> Column:
    """Collect a group's span boundaries that are not shared with an adjacent span, in sorted order."""
    return F.sort_array(
        F.array_except(F.collect_list(boundary_col), F.collect_list(opposite_col))
    )


def _build_plan(word_counts: DataFrame, config: MixConfig) -> MixPlan:
    sources = store(_with_targets(_summarise_sources(word_counts, config), config))
    total_words = round(sources.agg(F.sum("target")).first()[0] or 0)
    block_words = min(config.block_words, max(total_words // config.min_blocks, 1))
    allocations = _allocate_quotas(sources, config, block_words, total_words)

    sort_keys = [
        F.asc_nulls_last("source"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text_hash"),
        "doc_id",
        "row",
    ]
    # Wrap the source in an array to get a null-safe join key.
    join_key = F.array("source").alias("key")
    doc_offsets = with_exclusive_prefix_sums(
        word_counts, sort_keys, start=F.col("size")
    ).select("*", join_key)
    doc_offsets = store(
        lookup_join(
            doc_offsets,
            sources.select(join_key, "position", "origin", "source_size", "target"),
            ["key"],
        )
    )

    pieces = (
        _split_into_blocks(doc_offsets, config, block_words)
        .join(_select_blocks(allocations, config, block_words), ["position", "block"])
        .withColumn(
            "last", F.expr(f"least(last, block * {block_words} + n_words - at)")
        )
        .filter("last > first")
    )
    sampled_counts = pieces.groupBy("row").agg(F.expr("sum(last - first) AS taken"))
    columns = [
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
    ]
    return MixPlan(
        documents=doc_offsets.join(sampled_counts, "row", "left").selectExpr(*columns),
        quotas=allocations.groupBy("shard", "source").agg(
            F.count("*").alias("n_blocks")
        ),
        pieces=pieces.select(
            "shard", "row", "doc_id", "size", "repeat", "first", "last"
        ),
    )


def _summarise_sources(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source with its sort ``position``, ``weight`` and starting word offset (``origin``)."""
    source_sizes = store(
        word_counts.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if isinstance(config.weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight = F.lit(list(map(float, config.weights)))[
            F.col("position") % len(config.weights)
        ]
    source_offsets = with_exclusive_prefix_sums(
        source_sizes,
        [F.asc_nulls_last("source")],
        position=F.lit(1),
        origin=F.col("source_size"),
    )
    return store(source_offsets.withColumn("weight", weight))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, a word count proportional to the source's weight and capped at its capacity.

    This is water-filling: sources are exhausted in order of capacity per unit weight. Assuming that any prefix of
    them is exhausted gives a lower bound on the words per unit weight, and the largest such bound is exact.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    capacity = F.col("source_size") * config.max_repeats
    sort_keys = [capacity / F.col("weight"), "position"]
    prefix_sums = with_exclusive_prefix_sums(
        sources.filter("weight > 0"),
        sort_keys,
        supplied=capacity,
        spent=F.col("weight"),
    )
    target_words = config.scale * (total_words or 0)
    (words_per_weight,) = prefix_sums.agg(
        F.max(
            F.try_divide(
                target_words - F.col("supplied"), (total_weight or 0) - F.col("spent")
            )
        )
    ).first()
    return sources.withColumn(
        "target", F.least(capacity, F.col("weight") * (words_per_weight or 0.0))
    )


def _allocate_quotas(
    sources: DataFrame, config: MixConfig, block_words: int, total_words: int
) -> DataFrame:
    """Return one row per seat: its 0-based index within the source (``turn``), ``n_words`` limit and ``shard``."""
    max_turn = f"(source_size * {config.max_repeats} - 1) div {block_words}"
    active_sources = sources.filter("target > 0").select(
        "position", "source", "source_size", "target"
    )
    batches = active_sources.withColumn(
        "run", F.expr(f"explode(sequence(0L, {max_turn}, {_BIDS_PER_RUN}))")
    )
    turns = F.expr(
        f"explode(sequence(run, least(run + {_BIDS_PER_RUN - 1}, {max_turn})))"
    )
    candidates = batches.repartition(
        sources.sparkSession.sparkContext.defaultParallelism
    ).withColumn("turn", turns)
    ranked = with_exclusive_prefix_sums(
        candidates.drop("run"),
        [F.expr("target / (2 * turn + 1)").desc(), "position"],
        seat=F.lit(1),
    )
    first_candidates = ranked.withColumn(
        "n_words", F.round("target").cast("bigint")
    ).filter("turn = 0 AND n_words > 0")
    # Iterate to a fixed point: partial blocks leave fewer words for full ones, so more sources may lose their only seat.
    n_blocks = None
    required_blocks = math.ceil(total_words / block_words)
    while required_blocks != n_blocks:
        n_blocks = required_blocks
        unallocated = first_candidates.filter(F.col("seat") >= required_blocks)
        partial_words = unallocated.agg(F.sum("n_words")).first()[0] or 0
        required_blocks = math.ceil(max(total_words - partial_words, 0) / block_words)
    allocations = ranked.filter(F.col("seat") < n_blocks).withColumn(
        "n_words", F.lit(block_words)
    )
    if partial_words:
        partial_blocks = with_exclusive_prefix_sums(
            unallocated, ["seat"], ahead=F.lit(1)
        )
        allocations = allocations.unionByName(
            partial_blocks.withColumn("seat", n_blocks + F.col("ahead")).drop("ahead")
        )
    return allocations.withColumn("shard", F.expr(f"seat div {config.shard_blocks}"))


def _select_blocks(
    allocations: DataFrame, config: MixConfig, block_words: int
) -> DataFrame:
    """Select the source ``block`` for each allocated seat.

    A source exhausts one repeat before starting the next, beginning each at a seeded offset and wrapping around.
    The documents are already shuffled, so the sample is unbiased and splits only the documents at its two ends.
    """
    return (
        allocations.withColumn(
            "repeat", F.expr(f"((turn + 1) * {block_words} - 1) div source_size")
        )
        .withColumn("first", F.expr(f"repeat * source_size div {block_words}"))
        .withColumn(
            "n", F.expr(f"(repeat + 1) * source_size div {block_words} - first")
        )
        .withColumn(
            "drawn", F.expr(f"pmod(xxhash64({config.seed}, source, repeat), n)")
        )
        .selectExpr(
            "position",
            "shard",
            "n_words",
            "first + (turn - first + drawn) % n AS block",
        )
    )


def _split_into_blocks(
    doc_offsets: DataFrame, config: MixConfig, block_words: int
) -> DataFrame:
    """Split each document into word ranges [``first``, ``last``), one per source ``block`` that it overlaps."""
    return (
        doc_offsets.filter("size > 0")
        .withColumn("repeat", F.expr(f"explode(sequence(0, {config.max_repeats - 1}))"))
        .withColumn("at", F.expr("repeat * source_size + start - origin"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(at div {block_words}, (at + size - 1) div {block_words}))"
            ),
        )
        .withColumn("first", F.expr(f"greatest(block * {block_words} - at, 0)"))
        .withColumn("last", F.expr(f"least((block + 1) * {block_words} - at, size)"))
    )
