"""Spelling correction against a dictionary of unique, lower-case ``word`` and ``freq``.

A token is *unknown* if it consists of letters and its lower-cased form is not in the dictionary.
It is replaced by the closest word within a Levenshtein distance of ``max_edits``, if there is
one. Ties are broken by descending ``freq``, then by ascending word.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import is_word
from nearsay.operators.joins import collect_if_small, lookup_join
from nearsay.operators.text.scoring import nest_like_layer
from nearsay.operators.text.segments import token_table
from nearsay.scratch import materialize


def correct_spelling(
    tokens: DataFrame, dictionary: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Add ``corrected`` to a token table, falling back to the original token if it has no correction."""
    corrections = _find_corrections(
        _find_unknown_tokens(tokens.select("token").distinct(), dictionary),
        dictionary,
        max_edits,
    )
    joined = lookup_join(tokens, corrections, ["token"], "left")
    return joined.select(
        *tokens.columns, F.coalesce("correction", "token").alias("corrected")
    )


def with_corrections(
    documents: DataFrame, dictionary: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Correct spelling in the ``tokens`` layer. Each distinct token is looked up once.

    The corrections are broadcast if small enough, which avoids shuffling the text.
    """
    tokens = documents.select(F.explode(F.flatten("tokens")).alias("token")).distinct()
    corrections = _find_corrections(
        _find_unknown_tokens(tokens, dictionary), dictionary, max_edits
    )
    collected = collect_if_small(corrections)
    return (
        _correct_by_joins(documents, corrections)
        if collected is None
        else _correct_by_broadcast(documents, *collected)
    )


def _correct_by_broadcast(documents: DataFrame, corrections: pa.Table) -> DataFrame:
    broadcast_corrections = documents.sparkSession.sparkContext.broadcast(
        dict(zip(*corrections.to_pydict().values()))
    )

    @F.arrow_udf("array<array<string>>")
    def correct_tokens(layer: pa.Array) -> pa.Array:
        tokens = layer.flatten().flatten().dictionary_encode()
        distinct_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
        return nest_like_layer(
            layer,
            pa.array(
                map(broadcast_corrections.value.get, distinct_tokens, distinct_tokens),
                pa.string(),
            ).take(tokens.indices),
        )

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in downstream steps.
    return documents.withColumn("tokens", correct_tokens.asNondeterministic()("tokens"))


def _correct_by_joins(documents: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections with joins, regrouping only the few changed tokens by document."""
    patches = (
        lookup_join(token_table(documents), corrections, ["token"])
        .repartition("doc_id")
        .groupBy("doc_id", "sent_idx")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(tok_idx, correction))) AS by_token"
            )
        )
        .groupBy("doc_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(sent_idx, by_token))) AS _patches"
            )
        )
    )

    def correct_sentence(sentence: Column, token_patches: Column) -> Column:
        return _apply_patches(
            sentence,
            token_patches,
            lambda token, correction: F.coalesce(correction, token),
        )

    joined = documents.join(patches, "doc_id", "left")
    return joined.withColumn(
        "tokens", _apply_patches(F.col("tokens"), F.col("_patches"), correct_sentence)
    ).drop("_patches")


def _apply_patches(
    values: Column, patches: Column, merge_fn: Callable[[Column, Column], Column]
) -> Column:
    """Merge an array with a map of patches keyed by index. Per-element lookups would scan the map every time."""
    values_by_index = F.map_from_arrays(
        F.sequence(F.lit(0), F.size(values) - 1), values
    )
    merged = F.map_zip_with(
        values_by_index, patches, lambda _, value, patch: merge_fn(value, patch)
    )
    return F.when(patches.isNull(), values).otherwise(
        F.sort_array(F.map_entries(merged))["value"]
    )


def _find_unknown_tokens(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    joined = lookup_join(
        tokens.withColumn("word", F.lower("token")), dictionary, ["word"], "left"
    )
    # A single predicate over both join sides is not pushed down, so the regex runs only on unmatched tokens.
    return joined.filter(F.when(F.isnull("freq"), is_word(F.col("token")))).select(
        *tokens.columns
    )


def _find_corrections(
    unknown_tokens: DataFrame, dictionary: DataFrame, max_edits: int
) -> DataFrame:
    """Return the best ``correction`` for each of the distinct ``unknown_tokens`` that has one.

    Two words within n edits become equal by deleting up to n characters from each (symmetric
    delete), so an equi-join on deletion variants finds every candidate.
    """
    max_word_length = dictionary.agg(F.max(F.length("word"))).scalar()
    words = unknown_tokens.withColumn("word", F.lower("token")).filter(
        F.length("word") <= max_word_length + max_edits
    )
    candidates = dictionary.selectExpr("word AS correction", "freq")
    return materialize(
        _with_deletion_variants(words, "word", max_edits)
        .join(_with_deletion_variants(candidates, "correction", max_edits), "variant")
        .withColumn("edits", F.levenshtein("word", "correction"))
        .filter(F.col("edits") <= max_edits)
        .groupBy("token")
        .agg(F.expr("min(struct(edits, -freq, correction)).correction AS correction"))
    )


def _with_deletion_variants(
    words: DataFrame, word_col: str, max_deletions: int
) -> DataFrame:
    """Return one row per ``variant`` formed by deleting up to ``max_deletions`` characters from the word."""

    def generate_deletions(word: Column) -> Column:
        # The position past the end deletes nothing, so the original word is included.
        return F.transform(
            F.sequence(F.lit(1), F.length(word) + 1),
            lambda i: F.overlay(word, F.lit(""), i, 1),
        )

    variants = F.array(word_col)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return words.withColumn("variant", F.explode(variants))
