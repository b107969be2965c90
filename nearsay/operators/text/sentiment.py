"""Sentiment scoring using a table of ``word`` and ``weight``.

A passage's ``evidence`` is the total weight of its distinct lower-cased words. Its sentiment is positive
if the evidence is at least 0 and negative otherwise. Both are null for a passage with no words.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import distinct_words, collect_ordered_list, spaced_words
from nearsay.operators.frames import columns_except
from nearsay.operators.joins import collect_if_small, lookup_join
from nearsay.operators.text.scoring import sum_word_weights
from nearsay.operators.text.segments import SENTENCE_KEY, sentence_table, with_sentences

POSITIVE, NEGATIVE = "positive", "negative"
POLARITIES = (POSITIVE, NEGATIVE)


def label_of(evidence: Column) -> Column:
    """Map evidence to a sentiment label; null evidence gives a null label."""
    return F.when(evidence >= 0, POSITIVE).when(evidence < 0, NEGATIVE)


def score_sentiment(
    passages: DataFrame, keys: Sequence[str], words: Column, weights: DataFrame
) -> DataFrame:
    """Compute ``n_words``, ``evidence`` and ``sentiment`` per ``keys`` from each row's array of distinct ``words``."""
    occurrences = passages.select(*keys, F.explode_outer(words).alias("word"))
    evidence = F.expr("if(count(word) > 0, coalesce(sum(weight), 0), NULL)")
    return (
        lookup_join(occurrences, weights.select("word", "weight"), ["word"], "left")
        .groupBy(*keys)
        .agg(F.expr("int(count(word)) AS n_words"), evidence.alias("evidence"))
        .withColumn("sentiment", label_of(F.col("evidence")))
    )


def document_sentiment(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Score each document, replacing ``text`` with ``n_words``, ``evidence`` and ``sentiment``."""
    return score_sentiment(
        documents,
        columns_except(documents, "text"),
        distinct_words(F.col("text")),
        weights,
    )


def sentence_sentiment(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per sentence, with its ``evidence`` and ``sentiment``."""
    sentences = sentence_table(with_sentences(documents))
    return score_sentiment(
        sentences, SENTENCE_KEY, distinct_words(F.col("sentence")), weights
    ).drop("n_words")


def with_sentiment(
    documents: DataFrame, weights: DataFrame, per_sentence: bool = False
) -> DataFrame:
    """Add ``sentiment_result`` from the ``tokens`` layer: either the document's label or its sentences' labels.

    A small model is broadcast, which avoids shuffling the documents and their layers to join the
    labels back. In both cases, Spark extracts and lower-cases the words.
    """
    token_arrays = F.col("tokens") if per_sentence else F.array(F.flatten("tokens"))
    passages = F.transform(token_arrays, lambda tokens: F.array_join(tokens, " "))
    collected = collect_if_small(weights.select("word", "weight"))
    if collected is None:
        scored = _evidence_by_joins(documents, passages, weights)
    else:
        scored = _evidence_by_broadcast(documents, passages, *collected)
    labels = F.array_compact(F.transform("_evidence", label_of))
    return scored.withColumn("sentiment_result", F.coalesce(labels, F.array())).drop(
        "_evidence"
    )


def _evidence_by_broadcast(
    documents: DataFrame, passages: Column, weights: pa.Table
) -> DataFrame:
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        dict(zip(*weights.to_pydict().values()))
    )

    @F.arrow_udf("array<bigint>")
    def compute_evidence(passage_batch: pa.Array) -> pa.Array:
        return sum_word_weights(passage_batch, broadcast_weights.value)

    return documents.withColumn(
        "_evidence", compute_evidence(F.transform(passages, spaced_words))
    )


def _evidence_by_joins(
    documents: DataFrame, passages: Column, weights: DataFrame
) -> DataFrame:
    exploded = documents.select(
        "doc_id", F.posexplode_outer(passages).alias("position", "passage")
    )
    scored = score_sentiment(
        exploded, ["doc_id", "position"], distinct_words(F.col("passage")), weights
    )
    evidence = scored.groupBy("doc_id").agg(
        collect_ordered_list("position", F.col("evidence")).alias("_evidence")
    )
    return documents.join(evidence, "doc_id", "left")
