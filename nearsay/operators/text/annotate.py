"""End-to-end annotation pipelines that produce one ``*_result`` array column per annotation type."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.text.features import (
    NER_TAGGER_WITHOUT_POS,
    MENTION_TAGGER,
    POS_TAGGER,
    Tagger,
)
from nearsay.operators.text.segments import with_normalized_tokens, with_tokens
from nearsay.operators.text.sentiment import with_sentiment
from nearsay.operators.text.spelling import with_corrections
from nearsay.operators.text.tagging import with_tags


class Models(NamedTuple):
    """The pretrained model tables. Field names match the stored table names."""

    sentiment_weights: DataFrame
    tag_weights: DataFrame
    word_vectors: DataFrame


def annotate(
    documents: DataFrame,
    models: Models,
    taggers: Sequence[Tagger] = (POS_TAGGER, MENTION_TAGGER),
) -> DataFrame:
    """Add each document's ``sentiment_result`` and, with the default taggers, ``entities_result`` and ``pos_result``."""
    labelled = with_sentiment(with_tokens(documents), models.sentiment_weights)
    return finish(with_tags(labelled, taggers, models.tag_weights, models.word_vectors))


def annotate_sentences(
    documents: DataFrame, models: Models, dictionary: DataFrame | None = None
) -> DataFrame:
    """Add ``sentiment_result`` with a label per sentence, and ``ner_result`` and ``pos_result`` with a tag per token.

    If a spelling ``dictionary`` is given, tokens are first spell-corrected and normalized to letters only.
    """
    documents = with_tokens(documents)
    if dictionary is not None:
        documents = with_normalized_tokens(with_corrections(documents, dictionary))
    labelled = with_sentiment(documents, models.sentiment_weights, per_sentence=True)
    return finish(
        with_tags(
            labelled,
            [POS_TAGGER, NER_TAGGER_WITHOUT_POS],
            models.tag_weights,
            models.word_vectors,
        )
    )


def finish(documents: DataFrame, keep_layers: bool = True) -> DataFrame:
    """Flatten each mention or tag layer that is present into a ``*_result`` array, in document order."""
    result_columns = {
        "mentions": F.flatten("mentions")["entity"].alias("entities_result"),
        "ner": F.flatten("ner").alias("ner_result"),
        "pos": F.flatten("pos").alias("pos_result"),
    }
    flattened = documents.select(
        "*",
        *(
            column
            for layer, column in result_columns.items()
            if layer in documents.columns
        )
    )
    return (
        flattened
        if keep_layers
        else flattened.drop("sentences", "tokens", *result_columns)
    )


def results_as_strings(annotated: DataFrame, separator: str = ";") -> DataFrame:
    """Select ``doc_id`` and each ``*_result`` array as a delimited string. Separators in values are not escaped."""
    result_columns = [name for name in annotated.columns if name.endswith("_result")]
    return annotated.select(
        "doc_id",
        *(F.array_join(name, separator).alias(name) for name in result_columns)
    )
