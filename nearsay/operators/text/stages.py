"""Text operators wrapped as ``pyspark.ml.Pipeline`` stages, for use alongside Spark's built-in stages."""

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from nearsay.operators.text.annotate import Models, finish
from nearsay.operators.text.features import MENTION_TAGGER, POS_TAGGER
from nearsay.operators.text.segments import to_documents, with_sentences, with_tokens
from nearsay.operators.text.sentiment import with_sentiment
from nearsay.operators.text.tagging import with_tags


class OperatorTransformer(Transformer):
    """Wraps an operator and its extra arguments. Models are stored as tables, so a stage has nothing to persist."""

    def __init__(self, operator: Callable[..., DataFrame], *args, **kwargs):
        super().__init__()
        self._operator = operator
        self._args = args
        self._kwargs = kwargs

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(self._operator, *self._args, **self._kwargs)


def annotation_stages(
    models: Models, key_col: str, text_col: str = "text"
) -> list[OperatorTransformer]:
    """Return the stages of :func:`~nearsay.operators.text.annotate.annotate` for the given key and text columns."""
    return [
        OperatorTransformer(to_documents, key_col, text_col),
        OperatorTransformer(with_sentences),
        OperatorTransformer(with_tokens),
        OperatorTransformer(with_sentiment, models.sentiment_weights),
        OperatorTransformer(
            with_tags,
            [POS_TAGGER, MENTION_TAGGER],
            models.tag_weights,
            models.word_vectors,
        ),
        OperatorTransformer(finish),
    ]
