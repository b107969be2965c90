"""Entity mention extraction. A mention layer holds an array of :data:`MENTION_TYPE` structs per sentence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import mentions_of
from nearsay.operators.text.segments import SENTENCE_KEY, explode_sentences

# The first and last token indices, the entity type, and the entity's tokens joined by spaces.
MENTION_TYPE = "struct<begin_idx int, end_idx int, label string, entity string>"


def with_mentions(
    documents: DataFrame, tag_layer: str = "ner", output_layer: str = "mentions"
) -> DataFrame:
    """Merge the tokens tagged in ``tag_layer`` into entity mentions, and add them as ``output_layer``."""
    return documents.withColumn(
        output_layer, F.zip_with("tokens", tag_layer, mentions_of)
    )


def mention_table(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode ``mentions`` into one row per mention, passing through the document columns in ``keep``."""
    return explode_sentences(documents, "mentions", keep=keep).select(
        *SENTENCE_KEY, F.inline("mentions"), *keep
    )
