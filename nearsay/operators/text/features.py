"""Token feature extraction for the taggers. Feature names match those in the weight tables."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.operators.text.scoring import END, START, get_token_shapes


class Tagger(NamedTuple):
    """Tagger configuration: a ``model`` name in the tag weight table and its output ``layer``.

    A ``sequence`` tagger also uses mid-sentence capitalization, word vectors and the previous tag as features.
    A ``chunked`` tagger outputs entity mentions instead of per-token tags.
    """

    model: str
    layer: str
    sequence: bool = False
    uses_pos: bool = False
    chunked: bool = False


POS_TAGGER = Tagger("pos", "pos")
NER_TAGGER = Tagger("ner", "ner", sequence=True, uses_pos=True)
NER_TAGGER_WITHOUT_POS = Tagger("ner_nopos", "ner", sequence=True)
MENTION_TAGGER = NER_TAGGER._replace(layer="mentions", chunked=True)


def extract_features(sentences: DataFrame, tagger: Tagger) -> DataFrame:
    """Explode ``tokens`` into one row per ``tok_idx`` and ``feature``, excluding word vector features.

    The previous tag is read from the ``label`` array, and the part of speech from the ``pos`` array.
    """

    @F.arrow_udf("array<string>")
    def compute_shapes(tokens: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            tokens.offsets, pa.array(get_token_shapes(tokens.values), pa.string())
        )

    token, index = F.col("token"), F.col("tok_idx")
    feature_values = {
        "bias": F.lit(""),
        "word=": F.lower(token),
        "suf2=": F.right(F.lower(token), F.lit(2)),
        "suf3=": F.right(F.lower(token), F.lit(3)),
        "prev=": F.coalesce(F.lower(F.get("tokens", index - 1)), F.lit(START)),
        "next=": F.coalesce(F.lower(F.get("tokens", index + 1)), F.lit(END)),
        "shape=": F.get("shapes", index),
    }
    if tagger.sequence:
        feature_values["midcap"] = F.when(
            (index > 0) & (F.get("shapes", index) == "cap"), ""
        )
        feature_values["from="] = previous_label()
    if tagger.uses_pos:
        feature_values["pos="] = F.get("pos", index)
    features = F.array(
        *(F.concat(F.lit(prefix), value) for prefix, value in feature_values.items())
    )
    with_shapes = sentences.withColumn("shapes", compute_shapes("tokens"))
    tokens = with_shapes.select("*", F.posexplode("tokens").alias("tok_idx", "token"))
    return tokens.withColumn("feature", F.explode(features)).dropna(subset="feature")


def previous_label() -> Column:
    """Return the tag before ``tok_idx`` in the sentence's ``label`` array, or ``START`` if there is none."""
    return F.coalesce(F.get("label", F.col("tok_idx") - 1), F.lit(START))


def lookup_key(feature: Column) -> Column:
    """Extract the word or suffix from a lexical feature. The few non-lexical features map to the empty string."""
    return F.regexp_extract(feature, r"(?s)\A(?:word|suf2|suf3|prev|next)=(.*)", 1)


def lookup_keys(token: Column) -> Column:
    """Return the :func:`lookup_key` of every feature a token can generate for itself or an adjacent token."""
    word = F.lower(token)
    return F.array(
        word,
        F.right(word, F.lit(2)),
        F.right(word, F.lit(3)),
        *map(F.lit, ("", START, END))
    )
