"""Sentence segmentation and tokenization of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import (
    SENTENCE,
    TOKEN,
    normalize_token,
    split_sentences,
    tokenize,
)

SENTENCE_KEY = ["doc_id", "sent_idx"]
TOKEN_KEY = [*SENTENCE_KEY, "tok_idx"]


def to_documents(
    frame: DataFrame, key: str, text: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Project a table to ``doc_id``, ``text`` and the ``keep`` columns. Null text becomes the empty string."""
    return frame.selectExpr(
        f"`{key}` AS doc_id", f"coalesce(`{text}`, '') AS text", *keep
    )


def with_sentences(documents: DataFrame, pattern: str = SENTENCE) -> DataFrame:
    """Add the ``sentences`` array. The default pattern also splits at abbreviations and decimal points."""
    return documents.withColumn(
        "sentences", split_sentences(F.coalesce("text", F.lit("")), pattern)
    )


def with_tokens(documents: DataFrame, pattern: str = TOKEN) -> DataFrame:
    """Add the ``tokens`` layer, and ``sentences`` if missing. A sentence may have no tokens."""
    if "sentences" not in documents.columns:
        documents = with_sentences(documents)
    return documents.withColumn(
        "tokens", F.transform("sentences", lambda sentence: tokenize(sentence, pattern))
    )


def with_normalized_tokens(documents: DataFrame, lowercase: bool = False) -> DataFrame:
    """Strip non-letters from the ``tokens`` layer, then drop empty tokens and sentences."""

    def normalize_sentence(sentence: Column) -> Column:
        return F.array_remove(
            F.transform(sentence, lambda token: normalize_token(token, lowercase)), ""
        )

    return documents.withColumn(
        "tokens",
        F.filter(
            F.transform("tokens", normalize_sentence), lambda tokens: F.size(tokens) > 0
        ),
    )


def sentence_table(documents: DataFrame) -> DataFrame:
    """Explode the ``sentences`` array into one row per ``sentence``."""
    return explode_sentences(documents, "sentences").withColumnRenamed(
        "sentences", "sentence"
    )


def token_table(documents: DataFrame, *layers: str) -> DataFrame:
    """Explode the ``tokens`` layer into one row per ``token``, with its value in each of the other ``layers``."""
    tokens = explode_sentences(documents, "tokens", *layers).selectExpr(
        "*", "posexplode(tokens) AS (tok_idx, token)"
    )
    return tokens.selectExpr(
        *TOKEN_KEY, "token", *(f"{layer}[tok_idx] AS {layer}" for layer in layers)
    )


def normalize_tokens(tokens: DataFrame, lowercase: bool = False) -> DataFrame:
    """Filter to tokens with letters and add their letters-only form as ``normalized``. Token indices are preserved."""
    tokens_with_letters = tokens.filter(F.col("token").rlike(r"\p{L}"))
    return tokens_with_letters.withColumn(
        "normalized", normalize_token(F.col("token"), lowercase)
    )


def explode_sentences(
    documents: DataFrame, *layers: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per sentence, with its element from each of the ``layers``."""
    sentences = documents.select(
        "doc_id", *keep, F.posexplode(F.arrays_zip(*layers)).alias("sent_idx", "lists")
    )
    return sentences.select(*SENTENCE_KEY, "lists.*", *keep)
