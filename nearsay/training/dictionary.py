"""Build a spelling dictionary from corpus word frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.text import is_word, tokenize


def fit_dictionary(documents: DataFrame, min_freq: int = 5) -> DataFrame:
    """Return ``word`` and ``freq`` for the lowercased alphabetic tokens that occur at least ``min_freq`` times."""
    # Tokens never cross sentence boundaries, so sentence splitting can be skipped.
    token_counts = (
        documents.select(F.explode(tokenize(F.col("text"))).alias("token"))
        .groupBy("token")
        .count()
    )
    by_word = token_counts.groupBy(
        F.when(is_word(F.col("token")), F.lower("token")).alias("word")
    )
    return by_word.agg(F.sum("count").alias("freq")).filter(
        F.isnotnull("word") & (F.col("freq") >= min_freq)
    )
