"""Naive Bayes sentiment models. *Examples* are documents whose ``label`` is positive or negative."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.numbers import to_fixed_point
from nearsay.functions.text import distinct_words, tokenize
from nearsay.operators.frames import columns_except
from nearsay.operators.reviews import HIGH_SCORE, LOW_SCORE
from nearsay.operators.text.sentiment import (
    NEGATIVE,
    POLARITIES,
    POSITIVE,
    score_sentiment,
)
from nearsay.scratch import materialize

# Chi-squared critical value at p = 0.01 with one degree of freedom.
CHI2_CRITICAL_VALUE = 6.635

# Matches a word, including any negation that immediately precedes it.
_TERM_PATTERN = r"(?:(?:not|never|no|hardly|\p{L}++(?<=n)['’]t) ++)?\p{L}++"


def examples_from_scores(documents: DataFrame) -> DataFrame:
    """Build examples from documents that contain words, deriving ``label`` from a high or low ``score``."""
    label = F.when(F.col("score") >= HIGH_SCORE, POSITIVE).when(
        F.col("score") <= LOW_SCORE, NEGATIVE
    )
    valid_documents = documents.filter(
        label.isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    return valid_documents.select("doc_id", "text", label.alias("label"))


def examples_from_sentences(tagged_sentences: DataFrame) -> DataFrame:
    """Build examples from hand-labelled sentences with a polarity and a non-empty token list without nulls."""
    has_valid_tokens = (F.size("tokens") > 0) & F.forall("tokens", F.isnotnull)
    return tagged_sentences.filter(
        F.col("sentiment").isin(*POLARITIES) & has_valid_tokens
    ).selectExpr(
        "sentence_id AS doc_id", "array_join(tokens, ' ') AS text", "sentiment AS label"
    )


def word_statistics(
    examples: DataFrame, min_chi2: float = CHI2_CRITICAL_VALUE
) -> DataFrame:
    """Compute per-class document frequencies, ``weight`` and ``chi2`` for each ``word``.

    ``weight`` is the log-likelihood ratio with add-one smoothing. A word is ``selected`` if its
    association with the label is statistically significant (``chi2 >= min_chi2``).
    """
    counts, n_positive, n_negative = _class_counts(
        examples, distinct_words(F.col("text"))
    )
    weight = F.log((F.col("n_pos") + 1) / (n_positive + 2)) - F.log(
        (F.col("n_neg") + 1) / (n_negative + 2)
    )
    is_selected = F.col("chi2") >= min_chi2
    return counts.select(
        "word",
        "n_pos",
        "n_neg",
        weight.alias("weight"),
        "chi2",
        is_selected.alias("selected"),
    )


def selected_weights(statistics: DataFrame) -> DataFrame:
    """Convert the words selected by :func:`word_statistics` into a sentiment model table."""
    return statistics.filter("selected").select(
        "word", to_fixed_point(F.col("weight")).alias("weight")
    )


def fit_classifier(
    examples: DataFrame, min_chi2: float = CHI2_CRITICAL_VALUE
) -> DataFrame:
    """Fit weights for :func:`classify`, treating negated words such as "not good" as separate terms.

    Both classes are weighted equally regardless of class imbalance: there is no prior, and smoothing is
    applied to the per-class rates, since add-one smoothing would bias rare terms towards the minority class.
    Examples are deduplicated so that a frequently repeated text does not dominate the model.
    """
    counts, n_positive, n_negative = _class_counts(
        examples.select("text", "label").distinct(), _terms()
    )
    smoothing = 1 / max(n_positive + n_negative, 1)
    ratio = (F.col("n_pos") / max(n_positive, 1) + smoothing) / (
        F.col("n_neg") / max(n_negative, 1) + smoothing
    )
    return counts.filter(F.col("chi2") >= min_chi2).select(
        "word", to_fixed_point(F.log(ratio)).alias("weight")
    )


def classify(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace each document's text with its ``predicted`` label, which defaults to positive."""
    keys = columns_except(documents, "text")
    scored = score_sentiment(documents, keys, _terms(), weights)
    return scored.select(
        *keys, F.coalesce("sentiment", F.lit(POSITIVE)).alias("predicted")
    )


def _terms() -> Column:
    return F.array_distinct(tokenize(F.lower("text"), _TERM_PATTERN))


def _class_counts(examples: DataFrame, terms: Column) -> tuple[DataFrame, float, float]:
    """Compute ``n_pos``, ``n_neg`` and ``chi2`` per ``word``, plus both class sizes, in a single pass."""
    # Append an empty-string sentinel to every example; its counts give the class sizes.
    words = examples.select("label", F.explode(F.array_append(terms, "")).alias("word"))
    is_positive = F.col("label") == POSITIVE
    counts = words.groupBy("word").agg(
        F.count_if(is_positive).alias("n_pos"), F.count_if(~is_positive).alias("n_neg")
    )
    counts = materialize(counts)
    class_sizes = counts.filter("word = ''").drop("word").collect()
    n_positive, n_negative = map(float, class_sizes[0] if class_sizes else (0, 0))

    total = n_positive + n_negative
    doc_freq = F.col("n_pos") + F.col("n_neg")
    cross_diff = F.col("n_pos") * n_negative - F.col("n_neg") * n_positive
    chi2 = F.try_divide(
        total * cross_diff * cross_diff,
        n_positive * n_negative * doc_freq * (total - doc_freq),
    )
    return (
        counts.filter("word != ''").withColumn("chi2", F.coalesce(chi2, F.lit(0.0))),
        n_positive,
        n_negative,
    )
