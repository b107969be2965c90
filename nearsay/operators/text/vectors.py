"""Token lookups against an embedding table with one ``vector`` per unique ``word``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.frames import with_column_evaluated_once
from nearsay.operators.joins import fits_broadcast, lookup_join
from nearsay.scratch import materialize

DIMENSIONS = 100


def embed_tokens(
    tokens: DataFrame,
    vectors: DataFrame,
    case_sensitive: bool = False,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Add a ``known`` flag and an embedding ``vector`` to each token, using zeros for out-of-vocabulary tokens.

    For batch input, rows are clustered by token within each partition. This lets output files compress the
    repeated vectors, which account for most of their size.
    """
    # A non-broadcast join already sorts by word.
    must_sort = fits_broadcast(vectors) and not tokens.isStreaming
    ordered = tokens.sortWithinPartitions(F.xxhash64("token")) if must_sort else tokens
    # Sort before the join widens the rows. The optimizer drops the sort unless a generator separates it from the join.
    keyed = with_column_evaluated_once(
        ordered.drop("word"),
        "word",
        F.col("token") if case_sensitive else F.lower("token"),
    )
    zero_vector = F.array_repeat(F.lit(0).cast("float"), dimensions)
    return lookup_join(keyed, vectors, ["word"], "left").select(
        *tokens.columns,
        F.isnotnull("vector").alias("known"),
        F.coalesce("vector", zero_vector).alias("vector")
    )


def find_oov_words(tokens: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each lowercased out-of-vocabulary ``word`` with ``n_tokens``, ``n_documents`` and ``share`` of all tokens."""
    words = tokens.selectExpr("doc_id", "lower(token) AS word")
    flagged_words = lookup_join(
        words, vectors.selectExpr("word", "true AS known"), ["word"], "left"
    )
    # Group in-vocabulary words under a null key so the same pass also yields the total token count.
    counts = materialize(
        flagged_words.groupBy("doc_id", F.expr("if(known, NULL, word) AS word"))
        .count()
        .groupBy("word")
        .agg(F.expr("sum(count) AS n_tokens"), F.expr("count(*) AS n_documents"))
    )
    total_tokens = counts.agg(F.sum("n_tokens")).scalar()
    return counts.filter("word IS NOT NULL").withColumn(
        "share", F.col("n_tokens") / total_tokens
    )
