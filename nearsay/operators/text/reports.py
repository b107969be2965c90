"""Frequency reports on annotated documents.

All reports count occurrences, so partial aggregation handles skew: a name or tag that makes up a
third of the corpus is summed within each task and reaches the shuffle as one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nearsay.operators.frames import share_of_total
from nearsay.operators.ranking import top_k
from nearsay.operators.reviews import HIGH_SCORE, LOW_SCORE, categories_by_title
from nearsay.operators.text.sentiment import NEGATIVE, POSITIVE

# Name of the occurrence count column for each polarity.
POLARITY_COUNT_COLUMNS = {POSITIVE: "pos_count", NEGATIVE: "neg_count"}


def has_polarity(annotated: DataFrame, label: str) -> Column:
    """Return whether ``sentiment_result`` contains the label (array column) or equals it (string column)."""
    result = F.col("sentiment_result")
    is_array = isinstance(annotated.schema["sentiment_result"].dataType, ArrayType)
    return F.array_contains(result, label) if is_array else result == label


def filter_by_polarity(annotated: DataFrame, label: str) -> DataFrame:
    """Return the documents with the given polarity. A document with several labels can match both polarities."""
    return annotated.filter(has_polarity(annotated, label))


def is_reportable(entity: Column) -> Column:
    """Return false for mentions with an ASCII apostrophe, which are mostly possessives and contractions."""
    return ~entity.contains("'")


def reportable_entities() -> Column:
    """Return ``entities_result`` filtered to reportable mentions."""
    return F.filter("entities_result", is_reportable)


def order_by_count_desc(report: DataFrame, count_col: str) -> DataFrame:
    """Sort a report by ``count_col`` descending, breaking ties by its columns from left to right."""
    return report.orderBy(F.desc(count_col), *report.columns)


def polarity_counts(
    annotated: DataFrame, values: Column, item_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Explode ``values`` into ``item_col`` and compute each item's total ``n``, ``pos_count`` and ``neg_count``."""
    polarity_flags = [
        has_polarity(annotated, label).alias(label) for label in POLARITY_COUNT_COLUMNS
    ]
    documents = annotated.select(*per, *polarity_flags, values.alias("values"))
    occurrences = documents.withColumn(item_col, F.explode("values"))
    count_aggs = [
        F.count_if(label).alias(count_col)
        for label, count_col in POLARITY_COUNT_COLUMNS.items()
    ]
    return occurrences.groupBy(*per, item_col).agg(F.expr("count(*) AS n"), *count_aggs)


def item_counts(annotated: DataFrame, arrays: Mapping[str, Column]) -> DataFrame:
    """Compute :func:`polarity_counts` for several named arrays in one pass, per ``list`` and ``item``."""
    arrays_by_name = F.create_map(
        *(arg for name, values in arrays.items() for arg in (F.lit(name), values))
    )
    exploded = annotated.select(
        "sentiment_result", F.explode(arrays_by_name).alias("list", "items")
    )
    return polarity_counts(exploded, F.col("items"), "item", per=["list"])


def counts_by_sentiment(
    annotated: DataFrame, arrays: Mapping[str, Column]
) -> DataFrame:
    """Count occurrences as ``n`` per ``sentiment``, ``list`` and ``item`` in one pass. No label maps to ``''``."""
    arrays_by_name = F.create_map(
        *(arg for name, values in arrays.items() for arg in (F.lit(name), values))
    )
    sentiment = F.array_join("sentiment_result", ";").alias("sentiment")
    exploded = annotated.select(
        sentiment, F.explode(arrays_by_name).alias("list", "items")
    )
    items = exploded.select("sentiment", "list", F.explode("items").alias("item"))
    return items.groupBy("sentiment", "list", "item").agg(F.expr("count(*) AS n"))


def pivot_polarity_counts(counts: DataFrame) -> DataFrame:
    """Pivot ``n`` by ``sentiment`` into ``pos_count`` and ``neg_count`` for each ``item`` that has a polarity."""
    count_aggs = [
        F.expr(f"sum(if(sentiment = '{label}', n, 0)) AS {count_col}")
        for label, count_col in POLARITY_COUNT_COLUMNS.items()
    ]
    return (
        counts.filter(F.col("sentiment").isin(*POLARITY_COUNT_COLUMNS))
        .groupBy("item")
        .agg(*count_aggs)
    )


def entity_frequency(annotated: DataFrame, label: str) -> DataFrame:
    """Return ``n_mentions`` per ``entity`` in documents with the given polarity, in descending order."""
    mentions = filter_by_polarity(annotated, label).select(
        F.explode(reportable_entities()).alias("entity")
    )
    return order_by_count_desc(
        mentions.groupBy("entity").agg(F.expr("count(*) AS n_mentions")), "n_mentions"
    )


def entity_sentiment_frequency(annotated: DataFrame) -> DataFrame:
    """Return ``n_mentions`` grouped by the unexploded ``sentiment_result`` and ``entity``."""
    mentions = annotated.select(
        "sentiment_result", F.explode(reportable_entities()).alias("entity")
    )
    return mentions.groupBy("sentiment_result", "entity").agg(
        F.expr("count(*) AS n_mentions")
    )


def entity_comparison(annotated: DataFrame) -> DataFrame:
    """Return ``pos_count`` and ``neg_count`` for each ``entity`` mentioned in a positive or negative document."""
    return (
        polarity_counts(annotated, reportable_entities(), "entity")
        .filter("pos_count + neg_count > 0")
        .drop("n")
    )


def top_entities_by_polarity(annotated: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` rows of :func:`entity_comparison` per polarity (``ranking``). Zero counts are eligible."""
    counts_by_label = F.create_map(
        *(
            arg
            for label, count_col in POLARITY_COUNT_COLUMNS.items()
            for arg in (F.lit(label), count_col)
        )
    )
    candidates = entity_comparison(annotated).select(
        "*", F.explode(counts_by_label).alias("ranking", "n")
    )
    ranked = top_k(candidates, "n", "entity", k, per=["ranking"])
    return ranked.select("ranking", "rank", "entity", "pos_count", "neg_count")


def top_entities_per_group(
    annotated: DataFrame, group_col: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` most mentioned entities for each value of ``group_col``, with their polarity counts."""
    ranked = top_k(
        polarity_counts(annotated, reportable_entities(), "entity", [group_col]),
        "n",
        "entity",
        k,
        [group_col],
    )
    return ranked.selectExpr(
        group_col, "entity", "rank", "n AS n_mentions", "pos_count", "neg_count"
    )


def pos_frequency(annotated: DataFrame) -> DataFrame:
    """Return ``n_tokens`` per polarity (``sentiment``) and ``pos`` tag, omitting zero counts."""
    counts = polarity_counts(annotated, F.col("pos_result"), "pos")
    polarity_cols = [
        F.col(count_col).alias(label)
        for label, count_col in POLARITY_COUNT_COLUMNS.items()
    ]
    unpivoted = counts.unpivot("pos", polarity_cols, "sentiment", "n_tokens")
    return unpivoted.filter("n_tokens > 0").select("sentiment", "pos", "n_tokens")


def entity_tag_frequency(annotated: DataFrame) -> DataFrame:
    """Return the token count (``n_tokens``) and document frequency (``n_documents``) of each ``ner`` tag."""
    # Prepend each document's distinct tags to its full tag array, so both counts share one shuffle.
    tags = annotated.selectExpr(
        "ner_result", "array_distinct(ner_result) AS once"
    ).selectExpr(
        "size(once) AS n_once", "posexplode(concat(once, ner_result)) AS (place, ner)"
    )
    return tags.groupBy("ner").agg(
        F.expr("count_if(place >= n_once) AS n_tokens"),
        F.expr("count_if(place < n_once) AS n_documents"),
    )


def pos_share_by_rating(annotated: DataFrame) -> DataFrame:
    """Return each ``pos`` tag's token count and share in documents with a high and with a low ``score``."""
    is_high = F.col("score") >= HIGH_SCORE
    is_low = F.col("score") <= LOW_SCORE
    return (
        annotated.filter(is_high | is_low)
        .select("score", F.explode("pos_result").alias("pos"))
        .groupBy("pos")
        .agg(F.count_if(is_high).alias("n_high"), F.count_if(is_low).alias("n_low"))
        .withColumns(
            {
                "share_high": share_of_total("n_high"),
                "share_low": share_of_total("n_low"),
            }
        )
    )


def sentiment_distribution(
    labelled: DataFrame, label_col: str = "sentiment"
) -> DataFrame:
    """Return ``n_documents`` and ``share`` per distinct value of ``label_col``, a label or an array of labels."""
    counts = labelled.groupBy(label_col).agg(F.expr("count(*) AS n_documents"))
    return counts.withColumn("share", share_of_total("n_documents"))


def sentiment_counts(
    labelled: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count ``sentiment`` per group as ``n_positive``, ``n_negative`` and ``n_unlabelled``, plus ``extra_aggs``."""
    count_aggs = [
        F.count_if(F.col("sentiment") == label).alias(f"n_{label}")
        for label in POLARITY_COUNT_COLUMNS
    ]
    return labelled.groupBy(group_col).agg(
        *count_aggs, F.expr("count_if(sentiment IS NULL) AS n_unlabelled"), *extra_aggs
    )


def with_share_positive(counts: DataFrame) -> DataFrame:
    """Add ``share_positive``, the fraction of labelled documents that are positive; null if none are labelled."""
    return counts.selectExpr(
        "*", "try_divide(n_positive, n_positive + n_negative) AS share_positive"
    )


def category_sentiment(labelled: DataFrame, books: DataFrame) -> DataFrame:
    """Return review counts by polarity and ``avg_score`` per ``categories``. Duplicate book rows count once."""
    score_aggs = F.expr("sum(score) AS score_sum"), F.expr("count(score) AS n_scores")
    title_counts = sentiment_counts(
        labelled.filter("sentiment IS NOT NULL"), "title", *score_aggs
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("n_positive", "n_negative", "score_sum", "n_scores")
    ]
    category_counts = (
        categories_by_title(books)
        .join(title_counts, "title")
        .groupBy("categories")
        .agg(*sum_aggs)
    )
    return with_share_positive(category_counts).selectExpr(
        "categories",
        "n_positive",
        "n_negative",
        "share_positive",
        "try_divide(score_sum, n_scores) AS avg_score",
    )
