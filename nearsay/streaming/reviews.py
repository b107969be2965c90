"""Streaming review jobs. No watermarks are set, so late reviews are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearsay.operators import reviews as stats
from nearsay.operators.frames import repartition_across_cores
from nearsay.operators.text.annotate import Models, annotate, results_as_strings
from nearsay.operators.text.reports import sentiment_counts
from nearsay.operators.text.segments import to_documents
from nearsay.operators.text.sentiment import document_sentiment
from nearsay.sources.versioned import TotalsTable, UpsertTable, VersionedTable
from nearsay.streaming.live import LiveTable

_USER_CATEGORY_TOTALS_SCHEMA = "user_id string, categories string, n_reviews bigint, score_sum double, n_prices bigint, price_sum double"
_MONTHLY_SENTIMENT_SCHEMA = (
    "month date, n_positive bigint, n_negative bigint, n_unlabelled bigint"
)
_ANNOTATIONS_SCHEMA = "review_id bigint, sentiment_result string, entities_result string, pos_result string"


def track_score_stats(reviews: DataFrame, output: str) -> LiveTable:
    """Maintain per-score statistics for high-scoring reviews in ``score_stats``."""
    changes = stats.score_stats(stats.filter_reviews(reviews))
    table = UpsertTable(
        reviews.sparkSession, f"{output}/score_stats", changes.schema, ["score"]
    )
    # Replayed batches are not skipped: the upsert is idempotent, and the batch must run to rebuild its state.
    return LiveTable(
        changes,
        lambda batch_df, _: table.merge(batch_df),
        table.read,
        output,
        ["score_stats"],
        "update",
    )


def track_user_category_stats(
    reviews: DataFrame, books: DataFrame, output: str
) -> LiveTable:
    """Join incoming reviews with the static ``books`` table and merge the affected groups into ``totals``.

    The join runs per micro-batch so that skewed titles can be salted.
    """
    schema = StructType.fromDDL(_USER_CATEGORY_TOTALS_SCHEMA)
    table = TotalsTable(
        reviews.sparkSession, f"{output}/totals", schema, ["user_id", "categories"]
    )

    def merge_totals(batch_df: DataFrame, label: str) -> None:
        table.merge(stats.aggregate_user_category_totals(batch_df, books), label)

    stream = stats.filter_reviews(reviews).select("title", "user_id", "score", "price")
    return LiveTable(
        stream,
        merge_totals,
        lambda: stats.user_category_stats_from_totals(table.read()),
        output,
        ["totals"],
    )


def track_monthly_sentiment(
    reviews: DataFrame, sentiment_weights: DataFrame, output: str
) -> LiveTable:
    """Maintain review counts by sentiment and review month in ``months``."""
    table = TotalsTable(
        reviews.sparkSession,
        f"{output}/months",
        StructType.fromDDL(_MONTHLY_SENTIMENT_SCHEMA),
        ["month"],
    )

    def merge_counts(documents: DataFrame, label: str) -> None:
        table.merge(
            sentiment_counts(
                document_sentiment(_repartition_batch(documents), sentiment_weights),
                "month",
            ),
            label,
        )

    with_month = reviews.withColumn("month", F.trunc(F.to_date("reviewed_at"), "month"))
    return LiveTable(
        to_documents(with_month, "review_id", keep=("month",)),
        merge_counts,
        table.read,
        output,
        ["months"],
    )


def annotate_review_stream(
    reviews: DataFrame, models: Models, output: str
) -> LiveTable:
    """Annotate each incoming review and append it to ``annotated`` exactly once."""
    table = VersionedTable(
        reviews.sparkSession, f"{output}/annotated", _ANNOTATIONS_SCHEMA
    )

    def append_annotations(documents: DataFrame, label: str) -> None:
        annotated_df = results_as_strings(
            annotate(_repartition_batch(documents), models)
        )
        table.append(annotated_df.withColumnRenamed("doc_id", "review_id"), label)

    return LiveTable(
        to_documents(reviews, "review_id"),
        append_annotations,
        table.read,
        output,
        ["annotated"],
    )


def _repartition_batch(documents: DataFrame) -> DataFrame:
    """Repartition a micro-batch that has too few partitions to use all cores, as batches often span only a few files."""
    is_small = (
        documents.rdd.getNumPartitions()
        < documents.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(documents, "doc_id") if is_small else documents
