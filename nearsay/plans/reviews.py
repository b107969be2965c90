"""Queries on qualifying reviews: those with a score of at least 4, a title and non-blank text."""

from pyspark.sql import DataFrame, SparkSession

from nearsay.jobs.reviews import EXPORTED_COLUMNS, export_reviews
from nearsay.operators import reviews as stats
from nearsay.scratch import create_scratch_dir
from nearsay.sources.tables import read_table


def qualifying_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying reviews with their text length."""
    return _read_filtered_reviews(spark, data_dir).select(*EXPORTED_COLUMNS, "text_len")


def qualifying_reviews_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the qualifying reviews to CSV and read them back."""
    return export_reviews(
        read_table(spark, data_dir, "book_reviews"), create_scratch_dir(spark, "export")
    )


def review_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that pass the filter and those dropped by each rule."""
    return stats.filter_audit(read_table(spark, data_dir, "book_reviews"))


def review_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and the average, minimum and maximum text length per score."""
    return stats.score_stats(_read_filtered_reviews(spark, data_dir))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of text length per score, which are robust to outliers."""
    return stats.length_quantiles(_read_filtered_reviews(spark, data_dir))


def review_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count, average score and average text length per user with at least three qualifying reviews."""
    return stats.user_stats(_read_filtered_reviews(spark, data_dir))


def review_book_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each qualifying review to every book row with the same title."""
    reviews, books = _read_filtered_reviews_and_books(spark, data_dir)
    columns = ["review_id", "title", "user_id", "score", "price"]
    return stats.join_books(reviews.select(*columns), books).select(
        *columns, "authors", "published", "categories"
    )


def user_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count, average score and average price per user and book category with at least two reviews."""
    return stats.user_category_stats(*_read_filtered_reviews_and_books(spark, data_dir))


def book_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles whose reviews are dropped or duplicated by the join to books."""
    return stats.book_join_audit(*_read_filtered_reviews_and_books(spark, data_dir))


def top_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 books by review count in each category."""
    return stats.top_books_per_category(
        *_read_filtered_reviews_and_books(spark, data_dir)
    )


def approx_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per book category."""
    return stats.approx_users_per_category(
        *_read_filtered_reviews_and_books(spark, data_dir)
    )


def _read_filtered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.filter_reviews(read_table(spark, data_dir, "book_reviews"))


def _read_filtered_reviews_and_books(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_filtered_reviews(spark, data_dir), read_table(
        spark, data_dir, "book_details"
    )
