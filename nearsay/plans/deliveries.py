"""Queries on the raw lines of incoming review and book CSV files."""

from pyspark.sql import DataFrame, SparkSession

from nearsay.jobs import deliveries as jobs
from nearsay.jobs.reviews import summarise_reviews
from nearsay.jobs.wide_join import join_all_columns
from nearsay.operators.frames import union_with_source
from nearsay.scratch import create_scratch_dir
from nearsay.sources.tables import read_table

_REPORT_KEYS = ["report", "score", "user_id", "categories"]
_REPORT_VALUES = [
    "n_reviews",
    "avg_score",
    "avg_text_len",
    "min_text_len",
    "max_text_len",
    "avg_price",
]


def review_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming reviews scored 4 or more by score, by user, and by user and category into one table."""
    reports = summarise_reviews(
        *_read_review_and_book_lines(spark, data_dir),
        create_scratch_dir(spark, "statistics"),
    )
    return union_with_source("report", reports).select(*_REPORT_KEYS, *_REPORT_VALUES)


def reviews_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed review lines into a typed table."""
    return jobs.load_reviews(
        _read_csv_lines(spark, data_dir, "reviews"),
        create_scratch_dir(spark, "reviews"),
    )


def review_text_multiline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each review's title, score and text as strings, preserving multiline records."""
    reviews = jobs.load_multiline_reviews(
        _read_csv_lines(spark, data_dir, "reviews"), create_scratch_dir(spark, "texts")
    )
    return reviews.select("file_name", "line_no", "n_lines", "title", "score", "text")


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input file's header, and count its valid lines and its failures by reason."""
    return jobs.validate_files(
        *_read_review_and_book_lines(spark, data_dir),
        create_scratch_dir(spark, "validation"),
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column from all of its values."""
    return jobs.infer_column_types(
        *_read_review_and_book_lines(spark, data_dir),
        create_scratch_dir(spark, "types"),
    )


def csv_all_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join qualifying reviews to books and unpivot all columns of both files to one row per typed cell."""
    return join_all_columns(
        *_read_review_and_book_lines(spark, data_dir),
        create_scratch_dir(spark, "all-columns"),
    ).cells()


def books_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming books by title into a copy of the book table and return the result."""
    target = read_table(spark, data_dir, "book_details")
    return jobs.merge_books(
        _read_csv_lines(spark, data_dir, "books"),
        create_scratch_dir(spark, "books"),
        target,
    )


def _read_csv_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "review_csv_lines").filter(f"kind = '{kind}'")


def _read_review_and_book_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_read_csv_lines(spark, data_dir, kind) for kind in ("reviews", "books")]
