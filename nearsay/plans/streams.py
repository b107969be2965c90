"""Queries that read tables as file streams and return their result once all files are processed."""

from pyspark.sql import DataFrame, SparkSession

from nearsay.plans.inputs import read_models
from nearsay.scratch import create_scratch_dir
from nearsay.sources.tables import read_table, stream_table
from nearsay.streaming import proximity, reviews


def stream_near_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each person in the stream who is within distance 6 of a connected person."""
    people = stream_table(spark, data_dir, "people")
    connected = read_table(spark, data_dir, "connected_people")
    return proximity.alert_near_connected(
        people, connected, create_scratch_dir(spark, "alerts")
    ).catch_up()


def stream_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each connected person's neighbors, reading both people and connected people as streams."""
    people, connected = (
        stream_table(spark, data_dir, name) for name in ("people", "connected_people")
    )
    return proximity.track_neighbor_counts(
        people, connected, create_scratch_dir(spark, "neighbors")
    ).catch_up()


def stream_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per score for the qualifying reviews in the stream."""
    return reviews.track_score_stats(
        _stream_reviews(spark, data_dir), create_scratch_dir(spark, "scores")
    ).catch_up()


def stream_user_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per user and book category for the qualifying reviews in the stream."""
    books = read_table(spark, data_dir, "book_details")
    output_dir = create_scratch_dir(spark, "categories")
    return reviews.track_user_category_stats(
        _stream_reviews(spark, data_dir), books, output_dir
    ).catch_up()


def stream_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment by event-time month, including late-arriving reviews."""
    weights = read_table(spark, data_dir, "sentiment_weights")
    output_dir = create_scratch_dir(spark, "months")
    return reviews.track_monthly_sentiment(
        _stream_reviews(spark, data_dir), weights, output_dir
    ).catch_up()


def stream_annotate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each incoming review with sentiment, entities and POS tags, and append it to the output once."""
    models = read_models(spark, data_dir)
    output_dir = create_scratch_dir(spark, "arrivals")
    return reviews.annotate_review_stream(
        _stream_reviews(spark, data_dir), models, output_dir
    ).catch_up()


def _stream_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "book_reviews")
