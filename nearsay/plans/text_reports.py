"""Report queries for review sentiment, named entities and part-of-speech (POS) tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.jobs import text as jobs
from nearsay.operators.frames import union_with_source
from nearsay.operators.ranking import frequent_values
from nearsay.operators.reviews import HIGH_SCORE, LOW_SCORE
from nearsay.operators.text import reports
from nearsay.operators.text.annotate import annotate, finish
from nearsay.operators.text.features import MENTION_TAGGER, POS_TAGGER
from nearsay.operators.text.segments import with_tokens
from nearsay.operators.text.sentiment import (
    NEGATIVE,
    POSITIVE,
    document_sentiment,
    with_sentiment,
)
from nearsay.operators.text.tagging import with_tags
from nearsay.plans.inputs import rename_to_review_id, read_models, read_review_documents
from nearsay.scratch import create_scratch_dir
from nearsay.sources.tables import read_table


def review_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution and the top entities and POS tags per polarity as one table."""
    documents = read_review_documents(spark, data_dir)
    models = read_models(spark, data_dir)
    return union_with_source(
        "report",
        jobs.report_on_texts(
            documents, models, create_scratch_dir(spark, "text-reports")
        ),
    )


def cleaned_review_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment patterns, NER tags and POS tags in spell-corrected, normalized text, as one table."""
    documents = read_review_documents(spark, data_dir)
    models = read_models(spark, data_dir)
    dictionary = read_table(spark, data_dir, "spelling_words")
    output_dir = create_scratch_dir(spark, "cleaned-reports")
    return union_with_source(
        "report",
        jobs.report_on_cleaned_texts(documents, models, dictionary, output_dir),
    )


def stored_annotation_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sentiment, entity and POS reports as one table, built only from stored annotations."""
    output_dir = create_scratch_dir(spark, "stored-reports")
    annotated = jobs.store_annotations(
        read_review_documents(spark, data_dir), read_models(spark, data_dir), output_dir
    )
    tables = jobs.report_on_annotations(annotated, output_dir)
    return union_with_source("report", tables).select(
        "report", "sentiment", "item", "n", "pos_count", "neg_count"
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and unlabelled reviews."""
    return rename_to_review_id(
        reports.sentiment_distribution(_reviews_with_sentiment(spark, data_dir))
    )


def sentiment_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted sentiment counts and the positive share for each star rating."""
    return reports.with_share_positive(
        reports.sentiment_counts(
            _reviews_with_sentiment(spark, data_dir, "score"), "score"
        )
    )


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive and negative review counts and the average rating for each book category."""
    books = read_table(spark, data_dir, "book_details")
    return reports.category_sentiment(
        _reviews_with_sentiment(spark, data_dir, "title", "score"), books
    )


def entity_sentiment_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions by named entity and review sentiment."""
    return jobs.count_entities(
        _reviews_with_entities(spark, data_dir), create_scratch_dir(spark, "entities")
    )


def positive_entity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each entity in positive reviews, most frequent first."""
    return reports.entity_frequency(_reviews_with_entities(spark, data_dir), POSITIVE)


def negative_entity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each entity in negative reviews, most frequent first."""
    return reports.entity_frequency(_reviews_with_entities(spark, data_dir), NEGATIVE)


def entity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's mention counts in positive and negative reviews."""
    return reports.entity_comparison(_reviews_with_entities(spark, data_dir))


def top_entities_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 entities by mention count for each sentiment polarity."""
    return reports.top_entities_by_polarity(_reviews_with_entities(spark, data_dir))


def top_entities_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most mentioned entities per book, with counts by review sentiment."""
    reviews_with_title = read_review_documents(spark, data_dir, "title").filter(
        "title != ''"
    )
    return reports.top_entities_per_group(
        annotate(reviews_with_title, read_models(spark, data_dir), [MENTION_TAGGER]),
        "title",
    )


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with roughly 0.15% or more of a polarity's mentions, without counting every entity."""
    mentions = _reviews_with_entities(spark, data_dir).select(
        F.get("sentiment_result", 0).alias("sentiment"),
        F.explode(reports.reportable_entities()).alias("entity"),
    )
    frequent_entities = frequent_values(
        mentions.filter("sentiment IS NOT NULL"), "entity", 0.0015, per=["sentiment"]
    )
    return frequent_entities.withColumnRenamed("n", "n_mentions")


def pos_frequency_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POS tags in positive and negative reviews."""
    sentiment_weights, tag_weights = (
        read_table(spark, data_dir, name)
        for name in ("sentiment_weights", "tag_weights")
    )
    tagged = with_tags(
        with_sentiment(
            with_tokens(read_review_documents(spark, data_dir)), sentiment_weights
        ),
        [POS_TAGGER],
        tag_weights,
    )
    return jobs.count_word_classes(
        finish(tagged), create_scratch_dir(spark, "word-classes")
    )


def pos_share_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare POS tag shares between reviews rated at least 4 stars and those rated at most 2."""
    polarized_reviews = read_review_documents(spark, data_dir, "score").filter(
        f"score >= {HIGH_SCORE} OR score <= {LOW_SCORE}"
    )
    tagged = with_tags(
        with_tokens(polarized_reviews),
        [POS_TAGGER],
        read_table(spark, data_dir, "tag_weights"),
    )
    return reports.pos_share_by_rating(finish(tagged))


def entity_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and distinct reviews for each NER tag."""
    models = (
        read_table(spark, data_dir, name) for name in ("tag_weights", "word_vectors")
    )
    output_dir = create_scratch_dir(spark, "entity-tags")
    return rename_to_review_id(
        jobs.count_entity_tags(
            read_review_documents(spark, data_dir), *models, output_dir
        )
    )


def _reviews_with_sentiment(
    spark: SparkSession, data_dir: str, *keep: str
) -> DataFrame:
    weights = read_table(spark, data_dir, "sentiment_weights")
    return document_sentiment(read_review_documents(spark, data_dir, *keep), weights)


def _reviews_with_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate(
        read_review_documents(spark, data_dir),
        read_models(spark, data_dir),
        [MENTION_TAGGER],
    )
